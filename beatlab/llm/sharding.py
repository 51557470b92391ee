"""Divides a table into shards of bounded size by extendible hashing.

A row's hash is read from its first bit on. A directory holds, for each shard, the hash prefix of its
rows; only a bucket above the limit is split on its next bit. So shards stay between half the limit and the
limit where keys are even, and a key's shard is found from its hash alone.

The first half of the hash is the key's, the second half the row's own: a key with more rows than fit a
shard is divided too, and its rows lie in neighbouring shards.

Shards can be written with their whole rows; a shard's folder is then named b and its prefix, so that no
reader takes the digits for a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatlab.llm.saving import Stored, new_path, saved

#: Most bytes of a shard.
SHARD_BYTES = 32 << 20
#: Bits by which the directory grows at a time: sizes of all prefixes between are known from one pass.
STEP = 12


def row_hash(key: Column, *content: Column) -> Column:
    """64 bits: 32 of the key, then 32 of the row's content and place in the table."""
    own = F.shiftrightunsigned(F.xxhash64(*content, F.monotonically_increasing_id()), 32)
    return F.xxhash64(key).bitwiseAND(F.lit(-(1 << 32))).bitwiseOR(own)


def _prefix(bits: Column, depth: int | Column) -> Column:
    """The first `depth` bits as a number; 0 for none."""
    return F.when(F.lit(depth) > 0, F.call_function("shiftrightunsigned", bits, (F.lit(64) - depth).cast("int"))).otherwise(F.lit(0).cast("long"))


def directory(rows: DataFrame, limit: int) -> list[DataFrame]:
    """The shards, found STEP bits at a time: for each pass, the prefixes of that many bits that lie in a shard, with its depth, prefix and bytes.

    rows: hash and bytes. Prefixes that are still above the limit are left to the next pass. After all 64
    bits they become shards as they are: that takes a single row above the limit, or rows with equal hashes.
    """
    passes = []
    depth = 0
    while True:
        last = min(depth + STEP, 64)
        cells = rows.groupBy(_prefix(F.col("hash"), last).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        # The bytes of each shorter prefix, from those of the cells below it.
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(last))))
        at = F.expr(f"shiftright(cell, {last} - depth)")
        sizes = levels.withColumn("prefix", at).groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where((F.col("shard_bytes") <= limit) | F.lit(last == 64) & (F.col("depth") == 64))
        shard = levels.drop("bytes").withColumn("prefix", at).join(sizes, ["depth", "prefix"]).groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("shard"))
        cells = saved(cells.join(shard, "cell", "left").select("cell", "shard"))
        passes.append(cells.where("shard is not null"))
        crowded = cells.where("shard is null").select("cell")
        if last == 64 or crowded.isEmpty():
            return passes
        rows = saved(rows.withColumn("cell", _prefix(F.col("hash"), last)).join(crowded, "cell", "left_semi").select("hash", "bytes"))
        depth = last


def _sharded(rows: DataFrame, limit: int) -> DataFrame:
    """rows, a stored table with hash and bytes, with their shard (its hash prefix in binary digits) and shard_bytes."""
    found = F.lit(None)
    out = rows
    for i, cells in enumerate(directory(rows.select("hash", "bytes"), limit)):
        depth = min((i + 1) * STEP, 64)
        out = out.withColumn("cell", _prefix(F.col("hash"), depth)).join(cells.withColumnRenamed("shard", f"shard_{i}"), "cell", "left").drop("cell")
        found = F.coalesce(found, F.col(f"shard_{i}")) if i else F.col("shard_0")
    shard = F.when(F.col("found.depth") > 0, F.expr("lpad(bin(found.prefix), found.depth, '0')")).otherwise("")
    return out.withColumn("found", found).select(*rows.columns, shard.alias("shard"), F.col("found.shard_bytes").alias("shard_bytes"))


def _n_bytes(content: str) -> Column:
    return F.coalesce(F.octet_length(F.col(content)), F.lit(0)).cast("long")


def assign_shards(docs: DataFrame, key: str = "doc_id", content: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """key, n_bytes (of the content in UTF-8), shard (its hash prefix in binary digits) and shard_bytes of every row.

    A null content has no bytes; a null key is a key like others. All rows of a table within the limit are in
    the one shard ''. A row above the limit has a shard to itself.
    """
    rows = saved(docs.select(F.col(key).alias("key"), row_hash(F.col(key), F.col(content)).alias("hash"), _n_bytes(content).alias("bytes")))
    return _sharded(rows, limit).select(F.col("key").alias(key), F.col("bytes").alias("n_bytes"), "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", content: str = "text", limit: int = SHARD_BYTES) -> None:
    """Writes every row, whole, to the folder path/shard=b<prefix> of its shard.

    Shards are those of assign_shards; path must not exist. Columns of any name are kept, a column 'shard'
    too: rows lie in the files as one field, 'row'. An empty table gives a folder without shards.
    """
    whole = Stored(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), row_hash(F.col(key), F.col(content)).alias("hash"), _n_bytes(content).alias("bytes")), compression="zstd")
    sharded = _sharded(whole.read(), limit).select("row", "hash", F.concat(F.lit("b"), "shard").alias("shard"))
    # A shard is a range of hashes, so tasks are even whatever its size, and few tasks write to one shard.
    sharded.repartitionByRange("hash").drop("hash").write.partitionBy("shard").parquet(path, compression="zstd")
    whole.drop()


def read_shards(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """All rows that write_shards wrote, as 'row' with the given columns, and the shard of each."""
    schema = StructType().add("row", columns).add("shard", "string")
    return spark.read.schema(schema).parquet(path).select("row", F.expr("substring(shard, 2)").alias("shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents of the folder as shards; doc_id, n_bytes, shard and shard_bytes of every row written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = new_path(spark)
    write_shards(docs, path)
    rows = read_shards(spark, path, docs.schema).select("row.doc_id", _n_bytes("row.text").alias("n_bytes"), "shard")
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return rows.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")
