"""Shards stay within the limit, split only where needed, and keep a key's rows together while they fit."""

from __future__ import annotations

from collections import defaultdict

from beatlab.llm import sharding


def check(out: list, limit: int) -> dict[str, int]:
    sizes: dict[str, int] = defaultdict(int)
    rows: dict[str, int] = defaultdict(int)
    for r in out:
        sizes[r.shard] += r.n_bytes
        rows[r.shard] += 1
    for r in out:
        assert r.shard_bytes == sizes[r.shard]
    assert all(size <= limit or rows[s] == 1 for s, size in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies in another
    for name in names:  # a shard's parent bucket was above the limit
        if name:
            assert sum(n for s, n in sizes.items() if s.startswith(name[:-1])) > limit
    return sizes


def test_shards(spark):
    rows = [(i, "x" * (i % 50)) for i in range(2000)] + [(7, "hot" * 10)] * 900 + [(8, "y" * 5000), (9, None), (None, "z"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = sharding.assign_shards(docs, limit=1000).collect()
    assert len(out) == len(rows)
    assert len(check(out, 1000)) > 60
    whole = sharding.assign_shards(docs, limit=10**9).collect()
    assert {r.shard for r in whole} == {""}
    by_key = defaultdict(set)
    for r in sharding.assign_shards(docs, limit=30_000).collect():
        by_key[r.doc_id].add(r.shard)
    assert max(map(len, by_key.values())) == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_every_row_once_and_whole(spark, workdir):
    rows = [(i % 300, "x" * (i % 40), f"own {i}", i) for i in range(1500)] + [(7, "hot" * 10, "copy", 0)] * 400 + [(None, None, None, None), (9, "y" * 5000, "long", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, hash int").repartition(3)
    path = f"{workdir}/shards"
    sharding.write_shards(docs, path, limit=1000)
    back = sharding.read_shards(spark, path, docs.schema)
    assert back.select("row.*").exceptAll(docs).count() == 0 and back.count() == len(rows)
    sizes, counts = defaultdict(int), defaultdict(int)
    for r in back.collect():
        sizes[r["shard"]] += len(r["row"]["text"] or "")
        counts[r["shard"]] += 1
    assert len(sizes) > 30 and all(n <= 1000 or counts[s] == 1 for s, n in sizes.items())
    sharding.write_shards(docs.limit(0), f"{workdir}/none")
    assert sharding.read_shards(spark, f"{workdir}/none", docs.schema).count() == 0


def test_one_shard_has_an_empty_prefix(spark, workdir):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "")], "doc_id long, text string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    assert sorted(map(tuple, sharding.document_shards(spark, workdir).collect())) == [(1, 1, "", 2), (1, 1, "", 2), (2, 0, "", 2)]
