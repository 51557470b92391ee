"""Finds secrets in all versions of a corpus, scanning each content once for each version of a rule.

A version's content is addressed by its SHA-256, so copies and unchanged versions are one blob. A ledger
on disk lists the blobs scanned so far with the rules applied to them and what they found. A run scans
only blobs that the ledger lacks and, after a rule has changed, only for that rule. Findings are then
joined back to every version (path, document, revision) that has the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.llm.saving import new_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: where ``pattern`` matches and its last group (or the match) has ``least`` characters.

    Raise ``version`` with every change of the pattern, so that contents are scanned again for it.
    """

    kind: str
    version: int
    pattern: str
    least: int = 0
    flags: int = re.ASCII

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Secrets by their surroundings, by their first letters, and by their alphabet.
BASE_RULES = (
    Rule(
        "assign", 1, r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, re.ASCII | re.IGNORECASE
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)
#: Secrets with a form of their own: private keys in PEM files, signed web tokens, access tokens of code hosts.
RULES = (
    *BASE_RULES,
    Rule("pem", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", 1, r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
)

_FINDINGS = "array<struct<start:long,rank:int,end:long,rule:string>>"
_LEDGER = f"blob binary, rules array<string>, findings {_FINDINGS}"


def find_secrets(text: str, rules: Sequence[Rule]) -> list[tuple[str, int, int]]:
    """Rule name, start and end (in characters, end exclusive) of each secret, rule by rule from left to right."""
    found = []
    for rule in rules:
        for match in re.finditer(rule.pattern, text, rule.flags):
            start, end = match.span(match.re.groups)
            if end - start >= rule.least:
                found.append((rule.name, *match.span()))
    return found


def _contents(versions: DataFrame) -> DataFrame:
    """Blob and packed content of each version; a task gives copies of the same content once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, seen = zstandard.ZstdCompressor(1), set()
        for batch in batches:
            new = []
            for i, blob in enumerate(batch.column("blob").to_pylist()):
                if blob not in seen:
                    seen.add(blob)
                    new.append(i)
            batch = batch.take(pa.array(new, pa.int64()))
            packed = [packer.compress(text.as_py().encode()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(packed, pa.binary())], names=["blob", "content"])

    return versions.select("blob", "text").mapInArrow(pack, "blob binary, content binary")


def _scan(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Applies to each blob its pending rules; one ledger row a blob, with or without findings."""
    by_name = {rule.name: (i, rule) for i, rule in enumerate(rules)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = []
            for content, names in zip(batch.column("content"), batch.column("rules").to_pylist(), strict=True):
                text = zstandard.decompress(content.as_py()).decode()
                found = find_secrets(text, [by_name[name][1] for name in names])
                findings.append([{"start": s, "rank": by_name[name][0], "end": e, "rule": name} for name, s, e in found])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("rule", pa.string())]))
            columns = [batch.column("blob"), batch.column("rules"), pa.array(findings, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["blob", "rules", "findings"])

    return pending.mapInArrow(scan, _LEDGER)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Scanned blobs with the rules applied and what they found; empty before the first scan."""
    try:
        return spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def scan_unseen(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scans each content of ``text`` for the rules that the ledger has not seen on it, and adds them there.

    A run that stops halfway adds nothing; the next one scans the same contents. Contents are packed
    before they are dealt by their address, and only those with pending rules are kept.
    """
    known = read_ledger(versions.sparkSession, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("known"))
    everything = F.array(*[F.lit(rule.name) for rule in rules])
    pending = (
        _contents(_addressed(versions))
        .dropDuplicates(["blob"])
        .join(known, "blob", "left")
        .select("blob", "content", F.array_except(everything, F.coalesce("known", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    _scan(pending, rules).write.mode("append").parquet(ledger)


def _addressed(versions: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return versions.select("*", F.unhex(F.sha2(text, 256)).alias("blob")).withColumn("text", text)


def find_in_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scans what is new in ``text`` and gives each version its findings.

    The column ``text`` is replaced by ``blob`` (the content's SHA-256) and ``findings``: start, rank of the
    rule in ``rules``, end (in characters, exclusive) and rule, from left to right. Columns of these two
    names are replaced. A null text counts as empty and has no findings; repeated rows have the same ones;
    an empty table gives an empty one; a very long text is scanned whole.
    """
    versions = versions.drop("blob", "findings")
    scan_unseen(versions, ledger, rules)
    current = [rule.name for rule in rules]
    found = (
        read_ledger(versions.sparkSession, ledger)
        .select("blob", F.explode("findings").alias("finding"))
        .where(F.col("finding.rule").isin(current))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set("finding")).alias("findings"))
    )
    return (
        _addressed(versions)
        .drop("text")
        .join(found, "blob", "left")
        .select(*[c for c in versions.columns if c != "text"], "blob", F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings"))
    )


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document, by kind and place. ``ledger`` names the ledger of earlier runs; without
    one, everything is scanned."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_in_versions(docs, ledger or new_path(spark))
    base = F.filter("findings", lambda x: x["rank"] < len(BASE_RULES))

    def places(findings):
        return F.concat_ws(",", F.transform(findings, lambda x: F.concat_ws(":", F.substring_index(x["rule"], "@", 1), x["start"], x["end"])))

    def count(kind: str):
        return F.size(F.filter("findings", lambda x: F.substring_index(x["rule"], "@", 1) == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(places(base), 256).alias("base_sha256"), places(F.col("findings")).alias("spans")
    )
