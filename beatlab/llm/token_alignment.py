"""Aligns two tokenizers over a corpus and counts which of their tokens stand for the same bytes.

A byte-level BPE (side A) and a SentencePiece model (side B) cut the same text at different places.
Places where both cut divide a document into groups of tokens that cover the same bytes. Within a
group, every A and B token whose bytes overlap are linked. How often a pair is linked in the whole
corpus tells which A token best stands for a B token, for instance to carry embeddings from one
vocabulary to the other.

Counting works like an external sort, so no table of pairs has to fit into memory:

1. each task gathers the (pair, document) records of a block of documents, sorts them by B id, then A
   id, and writes them as zstandard-packed runs, one for each radix of the B id;
2. the runs of a radix are merged with a heap. Equal pairs meet and are added up; as all pairs of a B id
   follow each other, its highest count is known when the next B id begins. Only the pairs and counts
   of a run travel, never its documents, so a very frequent pair is one entry a block. Where there are
   more runs than one merge takes, merges are merged again;
3. the totals go back to each block in the order of its runs and are added up for its documents.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from beatlab.llm.packing import _byte_of_character, read_tokenizer
from beatlab.llm.saving import saved

#: Links gathered by a task before it writes their runs.
BLOCK_LINKS = 1 << 21
#: Runs of a block, by the low bits of the B id.
RADIXES = 32
#: Runs that one merge takes.
FAN_IN = 256

#: Bytes of text aligned at a time; a longer text is taken alone.
_BYTES = 1 << 20

#: The split pattern of the byte-level BPE vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cuts a text before each single space between words. No token of either side spans such a place.
_PARTS = re.compile(r"\s*\S+(?:(?:\s\s+|[^\S ])\S+)*(?:\s+\Z)?|\s+")


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [zstandard.compress(np.ascontiguousarray(a).tobytes(), 1) for a in arrays]


def _unpack(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


def align_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of two cuts of the same bytes, from the byte offsets where their tokens end.

    Returns the A index and the B index of each link, whether a group ends with it, and the byte offset of
    its end. Between two neighbouring ends of either side lies exactly one link.
    """
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    both = np.append(ends[1:] == ends[:-1], False)
    ends, last = ends[~both], both[np.flatnonzero(~both) - 1]
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), last, ends


class Aligner:
    """Aligns texts part by part; a part begins with its space. What a part gives is kept for the next time
    it comes, up to a bound: its A and B tokens (as one number, see ``_COUNTS``), its groups as text, and its
    links as unsigned 64-bit numbers, B id above A id."""

    KEPT, LONGEST = 300_000, 48
    #: Characters of new parts that are encoded in one go.
    CHUNK = 1 << 16
    _COUNTS = 1 << 40

    def __init__(self, a_tokenizer: str, b_model: bytes):
        import sentencepiece
        import tiktoken

        spec, back = json.loads(a_tokenizer), _byte_of_character()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a_bpe = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_model = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = [self.b_model.id_to_piece(i) for i in range(len(self.b_model))]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        # A piece with a space after another character could span two parts; texts are then taken whole.
        self.whole = any("▁" in p.lstrip("▁") for p in pieces)
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        # An id as text with what follows it: within its group, and at the end of its side of the group.
        n_a, n_b = range(len(self.a_bytes)), range(len(self.b_bytes))
        self.written = np.array([*(f"{i}," for i in n_a), *(f"{i}|" for i in n_a), *(f"{i}," for i in n_b), *(f"{i};" for i in n_b)], object)
        self.known: dict[str, tuple[int, str, bytes] | None] = {}

    def _learn(self, parts: list[str]) -> dict[str, tuple[int, str, bytes] | None]:
        """Alignments of the parts, encoded as one text; None for a part whose bytes a side does not give back."""
        text = "".join(parts)
        a_ids, b_ids = np.array(self.a_bpe.encode_ordinary(text)), np.array(self.b_model.encode(text[1:]))
        data = text.encode()
        if not b"".join(map(self.a_bytes.__getitem__, a_ids)) == b"".join(map(self.b_bytes.__getitem__, b_ids)) == data:
            if len(parts) == 1:
                return {text: None}
            half = len(parts) // 2
            return self._learn(parts[:half]) | self._learn(parts[half:])
        part_ends = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in parts])
        a_ends, b_ends = np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids])
        a, b, last, ends = align_ends(a_ends, b_ends)
        links = (b_ids[b].astype(np.uint64) << np.uint64(32)) | a_ids[a].astype(np.uint64)
        # All tokens by group, side A first, each written with what follows it.
        stops_a, stops_b = a[last], b[last]
        ends_a, ends_b = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        ends_a[stops_a] = ends_b[stops_b] = 1
        group = np.concatenate([2 * (np.cumsum(ends_a) - ends_a), 2 * (np.cumsum(ends_b) - ends_b) + 1])
        n_a, n_b = len(self.a_bytes), len(self.b_bytes)
        written = self.written[np.concatenate([a_ids + n_a * ends_a, 2 * n_a + b_ids + n_b * ends_b])[np.argsort(group, kind="stable")]].tolist()
        to_a, to_b = np.searchsorted(a_ends, part_ends) + 1, np.searchsorted(b_ends, part_ends) + 1
        to_link = np.searchsorted(ends, part_ends) + 1
        found, data, from_a, from_b, from_link = {}, links.tobytes(), 0, 0, 0
        for part, end_a, end_b, end_link in zip(parts, to_a.tolist(), to_b.tolist(), to_link.tolist(), strict=True):
            counts = (end_a - from_a) * self._COUNTS + end_b - from_b
            found[part] = counts, "".join(written[from_a + from_b : end_a + end_b]), data[8 * from_link : 8 * end_link]
            from_a, from_b, from_link = end_a, end_b, end_link
        return found

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """Number of A tokens, B tokens and groups, the groups as text, and the links of each whole text."""
        cut = [([" " + t] if self.whole else _PARTS.findall(" " + t)) if t else [] for t in texts]
        if len(self.known) > self.KEPT:
            self.known = {}
        # A part with white space at its end closes its text; each is encoded alone, as a space follows in no other.
        new, chunk, size = dict.fromkeys(p for parts in cut for p in parts if p not in self.known), [], 0
        long = {}
        for part in new:
            into = self.known if len(part) <= self.LONGEST else long
            if part[-1].isspace() or len(part) > self.LONGEST:
                into.update(self._learn([part]))
                continue
            chunk.append(part)
            size += len(part)
            if size >= self.CHUNK:
                self.known.update(self._learn(chunk))
                chunk, size = [], 0
        if chunk:
            self.known.update(self._learn(chunk))
        out = []
        for parts in cut:
            found = [long[p] if p in long else self.known[p] for p in parts] if long else [self.known[p] for p in parts]
            if not found or None in found:
                out.append((0, 0, 0, "", np.empty(0, np.uint64)))
                continue
            counts, groups, links = zip(*found, strict=True)
            groups = "".join(groups)
            n_a, n_b = divmod(sum(counts), self._COUNTS)
            out.append((n_a, n_b, groups.count(";"), groups[:-1], np.frombuffer(b"".join(links), np.uint64)))
        return out


_RUNS = "radix int, pairs binary, counts binary, documents binary, times binary, lengths binary"


def _runs(links: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    """Sorts the (pair, document) records of a block's documents and packs them, one run for each radix."""
    pairs, pair = np.unique(np.concatenate(links), return_inverse=True)
    records = pair.astype(np.int64) * len(links) + np.repeat(np.arange(len(links)), [len(x) for x in links])
    records, times = np.unique(records, return_counts=True)
    pair, document = np.divmod(records, len(links))
    radix = ((pairs >> np.uint64(32)) % np.uint64(RADIXES)).astype(np.int64)
    for r in np.unique(radix).tolist():
        mine, held = radix == r, radix[pair] == r
        lengths = np.bincount(pair[held], minlength=len(pairs))[mine]
        counts = np.bincount(pair[held], weights=times[held], minlength=len(pairs))[mine]
        yield r, _pack(pairs[mine], counts.astype("<i8"), document[held].astype("<u4"), times[held].astype("<u4"), lengths.astype("<u4"))


def _aligned_blocks(docs: DataFrame, a_tokenizer: str, b_model: bytes, block_links: int) -> DataFrame:
    """One row a document with its place in its block, and one row for each run of a block."""
    keys = docs.drop("text").schema
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("place", T.IntegerType()), *keys])
    for field in T._parse_datatype_string(f"n_a long, n_b long, n_groups long, n_links long, groups string, {_RUNS}"):
        schema.add(field)
    shared = docs.sparkSession.sparkContext.broadcast((a_tokenizer, b_model))
    arrow = to_arrow_schema(schema)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        block, links, held = TaskContext.get().partitionId() << 32, [], 0

        def rows(n: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
            columns["block"] = pa.repeat(pa.scalar(block, pa.int64()), n)
            return pa.RecordBatch.from_arrays(
                [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in arrow], schema=arrow
            )

        def runs() -> Iterator[pa.RecordBatch]:
            for radix, packed in _runs(links):
                yield rows(1, dict(zip(_RUNS.replace(",", "").split()[::2], [pa.array([radix]), *(pa.array([p]) for p in packed)], strict=True)))

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                part = batch.slice(start, max(1, int(np.searchsorted(sizes, before + _BYTES, "right")) - start))
                start += part.num_rows
                found = aligner.align(part.column("text").to_pylist())
                columns = dict(zip(keys.names, (part.column(k) for k in keys.names), strict=True))
                for name, values in zip(("n_a", "n_b", "n_groups", "groups", "n_links"), zip(*found, strict=True), strict=True):
                    columns[name] = pa.array([len(v) for v in values] if name == "n_links" else values)
                columns["place"] = pa.array(range(len(links), len(links) + len(found)), pa.int32())
                yield rows(len(found), columns)
                links += [f[-1] for f in found]
                held += sum(len(f[-1]) for f in found)
                if held >= block_links:
                    yield from runs()
                    block, links, held = block + 1, [], 0
        if held:
            yield from runs()

    return docs.mapInArrow(align_partition, schema)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, list[int]]]:
    """Merges sorted runs of (pair, count): each pair once, in order, with its total and the runs that hold it."""
    entries = [zip(pairs.tolist(), repeat(i), counts.tolist()) for i, (pairs, counts) in enumerate(runs)]
    last, total, holders = None, 0, []
    for pair, run, count in heapq.merge(*entries):
        if pair != last:
            if holders:
                yield last, total, holders
            last, total, holders = pair, 0, []
        total += count
        holders.append(run)
    if holders:
        yield last, total, holders


def _read_runs(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(_unpack(p.as_py(), "<u8"), _unpack(c.as_py(), "<i8")) for p, c in zip(table["pairs"], table["counts"], strict=True)]


def _merge_group(table: pa.Table) -> pa.Table:
    merged = [(pair, total) for pair, total, _ in merge_runs(_read_runs(table))]
    pairs, counts = _pack(np.array([m[0] for m in merged], "<u8"), np.array([m[1] for m in merged], "<i8"))
    first = table.slice(0, 1)
    return pa.table({"radix": first["radix"], "block": first["parent"], "pairs": [pairs], "counts": [counts]})


def _total_group(table: pa.Table) -> pa.Table:
    """Totals of all pairs of a radix, handed to each run in its own order, with the highest total of each pair's B id."""
    runs = _read_runs(table)
    totals, highest = [[] for _ in runs], [[] for _ in runs]
    side, top, waiting = None, 0, []

    def settle() -> None:
        for run in waiting:
            highest[run].append(top)

    for pair, total, holders in merge_runs(runs):
        if pair >> 32 != side:
            settle()
            side, top, waiting = pair >> 32, 0, []
        top = max(top, total)
        waiting += holders
        for run in holders:
            totals[run].append(total)
    settle()
    packed = [_pack(np.array(t, "<i8"), np.array(h, "<i8")) for t, h in zip(totals, highest, strict=True)]
    return pa.table(
        {"radix": table["radix"], "block": table["block"], "totals": [p[0] for p in packed], "highest": [p[1] for p in packed]}
    )


def _hand_down(children: pa.Table, above: pa.Table) -> pa.Table:
    """The totals of a merged run, in the order of each run that went into it."""
    pairs = _unpack(above["pairs"][0].as_py(), "<u8")
    totals, highest = (_unpack(above[c][0].as_py(), "<i8") for c in ("totals", "highest"))
    packed = []
    for child in children["pairs"]:
        at = np.searchsorted(pairs, _unpack(child.as_py(), "<u8"))
        packed.append(_pack(totals[at], highest[at]))
    return pa.table(
        {"radix": children["radix"], "block": children["block"], "totals": [p[0] for p in packed], "highest": [p[1] for p in packed]}
    )


def _totals(runs: DataFrame, n_blocks: int, fan_in: int) -> DataFrame:
    """Corpus-wide totals for each run (radix, block), merging at most about ``fan_in`` runs at a time."""
    schema = "radix int, block long, totals binary, highest binary"
    if n_blocks <= fan_in:
        return runs.groupBy("radix").applyInArrow(_total_group, schema)
    parents = -(-n_blocks // fan_in)
    children = runs.withColumn("parent", F.pmod(F.xxhash64("block"), F.lit(parents)))
    merged = saved(children.groupBy("radix", "parent").applyInArrow(_merge_group, "radix int, block long, pairs binary, counts binary"))
    above = merged.select("radix", "block", "pairs").join(_totals(merged, parents, fan_in), ["radix", "block"]).withColumnRenamed("block", "parent")
    return children.groupBy("radix", "parent").cogroup(above.groupBy("radix", "parent")).applyInArrow(_hand_down, schema)


def _sum_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Adds the totals of a block's pairs up for each of its documents."""
    docs = rows.filter(pc.is_valid(rows["place"])).sort_by("place")
    n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    by_radix = {t["radix"]: t for t in totals.to_pylist()}
    for run in rows.filter(pc.is_valid(rows["radix"])).select(["radix", "documents", "times", "lengths"]).to_pylist():
        document, times, lengths = (_unpack(run[c], "<u4").astype(np.int64) for c in ("documents", "times", "lengths"))
        total, highest = (_unpack(by_radix[run["radix"]][c], "<i8") for c in ("totals", "highest"))
        np.add.at(count_sum, document, times * np.repeat(total, lengths))
        np.add.at(n_best, document, times * np.repeat(total == highest, lengths))
    docs = docs.drop_columns(["block", "place", "radix", "documents", "times", "lengths"])
    return docs.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


def align_tokenizers(
    docs: DataFrame,
    a_tokenizer: str,
    b_model: bytes,
    derived: dict[str, Column] | None = None,
    fan_in: int = FAN_IN,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Aligns the tokens of both sides in every ``text`` and counts their links over all documents.

    ``docs`` has a column ``text``; its other columns are passed on, but those with the name of an added
    one are replaced. Added: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (tokens of both sides, groups,
    links), ``groups`` (``a1,a2|b1;a3|b2``: ids of A, then B, of each group), ``n_best`` (links whose
    corpus-wide count is the highest of their B token, ties included) and ``count_sum`` (corpus-wide
    counts, added over the links). ``derived`` columns, computed from these, replace ``groups``, so that
    the long column need not be stored.

    Null and empty texts, and texts whose bytes a side does not give back (a U+2581 in it, which side
    B takes for a space), have no tokens: zeros and empty ``groups``. Repeated rows count each time. An
    empty table gives an empty one. A very long text is aligned whole.
    """
    added = {"n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", *(derived or ["groups"])}
    kept = [c for c in docs.columns if c.lower() not in added | {"text"}]
    docs = docs.select("text", *[F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(kept)])
    blocks = _aligned_blocks(docs, a_tokenizer, b_model, block_links)
    if derived is not None:
        blocks = blocks.withColumns({name: F.when(F.col("place").isNotNull(), column) for name, column in derived.items()}).drop("groups")
    blocks = saved(blocks)
    runs = blocks.where("radix is not null").select("radix", "block", "pairs", "counts")
    totals = _totals(runs, runs.select("block").distinct().count(), fan_in)
    rows = blocks.drop("pairs", "counts")
    fields = [f for f in rows.schema if f.name not in ("block", "place", "radix", "documents", "times", "lengths")]
    schema = T.StructType([*fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    summed = rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_sum_block, schema)
    return summed.withColumnsRenamed({f"kept_{i}": c for i, c in enumerate(kept)})


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the two tokenizers in the folder ``tokenizers`` (TOKENIZER_DIR by default) align in each document,
    with a SHA-256 of its groups."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        b_model = file.read()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokenizers(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
        read_tokenizer(os.path.join(tokenizers, "byte_bpe_50k.json")),
        b_model,
        derived={"groups_sha256": digest},
    )
