"""Packs tokenized documents into training sequences of several context sizes.

Each task packs the documents of its own partition, block by block, so nothing is shuffled and no
task holds more than one block of tokens. Within a block:

1. every document is cut into full windows of the longest context; what remains of it is routed to
   the shortest tier that holds it;
2. the longest tier opens one window for each of its remainders and fills the gap with pieces from
   the shorter tiers, largest first; a piece is cut where it would overrun the window;
3. what is left of each shorter tier is packed end to end into windows of that tier's own size;
4. the sequences are dealt to step groups, long windows first, so that the groups of a block differ
   by at most one window.

Only the last sequence of a partition can be short of its window.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Context sizes, longest first. Each is a power of two, so a full sequence of any tier needs no padding.
TIERS = (1024, 512, 256)
#: Tokens packed at a time by a task.
BLOCK_TOKENS = 1 << 20
#: Tokens of one step group.
STEP_TOKENS = 64 * 1024

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, context_size int, step_group long"
)

#: Splits a text at single spaces between words. No token of a byte-level BPE with the usual split
#: pattern spans such a place, so the parts can be encoded one by one.
_PARTS = re.compile(r"\s*\S+(?:(?:\s\s+|[^\S ])\S+)*(?:\s+\Z)?|\s+")
#: The split pattern of the byte-level BPE vocabularies.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level BPE files write printable bytes as themselves and the others as characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class _Parts(dict):
    """Token ids (little-endian unsigned 32-bit) of text parts seen before; short parts are kept, up to a bound."""

    KEPT, LONGEST = 400_000, 48

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = np.asarray(self.encode(part), "<u4").tobytes()
        if len(part) <= self.LONGEST:
            if len(self) >= self.KEPT:
                self.clear()
            self[part] = ids
        return ids


def byte_bpe_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Text to token ids for a byte-level BPE tokenizer file, with the ids the `tokenizers` library gives.

    The vocabulary and special tokens come from the file; merging is done by `tiktoken`, which is
    several times faster. A special token's string in a text becomes its id, as in `tokenizers`.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    back = _byte_of_character()
    ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    bpe = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    parts = _Parts(lambda part: bpe.encode(part, allowed_special="all"))
    whole = any(re.search(r"\s", token) for token in special)

    def encode(text: str) -> np.ndarray:
        found = [text] if whole else _PARTS.findall(text)
        return np.frombuffer(b"".join(map(parts.__getitem__, found)), "<u4")

    return encode


def pack_lengths(lengths: np.ndarray, tiers: tuple[int, ...] = TIERS) -> tuple[np.ndarray, np.ndarray]:
    """Packs documents of the given lengths.

    Returns pieces, one row each (document, start, length, sequence, offset), and the context size of
    each sequence. Every token lies in exactly one piece; only the last sequence can be short.
    """
    longest = tiers[0]
    pieces: list[tuple[int, int, int, int, int]] = []
    sizes: list[int] = []
    rests: dict[int, list[tuple[int, int, int]]] = {size: [] for size in tiers}  # length, document, start
    for doc, length in enumerate(lengths.tolist()):
        full = length // longest * longest
        for start in range(0, full, longest):
            pieces.append((doc, start, longest, len(sizes), 0))
            sizes.append(longest)
        if rest := length - full:
            rests[min(size for size in tiers if size >= rest)].append((rest, doc, full))
    for pool in rests.values():
        pool.sort(reverse=True)
    shorter = [rests[size] for size in tiers[1:]]

    def fill(size: int, used: int, pools: list[list[tuple[int, int, int]]]) -> int:
        """Fills the open sequence from the pools, largest fitting tier first; cuts the last piece. Returns its tokens."""
        while used < size and (pool := next((p for p in pools if p and p[-1][0] <= size - used), None) or next((p for p in reversed(pools) if p), None)):
            length, doc, start = pool.pop()
            take = min(length, size - used)
            pieces.append((doc, start, take, len(sizes), used))
            used += take
            if take < length:
                pool.append((length - take, doc, start + take))
        return used

    left: list[tuple[int, int, int]] = []
    for length, doc, start in rests[longest]:
        if any(shorter):
            pieces.append((doc, start, length, len(sizes), 0))
            if fill(longest, length, shorter) == longest:
                sizes.append(longest)
                continue
            # The shorter tiers ran out: this sequence is taken up again below.
            while pieces and pieces[-1][3] == len(sizes):
                d, s, n, _, _ = pieces.pop()
                left.append((n, d, s))
        else:
            left.append((length, doc, start))
    carry = left
    for size in tiers:
        pool = carry + (rests[size] if size != longest else [])
        while sum_at_least(pool, size):
            fill(size, 0, [pool])
            sizes.append(size)
        carry = pool
    if carry:
        fill(longest, 0, [carry])
        sizes.append(longest)
    return np.array(pieces, np.int64).reshape(-1, 5), np.array(sizes, np.int64)


def sum_at_least(pool: list[tuple[int, int, int]], size: int) -> bool:
    """Whether the pieces of the pool fill a sequence of this size; reads only as many as that takes."""
    total = 0
    for length, _, _ in reversed(pool):
        total += length
        if total >= size:
            return True
    return False


def step_groups(sizes: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A step group for each sequence: dealt in turn, long windows first, so group totals differ by one window at most."""
    groups = max(1, round(int(sizes.sum()) / step_tokens))
    out = np.empty(len(sizes), np.int64)
    out[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes)) % groups
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int = 0,
    tiers: tuple[int, ...] = TIERS,
    block_tokens: int = BLOCK_TOKENS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Tokenizes `text` of every row and packs all tokens; returns one row for each piece of a document.

    docs: columns doc_id and text; others are ignored. tokenizer_json: the content of a byte-level BPE
    tokenizer file. Each document ends with `end_id`. A null or empty text is that one token. Rows that
    repeat are packed as often as they occur. An empty table gives no rows.

    Columns: doc_id; start, length: the piece within the document's ids; ids_crc32: of the piece's ids as
    little-endian unsigned 32-bit numbers; doc_tokens: ids of the whole document; sequence_id; offset: of
    the piece in its sequence; context_size: the window the sequence is padded to; step_group.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_json)
        end = np.array([end_id], "<u4")
        base = TaskContext.get().partitionId() << 32
        sequences, groups = 0, 0
        held: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, tokens of the document, ids

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequences, groups, held
            pieces, sizes = pack_lengths(np.array([len(ids) for *_, ids in held], np.int64), tiers)
            filled = np.bincount(pieces[:, 3], weights=pieces[:, 2], minlength=len(sizes)).astype(np.int64)
            rest: list[tuple[int | None, int, int, np.ndarray]] = []
            if not last and filled[-1] < sizes[-1]:  # the short sequence is packed with the next block
                for d, s, n, _, _ in pieces[pieces[:, 3] == len(sizes) - 1].tolist():
                    doc_id, start, total, ids = held[d]
                    rest.append((doc_id, start + s, total, ids[s : s + n]))
                pieces, sizes = pieces[pieces[:, 3] < len(sizes) - 1], sizes[:-1]
            step = step_groups(sizes, step_tokens)
            rows = pieces.tolist()
            columns = [
                pa.array([held[d][0] for d, *_ in rows], pa.int64()),
                pa.array([held[d][1] + s for d, s, *_ in rows], pa.int64()),
                pa.array(pieces[:, 2]),
                pa.array([zlib.crc32(held[d][3][s : s + n]) for d, s, n, _, _ in rows], pa.int64()),
                pa.array([held[d][2] for d, *_ in rows], pa.int64()),
                pa.array(base + sequences + pieces[:, 3]),
                pa.array(pieces[:, 4]),
                pa.array(sizes[pieces[:, 3]].astype(np.int32)),
                pa.array(base + groups + step[pieces[:, 3]]),
            ]
            sequences += len(sizes)
            groups += int(step.max(initial=-1)) + 1
            held = rest
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])

        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                held.append((doc_id, 0, len(ids), ids))
                tokens += len(ids)
                if tokens >= block_tokens:
                    yield packed(last=False)
                    tokens = sum(len(ids) for *_, ids in held)
        if held:
            yield packed(last=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_partition, PIECES)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents of the folder packed into sequences of at most 1024 tokens, one row for each piece."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer(tokenizer))


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names.

    Read once where the job starts and sent with the tasks, so executors need no such folder.
    """
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
