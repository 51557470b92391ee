"""SentencePiece encoding and decoding with a unigram model.

Pieces with their log scores lie in a double-array trie over UTF-8 bytes. Of all ways to write a text as
pieces, Viterbi search finds the one with the highest total score. A character that no piece covers is
written as its bytes. Spaces become the marker U+2581, with one more before the text; decoding turns the
markers back and restores every text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "▁"
#: A character outside the vocabulary scores so much below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Parts of texts whose pieces are remembered by each task, and the longest such part.
KEPT_PARTS, KEPT_LENGTH = 300_000, 48

_PARTS = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+")


@dataclass
class Trie:
    """Double-array trie: the child of node s for byte b is t = base[s] + b + 1 if check[t] == s; piece[t] ends there, or -1."""

    base: list[int]
    check: list[int]
    piece: list[int]

    @classmethod
    def build(cls, keys: list[tuple[bytes, int]]) -> Trie:
        """keys: byte strings, not empty, with their piece numbers."""
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for key, number in keys:
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        size = len(children) * 2 + 600
        base, check, piece = [0] * size, [-1] * size, [-1] * size
        check[0] = 0
        todo, first = [(0, 0)], 1
        while todo:
            node, at = todo.pop()
            if not (below := children[node]):
                continue
            low = min(below) + 1
            while first < len(check) - 600 and check[first] >= 0:
                first += 1
            start = max(first - low, 0)
            tries = 0
            while any(check[start + byte + 1] >= 0 for byte in below):
                start, tries = start + 1, tries + 1
                if start + 300 > len(check):
                    for column, blank in ((base, 0), (check, -1), (piece, -1)):
                        column.extend([blank] * len(column))
            if tries > 50:  # so full that later nodes start after it
                first = start + low
            base[at] = start
            for byte, child in below.items():
                check[start + byte + 1] = at
                piece[start + byte + 1] = ends[child]
                todo.append((child, start + byte + 1))
        size = max(i for i, c in enumerate(check) if c >= 0) + 258
        pad = lambda column, blank: (column + [blank] * 258)[:size]
        return cls(pad(base, 0), pad(check, -1), pad(piece, -1))


class Vocabulary:
    """Pieces and their log scores. `byte_ids` holds the pieces <0x00> to <0xFF>."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], control: set[int]):
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        special = control | set(byte_ids)
        usable = [(piece, i) for i, piece in enumerate(pieces) if i not in special and piece]
        self.trie = Trie.build([(piece.encode(), i) for piece, i in usable])
        #: For each node the score of the piece that ends there, if one does.
        self.gain = [scores[i] if i >= 0 else None for i in self.trie.piece]
        self.longest = max((len(piece.encode()) for piece, _ in usable), default=0)
        self.unknown = min((scores[i] for _, i in usable), default=0.0) - UNKNOWN_PENALTY
        #: Whether texts can be cut before each run of markers: no piece goes on from another character into one.
        self.cuttable = not any(MARKER in piece.lstrip(MARKER) for piece, _ in usable)
        self.byte_of = {i: b for b, i in enumerate(byte_ids)}
        self.is_byte = np.isin(np.arange(len(pieces)), byte_ids)

    def search(self, part: str) -> list[int]:
        """The pieces with the highest total score; of equal ones, those that end in the longest piece."""
        data = part.encode()
        n = len(data)
        base, check, gain = self.trie.base, self.trie.check, self.gain
        best, back, ends = [-1e300] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0] = 0.0
        at = 0
        while at < n:
            here, node, end = best[at], 0, at
            for byte in data[at : at + self.longest]:
                after = base[node] + byte + 1
                if check[after] != node:
                    break
                node = after
                end += 1
                if (found := gain[node]) is not None and here + found > best[end]:
                    best[end], back[end], ends[end] = here + found, at, node
            lead = data[at]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            if here + self.unknown > best[at + width]:
                best[at + width], back[at + width], ends[at + width] = here + self.unknown, at, -1
            at += width
        piece = self.trie.piece
        out: list[int] = []
        while n:
            start = back[n]
            out.extend([piece[ends[n]]] if ends[n] >= 0 else [self.byte_ids[b] for b in reversed(data[start:n])])
            n = start
        return out[::-1]


class Codec:
    """Encodes and decodes; pieces of short parts are remembered, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.seen: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.seen.get(part)
        if ids is None:
            ids = np.array(self.vocabulary.search(part), np.int32).tobytes()
            if len(part) <= KEPT_LENGTH:
                if len(self.seen) >= KEPT_PARTS:
                    self.seen.clear()
                self.seen[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of the text; none for an empty one. A marker in the text itself is written as its bytes."""
        if not text:
            return np.zeros(0, np.int32)
        literal = np.array([self.vocabulary.byte_ids[b] for b in MARKER.encode()], np.int32).tobytes()
        out = []
        for i, run in enumerate(text.split(MARKER)):
            marked = run.replace(" ", MARKER) if i else MARKER + run.replace(" ", MARKER)
            out.append(b"".join(map(self._part, _PARTS.findall(marked) if self.vocabulary.cuttable else [marked] if marked else [])))
        return np.frombuffer(literal.join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece numbers."""
        pieces, byte_of = self.vocabulary.pieces, self.vocabulary.byte_of
        if not self.vocabulary.is_byte[ids].any():
            return "".join(map(pieces.__getitem__, ids.tolist())).replace(MARKER, " ")[1:]
        out = [bytes([byte_of[i]]) if i in byte_of else pieces[i].replace(MARKER, " ").encode() for i in ids.tolist()]
        return b"".join(out).decode(errors="replace")[1:]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a SentencePiece model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names.

    A unigram model's scores are log probabilities and are used as they are. A BPE model only ranks its
    pieces; by Zipf's law the piece of rank r gets the log probability -log(r) less a constant.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    every = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in every])
    control = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    normal = np.array([i for i in every if i not in control and not model.is_byte(i)])
    if np.array_equal(np.sort(-scores[normal]), np.arange(len(normal))):  # ranks
        scores = -np.log1p(np.maximum(-scores, 0)) - np.log(np.log(len(normal)) + 0.5772)
    return Vocabulary([model.id_to_piece(i) for i in every], scores.tolist(), byte_ids, control)


ENCODED = "pieces array<int>, n_pieces long, n_bytes long, restored boolean"


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds to every row the pieces of `text`, their number, how many are single bytes, and whether decoding restores the text.

    A null text has null pieces, an empty one none; both count as restored. Columns of docs that have one of
    the new names are replaced.
    """
    added = T.StructType.fromDDL(ENCODED)
    kept = docs.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = batch["text"].to_pylist()
                ids = [None if text is None else codec.encode(text) for text in texts]
                columns = [
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array([0 if i is None else len(i) for i in ids], pa.int64()),
                    pa.array([0 if i is None else int(vocabulary.is_byte[i].sum()) for i in ids], pa.int64()),
                    pa.array([i is None or codec.decode(i) == text for i, text in zip(ids, texts, strict=True)]),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added.names])

    return kept.mapInArrow(run, T.StructType([*kept.schema, *added]))


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds `text`, decoded from the column `pieces`; null where that is null."""
    kept = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            texts = [None if ids is None else codec.decode(np.array(ids, np.int64)) for ids in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("text", T.StringType())]))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder as pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, read_vocabulary()).select("doc_id", *T.StructType.fromDDL(ENCODED).names)
