"""Quality rules for texts: fixed rules on word statistics, then an isolation forest on all of them.

The fixed rules reject texts that are very short or mostly repeat themselves. An isolation forest
judges the rest: random splits of the statistics set unusual texts apart after few steps. It is grown
on a bounded random sample of the corpus. Labelled rows set the threshold on the path lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlab.llm.words import Words, hash_words, slices, windows

#: Words of a window whose repetition counts.
REPEAT_WINDOW = 5
#: Fixed rules: fewest words, and most words in repeated windows as a percentage.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: The forest: trees, texts that each is grown on, and the seed of the random splits.
TREES, TREE_TEXTS, SEED = 100, 256, 11
#: Bounds of the samples: texts the forest is grown on, and labelled texts that set its threshold.
SAMPLE = 8192
#: Steps between 0 and 1 in which labelled texts are counted by score.
SCORES = 10_000
#: Most good texts, as a share, that the threshold may reject.
GOOD_REJECTED = 0.01

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGITS = np.isin(np.arange(256), range(48, 58))
_STOPS = np.isin(np.arange(256), list(b".,;:!?"))

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FEATURES = (
    "word length", "symbols", "repeated lines", "repeated words", "distinct words", "upper case", "digits", "punctuation", "longest word", "words in a line",
)


@dataclass
class Statistics:
    """counts: the columns of COUNTS for each text. features: shares and means that do not depend on length much."""

    counts: np.ndarray
    features: np.ndarray


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeats(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its text has it at least twice, and whether an earlier place of the text has it."""
    order = np.lexsort((keys, texts))
    same = (keys[order][1:] == keys[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a window found at least twice in it."""
    keys, offsets = windows(words, REPEAT_WINDOW)
    sizes = np.diff(offsets)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    twice, _ = _repeats(keys, texts)
    first = (np.arange(len(keys)) + np.repeat(words.offsets[:-1] - offsets[:-1], sizes))[twice]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + REPEAT_WINDOW, -1)
    return _sums(np.cumsum(edges)[:-1] > 0, words.offsets)


def _lines(data: np.ndarray, bounds: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that equal an earlier one of their text, and all lines with a word, for each text."""
    n_texts = len(bounds) - 1
    if not len(words.hashes):
        return np.zeros(n_texts, np.int64), np.zeros(n_texts, np.int64)
    starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    texts = np.searchsorted(bounds, starts, "right") - 1
    ends = ends - ((data[ends - 1] == 10) & (ends > starts))  # without the line break
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, texts = starts[filled], ends[filled], texts[filled]
    raw = data.tobytes()
    seen: dict[bytes, int] = {}
    keys = np.array([seen.setdefault(raw[a:b], i) for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True))], np.int64)
    _, later = _repeats(keys, texts)
    return np.bincount(texts[later], minlength=n_texts), np.bincount(texts, minlength=n_texts)


def measure(texts: pa.Array) -> Statistics:
    """Statistics of whole texts. A null text has no words and all counts 0."""
    words = hash_words(texts, fold=False)
    data, bounds, n = words.data, words.bounds, words.counts
    letters = (data & 0xC0) != 0x80  # the first byte of each code point
    running = np.concatenate([[0], np.cumsum(letters, dtype=np.int64)])
    lengths = running[words.ends] - running[words.starts]
    edges = np.concatenate([[0], np.cumsum(lengths)])
    chars = np.diff(edges[words.offsets])
    symbols = _sums(_SYMBOLS[data], bounds)
    dup_lines, lines = _lines(data, bounds, words)
    repeated = _repeated_words(words)
    texts_of = np.repeat(np.arange(len(n)), n)
    _, later = _repeats(words.hashes, texts_of)
    longest = np.zeros(len(n))
    np.maximum.at(longest, texts_of, lengths)
    some = np.maximum(n, 1)
    all_chars = np.maximum(chars, 1)
    # The share of distinct words falls with length; against the root of the word count it is level.
    distinct = (n - np.bincount(texts_of[later], minlength=len(n))) / some**0.8
    features = np.stack(
        [
            chars / some, symbols / some, dup_lines / np.maximum(lines, 1), repeated / some, distinct,
            _sums(_UPPER[data], bounds) / all_chars, _sums(_DIGITS[data], bounds) / all_chars,
            _sums(_STOPS[data], bounds) / some, np.log1p(longest), np.log1p(n / np.maximum(lines, 1)),
        ],
        axis=1,
    )
    return Statistics(np.stack([n, chars, symbols, dup_lines, repeated], axis=1).astype(np.int64), features)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """The fixed rules, on the columns of COUNTS."""
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])


def _path_left(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search among n points: what a leaf of n texts adds."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), (n == 2) * 1.0)


class IsolationForest:
    """Random trees as arrays: node i splits on a feature at a value; its children are at left[i] and left[i] + 1."""

    def __init__(self, features: np.ndarray):
        rng = np.random.default_rng(SEED)
        size = min(TREE_TEXTS, len(features))
        self.scale = float(_path_left(size)) or 1.0
        self.trees = [self._grow(features[rng.choice(len(features), size, replace=False)], rng) for _ in range(TREES)] if size else []

    @staticmethod
    def _grow(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        most = int(np.ceil(np.log2(max(len(rows), 2))))
        feature, value, left, length = [-1], [0.0], [0], [0.0]
        todo = [(0, rows, 0)]
        while todo:
            node, part, depth = todo.pop()
            low, high = part.min(0), part.max(0)
            open_ = np.flatnonzero(high > low)
            if depth >= most or len(part) < 2 or not len(open_):
                length[node] = depth + float(_path_left(len(part)))
                continue
            feature[node] = k = int(rng.choice(open_))
            value[node] = at = float(rng.uniform(low[k], high[k]))
            left[node] = len(left)
            below = part[:, k] < at
            for child in (part[below], part[~below]):
                todo.append((len(left), child, depth + 1)) if len(child) else None
                for column, blank in ((feature, -1), (value, 0.0), (left, 0), (length, float(depth + 1))):
                    column.append(blank)
        return np.array(feature), np.array(value), np.array(left), np.array(length)

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; the shorter a text's mean path, the higher."""
        if not self.trees:
            return np.zeros(len(features))
        total = np.zeros(len(features))
        every = np.arange(len(features))
        for feature, value, left, length in self.trees:
            node = np.zeros(len(features), np.int64)
            while (inner := feature[node] >= 0).any():
                step = left[node] + (features[every, np.maximum(feature[node], 0)] >= value[node])
                node = np.where(inner, step, node)
            total += length[node]
        return 2.0 ** (-total / len(self.trees) / self.scale)


def threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score from which on texts are rejected; good, bad: how many labelled texts have each score.

    Of the thresholds that reject at most GOOD_REJECTED of the good texts, the one that rejects the most
    bad texts over good ones; 1.01, which rejects none, without labelled texts of both kinds.
    """
    if not good.sum() or not bad.sum():
        return 1.01
    order = np.argsort(-scores)
    good_share, bad_share = (np.cumsum(x[order]) / x.sum() for x in (good, bad))
    worth = np.where(good_share <= GOOD_REJECTED, bad_share - good_share, 0)
    best = int(np.argmax(worth))
    return float(scores[order][best]) if worth[best] > 0 else 1.01


@dataclass
class QualityModel:
    forest: IsolationForest
    threshold: float


def _measured(docs: DataFrame) -> DataFrame:
    """doc_id with counts and features, for the bounded samples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = measure(part["text"])
                columns = [pa.array(list(x), pa.list_(kind)) for x, kind in ((found.counts, pa.int64()), (found.features, pa.float64()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=["doc_id", "counts", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, counts array<long>, features array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Grows the forest on SAMPLE texts of docs, those with the smallest hashes of their ids, and sets its threshold by all labelled texts.

    docs: doc_id and text. labels: doc_id and quality (1 good, 0 bad; null is passed over; a document that has
    both counts as bad). Only texts that pass the fixed rules count. Scores are rounded down to one of SCORES
    steps, so that the labelled texts reach the driver as so many counts at most.
    """
    sample = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    rows = sorted(_measured(texts).collect(), key=lambda r: r.doc_id)
    counts = np.array([r.counts for r in rows], np.int64).reshape(-1, 5)
    features = np.array([r.features for r in rows], float).reshape(-1, len(FEATURES))
    forest = IsolationForest(features[~base_failed(counts)])

    labelled = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = judge_quality(docs.select(F.col("doc_id").cast("long"), "text"), QualityModel(forest, 1.01)).where("not base_failed")
    steps = judged.select("doc_id", F.floor(F.col("outlier_score") * SCORES).alias("step")).join(labelled, "doc_id")
    found = steps.groupBy("step").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).collect()
    steps, good, bad = (np.array([r[i] for r in found], np.int64) for i in range(3))
    return QualityModel(forest, threshold(steps / SCORES, good, bad))


RESULT = f"{COUNTS}, base_failed boolean, kept boolean, outlier_score double"


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds word statistics, the fixed rules' verdict, the outlier score and `kept` to every row.

    A null or empty text has all counts 0 and fails. Columns of docs that have one of the new names are
    replaced; rows that repeat are judged each.
    """
    added = T.StructType.fromDDL(RESULT)
    kept = docs.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = measure(part["text"])
                failed, scores = base_failed(found.counts), model.forest.score(found.features)
                columns = [*(pa.array(c) for c in found.counts.T), pa.array(failed), pa.array(~failed & (scores < model.threshold)), pa.array(scores)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added.names])

    return kept.mapInArrow(run, T.StructType([*kept.schema, *added]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of every document of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, model).select("doc_id", *T.StructType.fromDDL(RESULT).names)
