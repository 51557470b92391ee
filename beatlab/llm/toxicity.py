"""Toxicity of whole texts by a small bidirectional gated recurrent network.

A text is read in windows that overlap by half. Each word enters as an embedding of the word, if the
vocabulary has it, and the mean embedding of its character trigrams. Two gated recurrent layers read
the window in both directions, attention pools their states, and a logistic unit scores the window.
A text's score is that of its most toxic window, so an insult counts the same in a note and in a book.

The network is trained in NumPy, in one task, on a bounded sample of labelled texts. Labels are of whole texts, so
training takes of each toxic text the window that looks most toxic so far, and of each clean text
that window and another one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlab.llm.words import PUNCTUATION, Words, hash_words, mix, slices

#: Words of a window, and from the start of one to that of the next.
WINDOW, STRIDE = 32, 16
#: Values of a word's and of a trigram's embedding; states of each recurrent layer.
WORD_SIZE, CHARACTER_SIZE, STATES = 8, 8, 8
#: Vocabulary: words that so many of the sampled texts and this share of them have, and rarer ones whose texts' labels are
#: unlikely by chance (log-likelihood ratio against the mean rate of toxic texts), up to a bound.
COMMON_TEXTS, COMMON_SHARE, LEAST_RATIO, VOCABULARY = 5, 0.01, 9.0, 16_384
TRIGRAMS = 4096
#: Bounds of the training sample: clean and toxic texts, and characters taken from each.
TEXTS_PER_LABEL, TEXT_CHARACTERS = (5000, 1500), 4000
STEPS, BATCH, LEARNING_RATE, DECAY, SEED = 500, 128, 0.01, 0.02, 7
#: A text with this score or more counts as toxic.
THRESHOLD = 0.7
#: Windows scored at a time.
SCORED = 2048

PREDICTIONS = "score double, predicted int"


@dataclass
class Reading:
    """The distinct words of a batch of texts and its windows.

    words: vocabulary numbers of the distinct words. trigrams, bounds: those of distinct word i are
    trigrams[bounds[i]:bounds[i+1]]. tokens: distinct words in text order, then one padding entry.
    firsts, lengths: the windows. texts: which text each window is of.
    """

    words: np.ndarray
    trigrams: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def window(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words of the given windows and which places hold one."""
        steps = np.arange(WINDOW)
        there = steps < self.lengths[which, None]
        return np.where(there, self.tokens[np.minimum(self.firsts[which, None] + steps, len(self.tokens) - 1)], len(self.words) - 1), there


def read_texts(texts: pa.Array, vocabulary: np.ndarray) -> Reading:
    """vocabulary: sorted word hashes. Word number 0 is any other word."""
    found: Words = hash_words(texts, PUNCTUATION)
    distinct, first, tokens = np.unique(found.hashes, return_index=True, return_inverse=True)
    at = np.minimum(np.searchsorted(vocabulary, distinct), max(len(vocabulary) - 1, 0))
    known = vocabulary[at] == distinct if len(vocabulary) else np.zeros(len(distinct), bool)
    starts, lengths = found.starts[first], found.ends[first] - found.starts[first]
    bounds = np.concatenate([[0], np.cumsum(np.append(lengths, 1))])  # one trigram around each byte; one for padding
    inside = np.arange(bounds[-2]) + np.repeat(starts - bounds[:-2], lengths)
    middle = found.data[inside].astype(np.uint64)
    middle[(middle >= 65) & (middle <= 90)] += np.uint64(32)
    before, after = np.zeros_like(middle), np.zeros_like(middle)
    before[1:], after[:-1] = middle[:-1], middle[1:]
    before[bounds[:-2]] = 0
    after[bounds[1:-1] - 1] = 0
    trigrams = mix((before << np.uint64(16)) | (middle << np.uint64(8)) | after) % np.uint64(TRIGRAMS)
    counts = found.counts
    windows = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    of = np.repeat(np.arange(len(counts)), windows)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    return Reading(
        np.append(np.where(known, at + 1, 0), 0),
        np.append(trigrams.astype(np.int64), 0),
        bounds,
        np.append(tokens.reshape(-1), len(distinct)),
        found.offsets[:-1][of] + nth * STRIDE,
        np.minimum(counts[of] - nth * STRIDE, WINDOW),
        of,
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """The recurrent network: parameters by name, scoring, and gradients."""

    def __init__(self, words: int):
        rng = np.random.default_rng(SEED)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        h = STATES
        self.p = {
            "words": draw(0.1, words + 1, WORD_SIZE),
            "trigrams": draw(0.1, TRIGRAMS, CHARACTER_SIZE),
            "inputs": draw(0.3, WORD_SIZE + CHARACTER_SIZE, 6 * h),
            "bias": np.zeros(6 * h, np.float32),
            "forward": draw(0.3, h, 3 * h),
            "backward": draw(0.3, h, 3 * h),
            "attention": draw(0.1, 2 * h),
            "output": draw(0.3, 2 * h),
            "offset": np.zeros(1, np.float32),
        }

    def embed(self, reading: Reading) -> np.ndarray:
        """Word and mean trigram embedding of each distinct word."""
        sums = np.add.reduceat(self.p["trigrams"][reading.trigrams], reading.bounds[:-1], axis=0)
        return np.concatenate([self.p["words"][reading.words], sums / np.diff(reading.bounds)[:, None].astype(np.float32)], axis=1)

    def gates(self, embedded: np.ndarray) -> np.ndarray:
        return embedded @ self.p["inputs"] + self.p["bias"]

    def states(self, inputs: np.ndarray, there: np.ndarray, name: str, keep: list | None = None) -> np.ndarray:
        """States of one direction: inputs (time, window, 3 x states), there (time, window)."""
        h, weights = STATES, self.p[name]
        state = np.zeros((inputs.shape[1], h), np.float32)
        out = np.empty((*inputs.shape[:2], h), np.float32)
        for t in range(len(inputs)) if name == "forward" else range(len(inputs) - 1, -1, -1):
            past = state @ weights
            both = _sigmoid(inputs[t, :, : 2 * h] + past[:, : 2 * h])
            new = np.tanh(inputs[t, :, 2 * h :] + both[:, h:] * past[:, 2 * h :])
            after = new + both[:, :h] * (state - new)
            if keep is not None:
                keep.append((t, state, past, both, new))
            state = np.where(there[t, :, None], after, state)
            out[t] = state
        return out

    def pool(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled states, and the windows' logits."""
        looks = np.where(there, states @ self.p["attention"], -1e9)
        weights = np.exp(looks - looks.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        return weights, pooled, pooled @ self.p["output"] + self.p["offset"]

    def score(self, reading: Reading) -> np.ndarray:
        """Toxicity of each window."""
        gates = self.gates(self.embed(reading)).astype(np.float32)
        out = np.empty(len(reading.firsts), np.float32)
        for i in range(0, len(out), SCORED):
            tokens, there = reading.window(np.arange(i, min(i + SCORED, len(out))))
            inputs, there = gates[tokens.T], there.T
            both = [self.states(inputs[:, :, :24], there, "forward"), self.states(inputs[:, :, 24:], there, "backward")]
            out[i : i + SCORED] = _sigmoid(self.pool(np.concatenate(both, axis=2), there)[2])
        return out

    def gradients(self, reading: Reading, which: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of the given windows."""
        p, h = self.p, STATES
        tokens, there = reading.window(which)
        used, tokens = np.unique(tokens, return_inverse=True)
        tokens, there = tokens.reshape(there.shape).T, there.T
        part = _only(reading, used)
        embedded = self.embed(part)
        inputs = self.gates(embedded)[tokens]
        kept: dict[str, list] = {"forward": [], "backward": []}
        both = np.concatenate([self.states(inputs[:, :, : 3 * h], there, "forward", kept["forward"]), self.states(inputs[:, :, 3 * h :], there, "backward", kept["backward"])], axis=2)
        weights, pooled, logits = self.pool(both, there)
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        out = {"output": d_logit @ pooled, "offset": np.array([d_logit.sum()], np.float32)}
        d_pooled = d_logit[:, None] * p["output"]
        d_weights = np.einsum("tbh,bh->tb", both, d_pooled)
        d_looks = weights * (d_weights - (weights * d_weights).sum(0))
        out["attention"] = np.einsum("tb,tbh->h", d_looks, both)
        d_both = weights[:, :, None] * d_pooled + d_looks[:, :, None] * p["attention"]
        d_inputs = np.zeros_like(inputs)
        for name, lo in (("forward", 0), ("backward", h)):
            d_state = np.zeros((len(which), h), np.float32)
            out[name] = np.zeros_like(p[name])
            for t, before, past, gate, new in reversed(kept[name]):
                d_state = d_state + d_both[t, :, lo : lo + h]
                d_after = np.where(there[t, :, None], d_state, 0)
                update, reset = gate[:, :h], gate[:, h:]
                d_new = d_after * (1 - update) * (1 - new * new)
                d_update = d_after * (before - new) * update * (1 - update)
                d_reset = d_new * past[:, 2 * h :] * reset * (1 - reset)
                d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_inputs[t, :, 3 * lo : 3 * lo + 3 * h] = np.concatenate([d_update, d_reset, d_new], axis=1)
                out[name] += before.T @ d_past
                d_state = d_state - d_after + d_after * update + d_past @ p[name].T
        d_gates = np.zeros((len(used), 6 * h), np.float32)
        np.add.at(d_gates, tokens.reshape(-1), d_inputs.reshape(-1, 6 * h))
        out["inputs"], out["bias"] = embedded.T @ d_gates, d_gates.sum(0)
        d_embedded = d_gates @ p["inputs"].T
        out["words"], out["trigrams"] = np.zeros_like(p["words"]), np.zeros_like(p["trigrams"])
        np.add.at(out["words"], part.words, d_embedded[:, :WORD_SIZE])
        sizes = np.diff(part.bounds)
        np.add.at(out["trigrams"], part.trigrams, np.repeat(d_embedded[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
        return out


def _only(reading: Reading, used: np.ndarray) -> Reading:
    """The reading with just the distinct words `used`."""
    sizes = np.diff(reading.bounds)[used]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(bounds[-1]) + np.repeat(reading.bounds[used] - bounds[:-1], sizes)
    return Reading(reading.words[used], reading.trigrams[places], bounds, reading.tokens, reading.firsts, reading.lengths, reading.texts)


def top_windows(reading: Reading, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have a window, and the highest-scoring window of each."""
    order = np.lexsort((-scores, reading.texts))
    texts, first = np.unique(reading.texts[order], return_index=True)
    return texts, order[first]


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray
    network: Network

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """The score of each text: its highest window's, 0 for a text without a word."""
        out = np.zeros(len(texts))
        reading = read_texts(texts, self.vocabulary)
        if len(reading.firsts):
            found, top = top_windows(reading, scores := self.network.score(reading))
            out[found] = scores[top]
        return out


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel | None:
    """Trains on labelled texts; None if they don't have both labels."""
    if len(set(labels.tolist())) < 2:
        return None
    column = pa.array(texts, pa.string())
    found = hash_words(column, PUNCTUATION)
    text_of = np.repeat(np.arange(len(texts)), found.counts)
    once = np.unique(mix(found.hashes + text_of.astype(np.uint64)), return_index=True)[1]  # each word of a text once
    words, at, counts = np.unique(found.hashes[once], return_inverse=True, return_counts=True)
    toxic = np.bincount(at.reshape(-1), weights=labels[text_of[once]], minlength=len(words))
    del found, text_of, once, at
    rate = labels.mean()
    part = lambda n, expected: n * np.log(np.maximum(n, 1e-9) / expected)
    ratio = part(toxic, counts * rate) + part(counts - toxic, counts * (1 - rate))
    telling = ratio >= LEAST_RATIO
    usable = np.flatnonzero(telling | (counts >= max(COMMON_TEXTS, COMMON_SHARE * len(texts))))
    usable = np.sort(usable[np.lexsort((-counts[usable], ~telling[usable]))][:VOCABULARY])
    vocabulary = words[usable]
    model = ToxicityModel(vocabulary, Network(len(vocabulary)))
    reading = read_texts(column, vocabulary)

    # How much likelier a word makes a toxic text: the first choice of windows, and where its embedding starts.
    odds = np.log((toxic + 0.5) / (counts - toxic + 0.5) * (1 - rate) / rate)
    odds = np.concatenate([[0], np.where(telling, odds, 0)[usable]]).astype(np.float32)
    model.network.p["words"][:, 0] += 0.5 * odds
    scores = np.zeros(len(reading.firsts), np.float32)
    for i in range(0, len(scores), SCORED):
        tokens, there = reading.window(np.arange(i, min(i + SCORED, len(scores))))
        scores[i : i + SCORED] = np.where(there, np.maximum(odds[reading.words[tokens]], 0), 0).sum(1)

    rng = np.random.default_rng(SEED)
    mean = {k: np.zeros_like(v) for k, v in model.network.p.items()}
    square = {k: np.zeros_like(v) for k, v in model.network.p.items()}
    step = 0
    while step < STEPS:
        text, top = top_windows(reading, scores)
        other = rng.permutation(len(reading.firsts))
        other = other[labels[reading.texts[other]] == 0][: len(text)]
        chosen = rng.permutation(np.concatenate([top, other]))
        for i in range(0, len(chosen), BATCH):
            step += 1
            which = chosen[i : i + BATCH]
            for k, g in model.network.gradients(reading, which, labels[reading.texts[which]]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                model.network.p[k] *= 1 - LEARNING_RATE * DECAY
                model.network.p[k] -= LEARNING_RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        scores = model.network.score(reading)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Trains on at most TEXTS_PER_LABEL clean and toxic texts and TEXT_CHARACTERS characters of each.

    docs: doc_id and text. labels: doc_id and toxic (0 or 1; null rows are passed over; a document that
    has both counts as toxic). The sample is the ids with the smallest hashes. Returns None if a label is missing.
    """
    labelled = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in enumerate(TEXTS_PER_LABEL))
    chosen = clean.union(toxic)
    pieces = docs.where("text is not null").select("doc_id", F.substring("text", 1, TEXT_CHARACTERS).alias("text"))
    sample = pieces.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            rows = pa.Table.from_batches(parts).sort_by("doc_id")
            model = fit(rows["text"].to_pylist(), rows["toxic"].to_numpy().astype(np.int64))
            learnt = model and (model.vocabulary, model.network.p)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learnt)], pa.binary())], names=["learnt"])

    trained = sample.repartition(1).mapInArrow(train, "learnt binary").first()
    learnt = pickle.loads(trained.learnt) if trained else None
    if learnt is None:
        return None
    model = ToxicityModel(learnt[0], Network(len(learnt[0])))
    model.network.p = learnt[1]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Adds score (0 to 1) and predicted (1 from THRESHOLD on) to every row, judged by `text` alone.

    A null text, or one without a word, scores 0; so does every text if there is no model. Columns of
    docs that have one of the new names are replaced.
    """
    added = [part.split()[0] for part in PREDICTIONS.split(", ")]
    kept = docs.drop(*added)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = model.score_texts(part["text"]) if model else np.zeros(part.num_rows)
                columns = [pa.array(scores, pa.float64()), pa.array((scores >= THRESHOLD).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    return kept.mapInArrow(score, T.StructType([*kept.schema, *T.StructType.fromDDL(PREDICTIONS)]))


def held_out():
    """Whether a document is held out of training: a third of the ids, by a checksum. A null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of the folder; labels of held-out documents are not learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
