"""Scores texts with a hierarchical Pitman-Yor language model of the corpus itself.

Every word is a customer in the restaurant of its context, which is the word before it. The customers'
tables are in turn customers of a root restaurant that all contexts share. Gibbs sweeps seat all customers
anew, given the tables that the sweep before left; predictive probabilities are averaged over the last sweeps.

Words are counted once for each block of text, and the counts travel as arrays to buckets by word. So no
word is a burden to one task however frequent it is, and all restaurants' customers of one word meet in
one bucket. The restaurants' totals lie in a table of parts by context. Buckets and parts agree once on the
order of their contexts; after a sweep each bucket sends only its numbers of tables to the parts, which add
them up and send back the totals. Only the number of all tables is collected. Random draws depend on bucket
and sweep alone, so a lost task is repeated exactly. Tables that no later step reads are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.llm.saving import Stored
from beatlab.llm.words import hash_words, slices

#: Discount and strength of the context restaurants and of the root.
DISCOUNT, STRENGTH = 0.8, 1.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.5, 10.0
#: Gibbs sweeps, and how many of the last are averaged.
SWEEPS, AVERAGED = 5, 3
SEED = 3
#: Words of a block: what a task counts before it sends the counts on.
BLOCK_WORDS = 2_500_000
#: Counts are merged one share of the buckets after another, so that only a share is on its way at a time.
SHARES = 4
#: The end of a text as a word; also the context of the next text's first word.
END = np.uint64(0x0E2D0E2D0E2D0E2D)


def _pack(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def _pack_words(words: np.ndarray) -> bytes:
    """Word hashes as the distinct ones and each one's place among them."""
    distinct, place = np.unique(words, return_inverse=True)
    first = _pack(distinct)
    return len(first).to_bytes(4, "little") + first + _pack(place.reshape(-1).astype(np.uint32))


def _unpack_words(data: bytes) -> np.ndarray:
    end = 4 + int.from_bytes(data[:4], "little")
    return _unpack(data[4:end], np.uint64)[_unpack(data[end:], np.uint32)]


def _small(values: np.ndarray) -> bytes:
    return _pack(values.astype(np.uint32))


def _numbers(data: bytes) -> np.ndarray:
    return _unpack(data, np.uint32).astype(np.int64)


def _rising(values: np.ndarray) -> bytes:
    """Numbers in rising order, as steps."""
    return _small(np.diff(values, prepend=0))


def _risen(data: bytes) -> np.ndarray:
    return np.cumsum(_numbers(data))


def cuts(hashes: np.ndarray, n: int) -> np.ndarray:
    """Where sorted hashes are cut into n ranges of equal width: the buckets of words, or the parts of contexts."""
    return np.searchsorted(((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32), np.arange(n + 1, dtype=np.uint64))


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    fields = [part.split(" ", 1) for part in schema.split(", ")]
    return pa.table({name: pa.array([row[i] for row in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


#: The share of a row that describes texts.
TEXTS = -1
BLOCKS = "share int, block long, bucket int, words binary, contexts binary, counts binary, docs binary, learns binary, lengths binary, places binary"


def count_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Counts each block's pairs of context and word.

    docs: doc_id, text, and learn (whether the model may learn from the text). A block's pairs are sorted by word
    and context. It gives one row for each bucket (words, contexts, and counts in texts to learn from) and one of
    share TEXTS that describes its texts, with each word's pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        held: list[tuple[np.ndarray, ...]] = []

        def counted() -> pa.RecordBatch:
            ids, empty_id, learn, lengths, words, contexts = (np.concatenate(column) for column in zip(*held, strict=True))
            _, first, place = np.unique(words * np.uint64(0x9E3779B97F4A7C15) + contexts, return_index=True, return_inverse=True)
            words, contexts = words[first], contexts[first]
            order = np.lexsort((contexts, words))
            number = np.empty(len(order), np.uint32)
            number[order] = np.arange(len(order), dtype=np.uint32)
            place, words, contexts = number[place.reshape(-1)], words[order], contexts[order]
            counts = np.bincount(place, weights=np.repeat(learn, lengths), minlength=len(words)).astype(np.uint32)
            rows = [(TEXTS, block, None, None, None, None, _pack(ids), _pack(learn.astype(np.uint8) + 2 * empty_id.astype(np.uint8)), _pack(lengths), _pack(place))]
            for bucket, (a, b) in enumerate(pairwise(cuts(words, buckets))):
                if b > a:
                    rows.append((bucket % SHARES, block, bucket, _pack_words(words[a:b]), _pack_words(contexts[a:b]), _pack(counts[a:b]), *[None] * 4))
            return _table(BLOCKS, rows).combine_chunks().to_batches()[0]

        size = 0
        for batch in batches:
            for part in slices(batch):
                found = hash_words(part["text"])
                lengths = found.counts + 1
                ends = np.cumsum(lengths) - 1
                words = np.empty(int(lengths.sum()), np.uint64)
                inner = np.ones(len(words), bool)
                inner[ends] = False
                words[inner], words[ends] = found.hashes, END
                contexts = np.append(END, words[:-1])
                ids = part["doc_id"]
                held.append((ids.fill_null(0).to_numpy(), np.asarray(ids.is_null()), np.asarray(part["learn"]).astype(bool), lengths, words, contexts))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield counted()
                    held.clear()
                    block, size = block + 1, 0
        if held:
            yield counted()

    return docs.select(F.col("doc_id").cast("long"), "text", "learn").mapInArrow(run, BLOCKS)


def merge_counts(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs, sorted by word and context, with their summed counts; and the place of each given pair among them."""
    order = np.lexsort((contexts, words))
    w, u = words[order], contexts[order]
    new = np.ones(len(w), bool)
    new[1:] = (w[1:] != w[:-1]) | (u[1:] != u[:-1])
    place = np.empty(len(w), np.int64)
    place[order] = np.cumsum(new) - 1
    return w[new], u[new], np.bincount(place, counts).astype(np.int64), place


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that so many customers of one dish take, seated one after another.

    The first opens a table. Another opens one with odds `opening` against the customers seated so far less
    the discount for each table. From the 20th on, a twentieth of those seated come at a time.
    """
    tables = np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    seated, own = np.ones(len(left), np.int64), tables[left].copy()
    while len(left):
        step = np.minimum(np.maximum(seated // 20, 1), customers[left] - seated)
        own = own + rng.binomial(step, opening[left] / (opening[left] + seated - discount * own))
        seated = seated + step
        tables[left] = own
        more = seated < customers[left]
        left, seated, own = left[more], seated[more], own[more]
    return tables


class Bucket:
    """The tables of the bucket's words, seated anew sweep by sweep; at the start one for each pair and each word.

    A pair with one customer has one table for good, so of those only the number for each word is held.
    singles, sizes: for each word its pairs with one customer and with more. counts: customers of the latter.
    """

    def __init__(self, bucket: int, singles: np.ndarray, sizes: np.ndarray, counts: np.ndarray):
        self.bucket, self.singles, self.counts = bucket, singles.astype(np.int64), counts.astype(np.int64)
        self.word_of = np.repeat(np.arange(len(sizes)), sizes)
        self.tables = np.ones(len(counts), np.int64)
        self.root_tables = np.ones(len(sizes), np.int64)

    def customers(self) -> np.ndarray:
        """Each word's customers in the root: its tables in all contexts."""
        return self.singles + np.bincount(self.word_of, self.tables, len(self.singles)).astype(np.int64)

    def sums(self) -> np.ndarray:
        """Tables in all contexts, and in the root."""
        return np.array([self.customers().sum(), self.root_tables.sum()], float)

    def root(self, sums: np.ndarray, types: int) -> np.ndarray:
        """Root probability of each word; sums: those of all buckets."""
        return (self.customers() - ROOT_DISCOUNT * self.root_tables) / (ROOT_STRENGTH + sums[0]) + unseen(sums, types)

    def sweep(self, number: int, totals: np.ndarray, sums: np.ndarray, types: int) -> None:
        """totals: for each pair the tables in its context's restaurant."""
        rng = np.random.default_rng([SEED, self.bucket, number])
        opening = (STRENGTH + DISCOUNT * totals) * self.root(sums, types)[self.word_of]
        self.tables = seat(self.counts, opening, DISCOUNT, rng)
        root_opening = np.full(len(self.singles), (ROOT_STRENGTH + ROOT_DISCOUNT * sums[1]) / (types + 1))
        self.root_tables = seat(self.customers(), root_opening, ROOT_DISCOUNT, rng)


def unseen(sums: np.ndarray, types: int) -> float:
    """Root probability of a word that no text to learn from has."""
    return (ROOT_STRENGTH + ROOT_DISCOUNT * sums[1]) / (ROOT_STRENGTH + sums[0]) / (types + 1)


def word_pairs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a Bucket holds of pairs sorted by word: singles, sizes and counts."""
    _, word_of = np.unique(words, return_inverse=True)
    n = int(word_of.max()) + 1 if len(words) else 0
    return np.bincount(word_of[counts == 1], minlength=n), np.bincount(word_of[counts > 1], minlength=n), counts[counts > 1]


def probabilities(pairs: tuple[np.ndarray, np.ndarray, np.ndarray], sweeps: list[tuple[Bucket, np.ndarray, np.ndarray]], types: int, customers: np.ndarray, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Predictive probability of each word in its context, averaged over the sweeps, and the word's count.

    pairs: words, contexts and counts learnt, sorted. sweeps: for each the bucket, the sums of all buckets, and
    the tables in the restaurant of each asked context; customers: those in it.
    """
    learnt, before, counts = pairs
    found, own = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    if len(learnt):
        distinct, first, word_of = np.unique(learnt, return_index=True, return_inverse=True)
        places, place_of = np.unique(before, return_inverse=True)
        at = np.minimum(np.searchsorted(distinct, words), len(distinct) - 1)
        place = np.minimum(np.searchsorted(places, contexts), len(places) - 1)
        known = distinct[at] == words
        found = np.where(known, np.add.reduceat(counts, first)[at], 0)
        keys, key = word_of * len(places) + place_of, at * len(places) + place
        pair = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        own = known & (places[place] == contexts) & (keys[pair] == key)
    out = np.zeros(len(words))
    for model, sums, totals in sweeps:
        root, seated = np.full(len(words), unseen(sums, types)), np.zeros(len(words))
        if len(learnt):
            root = np.where(known, model.root(sums, types)[at], root)
            tables = np.ones(len(learnt))
            tables[counts > 1] = model.tables
            seated = np.where(own, counts[pair] - DISCOUNT * tables[pair], 0)
        out += (seated + (STRENGTH + DISCOUNT * totals) * root) / (STRENGTH + customers)
    return out / len(sweeps), found


#: Arrays of a bucket, of a part of the context table, or on their way from one to the other.
PARCELS = "kind int, bucket int, part int, data array<binary>"
#: What a bucket seats; what it needs to answer for its pairs; contexts on their way to the parts.
MODEL, PAIRS, ASKED = 0, 1, 2
#: A part's restaurants; where each bucket's contexts lie in them.
RESTAURANTS, PLACES = 3, 4
#: What a sweep left in the buckets, or in the parts; numbers on their way between them.
LEFT, SENT = 5, 6


def _of_kind(table: pa.Table, kind: int) -> list[dict]:
    """The rows of a kind, by part and bucket."""
    return sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: (r["part"], r["bucket"]))


def with_kind(table: Stored, kind: int) -> DataFrame:
    """The rows of a kind, with the column that says so."""
    return table.read(kind).select(F.lit(kind).alias("kind"), "bucket", "part", "data")


def _joined(rows: list[dict], column: int = 0) -> np.ndarray:
    """What the parts sent to a bucket, in the order of its contexts."""
    return np.concatenate([np.zeros(0, np.int64), *(_numbers(r["data"][column]) for r in rows)])


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    docs: doc_id, text, learn (boolean: whether the model learns from the row; null is no); others are
    ignored. A text's tokens are its words, with A-Z as a-z, and one end. n_known: tokens that texts to learn
    from have. train_tokens: all tokens of those texts. base_score: log10 probability with one added to each
    token's count. score: log10 probability by the model. A null text is its end alone. If there is nothing to
    learn from, all words are equally unlikely. Rows that repeat are scored and learnt from each.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    buckets = max(96, docs.rdd.getNumPartitions())
    parts = int(4 * buckets**0.5)  # a vocabulary grows about as the square root of its corpus
    blocks = Stored(count_blocks(docs, buckets), "share")

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        words, contexts, counts = ([unpack(x) for x in table[name].to_pylist()] for name, unpack in (("words", _unpack_words), ("contexts", _unpack_words), ("counts", _numbers)))
        edges = np.cumsum([0, *map(len, words)])
        w, u, c, place = merge_counts(*map(np.concatenate, (words, contexts, counts)))
        every, at = np.unique(u, return_inverse=True)
        several, seat_at = np.unique(at[c > 1], return_inverse=True)  # contexts whose tables can change
        sums = np.array([c.sum(), len(np.unique(w[c > 0]))], float)
        model = [*map(_small, word_pairs(w[c > 0], c[c > 0])), _small(seat_at), _rising(cuts(every[several], parts)), sums.tobytes()]
        pairs = [_rising(np.unique(w, return_inverse=True)[1]), _small(at), _small(c), _pack(table["block"].to_numpy()), *(_rising(place[a:b]) for a, b in pairwise(edges))]
        customers, singles = np.bincount(at, c, len(every)), np.bincount(at[c == 1], minlength=len(every))
        changes = np.isin(np.arange(len(every)), several)
        asked = [(ASKED, bucket, part, [_pack(every[a:b]), _small(customers[a:b]), _small(singles[a:b]), _small(changes[a:b])]) for part, (a, b) in enumerate(pairwise(cuts(every, parts))) if b > a]
        return _table(PARCELS, [(MODEL, bucket, -1, model), (PAIRS, bucket, -1, pairs), *asked])

    merged = []
    for share in range(SHARES):
        merged.append(Stored(blocks.read(share).groupBy("bucket").applyInArrow(merge, PARCELS), "kind"))
        blocks.drop(share)

    def of(kind: int) -> DataFrame:
        return reduce(DataFrame.union, (with_kind(table, kind) for table in merged))

    def collected(table: DataFrame) -> np.ndarray:
        """The sum of the two numbers that end each bucket's row."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(2)
            for batch in batches:
                for data in batch["data"].to_pylist():
                    total += np.frombuffer(data[-1])
            yield pa.RecordBatch.from_arrays([pa.array(total[:1]), pa.array(total[1:])], names=["a", "b"])

        return np.array(table.select("data").mapInArrow(add, "a double, b double").agg(F.coalesce(F.sum("a"), F.lit(0.0)), F.coalesce(F.sum("b"), F.lit(0.0))).first())

    models = of(MODEL)
    tokens, types = map(int, collected(models))

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        """A part's restaurants (customers, single tables, and for each bucket those whose tables it can change), and where all of a bucket's contexts lie."""
        part, rows = key[0].as_py(), _of_kind(table, ASKED)
        contexts, customers, singles, changes = ([unpack(r["data"][i]) for r in rows] for i, unpack in enumerate((lambda x: _unpack(x, np.uint64), _numbers, _numbers, _numbers)))
        every, at = np.unique(np.concatenate(contexts), return_inverse=True)
        totals = [_small(np.bincount(at, np.concatenate(x), len(every))) for x in (customers, singles)]
        places = np.split(at, np.cumsum([len(x) for x in contexts])[:-1])
        senders = _small(np.array([r["bucket"] for r in rows]))
        return _table(PARCELS, [(RESTAURANTS, -1, part, [*totals, senders, *(_rising(x[y > 0]) for x, y in zip(places, changes, strict=True))]), (PLACES, -1, part, [senders, *map(_rising, places)])])

    parted = Stored(of(ASKED).groupBy("part").applyInArrow(gather, PARCELS), "kind")
    for table in merged:
        table.drop(ASKED)
    restaurants, places = (with_kind(parted, kind) for kind in (RESTAURANTS, PLACES))

    def add_tables(part: pa.Table, sent: pa.Table) -> pa.Table:
        """Adds up a part's tables; answers each bucket, and keeps all."""
        key = part["part"][0].as_py()
        _, totals, senders, *changes = part["data"].to_pylist()[0]
        totals, at = _numbers(totals), dict(zip(_numbers(senders).tolist(), map(_risen, changes), strict=True))
        rows = _of_kind(sent, SENT)
        for r in rows:
            totals[at[r["bucket"]]] += _numbers(r["data"][0])
        return _table(PARCELS, [(LEFT, -1, key, [_small(totals)]), *((SENT, r["bucket"], key, [_small(totals[at[r["bucket"]]])]) for r in rows)])

    def model_of(own: list[bytes], bucket: int, left: list[bytes] | None) -> Bucket:
        model = Bucket(bucket, *map(_numbers, own[:3]))
        if left:
            model.tables, model.root_tables = map(_numbers, left[:2])
        return model

    def swept(number: int, sums: np.ndarray | None):
        def run(own: pa.Table, sent: pa.Table) -> pa.Table:
            """Seats the bucket's customers, at first one table for each pair; keeps the tables, and sends their numbers by context."""
            bucket, data = own["bucket"][0].as_py(), _of_kind(own, MODEL)[0]["data"]
            at, edges = _numbers(data[3]), _risen(data[4])
            model = model_of(data, bucket, next((r["data"] for r in _of_kind(own, LEFT)), None))
            if number:
                model.sweep(number, _joined(_of_kind(sent, SENT))[at], sums, types)
            tables = np.bincount(at, model.tables, edges[-1])
            left = (LEFT, bucket, -1, [_small(model.tables), _small(model.root_tables), model.sums().tobytes()])
            return _table(PARCELS, [left, *((SENT, bucket, part, [_small(tables[a:b])]) for part, (a, b) in enumerate(pairwise(edges)) if b > a)])

        return run

    seated, answered, sums = [], [], []
    for number in range(SWEEPS + 1):
        own, sent = models, models.limit(0)
        if number:
            own, sent = models.union(with_kind(seated[-1], LEFT)), with_kind(answered[-1], SENT)
        run = swept(number, sums[-1] if sums else None)
        seated.append(Stored(own.groupBy("bucket").cogroup(sent.groupBy("bucket")).applyInArrow(run, PARCELS), "kind"))
        sums.append(collected(seated[-1].read(LEFT)))
        answered.append(Stored(restaurants.groupBy("part").cogroup(with_kind(seated[-1], SENT).groupBy("part")).applyInArrow(add_tables, PARCELS), "kind"))
    last = range(SWEEPS - AVERAGED + 1, SWEEPS + 1)

    def numbered(tables: list[Stored]) -> list[DataFrame]:
        """What each of the last sweeps left, as kinds from -1 down."""
        return [tables[n].read(LEFT).select(F.lit(-n).alias("kind"), "bucket", "part", "data") for n in last]

    def look_up(key: tuple, table: pa.Table) -> pa.Table:
        """For all contexts of each bucket the customers, and the tables after each of the last sweeps."""
        customers = _of_kind(table, RESTAURANTS)[0]["data"][0]
        columns = [_numbers(x) for x in (customers, *(_of_kind(table, -n)[0]["data"][0] for n in last))]
        senders, *places = _of_kind(table, PLACES)[0]["data"]
        return _table(PARCELS, [(SENT, bucket, key[0].as_py(), [_small(column[at]) for column in columns]) for bucket, at in zip(_numbers(senders).tolist(), map(_risen, places), strict=True)])

    known = reduce(DataFrame.union, [restaurants, places, *numbered(answered)]).groupBy("part").applyInArrow(look_up, PARCELS)
    answer_schema = "block long, bucket int, chances binary, known binary"

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        """Chance and count of each block's pairs."""
        bucket, own, looked_up = key[0].as_py(), _of_kind(table, MODEL)[0]["data"], _of_kind(table, SENT)
        words, contexts, counts, blocks, *places = _of_kind(table, PAIRS)[0]["data"]
        words, contexts, counts = _risen(words), _numbers(contexts), _numbers(counts)
        customers, *tables = (_joined(looked_up, i)[contexts] for i in range(AVERAGED + 1))
        sweeps = [(model_of(own, bucket, _of_kind(table, -n)[0]["data"]), sums[n], total) for n, total in zip(last, tables, strict=True)]
        learnt = tuple(x[counts > 0] for x in (words, contexts, counts))
        chances, found = probabilities(learnt, sweeps, types, customers, words, contexts)
        return _table(answer_schema, [(block, bucket, _pack(chances[at].astype(np.float32)), _small(found[at])) for block, at in zip(_unpack(blocks, np.int64).tolist(), map(_risen, places), strict=True)])

    answers = Stored(reduce(DataFrame.union, [known, models, of(PAIRS), *numbered(seated)]).groupBy("bucket").applyInArrow(answer, answer_schema))
    for table in (*merged, parted, *seated, *answered):
        table.drop()

    result_schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, learn boolean"

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        text = texts.to_pylist()[0]
        ids, flags, lengths, places = (_unpack(text[name], kind) for name, kind in (("docs", np.int64), ("learns", np.uint8), ("lengths", np.int64), ("places", np.uint32)))
        answers = answers.sort_by("bucket")
        chance = np.log10(np.concatenate([_unpack(x, np.float32) for x in answers["chances"].to_pylist()]).astype(float))
        count = np.concatenate([_numbers(x) for x in answers["known"].to_pylist()])
        starts = np.cumsum(lengths) - lengths
        add = lambda values: np.add.reduceat(values[places], starts)
        base = np.log10((count + 1) / (tokens + types + 1))
        found = [pa.array(ids, mask=flags >= 2), pa.array(lengths), pa.array(add((count > 0).astype(np.int64))), pa.array(np.full(len(ids), tokens)), pa.array(add(base)), pa.array(add(chance)), pa.array(flags % 2 == 1)]
        return pa.table(found, names=[part.split()[0] for part in result_schema.split(", ")])

    texts = blocks.read(TEXTS).select("block", "docs", "learns", "lengths", "places")
    return texts.groupBy("block").cogroup(answers.read().groupBy("block")).applyInArrow(add_up, result_schema)


def held_out():
    """Whether a document is held out of learning: a seventh of the ids, by a checksum. A null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document of the folder, by a model that has not seen the held-out ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (~held_out()).alias("learn"))
    return score_texts(docs).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity per token over all rows of `document_scores`, for held-out texts and the others."""
    each = lambda column: F.pow(F.lit(10.0), -F.sum(column) / F.sum("n_tokens"))
    return scores.groupBy("held_out").agg(each("base_score").alias("base_perplexity"), each("score").alias("perplexity"))
