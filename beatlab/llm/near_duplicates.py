"""Groups of texts that share almost all their word shingles, found with an LSH forest.

Each text is a set of 5-word shingles; two are linked if their sets' Jaccard similarity reaches the
threshold. Texts with equal sets are one node from the start, however many there are. For the rest:

1. A MinHash signature gives every set several sort orders: the signature read from a different place.
   Sets that agree in an order's first values share a region; only regions of two or more sets go on.
2. Each order is range-partitioned and sorted as a whole, so a region of any size spreads over tasks.
   The sets with the longest common prefixes are then next to each other: in a small region that is all
   of it, in a crowded one only the deeper matches.
3. Candidates are confirmed on the full sets, a few orders at a time. A pass tries only pairs that would join
   two groups, so many near copies cost little more than one candidate each: closest neighbours, and each
   member of a region with the region's best-linked set, which finds the original of many copies that are
   unlike each other.
4. A pass without a new link is followed by one that tries all neighbours that lie in different groups, not
   only the closest. Passes end when that one finds nothing either. Groups are connected components, by
   alternating star steps.
5. In regions with more sets than a set has neighbours, links may still lie farther apart. An exact search
   over all sets of such regions finds every link left between groups: two sets that are similar enough share
   one of their rarest shingles.

Candidates, links and groups stay in tables; only counts of shingles, in a fixed number of shares, are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlab.llm.saving import saved
from beatlab.llm.words import Words, hash_words, mix, slices, windows

#: Words of a shingle, and the least similarity of a link in percent.
SHINGLE, SIMILARITY = 5, 80
#: Sort orders, and signature values of each. Two sets meet in an order if they agree in its first MEET
#: values: at a similarity of 0.8 they miss all 24 orders once in 20,000 times.
ORDERS, VALUES, MEET = 24, 6, 5
#: Sets on either side in an order that a set is compared with, and how many of them, the closest that are
#: not in its group yet, it tries in each order: in the first passes and in later ones. A closing pass tries all.
NEIGHBOURS, CLOSEST_FIRST, CLOSEST_LATER = 24, 1, 4
#: Orders that the first passes look at, and whether for closest neighbours or for each region's best-linked set.
FIRST_PASSES = ((2, True), (8, False))
#: The signature's estimate may fall so far below the threshold: three standard errors and more.
SLACK = 0.12
#: Shares of the shingles, by hash, whose counts say how rare a shingle is.
SHARES = 1 << 18
#: Holders of one shingle that a task compares with others.
HOLDERS = 2048

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(1, 1 << 31, ORDERS * VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, ORDERS * VALUES, dtype=np.uint32)


def _shingles(words: Words) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; a text with fewer words than a shingle is one shingle."""
    keys, offsets = windows(words, SHINGLE)
    out = []
    for i, n in enumerate(words.counts.tolist()):
        if 0 < n < SHINGLE:
            key = np.uint64(n)
            with np.errstate(over="ignore"):
                for word in words.hashes[words.offsets[i] : words.offsets[i + 1]]:
                    key = key * np.uint64(0xA24BAED4963EE407) + word
            out.append(mix(np.array([key])))
        else:
            out.append(np.unique(keys[offsets[i] : offsets[i + 1]]))
    return out


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, 16 bits a value, of sets that are not empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), ORDERS * VALUES), np.uint32)
    for k in range(ORDERS * VALUES):
        out[:, k] = np.minimum.reduceat(values * _FACTORS[k] ^ _SHIFTS[k], starts)
    return (out * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def _regions(signatures: np.ndarray) -> np.ndarray:
    """For each order, one number for the first MEET values."""
    key = np.tile(np.arange(1, ORDERS + 1, dtype=np.uint64), (len(signatures), 1))
    for k in range(MEET):
        key = mix(key * np.uint64(1 << 16) + signatures[:, k::VALUES])
    return key.view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key, regions and signature of every row; the last three are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _shingles(hash_words(part["text"]))
                full = [i for i, s in enumerate(sets) if len(s)]
                keys, regions, signatures = ([None] * len(sets) for _ in range(3))
                if full:
                    found = _signatures([sets[i] for i in full])
                    for i, region, signature in zip(full, _regions(found), found, strict=True):
                        keys[i], regions[i], signatures[i] = _set_key(sets[i]), region, signature.astype(">u2").tobytes()
                columns = [part["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64()), pa.array(regions, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "regions", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long, regions array<long>, signature binary")


def full_sets(docs: DataFrame) -> DataFrame:
    """set_key and all shingles of every row that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s for s in _shingles(hash_words(part["text"])) if len(s)]
                columns = [pa.array(map(_set_key, sets), pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["set_key", "shingles"])

    return docs.select("text").mapInArrow(run, "set_key long, shingles array<long>")


def neighbours(members: DataFrame, least: float, closest: int) -> DataFrame:
    """Pairs of sets near each other in an order whose signatures agree in a share `least` or more.

    members: region, order (the signature from the order's first value on), set_key and group. Each set keeps
    so many pairs of each order, those that agree most, of those that lie in different groups; but a set in a
    group (of another root than itself) leaves pairs with sets outside all groups to these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = ORDERS * VALUES
        last = [np.zeros(0, np.int64)] * 3 + [np.zeros((0, width), np.uint16)]
        for batch in batches:
            here = [batch[name].to_numpy(zero_copy_only=False) for name in ("region", "set_key", "group")]
            here.append(np.frombuffer(b"".join(batch["order"].to_pylist()), np.uint16).reshape(-1, width))
            region, key, group, order = (np.concatenate(pair) for pair in zip(last, here, strict=True))
            firsts, seconds, shares = [], [], []
            for k in range(1, min(NEIGHBOURS, len(region) - 1) + 1):
                near = np.flatnonzero(region[k:] == region[:-k])
                near = near[near + k >= len(last[0])]  # the others were compared with the batch before
                near = near[group[near] != group[near + k]]
                share = (order[near] == order[near + k]).mean(1)
                near, share = near[share >= least], share[share >= least]
                firsts.append(near)
                seconds.append(near + k)
                shares.append(share)
            last = [column[-NEIGHBOURS:] for column in (region, key, group, order)]
            if not firsts:
                continue
            first, second, share = map(np.concatenate, (firsts, seconds, shares))
            if len(first):
                one, other, both = np.concatenate([first, second]), np.tile(np.arange(len(first)), 2), np.tile(-share, 2)
                # Of a set without a group and one of a group, only the first chooses: it may be near very many.
                alone = group == key
                chooses = np.concatenate([alone[first] | ~alone[second], alone[second] | ~alone[first]])
                one, other, both = one[chooses], other[chooses], both[chooses]
                rank = np.lexsort((both, one))
                one, other = one[rank], other[rank]
                begins = np.searchsorted(one, one)
                chosen = np.unique(other[np.arange(len(one)) - begins < closest])
                first, second = first[chosen], second[chosen]
            pairs = np.unique(np.sort(np.stack([key[first], key[second]], axis=1), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    placed = members.repartitionByRange("region", "order", "set_key").sortWithinPartitions("region", "order", "set_key")
    return placed.mapInArrow(run, "a long, b long").distinct()


def rarest(sets: DataFrame, similarity: int) -> DataFrame:
    """The rarest shingles of each set, so many that similar sets must have one in common.

    sets: set_key, shingles and group; these come back with one shingle a row, size (all shingles of the set),
    left (those that are no rarer than this one, with it) and short. Of two similar sets the smaller has a common
    shingle among the short ones. Any one order of the shingles is exact; rare ones first gives few candidates.
    """
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.pmod("shingle", F.lit(SHARES)).alias("share")).agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(SHARES, np.int64)
    counts[counted["share"].to_numpy()] = counted["n"].to_numpy()
    common = sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, group, shingles in zip(batch["set_key"], batch["group"], batch["shingles"], strict=True):
                values = shingles.values.to_numpy()
                n = len(values)
                first = n + similarity * n // -100 + 1
                short = n + 2 * similarity * n // -(100 + similarity) + 1
                chosen = values[np.lexsort((values, common.value[values % SHARES]))[:first]]
                place = np.arange(first)
                rows.append([np.full(first, key.as_py()), np.full(first, group.as_py()), chosen, np.full(first, n), n - place, place < short])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names=["set_key", "group", "shingle", "size", "left", "short"])

    return sets.select("set_key", "group", "shingles").mapInArrow(run, "set_key long, group long, shingle long, size long, left long, short boolean")


def pairs_between_groups(sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs of sets in different groups, among them all that reach the similarity.

    Of each shingle's holders, those in its largest group are compared only with the others. The others are
    repeated for each run of HOLDERS holders, so a common shingle is spread over tasks.
    """
    held = saved(rarest(sets, similarity))
    by_group = held.groupBy("shingle", "group").agg(F.count("*").alias("n"), F.max("short").alias("short"))
    shared = by_group.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("n"), F.count("*").alias("groups"), F.max("short").alias("any_short"))
    shared = shared.where("groups > 1 and any_short").select("shingle", F.col("most.group").alias("largest"), F.ceil(F.col("n") / HOLDERS).alias("runs"))
    held = saved(held.join(shared, "shingle").withColumn("other", F.expr("group != largest")))
    repeated = held.where("other").withColumn("run", F.explode(F.expr("sequence(0L, runs - 1)")))
    dealt = held.withColumn("run", F.expr("pmod(xxhash64(set_key), runs)"))

    def meet(small: DataFrame, large: DataFrame) -> DataFrame:
        one = small.where("short").select("shingle", "run", *(F.col(c).alias(f"a_{c}") for c in ("set_key", "group", "size", "left")))
        other = large.select("shingle", "run", *(F.col(c).alias(f"b_{c}") for c in ("set_key", "group", "size", "left")))
        possible = f"a_group != b_group and a_size <= b_size and 100 * a_size >= {similarity} * b_size"
        enough = f"{100 + similarity} * least(a_left, b_left) >= {similarity} * (a_size + b_size)"
        return one.join(other, ["shingle", "run"]).where(possible).where(enough).select(F.least("a_set_key", "b_set_key").alias("a"), F.greatest("a_set_key", "b_set_key").alias("b"))

    return meet(repeated, dealt).union(meet(dealt.where("not other"), repeated)).distinct()


def confirm(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    one = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("a_set"))
    other = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    sizes = (F.size("a_set"), F.size("b_set"))
    possible = 100 * F.least(*sizes) >= similarity * F.greatest(*sizes)
    return pairs.join(one, "a").join(other, "b").where(possible).where(100 * shared >= similarity * (sizes[0] + sizes[1] - shared)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for all linked nodes but the roots themselves.

    Alternates two steps until the links form stars: every node's larger neighbours, then its smaller
    ones, are linked to its smallest neighbour. Each step groups with a plain minimum, so a node with very
    many links is no burden to one task. Both steps keep what is connected, so once every node has one root
    and no root has one itself, each star is a component.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("to"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("to").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("to"))
        smaller = larger.join(least, "node").where("root != to").select(F.col("root").alias("node"), F.col("to").alias("root"))
        stars = saved(smaller.union(least.select("node", "to")).distinct())
        ends = stars.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("roots"), F.lit(0).alias("nodes")), F.struct(F.col("root").alias("id"), F.lit(0).alias("roots"), F.lit(1).alias("nodes")))).alias("end")).select("end.*")
        if ends.groupBy("id").agg(F.sum("roots").alias("roots"), F.max("nodes").alias("nodes")).where("roots > 1 or roots = 1 and nodes = 1").isEmpty():
            return stars


def _joined(groups: DataFrame, new: DataFrame) -> DataFrame:
    """Links that connect what the groups so far and the new links connect: one a member, not one a pair."""
    return groups.toDF("a", "b").union(new)


def group_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    docs: doc_id and text; others are ignored. A row's component_id is the smallest doc_id among the texts it
    is linked with, directly or through others, and its own. kept: whether that is its own doc_id. A null or
    blank text is linked with nothing. A row with a null doc_id is kept and links nothing. Rows that repeat
    both doc_id and text come out as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = saved(sketch(docs))
    usable = sketches.where("set_key is not null and doc_id is not null")
    first = saved(usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id")))

    # One row for each distinct set and order, narrow, to find the regions with company.
    distinct = usable.join(first.withColumnRenamed("first_id", "doc_id"), ["set_key", "doc_id"]).dropDuplicates(["set_key"])
    places = distinct.select("set_key", F.posexplode("regions").alias("place", "region"))
    company = places.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    met = saved(places.join(company, "region"))
    ids = saved(met.select("set_key").distinct().join(first, "set_key"))

    start = F.col("place") * (2 * VALUES)
    order = F.concat(F.expr(f"substring(signature, place * {2 * VALUES} + 1)"), F.substring("signature", F.lit(1), start))
    members = saved(met.join(distinct.select("set_key", "signature"), "set_key").select("place", "region", order.alias("order"), "set_key"))
    texts = docs.join(ids.select(F.col("first_id").alias("doc_id")).distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    sets = saved(full_sets(texts).join(ids.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]))

    least = similarity / 100 - SLACK
    spark = docs.sparkSession
    tried = links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "node long, root long")
    passes, closest = list(FIRST_PASSES), CLOSEST_FIRST
    while True:
        orders, near = passes.pop(0) if passes else (ORDERS, None)
        grouped = members.where(F.col("place") < orders).join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
        grouped = grouped.select("region", "order", "set_key", F.coalesce("root", "set_key").alias("group"))
        candidates = []
        if near is not False:
            candidates.append(neighbours(grouped, least, closest))
        if not near:
            degrees = links.select(F.explode(F.array("a", "b")).alias("set_key")).groupBy("set_key").agg(F.count("*").alias("degree"))
            placed = grouped.select("region", "set_key", "group")
            hubs = placed.join(degrees, "set_key").groupBy("region").agg(F.max(F.struct("degree", "set_key", "group")).alias("hub"))
            with_hubs = placed.join(hubs, "region").where("group != hub.group")
            candidates.append(with_hubs.select(F.least("set_key", "hub.set_key").alias("a"), F.greatest("set_key", "hub.set_key").alias("b")))
        untried = saved(reduce(DataFrame.union, candidates).distinct().join(tried, ["a", "b"], "left_anti"))
        new = saved(confirm(untried, sets, similarity))
        tried = tried.union(untried)
        found = not new.isEmpty()
        if found:
            links = links.union(new)
            groups = components(_joined(groups, new))
        if near is not None:
            closest = closest if passes else CLOSEST_LATER
        elif not found and closest == CLOSEST_LATER:
            closest = 2 * NEIGHBOURS
        elif not found:
            break

    crowded = met.where(F.col("n") > NEIGHBOURS + 1).select("set_key").distinct()
    grouped = sets.join(crowded, "set_key").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("group", F.coalesce("root", "set_key"))
    untried = pairs_between_groups(saved(grouped.select("set_key", "group", "shingles")), similarity).join(tried, ["a", "b"], "left_anti")
    new = saved(confirm(untried, sets, similarity))
    if not new.isEmpty():
        groups = components(_joined(groups, new))

    of_set = first.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"))
    smallest = of_set.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_set = of_set.join(smallest, "root").select("set_key", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, folder: str, similarity: int = 85) -> DataFrame:
    """The near-duplicate group of every document of the folder."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), similarity)


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays, once.

    All columns are kept. Where one doc_id has several texts and one of them stays, all of them stay.
    """
    groups = group_near_duplicates(docs, similarity)
    gone = groups.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
