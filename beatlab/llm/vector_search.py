"""Nearest neighbours by largest inner product, through learned partitions.

A graph of nearest neighbours over a bounded sample is cut into balanced parts, with as few neighbours
apart as can be. A small classifier learns the parts and then places every vector, so the index needs no
graph of the whole table. A query is sent to its most probable parts, and all vectors there are ranked
exactly.

Equal vectors are one entry with its smallest ids, as only those can be among the nearest; equal queries
are answered once. Crowded parts are divided into slices, so tasks stay bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlab.llm.saving import saved

#: Neighbours returned for each query.
NEAREST = 20
#: Vectors sampled to cut the graph and fit the classifier; neighbours of each in the graph.
SAMPLE, GRAPH_NEIGHBOURS = 6000, 10
#: Vectors of a part that are aimed at, and bounds of the number of parts.
PART_ROWS, LEAST_PARTS, MOST_PARTS = 4000, 8, 64
#: A query goes to as many of its likeliest parts as the sample needs to find this share of its neighbours.
RECALL, LEAST_PROBES = 0.95, 2
#: Most vectors and queries of one task's slice of a part.
SLICE_ROWS = 8000
SEED = 13


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other vectors of each, by inner product, in blocks."""
    out = np.empty((len(vectors), k), np.int64)
    for i in range(0, len(vectors), 1000):
        scores = vectors[i : i + 1000] @ vectors.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        out[i : i + 1000] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def cut_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each vector: about equally many in each, and neighbours together.

    Starts from equal halves along the widest direction, again and again; then vectors move to the part that
    most of their neighbours are in, those with the most to gain first, while it has room.
    """
    labels = np.zeros(len(vectors), np.int64)
    todo = [(np.arange(len(vectors)), 0, parts)]
    while todo:
        rows, first, n = todo.pop()
        if n == 1:
            labels[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, left = np.argsort(along, kind="stable"), n // 2
        cut = len(rows) * left // n
        todo += [(rows[order[:cut]], first, left), (rows[order[cut:]], first + left, n - left)]
    room = int(np.ceil(1.15 * len(vectors) / parts))
    both = np.concatenate([np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.reshape(-1)]), np.stack([graph.reshape(-1), np.repeat(np.arange(len(graph)), graph.shape[1])])], axis=1)
    for _ in range(rounds):
        votes = np.bincount(both[0] * parts + labels[both[1]], minlength=len(vectors) * parts).reshape(-1, parts)
        best = votes.argmax(1)
        gain = votes[np.arange(len(votes)), best] - votes[np.arange(len(votes)), labels]
        sizes = np.bincount(labels, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            if sizes[best[i]] < room:
                sizes[labels[i]] -= 1
                sizes[best[i]] += 1
                labels[i] = best[i]
                moved += 1
        if not moved:
            break
    return labels


@dataclass
class Router:
    """Multinomial logistic regression from a vector's direction to the parts; a query goes to `probes` of them."""

    weights: np.ndarray
    offsets: np.ndarray
    probes: int = 1

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        scores = _unit(vectors) @ self.weights + self.offsets
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def fit_router(vectors: np.ndarray, parts: int) -> Router:
    """Cuts the sample's neighbour graph and fits the classifier to the parts."""
    unit = _unit(vectors.astype(np.float64))
    parts = max(1, min(parts, len(unit) // 20))
    router = Router(np.zeros((unit.shape[1], parts)), np.zeros(parts))
    if parts == 1:
        return router
    labels = cut_graph(unit, neighbour_graph(unit, GRAPH_NEIGHBOURS), parts)
    truth = np.eye(parts)[labels]
    mean, square = np.zeros((unit.shape[1] + 1, parts)), np.zeros((unit.shape[1] + 1, parts))
    for step in range(1, 301):
        off = (router.probabilities(unit) - truth) / len(unit)
        slope = np.vstack([unit.T @ off + 1e-5 * router.weights, off.sum(0)])
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        change = 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        router.weights -= change[:-1]
        router.offsets -= change[-1]
    router.probes = probes_needed(router, vectors)
    return router


def probes_needed(router: Router, vectors: np.ndarray) -> int:
    """How many parts each vector must look into to find RECALL of its nearest others in the sample."""
    order = np.argsort(-router.probabilities(vectors), axis=1, kind="stable")
    nearest = neighbour_graph(vectors.astype(np.float64), min(NEAREST, len(vectors) - 1))
    place = np.argsort(order, axis=1)  # of each part among those of a vector
    found = np.take_along_axis(place, order[:, 0][nearest], axis=1)
    share = np.cumsum(np.bincount(found.reshape(-1), minlength=order.shape[1])) / found.size
    return min(max(int(np.searchsorted(share, RECALL)) + 1, LEAST_PROBES), order.shape[1])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding (double) of the rows that take part.

    Left out are null ids, vectors that are null, empty, zero or hold a null or non-finite value, and those
    of another length than most. Rows that repeat a vec_id and its vector count once; of different vectors
    with one vec_id, the smallest counts.
    """
    good = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    found = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(good)
    length = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("embedding") == (length.n if length else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _routed(vectors: DataFrame, router: Router, all_probes: bool) -> DataFrame:
    """Adds `parts`: the likeliest part, or all that a query is sent to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-router.probabilities(_matrix(batch["embedding"])), axis=1, kind="stable")
                parts = pa.array(list(order[:, : router.probes if all_probes else 1]), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, parts], names=[*batch.schema.names, "parts"])

    fields = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(run, f"{fields}, parts array<long>")


def nearest_neighbours(embeddings: DataFrame, is_query: str, k: int = NEAREST) -> DataFrame:
    """The k nearest found for each query: query_id, rank from 1, vec_id and score (the inner product).

    embeddings: vec_id and embedding; see `usable_vectors` for rows that take no part. is_query: an SQL
    condition on vec_id. Every row but the query's own is a candidate. Equal scores go to the smaller vec_id.
    """
    vectors = saved(usable_vectors(embeddings).withColumn("same", F.xxhash64("embedding")))
    by_id = Window.partitionBy("same").orderBy("vec_id")
    candidates = vectors.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1).drop("nth")
    queries = vectors.where(is_query)
    asked = queries.withColumn("nth", F.row_number().over(by_id)).where("nth = 1").select("same", "embedding")

    sample = vectors.groupBy("same").agg(F.min("vec_id").alias("vec_id")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    rows = vectors.join(F.broadcast(sample.select("vec_id")), "vec_id").select("vec_id", "embedding").collect()
    if not rows:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    rows.sort(key=lambda r: r.vec_id)
    parts = int(np.clip(vectors.count() // PART_ROWS, LEAST_PARTS, MOST_PARTS))
    router = fit_router(np.array([r.embedding for r in rows]), parts)

    # Slices of each part, for its vectors and for its queries: the sizes are one row for each part.
    placed = saved(_routed(candidates, router, False).select("vec_id", "embedding", F.col("parts")[0].alias("part")))
    sent = saved(_routed(asked, router, True).select("same", "embedding", F.explode("parts").alias("part")))
    slices = lambda table, name: table.groupBy("part").agg(F.ceil(F.count("*") / SLICE_ROWS).alias(name))
    sizes = F.broadcast(slices(placed, "rows_in").join(slices(sent, "queries_in"), "part"))
    cut = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).alias("own")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias("other")
    left = placed.join(sizes, "part").select("part", cut("vec_id", "rows_in"), every("queries_in"), "vec_id", "embedding")
    right = sent.join(sizes, "part").select("part", every("rows_in"), cut("same", "queries_in"), "same", "embedding")

    def rank(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        same, ids, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(vectors) and len(queries):
            order = np.argsort(vectors["vec_id"].to_numpy(), kind="stable")
            vec_id, matrix = vectors["vec_id"].to_numpy()[order], _matrix(vectors["embedding"])[order]
            asked, keys = _matrix(queries["embedding"]), queries["same"].to_numpy()
            for i in range(0, len(asked), 500):
                found = asked[i : i + 500] @ matrix.T
                most = min(k + 1, found.shape[1])
                least = np.partition(found, -most, axis=1)[:, -most]
                q, v = np.nonzero(found >= least[:, None])  # with all that tie for the last place
                by_score = np.lexsort((v, -found[q, v], q))
                q, v = q[by_score], v[by_score]
                top = np.arange(len(q)) - np.searchsorted(q, q) < most
                same.append(keys[i + q[top]])
                ids.append(vec_id[v[top]])
                scores.append(found[q[top], v[top]])
        return pa.table({"same": np.concatenate(same), "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    found = left.groupBy("part", "own", "other").cogroup(right.groupBy("part", "other", "own")).applyInArrow(rank, "same long, vec_id long, score double")
    best = Window.partitionBy("same").orderBy(F.desc("score"), "vec_id")
    found = saved(found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1))
    answers = queries.select(F.col("vec_id").alias("query_id"), "same").join(found, "same").where("query_id != vec_id")
    # Without the query's own row the places after it move up by one.
    own = found.join(queries.select("vec_id"), "vec_id", "left_semi").select(F.col("vec_id").alias("query_id"), F.col("same"), F.col("nth").alias("own"))
    rank_of = F.col("nth") - F.when(F.col("own") < F.col("nth"), 1).otherwise(0)
    return answers.join(own, ["query_id", "same"], "left").select("query_id", rank_of.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding of the folder."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0")
