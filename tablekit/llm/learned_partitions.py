"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a sample is cut into equal parts with few links between
them.  A small classifier learns which parts hold a vector's neighbours.  It
files every row under its likeliest part and sends a query to several parts,
whose rows are then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table, stored

#: Rows that the partitions are learned from (about; all rows of smaller tables), and the fewest of them in a part.
SAMPLE_ROWS, PART_SAMPLE = 16_384, 64
#: Neighbours of each sampled row in the graph.
LINKS = 20
#: Rows and queries that one task compares; parts with more are cut into blocks.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024


def wide(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as a matrix; shorter ones are filled up with 0 and longer ones cut."""
    return np.array([np.pad(x[:width], (0, max(0, width - len(x)))) for x in vectors], np.float64).reshape(len(vectors), width)


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """For each row the places of the ``links`` others with the largest inner product."""
    links = min(links, len(vectors) - 1)
    graph = []
    for start in range(0, len(vectors), 256):
        scores = vectors[start : start + 256] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        graph.append(np.argpartition(-scores, links - 1, axis=1)[:, :links].copy())  # a view would keep all columns
    return np.concatenate(graph)


def halves(vectors: np.ndarray, graph: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cut ``rows`` into two equal halves with few links between them; True marks the second.

    Starts from the direction in which the vectors spread most, then swaps
    the rows that have more links across than within, while that helps.
    """
    place = np.full(len(vectors), -1)
    place[rows] = np.arange(len(rows))
    to = place[graph[rows]]
    start, end = np.nonzero(to >= 0)[0], to[to >= 0]
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    spread = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    side = np.zeros(len(rows), bool)
    side[np.argsort(spread, kind="stable")[len(rows) // 2 :]] = True

    def across(side: np.ndarray) -> int:
        return int((side[start] != side[end]).sum())

    while True:
        pull = np.where(side[start] != side[end], 1, -1)
        gain = np.bincount(start, pull, len(rows)) + np.bincount(end, pull, len(rows))
        first, second = (np.flatnonzero(side == s)[np.argsort(-gain[side == s], kind="stable")] for s in (False, True))
        pairs = min(len(first), len(second))
        helpful = int((gain[first[:pairs]] + gain[second[:pairs]] > 0).sum())
        # Swapping neighbours together can undo the gain, so a smaller share is tried next.
        for count in (helpful, helpful // 4, helpful // 16):
            swapped = side.copy()
            swapped[first[:count]], swapped[second[:count]] = True, False
            if across(swapped) < across(side):
                side = swapped
                break
        else:
            return side


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, cuts: int) -> np.ndarray:
    """Cut the graph into ``2 ** cuts`` parts of equal size by halving; gives the part of each row."""
    part = np.zeros(len(vectors), np.int64)
    for _ in range(cuts):
        part *= 2
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            part[rows] += halves(vectors, graph, rows)
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier of directions: which parts hold a vector's neighbours."""

    weights: np.ndarray
    bias: np.ndarray
    #: Parts that a query visits.
    visits: int

    @property
    def parts(self) -> int:
        return len(self.bias)

    def likeliest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` likeliest parts of every vector, best first."""
        return np.argsort(-(directions(vectors) @ self.weights + self.bias), axis=1, kind="stable")[:, :count]

    def route(self, vector: Column, count: int) -> Column:
        """Column of the ``count`` likeliest parts."""
        @F.pandas_udf("array<int>")
        def routed(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(self.likeliest(wide(vectors, len(self.weights)), count).astype(np.int32)), dtype=object)

        return routed(vector)


def directions(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    scaled = vectors / largest
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def learned_weights(vectors: np.ndarray, wanted: np.ndarray, passes: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Fit a softmax classifier to the wanted shares of the parts (Adam, batches of 512 in a fixed order)."""
    inputs = np.hstack([directions(vectors), np.ones((len(vectors), 1))])
    weights = np.zeros((inputs.shape[1], wanted.shape[1]))
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    rng = np.random.default_rng(0)
    for _ in range(passes):
        order = rng.permutation(len(inputs))
        for start in range(0, len(order), 512):
            batch = order[start : start + 512]
            odds = np.exp((logits := inputs[batch] @ weights) - logits.max(axis=1, keepdims=True))
            slope = inputs[batch].T @ (odds / odds.sum(axis=1, keepdims=True) - wanted[batch]) / len(batch)
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], weights[-1]


def train_router(vectors: np.ndarray, rows: int, recall: float) -> Router:
    """Learn partitions for a table of ``rows`` rows from a sample of its vectors.

    The number of parts grows with the square root of the table, as far as the
    sample can tell parts apart.  An eighth of the sample is held out from the
    classifier: queries visit so many parts that these find ``recall`` of their
    neighbours.
    """
    cuts = round(math.log2(max(1.0, min(math.sqrt(rows) / 4, len(vectors) / PART_SAMPLE))))
    if cuts == 0:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
    graph = neighbour_graph(vectors, LINKS)
    part = balanced_parts(vectors, graph, cuts)
    wanted = np.zeros((len(vectors), 2**cuts))
    np.add.at(wanted, (np.arange(len(vectors))[:, None], np.column_stack([part[graph], part])), 1 / (graph.shape[1] + 1))
    held_out = np.arange(len(vectors)) % 8 == 7
    router = Router(*learned_weights(vectors[~held_out], wanted[~held_out]), 1)
    filed = router.likeliest(vectors, 1)[:, 0]
    visited = np.argsort(router.likeliest(vectors[held_out], router.parts), axis=1)  # when each part has its turn
    turns = np.sort(np.take_along_axis(visited, filed[graph[held_out]], axis=1), axis=None)
    return Router(router.weights, router.bias, int(turns[math.ceil(recall * len(turns)) - 1]) + 1)


def trained_on(sample: DataFrame, rows: int, recall: float) -> Router:
    """Train a router in one task; only its weights, dimensions times parts, come to the driver."""
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = pd.concat([pd.Series(dtype=object), *(batch["v"] for batch in batches)])
        if len(vectors):
            router = train_router(wide(vectors, int(vectors.str.len().max())), rows, recall)
            yield pd.DataFrame({"weights": [list(router.weights)], "bias": [router.bias], "visits": [router.visits]})

    found = sample.repartition(1).mapInPandas(fit, "weights array<array<double>>, bias array<double>, visits int").first()
    return Router(np.array(found["weights"]), np.array(found["bias"]), found["visits"]) if found else Router(np.zeros((1, 1)), np.zeros(1), 1)


def usable(vector: Column) -> Column:
    """Whether a vector has components that are all finite, and not all 0."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_matches(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> list[tuple[int, int, int, float]]:
    """The ``k`` rows with the largest inner product for every query, but those with its own name.

    Matrix products choose the candidates.  Their scores are then summed in the
    order of the components, so equal vectors tie exactly.
    """
    width = max(rows["v"].str.len().max(), queries["v"].str.len().max())
    names, vectors, asked = rows["name"].to_numpy(), wide(rows["v"], width), wide(queries["v"], width)
    # Bounds how far two orders of summing can lie apart.
    slack = 4 * width * np.finfo(float).eps * np.linalg.norm(asked, axis=1) * np.linalg.norm(vectors, axis=1).max()
    found = []
    for query, name, vector, scores, near in zip(queries["query"], queries["name"], asked, asked @ vectors.T, slack):
        other = np.flatnonzero(names != name)
        if len(other) > k:
            scores = scores[other]
            other = other[scores >= np.partition(scores, -k)[-k] - near]
        exact = np.cumsum(vectors[other] * vector, axis=1)[:, -1]
        top = np.lexsort((names[other], -exact))[:k]
        found += [(query, name, match, score) for match, score in zip(names[other[top]], exact[top])]
    return found


def nearest(rows: DataFrame, queries: DataFrame, k: int, recall: float = 0.95) -> DataFrame:
    """About the ``k`` rows with the largest inner product for every query: ``query_id``, ``rank``, ``name``, ``score``.

    Both tables have ``name`` (long) and ``v`` (array of double); other columns
    are not read.  ``recall`` is the share of true neighbours that queries of
    the sample find; scores are exact.  Ties go to smaller names.  Rows with a
    NULL name, or a vector that is NULL, empty, all 0 or not finite, take no
    part.  Missing components of shorter vectors count as 0, repeated rows are
    rows of their own and equal queries are answered once.  If a query visits
    fewer than ``k`` rows, it is compared with all.  Empty tables give an empty
    result.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.select("name", "v").where(F.col("name").isNotNull() & usable(F.col("v")))

    rows = stored(whole(rows), "rows")
    queries = stored(whole(queries).distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    total = rows.count()
    router = trained_on(rows.select("v").sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=0), total, recall)
    filed = stored(rows.withColumn("part", router.route(F.col("v"), 1)[0]), "filed")
    routed = stored(queries.withColumn("parts", router.route(F.col("v"), router.visits)), "routed")
    found = compared(filed, routed.select("query", "name", "v", F.explode("parts").alias("part")), router.parts, k)
    found = stored(found, "found")
    short = found.groupBy("query").agg(F.count("*").alias("n")).where(F.col("n") >= min(k, max(0, total - 1)))
    everywhere = F.sequence(F.lit(0), F.lit(router.parts - 1))
    rest = compared(filed, queries.join(short, "query", "left_anti").select("query", "name", "v", F.explode(everywhere).alias("part")), router.parts, k)
    return found.join(short, "query", "left_semi").union(rest).select(F.col("query_name").alias("query_id"), "rank", "name", "score")


def compared(filed: DataFrame, routed: DataFrame, parts: int, k: int) -> DataFrame:
    """Compare queries with the rows of the parts they are sent to, and keep the ``k`` best of each.

    Rows and queries of a part are dealt into blocks, and each pair of blocks is
    one task, so a part that holds most rows is shared by many.
    """
    def blocks(df: DataFrame, size: int) -> Column:
        counts = {r["part"]: r["count"] for r in df.groupBy("part").count().collect()}
        return F.array(*[F.lit(max(1, -(-counts.get(p, 0) // size))) for p in range(parts)])[F.col("part")]

    row_blocks, query_blocks = blocks(filed, BLOCK_ROWS), blocks(routed, BLOCK_QUERIES)
    left = (filed.withColumn("i", F.pmod(F.xxhash64("name"), row_blocks))
            .withColumn("j", F.explode(F.sequence(F.lit(0), query_blocks - 1))))
    right = (routed.withColumn("j", F.pmod(F.xxhash64("query"), query_blocks))
             .withColumn("i", F.explode(F.sequence(F.lit(0), row_blocks - 1))))

    def matched(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = best_matches(block, asked, k) if len(block) and len(asked) else []
        return pd.DataFrame(found, columns=["query", "query_name", "name", "score"])

    cell = [F.col(c).cast("long").alias(c) for c in ("part", "i", "j")]
    near = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(matched, "query long, query_name long, name long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "name")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("name"), F.col("embedding").cast("array<double>").alias("v"))
    return nearest(vectors, vectors.where("name % 20 = 0"), 20).withColumnRenamed("name", "vec_id")
