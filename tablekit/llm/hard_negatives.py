"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are stored by dimension.  A search reads the dimensions in the order of
the anchor's largest weights and drops every row whose remaining dimensions
can't bring it into a wanted window of scores any more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import stored

#: Rows stored together and anchors searched by one task; more of either make more tasks.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 512
#: Dimensions that are read between two looks at the bounds.
STRIDE = 4
#: Bounds of a window that takes every score.
ANY = 1 << 62


class VerticalScan:
    """Integer vectors by dimension, with the smallest and largest value of each."""

    def __init__(self, names: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.names, self.labels = names, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def best(self, query: np.ndarray, candidates: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Names and inner products of the ``k`` best candidates with a score inside each window; ties go to smaller names.

        ``candidates`` is a bitmap of the rows.  A row leaves it once no window
        can take it: its bounds lie outside, or ``k`` rows surely inside are better.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.stack([query * self.low, query * self.high])[:, order]
        least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
        rows = np.flatnonzero(candidates)
        sums = np.zeros(len(rows), np.int64)
        for read, dimension in enumerate(order, 1):
            sums += query[dimension] * self.columns[dimension][rows]
            if read % STRIDE == 0:
                low, high = sums + least[read], sums + most[read]
                left = np.zeros(len(rows), bool)
                for first, last in windows:
                    fits = (high >= first) & (low <= last)
                    sure = low[(low >= first) & (high <= last)]
                    if len(sure) >= k:
                        fits &= high >= np.partition(sure, -k)[-k]
                    left |= fits
                rows, sums = rows[left], sums[left]
        found = []
        for first, last in windows:
            inside = (sums >= first) & (sums <= last)
            names, scores = self.names[rows[inside]], sums[inside]
            top = np.lexsort((names, -scores))[:k]
            found.append((names[top], scores[top]))
        return found


def searcher(k: int, same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that searches one block of rows for one block of anchors and their windows."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            width = max(rows["v"].str.len().max(), anchors["v"].str.len().max())
            vectors, queries = (np.array([np.pad(x, (0, width - len(x))) for x in df["v"]], np.int64) for df in (rows, anchors))
            scan = VerticalScan(rows["name"].to_numpy(), rows["label"].to_numpy(), vectors)
            for anchor, query in zip(anchors.itertuples(), queries):
                candidates = ((scan.labels == anchor.label) == same_label) & (scan.names != anchor.name)
                results = scan.best(query, candidates, list(zip(anchor.first, anchor.last)), k)
                found += [(anchor.anchor, window, name, score) for window, result in enumerate(results) for name, score in zip(*result)]
        return pd.DataFrame(found, columns=["anchor", "window", "name", "score"])

    return search


def best_rows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for every window of every anchor: ``anchor``, ``window``, ``name``, ``score`` and ``rank``.

    Rows and anchors are dealt into blocks of bounded size; each pair of blocks
    is one task, which returns ``k`` rows a window.
    """
    def dealt(df: DataFrame, key: str, size: int) -> tuple[DataFrame, int]:
        parts = max(1, -(-df.count() // size))
        return df.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")), parts

    def against(df: DataFrame, own: str, other: str, parts: int) -> DataFrame:
        return df.withColumnRenamed("part", own).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    rows, row_parts = dealt(rows, "name", BLOCK_ROWS)
    anchors, anchor_parts = dealt(anchors, "anchor", BLOCK_ANCHORS)
    found = (against(rows, "i", "j", anchor_parts).groupBy("i", "j").cogroup(against(anchors, "j", "i", row_parts).groupBy("i", "j"))
             .applyInPandas(searcher(k, same_label), "anchor long, window int, name long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "name")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best rows of other labels nearly as good.

    Both tables have ``name`` (long), ``label`` (int) and ``v`` (array of long);
    other columns are not read.  A row's score is its inner product with the
    anchor, and ties go to smaller names.  A negative scores between ``lowest``
    and ``highest`` per cent of the positive.  Rows with a NULL name, label or
    vector take no part, nor do rows with the anchor's own name.  Missing
    components of shorter vectors count as 0, repeated rows are rows of their
    own and equal anchors are searched once.  An empty table gives an empty result.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.select("name", "label", "v").where("name is not null and label is not null and v is not null")

    rows = stored(whole(rows), "rows")
    anchors = stored(whole(anchors).distinct().withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    everything = anchors.withColumns({"first": F.array(F.lit(-ANY)), "last": F.array(F.lit(ANY))})
    near = stored(best_rows(rows, everything, positives, same_label=True), "positives")
    # Windows in the order of their positives: array position rank - 1.
    ranked = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))
    windows = anchors.join(ranked, "anchor").select(
        "anchor", "name", "label", "v",
        F.expr(f"transform(near, p -> cast(ceil(p.score * {lowest} / 100bd) as long))").alias("first"),
        F.expr(f"transform(near, p -> cast(floor(p.score * {highest} / 100bd) as long))").alias("last"))
    far = best_rows(rows, windows, negatives, same_label=False)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("name").alias("positive_id"), F.col("score").alias("positive_score"))
    return (far.join(pairs, ["anchor", "window"]).join(anchors.select("anchor", F.col("name").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("name").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
