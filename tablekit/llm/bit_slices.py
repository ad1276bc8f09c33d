"""Exact top-k search by inner product over bit-sliced indexes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table

#: Vectors in one index and queries answered by one task; more of either make more tasks.
INDEX_ROWS, QUERY_ROWS = 32_768, 512


class BitSlicedIndex:
    """Integer vectors as bitmaps: one for each bit of each attribute, with one bit per row."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(names, kind="stable")
        self.names, self.vectors = names[order], vectors[order]
        self.low = self.vectors.min(axis=0)
        lifted = self.vectors - self.low
        self.bits = max(1, int(lifted.max(initial=0)).bit_length())
        self.words = -(-len(names) // 64)
        self.rows = self.pack(np.ones(len(names), bool))
        self.slices = np.stack([[self.pack((column >> b) & 1) for b in range(self.bits)] for column in lifted.T])

    def pack(self, flags: np.ndarray) -> np.ndarray:
        out = np.zeros(self.words * 8, np.uint8)
        packed = np.packbits(flags.astype(bool), bitorder="little")
        out[: len(packed)] = packed
        return out.view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of every row's inner product less a constant, least significant first.

        An attribute's slices enter once for each set bit of its weight, moved
        by that bit; a negative weight takes the complement instead.  Carry-save
        adders turn three bitmaps of one place into one there and one above.
        """
        weights = np.abs(query)
        slices = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        columns: list[list[np.ndarray]] = [[] for _ in range(self.bits + int(weights.max(initial=0)).bit_length() + len(query).bit_length() + 1)]
        for j in range(int(weights.max(initial=0)).bit_length()):
            chosen = slices[(weights >> j) & 1 == 1]
            for b in range(self.bits):
                columns[j + b].append(chosen[:, b])
        out = []
        for place, parts in enumerate(columns):
            column = np.concatenate(parts) if parts else np.zeros((0, self.words), np.uint64)
            while len(column) > 1:
                n = max(1, len(column) // 3)
                a, b = column[:n], column[n : 2 * n]
                if len(column) == 2:
                    carry, column = a & b, a ^ b
                else:
                    c, half = column[2 * n : 3 * n], a ^ b
                    carry, column = (a & b) | (half & c), np.concatenate([half ^ c, column[3 * n :]])
                columns[place + 1].append(carry)
            out.append(column[0] if len(column) else np.zeros(self.words, np.uint64))
        return out

    def top(self, name: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Names and inner products of the best ``k`` rows not called ``name``; ties go to smaller names."""
        own = slice(*np.searchsorted(self.names, [name, name + 1]))
        tied = self.rows.copy()
        for row in range(own.start, own.stop):
            tied[row // 64] &= ~np.uint64(1 << (row % 64))
        sure = np.zeros_like(tied)
        for bitmap in reversed(self.scores(query)):
            ones = tied & bitmap
            found = int(np.bitwise_count(sure | ones).sum())
            if found >= k:
                tied = ones
            else:
                sure, tied = sure | ones, tied & ~bitmap
        rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, tied)]
        rows = np.concatenate([rows[0], rows[1][: k - len(rows[0])]])  # equal rows at the boundary stand by name
        return self.names[rows], self.vectors[rows] @ query


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL if the vector or a component is missing or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str, vector: str) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every query, but those of the query's own key.

    Both tables have ``key`` (long) and ``vector`` (array of long).  Rows with a
    NULL key or vector take no part; missing components of shorter vectors
    count as 0; repeated rows are rows of their own.  Vectors are dealt into
    indexes of bounded size and queries into blocks; each pair of them is a task
    that returns ``k`` rows a query, from which the best are taken.
    """
    def dealt(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
        df = df.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).alias("name"), F.col(vector).alias("v"))
        parts = max(1, -(-df.count() // rows))
        return df.withColumn("part", F.pmod(F.xxhash64("name"), F.lit(parts)).cast("int")), parts

    rows, indexes = dealt(vectors, INDEX_ROWS)
    asked, blocks = dealt(queries, QUERY_ROWS)
    rows = rows.withColumnRenamed("part", "i").withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumnRenamed("part", "j").withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(indexes - 1))))

    def answer(index: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(block):
            width = max(index["v"].str.len().max(), block["v"].str.len().max())
            wide = [np.array([np.pad(x, (0, width - len(x))) for x in df["v"]], np.int64) for df in (index, block)]
            slices = BitSlicedIndex(index["name"].to_numpy(), wide[0])
            for name, query in zip(block["name"], wide[1]):
                found += [(name, other, score) for other, score in zip(*slices.top(name, query, k))]
        return pd.DataFrame(found, columns=["query_id", key, "score"])

    near = rows.groupBy("i", "j").cogroup(asked.groupBy("i", "j")).applyInPandas(answer, f"query_id long, `{key}` long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return near.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding"), 256).alias("v"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, "vec_id", "v")
