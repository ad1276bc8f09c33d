"""Near-duplicate texts by SimHash fingerprints with few differing bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.tables import read_table, shuffled, stored

BITS = 64
#: Members of a shared signature that are compared in one step; larger groups are cut into blocks of this size.
BLOCK = 512


def text_fingerprint(text: str | None, words: int) -> int:
    """The 64 majority bits of the hashes of all ``words``-word shingles, repeats included.

    A-Z count as lower case and only ASCII white space separates words.  A text
    with fewer words is one shingle; a text without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, words: int) -> Column:
    """Fingerprint column (long) of a text column; see ``text_fingerprint``."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(x, words) for x in batch], dtype="int64")

    return fingerprint(text)


def spanning_links(fingerprints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of at most ``distance`` bits that connect what such links connect, one per newly reached member."""
    values = np.unique(fingerprints)
    links, waiting = [], np.ones(len(values), bool)
    while waiting.any():
        first = int(waiting.argmax())
        waiting[first] = False
        reached = [first]
        while reached and waiting.any():
            x = values[reached.pop()]
            near = np.flatnonzero(waiting & (np.bitwise_count((values ^ x).view(np.uint64)) <= distance))
            waiting[near] = False
            reached += near.tolist()
            links += [(int(x), int(values[i])) for i in near]
    return links


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of column ``fp`` that connect all values ``distance`` bits apart.

    The bits are cut into so few segments that one of them differs by at most
    one bit.  Each value is filed under every variant of every segment with one
    bit deleted; values that share a variant are compared in full.  A variant
    shared by many values is cut into blocks, and each pair of blocks is one
    small task, so no group is ever held whole and no link is lost.
    """
    segments = distance // 2 + 1
    edges = [BITS * s // segments for s in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    variants = (fingerprints.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("bit", "mask"))
                .select("fp", "bit", F.col("fp").bitwiseAND(F.col("mask")).alias("rest")))
    shared = variants.groupBy("bit", "rest").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    cells = (variants.join(shuffled(shared), ["bit", "rest"])
             .withColumn("own", F.pmod(F.xxhash64("fp"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .groupBy("bit", "rest", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("fp").alias("members")))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.asarray(x, np.int64), distance)] for x in members])

    return cells.select(F.explode_outer(linked("members")).alias("link")).where("link is not null").select("link.a", "link.b").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Groups of texts whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``key``, ``fp`` (long) and ``component_id``,
    the smallest key in the group, its own if the text is alone.  NULL and empty
    texts share fingerprint 0 and are linked like any others.  Repeated rows get
    equal results; a NULL key never names a group.  An empty table gives an
    empty result.  Other columns are not read.
    """
    prints = stored(docs.select(F.col(key), simhash(F.col(text), words).alias("fp")), "fingerprints")
    values = stored(prints.groupBy("fp").agg(F.min(key).alias("first")), "values")
    groups = connected_components(fingerprint_links(values.select("fp"), distance))
    members = values.join(shuffled(groups.withColumnRenamed("node", "fp")), "fp")
    firsts = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(shuffled(firsts), "root").select("fp", "component_id")
    names = values.join(shuffled(named), "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(shuffled(names), "fp").select(key, "fp", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
