"""Small helpers that the text operators share: stored tables, tokenizer files, bounded samples."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import shared_root, unique_suffix


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage and survives lost executors; later steps reread the
    rows instead of computing them again.
    """
    path = f"{shared_root(df.sparkSession)}/llm-{unique_suffix()}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the corpus, so that a join with it never gathers it on the driver to broadcast it."""
    return df.hint("merge")


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def labelled_sample(rows: DataFrame, key: str, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of every label, or all where there are fewer.

    Which rows are taken depends on a hash of ``key`` alone, so a repeated run
    takes the same ones.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.where(F.lit(False))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_label / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    return rows.where(draw < share[F.col(label)])
