"""Document quality by co-training: a text classifier and a metadata classifier teach each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table, stored

#: Byte classes counted in a text: upper case, lower case and non-ASCII, digits, white space, sentence marks, other marks.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", bytes([*range(97, 123), *range(128, 256)]), b"0123456789", b" \t\n\r", b".,;:'\"?-()"]
BYTE_CLASS = np.full(256, len(BYTE_CLASSES))
for number, members in enumerate(BYTE_CLASSES):
    BYTE_CLASS[list(members)] = number
SOURCE_SLOTS, LANGUAGE_SLOTS = 32, 8
PAGE_FEATURES = 3 + SOURCE_SLOTS + LANGUAGE_SLOTS


def text_features(text: str | None) -> np.ndarray:
    """What the content looks like: shares of byte classes and their roots, word lengths, repetition, length."""
    text = text or ""
    data, words = text.encode("utf-8", "replace"), text.split()
    shares = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=len(BYTE_CLASSES) + 1) / max(1, len(data))
    n = max(1, len(words))
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    return np.r_[1.0, shares, np.sqrt(shares[[0, *range(2, len(BYTE_CLASSES) + 1)]]), len(set(words)) / n, np.sqrt(repeats),
                 min(len(text) / n, 40) / 10, np.log1p(len(words)) / 10, text.count("\n") / n]


TEXT_FEATURES = len(text_features(""))


def page_features(source: str | None, lang: str | None, size: int | None) -> np.ndarray:
    """What is known about the page: hashed source and language, and its size."""
    out = np.zeros(PAGE_FEATURES)
    length = np.log1p(max(0, 0 if size is None or size != size else size)) / 10
    out[:3] = 1, length, length * length
    out[3 + xxhash.xxh32_intdigest(source or "") % SOURCE_SLOTS] = 1
    out[3 + SOURCE_SLOTS + xxhash.xxh32_intdigest(lang or "") % LANGUAGE_SLOTS] = 1
    return out


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


@dataclass
class QualityModel:
    """Weights of both views and of their calibrated combination."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def views(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Intercept and the logits of both views: the features of the combination."""
        return np.c_[np.ones(len(text)), np.clip(text @ self.text, -30, 30) / 10, np.clip(page @ self.page, -30, 30) / 10]


def newton(rows: DataFrame, problems, sizes: list[int], steps: int, ridge: float = 1.0) -> list[np.ndarray]:
    """Fit logistic regressions over all rows, several at once.

    ``problems`` turns a batch into (features, target, weight) per regression.
    Tasks add up gradients and curvature, Spark sums them by place, and only
    those sums reach the driver.
    """
    fitted = [np.zeros(n) for n in sizes]

    def sums(batches: Iterator[pd.DataFrame], current: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros((n + 1, n)) for n in sizes]
        for batch in batches:
            for total, now, (x, y, w) in zip(totals, current, problems(batch)):
                p = probability(x, now)
                total[0] += x.T @ (w * (y - p))
                total[1:] += (x * (w * p * (1 - p))[:, None]).T @ x
        flat = np.concatenate([t.ravel() for t in totals])
        yield pd.DataFrame({"place": np.arange(len(flat)), "total": flat})

    for _ in range(steps):
        found = np.zeros(sum(n * (n + 1) for n in sizes))
        for place, total in rows.mapInPandas(lambda b, c=fitted: sums(b, c), "place int, total double").groupBy("place") \
                .agg(F.sum("total")).collect():
            found[place] = total
        parts = np.split(found, np.cumsum([n * (n + 1) for n in sizes])[:-1])
        fitted = [now + np.linalg.solve(part.reshape(-1, n)[1:] + ridge * np.eye(n), part[:n] - ridge * now)
                  for now, part, n in zip(fitted, parts, sizes)]
    return fitted


def train(docs: DataFrame, labels: DataFrame, rounds: int = 3, confidence: float = 0.97, steps: int = 4) -> QualityModel:
    """Co-train on all documents.

    Each view first learns from the labelled documents.  In each further round
    a document without a label counts for one view with the label that the other
    view is confident of.  One fifth of the labels is kept back to calibrate and
    weigh both views.  ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows
    with a NULL there are ignored, and of contradicting ones the larger counts.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            page = [page_features(*x) for x in zip(b["source"], b["lang"], b["n_chars"])]
            yield pd.DataFrame({"doc_id": b["doc_id"], "text": [text_features(x) for x in b["text"]], "page": page})

    table = docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("double")).mapInPandas(
        features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text array<float>, page array<float>")
    rows = stored(table.join(known, "doc_id", "left").select(
        "text", "page", F.col("quality").cast("double"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("back")), "features")

    def matrices(b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return (np.stack(b["text"]).astype(float), np.stack(b["page"]).astype(float), b["quality"].to_numpy(float), b["back"].to_numpy(bool))

    model = None
    for _ in range(rounds):

        def lessons(b: pd.DataFrame, taught=model):
            text, page, y, back = matrices(b)
            given = ~np.isnan(y) & ~back
            for own, other in ((text, "page"), (page, "text")):
                label, weight = np.where(given, y, 0), given.astype(float)
                if taught is not None:
                    p = probability(page if other == "page" else text, getattr(taught, other))
                    sure = np.isnan(y) & (np.maximum(p, 1 - p) >= confidence)
                    label, weight = np.where(sure, p > 0.5, label), np.where(sure, 0.5, weight)
                yield own, label, weight

        text, page = newton(rows, lessons, [TEXT_FEATURES, PAGE_FEATURES], steps)
        model = QualityModel(text, page, np.zeros(3))

    def held_back(b: pd.DataFrame):
        text, page, y, back = matrices(b)
        yield model.views(text, page), np.nan_to_num(y), (~np.isnan(y) & back).astype(float)

    return QualityModel(text, page, newton(rows.where("back and quality is not null"), held_back, [3], steps, ridge=0.01)[0])


def quality(docs: DataFrame, model: QualityModel) -> Column:
    """Column with ``score`` and both views' own scores, 0 to 1, for documents with the usual columns.

    NULLs count as empty text, unknown source, language or size.  Without any
    labels to learn from every score is 0.5.
    """

    @F.pandas_udf("score double, text_score double, page_score double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, source, lang, size in batches:
            text = np.array([text_features(x) for x in texts]).reshape(-1, TEXT_FEATURES)
            page = np.array([page_features(*x) for x in zip(source, lang, size)]).reshape(-1, PAGE_FEATURES)
            yield pd.DataFrame({"score": probability(model.views(text, page), model.combined),
                                "text_score": probability(text, model.text), "page_score": probability(page, model.page)})

    return score(docs["text"], docs["source"], docs["lang"], docs["n_chars"].cast("double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones and from each other."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality(docs, model).alias("found")).select("doc_id", "found.*")
    return scored.withColumn("keep", F.col("score") >= 0.5)
