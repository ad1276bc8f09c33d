"""Pipeline stages on tables with extra columns and without rows, and schema checks of tool arguments."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablekit.llm import language_id, tool_calls

EXTRA = ("found", "spans", "row", "rank", "fits", "score", "fp")


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Made-up documents with columns that the stages also use for themselves, and labels for half of them."""
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(300)]
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(60)]
    bad = ["$$ >> " * 40 + str(i) for i in range(30)]
    folder = str(tmp_path_factory.mktemp("stages"))
    rows = [(i, t, "aa", "s", len(t)) for i, t in enumerate(good + good[:5] + bad)]
    spark.createDataFrame([(i, int(i < 65), 0) for i in range(0, 95, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.col("doc_id") for name in EXTRA}), folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_leave_extra_columns_alone(spark, documents, name, stage):
    docs, folder = documents
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[c] == r["doc_id"] for r in rows for c in EXTRA)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_numerals_are_no_letters():
    assert language_id.words_of("½ ² Ⅷ 12 _") == []
    assert language_id.words_of("x²y Ab3c") == ["x", "y", "ab", "c"]


@pytest.mark.parametrize("value, schema, wrong", [
    (None, {"type": ["string", "null"]}, None),
    (3, {"type": ["string", "null"]}, "arguments: not string or null"),
    ("a1", {"type": "string", "pattern": "^[a-z]+$"}, "arguments: breaks the pattern"),
    (2, {"anyOf": [{"type": "string"}, {"type": "integer", "maximum": 3}]}, None),
    (4, {"anyOf": [{"type": "string"}, {"type": "integer", "maximum": 3}]}, "arguments: fits none of the choices"),
    ({"a": 1}, {"additionalProperties": {"type": "string"}}, "arguments.a: not string"),
    ({"a": 1}, {"oneOf": []}, "arguments: the schema's oneOf can't be checked"),
])
def test_arguments_against_schemas(value, schema, wrong):
    assert tool_calls.fault(value, schema) == wrong
