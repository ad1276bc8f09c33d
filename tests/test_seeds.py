import csv

import pytest

from tablekit.sources.seeds import SeedColumnsChanged, SeedTargetIsView, infer_types, load_seed

# Made-up seed files for the tests, with awkward values.
FILES = {
    "awkward.csv": [
        'code,amount,flag,when_day,when_ts,label,empty',
        '007,1,true,2026-01-02,2026-01-02 03:04:05,"a, b",',
        '12,1.5,TRUE,2026-02-03,2026-02-03 00:00:00,"say ""hi""",',
        '-3,7,False,2026-03-04,,  padded  ,',
        '12,1.5,TRUE,2026-02-03,2026-02-03 00:00:00,"say ""hi""",',
    ],
    "header_only.csv": ["a,b"],
}


def lines_df(spark):
    rows = []
    n = 0
    for name, lines in FILES.items():
        for i, line in enumerate(lines, start=1):
            n += 1
            rows.append((n, name, i * 10, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_inference(spark):
    got = {(r.file_name, r.column_name): r.inferred_type for r in infer_types(lines_df(spark)).collect()}
    assert got == {
        ("awkward.csv", "code"): "bigint", ("awkward.csv", "amount"): "double", ("awkward.csv", "flag"): "boolean",
        ("awkward.csv", "when_day"): "date", ("awkward.csv", "when_ts"): "timestamp_ntz",
        ("awkward.csv", "label"): "string", ("awkward.csv", "empty"): "string",
        ("header_only.csv", "a"): "string", ("header_only.csv", "b"): "string",
    }


def test_values_survive_against_python_csv(spark, ws):
    result = load_seed(ws, "awkward", lines_df(spark), "awkward.csv", column_types={"code": "string"})
    assert result.status == "CREATE" and result.rows == 4
    expected = [r for r in csv.reader(FILES["awkward.csv"][1:])]
    got = [r for r in result.table.collect()]
    assert sorted(r.code for r in got) == sorted(e[0] for e in expected)
    assert sorted(r.label for r in got) == sorted(e[5] for e in expected)
    assert {r.label for r in got} >= {"a, b", 'say "hi"', "  padded  "}
    assert all(r.empty is None for r in got)
    assert sorted(r.flag for r in got) == [False, True, True, True]


def test_reload_keeps_schema_and_replaces_rows(spark, ws):
    lines = lines_df(spark)
    load_seed(ws, "awkward", lines, "awkward.csv", column_types={"code": "string"})
    again = load_seed(ws, "awkward", lines, "awkward.csv")
    assert again.status == "INSERT" and again.rows == 4
    assert ws.table("awkward").count() == 4
    assert dict(ws.table("awkward").dtypes)["code"] == "string"
    refreshed = load_seed(ws, "awkward", lines, "awkward.csv", full_refresh=True)
    assert refreshed.status == "CREATE" and dict(refreshed.table.dtypes)["code"] == "bigint"


def test_header_only_and_view_target(spark, ws):
    result = load_seed(ws, "empty", lines_df(spark), "header_only.csv")
    assert result.rows == 0 and result.table.columns == ["a", "b"]
    spark.sql(f"CREATE VIEW {ws.qualify('v')} AS SELECT 1 AS a")
    with pytest.raises(SeedTargetIsView):
        load_seed(ws, "v", lines_df(spark), "awkward.csv")


def test_lines_that_cannot_be_read_are_set_aside(spark, ws):
    # made-up lines, some of them damaged on purpose
    text = ["a,b", "1,2", "1,2,3", "1", '"x,y","say ""hi"""', '"open,2', '"x"y,2', 'in "quotes",2', ",", "", '"",é', "1,2,"]
    lines = spark.createDataFrame([(i, "f.csv", i, line) for i, line in enumerate(text)], "line_id long, file_name string, line_no long, line string")
    for _ in range(2):
        result = load_seed(ws, "f", lines, "f.csv", {"a": "string", "b": "string"})
        assert (result.rows, result.rejected) == (5, 6)
        assert {(r.a, r.b) for r in result.table.collect()} == {("1", "2"), ("x,y", 'say "hi"'), ('in "quotes"', "2"), (None, None), (None, "é")}
        assert {(r.line, r.reason) for r in ws.table("f__rejected").collect()} == {
            ("1,2,3", "too_many_fields"), ("1,2,", "too_many_fields"), ("1", "too_few_fields"), ("", "too_few_fields"),
            ('"open,2', "bad_quote"), ('"x"y,2', "bad_quote")}


def test_new_columns_need_a_full_refresh(spark, ws):
    def lines(*text):
        return spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(text)], "file_name string, line_no long, line string")

    load_seed(ws, "f", lines("a", "1"), "f.csv")
    with pytest.raises(SeedColumnsChanged):
        load_seed(ws, "f", lines("a,b", "1,2"), "f.csv")
    assert load_seed(ws, "f", lines("a,b", "1,2"), "f.csv", full_refresh=True).table.collect() == [(1, 2)]
