"""CSV seed files: parse, infer column types over all values, load as typed tables.

A seed file arrives as lines (``file_name``, ``line_no``, ``line``); the
smallest line number of a file is its header.  Fields are comma-separated and
may be double-quoted, with a doubled quote standing for one quote; an empty
field is NULL and no field is trimmed.  A line with a broken quote or another
number of fields than the header is set aside with a reason.

Types are inferred by one aggregate over every value of every file: for each
column and candidate type, whether all non-NULL values fit.  The first type
that fits wins, in this order: boolean (``true``/``false`` in any case),
bigint (optional sign and digits, so ``007`` is 7), double (decimal numbers,
so ``5`` and ``7.5`` mix to double), date (``yyyy-MM-dd``), timestamp_ntz
(``yyyy-MM-dd HH:mm:ss``), else string.  A column with no value is string.
"""

from __future__ import annotations

import csv
import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablekit.operators.relations import Layout, Workspace, bulk_overwrite, describe_table, publish_table
from tablekit.session import unique_suffix

# A field, up to the next comma: quoted with doubled quotes inside, or text that doesn't start with a quote.
FIELD = r'''"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'''

# Candidate types in the order they are tried, with the pattern a value must match.
TYPE_PATTERNS = (
    ("boolean", r"(?i)^(true|false)$"),
    ("bigint", r"^[+-]?[0-9]+$"),
    ("double", r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"),
    ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("timestamp_ntz", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
)


class SeedTargetIsView(ValueError):
    """A seed cannot be loaded into a view."""


class SeedColumnsChanged(ValueError):
    """A seed file has columns that its table lacks; only a full refresh takes them in."""


def _fits(value: Column, type_name: str, pattern: str) -> Column:
    ok = value.rlike(pattern)
    if type_name != "boolean":
        ok = ok & value.try_cast(type_name).isNotNull()
    return ok


def convert(value: Column, type_name: str) -> Column:
    """Convert raw text to ``type_name``; ``string`` keeps the text exactly."""
    if type_name == "string":
        return value
    if type_name == "boolean":
        return F.lower(value) == F.lit("true")
    return value.cast(type_name)


def _first_lines(lines: DataFrame):
    """Header line and its number per file (one row per file)."""
    return lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"),
                                          F.min("line_no").alias("header_no")).collect()


def seed_headers(lines: DataFrame) -> dict[str, list[str]]:
    """Header fields per file.  One line per file reaches the driver."""
    return {r["file_name"]: next(csv.reader([r["header"]], delimiter=",", quotechar='"')) if r["header"] else []
            for r in _first_lines(lines)}


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but each file's header line.

    The header line numbers (one per file) become a literal map, so no
    shuffle groups a large file's lines into one task.
    """
    firsts = _first_lines(lines)
    if not firsts:
        return lines
    header_no = F.create_map(*[x for r in firsts for x in (F.lit(r["file_name"]), F.lit(r["header_no"]))])
    return lines.where(F.col("line_no") > F.element_at(header_no, F.col("file_name")))


def line_fields(line: Column) -> Column:
    """The fields of a line as exact text, without the quotes around them; empty ones are NULL."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({FIELD}),"), F.lit(1))
    return F.transform(raw, lambda x: F.nullif(
        F.when(x.startswith('"'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x), F.lit("")))


def line_fault(line: Column, width: int) -> Column:
    """Why a line can't be loaded: ``bad_quote``, ``too_many_fields`` or ``too_few_fields``; else NULL."""
    rest = F.regexp_replace(F.concat(line, F.lit(",")), rf"\G(?:{FIELD}),", "")
    fields = F.size(line_fields(line))
    return F.when(rest != "", "bad_quote").when(fields > width, "too_many_fields").when(fields < width, "too_few_fields")


def parse_fields(lines: DataFrame, width: int) -> DataFrame:
    """Split each line into ``f0 .. f<width-1>`` string fields; fields that a line lacks are NULL."""
    return lines.select("*", line_fields(F.col("line")).alias("__row")).select(
        *lines.columns, *[F.get("__row", F.lit(i)).alias(f"f{i}") for i in range(width)])


def infer_types(lines: DataFrame, headers: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Inferred type per file and header column, from one aggregate over all data lines.

    Output: ``file_name, column_index, column_name, inferred_type``.
    """
    spark = lines.sparkSession
    headers = headers if headers is not None else seed_headers(lines)
    width = max([len(h) for h in headers.values()] + [1])
    fields = parse_fields(data_lines(lines), width)
    cells = fields.select("file_name", F.posexplode(F.array(*[F.col(f"f{i}") for i in range(width)]))
                          .alias("column_index", "value"))
    aggs = [F.count("value").alias("n_values")]
    for name, pattern in TYPE_PATTERNS:
        aggs.append(F.bool_and(F.col("value").isNull() | _fits(F.col("value"), name, pattern)).alias(name))
    stats = cells.groupBy("file_name", "column_index").agg(*aggs)
    chosen = F.lit("string")
    for name, _ in reversed(TYPE_PATTERNS):
        chosen = F.when(F.col(name), F.lit(name)).otherwise(chosen)
    chosen = F.when(F.col("n_values") == 0, F.lit("string")).otherwise(chosen)
    header_rows = [(f, i, c) for f, cols in headers.items() for i, c in enumerate(cols)]
    header_df = spark.createDataFrame(header_rows, "file_name string, column_index int, column_name string")
    return (header_df.join(stats.select("file_name", F.col("column_index").cast("int"), chosen.alias("inferred_type")),
                           ["file_name", "column_index"], "left")
            .select("file_name", "column_index", "column_name",
                    F.coalesce("inferred_type", F.lit("string")).alias("inferred_type")))


def seed_rows(lines: DataFrame, file_name: str, keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Raw string rows of one seed file, named by its header; ``keep`` columns of the lines stand first."""
    mine = lines.where(F.col("file_name") == F.lit(file_name))
    header = seed_headers(mine).get(file_name)
    if header is None:
        raise ValueError(f"no seed file named {file_name}")
    fields = parse_fields(data_lines(mine), len(header))
    return fields.select(*keep, *[F.col(f"f{i}").alias(c) for i, c in enumerate(header)]), header


@dataclasses.dataclass
class SeedResult:
    status: str
    rows: int
    table: DataFrame
    #: Lines set aside in the table ``<name>__rejected``.
    rejected: int = 0

    @property
    def message(self) -> str:
        return f"{self.status} {self.rows}" + (f", {self.rejected} rejected" if self.rejected else "")


def typed_seed(lines: DataFrame, file_name: str, column_types: Mapping[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One seed file as typed rows: overrides first, inferred types for the rest."""
    raw, header = seed_rows(lines, file_name, keep)
    overrides = dict(column_types or {})
    inferred = {}
    if any(c not in overrides for c in header):
        mine = lines.where(F.col("file_name") == F.lit(file_name))
        inferred = {r["column_name"]: r["inferred_type"]
                    for r in infer_types(mine, {file_name: header}).collect()}
    return raw.select(*keep, *[convert(F.col(c), overrides.get(c) or inferred.get(c, "string")).alias(c) for c in header])


def load_seed(ws: Workspace, name: str, lines: DataFrame, file_name: str,
              column_types: Mapping[str, str] | None = None, full_refresh: bool = False, keep: Sequence[str] = (),
              comment: str | None = None, column_comments: Mapping[str, str] | None = None) -> SeedResult:
    """Load a seed file into table ``name`` and report ``CREATE n`` or ``INSERT n``.

    A new table, or a full refresh, infers types again and publishes a new
    table in place of the old one (the old one stays readable if the build
    fails).  Otherwise the rows are replaced and the table keeps its columns
    and types; values are converted to them by name, and a file with other
    columns is refused.  So is a view.  The row count is observed while the
    rows are written.

    Lines that can't be read stand in ``<name>__rejected`` with their text and
    a reason, in place of those of the load before.  ``keep`` names columns of
    the lines, such as their numbers, to store in both tables.  ``comment`` and
    ``column_comments`` describe the table from this load on.
    """
    kind = ws.kind(name)
    if kind == "VIEW":
        raise SeedTargetIsView(f"{ws.database}.{name} is a view; a seed needs a table")
    mine = lines.where(F.col("file_name") == F.lit(file_name))
    header = seed_headers(mine).get(file_name)
    if header is None:
        raise ValueError(f"no seed file named {file_name}")
    if kind and not full_refresh and (new := [c for c in header if c not in ws.table_columns(name)]):
        raise SeedColumnsChanged(f"{file_name} has columns that {name} lacks: {', '.join(new)}; a full refresh adds them")
    fault = line_fault(F.col("line"), max(1, len(header)))
    rejected, faulty = name + "__rejected", data_lines(mine).withColumn("reason", fault).where("reason is not null")
    n_rejected = faulty.count()
    if n_rejected or ws.exists(rejected):
        publish_table(ws, rejected, faulty.select(*dict.fromkeys([*keep, "line_no", "line", "reason"])))
    lines = mine.where(fault.isNull())
    obs = Observation(f"seed_{unique_suffix()}")
    if kind is None or full_refresh:
        rows = typed_seed(lines, file_name, column_types, keep).observe(obs, F.count(F.lit(1)).alias("n"))
        table = publish_table(ws, name, rows, Layout(comment=comment, column_comments=column_comments or {}))
        return SeedResult("CREATE", obs.get["n"], table, n_rejected)
    raw, _ = seed_rows(lines, file_name, keep)
    target = {f.name: f.dataType.simpleString() for f in ws.table(name).schema.fields}
    overrides = dict(column_types or {})
    cols = [convert(F.col(c), overrides.get(c) or target[c]).alias(c) for c in header]
    rows = raw.select(*keep, *cols).observe(obs, F.count(F.lit(1)).alias("n"))
    bulk_overwrite(ws, name, rows)
    describe_table(ws, name, comment, column_comments)
    return SeedResult("INSERT", obs.get["n"], ws.table(name), n_rejected)
