"""Seed jobs: load the CSV seed files carried in ``seed_lines`` as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.common import job_workspace
from tablekit.sources.seeds import infer_types, load_seed
from tablekit.sources.tables import read_landed

PROMO_CODES = "promo_codes.csv"
PROMO_OVERRIDES = {"code": "string", "discount": "decimal(10,2)"}


def seed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "seed_lines")


def seed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load promo_codes.csv with inferred types; the status line carries the row count."""
    ws = job_workspace(spark, "seed")
    return load_seed(ws, "promo_codes", seed_lines(spark, folder), PROMO_CODES).table


def seed_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """The type chosen for every column of every seed file, over all of its values."""
    return infer_types(seed_lines(spark, folder))


def seed_column_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Load promo_codes.csv with declared types for code and discount; the rest inferred."""
    ws = job_workspace(spark, "seed_ovr")
    return load_seed(ws, "promo_codes", seed_lines(spark, folder), PROMO_CODES, column_types=PROMO_OVERRIDES).table


def seed_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load promo_codes.csv, then load it again without full refresh: rows replaced, schema kept."""
    ws = job_workspace(spark, "seed_rel")
    lines = seed_lines(spark, folder)
    load_seed(ws, "promo_codes", lines, PROMO_CODES)
    return load_seed(ws, "promo_codes", lines, PROMO_CODES).table


PARTNER_RATES = "partner_rates.csv"
PARTNER_RATE_COLUMNS = ["partner_code", "region", "rate", "starts_on", "remark"]


def seed_lines_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the partners' rates twice, as text; every line stands in the seed table or, with a reason, among the rejected."""
    ws = job_workspace(spark, "seed_bad")
    lines = read_landed(spark, folder, "partner_rate_lines")
    for _ in range(2):
        load_seed(ws, "partner_rates", lines, PARTNER_RATES, dict.fromkeys(PARTNER_RATE_COLUMNS, "string"), keep=("line_id", "line_no"))
    good = ws.table("partner_rates").withColumn("reason", F.lit(None).cast("string"))
    if ws.exists("partner_rates__rejected"):
        good = good.unionByName(ws.table("partner_rates__rejected").drop("line"), allowMissingColumns=True)
    return good.select("line_id", "line_no", "reason", *PARTNER_RATE_COLUMNS)


# Every data line, read by matching it as a whole: either all its fields are well formed or a quote is broken.
SEED_LINES_MALFORMED_SQL = """
WITH l AS (SELECT line_id, line_no, line, regexp_full_match(line, '("([^"]|"")*"|[^",][^,]*|)(,("([^"]|"")*"|[^",][^,]*|))*', 's') AS ok,
                  regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),') AS raw
           FROM partner_rate_lines WHERE file_name = 'partner_rates.csv' AND line_no > 1),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_quote' WHEN len(raw) > 5 THEN 'too_many_fields' WHEN len(raw) < 5 THEN 'too_few_fields' END AS reason,
             list_transform(raw, lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-3], '""', '"') ELSE x[1:-2] END, '')) AS p FROM l)
SELECT line_id, line_no, reason, CASE WHEN reason IS NULL THEN p[1] END AS partner_code, CASE WHEN reason IS NULL THEN p[2] END AS region,
       CASE WHEN reason IS NULL THEN p[3] END AS rate, CASE WHEN reason IS NULL THEN p[4] END AS starts_on,
       CASE WHEN reason IS NULL THEN p[5] END AS remark FROM r
"""

# Same rows in SQL: promo_codes.csv parsed by DuckDB's CSV reader with the types
# the inference must choose.
SEED_CSV_LOAD_SQL = """
WITH f AS (SELECT line_no, line FROM seed_lines WHERE file_name = 'promo_codes.csv'),
d AS (SELECT line FROM f WHERE line_no > (SELECT min(line_no) FROM f))
SELECT CAST(p[1] AS BIGINT) AS code, CAST(p[2] AS BIGINT) AS account_id, CAST(p[3] AS DOUBLE) AS discount,
       CAST(p[4] AS TIMESTAMP) AS valid_from, p[5] AS channel, p[6] AS note
FROM (SELECT regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),') AS raw FROM d) t,
     LATERAL (SELECT list_transform(raw, lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-3], '""', '"')
                                                          ELSE x[1:-2] END, '')) AS p)
"""

SEED_FULL_REFRESH_SQL = """
WITH f AS (SELECT line_no, line FROM seed_lines WHERE file_name = 'tier_limits.csv'),
d AS (SELECT line FROM f WHERE line_no > (SELECT min(line_no) FROM f))
SELECT p[1] AS tier, CAST(p[2] AS BIGINT) AS daily_limit, CAST(p[3] AS DOUBLE) AS monthly_fee,
       CAST(p[4] AS BOOLEAN) AS is_public, CAST(p[5] AS TIMESTAMP) AS effective_from
FROM (SELECT regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),') AS raw FROM d) t,
     LATERAL (SELECT list_transform(raw, lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-3], '""', '"')
                                                               ELSE x[1:-2] END, '')) AS p)
"""

SEED_COLUMN_OVERRIDES_SQL = (SEED_CSV_LOAD_SQL
                             .replace("CAST(p[1] AS BIGINT) AS code", "p[1] AS code")
                             .replace("CAST(p[3] AS DOUBLE) AS discount", "CAST(p[3] AS DECIMAL(10,2)) AS discount"))

# Inferred type per file and header column, with the same rules stated as
# patterns over every parsed value.
SEED_TYPE_INFERENCE_SQL = """
WITH l AS (SELECT file_name, line_no, line, min(line_no) OVER (PARTITION BY file_name) AS h FROM seed_lines),
p AS (SELECT file_name, line_no = h AS is_header,
             list_transform(regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),'),
                            lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-3], '""', '"') ELSE x[1:-2] END, ''))
               AS f FROM l),
cells AS (SELECT file_name, is_header, unnest(f) AS v, unnest(range(len(f))) AS i FROM p),
header AS (SELECT file_name, CAST(i AS INTEGER) AS column_index, v AS column_name FROM cells WHERE is_header),
stats AS (
  SELECT file_name, CAST(i AS INTEGER) AS column_index, count(v) AS n,
         bool_and(v IS NULL OR lower(v) IN ('true', 'false')) AS is_bool,
         bool_and(v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS is_bigint,
         bool_and(v IS NULL OR regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS is_double,
         bool_and(v IS NULL OR (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL)) AS is_date,
         bool_and(v IS NULL OR (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL)) AS is_ts
  FROM cells WHERE NOT is_header GROUP BY 1, 2)
SELECT h.file_name, h.column_index, h.column_name,
       CASE WHEN s.n IS NULL OR s.n = 0 THEN 'string' WHEN s.is_bool THEN 'boolean' WHEN s.is_bigint THEN 'bigint'
            WHEN s.is_double THEN 'double' WHEN s.is_date THEN 'date' WHEN s.is_ts THEN 'timestamp_ntz'
            ELSE 'string' END AS inferred_type
FROM header h LEFT JOIN stats s USING (file_name, column_index)
"""
