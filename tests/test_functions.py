import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tablekit.functions.scalar import TIME_UNITS, timestamp_add, version_id


def test_version_id_text(spark):
    rows = [(1, dt.datetime(2026, 3, 5, 2, 0)), (2, dt.datetime(2026, 3, 5, 2, 0, 0, 120000)), (None, None)]
    df = spark.createDataFrame(rows, "k bigint, u timestamp_ntz")
    got = [r[0] for r in df.select(version_id("k", "u")).collect()]
    texts = ["1|2026-03-05 02:00:00", "2|2026-03-05 02:00:00.12", "|"]
    assert got == [hashlib.md5(t.encode()).hexdigest() for t in texts]


def test_timestamp_add_units_and_month_end(spark):
    ts = F.lit(dt.datetime(2026, 1, 31, 10, 0)).cast("timestamp_ntz")
    r = spark.range(1).select(timestamp_add(ts, 1, "mm").alias("m"), timestamp_add(ts, 90, "mi").alias("mi"),
                              timestamp_add(ts, 1, "yyyy").alias("y"), timestamp_add(ts, -1, "dd").alias("d")).first()
    assert r.m == dt.datetime(2026, 2, 28, 10, 0)
    assert r.mi == dt.datetime(2026, 1, 31, 11, 30)
    assert r.y == dt.datetime(2027, 1, 31, 10, 0)
    assert r.d == dt.datetime(2026, 1, 30, 10, 0)
    assert set(TIME_UNITS) >= {"yyyy", "mm", "dd", "hh", "mi", "ss"}
    with pytest.raises(ValueError):
        timestamp_add(ts, 1, "fortnight")
