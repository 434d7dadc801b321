"""Times read and written alike whatever the session's zone, also when its clocks change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsflow.functions.time import parse_iso_utc, utc_iso_text

CASES = {
    "2025-11-02T06:30:00Z": "2025-11-02T06:30:00.000000Z",
    "2025-11-02T05:30:00.25Z": "2025-11-02T05:30:00.250000Z",
    "2025-03-09T02:30:00": "2025-03-09T02:30:00.000000Z",
    "2025-03-09 04:30:00+02:00": "2025-03-09T02:30:00.000000Z",
    "1969-12-31T23:59:59.999999Z": "1969-12-31T23:59:59.999999Z",
    "2025-01-05": "2025-01-05T00:00:00.000000Z",
    "12:30": None, "soon": None, "": None, None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = spark.createDataFrame([(t,) for t in CASES], "t string")
        rows = texts.select("t", utc_iso_text(parse_iso_utc(F.col("t"), spark)).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.t: r.back for r in rows} == CASES
