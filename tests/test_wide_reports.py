"""Wide-table and gold reports against their SQL statements."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, spark_rows
from tidemark.plans import indicators, wide

CASES = [
    (wide.align_series_wide, wide.ALIGN_SERIES_WIDE_SQL, ["date"]),
    (wide.silver_as_of, wide.SILVER_AS_OF_SQL, ["date"]),
    (wide.silver_preview, wide.SILVER_PREVIEW_SQL, ["date"]),
    (wide.silver_long, wide.SILVER_LONG_SQL, ["date", "variable"]),
    (wide.calendar_filled_silver, wide.CALENDAR_FILLED_SILVER_SQL, ["date"]),
    (wide.cross_series_ratio, wide.CROSS_SERIES_RATIO_SQL, ["date"]),
    (wide.linear_interpolation_fill, wide.LINEAR_INTERPOLATION_FILL_SQL, ["date"]),
    (wide.fill_age, wide.FILL_AGE_SQL, ["date", "variable"]),
    (indicators.gold_as_of, indicators.GOLD_AS_OF_SQL, ["date"]),
    (indicators.gold_sorted_export, indicators.GOLD_SORTED_EXPORT_SQL, ["date"]),
    (indicators.rolling_correlation, indicators.ROLLING_CORRELATION_SQL, ["date"]),
    (indicators.gap_regimes, indicators.GAP_REGIMES_SQL, ["start_date"]),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, oracle, data_root, name, job, sql, key):
    d = os.path.join(data_root, name)
    assert_same_rows(spark_rows(job(spark, d)), oracle.query(d, sql), key=key, rel=1e-7, abs_=1e-9)


def test_silver_preview_is_ordered(spark, data_root):
    rows = wide.silver_preview(spark, os.path.join(data_root, "sf0.01")).collect()
    dates = [r["date"] for r in rows]
    assert dates == sorted(dates) and len(dates) == 20
