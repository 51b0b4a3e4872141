"""Per-series reports against their SQL statements on the mid-size and odd table sets."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, spark_rows
from tidemark.plans import series

CASES = [
    (series.forward_fill_by_series, series.FORWARD_FILL_BY_SERIES_SQL, ["variable", "date"]),
    (series.pct_change_by_series, series.PCT_CHANGE_BY_SERIES_SQL, ["variable", "date"]),
    (series.rolling_stats_by_series, series.ROLLING_STATS_BY_SERIES_SQL, ["variable", "date"]),
    (series.weekly_ohlc, series.WEEKLY_OHLC_SQL, ["variable", "week_start"]),
    (series.monthly_resample, series.MONTHLY_RESAMPLE_SQL, ["variable", "month"]),
    (series.yoy_change, series.YOY_CHANGE_SQL, ["variable", "date"]),
    (series.max_drawdown, series.MAX_DRAWDOWN_SQL, ["variable"]),
    (series.linear_trend_by_series, series.LINEAR_TREND_BY_SERIES_SQL, ["variable"]),
    (series.change_outliers, series.CHANGE_OUTLIERS_SQL, ["variable", "date"]),
    (series.top_movers_per_day, series.TOP_MOVERS_PER_DAY_SQL, ["date", "rank"]),
    (series.aligned_filled_long, series.ALIGNED_FILLED_LONG_SQL, ["variable", "date"]),
    (series.rate_gap_spread, series.RATE_GAP_SPREAD_SQL, ["date"]),
    (series.parallel_gaps_all_feeds, series.PARALLEL_GAPS_ALL_FEEDS_SQL, ["variable", "date"]),
    (series.asof_official_for_quotes, series.ASOF_OFFICIAL_FOR_QUOTES_SQL, ["variable", "date"]),
    (series.cumulative_inflation_index, series.CUMULATIVE_INFLATION_INDEX_SQL, ["date"]),
    (series.real_official_rate, series.REAL_OFFICIAL_RATE_SQL, ["date"]),
    (series.series_summary, series.SERIES_SUMMARY_SQL, ["variable"]),
    (series.series_freshness, series.SERIES_FRESHNESS_SQL, ["variable"]),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, oracle, data_root, name, job, sql, key):
    d = os.path.join(data_root, name)
    assert_same_rows(spark_rows(job(spark, d)), oracle.query(d, sql), key=key, rel=1e-7, abs_=1e-9)
