"""Quality, revision and fetch-log reports against their SQL statements."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, spark_rows
from tidemark.plans import quality


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,key",
    [
        (quality.quote_side_anomalies, quality.QUOTE_SIDE_ANOMALIES_SQL, ["feed", "fecha"]),
        (quality.quote_feed_spread, quality.QUOTE_FEED_SPREAD_SQL, ["feed", "date"]),
    ],
    ids=["quote_side_anomalies", "quote_feed_spread"],
)
def test_quote_reports_match_sql(spark, oracle, data_root, name, job, sql, key):
    d = os.path.join(data_root, name)
    assert_same_rows(spark_rows(job(spark, d)), oracle.query(d, sql), key=key, rel=1e-9)
