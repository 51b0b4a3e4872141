"""Ingest queries against DuckDB's own JSON decoding of the same responses."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, spark_rows
from tidemark.plans import ingest

CASES = [
    (ingest.decode_quote_records, ingest.DECODE_QUOTE_RECORDS_SQL, None),
    (ingest.quote_mids_in_range, ingest.QUOTE_MIDS_IN_RANGE_SQL, None),
    (ingest.catalog_lookup, ingest.CATALOG_LOOKUP_SQL, ["response_id"]),
    (ingest.payload_rejects, ingest.PAYLOAD_REJECTS_SQL, ["response_id"]),
    (ingest.latest_payload_per_run_day, ingest.LATEST_PAYLOAD_PER_RUN_DAY_SQL, ["variable", "run_date"]),
    (ingest.build_bronze, ingest.BUILD_BRONZE_SQL, None),
    (ingest.late_landings, ingest.LATE_LANDINGS_SQL, ["response_id"]),
    (ingest.duplicate_landings, ingest.DUPLICATE_LANDINGS_SQL, ["source", "series", "run_date"]),
    (ingest.payload_shape_drift, ingest.PAYLOAD_SHAPE_DRIFT_SQL, ["response_id"]),
]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_sql(spark, oracle, data_root, name, job, sql, key):
    d = os.path.join(data_root, name)
    assert_same_rows(spark_rows(job(spark, d)), oracle.query(d, sql), key=key)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_decode_monetary_matches_sql(spark, oracle, data_root, name):
    d = os.path.join(data_root, name)
    got = spark_rows(ingest.decode_monetary_observations(spark, d))
    exp = oracle.query(d, ingest.DECODE_MONETARY_OBSERVATIONS_SQL)
    # The text of a number may be spelled differently; compare the number it spells.
    for frame in (got, exp):
        frame["valor_text"] = [None if v is None else float(v) if _num(v) else v for v in frame["valor_text"]]
    assert_same_rows(got, exp)


def _num(text: str) -> bool:
    try:
        float(text)
        return True
    except (TypeError, ValueError):
        return False
