"""Small hand-built inputs with known answers: a sample of gold rows, edge cases, payloads."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators.indicators import gold_indicators
from tidemark.plans.conform import silver_frame
from tidemark.sources.responses import monetary_payloads, quote_payloads
from tidemark.sources.tables import BRONZE_SCHEMA

SERIES = ["dolar_oficial", "reservas", "base_monetaria", "inflacion", "dolar_blue"]
SILVER_DDL = "date date, " + ", ".join(f"{s} double" for s in SERIES)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=tol)


def test_sample_gold_rows(spark):
    # A known sample of gold rows from 2026-03-27 on; the six official rates
    # before it are chosen so that the sample's volatility figures come out.
    rows = [
        ("2026-03-21", 1393.44, None),
        ("2026-03-22", 1393.44, None),
        ("2026-03-23", 1393.44, None),
        ("2026-03-24", 1393.44, None),
        ("2026-03-25", 1378.97, None),
        ("2026-03-26", 1370.29, None),
        ("2026-03-27", 1376.10, 1405.0),
        ("2026-03-28", 1376.10, 1405.0),
        ("2026-03-29", 1376.10, 1405.0),
        ("2026-03-30", 1394.92, 1415.0),
        ("2026-03-31", 1382.76, 1400.0),
    ]
    silver = spark.createDataFrame(
        [(d(a), o, None, None, None, b) for a, o, b in rows], SILVER_DDL
    )
    got = {r["date"]: r for r in gold_indicators(silver).collect()}
    expected = {
        "2026-03-27": (0.021001, 28.90, 10.119820),
        "2026-03-28": (0.021001, 28.90, 9.999157),
        "2026-03-29": (0.021001, 28.90, 9.123468),
        "2026-03-30": (0.014395, 20.08, 9.479877),
        "2026-03-31": (0.012468, 17.24, 7.831158),
    }
    assert sorted(got) == [d(k) for k in sorted(expected)]
    for day, (brecha, spread, vol) in expected.items():
        r = got[d(day)]
        assert close(r["brecha"], brecha) and close(r["spread"], spread) and close(r["volatilidad7d"], vol)


EDGE_BRONZE = [
    ("2023-12-31", 25.5, "inflacion", "2024-01-10"),
    ("2024-01-04", 800.0, "dolar_oficial", "2024-01-10"),
    ("2024-01-05", 815.0, "dolar_oficial", "2024-01-09"),
    ("2024-01-05", 810.0, "dolar_oficial", "2024-01-10"),
    ("2024-01-08", 820.0, "dolar_oficial", "2024-01-10"),
    ("2024-01-09", 830.0, "dolar_oficial", "2024-01-09"),
    ("2024-01-09", None, "dolar_oficial", "2024-01-10"),
    ("2024-01-05", 1000.0, "dolar_blue", "2024-01-10"),
    ("2024-01-06", 1005.0, "dolar_blue", "2024-01-10"),
    ("2024-01-06", 1010.0, "dolar_blue", "2024-01-10"),
    ("2024-01-08", float("nan"), "dolar_blue", "2024-01-10"),
    ("2024-01-09", 1025.0, "dolar_blue", "2024-01-10"),
    ("2024-01-05", 0.0, "base_monetaria", "2024-01-10"),
    ("2024-01-08", 100.0, "base_monetaria", "2024-01-10"),
    ("2024-01-09", 110.0, "base_monetaria", "2024-01-10"),
    ("2024-01-06", 23000.0, "reservas", "2024-01-09"),
    ("junk", 1.0, "reservas", "2024-01-10"),
]


@pytest.fixture()
def edge_bronze(spark):
    rows = [(a, v, var, d(ing)) for a, v, var, ing in EDGE_BRONZE]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_edge_case_silver(spark, edge_bronze):
    got = [tuple(r) for r in silver_frame(edge_bronze, SERIES).orderBy("date").collect()]
    assert got == [
        (d("2023-12-31"), None, None, None, 25.5, None),
        (d("2024-01-04"), 800.0, None, None, 25.5, None),
        (d("2024-01-05"), 810.0, None, 0.0, 25.5, 1000.0),
        (d("2024-01-06"), 810.0, 23000.0, 0.0, 25.5, 1010.0),
        (d("2024-01-08"), 820.0, 23000.0, 100.0, 25.5, 1010.0),
        (d("2024-01-09"), 820.0, 23000.0, 110.0, 25.5, 1025.0),
    ]


def test_edge_case_gold(spark, edge_bronze):
    gold = gold_indicators(silver_frame(edge_bronze, SERIES)).orderBy("date").collect()
    cols = ["brecha", "spread", "variacion24hs_oficial", "variacion24hs_blue", "variacion24hs_emision",
            "oficial_promedio7d", "volatilidad7d"]
    expected = {
        "2024-01-05": (0.234568, 190, 0.0125, None, None, 805, 7.071068),
        "2024-01-06": (0.246914, 200, 0, 0.01, None, 806.666667, 5.773503),
        "2024-01-08": (0.231707, 190, 0.012346, 0, None, 810, 8.164966),
        "2024-01-09": (0.25, 205, 0, 0.014851, 0.1, 812, 8.366600),
    }
    assert [r["date"] for r in gold] == [d(k) for k in sorted(expected)]
    for r in gold:
        want = expected[r["date"].isoformat()]
        for c, w in zip(cols, want):
            assert close(r[c], None if w is None else float(w)), (r["date"], c, r[c], w)


def test_results_do_not_depend_on_row_order_or_partitions(spark, edge_bronze):
    base = sorted(tuple(r) for r in silver_frame(edge_bronze, SERIES).collect())
    shuffled = edge_bronze.repartition(5).orderBy(F.rand(3))
    assert sorted(tuple(r) for r in silver_frame(shuffled, SERIES).collect()) == base
    doubled = edge_bronze.unionByName(edge_bronze)
    assert sorted(tuple(r) for r in silver_frame(doubled, SERIES).collect()) == base


# Response bodies below are made up for the test.
MONETARY_CASES = [
    ('{"results":[{"detalle":[{"fecha":"2024-01-04","valor":800},{"fecha":"2024-01-05","valor":810.5}]}]}',
     None, [800.0, 810.5]),
    ('{"results":[{"detalle":[{"fecha":"2024-01-04","valor":1}]},{"detalle":[{"fecha":"2024-01-05","valor":2}]}]}',
     None, [1.0]),
    ('{"results":[{"detalle":[{"fecha":"2024-01-04","valor":"n/a","extra":1}]}]}', None, [None]),
    ('{"results":[{"detalle":[]}]}', None, []),
    ('{"results":[{"detalle":[{"fecha":"2024-01-04","valor":"7.5"},3,null]}]}', None, [7.5]),
    ('{"results":[{}]}', "no_detalle", None),
    ('{"results":[]}', "no_results", None),
    ('{}', "no_results", None),
    ('{"results":{"detalle":[]}}', "no_results", None),
    ("<html>", "not_json", None),
    ('{"results":[{"detalle":[{"fecha":"2024-01-04"', "not_json", None),
]


def test_monetary_payload_cases(spark):
    rows = [(i, 5, d("2024-01-10"), dt.datetime(2024, 1, 10, 4), 200, body)
            for i, (body, _, _) in enumerate(MONETARY_CASES)]
    df = spark.createDataFrame(
        rows, "response_id long, series_id long, run_date date, fetched_at timestamp, http_status int, body string"
    )
    got = {r["response_id"]: r for r in monetary_payloads(df).collect()}
    for i, (_, reason, values) in enumerate(MONETARY_CASES):
        r = got[i]
        assert r["reason"] == reason, (i, r["reason"])
        if values is None:
            assert r["records"] is None
        else:
            assert [x["value"] for x in r["records"]] == values, i


def test_quote_mids_in_range(spark):
    from tidemark.sources.responses import in_range

    body = (
        '[{"fecha":"2022-11-30","compra":300,"venta":310},{"fecha":"2022-12-01","compra":308,"venta":313},'
        '{"fecha":"2022-12-02","compra":null,"venta":314},{"fecha":"2022-12-03","compra":"310","venta":314},'
        '{"fecha":"2022-12-04","compra":311,"venta":315}, 7]'
    )
    df = spark.createDataFrame(
        [(1, "blue", d("2022-12-03"), dt.datetime(2022, 12, 3, 4), 200, body),
         (2, "blue", d("2022-12-03"), dt.datetime(2022, 12, 3, 5), 200, '{"error":"down"}')],
        "response_id long, feed string, run_date date, fetched_at timestamp, http_status int, body string",
    )
    p = quote_payloads(df)
    reasons = {r["response_id"]: r["reason"] for r in p.collect()}
    assert reasons == {1: None, 2: "not_array"}
    recs = p.where("reason IS NULL").select("run_date", F.inline("records"))
    kept = recs.where(in_range(F.col("fecha"), "2022-12-01", F.col("run_date"))).orderBy("fecha").collect()
    assert [(r["fecha"], r["mid"]) for r in kept] == [("2022-12-01", 310.5), ("2022-12-02", None), ("2022-12-03", 312.0)]
