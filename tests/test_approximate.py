"""Queries without an exact statement: checked against their error bounds or brute force."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from tidemark.plans import indicators, series


def _rank_ok(values: list[float], q: float, got: float, n: int) -> bool:
    """``got`` is one of the values and its rank is within 1% of n from q * n."""
    values = sorted(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = len(values) - values[::-1].index(got)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_change_quantiles_within_rank_error(spark, data_root, name):
    d = os.path.join(data_root, name)
    changes = defaultdict(list)
    for r in series.pct_change_by_series(spark, d).where("change IS NOT NULL").collect():
        changes[r["variable"]].append(r["change"])
    got = series.approx_change_quantiles(spark, d).collect()
    assert {r["variable"] for r in got} == set(changes)
    for r in got:
        vals = changes[r["variable"]]
        assert r["n"] == len(vals)
        for q, col in [(0.01, "q01"), (0.5, "q50"), (0.99, "q99")]:
            assert _rank_ok(vals, q, r[col], len(vals)), (r["variable"], col)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_monthly_gap_median_within_rank_error(spark, data_root, name):
    d = os.path.join(data_root, name)
    months = defaultdict(list)
    for r in indicators.gold_from_tables(spark, d).where("brecha IS NOT NULL").collect():
        months[r["date"].replace(day=1)].append(r["brecha"])
    got = indicators.approx_monthly_gap_median(spark, d).collect()
    assert {r["month"] for r in got} == set(months)
    for r in got:
        vals = months[r["month"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, 0.5, r["median"], len(vals)) and _rank_ok(vals, 0.9, r["p90"], len(vals))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_counts_within_five_percent(spark, oracle, data_root, name):
    d = os.path.join(data_root, name)
    exact = oracle.query(d, """
        SELECT variable, count(*) AS n_rows,
               count(DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   THEN try_strptime(date, '%Y-%m-%d') END) AS dd,
               count(DISTINCT CASE WHEN isnan(value) THEN NULL ELSE value END) AS dv
        FROM bronze_observations GROUP BY variable""").set_index("variable")
    for r in series.approx_distinct_dates(spark, d).collect():
        e = exact.loc[r["variable"]]
        assert r["n_rows"] == e["n_rows"]
        assert abs(r["distinct_dates"] - e["dd"]) <= 0.05 * e["dd"]
        assert abs(r["distinct_values"] - e["dv"]) <= 0.05 * e["dv"]


def test_ewma_matches_recursion(spark, data_root):
    d = os.path.join(data_root, "odd")
    lam = 0.94
    by_var = defaultdict(list)
    for r in series.pct_change_by_series(spark, d).where("change IS NOT NULL").collect():
        by_var[r["variable"]].append((r["date"], r["change"]))
    expected = {}
    for var, rows in by_var.items():
        v = None
        for day, c in sorted(rows):
            v = c * c if v is None else lam * v + (1 - lam) * c * c
            expected[(var, day)] = math.sqrt(v)
    got = {(r["variable"], r["date"]): r["ewma_vol"] for r in series.ewma_volatility(spark, d, lam).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12), k
