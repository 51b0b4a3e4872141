"""How far a change in the aligned table reaches into gold, and those rows anew.

A changed value also fills later rows up to the series' next known value.  A row that
comes or goes shifts the steps after it.  Both touch the row-over-row change of one row
more and the rolling statistics of six.  Everything before and after keeps its value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.fill import forward_fill
from tidemark.operators.indicators import gold_indicators

#: Rows that the rolling statistics look back on.
BACK = 6


def reached_dates(old: DataFrame, new: DataFrame, series: Sequence[str]) -> tuple[dt.date, dt.date] | None:
    """First and last date whose gold can differ between two aligned, unfilled tables; None if they are equal.

    A series that ``old`` lacks counts as changed wherever it has a value.
    """
    known = [s for s in series if s in old.columns]
    before = old.select("date", *[F.col(s).alias(f"old_{s}") for s in known], F.lit(True).alias("was"))
    both = before.join(new.select("date", *series, F.lit(True).alias("is")), "date", "full")
    changed = {s: ~F.col(s).eqNullSafe(F.col(f"old_{s}") if s in known else F.lit(None)) for s in series}
    moved = F.col("was").isNull() | F.col("is").isNull()
    different = both.where(reduce(lambda a, b: a | b, changed.values(), moved))
    found = different.agg(F.min("date"), F.max("date"), *[F.max(F.when(c, F.col("date"))) for c in changed.values()]).first()
    if found[0] is None:
        return None
    # The next known value of each changed series ends what it fills; dates are compared as days, so one row comes back.
    last = dict(zip(series, found[2:], strict=True))
    ends = new.agg(
        F.max("date").alias("end"),
        *[F.min(F.when((F.col("date") > F.lit(day)) & F.col(s).isNotNull(), F.col("date"))).alias(s) for s, day in last.items() if day],
    ).first()
    filled = [found[1], *((ends[s] - dt.timedelta(1) if ends[s] else ends["end"]) for s, day in last.items() if day)]
    upto = max(day for day in filled if day)
    after = new.where(F.col("date") > F.lit(upto)).select("date").orderBy("date").limit(BACK).collect()
    return found[0], max([upto, *(r.date for r in after)])


def gold_between(aligned: DataFrame, series: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """Gold of the dates from ``first`` to ``last``, reading only those rows, six before them and the last values before these."""
    series = list(series)
    before = aligned.where(F.col("date") < F.lit(first)).select("date").orderBy(F.desc("date")).limit(BACK).collect()
    since = min([first, *(r.date for r in before)])
    known = [F.max_by(s, F.when(F.col(s).isNotNull(), F.col("date"))).alias(s) for s in series]
    carried = aligned.where(F.col("date") < F.lit(since)).agg(*known).select(F.lit(since - dt.timedelta(1)).alias("date"), *series)
    rows = aligned.where(F.col("date").between(F.lit(since), F.lit(last))).select("date", *series)
    if len(before) == BACK:
        rows = rows.unionByName(carried)
    return gold_indicators(forward_fill(rows, series)).where(F.col("date") >= F.lit(first))
