"""Sharding by balanced label propagation.

Documents with the same text are linked.  All start in a shard by hash; in each
pass, the documents of every text that is still apart move together to the shard that
holds most of them, among those with room for all.  What is still apart takes no
room itself, so texts change places between full shards.  Passes go on until no text
fits anywhere as a whole; fewer texts than shards are left then, besides those larger
than a shard.  These and the unlinked documents fill the free slots in a row, so that
the shards' row counts differ by one at most and few links are cut.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import running_before, stage, uniform
from tidemark.sources.sinks import materialize

#: Blocks that the rows of a shard are numbered in, so no shard is sorted in one task.
BLOCKS = 1024


def _sums(df: DataFrame, by: str, shards: int) -> list[int]:
    """Sum of ``n`` per shard; one value per shard reaches the driver."""
    found = {r[0]: r[1] for r in df.groupBy(by).agg(F.sum("n")).collect()}
    return [int(found.get(s) or 0) for s in range(shards)]


def _values(values: list) -> Column:
    return F.array(*map(F.lit, values))


def propagate(texts: DataFrame, room: list[int]) -> DataFrame:
    """Give ``texts`` (``linked``, ``n`` documents, ``held``: those per ``start``) a ``shard``.

    A text goes to one shard as a whole, or has NULL if no shard has room for it.
    If more want to move into a shard than it has room for, some by lot are let in.
    """
    shards, room, turn = len(room), list(room), 0
    texts = materialize(texts.withColumn("shard", F.lit(None).cast("int")))
    while True:
        fits = lambda shard: F.element_at(_values(room), shard + 1) >= F.col("n")
        lot = lambda shard: F.xxhash64("linked", shard, F.lit(turn))
        own = F.array_max(F.transform(F.filter("held", lambda h: fits(h["start"])), lambda h: F.struct(h["n"], lot(h["start"]), h["start"].alias("to"))))["to"]
        other = F.array_max(F.transform(F.filter(_values(list(range(shards))), fits), lambda s: F.struct(lot(s), s.alias("to"))))["to"]
        wishes = materialize(texts.withColumn("to", F.when(F.col("shard").isNull(), F.coalesce(own, other))))
        wanted = _sums(wishes.where("to is not null"), "to", shards)
        if not any(wanted):
            return texts
        # About twice as many as there is room for draw a place in the queue of their shard.
        share = [min(1.0, 2 * r / w) if w else 1.0 for r, w in zip(room, wanted, strict=True)]
        place = F.floor(uniform(F.col("linked"), F.lit(turn)) / F.element_at(_values(share), F.col("to") + 1) * BLOCKS).cast("int")
        queue = wishes.where("to is not null").select("to", "n", place.alias("place")).where(F.col("place") < BLOCKS)
        upto, shut = [0] * shards, set()
        for to, at, n in sorted(queue.groupBy("to", "place").agg(F.sum("n")).collect()):
            if to not in shut and n <= room[to]:
                room[to] -= n
                upto[to] = at + 1
            else:
                shut.add(to)
        moves = F.col("to").isNotNull() & (place < F.element_at(_values(upto), F.col("to") + 1))
        texts = materialize(wishes.withColumn("shard", F.when(moves, F.col("to")).otherwise(F.col("shard"))).drop("to"))
        turn += 1


def shard_documents(docs: DataFrame, shards: int = 24, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Place every document in a shard, with row counts at most one apart.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard), one row per
    row of ``docs``.  NULL texts have size 8 and no links; empty texts are equal
    texts like others; repeated rows and NULL keys are separate documents.
    """
    bytes_of = F.encode(F.col(text), "UTF-8")
    rows = stage(
        docs.select(
            F.col(key).alias("key"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32(bytes_of).alias("text_crc32"),
            F.when(F.col(text).isNotNull(), F.concat_ws("-", F.xxhash64(text), F.crc32(bytes_of), F.octet_length(text))).alias("linked"),
        ).withColumn("start", F.pmod(F.xxhash64("key", F.lit(3)), F.lit(shards)).cast("int")),
        "shard-rows",
    )
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    units = materialize(rows.where("linked is not null").groupBy("linked", "start").agg(F.count("*").alias("n")))
    texts = units.groupBy("linked").agg(F.sum("n").alias("n"), F.collect_list(F.struct("n", "start")).alias("held")).where("n > 1")
    texts = materialize(texts)
    # Texts larger than a shard fill the first shards.
    large = texts.where(F.col("n") > max(quota)).agg(F.sum("n")).first()[0] or 0
    ends = list(accumulate(quota))
    texts = propagate(texts, [min(q, max(0, end - large)) for q, end in zip(quota, ends, strict=True)])
    # The few texts without a shard are set in a row, each by itself.
    apart = texts.where("shard is null").select("linked", F.row_number().over(W.orderBy(F.desc("n"), "linked")).alias("turn"))
    homes = texts.select("linked", "shard").join(apart, "linked", "left")
    placed = units.join(homes, "linked").select("linked", "start", "shard", "turn")

    # Row numbers: counts of small blocks are summed first, rows are numbered within blocks.
    cell = ["shard", "block"]
    labelled = materialize(
        rows.join(placed, ["linked", "start"], "left")
        .withColumn("shard", F.coalesce("shard", F.lit(shards)))
        .withColumn("block", (F.coalesce("turn", F.lit(2 * shards)) * BLOCKS + F.pmod(F.xxhash64("key", F.lit(5)), F.lit(BLOCKS))).cast("int"))
        .select("key", "size", "text_crc32", *cell)
    )
    counts = materialize(labelled.groupBy(*cell).agg(F.count("*").alias("n")))
    have = _sums(counts, "shard", shards)
    before = counts.select(*cell, running_before(F.col("n"), ["shard"], ["block"]).alias("before"))
    place = F.col("before") + F.row_number().over(W.partitionBy(*cell).orderBy("key", "text_crc32", "size")) - 1
    numbered = labelled.join(before, cell).withColumn("place", place)

    # Rows beyond a shard's quota, then the unlinked ones, fill the free slots shard by shard.
    over = [max(0, h - q) for h, q in zip(have, quota, strict=True)]
    free = [max(0, q - h) for h, q in zip(have, quota, strict=True)]
    kept = _values([min(h, q) for h, q in zip(have, quota, strict=True)])
    over_before, free_before = ([0, *accumulate(n)] for n in (over, free))
    limit = F.element_at(_values([*quota, 0]), F.col("shard") + 1)
    stays = F.col("place") < limit
    spare = F.element_at(_values(over_before), F.col("shard") + 1) + F.col("place") - limit
    to = F.size(F.filter(_values(free_before[1:]), lambda end: end <= F.col("spare")))
    return (
        numbered.withColumn("spare", F.when(~stays, spare))
        .withColumn("to", to)
        .select(
            F.col("key").alias(key),
            "size",
            "text_crc32",
            F.when(stays, F.col("shard")).otherwise(F.col("to")).cast("int").alias("shard"),
            F.when(stays, F.col("place"))
            .otherwise(F.element_at(kept, F.col("to") + 1) + F.col("spare") - F.element_at(_values(free_before), F.col("to") + 1))
            .cast("long")
            .alias("slot"),
        )
    )
