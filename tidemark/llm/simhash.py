"""Near-duplicate documents by SimHash fingerprints and Golay-code hashing.

Fingerprints that differ in two bits or fewer are linked.  The 64 bits are cut
into three segments; of two differing bits, at least one segment has none.  That
segment is a key as it stands, and the segment after it, which may hold both
bits, is replaced by codewords of the binary Golay code: a segment takes the
codewords that it and its one-bit neighbours decode to, at most six.  Two
segments that differ in two bits have a neighbour in common, so they share a
codeword.  Joining on these keys and comparing the fingerprints finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.common import stage
from tidemark.llm.graph import connected_components
from tidemark.sources.sinks import materialize

#: First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: Keys with more fingerprints than this are linked over common neighbours instead of in pairs.
PAIRED = 32
#: Shingles that are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased, ASCII white space separates words, a text of fewer
    words is one shingle and one without any has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, dtype=np.int64), len(last)
    for i in range(0, n, BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i : i + BLOCK], last[i : i + BLOCK])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` (bigint) of every row, computed over the whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(compute, f"key {kind}, fingerprint bigint")


@cache
def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of each single bit, and for each syndrome the up to three wrong bits that cause it."""
    bits = np.zeros(23, dtype=np.int64)
    for i in range(23):
        rest = 1 << i
        for j in range(i, 10, -1):
            if rest >> j & 1:
                rest ^= GOLAY << (j - 11)
        bits[i] = rest
    errors = np.zeros(1 << 11, dtype=np.int64)
    for i in range(23):
        errors[bits[i]] = 1 << i
        for j in range(i):
            errors[bits[i] ^ bits[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[bits[i] ^ bits[j] ^ bits[k]] = 1 << i | 1 << j | 1 << k
    return bits, errors


def near_codewords(values: np.ndarray, length: int = 23) -> np.ndarray:
    """Numbers of the codewords near each ``length``-bit value: one row a value, repeats included.

    Column 0 is the value's own codeword, the others those of its one-bit
    neighbours.  Values that differ in two bits or fewer share a number.
    """
    bits, errors = _syndromes()
    values = values.astype(np.int64)
    syndrome = np.zeros_like(values)
    for i in range(length):
        syndrome ^= (values >> i & 1) * bits[i]
    flips = np.array([0, *(1 << i for i in range(length))], dtype=np.int64)
    changed = np.array([0, *bits[:length]], dtype=np.int64)
    return (values[:, None] ^ flips ^ errors[syndrome[:, None] ^ changed]) >> 11


def link_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and the place of the fingerprint that each belongs to."""
    prints = prints.astype(np.int64).view(np.uint64)
    cut = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys, owners = [], []
    for i in range(3):
        after = (i + 1) % 3
        near = np.sort(near_codewords(cut[after], SEGMENTS[after][1]), axis=1)
        new = np.ones(near.shape, dtype=bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        keys.append(i << 40 | cut[i][row] << 12 | near[row, column])
        owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        keys, owners = link_keys(prints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners])], names=["key", "fingerprint"])


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs of distinct fingerprints that connect all those differing in two bits or fewer.

    Fingerprints under one key are compared in pairs.  A key that many
    share would give too many pairs; its fingerprints are linked over the values
    one bit away instead: those with such a value in common differ in two bits
    at most, and each is linked to the least of them.  Both ways find every link.
    """
    keyed = prints.select("fingerprint").mapInArrow(_keyed, "key bigint, fingerprint bigint")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = stage(keyed.join(shared, "key"), "fingerprint-keys")
    few, many = keyed.where(F.col("n") <= PAIRED), keyed.where(F.col("n") > PAIRED)
    other = few.select("key", F.col("fingerprint").alias("b"))
    pairs = few.join(other, "key").where((F.col("fingerprint") < F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= 2))

    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    around = many.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("flip"))
    around = around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    least = around.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = around.join(least, "middle").where("fingerprint <> b")
    return pairs.select("fingerprint", "b").union(stars.select("fingerprint", "b"))


def simhash_groups(docs: DataFrame, words: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component`` of every row of ``docs``.

    ``component`` is the least key among the documents that can be reached over
    links.  NULL, empty and blank texts have fingerprint 0 and are linked like any
    other; rows of equal fingerprint are handled as one, so any number of copies
    is fine.  NULL keys are never a component's name unless all its keys are NULL.
    """
    return _rooted(docs, words, text, key).select(F.col("key").alias(key), "fingerprint", "component")


def _rooted(docs: DataFrame, words: int, text: str, key: str) -> DataFrame:
    """``key``, ``fingerprint``, ``component`` and ``root``, a fingerprint that only one group has."""
    prints = stage(fingerprints(docs, words, text, key), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    roots = connected_components(linked_fingerprints(distinct))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root").select("fingerprint", "component", "root")
    return prints.join(names, "fingerprint").select("key", "fingerprint", "component", "root")


def keep_one_of_each(docs: DataFrame, words: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one with the least key.

    Rows that repeat a key are copies of one document as far as they are near
    duplicates; one of them stays, chosen by fingerprint and then by content.  The
    same goes for rows with a NULL key, which stay only if their whole group has none.
    """
    groups = stage(_rooted(docs, words, text, key), "groups")
    least = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "fingerprint")).alias("row")
    kept = materialize(groups.groupBy("root").agg(least).select(F.col("row.key").alias("_kept"), F.col("row.fingerprint").alias("_print")))
    repeated = materialize(groups.groupBy("key").count().where("count > 1").select(F.col("key").alias("_repeated")))
    single = kept.join(repeated, F.col("_kept").eqNullSafe(F.col("_repeated")), "left_anti")
    rows = docs.join(single, docs[key].eqNullSafe(single["_kept"]), "left_semi")
    if repeated.isEmpty():
        return rows

    # The key doesn't tell these rows apart, so their fingerprints are computed beside them.
    several = docs.join(repeated, docs[key].eqNullSafe(repeated["_repeated"]), "left_semi")
    names, place = docs.columns, docs.columns.index(text)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), words) for t in batch.column(place)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*names, "_of"])

    several = several.mapInArrow(compute, StructType([*docs.schema.fields, StructField("_of", LongType())]))
    several = several.join(kept, several[key].eqNullSafe(kept["_kept"]) & (F.col("_of") == F.col("_print")), "left_semi")
    whole = F.struct(*(several[name] for name in names))
    one = several.groupBy(several[key].alias("_key"), "_of").agg(F.min_by(whole, F.to_json(whole)).alias("_row"))
    return rows.unionByName(one.select("_row.*"))
