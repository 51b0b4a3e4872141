"""Corpus queries and the pipeline on stored tables, against a plain reading of what their columns mean."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tidemark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(small_dir):
    return {r["doc_id"]: r for r in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()}


@pytest.fixture(scope="module")
def vectors(small_dir):
    rows = pq.read_table(f"{small_dir}/embeddings.parquet").to_pylist()
    return {r["vec_id"]: np.array(r["embedding"], dtype=np.float64) for r in rows if r["embedding"]}


def smallest_reachable(ids, links) -> dict:
    """The smallest id that each one reaches by links."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_source_mix(spark, small_dir, documents):
    found = {r.doc_id: r for r in queries.source_mix(spark, small_dir).collect()}
    size = {i: len(WORD.findall(d["text"] or "")) for i, d in documents.items()}
    of_source, taken = Counter(), Counter()
    for i, d in documents.items():
        of_source[d["source"]] += size[i]
        taken[d["source"]] += found[i].taken
    assert found.keys() == documents.keys()
    for i, r in found.items():
        source = documents[i]["source"]
        assert (r.size, r.source_size) == (size[i], of_source[source]) and r.taken <= 3 * r.size
        assert r.target <= 3 * r.source_size * (1 + 1e-9) and abs(taken[source] - r.target) <= max(size.values())
    targets = {documents[i]["source"]: r.target for i, r in found.items()}
    assert sum(targets.values()) == pytest.approx(sum(size.values()))


def test_near_duplicate_groups(spark, small_dir, documents):
    found = {r.doc_id: r for r in queries.near_duplicate_groups(spark, small_dir).collect()}
    prints = {i: fingerprint(d["text"]) for i, d in documents.items()}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = smallest_reachable(prints, links)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_balanced_shards(spark, small_dir, documents):
    found = queries.balanced_shards(spark, small_dir).collect()
    slots = defaultdict(list)
    for r in found:
        data = (documents[r.doc_id]["text"] or "").encode()
        slots[r.shard].append(r.slot)
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
    counts = [len(s) for s in slots.values()]
    assert sorted(slots) == list(range(24)) and max(counts) - min(counts) <= 1 and sum(counts) == len(documents)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_verdicts(spark, small_dir):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    urls = {r["page_id"]: r["url"] for r in pq.read_table(f"{small_dir}/pages.parquet").to_pylist()}
    for r in queries.url_verdicts(spark, small_dir).collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (urls[r.page_id] or "").partition("://")[2], re.S).groups()
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, rule, verdict)


def test_near_duplicate_embeddings(spark, small_dir, vectors):
    found = {r.vec_id: r for r in queries.near_duplicate_embeddings(spark, small_dir).collect()}
    ids, table = list(vectors), np.stack(list(vectors.values()))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    near = np.triu(table @ table.T >= 0.9, 1)
    links = [(ids[a], ids[b]) for a, b in np.argwhere(near)]
    groups, n_links = smallest_reachable(found, links), Counter(i for link in links for i in link)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (n_links[i], groups[i], groups[i] == i) for i in found}


def test_embedding_neighbours(spark, small_dir, vectors):
    found = defaultdict(list)
    for r in sorted(queries.embedding_neighbours(spark, small_dir).collect()):
        found[r.query_id].append(r)
    assert found.keys() == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, rows in found.items():
        score = {i: float(v @ vectors[query]) for i, v in vectors.items() if i != query}
        best = sorted(score, key=lambda i: (-score[i], i))[:20]
        hits += len({r.vec_id for r in rows} & set(best))
        assert [r.rank for r in rows] == list(range(1, 21)) and all(r.score == pytest.approx(score[r.vec_id], rel=1e-12) for r in rows)
        assert [r.vec_id for r in rows] == sorted((r.vec_id for r in rows), key=lambda i: (-score[i], i))
    assert hits >= 0.95 * 20 * len(found)


def test_toxic_documents(spark, small_dir, documents):
    found = {r.doc_id: r for r in queries.toxic_documents(spark, small_dir).collect()}
    assert found.keys() == documents.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_licence_notices(spark, small_dir, documents):
    notices = {"Licensed under the Apache License, Version 2.0.": "apache", "Released under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "cc-by-nc"}
    lines = {(i, n): line for i, d in documents.items() for n, line in enumerate((d["text"] or "").split("\n"))}
    expected = {(i, n, family) for (i, n), line in lines.items() for notice, family in notices.items() if notice in line}
    found = {(r.doc_id, r.paragraph, r.family) for r in queries.licence_notices(spark, small_dir).collect()}
    # "All rights reserved." states terms outside the families.
    assert expected <= found and all(re.search("icen[cs]e|public domain|rights reserved", lines[i, n], re.I) for i, n, _ in found)


def test_piece_encoding_returns_every_segmentation_it_scores(spark, small_dir):
    found = queries.piece_encoding(spark, small_dir).where("pieces > 5").limit(50).collect()
    assert found
    for r in found:
        assert len(r.segmentations) == len(r.scores) == 2
        assert r.segmentations[0] == r.ids != r.segmentations[1]
