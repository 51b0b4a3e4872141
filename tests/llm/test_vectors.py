"""Embedding operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.dimension_scan import measured_recall, nearest_neighbours
from tidemark.llm.flat_graph import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>, list int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 24))
    found = np.concatenate([draw.normal(size=(400, 24)), np.repeat(centres, 20, axis=0) + 0.25 * draw.normal(size=(600, 24))])
    return np.concatenate([found, found[:1].repeat(40, axis=0)])


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0]]
    return spark.createDataFrame([*rows, rows[3], *((5000 + i, v, 0) for i, v in enumerate(odd))], SCHEMA).cache()


def test_links_match_brute_force(table, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.id: r for r in near_duplicate_vectors(table).collect()}
    links = np.array([found[i].n_links for i in range(len(vectors))])
    true = near.sum(axis=1) - 1
    assert (links <= true).all() and links.sum() >= 0.95 * true.sum()
    assert found[0].n_links >= 40 and found[1010].component == found[0].component
    assert all(found[5000 + i].n_links == 0 and found[5000 + i].component == 5000 + i for i in range(7))


def test_neighbours_are_nearly_all_found(table, vectors):
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20, rows_per_list=100)
    assert measured_recall(found, table) >= 0.9
    rows = found.where("query_id = 0").orderBy("rank").collect()
    assert len(rows) == 20 and all(r.score == pytest.approx(float(vectors[0] @ vectors[r.id])) for r in rows)
    assert [(-r.score, r.id) for r in rows] == sorted((-r.score, r.id) for r in rows) and 0 not in {r.id for r in rows}


def test_long_vectors_in_other_lists_are_found(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 24))
    found = np.repeat(centres, 150, axis=0) + 0.5 * draw.normal(size=(3000, 24))
    found *= draw.lognormal(0, 1, size=(3000, 1))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(found)], SCHEMA)
    near = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20, rows_per_list=150)
    assert measured_recall(near, table, queries=150) >= 0.95


def test_few_and_no_vectors(spark, table):
    few = table.where("vec_id < 5")
    assert nearest_neighbours(few, few.where("vec_id = 0")).count() == 4
    none = table.where("vec_id >= 5000 and vec_id < 5003")
    assert nearest_neighbours(none, none).count() == 0 and near_duplicate_vectors(none).count() == 3
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_are_compared_within_each_length(spark):
    draw = np.random.default_rng(3)
    long, short = draw.normal(size=(60, 16)), draw.normal(size=8) + 0.01 * draw.normal(size=(25, 8))
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*long, *short])]
    table = spark.createDataFrame(rows, SCHEMA)
    links = {r.id: r for r in near_duplicate_vectors(table).collect()}
    assert all(links[i].n_links == 24 and links[i].component == 60 for i in range(60, 85)) and links[0].n_links == 0
    near = nearest_neighbours(table, table.where("vec_id in (3, 70)"), k=20).collect()
    assert {r.id >= 60 for r in near if r.query_id == 70} == {True} and {r.id < 60 for r in near if r.query_id == 3} == {True} and len(near) == 40


def test_later_lists_return_only_what_reaches_the_bar(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(4000, 8))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, rows_per_list=60)
    product = vectors[::20] @ vectors.T
    product[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    true = {(20 * q, int(i)) for q, row in enumerate(product) for i in np.argsort(-row)[:10]}
    assert len({(r.query_id, r.id) for r in found.collect()} & true) >= 0.95 * len(true)
