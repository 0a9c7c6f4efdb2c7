"""Test graph-based nearest-neighbour search against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from lendlake.llm import neighbour_graph
from lendlake.llm.neighbour_graph import build_graph, exact_search, recall, search
from tests.tables import get_physical_plan

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_recall_with_varying_norms_and_many_duplicates(spark, many_tasks):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[1::3] = vectors[1]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    graph = build_graph(df, neighbours=16, tables=2, cell_size=64)
    actual = search(graph, df.filter("vec_id % 20 = 0"), k=10, beam=48)

    ids = list(range(0, 3000, 20))
    vectors = vectors.astype(float)
    scores = vectors[ids] @ vectors.T
    scores[range(len(ids)), ids] = -np.inf
    expected = {
        (q, n)
        for q, row in zip(ids, scores)
        for n in np.argsort(-row, kind="stable")[:10]
    }
    rows = actual.collect()
    assert len(rows) == len(expected)
    assert all(
        row.score == pytest.approx(scores[row.query_id // 20, row.vec_id])
        for row in rows
    )
    hit_rate = sum((row.query_id, row.vec_id) in expected for row in rows) / len(
        expected
    )
    assert hit_rate >= 0.95
    assert recall(actual, graph.vectors, vectors[ids], ids, 10) == pytest.approx(
        hit_rate, abs=0.01
    )


def test_splitting_hot_nodes_across_tasks_preserves_results(spark):
    vectors = abs(np.random.default_rng(2).normal(size=(400, 8))).astype(np.float32)
    vectors[:5] *= 100
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    graph = build_graph(df, neighbours=8, passes=1, tables=1, cell_size=32)
    assert not [
        t for t in spark.catalog.listTables() if t.name.startswith("neighbourhoods")
    ]

    unsplit_rows, split_rows = (
        sorted(search(graph, df, k=3, beam=8, visitors_at_once=limit).collect())
        for limit in (400, 50)
    )
    assert len(unsplit_rows) == 1200
    assert split_rows == unsplit_rows
    assert {row.vec_id for row in unsplit_rows} <= set(range(5))


def test_sparse_step_does_not_scan_stored_vectors(spark, settings, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(600, 8)).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    graph = build_graph(df, neighbours=8, passes=0)
    queries = df.filter("vec_id < 2")
    original_offers = neighbour_graph._offers
    plans = []

    def spy_offers(visits, *args, **kwargs):
        plans.append(get_physical_plan(visits))
        return original_offers(visits, *args, **kwargs)

    monkeypatch.setattr(neighbour_graph, "_offers", spy_offers)
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        sparse = sorted(search(graph, queries, k=4, beam=8).collect())
    assert plans and not any(re.search("ReadSchema: .*members", plan) for plan in plans)
    monkeypatch.setattr(neighbour_graph, "NODES_PER_SPARSE_VISIT", 601)
    assert len(sparse) == 8 and sparse == sorted(
        search(graph, queries, k=4, beam=8).collect()
    )


def test_vector_is_sent_at_most_once_per_block(spark, monkeypatch):
    vectors = abs(np.random.default_rng(5).normal(size=(2000, 8))).astype(np.float32)
    vectors[:5] *= 100
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    original_gathered = neighbour_graph._NNDescent._gathered
    messages = []

    def spy_gathered(descent, graph):
        messages.extend((messages_df := original_gathered(descent, graph)).collect())
        return messages_df

    monkeypatch.setattr(neighbour_graph._NNDescent, "_gathered", spy_gathered)
    (space,) = build_graph(df, neighbours=4, passes=0, tables=1, cell_size=2048).spaces
    dtype = neighbour_graph._point_dtype(8)
    members = [x for x in messages if x.label == "members"]
    transfers = [
        (x.block, node)
        for x in members
        for node in np.frombuffer(x.records, dtype)["id"]
    ]
    assert len(set(transfers)) == len(transfers) < 2 * len(vectors)

    neighbourhoods = space.neighbourhoods.collect()
    assert sorted(row.hub for row in neighbourhoods) == list(range(2000))
    for hub, ids, points in neighbourhoods:
        assert (
            np.frombuffer(b"".join(points), dtype)["id"].tolist() == ids and hub in ids
        )
        assert (
            len(ids) <= 9 if hub < 5 else len(ids) == 5 and set(ids) < {hub, *range(5)}
        )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (1, [2.0, -1.0]),
        (2, [-3e38, 1.0]),
        (4, [1.0, 0.0]),
    ]
    rows += [rows[1], (None, [9.0, 9.0]), *enumerate(invalid, 10)]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS vector", "1 AS node"
    )
    queries = [(0, [1.0, 0.0]), (99, [0.0, 1.0]), *enumerate(invalid, 10)]
    actual = search(
        build_graph(df, passes=1), spark.createDataFrame(queries, VECTORS_SCHEMA)
    )
    assert [row[:3] for row in actual.orderBy("query_id", "rank").collect()] == [
        *[(0, rank, vec_id) for rank, vec_id in enumerate([1, 3, 4, 2], 1)],
        *[(99, rank, vec_id) for rank, vec_id in enumerate([3, 2, 0, 4, 1], 1)],
    ]


def test_unseen_queries_have_high_recall_and_exact_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(100, 32))
    vectors = (
        centres[np.arange(12_200) % 100] + 0.2 * rng.normal(size=(12_200, 32))
    ).astype("f4")
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    graph = build_graph(df.filter("vec_id < 12000"))
    queries = df.filter("vec_id >= 12000")

    scores = vectors[12_000:].astype(float) @ vectors[:12_000].astype(float).T
    expected = {
        (12_000 + q, n) for q, row in enumerate(scores) for n in np.argsort(-row)[:20]
    }
    approximate, exact = (
        {(row.query_id, row.vec_id) for row in result.collect()}
        for result in (
            search(graph, queries),
            exact_search(graph, queries, queries_at_once=150),
        )
    )
    assert exact == expected and len(approximate & expected) >= 0.95 * len(expected)


def test_search_matches_vectors_of_same_dimension(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, [1.0, 1.0]), (4, [3.0]), (5, [-2.0])]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    actual = search(build_graph(df, passes=0), df.filter("vec_id > 2"), k=1).collect()
    assert sorted(actual) == [(3, 1, 1, 3.0), (4, 1, 5, -6.0), (5, 1, 4, -6.0)]


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert search(build_graph(df, passes=1), df).count() == 0
