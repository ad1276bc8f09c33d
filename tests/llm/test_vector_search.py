"""Hard negatives and neighbours by learned partitions against comparing all vectors."""

import numpy as np
import pytest

from tablekit.llm import bit_slices as B
from tablekit.llm import hard_negatives as H
from tablekit.llm import learned_partitions as L
from tablekit.session import scoped_settings

#: Keeps every shuffle partition a task of its own, as large tables do.
UNMERGED = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("block", [8192, 40])
def test_hard_negatives_equal_sorting_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK_ROWS", block)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", block // 4)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-4, 5, (230, 7))  # small numbers make many ties
    vectors[200:] = vectors[100]
    labels = rng.integers(0, 3, 230)
    rows = [(i, int(l), v.tolist(), "x") for i, (l, v) in enumerate(zip(labels, vectors))]
    odd = [(None, 1, [1] * 7, "x"), (900, None, [1] * 7, "x"), (910, 1, None, "x"), rows[10]]
    df = spark.createDataFrame(rows + odd, "name long, label int, v array<long>, score string")
    want = set()
    names, labels, vectors = np.append(np.arange(230), 10), np.append(labels, labels[10]), np.vstack([vectors, vectors[10]])
    for a in range(0, 230, 10):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((names, -scores)) if names[i] != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            far = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want |= {(a, names[p], rank, names[i], scores[p], scores[i]) for rank, i in enumerate(far, 1)}
    got = {tuple(r) for r in H.hard_negatives(df, df.where("name % 10 = 0")).collect()}
    assert got == want and len(got) > 50
    assert H.hard_negatives(df.limit(0), df).count() == H.hard_negatives(df, df.limit(0)).count() == 0


def test_blocks_meet_in_every_task_of_a_search(spark, monkeypatch):
    monkeypatch.setattr(B, "INDEX_ROWS", 60)
    monkeypatch.setattr(B, "QUERY_ROWS", 8)
    vectors = np.random.default_rng(8).integers(-9, 10, (200, 5))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "name long, v array<long>")
    want = set()
    for a in range(0, 200, 10):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != a]
        want |= {(a, rank, i, scores[i]) for rank, i in enumerate(order[:5], 1)}
    with scoped_settings(spark, UNMERGED):
        assert {tuple(r) for r in B.top_k(df, df.where("name % 10 = 0"), 5, "name", "v").collect()} == want


def test_blocks_meet_in_every_task_of_hard_negatives(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows = [(i, int(i % 3), v.tolist()) for i, v in enumerate(rng.integers(-4, 5, (200, 7)))]
    df = spark.createDataFrame(rows, "name long, label int, v array<long>")
    anchors = df.where("name % 10 = 0")
    want = {tuple(r) for r in H.hard_negatives(df, anchors).collect()}
    monkeypatch.setattr(H, "BLOCK_ROWS", 60)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 8)
    with scoped_settings(spark, UNMERGED):
        assert {tuple(r) for r in H.hard_negatives(df, anchors).collect()} == want and len(want) > 50


def clustered(rng, rows, groups=12):
    centres = rng.normal(size=(groups, 16))
    return centres[rng.integers(0, groups, rows)] + rng.normal(scale=0.4, size=(rows, 16))


def neighbours(names, vectors, name, k):
    scores = np.cumsum(vectors * vectors[names == name][0], axis=1)[:, -1]
    return [(int(names[i]), scores[i]) for i in np.lexsort((names, -scores)) if names[i] != name][:k]


def test_most_neighbours_are_found_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_ROWS", 300)
    vectors = clustered(np.random.default_rng(6), 3000)
    vectors[2000:] = vectors[7]  # a third of the rows are copies
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "name long, v array<double>, part int")
    got = {}
    for r in L.nearest(df, df.where("name % 50 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["name"], r["score"]))
    names, hits = np.arange(3000), 0
    for query in range(0, 3000, 50):
        want = neighbours(names, vectors, query, 20)
        assert len(got[query]) == 20 and got[query] == sorted(got[query], key=lambda x: (-x[1], x[0]))
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        assert all(score == scores[name] for name, score in got[query])
        hits += len({n for n, _ in want} & {n for n, _ in got[query]})
    assert set(got) == set(range(0, 3000, 50)) and hits / (20 * 60) >= 0.9


def test_small_and_odd_tables_are_searched_whole(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0]), (3, [1.0, 2.0]), (4, [0.0, 0.0]), (5, None), (6, []), (7, [1.0, None]), (8, [float("nan"), 1.0]),
            (None, [1.0, 1.0]), (9, [float("inf"), 1.0]), (3, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "name long, v array<double>")
    got = {(r["query_id"], r["rank"], r["name"], r["score"]) for r in L.nearest(df, df, 20).collect()}
    assert got == {(1, 1, 3, 5.0), (1, 2, 3, 5.0), (1, 3, 2, 2.0), (2, 1, 1, 2.0), (2, 2, 3, 2.0), (2, 3, 3, 2.0), (3, 1, 1, 5.0), (3, 2, 2, 2.0)}
    assert L.nearest(df.limit(0), df, 3).count() == L.nearest(df, df.limit(0), 3).count() == 0


def test_parts_are_balanced_and_keep_neighbours_together():
    vectors = clustered(np.random.default_rng(7), 1024, groups=8)
    graph = L.neighbour_graph(vectors, 10)
    part = L.balanced_parts(vectors, graph, 3)
    assert np.bincount(part).tolist() == [128] * 8
    assert (part[graph] == part[:, None]).mean() > 0.6  # an eighth by chance
