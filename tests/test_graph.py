"""Friend lists: edges, inverted index, pairs, common friends, recommendations, components, hops."""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pytest

from lodestone.operators import friends as FR
from lodestone.operators import graph as G
from lodestone.sources.tables import read_table

FRIENDS = ["A:B,C,D", "B:A,C,C", "C:A,B,D", "E:C,D", "F:"]


def lines(spark, texts):
    return spark.createDataFrame(
        [("/s/f", i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no bigint, line string"
    )


def edges_of(spark, texts):
    return FR.edges_from_lines(lines(spark, texts))


def test_edge_parsing_rules(spark):
    texts = ["u1:a,,b,a", "u1:c", "u2:", "nocolon", "u3:u3, d", "U4:a:b"]
    got = sorted(tuple(r) for r in edges_of(spark, texts).collect())
    assert got == [("U4", "a:b"), ("u1", "a"), ("u1", "b"), ("u1", "c"), ("u3", " d"), ("u3", "u3")]
    bad = [r.line for r in FR.malformed_lines(lines(spark, texts)).collect()]
    assert bad == ["nocolon"]


def test_inverted_index(spark):
    got = {r.friend_id: ",".join(r.users) for r in FR.inverted_index(edges_of(spark, FRIENDS)).collect()}
    assert got == {"A": "B,C", "B": "A,C", "C": "A,B,E", "D": "A,C,E"}


def test_common_friends(spark):
    pairs = FR.co_occurrence_pairs(edges_of(spark, FRIENDS))
    got = sorted((r.user_a, r.user_b, ",".join(r.friends)) for r in FR.common_friends(pairs).collect())
    assert got == [("A", "B", "C"), ("A", "C", "B,D"), ("A", "E", "C,D"), ("B", "C", "A"), ("B", "E", "C"),
                   ("C", "E", "D")]


def _random_edges(seed, n_users=60, n_edges=400, hot="hub"):
    rnd = random.Random(seed)
    users = [f"u{i}" for i in range(n_users)]
    edges = {(rnd.choice(users), rnd.choice(users + [hot] * 20)) for _ in range(n_edges)}
    return sorted(edges)


def test_blocked_pairs_equal_brute_force(spark):
    edges = _random_edges(7)
    df = spark.createDataFrame(edges, "user_id string, friend_id string")
    by_friend = collections.defaultdict(set)
    for u, f in edges:
        by_friend[f].add(u)
    want = {(a, b, f) for f, us in by_friend.items() for a, b in itertools.combinations(sorted(us), 2)}
    for block in (2048, 3, 1):
        got = {tuple(r) for r in FR.co_occurrence_pairs(df, block=block).collect()}
        assert got == want


@pytest.mark.parametrize("popular", [2048, 12, 5])
def test_recommendations_brute_force(spark, popular):
    edges = _random_edges(11, n_users=25, n_edges=120)
    df = spark.createDataFrame(edges, "user_id string, friend_id string")
    got = {(r.user_id, r.rank): (r.candidate_id, r.common_count)
           for r in FR.recommendations(df, 3, popular).collect()}
    fset = collections.defaultdict(set)
    for u, f in edges:
        fset[u].add(f)
    want = {}
    for u in fset:
        cands = [(v, len(fset[u] & fset[v])) for v in fset if v != u and v not in fset[u] and fset[u] & fset[v]]
        cands.sort(key=lambda c: (-c[1], c[0]))
        for i, (v, c) in enumerate(cands[:3]):
            want[(u, i + 1)] = (v, c)
    assert got == want


def test_mutual_pairs(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c"), ("c", "c"), ("d", "c"), ("c", "d")],
                               "user_id string, friend_id string")
    assert sorted(tuple(r) for r in FR.mutual_pairs(df).collect()) == [("a", "b"), ("c", "d")]


def test_components_and_hops_brute_force(spark, data_root):
    edges = FR.edges_from_lines(read_table(spark, os.path.join(data_root, "odd"), "friend_lists"))
    pairs = [tuple(r) for r in edges.collect()]
    adj = collections.defaultdict(set)
    out = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
        out[a].add(b)
    want = {}
    for start in adj:
        if start in want:
            continue
        seen, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        low = min(seen, key=lambda s: s.encode())
        want.update({n: low for n in seen})
    got = {r.user_id: r.component_id for r in G.connected_components(edges).collect()}
    assert got == want
    dist, frontier = {"user1": 0}, ["user1"]
    while frontier:
        nxt = []
        for u in frontier:
            for v in out[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert {r.user_id: r.hops for r in G.hops_from(edges, "user1").collect()} == dist


def test_hops_source_without_edges(spark):
    df = spark.createDataFrame([("a", "b")], "user_id string, friend_id string")
    assert [tuple(r) for r in G.hops_from(df, "zz").collect()] == [("zz", 0)]


def test_components_of_a_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(120)] + [("x2", "x1")]
    df = spark.createDataFrame(chain, "user_id string, friend_id string")
    got = {r.user_id: r.component_id for r in G.connected_components(df).collect()}
    assert set(got.values()) == {"n000", "x1"} and got["x2"] == "x1" and got["n120"] == "n000"


def test_long_chain_and_hub_converge_in_few_rounds(spark, monkeypatch):
    """A 500-node chain in the order n0, n499, ..., n1, and a hub that 300 users list."""
    chain = ["n000", *(f"n{i:03d}" for i in range(499, 0, -1))]
    edges = [*zip(chain, chain[1:]), *((f"u{i:03d}", "hub") for i in range(300)), ("alone", "alone")]
    rounds = []
    empty = type(spark.range(1)).isEmpty
    monkeypatch.setattr(type(spark.range(1)), "isEmpty", lambda df: rounds.append(1) or empty(df))
    got = dict(map(tuple, G.connected_components(spark.createDataFrame(edges, "user_id string, friend_id string")).collect()))
    assert {got[n] for n in chain} == {"n000"} and len(rounds) < 20
    assert {v for k, v in got.items() if k[0] in "uh"} == {"hub"} and got["alone"] == "alone"



def test_page_rank_equals_the_linear_solution(spark):
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "d"), ("c", "e"), *((f"u{i}", "a") for i in range(30))]
    names = sorted({n for e in edges for n in e})
    follow = np.zeros((len(names), len(names)))
    for u, v in edges:
        follow[names.index(v), names.index(u)] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * follow, np.full(len(names), 0.15 / len(names)))
    frame = spark.createDataFrame(edges, "user_id string, friend_id string")
    got = {r.user_id: r.score for r in G.page_rank(frame).collect()}
    assert sorted(got) == names and np.allclose([got[n] for n in names], want, rtol=1e-3)


def test_page_rank_never_gathers_links_in_the_driver(spark, monkeypatch):
    """Links from lists look small to Spark, which would broadcast them in every round."""
    frame_type, plans = type(spark.range(1)), []
    checkpoint = frame_type.checkpoint

    def planned(df):
        stored = checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(frame_type, "checkpoint", planned)
    scores = G.page_rank(edges_of(spark, FRIENDS))
    assert scores.count() == 5 and any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)
