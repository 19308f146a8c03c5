"""Friend pairs that travel as numbers give the same rows as pairs of ids."""

from __future__ import annotations

import random

import pytest

from lodestone.operators import friends as FR

EDGES = "user_id string, friend_id string"


@pytest.fixture(scope="module")
def edges(spark):
    rnd = random.Random(5)
    ids = [f"u{i}" for i in range(40)] + ["é", "Z", " u1", "\U0001f600", "￮"]
    return spark.createDataFrame(sorted({(rnd.choice(ids), rnd.choice(ids + ["hub"] * 9)) for _ in range(300)}), EDGES)


def test_numbers_follow_byte_order(edges):
    numbered, names = FR.number_ids(edges)
    ids = [r.id for r in sorted(names.collect())]
    assert ids == sorted(ids, key=lambda x: x.encode())
    assert sorted(FR.restore_ids(numbered, names, "user_id", "friend_id").collect()) == sorted(edges.collect())


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_common_friends_equal_those_of_plain_pairs(edges, limit):
    want = sorted(FR.common_friends(FR.co_occurrence_pairs(edges)).collect())
    assert sorted(FR.common_friends_of(edges, limit).collect()) == want


def test_recommendations_equal_those_of_plain_ids(edges):
    numbered, names = FR.number_ids(edges)
    for popular in (3, 2048):
        got = FR.restore_ids(FR.recommendations(numbered, 4, popular), names, "user_id", "candidate_id")
        assert sorted(got.collect()) == sorted(FR.recommendations(edges, 4, popular).collect())


def test_pairs_shuffle_once_before_ids_return(edges):
    plan = FR.common_friends_of(edges)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(user_a" in line]
    ids = [i for i, line in enumerate(plan) if "BroadcastHashJoin" in line]
    assert len(shuffles) == 1 and "REPARTITION_BY_COL" in plan[shuffles[0]]
    assert len([i for i in ids if i < shuffles[0]]) == 3
