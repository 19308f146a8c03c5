"""Communities of the friend graph, compared with moving one node at a time."""

from __future__ import annotations

import collections

import pytest

from lodestone.operators import communities as C
from lodestone.operators import friends as FR
from lodestone.plans import friends as P


def links_of(edges):
    return {tuple(sorted(e)) for e in edges if e[0] != e[1]}


def modularity(links, label):
    inside, degrees = collections.Counter(), collections.Counter()
    for a, b in links:
        degrees[label[a]] += 1
        degrees[label[b]] += 1
        inside[label[a]] += label[a] == label[b]
    m = len(links)
    return sum(inside[c] / m - (degrees[c] / (2 * m)) ** 2 for c in degrees)


def moved_one_by_one(links):
    near = collections.defaultdict(list)
    for a, b in links:
        near[a].append(b)
        near[b].append(a)
    label = {n: n for n in near}
    total = {n: len(near[n]) for n in near}
    moved = True
    while moved:
        moved = False
        for n in sorted(near):
            degree, own = len(near[n]), label[n]
            shared = collections.Counter(label[x] for x in near[n])

            def gain(c):
                return 2 * len(links) * shared[c] - degree * (total[c] - (degree if c == own else 0))

            best = min(shared, key=lambda c: (-gain(c), c))
            if gain(best) > gain(own):
                total[own] -= degree
                total[best] += degree
                label[n], moved = best, True
    return label


def test_divides_friends_as_well_as_moving_one_by_one(spark, sf_small):
    edges = [tuple(r) for r in P.parse_friend_lists(spark, sf_small).collect()]
    got = dict(map(tuple, P.friend_communities(spark, sf_small).collect()))
    assert set(got) == {x for e in edges for x in e}
    links = links_of(edges)
    assert modularity(links, got) >= 0.9 * modularity(links, moved_one_by_one(links))
    members = collections.defaultdict(list)
    for user, community in got.items():
        members[community].append(user)
    assert all(min(users) == community for community, users in members.items())


@pytest.mark.parametrize("edges, want", [
    ([], {}),
    ([("a", "a"), ("b", "b")], {"a": "a", "b": "b"}),
    ([("a", "b"), ("b", "c"), ("c", "a"), ("x", "y"), ("y", "z"), ("z", "x"), ("c", "x"), ("q", "q")],
     {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "x", "q": "q"}),
])
def test_small_graphs(spark, edges, want):
    numbered, names = FR.number_ids(spark.createDataFrame(edges, "user_id string, friend_id string"))
    named = FR.restore_ids(C.communities(numbered), names, "user_id", "community_id")
    assert dict(map(tuple, named.collect())) == want
