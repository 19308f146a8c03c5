"""Friend lists (``user:friend,friend,...``) as a directed edge table, and the analyses on it.

Pairs of users who list the same friend are an equi self-join on the friend. A friend listed by d
users yields d(d-1)/2 pairs, and a few very popular ids can hold a large share of all edges, so the
self-join is split into blocks: the users of a hot friend are hashed into S buckets and the join runs
on ``(friend, bucket_a, bucket_b)``, one task per block. Every block holds at most about ``block``
users per side, whatever the degree and the size of the graph. The table of hot friends is broadcast only
while it is measured small.

Jobs that shuffle pairs number all ids once, in byte order. Pairs then carry short numbers that compare like the
ids, and only the rows of the result get their ids back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.operators.joins import DEFAULT_BROADCAST_LIMIT, broadcast_if_small, measured_bytes
from lodestone.operators.positions import with_position
from lodestone.session import work_dir

DEFAULT_BLOCK = 2048


def _parsed(lines: DataFrame) -> DataFrame:
    pos = F.instr("line", ":")
    return lines.withColumn("_pos", pos)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines without ':' as ``(file_path, line_no, line)``."""
    return (
        _parsed(lines).where(F.col("_pos") == 0).select("file_path", "line_no", "line")
        .distinct()
    )


def edges_from_lines(lines: DataFrame) -> DataFrame:
    """Distinct directed edges ``(user_id, friend_id)``; ids are taken unchanged, empty entries skipped."""
    parsed = _parsed(lines).where(F.col("_pos") > 0)
    friends = F.split(F.expr("substring(line, _pos + 1)"), ",", -1)
    return (
        parsed.select(
            F.expr("substring(line, 1, _pos - 1)").alias("user_id"),
            F.explode(F.filter(friends, lambda x: x != "")).alias("friend_id"),
        )
        .dropDuplicates(["user_id", "friend_id"])
    )


def number_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges`` with numbers for ids, and the table ``(number, id)``; numbers follow the byte order of ids.

    The table is broadcast to joins only while it is measured small.
    """
    work_dir(edges.sparkSession)
    edges = edges.checkpoint()
    ids = edges.select(F.explode(F.array("user_id", "friend_id")).alias("id")).distinct()
    names = with_position(ids, [F.col("id").asc()], name="number").select("number", "id")
    names = broadcast_if_small(names)
    users = names.select(F.col("id").alias("user_id"), F.col("number").alias("user"))
    friends = names.select(F.col("id").alias("friend_id"), F.col("number").alias("friend"))
    numbered = edges.join(users, "user_id").join(friends, "friend_id")
    return numbered.select(F.col("user").alias("user_id"), F.col("friend").alias("friend_id")), names


def restore_ids(numbered: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """``numbered`` with the ids that the numbers in ``columns`` stand for."""
    restored = numbered
    for column in columns:
        ids = names.select(F.col("number").alias(column), F.col("id").alias(f"_{column}"))
        restored = restored.join(ids, column).drop(column).withColumnRenamed(f"_{column}", column)
    return restored.select(*numbered.columns)


def inverted_index(edges: DataFrame) -> DataFrame:
    """``(friend_id, users, n_users)``: who lists each friend, sorted by bytes.

    The list is the row itself; its size is the friend's in-degree.
    """
    return edges.groupBy("friend_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("users"), F.count(F.lit(1)).alias("n_users")
    )


def _blocked_edges(edges: DataFrame, block: int) -> DataFrame:
    """Edges with ``s``: how many buckets the users of their friend are split into (1 if not hot)."""
    degrees = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("deg")).checkpoint()
    hot = degrees.where(F.col("deg") > block).select(
        "friend_id", F.ceil(F.col("deg") / F.lit(block)).cast("int").alias("s")
    )
    return (
        edges.join(broadcast_if_small(hot), "friend_id", "left")
        .withColumn("s", F.coalesce("s", F.lit(1)))
        .withColumn("b", F.pmod(F.xxhash64("user_id"), F.col("s")).cast("int"))
    )


def co_occurrence_pairs(edges: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``(user_a, user_b, friend_id)`` for every two users listing the same friend, user_a < user_b.

    Each edge of a hot friend goes to the ``s`` blocks of its row (as user_a) and the ``s`` blocks of
    its column (as user_b); block ``(i, j)`` pairs bucket i with bucket j and keeps ``a < b``, so every
    unordered pair is produced exactly once.
    """
    work_dir(edges.sparkSession)
    blocked = _blocked_edges(edges.checkpoint(), block)
    every = F.sequence(F.lit(0), F.col("s") - 1)
    left = blocked.select(
        "friend_id", F.col("user_id").alias("user_a"), F.col("b").alias("i"), F.explode(every).alias("j")
    )
    right = blocked.select(
        "friend_id", F.col("user_id").alias("user_b"), F.explode(every).alias("i"), F.col("b").alias("j")
    )
    return (
        left.join(right, ["friend_id", "i", "j"])
        .where(F.col("user_a") < F.col("user_b"))
        .select("user_a", "user_b", "friend_id")
    )


def common_friends(pairs: DataFrame) -> DataFrame:
    """``(user_a, user_b, friends, n_common)`` from co-occurrence pairs; friends sorted by bytes."""
    return pairs.groupBy("user_a", "user_b").agg(
        F.array_sort(F.collect_list("friend_id")).alias("friends"), F.count(F.lit(1)).alias("n_common")
    )


def common_friends_of(edges: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The result of ``common_friends`` from edges, with pairs that shuffle as three numbers.

    Ids come back after the shuffle, from a table held on every worker. If that table exceeds ``limit_bytes``,
    pairs carry the ids themselves.
    """
    numbered, names = number_ids(edges)
    if measured_bytes(names) > limit_bytes:
        return common_friends(co_occurrence_pairs(edges))
    names = F.broadcast(names)
    pairs = co_occurrence_pairs(numbered).repartition("user_a", "user_b")
    return restore_ids(common_friends(restore_ids(pairs, names, "friend_id")), names, "user_a", "user_b")


def _pair_counts(pairs: DataFrame) -> DataFrame:
    """``(user_id, candidate_id, common_count)`` from co-occurrence pairs, one row in each direction."""
    both_ways = F.array(
        F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("candidate_id")),
        F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("candidate_id")),
    )
    return (
        pairs.select(F.explode(both_ways).alias("p"))
        .groupBy("p.user_id", "p.candidate_id")
        .agg(F.count(F.lit(1)).alias("common_count"))
    )


def _add_popular(counts: DataFrame, edges: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """``counts`` over ordinary friends, completed by the friends that very many users list.

    Users who list the same popular friends form a group, and any two groups share a known number of them. Of
    the users whom only popular friends connect to a user, a group's smallest ids come first, so ``k`` of them
    are enough, plus as many as the user lists already, plus the user. The candidates of a friend listed by d
    users thus grow with d, not with its square, unless nearly every user lists other popular friends.
    """
    users = popular.groupBy("user_id").agg(F.array_sort(F.collect_list("friend_id")).alias("listed"))
    placed = with_position(users, [F.col("listed").asc(), F.col("user_id").asc()])
    groups = broadcast_if_small(
        placed.groupBy("listed").agg(F.min("pos").alias("group"), F.count(F.lit(1)).alias("size"))
    )
    members = placed.join(groups, "listed").select("user_id", "group", "pos").checkpoint()
    lists = groups.select("group", "size", F.explode("listed").alias("friend_id"))
    shared = broadcast_if_small(
        lists.drop("size").join(lists.withColumnRenamed("group", "other"), "friend_id")
        .groupBy("group", "other", "size").agg(F.count(F.lit(1)).alias("shared"))
    )
    own = members.select("user_id", "group")
    other = members.select(F.col("user_id").alias("candidate_id"), F.col("group").alias("other"))
    exact = (
        counts.join(own, "user_id", "left").join(other, "candidate_id", "left")
        .join(shared.drop("size"), ["group", "other"], "left")
        .select("user_id", "candidate_id", (F.col("common_count") + F.coalesce("shared", F.lit(0))).alias("common_count"))
    )
    known = (
        edges.withColumnRenamed("friend_id", "candidate_id").join(other, "candidate_id")
        .groupBy("user_id", "other").agg(F.count(F.lit(1)).alias("known"))
    )
    needed = F.least("size", F.coalesce("known", F.lit(0)) + k + 1)
    first = (
        own.join(shared, "group").join(known, ["user_id", "other"], "left")
        .select("user_id", "shared", F.explode(F.sequence("other", F.col("other") + needed - 1)).alias("pos"))
        .join(members.select("pos", F.col("user_id").alias("candidate_id")), "pos")
        .where("user_id != candidate_id")
        .select("user_id", "candidate_id", F.col("shared").alias("common_count"))
    )
    return exact.unionByName(first).groupBy("user_id", "candidate_id").agg(F.max("common_count").alias("common_count"))


def recommendations(edges: DataFrame, k: int = 10, popular: int = DEFAULT_BLOCK) -> DataFrame:
    """``(user_id, candidate_id, common_count, rank)``: up to k people a user does not yet list.

    Candidates share at least one listed friend with the user; they are ranked by the number shared,
    then by id. Pairs of users are built only for friends whom at most ``popular`` users list. The top-k
    filter on ``row_number`` is planned as a group limit that already keeps only k rows per user inside each
    task before the shuffle.
    """
    work_dir(edges.sparkSession)
    degrees = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("deg"))
    crowds = broadcast_if_small(degrees.where(F.col("deg") > popular).select("friend_id"))
    if crowds.isEmpty():
        counts = _pair_counts(co_occurrence_pairs(edges))
    else:
        ordinary = _pair_counts(co_occurrence_pairs(edges.join(crowds, "friend_id", "left_anti")))
        counts = _add_popular(ordinary, edges, edges.join(crowds, "friend_id", "left_semi"), k)
    listed = edges.select(F.col("user_id"), F.col("friend_id").alias("candidate_id"))
    fresh = counts.join(listed, ["user_id", "candidate_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("common_count").desc(), F.col("candidate_id").asc())
    return (
        fresh.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("user_id", "candidate_id", "common_count", F.col("rank").cast("int").alias("rank"))
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b)`` with user_a < user_b where each lists the other.

    One aggregation on the unordered pair: an edge a->b with a < b sets bit 1, b->a sets bit 2.
    """
    lo = F.least("user_id", "friend_id")
    hi = F.greatest("user_id", "friend_id")
    direction = F.when(F.col("user_id") < F.col("friend_id"), F.lit(1)).otherwise(F.lit(2))
    return (
        edges.where(F.col("user_id") != F.col("friend_id"))
        .select(lo.alias("user_a"), hi.alias("user_b"), direction.alias("d"))
        .groupBy("user_a", "user_b")
        .agg(F.bit_or("d").alias("dirs"))
        .where(F.col("dirs") == 3)
        .select("user_a", "user_b")
    )
