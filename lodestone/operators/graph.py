"""Iterative graph jobs on edge tables: connected components and hop distances.

Each round is a handful of joins and aggregations; its result is checkpointed to the shared
checkpoint folder, which cuts the lineage (a lost executor recomputes at most one round) and keeps
plans small. The loop stops when a round changes nothing, which the driver learns from one count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.operators.joins import DEFAULT_BROADCAST_LIMIT
from lodestone.session import work_dir


def undirected(edges: DataFrame, src: str = "user_id", dst: str = "friend_id") -> DataFrame:
    """Both directions of every edge, without self loops: ``(src, dst)``."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, label)``: each node of ``links(src, dst)`` with the smallest node it is connected to.

    ``links`` holds both directions of every edge. Each round, a node takes the smallest label among its
    neighbours, offers it to the node that its own label names, and then jumps to its label's label. The
    second step joins whole trees at once, so the number of rounds follows the logarithm of the longest
    chain. Labels only ever decrease, so the loop ends by itself.

    Both joins read checkpointed tables on either side, with no aggregation in between: adaptive
    execution can split the links of a hub, or the many nodes that share one label, over several tasks.
    The two minima are aggregated inside each task before their shuffle.
    """
    work_dir(links.sparkSession)
    links = links.checkpoint()
    labels = links.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.col("node")).alias("label"))
    labels = labels.checkpoint()
    while True:
        seen = links.join(labels.withColumnRenamed("node", "src"), "src").select("dst", "label")
        near = seen.groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("near"))
        near = labels.join(near, "node").checkpoint()
        hooked = near.groupBy(F.col("label").alias("node")).agg(F.min("near").alias("hook"))
        moved = near.join(hooked, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near", "hook").alias("label")
        )
        moved = moved.checkpoint()
        above = moved.select(F.col("node").alias("label"), F.col("label").alias("top"))
        jumped = moved.join(above, "label").select("node", "old", F.col("top").alias("label")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") < F.col("old")).isEmpty():
            return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """``(user_id, component_id)``: each node with the smallest id (by bytes) of its component.

    A node that only lists itself is a component of its own.
    """
    ends = edges.select(F.explode(F.array("user_id", "friend_id")).alias("node"))
    nodes = ends.distinct()
    labels = component_labels(undirected(edges))
    return nodes.join(labels, "node", "left").select(
        F.col("node").alias("user_id"), F.coalesce("label", "node").alias("component_id")
    )


def hops_from(edges: DataFrame, source: str, max_rounds: int | None = None) -> DataFrame:
    """``(user_id, hops)``: fewest directed edges from ``source`` to each reachable id (source: 0).

    Breadth-first search, one round per distance. A round writes only the ids it reaches first; the ids
    reached before stay in the files of their own rounds. One small job returns the new level's row count
    and byte size; the next round broadcasts it only while that size is within the broadcast limit, else
    joins it by shuffle.
    """
    spark = edges.sparkSession
    work_dir(spark)
    links = edges.select("user_id", "friend_id").checkpoint()
    frontier = spark.createDataFrame([(source,)], "user_id string")
    levels = frontier.select("user_id", F.lit(0).alias("hops"))
    frontier_bytes = len(source.encode("utf-8"))
    depth = 0
    while max_rounds is None or depth < max_rounds:
        depth += 1
        side = F.broadcast(frontier) if frontier_bytes <= DEFAULT_BROADCAST_LIMIT else frontier
        frontier = (
            links.join(side, "user_id")
            .select(F.col("friend_id").alias("user_id"))
            .distinct()
            .join(levels.select("user_id"), "user_id", "left_anti")
            .checkpoint()
        )
        size, text_bytes = frontier.agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("user_id")), F.lit(0))
        ).first()
        if size == 0:
            break
        frontier_bytes = int(text_bytes) + 24 * int(size)
        levels = levels.unionByName(frontier.select("user_id", F.lit(depth).alias("hops")))
    return levels.select("user_id", F.col("hops").cast("int").alias("hops"))


#: Share of a node's score that its links pass on.
DAMPING = 0.85


def page_rank(edges: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """``(user_id, score)``: how likely a walk along distinct ``edges(user_id, friend_id)`` is at each node.

    At every step the walk follows a link with probability ``DAMPING``, else it starts again anywhere; from a
    node without links it always does. Rounds go on until no score changes by more than the share
    ``tolerance``. Scores that flow to one popular node are summed inside each task first.

    Both joins of a round go by shuffle. The size estimate of links that come from lists is that of the lists, many
    times too small; trusting it, Spark may gather all links in the driver's memory to broadcast them.
    """
    work_dir(edges.sparkSession)
    edges = edges.select("user_id", "friend_id").checkpoint()
    ends = edges.select(F.col("user_id").alias("node"), F.lit(1).alias("link")).unionByName(
        edges.select(F.col("friend_id").alias("node"), F.lit(0).alias("link"))
    )
    nodes = ends.groupBy("node").agg(F.sum("link").alias("links")).checkpoint()
    n = nodes.count()
    scores = nodes.withColumn("score", F.lit(1.0 / max(1, n)))
    stuck = F.coalesce(F.sum(F.when(F.col("links") == 0, F.col("score"))), F.lit(0.0))
    idle, change = scores.agg(stuck).first()[0], 1.0 if n else 0.0
    while change > tolerance:
        given = scores.where("links > 0").select(F.col("node").alias("user_id"), (F.col("score") / F.col("links")).alias("part"))
        passed = edges.join(given.hint("merge"), "user_id")
        taken = passed.groupBy(F.col("friend_id").alias("node")).agg(F.sum("part").alias("taken"))
        score = F.lit((1 - DAMPING + DAMPING * idle) / n) + DAMPING * F.coalesce("taken", F.lit(0.0))
        scores = (
            scores.withColumnRenamed("score", "old").join(taken.hint("merge"), "node", "left")
            .select("node", "links", "old", score.alias("score"))
            .checkpoint()
        )
        idle, change = scores.agg(stuck, F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()
        scores = scores.drop("old")
    return scores.select(F.col("node").alias("user_id"), "score")
