"""Communities of a graph: groups of nodes with many links inside and few to the rest.

The division raises the modularity: the share of links inside communities, less the share expected if the same
nodes were linked at random. Nodes move to the community of a neighbour while that pays; then every community
becomes one node of a smaller graph and moves as a whole, until nothing is gained.

All nodes that move in a round decide at once. Two linked nodes could swap their places for ever, so a round
moves only one half of the nodes, told apart by a hash that changes each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.operators.graph import undirected
from lodestone.session import scratch_path

#: A round or a level that raises the modularity by less than this is the last one.
LEAST_GAIN = 0.002


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    A checkpoint would keep what the optimizer knows about equal columns. Over many rounds of renamed joins that
    knowledge grows until planning takes longer than the work.
    """
    path = scratch_path(rows.sparkSession, "communities")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _degree_totals(placed: DataFrame) -> DataFrame:
    return _stored(placed.groupBy("label").agg(F.sum("degree").alias("total")))


def _next_places(links: DataFrame, placed: DataFrame, totals: DataFrame, weight: float, turn: int) -> DataFrame:
    """``placed(node, degree, label)`` after one round, with ``inside``: the links to the label held before it."""
    now = placed.select("node", "degree", "label").join(totals, "label")
    beside = now.select(F.col("node").alias("dst"), "label", "total")
    near = links.where("src != dst").join(beside, "dst").select("src", "label", "total", "weight")
    stay = now.select(F.col("node").alias("src"), "label", "total", F.lit(0).cast("long").alias("weight"))
    options = near.unionByName(stay).groupBy("src", "label", "total").agg(F.sum("weight").alias("shared"))
    own = placed.select(F.col("node").alias("src"), "degree", F.col("label").alias("held"))
    stays = F.col("label") == F.col("held")
    others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("shared") - F.col("degree") * (others / F.lit(weight))
    choice = F.struct(gain.alias("gain"), stays.alias("stays"), (-F.col("label")).alias("smallest"))
    chosen = options.join(own, "src").groupBy(F.col("src").alias("node"), "degree", "held").agg(
        F.max(choice).alias("best"), F.sum(F.when(stays, F.col("shared")).otherwise(0)).alias("inside")
    )
    moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    label = F.when(moves, -F.col("best.smallest")).otherwise(F.col("held"))
    return _stored(chosen.select("node", "degree", label.alias("label"), "inside"))


def _settle(links: DataFrame, weight: float, least_gain: float) -> tuple[DataFrame, float]:
    """``(node, label)`` of the best round of moves, and how much it raised the modularity."""
    placed = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    placed = _stored(placed.withColumn("label", F.col("node")))
    loops = links.where("src = dst").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    best, first, highest, turn = placed, None, None, 0
    while True:
        totals = _degree_totals(placed)
        moved = _next_places(links, placed, totals, weight, turn)
        inside = moved.agg(F.sum("inside")).first()[0]
        expected = totals.agg(F.sum(F.pow(F.col("total") / F.lit(weight), F.lit(2)))).first()[0]
        score = (inside + loops) / weight - expected
        gain = 1.0 if highest is None else score - highest
        first = score if first is None else first
        if gain > 0:
            best, highest = placed, score
        if gain < least_gain and turn > 1:
            return best.select("node", "label"), highest - first
        placed, turn = moved, turn + 1


def communities(edges: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """``(user_id, community_id)`` for every node of ``edges(user_id, friend_id)``, whose ids are whole numbers.

    Links have no direction and count once. A community is named by its smallest id; a node without links to
    others is a community of its own. Repeated runs over the same edges give the same division.
    """
    nodes = edges.select(F.explode(F.array("user_id", "friend_id")).alias("user_id")).distinct()
    members = _stored(nodes.withColumn("label", F.col("user_id")))
    links = _stored(undirected(edges).withColumn("weight", F.lit(1).cast("long")))
    weight = float(links.count())
    gain = least_gain if weight else 0.0
    while gain >= least_gain:
        settled, gain = _settle(links, weight, least_gain)
        settled = settled.withColumnRenamed("label", "community")
        members = _stored(
            members.join(settled.withColumnRenamed("node", "label"), "label", "left")
            .select("user_id", F.coalesce("community", "label").alias("label"))
        )
        links = _stored(
            links.join(settled.select(F.col("node").alias("src"), F.col("community").alias("from")), "src")
            .join(settled.select(F.col("node").alias("dst"), F.col("community").alias("to")), "dst")
            .groupBy(F.col("from").alias("src"), F.col("to").alias("dst"))
            .agg(F.sum("weight").alias("weight"))
        )
    names = _stored(members.groupBy("label").agg(F.min("user_id").alias("community_id")))
    return members.join(names, "label").select("user_id", "community_id")
