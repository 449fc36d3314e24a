"""What hangs below a post through replies or reposts, at any distance.

Links lead from each post to the one above it. Pointers double their reach in
every round, and a post adds up what its pointers bring, so a thread of depth d
takes about log2(d) joins and never lists pairs of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeropinion.session import shared_dir


def _leap(up: DataFrame) -> DataFrame:
    """Pointers of twice the reach; those that pass a top post end."""
    further = up.select(F.col("node").alias("up"), F.col("up").alias("_next"))
    return up.join(further, "up").select("node", F.col("_next").alias("up"))


def _added_up(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals of each node (size and depth), and the pointers that never end: those into rings."""
    up, reach = links.select("node", "up").checkpoint(), 1
    nodes = up.select("node").union(up.select("up")).distinct()
    totals, left = nodes.select("node", F.lit(0).cast("bigint").alias("size"), F.lit(0).alias("depth")), up.count()
    while left:
        brought = up.join(totals, "node").groupBy(F.col("up").alias("node")).agg(
            F.sum(F.col("size") + 1).alias("_size"), (F.max("depth") + reach).alias("_depth"))
        totals = totals.join(brought, "node", "left").select(
            "node", (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
            F.greatest("depth", "_depth").alias("depth")).checkpoint()
        up, reach, before = _leap(up).checkpoint(), reach * 2, left
        left = up.count()
        if left == before:  # as long as some thread goes on, its upper posts drop out
            break
    return totals, up


def _rings(links: DataFrame, endless: DataFrame) -> DataFrame:
    """The links within rings, each with the ring's smallest node."""
    ends, before = endless.select("up").distinct().count(), None
    while ends != before:
        endless, before = _leap(endless).checkpoint(), ends
        ends = endless.select("up").distinct().count()
    inner = links.join(endless.select(F.col("up").alias("node")).distinct(), "node", "left_semi").checkpoint()
    least, changed = inner.withColumn("ring", F.least("node", "up")), 1
    while changed:
        further = least.select(F.col("node").alias("up"), F.col("up").alias("_next"), F.col("ring").alias("_ring"))
        joined = least.join(further, "up").select("node", F.col("_next").alias("up"), F.least("ring", "_ring").alias("ring"),
                                                  (F.col("_ring") < F.col("ring")).alias("_changed")).checkpoint()
        least, changed = joined.drop("_changed"), joined.filter("_changed").count()
    return inner.join(least.select("node", "ring"), "node")


def thread_totals(links: DataFrame) -> DataFrame:
    """For each node of ``links(node, up)``: the nodes below it (``size``) and the steps up from the furthest (``depth``).

    A node has at most one link. In a ring every node is below every other, and
    steps count to the first arrival. Nodes that only ``up`` names are included.
    """
    shared_dir(links.sparkSession)
    links = links.select("node", "up").checkpoint()
    totals, endless = _added_up(links)
    if endless.isEmpty():
        return totals
    rings = _rings(links, endless).checkpoint()
    hanging, _ = _added_up(links.join(rings, "node", "left_anti"))
    behind, _ = _added_up(rings.filter("node != ring"))  # each ring cut open above its smallest node
    placed = rings.select("node", "ring").join(hanging, "node", "left").fillna(0, ["size", "depth"]) \
        .join(behind.select("node", F.col("size").alias("_behind")), "node", "left").fillna(0, ["_behind"])
    ring, order = Window.partitionBy("ring"), Window.partitionBy("ring").orderBy("_behind")
    reach = F.col("depth") - F.col("_behind")
    before_cut = F.max(reach).over(order.rowsBetween(Window.unboundedPreceding, 0))
    past_cut = F.max(reach).over(order.rowsBetween(1, Window.unboundedFollowing)) + F.count("*").over(ring)
    in_rings = placed.select("node", (F.sum(F.col("size") + 1).over(ring) - 1).alias("size"),
                             (F.greatest(before_cut, past_cut) + F.col("_behind")).cast("int").alias("depth"))
    return hanging.join(rings, "node", "left_anti").union(in_rings)


def first_answers(posts: DataFrame, hours: int) -> DataFrame:
    """Each complaint with the earliest answer of another account, if that came within ``hours`` or before it.

    Complaints without one appear once their hours are over, by the latest delivery of any post.
    """
    end = F.col("received_at") + F.make_dt_interval(hours=F.lit(hours))
    complaints = posts.filter("complaint").select("status_id", "received_at", "user_id", end.alias("end"))
    answers = posts.filter("answered_id IS NOT NULL").select(
        F.col("answered_id").alias("status_id"), F.col("user_id").alias("by"), F.struct(F.col("received_at").alias("at"), F.col("status_id").alias("id")).alias("answer"))
    first = complaints.join(answers, "status_id").filter("by != user_id AND answer.at <= end") \
        .groupBy("status_id").agg(F.min("answer").alias("answer"))
    now = posts.agg(F.max("last_received_at")).scalar()
    return complaints.join(first, "status_id", "left").filter(F.col("answer").isNotNull() | (F.col("end") <= now)) \
        .select("status_id", "received_at", F.col("answer.id").alias("answer_id"), F.col("answer.at").alias("answered_at"))
