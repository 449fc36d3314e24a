"""Collapsing repeated deliveries of the post stream.

The stream delivers some posts more than once: exact repeats, and re-sends
with a later ``received_at`` and higher counters.  The *current* delivery of
a post is the one with the greatest ``received_at``; the *first* delivery
the one with the smallest.  Rows equal in ``status_id`` and ``received_at``
are identical, so either choice is deterministic.

Both are a single hash-partitioned aggregation on ``status_id`` with
map-side partial aggregation, so repeats collapse before the shuffle.  Ids
are not skewed (a post has a handful of deliveries at most).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "status_id"
ORDER = "received_at"


def _pick(statuses: DataFrame, columns: Sequence[str] | None, pick) -> DataFrame:
    chosen = statuses.columns if columns is None else list(columns)
    cols = [c for c in chosen if c not in (KEY, ORDER)]
    payload = F.struct(*[F.col(c) for c in [ORDER, *cols]])
    picked = statuses.groupBy(KEY).agg(pick(payload, F.col(ORDER)).alias("_d"))
    return picked.select(KEY, *[F.col(f"_d.{c}").alias(c) for c in [ORDER, *cols]])


def current_deliveries(statuses: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``status_id``: its delivery with the greatest ``received_at``.

    ``columns`` limits the carried columns so the scan and the shuffle read
    only what the caller needs.
    """
    return _pick(statuses, columns, F.max_by)


def first_deliveries(statuses: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``status_id``: its delivery with the smallest ``received_at``."""
    return _pick(statuses, columns, F.min_by)


def dedupe_statuses(statuses: DataFrame) -> DataFrame:
    """Current counters per post plus first arrival time and number of deliveries."""
    agg = statuses.groupBy(KEY).agg(
        F.min(ORDER).alias("first_received_at"),
        F.max_by(F.struct(ORDER, "retweet_count", "favorite_count"), F.col(ORDER)).alias("_d"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    return agg.select(
        KEY, "first_received_at", F.col("_d.received_at").alias("received_at"),
        "n_deliveries", F.col("_d.retweet_count").alias("retweet_count"),
        F.col("_d.favorite_count").alias("favorite_count"))
