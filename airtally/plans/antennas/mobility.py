"""User handovers between antennas, and the zones and antenna rankings derived from the handover graph."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket,
)
from airtally.functions.nulls import all_not_null
from airtally.operators.graph import page_rank, with_component
from airtally.operators.lookup import lookup_join
from airtally.operators.sequence import with_previous_row
from airtally.operators.skew import transform_with_skew_split
from airtally.sources.dataset import Dataset
from airtally.tables.scratch import materialize

MAX_HANDOVER_GAP = timedelta(minutes=30)


def _select_antenna_events(events: DataFrame) -> DataFrame:
    return events.select("id", "timestamp", "antenna_id").filter(
        all_not_null("id", "timestamp", "antenna_id")
    )


def _get_distinct_antennas(events: DataFrame) -> DataFrame:
    return _select_antenna_events(events).select("antenna_id").distinct()


def find_handovers(events: DataFrame) -> DataFrame:
    """Find each user's pairs of consecutive events on different antennas, at most 30 minutes apart.

    Events with the same timestamp are ordered by antenna id. ``gap`` is in microseconds.
    """
    order_by = ["timestamp", "antenna_id"]
    event_pairs = transform_with_skew_split(
        _select_antenna_events(events),
        "id",
        ordinary=lambda df: with_previous_row(df, "id", order_by),
        hot=lambda df: with_previous_row(
            df.distinct(), "id", order_by, piece=time_bucket("timestamp", MINUTE)
        ),
    )
    transitions = event_pairs.select(
        "id",
        F.col("previous.antenna_id").alias("source"),
        F.col("antenna_id").alias("target"),
        micros_between("previous.timestamp", "timestamp").alias("gap"),
    )
    return transitions.filter(
        f"source != target AND gap <= {to_micros(MAX_HANDOVER_GAP)}"
    )


def handover_counts(events: DataFrame) -> DataFrame:
    """Compute the handover count, distinct user count and mean gap per ordered antenna pair."""
    return (
        find_handovers(events)
        .groupBy(
            F.col("source").alias("from_antenna"), F.col("target").alias("to_antenna")
        )
        .agg(
            F.count("*").alias("handovers"),
            F.count_distinct("id").alias("users"),
            (F.avg("gap") / to_micros(SECOND)).alias("avg_gap_seconds"),
        )
    )


def zones(events: DataFrame, min_users: int = 3) -> DataFrame:
    """Assign each antenna a zone: its connected component over handover edges with at least ``min_users`` users."""
    edges = (
        find_handovers(events)
        .groupBy(
            F.greatest("source", "target").alias("source"),
            F.least("source", "target").alias("target"),
        )
        .agg(F.count_distinct("id").alias("users"))
        .filter(F.col("users") >= min_users)
    )
    zone_members = with_component(
        _get_distinct_antennas(events), "antenna_id", edges
    ).withColumnRenamed("component", "zone_id")
    zone_members = materialize(zone_members, "zone-members")
    zone_sizes = zone_members.groupBy("zone_id").agg(F.count("*").alias("zone_size"))
    return lookup_join(zone_members, zone_sizes, "zone_id").select(
        "antenna_id", "zone_id", "zone_size"
    )


def importance(events: DataFrame, steps: int = 20) -> DataFrame:
    """Compute each antenna's PageRank in the handover graph. The scores are positive and sum to 1."""
    edges = (
        find_handovers(events)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(_get_distinct_antennas(events), "antenna_id", edges, steps)


def antenna_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report handover statistics for each ordered pair of antennas that users moved between.

    Antennas with frequent handovers should be on each other's neighbour lists.
    """
    return handover_counts(Dataset(spark, data_dir).usage_events.read())


def antenna_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the id and size of each antenna's zone, a group of antennas connected by handovers.

    Few users cross between zones, so each can be replanned or upgraded independently.
    """
    return zones(Dataset(spark, data_dir).usage_events.read())


def antenna_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each antenna's PageRank in the handover graph.

    An outage of a high-scoring antenna interrupts the most journeys, so it is serviced first.
    """
    return importance(Dataset(spark, data_dir).usage_events.read())
