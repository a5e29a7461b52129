"""Exact traffic aggregates by date, location and app, covering both known and unknown users."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import utc_date
from airtally.functions.text import trimmed_upper
from airtally.operators.lookup import lookup_join
from airtally.operators.sequence import magnitude_bucket, with_position_and_next_value
from airtally.operators.skew import transform_with_skew_split
from airtally.operators.usage import filter_metered_events
from airtally.sources.dataset import Dataset
from airtally.tables.scratch import materialize, repartition_by_size

UNKNOWN_APP = "UNKNOWN"

# Cube dimensions, each mapped to the bit it sets in the ``rolled_up`` grouping id when it is rolled up.
_DIMENSION_BITS = {"usage_date": 4, "location": 2, "app": 1}
# Every subset of the dimensions is a prefix of one of these sort orders.
_DIMENSION_ORDERS = (
    ("usage_date", "location", "app"),
    ("location", "app"),
    ("app", "usage_date"),
)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_cube(cells: DataFrame, *measures: Column) -> DataFrame:
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    return cells.cube(*_DIMENSION_BITS).agg(
        grouping_id, *_sum_columns("events", "total_bytes"), *measures
    )


def _cube_by_first_occurrence(user_totals: DataFrame) -> DataFrame:
    """Build the cube, counting distinct users by flagging each user's first row in every group.

    The flags are additive, so the cube needs neither user ids nor a row per user.
    """
    first_row_flags = {}
    for sort_order in _DIMENSION_ORDERS:
        user_window = Window.partitionBy("id").orderBy(*sort_order)
        for grouping_set in (
            sort_order[:length] for length in range(len(sort_order) + 1)
        ):
            grouping_id = sum(
                bit
                for dimension, bit in _DIMENSION_BITS.items()
                if dimension not in grouping_set
            )
            is_first = F.row_number().over(user_window) == 1
            for dimension in grouping_set:
                is_first |= (
                    ~F.lag(dimension).over(user_window).eqNullSafe(F.col(dimension))
                )
            first_row_flags.setdefault(
                f"users_{grouping_id}", (F.isnotnull("id") & is_first).cast("int")
            )
    cells = (
        user_totals.withColumns(first_row_flags)
        .groupBy(*_DIMENSION_BITS)
        .agg(*_sum_columns("events", "total_bytes", *first_row_flags))
    )
    return (
        _aggregate_cube(cells, *_sum_columns(*first_row_flags))
        .withColumn("users", F.get(F.array(*sorted(first_row_flags)), "rolled_up"))
        .drop(*first_row_flags)
    )


def build_traffic_cube(events: DataFrame, antennas: DataFrame) -> DataFrame:
    """Aggregate events, bytes and distinct users for every combination of date, location and app.

    ``rolled_up`` is a grouping id that distinguishes subtotals from real nulls: its bits are 4 for date, 2 for
    location and 1 for app. An antenna with multiple locations is assigned the one that sorts first.
    """
    antenna_locations = antennas.groupBy(F.col("id").alias("antenna_id")).agg(
        F.min("location").alias("location")
    )
    metered_events = filter_metered_events(events).select(
        "timestamp", "id", "antenna_id", "app", "bytes"
    )

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        enriched = lookup_join(df, antenna_locations, "antenna_id", "left").withColumn(
            "usage_date", utc_date("timestamp")
        )
        return enriched.groupBy(*_DIMENSION_BITS, "id").agg(
            F.count("*").alias("events"), F.sum("bytes").alias("total_bytes")
        )

    # The two sides of the skew split have disjoint users, so their distinct counts can be summed.
    partial_cubes = transform_with_skew_split(
        metered_events,
        "id",
        lambda df: _cube_by_first_occurrence(
            repartition_by_size(aggregate_by_user(df), "id", sized_like=events)
        ),
        lambda df: _aggregate_cube(
            aggregate_by_user(df), F.count_distinct("id").alias("users")
        ),
    )
    return partial_cubes.groupBy("rolled_up", *_DIMENSION_BITS).agg(
        *_sum_columns("events", "total_bytes", "users")
    )


def _rank_with_window(totals: DataFrame) -> DataFrame:
    date_window = Window.partitionBy("usage_date")
    rank = F.rank().over(date_window.orderBy(F.desc("total_bytes")))
    return totals.withColumns(
        {"place": rank, "day_bytes": F.sum("total_bytes").over(date_window)}
    )


def _rank_with_buckets(totals: DataFrame) -> DataFrame:
    """Rank apps on dates with very many app names by counting ties and sorting distinct totals in magnitude buckets."""
    value_counts = (
        totals.groupBy("usage_date", "total_bytes")
        .count()
        .withColumn("falling", F.bitwise_not("total_bytes"))
    )
    value_counts = with_position_and_next_value(
        value_counts,
        "usage_date",
        "falling",
        magnitude_bucket("falling"),
        places="count",
    )
    ranks = value_counts.selectExpr(
        "usage_date", "total_bytes", "int(position) AS place"
    )
    daily_totals = totals.groupBy("usage_date").agg(
        F.sum("total_bytes").alias("day_bytes")
    )
    return lookup_join(
        lookup_join(totals, daily_totals, "usage_date"),
        ranks,
        ["usage_date", "total_bytes"],
        sized_like=totals,
    )


def app_trend(events: DataFrame) -> DataFrame:
    """Return bytes, users, traffic share, rank and day-over-day change per UTC date and app.

    App names are trimmed and upper-cased (ASCII only). Null or blank names become ``UNKNOWN``.
    """
    normalized_app = F.when(F.trim("app") != "", trimmed_upper("app")).otherwise(
        UNKNOWN_APP
    )
    previous_day_window = (
        Window.partitionBy("app")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-1, -1)
    )
    totals = (
        filter_metered_events(events)
        .groupBy(utc_date("timestamp").alias("usage_date"), normalized_app.alias("app"))
        .agg(F.sum("bytes").alias("total_bytes"), F.count_distinct("id").alias("users"))
        .withColumn(
            "change_bytes",
            F.col("total_bytes") - F.sum("total_bytes").over(previous_day_window),
        )
    )
    ranked = transform_with_skew_split(
        materialize(totals, "app-totals"),
        "usage_date",
        _rank_with_window,
        _rank_with_buckets,
    )
    share = F.try_divide("total_bytes", "day_bytes").alias("share")
    return ranked.select(
        "usage_date", "app", "total_bytes", "users", share, "place", "change_bytes"
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events, bytes and users for each cell and subtotal of the date, location and app cube.

    Distinct user counts are not additive, so dashboards need every level precomputed.
    """
    dataset = Dataset(spark, data_dir)
    return build_traffic_cube(
        dataset.usage_events.read(), dataset.antenna_metadata.read()
    )


def app_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per UTC date and app, with its rank and day-over-day change, to identify trending apps."""
    return app_trend(Dataset(spark, data_dir).usage_events.read())
