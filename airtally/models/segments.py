"""Cluster users into segments by their app usage mix.

A profile is a user's share of events per app, stored in long format (one row per user and app) to scale to any
number of apps. MLlib's k-means on sparse vectors gives the initial assignments, which exact Lloyd iterations refine.
"""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.nulls import coalesce_zero, all_not_null, sum_or_zero
from airtally.operators.lookup import lookup_join
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import publish_version
from airtally.tables.scratch import cached, materialize, new_scratch_dir

NUM_SEGMENTS = 6
MIN_EVENTS = 10
NUM_RESTARTS = 8
# Training has converged once at most this fraction of users is closer to another centroid than to their own.
MISASSIGNED_FRACTION = 0.01
_DISTANCE_TOLERANCE = 1e-7


def build_app_profiles(events: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """Return each app's ``share`` of a user's total ``events``, for users with at least ``min_events`` events."""
    app_counts = events.filter(all_not_null("id", "app")).groupBy("id", "app").count()
    user_totals = (
        app_counts.groupBy("id")
        .agg(F.sum("count").alias("events"))
        .filter(F.col("events") >= min_events)
    )
    return app_counts.join(user_totals, "id").select(
        "id", "events", "app", (F.col("count") / F.col("events")).alias("share")
    )


def _with_distances(
    profiles: DataFrame, centroids: DataFrame, num_segments: int, *extra_keys: str
) -> DataFrame:
    """Return each user's ``distances`` to all centroids (null for an empty segment) and the ``nearest`` segment."""
    segment_ids = range(num_segments)
    squared_norms = dict(
        centroids.groupBy("segment").agg(F.sum(F.col("share") ** 2)).collect()
    )
    centroids_by_app = centroids.groupBy("app").agg(
        *(
            F.sum(F.when(F.col("segment") == i, F.col("share"))).alias(f"mean_{i}")
            for i in segment_ids
        )
    )
    share = F.col("share")
    squared_distances = [
        F.sum(share * (share - 2 * coalesce_zero(f"mean_{i}")))
        + F.lit(squared_norms.get(i))
        for i in segment_ids
    ]
    return (
        lookup_join(profiles, centroids_by_app, "app", "left")
        .groupBy("id", "events", *extra_keys)
        .agg(
            F.array(*(F.sqrt(F.abs(squared)) for squared in squared_distances)).alias(
                "distances"
            )
        )
        .withColumn(
            "nearest",
            (F.array_position("distances", F.array_min("distances")) - 1).cast("int"),
        )
    )


def assign_segments(
    profiles: DataFrame, centroids: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign users, including new ones, to the segment with the nearest fitted centroid."""
    return _with_distances(profiles, centroids, num_segments).select(
        "id",
        "events",
        F.col("nearest").alias("segment"),
        F.array_min("distances").alias("distance"),
    )


def _sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Materialize each user's profile as ``features``, a sparse vector with one dimension per app."""
    # An unpartitioned window is safe here: one row per app, the size of a centroid that k-means holds in memory.
    app_index = (
        profiles.select("app")
        .distinct()
        .withColumn("position", F.row_number().over(Window.orderBy("app")) - 1)
    )
    app_index = materialize(app_index, "app-positions")
    entries = F.sort_array(F.collect_list(F.struct("position", "share")))
    # Only Scala code can build a sparse vector, so write its Parquet representation and read it back as VectorUDT.
    fields = {
        "type": F.lit(0).cast("byte"),
        "size": F.lit(app_index.count()),
        "indices": entries["position"],
        "values": entries["share"],
    }
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "features"
    )
    schema = StructType().add("id", "string").add("features", VectorUDT())
    return materialize(
        lookup_join(profiles, app_index, "app").groupBy("id").agg(vector),
        "profile-vectors",
        schema,
    )


def _explained_sum_of_squares(assignments: DataFrame) -> float:
    """Return the sum of squares explained by the centroids. The remainder of the total is the clustering cost."""
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("users"), Summarizer.mean(F.col("features")).alias("mean")
    )
    return round(
        sum(row.users * row.mean.dot(row.mean) for row in centroids.collect()), 6
    )


def _initial_assignments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Return each user's ``segment`` from the best of several k-means restarts.

    The restarts use cosine distance. With many apps and few events, a single profile has a far larger norm than any
    centroid, so under Euclidean distance a cluster initialized from one profile would never gain a second user.
    """
    if profiles.isEmpty():
        return profiles.select("id", F.lit(0).alias("segment"))
    with cached(_sparse_vectors(profiles)) as vectors, ThreadPoolExecutor() as pool:

        def run_kmeans(seed: int) -> tuple[float, DataFrame]:
            kmeans = KMeans(
                k=num_segments,
                seed=seed,
                distanceMeasure="cosine",
                predictionCol="segment",
            )
            assignments = kmeans.fit(vectors).transform(vectors)
            return _explained_sum_of_squares(assignments), assignments

        results = pool.map(
            inheritable_thread_target(profiles.sparkSession)(run_kmeans),
            range(NUM_RESTARTS),
        )
        return max(results, key=itemgetter(0))[1].select("id", "segment")


def _compute_centroids(assigned_profiles: DataFrame) -> DataFrame:
    sums = assigned_profiles.groupBy("segment", "app").agg(
        sum_or_zero("share").alias("share")
    )
    # Each user's shares sum to 1, so a segment's shares sum to its user count.
    sizes = sums.groupBy("segment").agg(F.rint(F.sum("share")).alias("users"))
    return sums.join(sizes, "segment").select(
        "segment", "app", (F.col("share") / F.col("users")).alias("share")
    )


def fit_segments(
    events: DataFrame, output_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each user's segment and distance to its centroid; publish the centroids to ``<output_dir>/model``."""
    profiles = materialize(build_app_profiles(events), "app-profiles")
    assignments = _initial_assignments(profiles, num_segments)
    while True:
        assigned_profiles = profiles.join(assignments, "id")
        centroids = materialize(_compute_centroids(assigned_profiles), "segment-means")
        users = _with_distances(assigned_profiles, centroids, num_segments, "segment")
        users = materialize(
            users.withColumn("distance", F.get("distances", "segment")),
            "segment-members",
        )
        stats = users.agg(
            F.count("*").alias("users"),
            F.count_if(
                F.col("distance") > F.array_min("distances") + _DISTANCE_TOLERANCE
            ).alias("misplaced"),
            F.collect_set("segment").alias("used"),
            F.max(F.struct("distance", "id")).alias("farthest"),
        ).first()
        empty_segments = set(range(num_segments)) - set(stats.used)
        if (
            empty_segments
            and stats.users
            and stats.farthest.distance > _DISTANCE_TOLERANCE
        ):
            next_segment = F.when(
                F.col("id") == stats.farthest.id, min(empty_segments)
            ).otherwise(F.col("segment"))
        elif stats.misplaced > MISASSIGNED_FRACTION * stats.users:
            next_segment = F.col("nearest")
        else:
            publish_version(centroids, f"{output_dir}/model")
            return users.select("id", "events", "segment", "distance")
        assignments = users.select("id", next_segment.alias("segment"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active user to one of six segments with similar app usage, for targeted offers."""
    return fit_segments(
        Dataset(spark, data_dir).usage_events.read(), new_scratch_dir(spark, "segments")
    )
