"""User quota history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTE, time_bucket
from airtally.functions.nulls import all_not_null
from airtally.operators.sequence import with_position_and_next_value, with_previous_row
from airtally.operators.skew import transform_with_skew_split
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import publish_version
from airtally.tables.scratch import new_scratch_dir

_MIN_MINUTE_SENTINEL = -(2**62)


def _periods(settings: DataFrame, piece: Column | None = None) -> DataFrame:
    with_previous = with_previous_row(settings, "id", ["valid_from"], piece)
    changes = with_previous.filter(
        "previous IS NULL OR quota IS DISTINCT FROM previous.quota"
    ).drop("previous")
    return with_position_and_next_value(changes, "id", "valid_from", piece).selectExpr(
        "id", "int(position) AS version", "quota", "valid_from", "next AS valid_to"
    )


def build_quota_history(users: DataFrame, loads: DataFrame) -> DataFrame:
    """Return one row per id and validity period of an unchanged quota, numbered by ``version``.

    The largest stored quota is the initial version (``valid_from`` is null). Each load sets the quota from its
    ``effective_at``, with ties won by the highest ``load_id``. ``valid_to`` is exclusive, and null for the last version.
    """
    initial_quotas = (
        users.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.max("quota").alias("quota"))
    )
    quota_updates = (
        loads.filter(all_not_null("id", "effective_at"))
        .groupBy("id", F.col("effective_at").alias("valid_from"))
        .agg(F.max_by("quota", "load_id").alias("quota"))
    )
    quotas = quota_updates.unionByName(initial_quotas, allowMissingColumns=True)
    minute_bucket = F.coalesce(
        time_bucket("valid_from", MINUTE), F.lit(_MIN_MINUTE_SENTINEL)
    )
    return transform_with_skew_split(
        quotas, "id", ordinary=_periods, hot=lambda df: _periods(df, minute_bucket)
    )


def user_quota_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's quota history, used to resolve disputes about past hours."""
    dataset = Dataset(spark, data_dir)
    history = build_quota_history(
        dataset.user_metadata.read(), dataset.user_loads.read()
    )
    return publish_version(history, new_scratch_dir(spark, "quota-history"))
