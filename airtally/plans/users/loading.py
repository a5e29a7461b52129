"""Insert-only and upsert loading of pending rows into the user table. Both modes are idempotent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.nulls import all_not_null
from airtally.operators.lookup import lookup_join
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import publish_version
from airtally.tables.roles import UserTable
from airtally.tables.scratch import materialize, new_scratch_dir
from airtally.tables.warehouse import FolderWarehouse


def _user_attributes() -> Column:
    return F.struct("name", "email", "quota")


def insert_new_users(loads: DataFrame, users: UserTable) -> int:
    """Insert users that are not in the table, taking each id's lowest ``load_id``, and return the number inserted.

    The table is created if it is missing. Existing rows are never modified.
    """
    users.create()
    first_loads = (
        loads.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.min_by(_user_attributes(), "load_id").alias("row"))
    )
    existing_ids = users.read().select("id").distinct()
    new_users = materialize(
        first_loads.select("id", "row.*").join(existing_ids, "id", "left_anti"),
        "new-users",
    )
    num_inserted = new_users.count()
    if num_inserted:
        users.append(new_users)
    return num_inserted


def upsert_users(existing_users: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the users with each id's rows replaced by its latest load, along with the ``action`` taken.

    The latest load is chosen by ``effective_at``, then ``load_id``. Its nulls also overwrite existing values.
    """
    latest_attributes = F.max_by(
        _user_attributes(), F.struct("effective_at", "load_id")
    )
    latest_loads = (
        loads.groupBy("id").agg(latest_attributes.alias("row")).select("id", "row.*")
    )
    existing_ids = (
        existing_users.select("id").distinct().withColumn("action", F.lit("updated"))
    )
    upserted = latest_loads.join(existing_ids, "id", "left").fillna(
        {"action": "inserted"}
    )
    unchanged = lookup_join(
        existing_users, latest_loads.select("id"), "id", "left_anti"
    ).withColumn("action", F.lit("kept"))
    return upserted.unionByName(unchanged)


def upsert(loads: DataFrame, users: UserTable, storage: str) -> DataFrame:
    """Merge the loads into the user table, and return its rows with their ``action``.

    Loads with a null ``id`` or ``effective_at`` go to ``<storage>/rejected_loads``. A failure leaves the table unchanged.
    """
    users.create()
    is_valid = all_not_null("id", "effective_at")
    reason = F.when(F.col("id").isNull(), "no_id").otherwise("no_effective_at")
    publish_version(
        loads.filter(~is_valid).withColumn("reason", reason),
        f"{storage}/rejected_loads",
    )
    merged = materialize(
        upsert_users(users.read(), loads.filter(is_valid)), "merged-users"
    )
    users.replace(merged)
    return merged


def provision_users(spark: SparkSession, data_dir: str, times: int = 2) -> DataFrame:
    """Insert the pending users into a copy of the user table, repeating the load ``times`` times, and return the table.

    Only the first load inserts rows, so retries are safe.
    """
    dataset = Dataset(spark, data_dir)
    users = FolderWarehouse(spark, new_scratch_dir(spark, "provision")).users()
    users.replace(dataset.user_metadata.read())
    for _ in range(times):
        insert_new_users(dataset.user_loads.read(), users)
    return users.read()


def user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each id's latest load into a copy of the user table, and return its rows with their ``action``."""
    dataset = Dataset(spark, data_dir)
    storage = new_scratch_dir(spark, "upsert")
    users = FolderWarehouse(spark, storage).users()
    users.replace(dataset.user_metadata.read())
    return upsert(dataset.user_loads.read(), users, storage)
