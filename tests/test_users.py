"""Tests for inserts and upserts into the user table."""

from airtally import schemas
from airtally.plans.users.loading import insert_new_users, upsert
from tests.compare import collect_rows
from tests.samples import at, make_df, user


def test_insert_new_users_creates_table_and_skips_duplicates(spark, warehouse):
    users = warehouse.users()
    initial_loads = [
        (2, None, *user("u1", 200)),
        (1, None, *user("u1", None)),
        (3, None, *user(None)),
    ]
    assert (
        insert_new_users(make_df(spark, schemas.USER_LOAD, *initial_loads), users) == 1
    )
    loads_df = make_df(
        spark, schemas.USER_LOAD, (0, None, *user("u1", 5)), (4, None, *user(""))
    )
    assert insert_new_users(loads_df, users) == 1
    revision = users.revision()
    assert insert_new_users(loads_df, users) == 0
    assert users.revision() == revision
    assert collect_rows(users.read()) == [user(""), user("u1", None)]


def test_upsert_applies_latest_load_and_rejects_invalid_loads(
    spark, warehouse, storage
):
    users = warehouse.users()
    users.replace(
        make_df(
            spark,
            schemas.USER,
            user("changed"),
            user("changed", 1),
            user("kept"),
            user("kept"),
        )
    )
    loads_df = make_df(
        spark,
        schemas.USER_LOAD,
        (1, at("10:00"), *user("changed", 7)),
        (2, at("10:00"), *user("changed", None, None)),
        (3, at("09:00"), *user("changed", 9)),
        (4, at("09:00"), *user("new")),
        (5, None, *user("kept", 5)),
        (6, at("09:00"), *user(None)),
    )
    merged_df = upsert(loads_df, users, storage)
    expected_actions = [
        ("changed", "updated"),
        ("kept", "kept"),
        ("kept", "kept"),
        ("new", "inserted"),
    ]
    assert collect_rows(merged_df, "id", "action") == expected_actions
    rejected_df = spark.read.parquet(f"{storage}/rejected_loads")
    assert collect_rows(rejected_df, "load_id", "reason") == [
        (5, "no_effective_at"),
        (6, "no_id"),
    ]
    upsert(loads_df, users, storage)
    assert collect_rows(users.read()) == [
        user("changed", None, None),
        user("kept"),
        user("kept"),
        user("new"),
    ]
