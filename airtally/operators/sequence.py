"""Skew-tolerant lag, lead and position calculations over each key's ordered rows.

For hot keys, the caller passes a ``piece`` expression that splits each key's rows into consecutive buckets such as
minutes. Buckets are sorted independently, and only one or two rows per bucket are then sorted by key to link them.
Without ``piece``, each key is sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 64


def magnitude_bucket(amount_col: str) -> Column:
    """Return a log-scale bucket for ordering by amount. Each spans about 1%, so about 8,000 cover all 64-bit values."""
    value = F.col(amount_col).cast("double")
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)


def with_previous_row(
    df: DataFrame, key: str, order_by: Sequence[str], piece: Column | None = None
) -> DataFrame:
    """Add ``previous``, the preceding row with the same key as a struct, or null for the key's first row.

    If ``piece`` is given, it must be non-decreasing along ``order_by``, which must have no ties within a key.
    """
    row_struct = F.struct(*(name for name in df.columns if name != key))
    previous_in_key = F.lag(row_struct).over(Window.partitionBy(key).orderBy(*order_by))
    if piece is None:
        return df.withColumn("previous", previous_in_key)

    bucket_window = Window.partitionBy(key, "piece").orderBy(*order_by)
    is_first = F.isnull("previous")
    bucketed = df.withColumn("piece", piece).withColumns(
        {
            "previous": F.lag(row_struct).over(bucket_window),
            "is_last": F.lead(F.lit(False), default=True).over(bucket_window),
        }
    )
    bucket_first_rows = (
        bucketed.filter(is_first | F.col("is_last"))
        .select(*df.columns, is_first.alias("is_first"))
        .withColumn("previous", previous_in_key)
        .filter("is_first")
    )
    columns = [*df.columns, "previous"]
    return (
        bucketed.filter(~is_first)
        .select(*columns)
        .union(bucket_first_rows.select(*columns))
    )


def with_position_and_next_value(
    df: DataFrame,
    key: str,
    order_by: str,
    piece: Column | None = None,
    places: str | None = None,
) -> DataFrame:
    """Add ``position``, 1-based within the key, and ``next``, the following row's ``order_by`` value.

    Each row occupies one position, or the number given by the weight column ``places``. ``order_by`` must have no
    ties within a key, and ``piece`` must be non-null and non-decreasing along it.
    """
    weight = F.col(places) if places else F.lit(1)
    local_window = Window.partitionBy(
        [key] if piece is None else [key, "piece"]
    ).orderBy(order_by)
    position = F.sum(weight).over(local_window) - weight + 1
    next_value = F.lead(order_by).over(local_window)
    if piece is None:
        return df.withColumns({"position": position, "next": next_value})

    bucketed = df.withColumn("piece", piece)
    key_window = Window.partitionBy(key).orderBy("piece")
    bucket_offsets = (
        bucketed.groupBy(key, "piece")
        .agg(F.sum(weight).alias("taken"), F.min(order_by).alias("start"))
        .select(
            key,
            "piece",
            (F.sum("taken").over(key_window) - F.col("taken")).alias("taken_before"),
            F.lead("start").over(key_window).alias("next_start"),
        )
    )
    return bucketed.join(bucket_offsets, [key, "piece"]).select(
        *df.columns,
        (F.col("taken_before") + position).alias("position"),
        F.coalesce(next_value, "next_start").alias("next"),
    )
