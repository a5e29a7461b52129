"""Fact-to-dimension joins that handle any dimension size and skewed join keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.nulls import coalesce_zero
from airtally.operators.skew import (
    HotKeys,
    build_hot_key_condition,
    detect_hot_key_condition,
    observe_key_frequencies,
)
from airtally.tables.scratch import estimate_size_bytes, materialize

# Splits a key that holds a third of all rows into salt buckets of about 1/10,000 of all rows each.
_NUM_SALTS = 4096
# Number of salts applied to every key until a stream's hot keys are known.
_NUM_FALLBACK_SALTS = 16
# Spark estimates an unknown size as 8 EB. A projection scales that down, but never below this threshold.
_UNKNOWN_SIZE_THRESHOLD = 2**53
_ROW_OVERHEAD_BYTES = 16
# Each row of a broadcast bitmap holds a word index and a 64-bit word.
_WORD_BYTES = 16

# Returns a DataFrame whose key distribution approximates that of the facts. Called only when needed.
KeyProfile = Callable[[], DataFrame]


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size is within the session's broadcast threshold.

    The size is estimated from the source files. Sources without files, such as database tables, are measured
    with a scan bounded by the threshold.
    """
    size = estimate_size_bytes(df)
    threshold = _broadcast_threshold(df)
    if size < _UNKNOWN_SIZE_THRESHOLD or threshold < 0:
        return size <= threshold
    row_size = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    (measured,) = (
        df.select(row_size.alias("size"))
        .limit(threshold // _ROW_OVERHEAD_BYTES + 1)
        .agg(F.sum("size"))
        .first()
    )
    return (measured or 0) <= threshold


def needs_fact_keys(dimension: DataFrame) -> bool:
    """Return whether ``join_with_defaults`` builds a bitmap for this dimension, which requires the fact keys."""
    return _broadcast_threshold(dimension) >= _WORD_BYTES and not fits_broadcast(
        dimension
    )


def join_with_defaults(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    defaults: Mapping[str, object],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join the facts, using ``join_fn``, to a dimension with unique keys whose rows mostly hold ``defaults``.

    If the dimension is too large to broadcast, fact keys with non-default values or no match are marked in a hash
    bitmap that stays within the broadcast threshold. Only the marked dimension rows are joined; unmarked facts get
    the defaults without a shuffle. False positives from hash collisions are joined too, so the result is exact.
    This costs an extra scan of the fact keys, unless the caller supplies all of them in ``fact_keys``.

    ``join_fn`` must preserve all fact columns when it can broadcast. If even the marked rows are too large to
    broadcast, another scan separates the marked facts so that only those are shuffled.
    """
    if not needs_fact_keys(dimension):
        return join_fn(facts, dimension)
    num_words = _broadcast_threshold(facts) // _WORD_BYTES
    word_index = F.expr(f"pmod(shiftright(xxhash64(`{key}`), 6), {num_words})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    default_cols = {name: F.lit(value) for name, value in defaults.items()}
    is_default = reduce(
        and_, (F.col(name).eqNullSafe(value) for name, value in default_cols.items())
    )
    distinct_keys = (facts if fact_keys is None else fact_keys).select(key).distinct()
    non_default_keys = distinct_keys.join(dimension, key, "left").filter(~is_default)
    bitmap = materialize(
        non_default_keys.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("marks")
        ),
        "exceptions",
    )

    def probe_bitmap(df: DataFrame) -> DataFrame:
        probed = df.withColumn("word", word_index).join(
            F.broadcast(bitmap), "word", "left"
        )
        return probed.select(
            *df.columns,
            (coalesce_zero("marks").bitwiseAND(bit_mask) != 0).alias("marked"),
        )

    def filter_by_bitmap(df: DataFrame, marked: bool) -> DataFrame:
        return probe_bitmap(df).filter(F.col("marked") == marked).drop("marked")

    marked_dimension = materialize(
        filter_by_bitmap(dimension, marked=True), "marked-dimension"
    )
    if fits_broadcast(marked_dimension):
        resolved_cols = {
            name: F.when(F.col("marked"), F.col(name)).otherwise(value)
            for name, value in default_cols.items()
        }
        return (
            join_fn(probe_bitmap(facts), marked_dimension)
            .withColumns(resolved_cols)
            .drop("marked")
        )
    joined = join_fn(filter_by_bitmap(facts, marked=True), marked_dimension)
    return joined.unionByName(
        filter_by_bitmap(facts, marked=False).withColumns(default_cols)
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
    num_hot_salts: int = _NUM_SALTS,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only their dimension rows.

    The salt is computed from all columns of ``facts``, so select the needed ones first.
    """
    if is_hot is None:
        return facts.join(dimension, list(keys), how)
    num_salts = F.when(is_hot, num_hot_salts).otherwise(1)
    # Hashing the partition id keeps duplicate rows as distributed as they were in the input. Row position would
    # distribute them further, but can change when a task is retried, which would duplicate or drop rows.
    salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), num_salts)
    salted_dimension = dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        facts.withColumn("salt", salt)
        .join(salted_dimension, [*keys, "salt"], how)
        .drop("salt")
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sized_like: DataFrame | None = None,
    skewed_like: KeyProfile | None = None,
    costly: bool = False,
    hot_keys: HotKeys = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension``; ``how`` is inner, left, left_semi or left_anti.

    A dimension within the broadcast threshold is broadcast, so the facts are not shuffled. If Spark cannot
    estimate the dimension's size, pass a stored DataFrame that gives an upper bound as ``sized_like``.

    Larger dimensions use ``salted_join``. Hot keys are detected from ``skewed_like`` if given, otherwise from the
    facts. Set ``costly`` to materialize the facts first when they are too expensive to compute twice.

    A stream cannot be profiled in advance. It salts the ``hot_keys`` observed in earlier micro-batches, or all keys
    if there were none yet, and reports each micro-batch's most frequent keys for the next query plan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension if sized_like is None else sized_like):
        return facts.join(F.broadcast(dimension), keys, how)
    if facts.isStreaming and hot_keys is None:
        return salted_join(
            observe_key_frequencies(facts, *keys),
            dimension,
            keys,
            F.lit(True),
            how,
            _NUM_FALLBACK_SALTS,
        )
    if facts.isStreaming:
        return salted_join(
            observe_key_frequencies(facts, *keys),
            dimension,
            keys,
            build_hot_key_condition(hot_keys, *keys),
            how,
        )
    if costly:
        facts = materialize(facts, "facts")
    is_hot = detect_hot_key_condition(
        facts if skewed_like is None else skewed_like(), *keys
    )
    return salted_join(facts, dimension, keys, is_hot, how)
