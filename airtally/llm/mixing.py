"""Temperature sampling: flatten the token distribution across sources, and fill each quota from shuffled blocks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm.corpus import read_table
from airtally.operators.lookup import lookup_join
from airtally.tables.scratch import materialize

_RESULT_COLUMNS = ("n_tokens", "weight", "exponent", "epoch", "position")
# Cap on the blocks a single task sorts per source. Larger sources get bigger blocks instead of more.
_MAX_BLOCKS = 2**20
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a data mixture.

    ``evenness`` sets the target entropy of the source weights, from 0 (the natural token distribution) to 1 (uniform).
    ``max_epochs`` caps how many times a source is read. ``budget`` is the mixture size in tokens and defaults to the
    corpus size.
    """

    evenness: float = 0.75
    max_epochs: float = 2.0
    budget: int | None = None
    block_tokens: int = 2**14
    seed: int = 0


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies a monotonic predicate, using bisection."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: int, config: MixtureConfig
) -> float:
    """Return the exponent that meets the target entropy, raised if necessary to stay within ``max_epochs``.

    ``source_counts[i]`` is the number of sources with ``sizes[i]`` tokens. Both entropy and repetition decrease as the
    exponent increases.
    """
    if budget > config.max_epochs * (source_counts @ sizes):
        raise ValueError(
            f"the corpus cannot fill {budget} tokens in {config.max_epochs} epochs"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -source_counts @ (weights(exponent) * np.log(weights(exponent)))

    target_entropy = (1 - config.evenness) * entropy(1.0) + config.evenness * entropy(
        0.0
    )
    return max(
        _bisect_exponent(lambda exponent: entropy(exponent) <= target_entropy),
        _bisect_exponent(
            lambda exponent: (budget * weights(exponent) / sizes).max()
            <= config.max_epochs
        ),
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``weight``, ``blocks``, ``full_epochs`` and the tokens ``left`` for a final partial epoch."""
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("total")),
        "source-totals",
    )
    # Safe to collect: the number of sources is unbounded, but n tokens give at most sqrt(2n) distinct totals.
    histogram = np.array(
        sorted(totals.groupBy("total").count().collect()), np.int64
    ).reshape(-1, 2)
    budget = (
        int(histogram.prod(axis=1).sum()) if config.budget is None else config.budget
    )
    distinct_totals, source_counts = histogram.astype(float).T
    exponent = (
        choose_exponent(distinct_totals, source_counts, budget, config)
        if len(histogram)
        else 1.0
    )
    weight = F.pow("total", exponent) / max(
        float(source_counts @ distinct_totals**exponent), 1.0
    )
    return totals.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("bigint")}
    ).select(
        "source",
        "weight",
        F.lit(exponent).alias("exponent"),
        F.least(F.ceil(F.col("total") / config.block_tokens), F.lit(_MAX_BLOCKS)).alias(
            "blocks"
        ),
        F.expr("quota / total AS epochs"),
        F.expr("quota div total AS full_epochs"),
        F.expr("quota % total AS left"),
    )


def _block_shuffle_key(epoch_col: str, seed: int) -> Column:
    """Return a pseudorandom 64-bit sort key that orders a document's block within its source for an epoch."""
    return F.xxhash64(
        F.lit(seed), "source", F.col(epoch_col).cast("bigint"), F.pmod("draw", "blocks")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str, *keys: str) -> DataFrame:
    """Find each source's first ``order_col`` value that exceeds the token budget, and the budget ``left`` before it."""
    group_sizes = df.groupBy("source", "left", *keys, order_col).agg(
        F.sum("n_tokens").alias("size")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    return (
        group_sizes.withColumn("left", F.col("left") - preceding_tokens)
        .filter("left >= 0 AND left < size")
        .drop("size")
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's quota and last-epoch ``cut``: the first block, and document within it, to exceed the quota."""
    quotas = materialize(_compute_source_quotas(doc_sizes, config), "quotas")
    keyed_docs = lookup_join(doc_sizes, quotas, "source").withColumn(
        "turn", _block_shuffle_key("full_epochs", config.seed)
    )
    cutoff_blocks = _find_budget_cutoff(keyed_docs, "turn")
    join_keys = ["source", "turn"]
    cutoff_block_docs = lookup_join(
        keyed_docs.select(*join_keys, "draw", "n_tokens"),
        cutoff_blocks,
        join_keys,
        sized_like=quotas,
    )
    cutoffs = _find_budget_cutoff(cutoff_block_docs, "draw", "turn").select(
        "source", F.struct("turn", "draw").alias("cut")
    )
    return materialize(quotas.join(cutoffs, "source"), "mixture-plan")


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
    carry: Sequence[str] = ("doc_id", "source"),
) -> DataFrame:
    """Upsample and downsample documents so each ``source`` is weighted in proportion to a power of its token count.

    ``token_count`` gives each document's size and defaults to its word count. Each source's documents are hashed into
    blocks, and every epoch reads the blocks in a new permutation. The last epoch stops before the first document that
    would exceed the source's quota. Only document sizes go through a Spark shuffle, provided the sampling plan (one row
    per source) can be broadcast.

    Returns one row per sampled occurrence of a document: the ``carry`` columns, ``n_tokens``, the source's ``weight``,
    the ``exponent``, the zero-based ``epoch``, and a ``position`` from roughly 0 to 1. Sorting by ``position``
    interleaves the sources evenly, block by block. The result is deterministic for a given seed, regardless of
    partitioning or row order.

    Documents with no tokens, including null texts, are dropped. A null source is treated as a separate source. Rows
    with duplicate or null ids are counted individually but sampled together. Output columns replace ``carry`` columns
    of the same name, and empty input returns no rows. Raises ``ValueError`` if the budget exceeds ``max_epochs`` times
    the corpus size.
    """
    token_count = (
        F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    )
    rows = documents.select(
        # Wrap the join key in a struct to make joins on it null-safe.
        F.struct("source").alias("source"),
        F.xxhash64(F.lit(config.seed), "doc_id").alias("draw"),
        # Wrap in explode() to block predicate pushdown, which would make the filter below count the tokens twice.
        F.explode(F.array(token_count.cast("bigint"))).alias("n_tokens"),
        F.struct(
            *(name for name in carry if name.lower() not in _RESULT_COLUMNS)
        ).alias("row"),
    ).filter("n_tokens > 0")
    doc_sizes = materialize(rows.drop("row"), "document-sizes")
    with_plan = lookup_join(
        rows,
        _build_sampling_plan(doc_sizes, config),
        "source",
        skewed_like=lambda: doc_sizes,
    )
    samples = (
        with_plan.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("full_epochs").cast("int")))
        )
        .withColumn("turn", _block_shuffle_key("epoch", config.seed))
        .filter(
            (F.col("epoch") < F.col("full_epochs"))
            | (F.struct("turn", "draw") < F.col("cut"))
        )
    )
    position = (F.col("epoch") + 0.5 + F.col("turn") / 2.0**64) / F.col("epochs")
    return samples.withColumn("position", position).select("row.*", *_RESULT_COLUMNS)


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a corpus-sized mixture with a flatter source distribution, as one row per sampled document occurrence."""
    return mix_sources(read_table(spark, sf_dir))
