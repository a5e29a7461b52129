"""Helpers for reading, sampling and keying the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NULL_RANK = 2**63 - 1


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark`` (item_id, text) or ``labels`` (doc_id, quality, toxic)."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest key hashes. Assumes distinct keys, and triggers a count."""
    key_hash = F.xxhash64(*keys)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    # Pre-filter, or every partition would send its own top rows to the single task that applies the limit.
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(max_rows)
    )


def with_valid_text(documents: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes with U+FFFD, for operators that work on characters."""
    return documents.withColumn("text", F.make_valid_utf8("text"))


def id_rank() -> Column:
    """Return ``doc_id`` as a non-null bigint sort key, with null ids sorting last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_RANK))


def with_document_keys(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, plus a sort key (``rank``) and a hash key (``tag``) that work without unique ids."""
    return documents.select(
        "doc_id",
        "text",
        id_rank().alias("rank"),
        F.xxhash64("doc_id", "text").alias("tag"),
    )
