"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return the
columns of ``documents``; extra input columns are dropped regardless of their names. Empty input produces empty
output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER TOKEN_FOLDER
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.llm.corpus import DOCUMENT_COLUMNS, read_table
from airtally.llm.decontamination import find_contamination
from airtally.llm.jaccard import drop_near_duplicates
from airtally.llm.mixing import mix_sources
from airtally.llm.quality import evaluate_quality
from airtally.llm.tokens import export_tokens
from airtally.session import get_or_create_session, session_settings
from airtally.tables.scratch import materialize, removing_intermediates

TOKEN_FOLDER_CONF = "spark.airtally.tokenFolder"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short; duplicates are not removed."""
    return (
        evaluate_quality(docs, carry=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster (nulls last)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since answers often appear next to the matched text.

    Null and empty texts never match, and duplicate rows are evaluated independently.
    """
    flagged_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), carry=DOCUMENT_COLUMNS
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source; texts with no words are dropped."""
    return mix_sources(docs, carry=DOCUMENT_COLUMNS).select(*DOCUMENT_COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return a manifest covering every row, including duplicate and empty ones.

    Files are written to the directory set by ``TOKEN_FOLDER_CONF``, or to a new shared scratch directory if unset.
    """
    return export_tokens(docs, spark.conf.get(TOKEN_FOLDER_CONF, None))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source_mixing", balance_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up its intermediate results."""
    parser = ArgumentParser(description="Turn a corpus into token files.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "tokens", help="new folder for the token files, which all executors can reach"
    )
    args = parser.parse_args(argv)
    spark = get_or_create_session("airtally corpus pipeline")
    with removing_intermediates(spark), session_settings(
        spark, {TOKEN_FOLDER_CONF: args.tokens}
    ):
        run(spark, args.corpus)


if __name__ == "__main__":
    main()
