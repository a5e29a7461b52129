"""Small synthetic test corpora, with text generated from random syllables."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ré", "tun", "sha", "vo", "ße", "pri", "dal", "ño", "ex")

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "n_words",
    "n_tokens",
    "kept",
    "rank",
    "tag",
    "spans",
    "start",
    "score",
    "class_id",
    "n_links",
    "salt",
    "count",
    "epoch",
    "block",
    "weight",
    "item_ids",
    "contaminated",
    "label",
    "toxic",
    "held_out",
    "family",
    "component",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, length: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_corpus() -> list[Document]:
    """Build a corpus with exact and near duplicates, shared passages, nulls, duplicate rows and IDs, and extreme lengths."""
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    texts = [
        base,
        base,
        replace_random_words(base, 1, 1),
        replace_random_words(base, 2, 2),
        base.replace(" ", " \t\n"),
        base.upper(),
        None,
        "",
        " \n\t ",
        "one",
        "one",
        "two words",
        "no break space \x1c\x85 \0 zero\0",
        f"{generate_text(3, 40)} {passage} {generate_text(4, 40)}",
        f"{passage}\n{generate_text(5, 30)}\n{passage}",
        passage[:-3],
        "la " * 500,
        "x" * 3000,
        "tic tac toe " * 90,
        "日本語 テキスト 🙂 " * 40,
        generate_text(6, 19),
        generate_text(6, 20),
        generate_text(6, 21),
        f"{generate_text(7, 90_000)} {passage}",
        *(generate_text(100 + seed, 25 + 7 * seed) for seed in range(20)),
    ]
    rows: list[Document] = [(7 * index - 20, text) for index, text in enumerate(texts)]
    duplicate_row = (1000, generate_text(8, 80))
    rows += [
        duplicate_row,
        duplicate_row,
        (1001, generate_text(9, 50)),
        (1001, generate_text(10, 50)),
        (None, passage),
        (None, generate_text(11, 45)),
    ]
    rows += [(None, None), (2**40, base)]
    random.Random(0).shuffle(rows)
    return rows


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], id_name: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of documents with three partitions."""
    schema = pa.schema([(id_name, pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    return documents.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows, converting lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))


def flags_to_spans(flags: list[bool]) -> tuple[tuple[int, int], ...]:
    """Return the half-open range of each run of consecutive true flags."""
    return tuple(match.span() for match in re.finditer(b"\1+", bytes(flags)))
