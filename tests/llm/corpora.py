"""Small synthetic corpora and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row text_hash score predicted verdict block lines chunks size digest component_id values shapes tokens at key
    spans start length offset place digest.part _lookup_doc_id
""".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words. Different seeds produce texts with no passages in common."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            _make_word(rng.randrange(3))
        ] * rng.randrange(2)
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, and null and boundary IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\v\f"),
        (904, random_text(904, 120_000)),
        (905, "x" * 50_000),
        (906, random_text(906, 30)),
        (906, random_text(906, 30)),
        (None, random_text(907, 30)),
        (None, None),
        (-(2**63), "naïve CAFÉ 日本語 🙂\x00"),
        (2**63 - 1, "one"),
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _make_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[pos % 5]
        for pos, digit in enumerate(f"{word_id:02}")
    )
