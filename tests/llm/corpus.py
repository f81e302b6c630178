"""Helpers for building small corpora. All test texts, addresses and numbers are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import create_small_df

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"all content digest doc found hits id key kept node part repeats root row salt".split(),
    *("a.b", "two words"),
)

LETTERS = "abcdefghijklmnopqrstuvwxyzé"


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_df(spark, rows, "doc_id long, text string")


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``page_id``, ``url`` and ``html`` columns."""
    return create_small_df(spark, rows, "page_id long, url string, html string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def add_conflicting_values(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the values added by ``add_conflicting_columns`` to each expected row."""
    return [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]


def generate_words(seed: object, count: int, letters: str = LETTERS) -> list[str]:
    """Generate random words of two to twelve letters."""
    rng = Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(count)]


def generate_prose(seed: object, num_sentences: int) -> str:
    """Generate sentences of nine random words each."""
    sentences = (" ".join(generate_words((seed, i), 9)) for i in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the corpus tables in a data directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
