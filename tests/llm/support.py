"""Helpers for building small test corpora with edge cases. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbflow.sources.values import values_frame
from tests.support import collect_sorted_rows, sample_folder

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that collide with the operators' internal columns or need escaping.
CONFLICTING_COLUMNS = (
    "row key size order identity rate n first copy score offset shard slot anchor doc variant "
    "body start stretches fingerprint root label id with.dot"
).split()

_SYLLABLES = "ka ro mi tu sel van ël or né pa".split()


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, empty and very long texts, and duplicates."""
    return [
        (-5, generate_prose(1)),
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "Ünë"),
        (4, "two joined WORDS"),
        (5, generate_prose(2, 30_000)),
        (6, generate_prose(1)),
        (7, generate_prose(3)),
        (7, generate_prose(3)),
        (8, generate_prose(4)),
        (8, generate_prose(5)),
        (None, generate_prose(6)),
        (None, generate_prose(4)),
        (None, None),
        (9, "x" * 40_000),
        (2**62, "\U0001f5d1 " * 70 + "\x00"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], *, clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, a third with a null source."""
    sources = ("web", None, "books")
    document_rows = (
        (doc_id, text, None, sources[i % 3], None if text is None else len(text))
        for i, (doc_id, text) in enumerate(rows)
    )
    docs_df = values_frame(spark, document_rows, DOCUMENT_COLUMNS)
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    arrow_table = pq.read_table(f"{sample_folder(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def write_folder(input_dir: Path, **tables: DataFrame) -> str:
    """Write small DataFrames as Parquet files in ``input_dir`` and return its path."""
    input_dir.mkdir(exist_ok=True)
    for name, df in tables.items():
        pq.write_table(df.toArrow(), input_dir / f"{name}.parquet")
    return str(input_dir)


def assert_equals_sql(
    actual_df: DataFrame, sql: str, input_dir: str, table: str
) -> None:
    """Assert that the columns and rows match DuckDB's result for ``sql`` on one input table."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert actual_df.columns == expected.columns
        assert sorted(collect_sorted_rows(actual_df), key=repr) == sorted(
            expected.fetchall(), key=repr
        )
