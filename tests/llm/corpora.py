"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc text_hash digest length size block slot score kept words line spans payload sha1 _word".split()


def words(rng: Random, num_words: int) -> list[str]:
    """Generate random pseudo-words that rarely repeat."""
    syllables = [
        consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiouéö"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_random_text(rng: Random, num_words: int) -> str:
    """Generate a single line of random pseudo-words."""
    return " ".join(words(rng, num_words))


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` tuples. Trailing values may be omitted."""
    return spark.createDataFrame(_table(rows, DOCUMENT_SCHEMA))


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in every column, blank and very long texts, duplicate rows and ids, and extreme ids."""
    rng = Random(5)
    shared_text = generate_random_text(rng, 60)
    long_line = generate_random_text(rng, 30_000)
    return [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\r\n\x0b\x0c", None, None),
        (4, shared_text, "en", "a"),
        (4, shared_text, "en", "a"),
        (4, generate_random_text(rng, 40), "de", "b"),
        (None, shared_text, "en", None),
        (None, None, None, None),
        (5, shared_text.upper(), None, "b"),
        (
            6,
            f"{generate_random_text(rng, 20)}\r\n{shared_text}\n\n{shared_text}\n",
            "fr",
            "b",
        ),
        (7, "1234 5678 !!! \x00   ", "en", "c"),
        (8, "漢字かな🙂 İstanbul STRASSE ß", "zh", "c"),
        (9, long_line, "en", "a"),
        (10, f"{long_line} end", "en", "a"),
        (11, "x" * 70_000, "en", "a"),
        (12, "again and\n" * 8_000, "en", "a"),
        (-(2**63), f"{shared_text} first", "en", "a"),
        (2**63 - 1, f"last {shared_text}", "en", "a"),
    ]


def make_edge_case_pages() -> list[tuple]:
    """Build pages with nulls in every column, duplicate rows and payloads, and values that mimic WARC framing."""
    return [
        (5, "http://a.example/", "<p>same é</p>"),
        (3, "http://b.example/", "<p>same é</p>"),
        (3, "http://b.example/", "<p>same é</p>"),
        (9, None, "<p>same é</p>"),
        (9, None, "<p>same é</p>"),
        (None, "http://c.example/", "<p>same é</p>"),
        (None, None, "without an id"),
        (1, "http://d.example/ x\r\nContent-Length: 1\r\n\r\n", None),
        (2, "", ""),
        (-4, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
        (6, "http://f.example/", generate_random_text(Random(1), 200_000)),
    ]


def write_corpus(
    folder: Path, documents: Iterable[tuple] = (), pages: Iterable[tuple] = ()
) -> str:
    """Write the documents and pages tables as Parquet."""
    pq.write_table(_table(documents, DOCUMENT_SCHEMA), folder / "documents.parquet")
    pq.write_table(_table(pages, PAGE_SCHEMA), folder / "pages.parquet")
    return str(folder)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the corpus tables."""
    with duckdb.connect() as connection:
        for name in "documents", "pages":
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
