"""Synthetic text helpers and edge-case rows that every corpus operator must handle."""

import random
import re
import string

import duckdb
import pyarrow as pa

from rimelake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from rimelake.sources.datasets import create_dataframe
from tests.support import write_parquet

SCHEMAS = {
    DOCUMENTS: f"{DOCUMENTS.schema}, n_chars bigint",
    PAGES: PAGES.schema,
    BENCHMARK: "item_id bigint, text string",
    LABELS: "doc_id bigint, quality int",
}
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = "ta ri mon el sha ven or ki lu pes an dor".split()
# Column names that the operators use themselves.
CONFLICTING_COLUMNS = (
    "digest _digest _place node key _key _own _plan _fields _hits _earlier _quality _findings"
    " _salt own host words count size score kept n_words n_tokens secrets cohort payload a.b"
).split()


def prose(seed, n_words=60, syllables=SYLLABLES):
    """Generate synthetic sentences that are deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents():
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    duplicate_row = (-5, prose("repeated"), "en", "web")
    return [
        (-1, None, "en", "web"),
        (-2, "", None, "web"),
        (-3, " \t\r\n\x0b", "en", None),
        (-4, prose("long", 40_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (-5, prose("same id"), "en", "web"),
        (-6, "x" * 70_000, "en", "web"),
        (-7, "Ünïcode İ 😀 語 \x00 <|endoftext|> end", "en", "web"),
        (None, prose("no id"), "en", "web"),
        (None, None, None, None),
    ]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) or (doc_id, text) tuples."""
    full_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return create_dataframe(spark, full_rows, DOCUMENTS.schema)


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def records(df):
    return df.toArrow().to_pylist()


def write_corpus(folder, **rows_by_table):
    """Write the corpus tables to ``folder`` and return its path; omitted tables are empty."""
    for table, schema in SCHEMAS.items():
        write_parquet(
            folder / f"{table.name}.parquet", rows_by_table.get(table.name, []), schema
        )
    return str(folder)


def run_corpus_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table.location(data_dir)).create_view(table.name)
        return pa.table(connection.sql(statement))
