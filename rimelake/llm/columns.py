"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sha2,
    shiftrightunsigned,
    size,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rimelake.functions.columns import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 digest truncated to 16 bytes, for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def extract_host(url: Column) -> Column:
    """Extract the lower-cased host from a URL or bare hostname. Null yields an empty string."""
    return lower(regexp_extract(coalesce(url.cast("string"), lit("")), HOST_PATTERN, 1))


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the keys to a uniform value in the open interval (0, 1), stable across runs and retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_cols), 12) + 0.5) / 2.0**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), body)[0]


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text with ``replacement``.

    Spans must be sorted, non-overlapping UTF-8 byte ranges with ``start`` and ``end`` fields.
    """

    def split_around_spans(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(octet_length(text_bytes)))
        return zip_with(
            starts, ends, lambda a, b: text_bytes.substr(a + 1, b - a).cast("string")
        )

    replaced = array_join(let(text.cast("binary"), split_around_spans), replacement)
    return when(size(spans) > 0, replaced).otherwise(text)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the struct's fields into top-level columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
