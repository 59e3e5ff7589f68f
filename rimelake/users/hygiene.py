"""Data quality checks for user attributes in the store.

Lookups use exact matching, so a malformed entry is either missed or grouped separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, trim, when

from rimelake.functions.keys import USER_KEYS
from rimelake.users.enrichment import SEGMENTS

# Regex pattern for the valid values of each attribute.
VALUE_PATTERNS = {"country": "[A-Z]{2}", "segment": "|".join(SEGMENTS)}


def audit_attributes(dump_df: DataFrame) -> DataFrame:
    """Count each attribute's entries by the first ``finding`` that applies, with an example key.

    Lookups never match a ``stray_key`` or ``misspelt_field`` entry. An ``untidy_value`` differs
    from a valid value only in case or surrounding spaces; any other invalid value is an
    ``unknown_value``. All remaining entries are ``ok``.
    """
    entries_df = dump_df.withColumn("attribute", lower(trim("field")))
    finding = (
        when(USER_KEYS.owner(col("key")).isNull(), "stray_key")
        .when(col("field") != col("attribute"), "misspelt_field")
        .when(_value_matches(r"\A({})\z"), "ok")
        .when(_value_matches(r"(?i)\A *({}) *\z"), "untidy_value")
        .otherwise("unknown_value")
    )
    return (
        entries_df.filter(col("attribute").isin(*VALUE_PATTERNS))
        .groupBy("attribute", finding.alias("finding"))
        .agg(count("*").alias("entries"), F.min("key").alias("example_key"))
    )


def _value_matches(regex_template: str) -> Column:
    match_exprs = (
        when(
            col("attribute") == attribute,
            col("value").rlike(regex_template.format(pattern)),
        )
        for attribute, pattern in VALUE_PATTERNS.items()
    )
    return coalesce(*match_exprs)
