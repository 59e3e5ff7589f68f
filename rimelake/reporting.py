"""Logging helpers that prefix job messages to distinguish them from Spark's own logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from rimelake.functions.columns import named

LOG_PREFIX = "RIMELAKE: "
PREVIEW_ROWS = 10

logger = logging.getLogger("rimelake")
logger.setLevel(logger.level or logging.INFO)


def log_message(message: str) -> None:
    """Log a prefixed message, falling back to stderr if no handler is configured."""
    if not logger.hasHandlers():
        logger.addHandler(logging.StreamHandler())
    logger.info("%s%s", LOG_PREFIX, message)


def log_preview(title: str, df: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Log at most ``limit`` rows, one per line, with all values cast to strings."""
    preview_df = df.limit(limit).select(
        [named(name).cast("string") for name in df.columns]
    )
    log_message(f"{title} (at most {limit} rows)")
    for row in preview_df.collect():
        log_message(
            ", ".join(f"{name}={value!r}" for name, value in zip(df.columns, row))
        )
