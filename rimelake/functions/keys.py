"""Key format for the key-value store: a prefix and a numeric id, such as ``user:42``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, substr, when

# A canonical decimal integer: no plus sign, padding or leading zeros.
DECIMAL_NUMBER = "(0|-?[1-9][0-9]*)"


@dataclass(frozen=True)
class KeyScheme:
    """Maps a numeric id column to and from store keys made of ``prefix`` and the decimal id."""

    prefix: str
    id_column: str

    def key(self) -> Column:
        """Build the store key for each row, or null if the id is null."""
        return concat(lit(self.prefix), col(self.id_column).cast("string"))

    def owner(self, key: Column) -> Column:
        """Parse the id from a key; non-canonical keys like ``user:05`` or ``User:5`` give null."""
        # Check the regex first because a failed cast is far more expensive than a match.
        is_canonical = key.rlike(rf"\A{re.escape(self.prefix)}{DECIMAL_NUMBER}\z")
        return when(is_canonical, substr(key, lit(len(self.prefix) + 1))).try_cast(
            "bigint"
        )


USER_KEYS = KeyScheme("user:", "user_id")
