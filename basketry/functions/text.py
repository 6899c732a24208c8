"""Text expressions: review tokens, word lists and customer-id normal forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens are separated by every run of characters that are neither letters nor digits.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"


def tokens(text: Column | str) -> Column:
    """Lower-cased (Unicode) tokens of a text; empty tokens dropped; null text gives null."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(t), TOKEN_SEPARATOR)
    return F.filter(parts, lambda x: F.length(x) > 0)


def clean_words(words: DataFrame, column: str = "word") -> DataFrame:
    """Word list as one column ``word``: trimmed, lower-cased, null and '' dropped, distinct."""
    w = F.lower(F.trim(F.col(column)))
    return words.select(w.alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def normal_customer_id(c: Column | str) -> Column:
    """Blanks trimmed, then leading zeros removed: '012345 ' -> '12345'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.trim(c), r"^0+", "")
