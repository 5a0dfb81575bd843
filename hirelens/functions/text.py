"""Text normalisation helpers.

Spark has no Unicode normalisation function, so NFKC runs in a vectorised
pandas UDF.  Callers apply it to distinct values only, so the Python work
grows with the vocabulary, not with the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A term is a maximal run of Unicode letters and digits.
TERM_SEPARATOR = r"[^\p{L}\p{N}]+"


def normalize_key(value: str | None) -> str | None:
    """NFKC, lower case, white-space runs collapsed to one space, trimmed."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).lower().split())


@F.pandas_udf(T.StringType())
def normalized_text(values: pd.Series) -> pd.Series:
    return values.map(normalize_key, na_action="ignore")


def terms(text: Column) -> Column:
    """Lower-cased terms of a text as an array; empty strings are dropped."""
    parts = F.split(text, TERM_SEPARATOR)
    return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.lower(p))


def trigrams(key: Column) -> Column:
    """Distinct 3-character substrings of a string (code points)."""
    n = F.char_length(key)
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(key, i, 3))
    )
