"""Text folding for near-duplicate names. Unicode composition (NFC) has no Spark built-in, so
folding runs as a vectorised pandas UDF; callers apply it to distinct names only."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


def fold_text(text: str | None) -> str | None:
    """Outer white space removed, Unicode NFC, then full Unicode lower case."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).lower()


@F.pandas_udf(T.StringType())
def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def folded(text: Column) -> Column:
    """Column version of `fold_text`."""
    return _fold(text)
