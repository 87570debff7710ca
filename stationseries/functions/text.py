"""Text normalisation helpers for register fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _clean(name):
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split())


@F.pandas_udf(T.StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """Unicode NFC form, white space trimmed at both ends and inner runs collapsed to one space.

    Spark has no Unicode normalisation function, so this small step runs as an Arrow-batched
    pandas UDF; everything else about the register stays in native expressions.
    """
    return names.map(_clean)


@F.pandas_udf(T.StringType())
def unicode_lower(names: pd.Series) -> pd.Series:
    """Lower case by the default (locale-independent) Unicode rules."""
    return names.map(lambda s: None if s is None else s.lower())


def name_key(clean: Column) -> Column:
    return unicode_lower(clean)
