"""Normalised team-name keys for matching names across providers.

The key is the name in Unicode NFC, fully case-folded, with leading and trailing
white space removed and inner runs of white space made one space. Spark has no
built-in Unicode normalisation or full case folding, so this one step is a
vectorised pandas UDF (Arrow batches); everything around it stays in the JVM.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def name_key_text(name: str | None) -> str | None:
    """The normalised key of one name (``None`` stays ``None``)."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).casefold()
    return _SPACES.sub(" ", folded.strip())


def name_key(col: Column) -> Column:
    """Column expression for :func:`name_key_text`, evaluated in Arrow batches."""

    def normalise(names: pd.Series) -> pd.Series:
        return names.map(name_key_text, na_action="ignore")

    return F.pandas_udf(normalise, T.StringType())(col)
