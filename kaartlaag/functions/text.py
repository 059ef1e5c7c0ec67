"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(s: str) -> str:
    """NFKD with combining marks removed, lower-cased, outer white space trimmed,
    inner runs of white space collapsed to one space."""
    decomposed = unicodedata.normalize("NFKD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


@F.pandas_udf(T.StringType())
def _fold(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else fold_text(v))


def fold_name(name: Column) -> Column:
    """Column form of :func:`fold_text`, evaluated in Arrow batches.

    Spark has no Unicode decomposition function, so this small helper is the
    one step of name matching that runs in Python.
    """
    return _fold(name)


def letters_and_digits(s: str) -> str:
    """A text without case, accents, white space and punctuation."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", s).lower() if ch.isalpha() or ch.isdecimal())


@F.pandas_udf(T.StringType())
def _bare(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else letters_and_digits(v))


def bare_text(text: Column) -> Column:
    """Column form of :func:`letters_and_digits`, evaluated in Arrow batches."""
    return _bare(text)
