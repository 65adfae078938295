"""Text helpers: keyword matching and name normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """True when any word occurs in text as a plain substring (no word boundaries)."""
    expr = None
    for w in words:
        hit = text.contains(w)
        expr = hit if expr is None else (expr | hit)
    return F.lit(False) if expr is None else expr


def normalize_name(c: Column) -> Column:
    """Lower-case, drop periods, collapse runs of spaces and trim.

    Used to match hand-typed vendor names against the product master, where case,
    spacing and periods vary ("Sysco Corp." against "sysco  corp").
    """
    no_periods = F.regexp_replace(F.lower(c), r"\.", "")
    return F.trim(F.regexp_replace(no_periods, " +", " "))
