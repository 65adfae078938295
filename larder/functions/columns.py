"""Scalar column helpers: surrogate keys, calendar parts, bands and flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schemas import MONEY

# Text that stands in for a NULL part of a surrogate key, so that NULL and the
# empty string hash differently and keys stay stable across engines.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic 32-hex key: MD5 of the values as text joined by '-'.

    Each NULL part is replaced by SURROGATE_NULL before joining, so a NULL never
    disappears from the key.  Integral parts must be integer typed (a double would
    print as '1.0').
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def date_key(c: str | Column) -> Column:
    """Integer yyyyMMdd key of a date, e.g. 20250105."""
    d = _col(c)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def day_of_week(c: str | Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(c)) - 1


def band(c: str | Column, bands: Sequence[tuple[object, object, str]], default: str) -> Column:
    """Searched CASE over inclusive [lo, hi] ranges; the first matching band wins."""
    col = _col(c)
    expr = None
    for lo, hi, label in bands:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def in_flag(c: str | Column, values: Iterable[object]) -> Column:
    """Two-valued membership flag: NULL input gives false, never NULL."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def money(c: str | Column) -> Column:
    """Cast to decimal(10,2); half-up rounding, and an error on overflow under ANSI mode."""
    return _col(c).cast(MONEY)


def typed_null(dtype: T.DataType | str) -> Column:
    """A NULL literal of the given type, for padding union inputs."""
    return F.lit(None).cast(dtype)


def map_values(col: str | Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """The value that a small code table gives for a column, else ``default`` (NULL)."""
    codes = F.create_map(*[F.lit(part) for pair in mapping.items() for part in pair])
    value = F.try_element_at(codes, _col(col))
    return value if default is None else F.coalesce(value, default)
