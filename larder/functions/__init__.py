"""Column expressions built only from pyspark.sql.functions, so they stay in codegen."""

from larder.functions.columns import (
    SURROGATE_NULL,
    band,
    date_key,
    day_of_week,
    in_flag,
    map_values,
    money,
    surrogate_key,
    typed_null,
)
from larder.functions.text import contains_any, normalize_name

__all__ = [
    "SURROGATE_NULL",
    "band",
    "contains_any",
    "date_key",
    "day_of_week",
    "in_flag",
    "map_values",
    "money",
    "normalize_name",
    "surrogate_key",
    "typed_null",
]
