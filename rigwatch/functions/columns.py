"""Small Column helpers shared by the rule modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_of(type_name: str) -> Column:
    return F.lit(None).cast(type_name)
