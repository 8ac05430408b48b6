"""JSON rendering of KPI rows, as the KPI service returns them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_record(columns: Sequence[str]) -> Column:
    """A JSON object with one member per column; nulls are written as JSON null, dates as YYYY-MM-DD."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
