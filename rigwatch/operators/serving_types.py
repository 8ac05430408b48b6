"""Lenient casts of text KPI rows to the serving types.

Upstream exports hand KPI rows over as text.  Every cast trims white space first.
Dates must start with a real YYYY-MM-DD; the five measures become null when the text
is not a plain number; the three counts are truncated toward zero and become 0 when
the text is not a number.  Out-of-range values are kept: judging them is the quality
checks' job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import lenient_count, lenient_date, lenient_double
from rigwatch.schemas import GOLD_COUNTS, GOLD_MEASURES


def normalize_serving_types(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("asset_id").cast("string").alias("asset_id"),
        lenient_date(F.col("event_date").cast("string")).alias("event_date"),
        *[lenient_double(F.col(c).cast("string")).alias(c) for c in GOLD_MEASURES],
        *[lenient_count(F.col(c).cast("string")).alias(c) for c in GOLD_COUNTS],
    )
