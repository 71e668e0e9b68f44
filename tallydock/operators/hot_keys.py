"""Detect hot keys, which have too many rows for a single task.

Row counts are estimated from a sample. They only determine which of two exact code paths processes a key,
so an inaccurate estimate affects performance but never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Session config that overrides every caller's default for the number of rows one task should sort.
ROWS_PER_TASK_SETTING = "spark.tallydock.orderedRowsPerTask"
ROWS_PER_TASK = 50_000

# Maximum number of hot keys returned. Any key beyond this limit holds less than 0.1% of all rows.
MAX_HOT_KEYS = 1_000

# Expected number of sampled rows for a key that exactly fills one task.
_SAMPLES_PER_TASK = 16


def get_task_capacity(spark: SparkSession, default: int = ROWS_PER_TASK) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(default)))


def find_hot_keys(df: DataFrame, keys: Sequence[str], capacity: int) -> list[Row]:
    """Return the top keys estimated to exceed ``capacity`` rows, largest first, with their ``estimated_rows``."""
    fraction = min(1.0, _SAMPLES_PER_TASK / capacity)
    key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("estimated_rows"))
    )
    return (
        key_counts.where(F.col("estimated_rows") > capacity)
        .orderBy(F.desc("estimated_rows"))
        .take(MAX_HOT_KEYS)
    )
