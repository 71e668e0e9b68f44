"""Resumable backfill of FBS acts.

Each act is assigned to its latest listed creation date. Days are loaded in batches, newest first, and marked
complete after each commit. If the job stops between those two steps, resuming repeats an idempotent upsert.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.defaults import AS_OF
from tallydock.jobs.acts import Downloads
from tallydock.plans.acts.accepted import (
    BACKFILL_DAYS,
    extract_fbs_lines,
    get_fbs_listings,
)
from tallydock.sinks.catalog import FBS_ACTS
from tallydock.sinks.outputs import get_state_table
from tallydock.sinks.table import Table
from tallydock.sources import acts
from tallydock.sources.inputs import InputReader
from tallydock.workspace import materialize, resolve_output_folder

DAYS_PER_COMMIT = 10


class Backfill:
    """Backfill of the ``days`` days before ``as_of``. All progress is stored in the ``record`` state table."""

    def __init__(self, reader: InputReader, out_dir: str, as_of: date, days: int):
        self.table = Table(reader.spark, out_dir, FBS_ACTS)
        self.record = get_state_table(
            reader.spark, out_dir, f"fbs_backfill_{as_of:%Y%m%d}"
        )
        self._days = [as_of - timedelta(days=offset) for offset in range(1, days + 1)]
        self._downloads = Downloads(reader, out_dir)
        listings_df = get_fbs_listings(reader.read("document_responses"), as_of, days)
        self._act_days = materialize(
            listings_df.groupBy(*acts.ACT_KEY).agg(F.max("day").alias("day")),
            "act-days",
        )

    def attempt(self, most_days: int | None = None) -> None:
        """Load up to ``most_days`` days that are not yet marked complete in the state table."""
        # The state table has one row per day.
        attempt_by_day = (
            dict(self.record.read().select("day", "attempt").collect())
            if self.record.exists()
            else {}
        )
        attempt_number = max(attempt_by_day.values(), default=0) + 1
        pending_days = [day for day in self._days if day not in attempt_by_day][
            :most_days
        ]
        for start in range(0, len(pending_days), DAYS_PER_COMMIT):
            self._commit(pending_days[start : start + DAYS_PER_COMMIT], attempt_number)

    def outcome(self) -> DataFrame:
        """Return the attempt number, act count and target table row count for each completed day."""
        rows_per_act_df = (
            self.table.read()
            .groupBy(*acts.ACT_KEY)
            .count()
            .join(self._act_days, acts.ACT_KEY)
        )
        rows_per_day_df = rows_per_act_df.groupBy("day").agg(
            F.sum("count").alias("table_rows")
        )
        return self.record.read().join(rows_per_day_df, "day", "left").fillna(0)

    def _commit(self, days: list[date], attempt_number: int) -> None:
        batch_acts_df = self._act_days.where(F.col("day").isin(days))
        self.table.upsert(
            extract_fbs_lines(
                self._downloads.unpack(self._downloads.copies_of(batch_acts_df))
            )
        )
        calendar_df = self.table.spark.range(1).select(
            F.explode(F.lit(days)).alias("day")
        )
        counts_df = batch_acts_df.groupBy("day").agg(F.count("*").alias("documents"))
        self.record.append(
            calendar_df.withColumn("attempt", F.lit(attempt_number))
            .join(counts_df, "day", "left")
            .fillna(0)
        )


def backfill_fbs_acts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = BACKFILL_DAYS,
    most_days: int | None = None,
) -> DataFrame:
    """Backfill FBS acts for up to ``most_days`` pending days, newest first.

    Returns the state table of completed days: (day, attempt, documents).
    """
    backfill = Backfill(
        InputReader(spark, data_dir), resolve_output_folder(spark, out_dir), as_of, days
    )
    backfill.attempt(most_days)
    return backfill.record.read()


def resume_fbs_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = BACKFILL_DAYS,
    first_days: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Backfill FBS acts in two attempts: the latest ``first_days`` days, then all remaining days.

    Returns the attempt number, act count and final table row count for each day.
    """
    backfill = Backfill(
        InputReader(spark, data_dir), resolve_output_folder(spark, out_dir), as_of, days
    )
    if not backfill.record.exists():
        backfill.attempt(first_days)
    backfill.attempt()
    return backfill.outcome()
