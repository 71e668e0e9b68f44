"""Report gaps in fetch coverage by account, day and supply."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.defaults import AS_OF
from tallydock.functions.times import get_lookback_range
from tallydock.operators.key_sets import KeySet
from tallydock.plans.acts.accepted import BACKFILL_DAYS, get_fbs_listings
from tallydock.plans.fetching.requests import (
    OPEN_SUPPLY_DAYS,
    reachable_accounts,
    supply_fetch_worklist,
)
from tallydock.sources.documents import FBS_ACT
from tallydock.sources.inputs import InputReader
from tallydock.sources.orders import TASK_KEY, parse_orders, parse_statuses
from tallydock.sources.responses import COUNT_ONLY_ARRAY_TYPE, with_parsed_page


def account_task_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tasks and tasks without a status per reachable account; flag accounts with no tasks as skipped."""
    inputs = InputReader(spark, data_dir)
    responses = inputs.read("order_responses")
    listings = parse_orders(responses, []).selectExpr(*TASK_KEY, "true AS is_listing")
    statuses = parse_statuses(responses, distinct=False).selectExpr(
        *TASK_KEY, "false AS is_listing"
    )
    counts = (
        listings.unionByName(statuses)
        .groupBy(*TASK_KEY)
        .agg(
            F.bool_or("is_listing").alias("is_task"),
            F.bool_and("is_listing").alias("unanswered"),
        )
        .groupBy("account")
        .agg(
            F.count_if("is_task").alias("tasks"),
            F.count_if("unanswered").alias("tasks_without_status"),
        )
    )
    coverage = reachable_accounts(inputs).join(counts, "account", "left").fillna(0)
    return coverage.withColumn("skipped", F.expr("tasks = 0"))


def backfill_day_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Count FBS act requests, failed requests and listed acts per reachable account and backfill day.

    This distinguishes days with no acts from days that were never requested.
    """
    inputs = InputReader(spark, data_dir)
    responses = inputs.read("document_responses")
    first_day, last_day = (F.lit(day) for day in get_lookback_range(as_of, days))
    overlap_start = F.greatest("begin_date", first_day)
    overlap_end = F.least("end_date", last_day)
    request_counts = (
        responses.where(
            f"endpoint = 'list' AND category = '{FBS_ACT}' AND begin_date <= end_date"
        )
        .where(overlap_start <= overlap_end)
        .select("response_id", "account", "http_status", "begin_date", "end_date")
        .distinct()
        .withColumn("day", F.explode(F.sequence(overlap_start, overlap_end)))
        .groupBy("account", "day")
        .agg(
            F.count("*").alias("requests"),
            F.expr("count_if(http_status != 200) AS failed_requests"),
        )
    )
    document_counts = (
        get_fbs_listings(responses, as_of, days)
        .groupBy("account", "day")
        .agg(F.count_distinct("document").alias("documents"))
    )
    date_spine = reachable_accounts(inputs).withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    return (
        date_spine.join(request_counts, ["account", "day"], "left")
        .join(document_counts, ["account", "day"], "left")
        .fillna(0)
    )


def missing_supply_contents(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = OPEN_SUPPLY_DAYS,
) -> DataFrame:
    """Return recent supplies with no parseable orders response, along with their fetch attempt statistics.

    A single failed request leaves a supply with no orders in the table, indistinguishable from an empty supply.
    """
    worklist = supply_fetch_worklist(
        spark, data_dir, out_dir=out_dir, as_of=as_of, days=days
    )
    responses = (
        InputReader(spark, data_dir)
        .read("supply_responses")
        .where("endpoint = 'supply_orders'")
    )
    attempts = (
        with_parsed_page(
            KeySet(worklist).rows_in(responses), f"orders {COUNT_ONLY_ARRAY_TYPE}"
        )
        .groupBy(*worklist.columns)
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            F.max_by("http_status", "response_id").alias("last_http_status"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.count("page").alias("readable"),
        )
    )
    coverage = worklist.join(attempts, worklist.columns, "left").fillna(
        0, ["attempts", "readable"]
    )
    return coverage.where("readable = 0").drop("readable")
