"""Tests for fetch coverage and fetch quality reports."""

import json
from datetime import date

from tallydock.plans.fetching.coverage import (
    account_task_coverage,
    backfill_day_coverage,
)
from tallydock.plans.fetching.quality import fetch_failure_streaks, response_field_drift
from tests.support.compare import collect_sorted
from tests.support.landing import (
    at,
    make_document_list_page,
    make_order_page,
    make_response,
    make_status_response,
)


def test_task_coverage_counts_empty_statuses_but_not_statuses_from_other_accounts(
    spark, landing
):
    responses = [
        make_order_page(1, [1, 1, 2, 3]),
        make_status_response(2, [(1,), (9, "new", "sold")], run_id="later"),
        make_status_response(3, [(2, "new", "sold")], account="idle"),
        make_order_page(4, [1], account="locked"),
    ]
    landing.add(
        order_responses=responses,
        seller_accounts=[("shop", True), ("idle", True), ("locked", False)],
    )
    assert collect_sorted(account_task_coverage(spark, landing.path)) == [
        ("idle", 0, 0, True),
        ("shop", 3, 2, False),
    ]


def test_backfill_coverage_treats_request_date_range_as_inclusive(spark, landing):
    def make_request_params(begin_day, end_day):
        begin_date, end_date = (
            day and date(2025, 9, day) for day in (begin_day, end_day)
        )
        return {
            "category": "act-income-mp",
            "begin_date": begin_date,
            "end_date": end_date,
        }

    responses = [
        make_document_list_page(
            1, ["a", "a", "b"], day="2025-09-30", **make_request_params(1, 3)
        ),
        *[make_response(2, "list", status=429, **make_request_params(3, 4))] * 2,
        make_response(3, "list", status=429, **make_request_params(None, 9)),
        make_response(
            4,
            "list",
            status=429,
            **make_request_params(1, 9) | {"category": "act-income"}
        ),
    ]
    coverage_df = backfill_day_coverage(
        spark,
        landing.add(document_responses=responses, seller_accounts=[("shop", True)]),
    )
    counts_by_day = {
        day.day: tuple(counts) for _, day, *counts in collect_sorted(coverage_df)
    }
    assert counts_by_day == dict.fromkeys(range(2, 31), (0, 0, 0)) | {
        2: (1, 0, 0),
        3: (2, 1, 0),
        4: (1, 1, 0),
        30: (0, 0, 2),
    }


def test_failure_streak_requires_three_consecutive_failures_and_ends_on_any_200(
    spark, landing
):
    statuses = enumerate([500, 429, 200, 429, 0, 429, 200, 401, 500, 500, 500], 1)
    responses = [
        make_response(n, "orders", None, status, fetched_at=at(n), run_id=str(n))
        for n, status in statuses
    ]
    landing.add(
        order_responses=responses * 2,
        supply_responses=[make_response(0, "orders", status=500)],
    )
    assert collect_sorted(fetch_failure_streaks(spark, landing.path)) == [
        ("order_responses", 4, "shop", "orders", 3, 2, at(4), at(7)),
        ("order_responses", 8, "shop", "orders", 4, 0, at(8), None),
    ]


def test_field_drift_distinguishes_null_from_missing_fields_on_all_pages(
    spark, landing
):
    last_page = make_order_page(
        1, [{"id": 1, "note": None}, None, {}], fetched_at=at(2)
    )
    extra_page = make_order_page(2, [{"ID": 2, "note": {"deep": 1}}], fetched_at=at(3))
    landing.add(
        order_responses=[
            last_page,
            last_page,
            extra_page,
            make_order_page(3, [{"lost": 1}], status=500),
        ]
    )
    assert collect_sorted(response_field_drift(spark, landing.path)) == [
        ("orders", "ID", 1, 0, 2, at(3), at(3)),
        ("orders", "id", 1, 0, 2, at(2), at(2)),
        ("orders", "note", 2, 1, 1, at(2), at(3)),
    ]
