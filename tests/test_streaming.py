"""Tests that streaming results match batch results regardless of micro-batch boundaries, ordering and restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from tallydock.sinks.outputs import get_output_table, read_output
from tallydock.streaming import statuses
from tallydock.streaming.health import stream_fetch_health
from tallydock.streaming.loads import (
    stream_fbs_acts,
    stream_supply_orders,
    stream_task_status_model,
)
from tallydock.streaming.statuses import stream_latest_order_status, stream_stock_ledger
from tests.support.compare import collect_sorted
from tests.support.landing import (
    at,
    make_order_page,
    read_table,
    make_response,
    make_status_response,
)
from tests.support.scans import noted_scans
from tests.support.stops import fail_after_commit

STREAMS = {
    "stream_supplies": ("supply_responses", "supplies_data"),
    "stream_supply_orders": ("supply_responses", "supplies_and_orders"),
    "stream_task_status_model": ("order_responses", "assembly_task_status_model"),
    "stream_reshipments": ("supply_responses", "re_shipments"),
    "stream_fbs_acts": ("act_downloads", "acceptance_fbs_acts_new"),
    "stream_latest_order_status": ("order_status_log", "current_order_status"),
    "stream_stock_ledger": ("order_status_log", "stock_ledger"),
    "stream_fetch_health": ("order_responses", "fetch_health"),
}


def test_reserved_stock_is_released_when_order_is_no_longer_pending(
    spark, landing, out_dir
):
    def ingest_and_read_ledger(*log_rows):
        stream_stock_ledger(
            spark, landing.add(order_status_log=log_rows), out_dir=out_dir
        )
        return collect_sorted(
            read_output(spark, out_dir, "stock_ledger"),
            "product_id",
            "free",
            "reserve_fbs",
        )

    landing.add(
        assembly_task=[(1, 10), (2, 20)],
        article=[(10, "kept"), (20, "passing")],
        stock_balances=[("kept", 1, 5, 5)],
    )
    assert ingest_and_read_ledger((1, "NEW", at(2)), (2, "NEW", at(2))) == [
        ("kept", 4, 1),
        ("passing", -1, 1),
    ]
    assert ingest_and_read_ledger((1, "NEW", at(2)), (2, "PACKED", at(3))) == [
        ("kept", 3, 2)
    ]
    assert ingest_and_read_ledger(
        (1, None, at(3)), (2, "NEW", at(1)), (2, "NEW", None)
    ) == [("kept", 5, 0)]


def test_ledger_aggregates_only_order_deltas_from_current_batch(
    spark, landing, monkeypatch
):
    batch_deltas = []
    original_per_product = statuses.per_product

    def spy_per_product(orders_df, *args, **kwargs):
        batch_deltas.append(collect_sorted(orders_df, "order_id", "new_count"))
        return original_per_product(orders_df, *args, **kwargs)

    monkeypatch.setattr(statuses, "per_product", spy_per_product)
    landing.add(
        assembly_task=[(order_id, 10) for order_id in range(4)], article=[(10, "a")]
    )
    landing.add(order_status_log=[(order_id, "NEW", at(1)) for order_id in range(3)])
    landing.add(
        order_status_log=[(1, "PACKED", at(2)), (3, "NEW", at(2)), (3, "NEW", at(2))]
    )
    assert collect_sorted(
        stream_stock_ledger(spark, landing.path, files_per_batch=1), "reserve_fbs"
    ) == [(4,)]
    assert batch_deltas[1:] == [[(1, -1), (3, 2)]]


@pytest.mark.parametrize("table", ["pending_tallies", "pending_by_product"])
def test_ledger_handles_mid_batch_failure_and_late_arriving_task(
    spark, landing, out_dir, table
):
    landing.add(
        assembly_task=[(1, 10)],
        article=[(10, "a")],
        order_status_log=[(1, "NEW", at(1)), (2, "NEW", at(1))],
    )
    stream_stock_ledger(spark, landing.path, out_dir=out_dir)
    with fail_after_commit(table):
        stream_stock_ledger(
            spark, landing.add(order_status_log=[(1, "NEW", at(1))]), out_dir=out_dir
        )
    assert collect_sorted(
        stream_stock_ledger(
            spark, landing.add(assembly_task=[(2, 10)]), out_dir=out_dir
        ),
        "free",
    ) == [(-3,)]


def test_paginated_responses_are_parsed_once_across_batches(spark, landing, out_dir):
    for page in (
        make_order_page(1, [1], 5),
        make_status_response(3, [(1, "new", "sold"), (2, "new", "sold")]),
        make_order_page(2, [2]),
    ):
        landing.add(order_responses=[page])
    assert (
        stream_task_status_model(
            spark, landing.path, out_dir=out_dir, files_per_batch=1
        ).count()
        == 2
    )
    records_df = read_output(spark, out_dir, "state/assembly_task_status_model_records")
    assert (
        collect_sorted(records_df, "response_id", "id")
        == [(1, 1), (2, 2), (3, 1), (3, 2)]
        and "body" not in records_df.columns
    )


def test_statuses_with_equal_timestamps_are_merged_across_batches(spark, landing):
    landing.add(
        order_status_log=[(1, "b", at(2)), (2, None, at(2)), (3, "timeless", None)]
    )
    landing.add(
        order_status_log=[
            (1, "B", at(2)),
            (1, "b", at(2)),
            (1, None, at(2)),
            (2, "older", at(1)),
        ]
    )
    result_df = stream_latest_order_status(spark, landing.path, files_per_batch=1)
    assert collect_sorted(result_df) == [(1, at(2), ["B", "b"]), (2, at(2), [])]


def test_window_group_limit_runs_before_first_of_two_shuffles(spark, landing):
    duplicates = [(1, "b", at(2))] * 50
    landing.add(
        order_status_log=[
            *duplicates,
            (1, "old", at(1)),
            (2, "old", at(1)),
            (None, "a", at(1)),
            (3, "c", None),
        ]
    )
    landing.add(
        order_status_log=[
            *duplicates,
            (1, "B", at(2)),
            (1, None, at(2)),
            (2, None, at(2)),
            (None, "", at(1)),
        ]
    )
    with noted_scans(spark) as scans:
        result_df = stream_latest_order_status(spark, landing.path)
    assert collect_sorted(result_df) == [
        (None, at(1), ["", "a"]),
        (1, at(2), ["B", "b"]),
        (2, at(2), []),
    ]

    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|WindowGroupLimit)", scans.plans, re.MULTILINE
    )
    assert plan_nodes[0] == "WindowGroupLimit" and plan_nodes.count("Exchange") == 2
    assert re.search(r"hashpartitioning\(order_id#\w+, task#", scans.plans)


def test_status_update_rewrites_only_affected_file(spark, landing, out_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert stream_latest_order_status(spark, landing.path, out_dir=out_dir).isEmpty()
    empty_table_files = get_output_table(spark, out_dir, "current_order_status").files()

    def ingest_and_list_files(log_rows):
        stream_latest_order_status(
            spark, landing.add(order_status_log=log_rows), out_dir=out_dir
        )
        return (
            get_output_table(spark, out_dir, "current_order_status").files()
            - empty_table_files
        )

    files_before = ingest_and_list_files(
        [(order_id, "NEW", at(1)) for order_id in range(800)]
    )
    files_after = ingest_and_list_files(
        [(order_id, "PACKED", at(2)) for order_id in range(780, 800)]
    )
    assert len(files_before) == 8 and len(files_before - files_after) == 1


def test_long_running_stream_processes_files_as_they_arrive(spark, landing, out_dir):
    health_table = get_output_table(spark, out_dir, "fetch_health")

    def ingest_and_await_counts(*responses):
        version = health_table.version().number
        deadline = time.monotonic() + 120
        landing.add(order_responses=responses)
        while health_table.version().number == version:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)
        return collect_sorted(
            health_table.read(), "responses", "failed", "rate_limited"
        )

    rate_limited = make_response(1, "orders", status=429)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_fetch_health,
            spark,
            landing.path,
            out_dir=out_dir,
            every="200 milliseconds",
        )
        try:
            assert ingest_and_await_counts(rate_limited, rate_limited) == [(1, 1, 1)]
            assert ingest_and_await_counts(
                rate_limited,
                make_response(2, "orders", status=500),
                make_response(3, "orders"),
            ) == [(3, 2, 1)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert stream_future.result().count() == 1
