"""Tests for the stock ledger and the spreadsheet updates derived from it."""

import pytest

from tallydock.jobs.sheets import publish_stock_sheet, write_shortage_columns
from tallydock.operators import grid
from tallydock.plans.status_log.pending import pending_orders_by_vendor
from tallydock.plans.stock.ledger import (
    allocate_stock_to_orders,
    stock_ledger,
    stock_ledger_all_pending,
)
from tallydock.plans.stock.sheets import (
    MEASURE_HEADERS,
    stock_sheet_drift,
    stock_sheet_rows,
)
from tallydock.sinks.outputs import read_output
from tests.support.compare import collect_sorted
from tests.support.landing import at, create_df

PHYSICAL, FREE, _, RESERVE_FBO = MEASURE_HEADERS.values()


def sheet(sheet_id, *rows, first_row=1):
    return [
        (sheet_id, row_idx, cells)
        for row_idx, cells in enumerate(rows, start=first_row)
    ]


@pytest.fixture
def warehouse(landing):
    landing.add(
        order_status_log=[
            *[(1, "NEW", at(3))] * 2,
            *[
                (2, "NEW", at(2)),
                (2, "IN_TECHNICAL_SUPPLY", at(2)),
                (2, "SHIPPED", None),
            ],
            *[(3, "NEW", at(1)), (3, None, at(2)), (4, "IN_TECHNICAL_SUPPLY", at(1))],
            *[(5, "NEW", at(1)), (6, "new", at(1)), (7, "NEW", at(1))],
        ],
        assembly_task=[(1, 10), (2, 11), (3, 10), (4, 12), (5, 13), (6, 10), (7, None)],
        article=[(10, "a"), (11, "a"), (12, "technical"), (13, None)],
        stock_balances=[
            ("a", 1, 4, 1),
            ("a", 1, 4, None),
            ("a", 2, 99, 99),
            ("b", 1, 0, -2),
            ("elsewhere", 2, 1, 1),
        ],
        stock_reserves=[
            ("a", [("ФБС", 1), ("ФБО", 2), ("фбс", 50), None]),
            ("listed", None),
            (None, [("ФБО", 7)]),
        ],
    )
    return landing


def test_ledger_combines_balances_reserves_and_pending_orders(spark, warehouse):
    common_rows = [(None, 0, -1, 1, 7), ("b", 0, -2, 0, 0), ("listed", 0, 0, 0, 0)]
    assert set(stock_ledger(spark, warehouse.path).collect()) == {
        *common_rows,
        ("a", 8, -2, 4, 2),
        ("technical", 0, 0, 0, 0),
    }
    all_pending_df = stock_ledger_all_pending(spark, warehouse.path)
    assert set(all_pending_df.collect()) == {
        *common_rows,
        ("a", 8, -3, 5, 2),
        ("technical", 0, -1, 1, 0),
    }


def test_pending_orders_are_sorted_by_new_count_descending(spark, warehouse):
    pending = pending_orders_by_vendor(spark, warehouse.path).collect()
    assert pending == [("a", 4, 1, 3), (None, 1, 0, 1), ("technical", 1, 1, 0)]


def test_stock_is_allocated_to_oldest_order_first(spark, warehouse):
    allocations_df = allocate_stock_to_orders(spark, warehouse.path)
    assert collect_sorted(allocations_df, "queue_no", "order_id", "covered") == [
        (1, 2, True),
        (2, 1, False),
    ]


def test_patching_changes_only_target_cells_of_matching_rows(spark, warehouse, out_dir):
    header = ["old WILD", FREE, "Wild code", None, PHYSICAL, FREE]
    unmatched_rows = [["a", "x"], ["", "x", " a"], ["", "x", None], []]
    invalid_sheets = [
        *sheet(2, ["code", FREE], ["a", "1"]),
        *sheet(3, ["wild"], ["a"]),
        *sheet(4, ["a"], first_row=2),
    ]
    before = sheet(
        1,
        header,
        ["b", "x", "a"],
        ["", "", "b", None, "", "kept", "too"],
        *unmatched_rows
    )
    after = sheet(
        1,
        header,
        ["b", "-2", "a", "", "8"],
        ["", "-2", "b", None, "0", "kept", "too"],
        *unmatched_rows
    )

    patched_df = publish_stock_sheet(
        spark, warehouse.add(stock_sheet=before + invalid_sheets), out_dir=out_dir
    )
    assert collect_sorted(patched_df) == after + invalid_sheets
    assert collect_sorted(read_output(spark, out_dir, "reports/unpatched_sheets")) == [
        (2, "no key column"),
        (3, "no target column"),
        (4, "no header row"),
    ]


def test_patch_by_key_skips_null_values_and_is_idempotent(spark):
    rows = sheet(1, ["k"], ["key", "x", "y"], ["k", "1"])
    sheets_df = create_df(spark, "sheet_id int, row_idx int, cells array<string>", rows)
    layouts_df = grid.find_layouts(sheets_df, ["x", "y"], "KEY", header_row=2)
    patch_df = create_df(spark, "code string, x int, y int", [("k", None, 2)])
    for _ in range(2):
        sheets_df = grid.patch_by_key(
            sheets_df, layouts_df, patch_df, "code", ["x", "y"]
        )
        assert collect_sorted(sheets_df) == sheet(
            1, ["k"], ["key", "x", "y"], ["k", "1", "2"]
        )


def test_sheet_values_distinguish_missing_column_from_missing_cell(spark, warehouse):
    rows = [
        *sheet(1, ["wild", PHYSICAL, RESERVE_FBO], ["a", " 8 "], ["a", "8", "#N/A"]),
        (2, 5, ["a"]),
    ]
    warehouse.add(stock_sheet=rows)
    assert collect_sorted(
        stock_sheet_rows(spark, warehouse.path).drop("sheet_id", "row_idx")
    ) == [
        (None, None, None, None, None),
        ("a", " 8 ", None, None, ""),
        ("a", "8", None, None, "#N/A"),
    ]
    assert collect_sorted(
        stock_sheet_drift(spark, warehouse.path),
        "sheet_text",
        "ledger_value",
        "difference",
    ) == [
        ("", 2, None),
        (" 8 ", 8, 0),
        ("#N/A", 2, None),
    ]


def test_shortages_are_written_by_position(spark, warehouse, out_dir):
    header = (1, 1, ["wild", "Дефицит_шт", "note", "Дефицит_код"])
    trailing_rows = sheet(1, ["b", "9", "", "old"], ["a"], ["a"], first_row=7)
    missing_header_sheet = sheet(2, ["wild", "Дефицит_код"], ["a"])
    warehouse.add(
        stock_sheet=[header, (1, 2, ["listed"]), *trailing_rows, *missing_header_sheet]
    )

    shortage_rows = [(1, 2, ["listed", "2", "", "a"]), (1, 3, ["", "2", "", "b"])]
    sheets_df = write_shortage_columns(spark, warehouse.path, out_dir=out_dir)
    assert collect_sorted(sheets_df) == [
        header,
        *shortage_rows,
        *trailing_rows,
        *missing_header_sheet,
    ]
    assert collect_sorted(read_output(spark, out_dir, "reports/shortage_errors")) == [
        (2, "missing header: Дефицит_шт")
    ]


def test_key_header_header_row_and_start_row_are_configurable(spark, warehouse):
    header = ["Код товара", FREE, "Дефицит_код", "Дефицит_шт"]
    landing_dir = warehouse.add(
        stock_sheet=sheet(1, ["b", "title"], header, ["b", "?"])
    )
    layout_options = {"key_header": "код т", "header_row": 2}
    leading_rows = [(1, ["b", "title"]), (2, header)]
    assert collect_sorted(
        publish_stock_sheet(spark, landing_dir, **layout_options), "row_idx", "cells"
    ) == [*leading_rows, (3, ["b", "-2"])]
    shortages_df = write_shortage_columns(
        spark, landing_dir, start_row=5, **layout_options
    )
    assert collect_sorted(shortages_df, "row_idx", "cells") == [
        *leading_rows,
        (3, ["b", "?"]),
        (5, ["", "", "b", "2"]),
    ]
