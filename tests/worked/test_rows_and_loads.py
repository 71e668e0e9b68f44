"""Tests for parsing API responses into rows and for the loads that consume them."""

from datetime import date
from decimal import Decimal
from tallydock.plans.supplies.contents import supply_order_rows
from tallydock.plans.supplies.listings import supplies_change_feed
from tests.support.compare import collect_sorted
from tests.support.landing import at, make_supply_orders_response, make_supply_page


def test_supply_order_rows_add_supply_and_account_and_scale_prices_except_scan_price(
    spark, landing
):
    orders = [
        {"id": 1, "price": 10**10 - 1, "convertedPrice": 10**10, "scanPrice": 5},
        {},
        {"id": 1, "price": "5"},
    ]
    orders_df = supply_order_rows(
        spark,
        landing.add(
            supply_responses=[make_supply_orders_response(1, " s", orders)] * 2
        ),
    )
    assert collect_sorted(
        orders_df,
        "entry_no",
        "supply_id",
        "account",
        "price",
        "converted_price",
        "scan_price",
    ) == [
        (1, " s", "shop", Decimal("99999999.99"), None, 5),
        (3, " s", "shop", None, None, None),
    ]


def test_change_feed_distinguishes_null_from_empty_and_ignores_load_timestamp(
    spark, landing
):
    stored_rows = [
        {"id": supply_id, "account": "shop", "created_at_db": at(1)}
        for supply_id in ("same", "changed", "gone")
    ]
    page = make_supply_page(
        1, ["same", {"id": "changed", "name": "", "done": False}, "new"]
    )
    assert collect_sorted(
        supplies_change_feed(
            spark, landing.add(supplies_data=stored_rows, supply_responses=[page])
        )
    ) == [
        ("changed", "update", "done,name"),
        ("gone", "unlisted", ""),
        ("new", "insert", ""),
        ("same", "unchanged", ""),
    ]
