"""Tests for rerunning batch loads with no new data, with late-arriving responses and after a failure."""

import pytest
from tallydock.plans.supplies.contents import validate_supply_orders
from tallydock.sinks.outputs import read_output
from tallydock.sinks.table import Table
from tests.support.compare import collect_sorted
from tests.support.landing import (
    at,
    make_supply_orders_response,
)

STORED_SUPPLY = {
    "id": "a",
    "name": "stored",
    "account": "old",
    "done": True,
    "created_at_db": at(1),
}


def test_validation_splits_records_into_clean_and_quarantined(spark, landing, out_dir):
    orders = [
        {
            "id": 1,
            "article": "😀" * 255,
            "price": 10**10 - 1,
            "scanPrice": 10**40,
            "createdAt": None,
        },
        {
            "id": 2,
            "skus": ["x" * 254],
            "price": -(10**10),
            "convertedPrice": 10**40,
            "scanPrice": "1",
            "createdAt": 5,
        },
    ]
    input_dir = landing.add(
        supply_responses=[make_supply_orders_response(1, "a", orders)]
    )
    assert collect_sorted(
        validate_supply_orders(spark, input_dir, out_dir=out_dir),
        "id",
        "column_name",
        "problem",
    ) == [
        (2, "converted_price", "overflow"),
        (2, "created_at", "bad_time"),
        (2, "price", "overflow"),
        (2, "scan_price", "not_number"),
        (2, "skus", "too_long"),
    ]
    assert collect_sorted(read_output(spark, out_dir, "clean_supply_orders"), "id") == [
        (1,)
    ]
    assert collect_sorted(
        read_output(spark, out_dir, "reports/quarantined_supply_orders"), "id"
    ) == [(2,)]
