"""Tests for product and office aggregates, and for connected components of supplies and product codes."""

from datetime import date
from decimal import Decimal

from tallydock.plans.orders.products import (
    daily_orders_by_product,
    product_code_families,
    top_products_by_account,
)
from tallydock.plans.supplies.contents import linked_supply_groups
from tallydock.plans.supplies.listings import supply_lead_times
from tests.support.compare import collect_sorted
from tests.support.landing import (
    at,
    make_order_page,
    make_status_response,
    make_supply_orders_response,
)


def test_lead_times_use_nearest_rank_percentiles_in_whole_seconds(spark, landing):
    scanned_supplies = [
        {"closed_at": at(2), "scan_dt": at(2, second=delay, micro=delay * 90_000)}
        for delay in range(11)
    ]
    supplies = [
        *scanned_supplies,
        {"closed_at": at(2, micro=1), "scan_dt": at(2)},
        {"scan_dt": at(2), "reject_dt": at(3)},
    ]
    stored_rows = [
        {"id": str(supply_id), "destination_office_id": 5, **timestamps}
        for supply_id, timestamps in enumerate(supplies)
    ]
    lead_times = collect_sorted(
        supply_lead_times(
            spark, landing.add(supplies_data=[*stored_rows, {"id": "nowhere"}])
        )
    )
    assert lead_times == [(None, 1, 1, 0, 0, None, None), (5, 13, 1, 1, 11, 5, 9)]


def test_daily_orders_use_moscow_date_and_current_status(spark, landing):
    def make_order(order_id, price, hour=21):
        return {
            "id": order_id,
            "article": "wild1",
            "convertedPrice": price,
            "createdAt": f"2025-09-01T{hour}:00:00Z",
        }

    orders = [
        make_order(1, 999, 10),
        make_order(1, 500),
        make_order(2, -150),
        make_order(3, None),
        make_order(4, 7),
        make_order(5, 7, 20),
        6,
    ]
    statuses = ["sold", "sold", "sold", "declined_by_client", "Sold"]
    status_response = make_status_response(
        2, [(order_id, None, status) for order_id, status in enumerate(statuses, 1)]
    )
    assert collect_sorted(
        daily_orders_by_product(
            spark,
            landing.add(order_responses=[make_order_page(1, orders), status_response]),
        )
    ) == [
        (None, "shop", None, 1, 0, 0, 0),
        (date(2025, 9, 1), "shop", "wild1", 1, 0, 0, 0),
        (date(2025, 9, 2), "shop", "wild1", 4, 3, 1, Decimal("3.5")),
    ]


def test_top_ten_products_break_ties_by_code_and_use_latest_record_per_order(
    spark, landing
):
    orders = [
        {"id": n, "article": f"wild{n}", "convertedPrice": 100} for n in range(1, 13)
    ]
    orders += [
        {"id": 1, "article": "no code"},
        {"id": 20, "article": "wild9", "convertedPrice": 1},
    ]
    page = make_order_page(1, [*orders, {"id": 21, "article": "wild9"}])
    top_products = collect_sorted(
        top_products_by_account(spark, landing.add(order_responses=[page]))
    )
    assert top_products[0] == ("shop", 1, "wild9", 3, Decimal("1.01"))
    assert [code for _, _, code, *_ in top_products[1:]] == [
        f"wild{n}" for n in (10, 11, 12, 2, 3, 4, 5, 6, 7)
    ]


def test_supplies_are_linked_transitively_by_shared_orders(spark, landing):
    orders_by_supply = {
        "a": [1, 1],
        "c": [1, 2],
        "Z": [2, 3],
        "alone": [4],
        None: [3, 4],
    }
    responses = [
        make_supply_orders_response(n, *supply, account=f"shop {n}")
        for n, supply in enumerate(orders_by_supply.items())
    ]
    groups = collect_sorted(
        linked_supply_groups(spark, landing.add(supply_responses=responses))
    )
    assert groups == [
        ("Z", "Z", 3, 3),
        ("a", "Z", 3, 3),
        ("alone", "alone", 1, 1),
        ("c", "Z", 3, 3),
    ]


def test_product_codes_are_linked_by_nm_id_across_catalogue_and_orders(spark, landing):
    orders = [
        {"id": 1, "nmId": nm_id, "article": code}
        for nm_id, code in [(1, "wild2"), (2, "wild2"), (None, "wild9")]
    ]
    articles = [
        (1, "wild1"),
        (2, "WILD3"),
        (3, "wild4"),
        (4, "wild4"),
        (5, ""),
        (6, None),
    ]
    landing.add(article=articles, order_responses=[make_order_page(1, orders)])
    assert collect_sorted(product_code_families(spark, landing.path)) == [
        ("WILD3", "WILD3", 3, 2),
        ("wild1", "WILD3", 3, 2),
        ("wild2", "WILD3", 3, 2),
        ("wild4", "wild4", 1, 2),
    ]
