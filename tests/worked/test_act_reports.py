"""Tests for acceptance act reports and the reconciliation of orders against acts."""

from datetime import date

import pytest

from tallydock.plans.acts.accepted import fbo_receipts_by_product
from tallydock.plans.acts.listings import missing_act_downloads
from tallydock.plans.acts.recent import collect_recent_acts, collect_recent_dated_acts
from tests.support.archives import FBO_HEADERS, act
from tests.support.compare import collect_sorted
from tests.support.landing import (
    at,
    make_document_list_page,
    download,
    make_response,
    make_supply_orders_response,
)


def make_date_row(day: int) -> tuple:
    return None, None, None, f"{day:02d}.09.2025 г."


def reshipments(response_id, order_supply_pairs: list[tuple], **columns) -> dict:
    orders = [
        {"orderId": order_id, "supplyId": supply_id}
        for order_id, supply_id in order_supply_pairs
    ]
    return make_response(response_id, "reshipments", {"orders": orders}, **columns)


@pytest.mark.parametrize("collect", [collect_recent_acts, collect_recent_dated_acts])
def test_recent_acts_use_latest_download_and_inclusive_ten_day_lookback(
    spark, landing, collect
):
    days = ["2025-09-20", "2025-09-21", "2025-10-01", "2025-10-02"]
    list_pages = [
        make_document_list_page(n, [day, day], day=day, run_id=day)
        for n, day in enumerate(days)
    ]
    downloads = [
        download(n, {f"{name}.zip": act([[1, n]]) for name in [*days, "invoice"]})
        for n in (1, 2)
    ]
    landing.add(
        document_responses=[
            *list_pages,
            make_document_list_page(9, ["invoice"], "other", days[1]),
        ],
        act_downloads=downloads,
    )
    lines = collect_sorted(collect(spark, landing.path), "document", "order_number")
    assert lines == [("2025-09-21.zip", "2"), ("2025-10-01.zip", "2")]


def test_recent_and_dated_acts_differ_in_total_row_filtering_and_document_number_parsing(
    spark, landing
):
    fbs_act = act(
        [["Итого", 1], [None, 2, None, "Итого"], ["итого", 3, None, "Итого "]]
    )
    fbo_act = act([[1]], FBO_HEADERS, make_date_row(7))
    landing.add(
        document_responses=[
            make_document_list_page(
                1, ["act-income-mp-5", "act-income-6"], day="2025-09-25"
            )
        ],
        act_downloads=[
            download(1, {"act-income-mp-5.zip": fbs_act, "act-income-6.zip": fbo_act})
        ],
    )
    assert collect_sorted(
        collect_recent_acts(spark, landing.path), "document_number", "sheet_row"
    ) == [
        ("5", 14),
        ("5", 15),
        ("6", 13),
    ]
    assert collect_sorted(
        collect_recent_dated_acts(spark, landing.path),
        "document_number",
        "sheet_row",
        "date_text",
    ) == [
        (None, 13, "07.09.2025"),
        ("5", 13, '"20" 09 2025'),
        ("5", 15, '"20" 09 2025'),
    ]


def test_act_is_missing_without_readable_download_for_same_account(spark, landing):
    valid_archive = act([[1]])
    corrupt_archive = b"damage made up for the test"
    landing.add(
        document_responses=[
            make_document_list_page(1, ["fine", "broken", "foreign", "foreign"]),
            make_document_list_page(2, ["foreign"], "act-income", fetched_at=at(3)),
            make_document_list_page(3, ["invoice"], "other"),
        ],
        act_downloads=[
            download(1, {"fine.zip": valid_archive, "broken.zip": corrupt_archive}),
            download(2, {"fine.zip": corrupt_archive}),
            download(3, {"foreign.zip": valid_archive}, account="Shop"),
        ],
    )
    missing = collect_sorted(missing_act_downloads(spark, landing.path))
    assert missing == [
        ("shop", "broken.zip", 1, at(21, 6)),
        ("shop", "foreign.zip", 3, at(3)),
    ]


def test_receipts_aggregate_loaded_lines_by_product(spark, landing):
    first_act_lines = [
        [1, "b", "wild1 red", "code", "x", 2],
        [2, "b", "wild1 blue", None, "x"],
        [3, "b", None, None, "y", 5],
    ]
    second_act_lines = [[1, "b", "wild1", None, "z", 10]]
    documents = {
        "act-1.zip": act(first_act_lines, FBO_HEADERS),
        "act-2.zip": act(second_act_lines, FBO_HEADERS),
    }
    landing.add(
        document_responses=[
            make_document_list_page(1, ["act-1", "act-2"], "act-income")
        ],
        act_downloads=[download(1, documents), download(2, documents)],
    )
    assert collect_sorted(fbo_receipts_by_product(spark, landing.path)) == [
        (date(2025, 9, 20), "shop", None, 10, 1, 1, 0),
        (date(2025, 9, 20), "shop", "wild1", 13, 2, 2, 1),
    ]


@pytest.fixture
def shipped(landing):
    """Add orders, reshipments and acts for reconciliation tests.

    Order 1 appears on two acts, order 2 only on another account's act, and order 3 only as '03'.
    Orders 2 and 3 have been reassigned to supply 't'.
    """
    shop_acts = {"a.zip": act([[1, 1, None, "s", 0], [2, "03", None, "s", 1]])}
    shop_acts["b.zip"] = act([[1, 1, None, "u"]], date_row=make_date_row(8))
    landing.add(
        supply_responses=[
            make_supply_orders_response(
                1, "s", [{"id": 1, "convertedPrice": 100}, 2, 3]
            ),
            make_supply_orders_response(
                2,
                "t",
                [{"id": 2, "convertedPrice": 900}, {"id": 3, "convertedPrice": 250}, 4],
            ),
            reshipments(3, [(1, "s"), (2, "s"), (3, None), (5, "s"), (None, "s")]),
            reshipments(4, [(4, "s")], account="other", fetched_at=at(22)),
        ],
        document_responses=[
            make_document_list_page(1, ["a", "b"]),
            make_document_list_page(2, ["c"], account="other"),
        ],
        act_downloads=[
            download(1, shop_acts),
            download(2, {"c.zip": act([[1, 2, None, "s", 1]])}, account="other"),
        ],
    )
    return landing
