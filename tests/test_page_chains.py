"""Tests for response validation and pagination stop conditions."""

import json
import random

import pytest
from tallydock.plans.acts.listings import document_categories, document_list_rows
from tallydock.plans.fetching.quality import fetch_outcome_counts
from tests.support.compare import collect_sorted
from tests.support.landing import make_document_list_page, make_response

# Synthetic response bodies that are intentionally malformed.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "<html>down</html>",
    '{"orders":[{"id":1},{"id":',
    '{"orders":[{"id":1}]} trailing',
    '{"orders":[{"id":1}]}}',
    '{"orders":[{"id":1}]}]}',
    '{"orders":[{"id":1}]},{"orders":[]}',
    '{"orders":[{"id":7,"wbStatus":"sold"}]}],"x":[1',
    '{"orders":[]}],"closed":[]},"x":{"y":[1',
    '{}]},"objects":{"objects":[{"orders":[]}',
    '{"orders":[]}]},"closed":true}',
    '[{"orders":[]}],"x":[]',
    '{"orders":[{"id":1},]}',
    '{"orders":[{"id":1x}],"next":0}',
    "{'orders':[]}",
    '{"orders":[],"extra":NaN}',
    '[{"orders":[]},null]',
    '[{"orders":[]},3]',
]
VALID_BODIES = [
    "{}",
    ' {"orders":null}\n',
    '{"orders":[],"corrupt":1,"closed":0}',
    '{"orders":"of another type"}',
]
LIST_BODIES = ["[]", ' [{"orders":[]},{}]']


@pytest.mark.parametrize("endpoint", ["orders", "reshipments"])
def test_valid_body_is_single_json_value_of_expected_type(spark, landing, endpoint):
    bodies = MALFORMED_BODIES + VALID_BODIES + LIST_BODIES
    responses = [
        make_response(i, endpoint, body, account=repr(body))
        for i, body in enumerate(bodies)
    ]
    counts_df = fetch_outcome_counts(spark, landing.add(supply_responses=responses))
    valid_bodies = VALID_BODIES + (LIST_BODIES if endpoint == "reshipments" else [])
    assert dict(collect_sorted(counts_df, "account", "outcome")) == {
        repr(body): "ok" if body in valid_bodies else "unreadable" for body in bodies
    }


def parsed(response):
    try:
        return json.loads(response["body"]) if response["http_status"] == 200 else None
    except ValueError:
        return None


def simulate_order_fetch(responses):
    """Simulate a sequential fetch and return its outcome, the number of responses consumed and the order ids."""
    ids, failures = [], 0
    for num_consumed, response in enumerate(responses, start=1):
        page, status = parsed(response), response["http_status"]
        failures = 0 if page else failures + 1
        ids += [order["id"] for order in page["orders"]] if page else []
        if page and not page["next"]:
            return "complete", num_consumed, ids
        if status // 100 == 4 and status != 429:
            return "refused", num_consumed, ids
        if failures == 3:
            return "gave_up", num_consumed, ids
    return "unfinished", len(responses), ids


def simulate_supply_fetch(responses):
    ids, failures = [], 0
    for num_consumed, response in enumerate(responses, start=1):
        page, status = parsed(response), response["http_status"]
        failures = 0 if status == 200 else failures + (status != 0)
        ids += [supply["id"] for supply in page["supplies"]] if page else []
        if page and (not page["supplies"] or page["next"] == 0):
            return "complete", num_consumed, ids
        if status in (400, 401, 403):
            return "refused", num_consumed, []
        if failures == 10:
            return "gave_up", num_consumed, ids
    return "unfinished", len(responses), ids


def generate_page_chains(make_page, make_id):
    rng, chains = random.Random(5), {}
    for chain_id in range(80):
        key = {"run_id": f"run {chain_id // 4}", "account": f"shop {chain_id % 4}"}
        failure_rate = rng.choice([0.1, 0.5, 0.9])
        responses = []
        for step in range(rng.randrange(1, 30)):
            response_id = step * 100 + chain_id
            entries = [make_id(response_id)] * rng.choice([0] + [1, 2] * 15)
            response = make_page(
                response_id, entries, rng.choice([0, None] + [7] * 25), **key
            )
            if rng.random() < failure_rate:
                response["http_status"] = rng.choice(
                    [400, 401, 403, 409, 200, 200] + [0, 302, 429, 429, 500] * 12
                )
                if response["http_status"] == 200:
                    response["body"] = response["body"][:-1]
            responses.append(response)
        chains[tuple(key.values())] = responses
    return chains


def test_document_pagination_stops_on_partial_page_or_failure(spark, landing):
    def make_page(response_id, account, size, **columns):
        return make_document_list_page(
            response_id, [f"doc-{response_id}"] * size, account=account, **columns
        )

    responses = [
        *(
            make_page(1, "short", 50),
            make_page(2, "short", 49),
            make_page(3, "short", 1),
        ),
        *(
            make_page(4, "retried", 1, status=429),
            make_page(5, "retried", 1, status=401),
            make_page(6, "retried", 2),
        ),
        *(
            make_page(7, "broken", 50),
            make_page(8, "broken", 50, status=503),
            make_page(9, "broken", 1),
        ),
        *(
            make_page(10, "short", 3, category=None),
            make_page(11, "short", 1, category=None),
        ),
    ]
    documents_df = document_list_rows(spark, landing.add(document_responses=responses))
    assert dict(collect_sorted(documents_df.groupBy("response_id").count())) == {
        1: 50,
        2: 49,
        6: 2,
        7: 50,
        10: 3,
    }


def test_categories_use_latest_valid_response_per_account(spark, landing):
    def make_categories_response(response_id, account, categories, status=200):
        return make_response(
            response_id,
            "categories",
            {"data": {"categories": categories}},
            status,
            account=account,
        )

    responses = [
        make_categories_response(1, "a", [{"name": "old"}]),
        make_categories_response(2, "a", [{"name": "new", "title": "New"}, None]),
        make_categories_response(3, "a", [{"name": "failed"}], status=500),
        make_response(4, "categories", "", account="a"),
        make_categories_response(5, "b", [{"name": "withdrawn"}]),
        make_categories_response(6, "b", None),
    ]
    result_df = document_categories(
        spark, landing.add(document_responses=responses * 2)
    )
    assert collect_sorted(result_df) == [("a", 1, "new", "New"), ("a", 2, None, None)]
