"""Tests that approximate results stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallydock.plans.status_log.estimates import (
    approx_daily_active_orders,
    approx_heavy_hitter_orders,
)
from tallydock.plans.status_log.history import status_outcome_probabilities
from tests.support.compare import assert_same_rows
from tests.support.landing import at


@pytest.fixture
def log(landing):
    """Write a status log large enough to make the sketches inexact, with hot keys, date gaps, nulls and duplicates."""
    rng = random.Random(8)
    order_ids = (
        [0] * 20_000
        + [1] * 700
        + [2] * 250
        + [rng.randrange(3, 15_000) for _ in range(40_000)]
    )
    rng.shuffle(order_ids)
    rows = [
        (
            order_id,
            rng.choice(["NEW", "NEW", "PACKED", None]),
            at(day) + timedelta(seconds=rng.random() * 86_399),
        )
        for order_id, day in zip(
            order_ids, rng.choices([1, 2, 7, 8, 20], k=len(order_ids))
        )
    ]
    rows += rows[:500] + [(5, "NEW", None)]
    for part in range(4):
        landing.add(order_status_log=rows[part::4])
    return rows


def test_approx_distinct_order_counts_are_within_five_percent(spark, landing, log):
    orders_by_key = defaultdict(list)
    for order_id, status, timestamp in log:
        if status and timestamp:
            orders_by_key[timestamp.date(), status].append(order_id)
    result = approx_daily_active_orders(spark, landing.path).collect()
    assert {(row.day, row.status): row.log_rows for row in result} == {
        key: len(ids) for key, ids in orders_by_key.items()
    }
    for row in result:
        week_orders = {
            order_id
            for lag in range(7)
            for order_id in orders_by_key[row.day - timedelta(days=lag), row.status]
        }
        assert row.day_orders == pytest.approx(
            len(set(orders_by_key[row.day, row.status])), rel=0.05
        )
        assert row.week_orders == pytest.approx(len(week_orders), rel=0.05)


def test_heavy_hitters_match_exact_counts(spark, landing, log):
    counts = Counter(order_id for order_id, _, _ in log)
    heavy_hitters = {
        order_id: count for order_id, count in counts.items() if count >= len(log) / 100
    }
    assert set(heavy_hitters) == {0, 1}
    assert (
        dict(approx_heavy_hitter_orders(spark, landing.path).collect()) == heavy_hitters
    )


def test_delivery_probabilities_use_per_product_transitions(spark, landing):
    histories = {
        1: ["NEW", "PACKED", "DELIVERED"],
        2: ["NEW", "NEW", "PACKED", "NEW", "CANCELED"],
        3: ["NEW", "ON_HOLD"],
        4: ["NEW", "DELIVERED"],
    }
    log_rows = [
        (order_id, status, at(day))
        for order_id in histories
        for day, status in enumerate(histories[order_id], 1)
    ]
    landing.add(
        order_status_log=log_rows,
        assembly_task=[(1, 10), (2, 10), (3, 11), (4, 12)],
        article=[(10, "a"), (11, "b"), (12, None)],
    )
    # P(NEW -> PACKED) = 2/3 and P(PACKED -> NEW) = 1/2, so the delivery probability from NEW is x = 2/3 * (1/2 + x/2).
    expected_a = [
        ("a", "NEW", 3, 0.5),
        ("a", "PACKED", 2, 0.75),
        ("a", "DELIVERED", 0, 1.0),
        ("a", "CANCELED", 0, 0.0),
    ]
    expected_b = [("b", "NEW", 1, 0.0), ("b", "ON_HOLD", 0, 0.0)]
    assert_same_rows(
        status_outcome_probabilities(spark, landing.path).collect(),
        expected_a + expected_b,
    )
