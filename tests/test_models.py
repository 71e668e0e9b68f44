"""Tests that evaluate the models on held-out data."""

import numpy as np
import pyarrow.compute as pc
import pytest

from tallydock.models.cancellation import cancellation_risk
from tallydock.models.codes import suggest_product_codes
from tallydock.sinks.outputs import read_output
from tests.support.compare import collect_sorted
from tests.support.landing import at, make_order_page, read_table, make_status_response


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def test_risk_is_null_when_training_data_has_one_class(spark, landing):
    orders = [
        {"id": day, "convertedPrice": 100, "createdAt": f"2025-09-{day}T00:00:00Z"}
        for day in (14, 15)
    ]
    statuses = make_status_response(
        2, [(14, None, "sold"), (15, None, "canceled_by_client")]
    )
    result_df = cancellation_risk(
        spark, landing.add(order_responses=[make_order_page(1, [*orders, 3]), statuses])
    )
    assert collect_sorted(result_df.drop("account")) == [
        (14, True, 0, None),
        (15, False, 1, None),
    ]


def test_recovers_most_masked_product_codes(spark, sample_tables, landing, out_dir):
    cards = [
        tuple(card.values())
        for card in read_table(sample_tables("sf0.01"), "article").to_pylist()
    ]
    masked_codes = {
        nm_id: code
        for nm_id, code in cards[::4]
        if code and code == code.strip().lower()
    }
    landing.copy(sample_tables("sf0.01"), "order_responses")
    landing.add(
        article=[
            (nm_id, None if nm_id in masked_codes else code) for nm_id, code in cards
        ]
        + [(-1, " ")]
    )

    suggestions = {
        row.nm_id: row
        for row in suggest_product_codes(spark, landing.path, out_dir=out_dir).collect()
    }
    assert set(suggestions) == {
        *masked_codes,
        -1,
        *(nm_id for nm_id, code in cards if not code),
    }
    assert suggestions[-1][1:] == (None, None, 0)
    confident_ids = [
        nm_id for nm_id in masked_codes if (suggestions[nm_id].confidence or 0) > 0.5
    ]
    assert len(confident_ids) > 0.75 * len(masked_codes)
    assert (
        np.mean(
            [
                suggestions[nm_id].suggested_code == masked_codes[nm_id]
                for nm_id in confident_ids
            ]
        )
        > 0.9
    )
    (metrics,) = read_output(spark, out_dir, "reports/code_suggestions").collect()
    assert (
        metrics.holdout_cards
        >= metrics.suggested
        >= metrics.correct
        > 0.85 * metrics.suggested
    )
