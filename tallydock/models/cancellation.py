"""Predict which orders buyers are likely to cancel."""

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.defaults import SPLIT_DAY
from tallydock.functions.times import start_of_day
from tallydock.models import classifier
from tallydock.sinks.outputs import write_report
from tallydock.sources.inputs import InputReader
from tallydock.sources.orders import (
    CANCELED_BY_BUYER,
    SOLD,
    TASK_KEY,
    get_current_statuses,
    get_latest_tasks,
)
from tallydock.workspace import materialize, resolve_output_folder

# To avoid data leakage, use only what is known when the order is placed.
FEATURES = {
    "log_price": "ln(converted_price)",
    "bulky": "cargo_type > 1",
    "out_of_stock": "is_zero_order",
    "other_delivery": "delivery_type != 'fbs'",
}


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    split_day: date = SPLIT_DAY,
) -> DataFrame:
    """Score every priced order with the probability that its buyer cancels or declines it.

    The model is trained on finished orders created before ``split_day`` and is saved under ``models/``.
    ``reports/cancellation_risk`` records the model path and the log loss on later finished orders.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    responses = InputReader(spark, data_dir).read("order_responses")
    feature_cols = ["converted_price", "cargo_type", "is_zero_order", "delivery_type"]
    status = F.col("wb_status")
    label = F.when(status.isin(*CANCELED_BY_BUYER), 1).when(status == SOLD, 0)
    is_train = label.isNotNull() & (F.col("created_at") < start_of_day(split_day))
    orders = materialize(
        get_latest_tasks(responses, ["created_at", *feature_cols])
        .where("created_at IS NOT NULL AND converted_price > 0")
        .join(get_current_statuses(responses), TASK_KEY, "left")
        .select(
            *TASK_KEY, *feature_cols, is_train.alias("is_train"), label.alias("label")
        ),
        "orders",
    )

    model = classifier.fit(orders.where("is_train"), FEATURES)
    model_path = None
    if model is not None:
        model_path = f"{out_dir}/models/cancellation_risk-{uuid.uuid4().hex}"
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    scored = classifier.with_probability(orders, model, FEATURES, "risk")

    holdout_metrics = scored.where("label IS NOT NULL AND NOT is_train").agg(
        F.lit(model_path).cast("string").alias("model_path"),
        F.count("*").alias("holdout_orders"),
        F.expr("-avg(ln(if(label = 1, risk, 1 - risk) + 1e-15)) AS log_loss"),
    )
    write_report(holdout_metrics, out_dir, "cancellation_risk")
    return scored.select(*TASK_KEY, "is_train", "label", "risk")
