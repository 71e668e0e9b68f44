"""Forecast next week's orders per product.

A product's forecast is an exponentially weighted mean of its recent weeks, shrunk slightly towards the mean
of all products because counts for low-volume products are noisy. The decay and shrinkage are tuned by grid
search: each combination forecasts the last known week from the preceding weeks, and the one that maximizes
the likelihood of that week's orders is selected.
"""

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.defaults import AS_OF
from tallydock.sinks.outputs import write_report
from tallydock.sources.inputs import InputReader
from tallydock.sources.status_log import per_product, get_order_placement_times
from tallydock.workspace import materialize, resolve_output_folder

HISTORY_WEEKS = 4


class Smoothing(NamedTuple):
    """Smoothing parameters: ``decay`` is the weekly decay factor, ``pull`` the weight of the all-product mean."""

    decay: float
    pull: float

    def forecast(self, weekly_means: dict[str, float]) -> str:
        """Build the forecast SQL expression from the columns named in ``weekly_means``, ordered newest first."""
        weights = [self.decay**lag for lag in range(len(weekly_means))]
        return " + ".join(
            f"{weight / sum(weights):e} * ({1 - self.pull:e} * {week_col} + {self.pull * mean:e})"
            for weight, (week_col, mean) in zip(weights, weekly_means.items())
        )


SMOOTHING_GRID = [
    Smoothing(*params)
    for params in product((1.0, 0.9, 0.8, 0.7, 0.6), (0.01, 0.03, 0.1, 0.2))
]


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cut: date = AS_OF - timedelta(weeks=1),
) -> DataFrame:
    """Forecast each product's orders for the week starting on the cutoff date ``cut``, using data logged before it.

    ``actual_orders`` is the number of orders logged for that week so far. ``reports/demand_forecast`` compares
    the mean absolute error with that of an unweighted four-week mean baseline.
    """
    history = materialize(
        _count_weekly_orders(InputReader(spark, data_dir), cut), "weekly-orders"
    )
    week_cols = [f"week_{lag}" for lag in range(1, HISTORY_WEEKS + 1)]
    smoothing = _fit_smoothing(
        history.where("weeks_known > 1"), target=week_cols[0], earlier=week_cols[1:]
    )
    forecasts = history.selectExpr(
        "product_id",
        f"{' + '.join(week_cols)} AS past_orders",
        "week_0 AS actual_orders",
        f"{smoothing.forecast(_compute_weekly_means(history, week_cols))} AS forecast_orders",
    )
    error_metrics = forecasts.agg(
        *(F.lit(value).alias(name) for name, value in smoothing._asdict().items()),
        F.count("*").alias("products"),
        F.expr("avg(abs(forecast_orders - actual_orders)) AS model_mean_error"),
        F.expr(
            f"avg(abs(past_orders / {HISTORY_WEEKS} - actual_orders)) AS baseline_mean_error"
        ),
    )
    write_report(
        error_metrics, resolve_output_folder(spark, out_dir), "demand_forecast"
    )
    return forecasts


def _count_weekly_orders(inputs: InputReader, cut: date) -> DataFrame:
    """Count weekly orders per product ordered before ``cut``. ``week_0`` starts on ``cut``, ``week_1`` a week earlier."""
    lag = F.ceil(F.datediff(F.lit(cut), F.col("placed_at").cast("date")) / 7)
    week_indicators = {
        f"week_{i}": (lag == i).cast("int") for i in range(HISTORY_WEEKS + 1)
    }
    orders = get_order_placement_times(inputs.read("order_status_log")).withColumns(
        {"weeks_known": lag, **week_indicators}
    )
    return (
        per_product(
            orders,
            inputs,
            {"weeks_known": F.max} | dict.fromkeys(week_indicators, F.sum),
        )
        .where("local_vendor_code IS NOT NULL AND weeks_known > 0")
        .withColumnRenamed("local_vendor_code", "product_id")
    )


def _fit_smoothing(history: DataFrame, target: str, earlier: list[str]) -> Smoothing:
    """Select the parameters that best predict the distribution of the ``target`` week's orders across products."""
    means = _compute_weekly_means(history, earlier)
    forecasts_sql = ", ".join(candidate.forecast(means) for candidate in SMOOTHING_GRID)
    scores = (
        history.selectExpr(
            f"{target} AS orders",
            f"posexplode(array({forecasts_sql})) AS (candidate, forecast)",
        )
        .groupBy("candidate")
        .agg(
            F.expr(
                "bround(sum(orders * ln(forecast)) - sum(orders) * ln(sum(forecast)), 6) AS likelihood"
            )
        )
    )
    best = scores.orderBy(F.desc("likelihood"), "candidate").first()
    return SMOOTHING_GRID[best.candidate if best else 0]


def _compute_weekly_means(history: DataFrame, week_cols: list[str]) -> dict[str, float]:
    return (
        history.agg(
            *(
                F.expr(f"coalesce(avg({week_col}), 0) AS {week_col}")
                for week_col in week_cols
            )
        )
        .first()
        .asDict()
    )
