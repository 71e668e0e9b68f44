"""Compute exact quantiles without collecting a group's values in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import join_lookup
from tallydock.operators.ordered_groups import OrderedGroups


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: dict[str, Fraction],
) -> DataFrame:
    """Return, per key, one column per quantile: the smallest value whose cumulative fraction of rows reaches it.

    ``histogram`` has one row per key and non-null ``value_col``, with its frequency in ``count_col``. It
    is scanned several times and should be cheap to evaluate.
    """
    totals = histogram.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    cumulative = (
        OrderedGroups.of(histogram, keys, [value_col])
        .with_running_sum("_reached", F.col(count_col))
        .rows()
    )
    quantile_exprs = [
        F.expr(
            f"min(if(_reached * {quantile.denominator} >= _total * {quantile.numerator}, {value_col}, NULL)) AS {name}"
        )
        for name, quantile in quantiles.items()
    ]
    return (
        join_lookup(cumulative, totals, keys, "inner", nulls_match=True)
        .groupBy(*keys)
        .agg(*quantile_exprs)
    )
