"""A logistic regression classifier with features defined as named SQL expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.workspace import materialize

# Just enough regularization to keep the coefficients finite when a rare feature perfectly separates the labels.
_L2_PENALTY = 1e-4


def fit(df: DataFrame, features: Mapping[str, str]) -> LogisticRegressionModel | None:
    """Fit a model to the ``label`` column (0 or 1). Return None unless both classes are present.

    Duplicate rows are aggregated into one weighted row, so each training iteration reads far less data.
    """
    weighted_rows = materialize(
        df.groupBy("label", _build_feature_array(features).alias("values")).count(),
        "training",
    )
    if weighted_rows.select("label").distinct().count() < 2:
        return None
    estimator = LogisticRegression(weightCol="count", regParam=_L2_PENALTY)
    return estimator.fit(
        weighted_rows.withColumn("features", array_to_vector("values"))
    )


def with_probability(
    df: DataFrame,
    model: LogisticRegressionModel | None,
    features: Mapping[str, str],
    output_col: str,
) -> DataFrame:
    """Add the predicted probability of label 1 as ``output_col``, which is null if ``model`` is None."""
    if model is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    scored = model.transform(
        df.withColumn("features", array_to_vector(_build_feature_array(features)))
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def _build_feature_array(features: Mapping[str, str]):
    return F.expr(
        f"array({', '.join(f'coalesce(double({feature}), 0)' for feature in features.values())})"
    )
