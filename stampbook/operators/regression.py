"""Linear models fitted with MLlib and returned as column expressions.

An expression can score any DataFrame with the feature columns, within whole-stage code generation.
Features must not be null. Training data is read several times, so callers should materialize it.
"""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName, as_column

# A small ridge (L2) penalty keeps the fit stable on small samples and correlated features.
DEFAULT_PENALTY = 0.01


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[ColumnOrName],
    label: str,
    penalty: float = DEFAULT_PENALTY,
) -> Column:
    """Predict the probability that `label` is 1. Use the smoothed base rate if a class is absent."""
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col(label) == 1)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    estimator = LogisticRegression(labelCol=label, regParam=penalty, tol=1e-5)
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(
                estimator.fit(_assemble_features(train_df, features)), features
            )
        )
    )


def fit_linear_regression(
    train_df: DataFrame,
    features: Sequence[ColumnOrName],
    label: str,
    weight: Column | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> Column:
    """Return the least-squares prediction of `label`, or 0 if there is no training data."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return F.lit(float(min_label or 0))
    weighted_df = train_df.withColumn(
        "_weight", F.lit(1.0) if weight is None else weight
    )
    estimator = LinearRegression(labelCol=label, weightCol="_weight", regParam=penalty)
    return _linear_predictor(
        estimator.fit(_assemble_features(weighted_df, features)), features
    )


def _assemble_features(df: DataFrame, features: Sequence[ColumnOrName]) -> DataFrame:
    values = F.array(*[as_column(feature).cast("double") for feature in features])
    return df.withColumn("features", array_to_vector(values))


def _linear_predictor(model: Model, features: Sequence[ColumnOrName]) -> Column:
    coefficients = model.coefficients.toArray().tolist()
    terms = (as_column(feature) * coef for feature, coef in zip(features, coefficients))
    return sum(terms, start=F.lit(model.intercept))
