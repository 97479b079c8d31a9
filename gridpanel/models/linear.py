"""Linear models that predict with native column expressions and are persisted as tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.storage.tables import Table
from gridpanel.storage.workspace import create_small_df

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Coefficients keyed by feature name, plus the intercept. Empty if there was no training data."""

    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns, or null for an empty model."""
        if not self.coefficients:
            return F.lit(None).cast("double")
        terms = (
            F.col(name) * weight
            for name, weight in self.coefficients.items()
            if name != INTERCEPT
        )
        return sum(terms, F.lit(self.coefficients[INTERCEPT]))

    def probability(self) -> Column:
        """Convert the prediction from log odds to a probability."""
        return 1 / (1 + F.exp(-self.predict()))

    def store(self, table: Table) -> None:
        table.replace(
            create_small_df(
                table.spark,
                self.coefficients.items(),
                "term string, coefficient double",
            ).coalesce(1)
        )

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        return cls({row.term: row.coefficient for row in table.read().collect()})


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit ordinary least squares from a single aggregation of means and covariances.

    Constant features get a zero coefficient, and collinear features share their weight.
    """
    columns = [*feature_cols, label_col]
    upper_indices = np.triu_indices(len(columns))
    moments = df.selectExpr(
        "count(*) AS rows",
        f"array({', '.join(f'avg({name})' for name in columns)}) AS means",
        f"array({', '.join(f'min({name}) < max({name})' for name in feature_cols)}) AS varies",
        f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in zip(*upper_indices))}) AS covariances",
    ).first()
    if not moments.rows:
        return LinearModel({})
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = moments.covariances
    non_constant = np.flatnonzero(moments.varies)
    stddev = np.sqrt(covariance[non_constant, non_constant])
    correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
        stddev, stddev
    )
    weights = np.zeros(len(feature_cols))
    weights[non_constant] = (
        np.linalg.lstsq(
            correlation, covariance[non_constant, -1] / stddev, rcond=1e-11
        )[0]
        / stddev
    )
    means = np.array(moments.means, dtype=float)
    return _build_model(
        feature_cols, means[-1] - means[:-1] @ weights, weights, digits=12
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float = 1e-3
) -> LinearModel:
    """Fit a logistic regression on a boolean label with light L2 regularization. Requires at least one row."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    train_df = assembled_df.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(family="binomial", regParam=reg_param, tol=1e-4).fit(
        train_df
    )
    return _build_model(
        feature_cols, model.intercept, model.coefficients.toArray(), digits=6
    )


def _build_model(
    feature_cols: Sequence[str], intercept: float, weights: np.ndarray, digits: int
) -> LinearModel:
    # Round for reproducibility: the trailing digits depend on task completion order.
    values = [float(f"{value:.{digits}g}") for value in (intercept, *weights)]
    return LinearModel(dict(zip((INTERCEPT, *feature_cols), values)))
