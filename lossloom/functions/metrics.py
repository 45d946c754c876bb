"""Regression metrics as aggregate expressions, so they can be computed in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def population_variance(column: str) -> Column:
    """Population variance, forced to 0 for a constant column to avoid floating-point error."""
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.var_pop(column))


def mse(label: str, prediction: str) -> Column:
    """Mean squared error."""
    error = F.col(prediction) - F.col(label)
    return F.avg(error * error)


def rmse(label: str, prediction: str) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(label, prediction))


def mae(label: str, prediction: str) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(F.col(prediction) - F.col(label)))


def r2(label: str, prediction: str) -> Column:
    """Coefficient of determination (1 - MSE / label variance); null if all labels are equal."""
    return 1 - F.try_divide(mse(label, prediction), population_variance(label))


def explained_variance(label: str, prediction: str) -> Column:
    """Mean squared deviation of the predictions from the label mean."""
    bias = F.avg(prediction) - F.avg(label)
    return population_variance(prediction) + bias * bias


def regression_metrics(label: str, prediction: str) -> list[Column]:
    """Return all five metrics, each aliased to its function name."""
    return [
        metric(label, prediction).alias(metric.__name__)
        for metric in (mse, rmse, mae, r2, explained_variance)
    ]
