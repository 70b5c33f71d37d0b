"""Error metrics that compare predictions with the `rating` column.

Rows without a prediction are skipped. With no rows the error is null, since zero would imply a perfect fit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(prediction: Column) -> Column:
    """Return the per-row squared error."""
    return F.pow(F.col("rating") - prediction, 2)


def rmse(prediction: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(squared_error(prediction)))


def mae(prediction: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col("rating") - prediction))


def when_scored(value: Column) -> Column:
    """Return `value` where `prediction` is not null, so a baseline is evaluated on the same rows as the model."""
    return F.when(F.col("prediction").isNotNull(), value)
