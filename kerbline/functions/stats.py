"""Column expressions for sums, error metrics and correlations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def squared_error(actual: str, predicted: Column | str) -> Column:
    """Return the squared difference between the actual and predicted values."""
    error = F.col(actual) - (
        F.col(predicted) if isinstance(predicted, str) else predicted
    )
    return error * error


def rmse(actual: str, predicted: Column | str) -> Column:
    """Return the root mean squared error of a group, ignoring rows where either value is null."""
    return F.sqrt(F.avg(squared_error(actual, predicted)))


def is_non_constant(values: Column | str) -> Column:
    """Return whether a group has at least two distinct values.

    Compares min and max because floating-point error can give a constant column a small nonzero variance.
    """
    return F.min(values) < F.max(values)


def _clamp_correlation(r: Column) -> Column:
    return F.when(F.abs(r) <= 1, r).otherwise(F.signum(r))


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation of two columns, or null if either is constant.

    The columns must be null in the same rows. The built-in ``corr`` is avoided because it raises on a constant column
    in ANSI mode.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), _clamp_correlation(r))


def array_pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two equal-length arrays without nulls, or null if either is constant."""

    def co_moment(a: Column, b: Column) -> Column:
        # Shift by the first value to avoid catastrophic cancellation between large sums.
        a, b = (
            F.transform(values, lambda value: value - values[0]) for values in (a, b)
        )
        return array_sum(F.zip_with(a, b, lambda p, q: p * q)) - array_sum(
            a
        ) * array_sum(b) / F.size(x)

    r = F.try_divide(co_moment(x, y), F.sqrt(co_moment(x, x) * co_moment(y, y)))
    return F.when(
        (F.array_min(x) < F.array_max(x)) & (F.array_min(y) < F.array_max(y)),
        _clamp_correlation(r),
    )
