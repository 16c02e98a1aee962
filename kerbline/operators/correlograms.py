"""Autocorrelation (ACF) and partial autocorrelation (PACF) of each line's time series (Box and Jenkins, 1970)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.stats import array_sum, is_non_constant
from kerbline.operators.series import unpivot_differences

MAX_LAG = 15
# Two-sided 95% critical value of the standard normal distribution.
_Z_95 = 1.96


def _dot(left: Column, right: Column) -> Column:
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def _compute_autocorrelations(
    series: DataFrame, keys: Sequence[str], value_col: str, max_lag: int
) -> DataFrame:
    """Return the length ``n`` and autocorrelation array ``r`` (starting at lag 1) of each non-constant series."""
    window = Window.partitionBy(*keys)
    deviation = F.col("deviation")
    lags = range(1, max_lag + 1)
    products = {
        f"lag_{lag}": deviation
        * F.lag(deviation, lag).over(window.orderBy("service_date"))
        for lag in lags
    }
    sums = (
        series.withColumn("deviation", F.col(value_col) - F.avg(value_col).over(window))
        .withColumns(products)
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n"),
            is_non_constant(value_col).alias("varies"),
            F.sum(deviation * deviation).alias("squares"),
            F.array(*map(F.sum, products)).alias("products"),
        )
    )
    r = F.transform(
        F.slice("products", 1, F.col("n") - 1),
        lambda product: F.try_divide(product, F.col("squares")),
    )
    return sums.filter("varies").select(*keys, "n", r.alias("r"))


def _bartlett_bands() -> Column:
    """Return the 95% confidence band of each autocorrelation in ``r``, based on those at smaller lags."""
    squares = F.transform("r", lambda r: r * r)
    prefix_sums = F.transform(
        "r", lambda _, index: array_sum(F.slice(squares, 1, index))
    )
    return F.transform(
        prefix_sums, lambda total: _Z_95 * F.sqrt((1 + 2 * total) / F.col("n"))
    )


def _white_noise_band() -> Column:
    return _Z_95 / F.sqrt("n")


def _partial_autocorrelations() -> Column:
    """Compute the last Yule-Walker coefficient of each order from ``r``, using Durbin-Levinson (Durbin, 1960)."""

    def update_state(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        prev_acf = F.slice("r", 1, F.size(weights))
        partial = F.try_divide(
            correlation - _dot(weights, F.reverse(prev_acf)),
            1 - _dot(weights, prev_acf),
        )
        updated = F.zip_with(
            weights,
            F.reverse(weights),
            lambda weight, rev_weight: weight - partial * rev_weight,
        )
        return F.struct(
            F.array_append(updated, partial).alias("weights"),
            F.array_append(state["partials"], partial).alias("partials"),
        )

    empty = F.array().cast("array<double>")
    initial_state = F.struct(empty.alias("weights"), empty.alias("partials"))
    return F.aggregate(
        "r", initial_state, update_state, lambda state: state["partials"]
    )


def acf(series: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute the ACF per line from lag 0, with Bartlett's 95% confidence band. Constant series are omitted."""
    by_lag = F.arrays_zip(
        F.array_prepend("r", 1.0).alias("acf"),
        F.array_prepend(_bartlett_bands(), 0.0).alias("band"),
    )
    return (
        _compute_autocorrelations(series, ["line_id"], "avg_delay", max_lag)
        .select("line_id", F.posexplode(by_lag).alias("lag", "at_lag"))
        .select("line_id", "lag", "at_lag.*")
        .withColumn("significant", F.abs("acf") > F.col("band"))
    )


def pacf(series: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute the PACF per line from lag 1, with its 95% confidence band. Constant series are omitted."""
    return (
        _compute_autocorrelations(series, ["line_id"], "avg_delay", max_lag)
        .select(
            "line_id",
            "n",
            F.posexplode(_partial_autocorrelations()).alias("index", "pacf"),
        )
        .select(
            "line_id",
            (F.col("index") + 1).alias("lag"),
            "pacf",
            _white_noise_band().alias("band"),
        )
        .withColumn("significant", F.abs("pacf") > F.col("band"))
    )


def suggest_orders(
    series: DataFrame, max_degree: int = 2, max_order: int = 4, min_points: int = 10
) -> DataFrame:
    """Return the last significant PACF lag ``p`` and ACF lag ``q`` per line and differencing degree ``d``."""

    def last_significant_lag(flags: Column) -> Column:
        return F.array_max(
            F.transform(flags, lambda flag, index: F.when(flag, index + 1).otherwise(0))
        )

    p = last_significant_lag(
        F.transform(
            _partial_autocorrelations(),
            lambda partial: F.abs(partial) > _white_noise_band(),
        )
    )
    q = last_significant_lag(
        F.zip_with("r", _bartlett_bands(), lambda r, band: F.abs(r) > band)
    )
    return (
        _compute_autocorrelations(
            unpivot_differences(series, max_degree),
            ["line_id", "d"],
            "difference",
            max_order,
        )
        .filter(F.col("n") >= min_points)
        .select("line_id", "d", "n", p.alias("p"), q.alias("q"))
    )
