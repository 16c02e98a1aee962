"""Daily delay time series for all lines, as rows ``(line_id, service_date, avg_delay)``.

A series has one point per day, so a line's window partition is bounded by the number of calendar days, regardless of
how many pings or archive rows the line has. Windows are row-based: missing days are not filled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.stats import array_sum, pearson
from kerbline.operators.features import parse_archive
from kerbline.schema import LINE_DAY_KEYS

# A rolling window spans a week.
ROLLING_POINTS = 7
# Training days per month, which leaves nine for testing.
TRAIN_POINTS = 22
# The 5% critical value of the Dickey-Fuller test with a constant, as coefficients of 1, 1/n, 1/n^2, 1/n^3 (MacKinnon, 2010).
_DICKEY_FULLER_5_PERCENT = (-2.86154, -2.8903, -4.234, -40.04)


def line_date_window() -> WindowSpec:
    """Return a window partitioned by line and ordered by date."""
    return Window.partitionBy("line_id").orderBy("service_date")


def to_series(archive: DataFrame) -> DataFrame:
    """Extract the non-null points of an archive, keeping the maximum delay if a line and day has several rows."""
    points = parse_archive(archive).select(*LINE_DAY_KEYS, "avg_delay").dropna()
    return points.groupBy(*LINE_DAY_KEYS).agg(F.max("avg_delay").alias("avg_delay"))


def with_line_position(series: DataFrame) -> DataFrame:
    """Add each point's 1-based ``position`` in its line's series."""
    return series.withColumn("position", F.row_number().over(line_date_window()))


def lag_in_line(column: str = "avg_delay", offset: int = 1) -> Column:
    """Return ``column`` lagged by ``offset`` points within each line."""
    return F.lag(column, offset).over(line_date_window())


def with_differences(series: DataFrame, max_degree: int) -> DataFrame:
    """Add ``difference_0`` (the delay itself) to ``difference_<max_degree>``; null where there is too little history."""
    series = series.withColumn("difference_0", F.col("avg_delay"))
    for degree in range(max_degree):
        previous_column = f"difference_{degree}"
        series = series.withColumn(
            f"difference_{degree + 1}",
            F.col(previous_column) - lag_in_line(previous_column),
        )
    return series


def unpivot_differences(series: DataFrame, max_degree: int) -> DataFrame:
    """Return the differenced series as ``(line_id, service_date, d, difference)``, for ``d`` from 0 to ``max_degree``."""
    differences = F.array(*(f"difference_{degree}" for degree in range(max_degree + 1)))
    wide = with_differences(series, max_degree)
    return wide.select(
        *LINE_DAY_KEYS, F.posexplode(differences).alias("d", "difference")
    ).dropna()


def chronological_split(
    series: DataFrame, train_points: int = TRAIN_POINTS
) -> DataFrame:
    """Set ``subset`` to ``train`` for each line's first ``train_points`` points and to ``test`` for the rest."""
    subset = F.when(F.col("position") <= train_points, "train").otherwise("test")
    return with_line_position(series).select(
        *LINE_DAY_KEYS, "position", "avg_delay", subset.alias("subset")
    )


def _window_moments(start: int, end: int) -> tuple[Column, Column]:
    """Return the mean and sample standard deviation over row offsets ``start`` to ``end``; null for a partial frame."""
    frame = line_date_window().rowsBetween(start, end)
    is_full = F.count("*").over(frame) == end - start + 1
    return F.when(is_full, F.avg("avg_delay").over(frame)), F.when(
        is_full, F.stddev_samp("avg_delay").over(frame)
    )


def with_rolling_stats(
    series: DataFrame, window_size: int = ROLLING_POINTS
) -> DataFrame:
    """Add ``rolling_mean`` and ``rolling_std`` over a trailing window of ``window_size`` points, including the current one."""
    mean, std = _window_moments(1 - window_size, 0)
    return series.withColumns({"rolling_mean": mean, "rolling_std": std})


def detect_anomalies(
    series: DataFrame, window_size: int = ROLLING_POINTS, threshold: float = 3.0
) -> DataFrame:
    """Return the points whose absolute z-score against the preceding ``window_size`` points exceeds ``threshold``."""
    mean, std = _window_moments(-window_size, -1)
    return (
        series.withColumns({"prior_mean": mean, "prior_std": std})
        .withColumn(
            "score",
            F.try_divide(F.col("avg_delay") - F.col("prior_mean"), F.col("prior_std")),
        )
        .filter(F.abs("score") > threshold)
    )


def dickey_fuller(
    series: DataFrame, max_degree: int = 2, min_changes: int = 10
) -> DataFrame:
    """Run the Dickey-Fuller test with a constant, per line and degree of differencing ``d``.

    Each change is regressed on the lagged value, and ``statistic`` is the slope's t-statistic. Below the 5%
    ``critical_value`` the series is considered mean-reverting and is marked ``stationary``. The statistic is null for a
    series with no residual variance, such as a straight line.
    """
    previous = F.lag("difference").over(
        Window.partitionBy("line_id", "d").orderBy("service_date")
    )
    changes = (
        unpivot_differences(series, max_degree)
        .withColumn("previous", previous)
        .dropna()
    )
    r, n = F.col("r"), F.col("changes")
    statistic = F.when(F.abs(r) < 1 - 1e-12, r * F.sqrt((n - 2) / (1 - r * r)))
    critical_value = sum(
        coef / F.pow(n, power) for power, coef in enumerate(_DICKEY_FULLER_5_PERCENT)
    )
    return (
        changes.withColumn("change", F.col("difference") - F.col("previous"))
        .groupBy("line_id", "d")
        .agg(F.count("*").alias("changes"), pearson("previous", "change").alias("r"))
        .filter(n >= min_changes)
        .select(
            "line_id",
            "d",
            "changes",
            statistic.alias("statistic"),
            critical_value.alias("critical_value"),
        )
        .withColumn("stationary", F.col("statistic") < F.col("critical_value"))
    )


def reconcile_series(
    series: DataFrame, features: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Full outer join two versions of the series, with a ``status`` for whether they agree, differ or one is missing."""
    left = F.col("series_delay")
    right = F.col("feature_delay")
    status = (
        F.when(right.isNull(), "series_only")
        .when(left.isNull(), "features_only")
        .when(F.abs(left - right) <= tolerance, "agree")
        .otherwise("differ")
    )
    return (
        series.withColumnRenamed("avg_delay", "series_delay")
        .join(
            features.withColumnRenamed("avg_delay", "feature_delay"),
            list(LINE_DAY_KEYS),
            "full",
        )
        .withColumn("status", status)
    )


def decompose(series: DataFrame) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``residual`` from a classical additive decomposition with weekly seasonality.

    Unlike the other windows here, the trend uses calendar days: it is a centred 7-day moving average, and null if any
    of those days is missing. A line has a seasonal component only if every weekday has a point with a non-null trend.
    """
    week_window = (
        Window.partitionBy("line_id")
        .orderBy(F.unix_date("service_date"))
        .rangeBetween(-3, 3)
    )
    trend = F.when(
        F.count("*").over(week_window) == 7, F.avg("avg_delay").over(week_window)
    )
    weekday = F.weekday("service_date")
    detrended = F.col("avg_delay") - F.col("trend")
    effects = (
        F.avg(F.when(weekday == day, detrended)).over(Window.partitionBy("line_id"))
        for day in range(7)
    )
    return (
        series.withColumn("trend", trend)
        .withColumn("effects", F.array(*effects))
        .withColumn(
            "seasonal", F.col("effects")[weekday] - array_sum(F.col("effects")) / 7
        )
        .withColumn("residual", detrended - F.col("seasonal"))
        .drop("effects")
    )
