"""Column expressions for means, correlations and their labels."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# A correlation is weak if its absolute value is below the first bound, and strong at or above the second.
STRENGTH_BOUNDS = (0.3, 0.7)
# A comparison is imbalanced when its largest group is at least this many times the size of its smallest.
IMBALANCE_RATIO = 3


def exact_mean(col_name: str) -> Column:
    """Return the mean of a decimal column as a double. The sum is exact, so the result is independent of row order."""
    return F.expr(f"try_divide(cast(sum({col_name}) AS double), count({col_name}))")


def rounded_mean(col_name: str) -> Column:
    """Return the mean of a decimal column, rounded once (half away from zero) to two decimal places."""
    return F.expr(
        f"try_cast(try_divide(cast(sum({col_name}) AS decimal(22,2)), count({col_name})) AS decimal(10,2))"
    )


def pair_count(x: str, y: str) -> Column:
    """Count the rows where both values are non-null."""
    return F.expr(f"count_if({x} IS NOT NULL AND {y} IS NOT NULL)")


def coefficient(covariance: str, variance_x: str, variance_y: str) -> Column:
    """Compute the Pearson correlation coefficient from the covariance and variances.

    Rounding to twelve places removes floating-point noise from summation order, so 0 and 1 are returned exactly.
    """
    return F.expr(
        f"round(try_divide({covariance}, sqrt({variance_x}) * sqrt({variance_y})), 12)"
    )


def pearson(x: str, y: str) -> Column:
    """Compute the Pearson correlation over non-null pairs. Return null if either column is constant.

    On a constant column, Spark's built-in ``corr`` raises in ANSI mode or returns a spurious coefficient
    caused by rounding errors. Comparing min and max detects constant columns exactly.
    """
    paired_x = f"CASE WHEN {y} IS NOT NULL THEN cast({x} AS double) END"
    paired_y = f"CASE WHEN {x} IS NOT NULL THEN cast({y} AS double) END"
    return F.when(
        F.expr(
            f"min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y})"
        ),
        coefficient(
            f"covar_pop({paired_x}, {paired_y})",
            f"var_pop({paired_x})",
            f"var_pop({paired_y})",
        ),
    )


def correlation_strength(
    corr: str, bounds: tuple[float, float] = STRENGTH_BOUNDS
) -> Column:
    """Label a correlation as ``weak``, ``moderate`` or ``strong``. Null stays null."""
    abs_r = F.abs(F.expr(corr))
    return (
        F.when(abs_r < bounds[0], "weak")
        .when(abs_r < bounds[1], "moderate")
        .when(abs_r.isNotNull(), "strong")
    )


def direction(value: str) -> Column:
    """Label the sign of a coefficient as ``positive``, ``negative`` or ``none``. Null stays null."""
    return F.expr(
        f"CASE WHEN {value} > 0 THEN 'positive' WHEN {value} < 0 THEN 'negative' WHEN {value} = 0 THEN 'none' END"
    )


def is_imbalanced(
    size_col: str, *partition_cols: str, ratio: float = IMBALANCE_RATIO
) -> Column:
    """Check whether the non-empty groups differ too much in size for a fair comparison.

    This is a window expression and expects input already aggregated to one row per group.
    """
    window = Window.partitionBy(*partition_cols)
    min_size = F.min(F.expr(f"nullif({size_col}, 0)")).over(window)
    return F.coalesce(F.max(size_col).over(window) >= ratio * min_size, F.lit(False))


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]`` so that a single outlier cannot dominate. Null stays null."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def array_median(sorted_array: str) -> Column:
    """Return the median of a sorted array, averaging the middle two for an even length, or null if it is empty."""
    lower, upper = (
        f"get({sorted_array}, cast((size({sorted_array}) - {offset}) / 2 AS int))"
        for offset in (1, 0)
    )
    return F.expr(f"({lower} + {upper}) * 0.5")
