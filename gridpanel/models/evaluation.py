"""Create holdout splits and report prediction error metrics."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.storage.tables import Table

log = logging.getLogger(__name__)


def hold_out_latest(
    examples: DataFrame, holdout_size_sql: str, min_months: int
) -> DataFrame:
    """Flag each state's latest months as ``held_out``, provided it has at least ``min_months`` of history.

    ``holdout_size_sql`` is a SQL expression that may reference ``state_months``, the state's row count. Also adds
    ``recency``, which is 1 for a state's latest row.
    """
    recency_window = Window.partitionBy("state").orderBy(
        F.desc("year"), F.desc("month")
    )
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = examples.withColumns(
        {
            "recency": F.row_number().over(recency_window),
            "state_months": F.count("*").over(full_window),
        }
    )
    return ranked.withColumn(
        "held_out",
        F.expr(f"state_months >= {min_months} AND recency <= {holdout_size_sql}"),
    )


def report_errors(
    table: Table,
    predictions: DataFrame,
    label_col: str,
    prediction_cols: Sequence[str],
    subset_sql: str = "'held_out'",
) -> None:
    """Write and log the MAE and MSE of each prediction column, grouped by the SQL expression ``subset_sql``."""
    error_structs = ", ".join(
        f"struct('{name}' AS predictor, cast({name} AS double) - cast({label_col} AS double) AS error)"
        for name in prediction_cols
    )
    table.replace(
        predictions.selectExpr(
            f"{subset_sql} AS subset", f"inline(array({error_structs}))"
        )
        .where("error IS NOT NULL")
        .groupBy("subset", "predictor")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("avg(abs(error)) AS mean_absolute_error"),
            F.expr("avg(error * error) AS mean_squared_error"),
        )
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", table.name, [row.asDict() for row in table.read().collect()])
