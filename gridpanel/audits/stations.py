"""Audit of how representative each weather station is of its state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.operators.reshape import pivot_columns
from gridpanel.plans.weather import VALID_VALUE_SQL, read_readings
from gridpanel.schemas import DATATYPE_COLUMNS


def _pivot_station_days(readings: DataFrame) -> DataFrame:
    """Pivot readings to one row per state, day and station, with one column per datatype in integer hundredths."""
    datatypes = {datatype: datatype for datatype in DATATYPE_COLUMNS}
    validated = readings.where(F.col("datatype").isin(*datatypes)).withColumn(
        "value", F.expr(VALID_VALUE_SQL)
    )
    return (
        validated.where(
            "station IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL"
        )
        .groupBy("state", "date", "station")
        .agg(*pivot_columns("max(value)", "datatype", datatypes))
        .withColumns(
            {
                col: F.expr(f"bigint(cast({col} AS decimal(10,2)) * 100)")
                for col in datatypes
            }
        )
    )


def _with_daily_state_totals(station_days: DataFrame) -> DataFrame:
    """Unpivot to one row per reading, with the state's daily count and sum and a flag for the unique maximum."""
    window = Window.partitionBy("state", "date")
    datatypes = list(DATATYPE_COLUMNS)
    aggregates = {"stations": F.count, "total": F.sum, "highest": F.max}
    with_totals = station_days.withColumns(
        {
            f"{col}_{suffix}": agg_fn(col).over(window)
            for col in datatypes
            for suffix, agg_fn in aggregates.items()
        }
    )
    ties = {
        f"{col}_ties": F.expr(f"count_if({col} = {col}_highest)").over(window)
        for col in datatypes
    }
    stack_args = ", ".join(
        map(
            "'{0}', {0}, {0}_stations, {0}_total, {0} = {0}_highest AND {0}_ties = 1".format,
            datatypes,
        )
    )
    stack_sql = f"stack({len(datatypes)}, {stack_args}) AS (datatype, hundredths, stations, total, sole_highest)"
    return (
        with_totals.withColumns(ties)
        .selectExpr("state", "station", stack_sql)
        .where("hundredths IS NOT NULL")
    )


def compute_station_differences(readings: DataFrame) -> DataFrame:
    """Compare each station with the same-day mean of the other stations in its state, per datatype.

    Each station's daily readings are shuffled as a single row. To avoid a self-join, each reading is compared with
    the state's daily count, sum and maximum.
    """
    differences = (
        _with_daily_state_totals(_pivot_station_days(readings)).withColumn(
            "stations", F.expr("nullif(stations, 1)")
        )
        # Scale the difference from the other stations' mean by their count to keep it an integer.
        .withColumn("excess", F.expr("stations * hundredths - total"))
    )
    by_station_count = differences.groupBy(
        "state", "station", "datatype", "stations"
    ).agg(
        F.expr("count(*) AS readings"),
        F.expr("count_if(sole_highest AND stations > 1) AS deciding"),
        F.expr("sum(excess) / (100 * (stations - 1)) AS difference"),
        F.expr("sum(abs(excess)) / (100 * (stations - 1)) AS distance"),
    )
    compared_days = "sum(readings) FILTER (WHERE stations > 1)"
    return by_station_count.groupBy("state", "station", "datatype").agg(
        F.expr("sum(readings) AS days"),
        F.expr(f"coalesce({compared_days}, 0) AS compared_days"),
        F.expr("sum(deciding) AS deciding_days"),
        F.expr(f"sum(difference) / {compared_days} AS bias"),
        F.expr(f"sum(distance) / {compared_days} AS mean_abs_difference"),
    )


def station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's bias against others in its state and how many days it alone sets the state's value."""
    return compute_station_differences(read_readings(spark, data_dir))
