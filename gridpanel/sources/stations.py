"""Weather station reference data and the request plan for a full load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.sources.inputs import read_input
from gridpanel.storage.workspace import create_small_df

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2026, 6, 14)

# The fifty US states: postal code, name, and representative daily-summaries (GHCND) station.
US_STATES = (
    ("AL", "Alabama", "GHCND:USW00013876"),
    ("AK", "Alaska", "GHCND:USW00026451"),
    ("AZ", "Arizona", "GHCND:USW00023183"),
    ("AR", "Arkansas", "GHCND:USW00013963"),
    ("CA", "California", "GHCND:USW00023174"),
    ("CO", "Colorado", "GHCND:USW00003017"),
    ("CT", "Connecticut", "GHCND:USW00014740"),
    ("DE", "Delaware", "GHCND:USW00013781"),
    ("FL", "Florida", "GHCND:USW00012839"),
    ("GA", "Georgia", "GHCND:USW00013874"),
    ("HI", "Hawaii", "GHCND:USW00022521"),
    ("ID", "Idaho", "GHCND:USW00024131"),
    ("IL", "Illinois", "GHCND:USW00094846"),
    ("IN", "Indiana", "GHCND:USW00093819"),
    ("IA", "Iowa", "GHCND:USW00094910"),
    ("KS", "Kansas", "GHCND:USW00013996"),
    ("KY", "Kentucky", "GHCND:USW00093820"),
    ("LA", "Louisiana", "GHCND:USW00012916"),
    ("ME", "Maine", "GHCND:USW00014764"),
    ("MD", "Maryland", "GHCND:USW00093721"),
    ("MA", "Massachusetts", "GHCND:USW00014739"),
    ("MI", "Michigan", "GHCND:USW00094847"),
    ("MN", "Minnesota", "GHCND:USW00014922"),
    ("MS", "Mississippi", "GHCND:USW00013882"),
    ("MO", "Missouri", "GHCND:USW00013994"),
    ("MT", "Montana", "GHCND:USW00024143"),
    ("NE", "Nebraska", "GHCND:USW00014939"),
    ("NV", "Nevada", "GHCND:USW00023169"),
    ("NH", "New Hampshire", "GHCND:USW00014745"),
    ("NJ", "New Jersey", "GHCND:USW00014734"),
    ("NM", "New Mexico", "GHCND:USW00023050"),
    ("NY", "New York", "GHCND:USW00014732"),
    ("NC", "North Carolina", "GHCND:USW00013722"),
    ("ND", "North Dakota", "GHCND:USW00024011"),
    ("OH", "Ohio", "GHCND:USW00014820"),
    ("OK", "Oklahoma", "GHCND:USW00013967"),
    ("OR", "Oregon", "GHCND:USW00024229"),
    ("PA", "Pennsylvania", "GHCND:USW00014737"),
    ("RI", "Rhode Island", "GHCND:USW00014765"),
    ("SC", "South Carolina", "GHCND:USW00013880"),
    ("SD", "South Dakota", "GHCND:USW00024090"),
    ("TN", "Tennessee", "GHCND:USW00013897"),
    ("TX", "Texas", "GHCND:USW00012960"),
    ("UT", "Utah", "GHCND:USW00024127"),
    ("VT", "Vermont", "GHCND:USW00014742"),
    ("VA", "Virginia", "GHCND:USW00013741"),
    ("WA", "Washington", "GHCND:USW00024233"),
    ("WV", "West Virginia", "GHCND:USW00003853"),
    ("WI", "Wisconsin", "GHCND:USW00014898"),
    ("WY", "Wyoming", "GHCND:USW00024018"),
)


def us_stations(spark: SparkSession) -> DataFrame:
    """Return one station per US state, with the schema of the ``stations`` table."""
    return create_small_df(
        spark,
        [(station, code) for code, _, station in US_STATES],
        "station_id string, state string",
    )


def build_half_year_requests(
    stations: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return one row per station and calendar half-year, clipping the first and last windows to the date range."""
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before it starts on {first_day}."
        )
    aligned_start = first_day.replace(month=1 if first_day.month <= 6 else 7, day=1)
    half_year_starts = F.expr(
        f"explode(sequence(DATE '{aligned_start}', DATE '{last_day}', INTERVAL 6 MONTHS))"
    )
    return stations.withColumn("half", half_year_starts).selectExpr(
        "station_id",
        "state",
        f"greatest(half, DATE '{first_day}') AS window_start",
        f"least(last_day(add_months(half, 5)), DATE '{last_day}') AS window_end",
    )


def weather_request_plan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the requests for a full weather load, one per station and half-year."""
    return build_half_year_requests(
        read_input(spark, data_dir, "stations"), first_day, last_day
    )
