"""Builders for synthetic input rows used in tests."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridpanel.schemas import INPUT_SCHEMAS
from gridpanel.sources.inputs import input_path

LOAD_TIME = datetime(2026, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def days_after_load(days: float) -> datetime:
    """Return an ingestion timestamp the given number of days after the raw tables' load time."""
    return LOAD_TIME + timedelta(days=days)


def price(
    state: str | None,
    period: str | None,
    value: str | None,
    sector: str | None = "ALL",
    **more,
) -> dict:
    fields = {
        "period": period,
        "stateid": state,
        "sectorid": sector,
        "price": value,
        "price_units": "cents",
    }
    return {**fields, "ingested_at": LOAD_TIME, "source": "EIA", **more}


def generation(
    state: str | None,
    period: str | None,
    value: str | None,
    fuel: str | None = "NG",
    **more,
) -> dict:
    fields = {
        "period": period,
        "location": state,
        "sectorid": "99",
        "fueltypeid": fuel,
        "generation": value,
    }
    return {**fields, "ingested_at": LOAD_TIME, "source": "EIA_GENERATION", **more}


def make_reading(
    state: str, day: str | None, datatype: str | None, value: float | None, **more
) -> dict:
    fields = {
        "date": day,
        "datatype": datatype,
        "station": f"{state}-1",
        "value": value,
        "state": state,
    }
    return {**fields, "ingested_at": LOAD_TIME, "source": "NOAA", **more}


def update(number: int, delay_days: float, row: dict) -> dict:
    return {**row, "update_id": number, "ingested_at": days_after_load(delay_days)}


def make_monthly_body(records: Iterable[object], total: object = None) -> str:
    total_field = {} if total is None else {"total": total}
    return json.dumps({"response": {**total_field, "data": list(records)}})


def page(number: int, offset: int, body: str | None, **more) -> dict:
    request = {
        "page_id": number,
        "load_id": "load",
        "page_offset": offset,
        "page_size": 2,
    }
    return {**request, "fetched_at": LOAD_TIME, "status": 200, "body": body, **more}


def make_weather_page(
    number: int, body: str | list | None, station: str = "TX-1", **more
) -> dict:
    body_text = json.dumps({"results": body}) if isinstance(body, list) else body
    window = {
        "station_id": station,
        "window_start": date(2023, 1, 1),
        "window_end": date(2023, 6, 30),
    }
    return {**page(number, 0, body_text), **window, **more}


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_inputs(
    folder: Path, on_top_of: Path | None = None, **tables: Sequence[dict]
) -> str:
    """Write all input tables to `folder` as Parquet, prepending the rows from the `on_top_of` directory if given."""
    for table_name in INPUT_SCHEMAS:
        table = to_arrow_table(table_name, tables.get(table_name, []))
        if on_top_of:
            base_table = pq.read_table(
                input_path(str(on_top_of), table_name), columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, input_path(str(folder), table_name))
    return str(folder)
