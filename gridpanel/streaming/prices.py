"""Streaming jobs that process price updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.dates import batch_time
from gridpanel.functions.parsing import evaluate_once, parse_decimal
from gridpanel.incremental.records import raw_to_versions, get_latest_versions
from gridpanel.operators.joins import attach
from gridpanel.plans.clean import clean_records
from gridpanel.schemas import PRICES
from gridpanel.storage.keyed import KeyedTable, Touched
from gridpanel.storage.tables import Warehouse
from gridpanel.streaming.runner import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
    deduplicate_updates,
)

ALERT_THRESHOLD_PERCENT = 10

_SERIES_KEY = ("state", "sectorid")


def clean_price_stream(updates: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append valid, deduplicated price updates to ``streamed_clean_prices`` and quarantine unparseable prices."""
    cleaned = deduplicate_updates(clean_records(updates, PRICES)).withColumn(
        "transformed_at", batch_time()
    )
    unparseable = updates.where(
        F.col("price").isNotNull()
        & parse_decimal("price", PRICES.measure_type).isNull()
    )
    quarantine_job = create_append_job(
        unparseable, warehouse, "streamed_unreadable_prices"
    )
    return create_append_job(cleaned, warehouse, "streamed_clean_prices").beside(
        quarantine_job
    )


def build_price_baselines(raw_prices: DataFrame) -> DataFrame:
    """Return one row per state and sector with an array of its monthly prices, most recent first."""
    price_history = F.expr(
        "sort_array(collect_list(struct(period, price)), false) AS baselines"
    )
    return (
        get_latest_versions(raw_to_versions(raw_prices, PRICES), PRICES)
        .groupBy(*_SERIES_KEY)
        .agg(price_history)
    )


def detect_price_alerts(
    updates: DataFrame,
    baselines: DataFrame,
    threshold_pct: float = ALERT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return cleaned updates that differ by at least ``threshold_pct`` from the baseline price as of their month."""
    as_of = F.expr("get(filter(baselines, stored -> stored.period <= period), 0)")
    return (
        attach(updates, baselines, _SERIES_KEY)
        .select("update_id", *PRICES.key, "price", evaluate_once(baseline=as_of))
        .where(
            f"baseline.price > 0 AND 100 * abs(price - baseline.price) >= {float(threshold_pct)} * baseline.price"
        )
        .selectExpr(
            "update_id",
            *PRICES.key,
            "price",
            "baseline.period AS baseline_period",
            "baseline.price AS baseline_price",
            "IF(baseline.period = period, 'revision', 'new_month') AS kind",
            "100 * cast(price - baseline.price AS double) / baseline.price AS change_pct",
        )
    )


def alert_on_prices(
    updates: DataFrame,
    raw_prices: DataFrame,
    warehouse: Warehouse,
    threshold_pct: float = ALERT_THRESHOLD_PERCENT,
) -> StreamJob:
    """Append each alert to ``price_alerts`` exactly once. Baselines are stored on the first run and never refreshed.

    A stream-static join would shuffle all baselines for every micro-batch, so they are first filtered to its keys.
    """
    baselines = warehouse.table("price_alert_baselines")
    alerts = KeyedTable(warehouse, "price_alerts", ["update_id"])
    if not baselines.exists():
        baselines.replace(build_price_baselines(raw_prices))
    cleaned = (
        clean_records(updates, PRICES)
        .where("period_date IS NOT NULL")
        .select("update_id", *PRICES.key, "price")
    )
    alerts.create(detect_price_alerts(cleaned, baselines.read(), threshold_pct).schema)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        if alerts.last_changed_by(run_id):
            return
        incoming = Touched.of(batch_df.distinct(), ["update_id"])
        batch_baselines = incoming.widened(_SERIES_KEY).among(baselines.read())
        alerts.change(
            detect_price_alerts(
                alerts.absent(incoming), batch_baselines, threshold_pct
            ),
            run_id=run_id,
        )

    return create_foreach_batch_job(
        cleaned, warehouse, alerts.name, process_batch, alerts.read
    )
