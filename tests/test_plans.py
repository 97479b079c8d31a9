"""Check physical plans for the optimizations that keep jobs fast on large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.analytics.correlations import temperature_price_correlation
from gridpanel.analytics.prices import (
    mean_price_by_state_year,
    top_residential_price_months,
)
from gridpanel.assistant.query import summary_sql
from gridpanel.audits.stations import station_bias
from gridpanel.operators.joins import BROADCAST_ROW_LIMIT, attach, matched, unmatched
from gridpanel.plans.clean import read_clean
from gridpanel.plans.summary import build_summary, read_panel, read_summary
from gridpanel.plans.weather import aggregate_daily_weather, read_readings
from gridpanel.schemas import PRICES
from gridpanel.session import SCAN_DEFAULTS, get_spark_submit_session
from gridpanel.storage.keyed import Touched
from gridpanel.storage.workspace import materialize
from tests.rows import price

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def test_daily_weather_uses_partial_aggregation_and_single_shuffle(
    spark, data_dir, plan
):
    plan_text = plan(aggregate_daily_weather(read_readings(spark, data_dir)))
    assert plan_text.count("Exchange") == 1
    assert "partial_max" in plan_text and "attributes" not in plan_text


def test_station_bias_scans_once_and_shuffles_one_row_per_station_day(
    spark, inputs, plan
):
    plan_text = plan(station_bias(spark, inputs()))
    assert plan_text.count("FileScan") == 1 and "Join" not in plan_text
    assert not re.search(r"hashpartitioning\([^)]*date#[^)]*datatype#", plan_text)


@pytest.mark.parametrize(("build", "shuffles"), [(read_panel, 4), (read_summary, 6)])
def test_joins_reuse_aggregate_partitioning(
    spark, data_dir, plan, configure, build, shuffles
):
    configure(NO_BROADCAST_CONF)
    plan_text = plan(build(spark, data_dir))
    assert plan_text.count("Exchange") == shuffles
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|footnote", plan_text
    )


def test_queries_skip_unused_feeds_and_push_down_filters(spark, data_dir, plan):
    plan_text = plan(mean_price_by_state_year(spark, data_dir, states=["QB"]))
    assert plan_text.count("FileScan") == 1
    assert "EqualTo(sectorid,ALL)" in plan_text and "EqualTo(stateid,QB)" in plan_text

    plan_text = plan(temperature_price_correlation(spark, data_dir, states=["QB"]))
    assert "raw_generation" not in plan_text
    assert (
        "In(datatype, [TAVG,TMAX,TMIN])" in plan_text
        and "In(sectorid, [ALL,RES])" in plan_text
    )
    assert len(re.findall(r"EqualTo\(state(?:id)?,QB\)", plan_text)) == plan_text.count(
        "FileScan"
    )


def test_price_only_sql_uses_single_scan_and_no_joins(spark, data_dir, plan):
    plan_text = plan(
        summary_sql(spark, data_dir, "SELECT avg(price) FROM state_month_summary")
    )
    assert plan_text.count("FileScan") == 1 and "Join" not in plan_text


def test_top_n_avoids_global_sort(spark, data_dir, plan):
    plan_text = plan(top_residential_price_months(spark, data_dir))
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize("join", [attach, matched, unmatched])
def test_skew_join_applies_against_unmaterialized_aggregate(
    spark, plan, configure, join
):
    configure(NO_BROADCAST_CONF)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined = join(
        df,
        df.where("key < 9000").groupBy("key").agg(F.max("value").alias("largest")),
        ["key"],
    )
    joined.collect()
    assert "skew=true" in plan(joined)


def test_summary_uses_skew_join_for_hot_price_key(spark, inputs, plan, configure):
    configure(NO_BROADCAST_CONF)
    raw = [
        price("TX" if i % 3 else f"S{i % 50}", "2023-01", str(i)) for i in range(30_000)
    ]
    prices = materialize(
        read_clean(spark, inputs(raw_prices=raw), PRICES).repartition(8)
    )
    summary = build_summary(prices)
    assert len(summary.collect()) == len(raw)
    assert "skew=true" in plan(summary)


@pytest.mark.parametrize("count", [BROADCAST_ROW_LIMIT, BROADCAST_ROW_LIMIT + 1])
def test_touched_keys_are_broadcast_only_within_row_limit(spark, plan, count):
    filtered = Touched(spark.range(3), ["id"], count, None).among(spark.range(9))
    assert ("Broadcast" in plan(filtered)) == (count <= BROADCAST_ROW_LIMIT)
    assert filtered.count() == 3


def test_only_session_builder_applies_scan_defaults_and_preserves_explicit_settings(
    spark, inputs, configure
):
    explicit_key, unset_key = SCAN_DEFAULTS
    configure({explicit_key: "77", unset_key: "77"})
    spark.conf.unset(unset_key)
    read_clean(spark, inputs(), PRICES).count()
    assert spark.conf.get(unset_key, None) is None
    get_spark_submit_session()
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
        "77",
        SCAN_DEFAULTS[unset_key],
    )
