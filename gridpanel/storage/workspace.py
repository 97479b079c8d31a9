"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made Spark's checkpoint folder if it has none.

    Only a local session falls back to a temporary folder: executors on other machines could not see it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gridpanel-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = to_struct_type(schema).toNullable()
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows through Arrow, so that reading it requires no Python workers."""
    fields = to_struct_type(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records), fields)
        if records
        else create_empty_df(spark, fields)
    )


def with_session_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the DataFrame to a copy of its session with extra settings, so that they do not affect other jobs."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def measure(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame, collecting its row count (``rows``) and the given aggregates in the same pass."""
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in aggregates.items()]
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("rows"), *metric_columns)
    )
    return materialized_df, observation.get
