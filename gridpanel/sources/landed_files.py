"""Load weather responses saved as individual JSON files, named by page number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.parsing import evaluate_once, parse_day
from gridpanel.sources.responses import decode_weather_bodies, explode_records
from gridpanel.storage.files import list_scan_paths
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize

# By default, Spark launches one task and writes one output file for every 32 small files.
FILES_PER_TASK = 512


def load_weather_files(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Overwrite ``weather_file_records`` and ``unreadable_weather_files`` from the files in ``input_dir``.

    Returns one row per file: whether it is a valid JSON object, its record count and its date range.
    Each file is read and decoded once.
    """
    files = warehouse.spark.read.format("binaryFile").load(input_dir)
    bodies = files.selectExpr(
        "_metadata.file_name", "try_validate_utf8(content) AS body"
    )
    # Spark's scan skips zero-byte files; they appear only in its file listing.
    file_names = list_scan_paths(files).selectExpr(
        "substring_index(path, '/', -1) AS file_name"
    )
    cores = warehouse.spark.sparkContext.defaultParallelism
    num_partitions = cores * (file_names.count() // (cores * FILES_PER_TASK) + 1)
    pages = materialize(decode_weather_bodies(bodies).coalesce(num_partitions))
    exploded = explode_records(pages, "file_name")
    invalid_files = file_names.join(pages.where("is_object"), "file_name", "left_anti")
    records, unreadable_files = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            "weather_file_records",
            exploded.select("file_name", "record_index", "record.*"),
        ),
        lambda: warehouse.store(
            "unreadable_weather_files", invalid_files.hint("rebalance")
        ),
    )
    file_stats = (
        records.select("file_name", evaluate_once(day=parse_day("date")))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    return (
        file_names.join(
            unreadable_files.withColumn("unreadable", F.lit(True)), "file_name", "left"
        )
        .join(file_stats, "file_name", "left")
        .selectExpr(
            "try_cast(substring_index(file_name, '.', 1) AS bigint) AS page_id",
            "unreadable IS NULL AS readable",
            "IF(unreadable, NULL, coalesce(records, 0)) AS records",
            "first_date",
            "last_date",
        )
    )
