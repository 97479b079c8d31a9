"""Test sharding against the published jump consistent hash algorithm."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridpanel.llm.queries import document_shards
from gridpanel.llm.query_sql import DOCUMENT_SHARDS_SQL
from gridpanel.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    find_rows_to_reshard,
    compute_shard_id,
    write_shards,
)
from gridpanel.storage.workspace import create_small_df
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpus import make_documents_df, run_sql, read_table_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000, 2**31 - 1])
def test_shard_ids_match_reference_jump_hash(spark, shards):
    keys = [*range(-100, 100), 2**63 - 1, -(2**63), 0x0123456789ABCDEF]
    df = create_small_df(spark, [(key,) for key in keys], "key long")
    assert dict(df.select("key", compute_shard_id(df, "key", shards)).collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shards_moves_only_a_proportional_share_of_rows(spark):
    df = spark.range(20_000)
    expected_df = df.withColumn("shard", compute_shard_id(df, "id", 50)).where(
        F.col("shard") != compute_shard_id(df, "id", 40)
    )
    moved_rows = collect_sorted_rows(find_rows_to_reshard(df, "id", 40, 50))
    assert moved_rows == collect_sorted_rows(expected_df) and len(
        moved_rows
    ) == pytest.approx(4_000, rel=0.05)


def test_document_shards_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_same_table(
        document_shards(spark, data_dir).drop("text_crc32"),
        run_sql(DOCUMENT_SHARDS_SQL, data_dir),
    )


def test_edge_case_rows_get_size_checksum_shard_and_unique_slot(spark, odd_corpus):
    actual = document_shards(spark, odd_corpus).collect()
    expected = Counter()
    for doc_id, text in read_table_rows(odd_corpus, "documents", "doc_id", "text"):
        content, key = (text or "").encode(), doc_id or 0
        expected[
            doc_id,
            len(content) + 16,
            zlib.crc32(content),
            "key",
            reference_jump_hash(key, 40),
            reference_jump_hash(key, 41),
        ] += 1
    assert Counter((*row[:5], row.grown_shard) for row in actual) == expected
    row_counts = Counter(row.shard for row in actual)
    assert {(row.shard, row.slot) for row in actual} == {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }


def test_sharding_by_text_colocates_duplicates_and_round_trips(spark, tmp_path):
    docs = make_documents_df(
        spark, [(doc_id, f"text {doc_id % 9}") for doc_id in range(60)]
    ).withColumn("shard", F.lit("old"))
    write_shards(docs, "text", 4, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard")
    assert collect_sorted_rows(stored_df, *columns) == collect_sorted_rows(
        assign_shards(docs, "text", 4), *columns
    )
    assert (
        stored_df.count() == 60
        and stored_df.select("text", "shard").distinct().count() == 9
    )
