"""Test the tokenization, batching, ranking and aggregation helpers shared by several operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridpanel.llm.batches import SLICE_BYTES, slice_by_bytes
from gridpanel.llm.ranks import ranked
from gridpanel.llm.sums import sum_over_texts
from gridpanel.llm.words import TokenizedTexts


@given(st.lists(st.text("aaabB1éÉ漢 .\n—“", max_size=40), max_size=5))
def test_token_counts_spans_and_hashes_match_regex_reference(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [list(re.finditer("漢|[ab1é]+", text.lower())) for text in texts]
    matches = [match for text_matches in expected for match in text_matches]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert [tokenized.characters(i, i) for i in range(len(matches))] == [
        match.span() for match in matches
    ]
    tokens = [match.group() for match in matches]
    assert (
        len(set(zip(tokens, tokenized.hashes)))
        == len(set(tokens))
        == len(set(tokenized.hashes))
    )


def test_distinct_long_words_have_distinct_hashes():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)] + [
        "a" * length for length in range(1, 41)
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes)) == 80


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["", "a" * (3 * SLICE_BYTES), "b", "c" * SLICE_BYTES, ""])
    assert slice_by_bytes(texts) == [slice(0, 1), slice(1, 3), slice(3, 5)]
    assert slice_by_bytes(texts[:0]) == []


def test_ties_in_skewed_group_get_consecutive_ranks_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(3_000).selectExpr("IF(id % 3 > 0, 0, id) AS key")
    ranked_df, row_count = ranked(skewed_df, [F.col("key")], F.col("key") % 2)
    ranked_pdf = ranked_df.select(
        "group", "rank", "row.key", F.spark_partition_id().alias("task")
    ).toPandas()
    for _, group in ranked_pdf.sort_values("rank").groupby("group"):
        assert (
            group["rank"].tolist() == list(range(len(group)))
            and group.key.is_monotonic_increasing
        )
    assert row_count == 3_000 and ranked_pdf.task.value_counts().max() < 1_000


def test_sums_arrays_across_partitions(spark):
    def accumulate(acc, batch):
        np.add.at(
            acc, (batch["id"].to_numpy() % 2, batch["id"].to_numpy() % 7 * 5_000), 1
        )

    total = sum_over_texts(
        spark.range(140, numPartitions=5).withColumn("text", F.lit("")),
        accumulate,
        (2, 35_000),
    )
    assert total.sum() == 140 and (total[:, ::5_000] == 10).all()
