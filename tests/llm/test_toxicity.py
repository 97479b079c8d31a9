"""Test maximal segments against a reference implementation and the model on holdout rows. Insults are synthetic."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpanel.llm.queries import document_toxicity
from gridpanel.llm.segments import find_maximal_segments
from gridpanel.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from gridpanel.storage.workspace import create_small_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    write_corpus,
)

INSULTS = ["grobnik", "grobnuk", "skelvish", "wurgle"]
NEUTRAL_WORDS = "juniper quartz meadow lantern"


def reference_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[list[int]]:
    """Find the highest-scoring segment by brute force, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    total, _, best_start, best_end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, best_start),
        [best_start, best_end - 1, total],
        *reference_maximal_segments(scores, best_end, end),
    ]


def fit(spark, examples: list[tuple[str, int]], **options) -> ToxicityModel:
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    train_df = create_small_df(spark, rows, "doc_id long, text string, toxic int")
    return ToxicityModel.fit(train_df, train_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus in which a third are near-duplicates of one toxic text with rare neutral words."""
    rng = random.Random(0)
    examples = [(generate_text(i, 100), 0) for i in range(540)]
    examples += [
        (f"{generate_text(i, 70)} {' '.join(rng.sample(INSULTS, 3))}", 1)
        for i in range(1_000, 1_060)
    ]
    examples += [
        (f"{generate_text(5_000, 100)} {NEUTRAL_WORDS} wurgle copy{i}", 1)
        for i in range(300)
    ]
    return fit(spark, examples)


@settings(max_examples=300)
@given(
    st.lists(st.integers(-5, 5), max_size=25), st.lists(st.integers(-5, 5), max_size=25)
)
def test_finds_all_maximal_segments_within_text_boundaries(first, second):
    scores, boundary = first + second, len(first)
    segments = find_maximal_segments(
        np.array(scores, int), np.array([0, boundary, len(scores)])
    )
    assert segments.tolist() == reference_maximal_segments(
        scores, 0, boundary
    ) + reference_maximal_segments(scores, boundary, len(scores))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"É {generate_text(7_000, 3_000)} Grobnik, wurgle! {generate_text(7_001, 30_000)} skelvish wurgle"
    result = score_toxicity(make_documents_df(spark, [(0, text)]), model).first()
    significant_passages = [
        text[passage.start : passage.end]
        for passage in result.passages
        if passage.expected < 1e-6
    ]
    assert (
        significant_passages == ["Grobnik, wurgle", "skelvish wurgle"]
        and result.score > 0.5
    )


def test_generalizes_by_stem_without_overfitting_to_near_duplicates(spark, model):
    texts = [
        f"{generate_text(8_000, 80)} {suffix}"
        for suffix in ("", NEUTRAL_WORDS, "grobnok skelvishly wurgles")
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    assert collect_sorted_rows(
        drop_toxic(docs_df.withColumn("score", docs_df.doc_id), model),
        "doc_id",
        "score",
    ) == [(0, 0), (1, 1)]


def test_edge_cases_are_non_toxic_and_identical_texts_score_equally(spark, model):
    scored_rows = (
        score_toxicity(make_documents_df(spark, EDGE_CASE_DOCUMENTS), model)
        .select("doc_id", "score")
        .collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        scores[10_000] <= score < 0.5 for _, score in scored_rows
    )
    assert scores[10_000] == scores[10_001] > 0 and scores[-7] == scores[2**63 - 1]


@pytest.mark.parametrize(
    "examples",
    [[], [(generate_text(i, 30), 0) for i in range(40)]],
    ids=["none", "only clean"],
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, examples):
    docs_df = make_documents_df(
        spark, [(0, None), (1, generate_text(1, 500)), (2, "wurgle " * 50)]
    )
    [score] = {
        row.score
        for row in score_toxicity(
            docs_df, fit(spark, examples, max_examples=20)
        ).collect()
    }
    assert score < 0.5


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = document_toxicity(spark, data_dir).where("held_out").collect()
    y_true, y_pred = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in scored_rows
            if row.doc_id in labels
        ]
    ).T
    # Allow for label noise: about 5% of texts labelled toxic are junk with no toxic words.
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.005


def test_holdout_labels_do_not_leak_into_scores(spark, odd_corpus, tmp_path):
    def is_holdout_id(doc_id: int | None) -> bool | None:
        return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = read_table_rows(odd_corpus, "labels", "doc_id", "toxic")
    relabelled_corpus = write_corpus(
        tmp_path,
        documents=read_table_rows(odd_corpus, "documents", "doc_id", "text"),
        labels=[
            (doc_id, 1 if is_holdout_id(doc_id) else toxic) for doc_id, toxic in labels
        ],
    )
    scored_rows = collect_sorted_rows(document_toxicity(spark, odd_corpus))
    assert scored_rows == collect_sorted_rows(
        document_toxicity(spark, relabelled_corpus)
    )
    assert all(
        held_out == is_holdout_id(doc_id) for doc_id, held_out, *_ in scored_rows
    )
