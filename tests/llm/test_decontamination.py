"""Test leak detection on injected leaks, and the latent index against a dense SVD. All items and texts are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridpanel.llm.decontamination import (
    LeakCriteria,
    BenchmarkItem,
    drop_leaks,
    find_leaks,
)
from gridpanel.llm.latent import STRIDE, LatentIndex
from gridpanel.llm.queries import benchmark_leaks
from gridpanel.llm.words import TokenizedTexts
from gridpanel.storage.workspace import create_small_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_text, read_table_rows


def reference_lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if word == candidate else max(row[i], prev_row[i + 1])
            )
    return row[-1]


def perturb_text(text: str, rng: random.Random) -> str:
    """Replace or drop every fifth word and insert filler words at random."""
    words = [
        rng.choice(["", "instead"]) if i % 5 == 2 else word
        for i, word in enumerate(text.split())
    ]
    return " ".join(word + " besides" * (rng.random() < 0.15) for word in words)


def test_benchmark_leaks_flags_exactly_the_rows_containing_an_item(spark, odd_corpus):
    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = {
        item_id: normalize(text)
        for item_id, text in read_table_rows(odd_corpus, "benchmark", "item_id", "text")
    }
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_table_rows(odd_corpus, "documents", "doc_id", "text")
    ]
    eligible_items = [
        (str(item_id), item)
        for item_id, item in items.items()
        if len(item.split()) >= LeakCriteria.min_words
    ]
    leaks = [
        (doc_id, [item_id for item_id, item in eligible_items if item in text])
        for doc_id, text in texts
    ]
    actual = benchmark_leaks(spark, odd_corpus).collect()
    expected = {(doc_id, True, ",".join(ids), 1.0) for doc_id, ids in leaks if ids}
    assert (
        expected
        and {row for row in actual if row.contaminated} == expected
        and len(actual) == len(texts)
    )


def test_index_recall_on_paraphrased_items_is_close_to_brute_force(spark):
    rng = random.Random(0)
    items = [(i, generate_text(i, 15 + i % 50)) for i in range(300)]
    contaminated_texts = [
        f"{generate_text(1_000 + i, i)} {perturb_text(text, rng)} {generate_text(2_000 + i, 30)}"
        for i, text in items[:60]
    ]
    docs = make_documents_df(
        spark,
        list(
            enumerate(
                contaminated_texts + [generate_text(3_000 + i, 100) for i in range(20)]
            )
        ),
    )
    benchmark = create_small_df(spark, items, "item_id long, text string")

    def find_leak_pairs(criteria: LeakCriteria) -> set[tuple]:
        leaks = find_leaks(docs, benchmark, criteria=criteria)
        return set(
            collect_sorted_rows(leaks.selectExpr("doc_id", "explode(leaks.item_id)"))
        )

    index_pairs = find_leak_pairs(LeakCriteria())
    brute_force_pairs = find_leak_pairs(LeakCriteria(min_cosine=-np.inf))
    assert index_pairs <= brute_force_pairs <= {(i, i) for i in range(60)}
    assert (
        len(index_pairs) >= 0.95 * len(brute_force_pairs)
        and len(brute_force_pairs) >= 57
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "Which river flows through the old capital and then turns north towards the frozen sea?"
    paraphrase = "A river flows through the old town, bending north to a sea."
    texts = [
        f"Quiz: “{question.upper()}” Done.",
        f"{paraphrase} It is the Velmora.",
        paraphrase,
        "The Velmora.",
    ]
    docs = make_documents_df(
        spark, list(enumerate(texts + [generate_text(i, 30) for i in range(50)]))
    )
    items = [
        (7, question, "Velmora"),
        *((10 + i, generate_text(100 + i, 20), None) for i in range(3)),
    ]
    benchmark = create_small_df(
        spark, items, "item_id long, text string, solution string"
    )
    leaks = (
        find_leaks(docs, benchmark, "solution")
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
    )
    assert sorted((leak.doc_id, leak.item_id, leak.answer_found) for leak in leaks) == [
        (0, 7, False),
        (1, 7, True),
    ]
    assert [texts[0][leak.start : leak.end] for leak in leaks if leak.doc_id == 0] == [
        question.upper()[:-1]
    ]
    clean_df = drop_leaks(
        docs.withColumn("leaks", docs.doc_id),
        benchmark,
        "solution",
        LeakCriteria(part_bytes=300),
    )
    assert collect_sorted_rows(clean_df, "doc_id", "leaks") == [
        (i, i) for i in range(2, 54)
    ]


def test_flags_long_quotations_and_ignores_short_ones(spark):
    item = [f"term{i}" for i in range(100)]
    quotations = [" ".join(item[30 : 30 + num_words]) for num_words in (12, 13, 25)]
    texts = [
        f"{generate_text(i, 50)} {quotation} {generate_text(i, 50)}"
        for i, quotation in enumerate(quotations)
    ]
    texts += [generate_text(i, 1_000) for i in range(100)]
    benchmark = create_small_df(
        spark, [(0, " ".join(item))], "item_id long, text string"
    )
    leaks = find_leaks(
        make_documents_df(spark, list(enumerate(texts))), benchmark
    ).selectExpr("doc_id", "inline(leaks)")
    assert [
        texts[doc_id][start:end]
        for doc_id, _, start, end, *_ in collect_sorted_rows(leaks)
    ] == quotations[1:]


def test_detects_item_repeated_in_a_third_of_the_corpus(spark):
    item = generate_text(0, 20)
    docs = make_documents_df(
        spark,
        [
            (i, f"{generate_text(i, 40)} {item * (i % 3 == 0)} {generate_text(-i, 9)}")
            for i in range(1, 301)
        ],
    )
    clean_df = drop_leaks(
        docs,
        create_small_df(
            spark, [(0, item), (1, generate_text(999, 40))], "item_id long, text string"
        ),
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (i,) for i in range(1, 301) if i % 3
    ]


@pytest.mark.parametrize("contexts", [1, 300])
def test_detects_quotation_repeated_in_a_third_of_the_corpus(spark, contexts):
    item = [f"term{i}" for i in range(60)]
    contaminated_texts = [
        f"{generate_text(i, 40 + i % 16)} {' '.join(item[20:33])} {generate_text(-i, i % 9)}"
        for i in range(contexts)
    ]
    docs = make_documents_df(
        spark,
        [
            (i, generate_text(i, 60) if i % 3 else contaminated_texts[i % contexts])
            for i in range(300)
        ],
    )
    clean_df = drop_leaks(
        docs,
        create_small_df(
            spark,
            [(0, " ".join(item)), (1, generate_text(999, 40))],
            "item_id long, text string",
        ),
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (i,) for i in range(300) if i % 3
    ]


@pytest.mark.parametrize("contexts", [1, 900])
def test_paraphrase_overlap_is_independent_of_leak_frequency(spark, contexts):
    item = [f"term{i}" for i in range(40)]
    paraphrase = " ".join(
        "instead" if i % 10 in (2, 5, 8) else word for i, word in enumerate(item)
    )
    contaminated_texts = [
        f"{generate_text(i, 20 + i % 16)} {paraphrase} {generate_text(5_000 + i, 9)}"
        for i in range(contexts)
    ]
    benchmark = create_small_df(
        spark,
        [(0, " ".join(item)), (1, generate_text(999, 40))],
        "item_id long, text string",
    )

    def compute_overlaps(leak_interval: int) -> dict[int, float]:
        docs = make_documents_df(
            spark,
            [
                (
                    i,
                    (
                        generate_text(i, 60)
                        if i % leak_interval
                        else contaminated_texts[i % contexts]
                    ),
                )
                for i in range(900)
            ],
        )
        return dict(
            collect_sorted_rows(
                find_leaks(docs, benchmark).selectExpr(
                    "doc_id", "explode(leaks.overlap)"
                )
            )
        )

    assert compute_overlaps(3) == pytest.approx(
        dict.fromkeys(range(0, 900, 3), compute_overlaps(900)[0]), abs=0.005
    )


def test_duplicates_across_partitions_do_not_change_idf(spark):
    rows = [(i, generate_text(i, 60)) for i in range(50)]
    items = TokenizedTexts(pa.array([generate_text(0, 400)]))
    baseline = LatentIndex.fit(
        make_documents_df(spark, rows).coalesce(1), items, rank=4
    )
    with_duplicates = LatentIndex.fit(
        make_documents_df(spark, rows + rows[:2] * 40).repartition(4), items, rank=4
    )
    assert with_duplicates.idf.tolist() == baseline.idf.tolist()


@pytest.mark.parametrize("length", [5, 64, 150])
def test_batched_window_filter_matches_per_window_scoring(length):
    rng = np.random.default_rng(0)
    vocab_size = 2 * length
    width = length + 1
    item = BenchmarkItem(list(range(length)), 1, rng.uniform(1, 9, vocab_size))
    word_ids = rng.integers(vocab_size + 1, size=2_000)
    expected = [
        item.weight_shares(word_ids[start : start + width].tolist())[0] >= 0.4
        for start in range(1_000)
    ]
    assert (
        item.may_hold(word_ids, vocab_size, np.arange(1_000), width, 0.4).tolist()
        == expected
        and 0 < sum(expected) < 1_000
    )


def test_sketch_singular_values_match_dense_svd(spark):
    items = [generate_text(i, 40) for i in range(10)]
    texts = [generate_text(100 + i, 3 * i) for i in range(60)]
    vocabulary = sorted({word for item in items for word in item.split()})

    def count_terms(corpus: list[str]) -> np.ndarray:
        tokenized = [text.split() for text in corpus if text]
        starts = [
            (words, start)
            for words in tokenized
            for start in range(0, max(len(words) - STRIDE, 1), STRIDE)
        ]
        passages = [words[start : start + 2 * STRIDE] for words, start in starts]
        return np.array(
            [[passage.count(word) for word in vocabulary] for passage in passages]
        )

    matrices = [count_terms(texts), count_terms(items)]
    idf = np.log1p(sum(map(len, matrices)) / (np.vstack(matrices) > 0).sum(axis=0))
    energies = matrices[1] @ idf**2
    matrices[1] = matrices[1] * np.sqrt(energies.mean() / energies)[:, None]
    expected = np.linalg.svd(
        np.vstack([idf * matrix / np.sqrt(len(matrix)) for matrix in matrices]),
        compute_uv=False,
    )
    index = LatentIndex.fit(
        make_documents_df(spark, list(enumerate(texts))),
        TokenizedTexts(pa.array(items)),
        rank=12,
        passes=3,
    )
    assert index.singular_values[:10] == pytest.approx(expected[:10], rel=0.01)


@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=70),
    st.lists(st.integers(-1, 4), max_size=70),
)
def test_common_subsequence_matches_reference_lcs_length(words, window):
    positions = BenchmarkItem(words, 1, np.ones(5)).common_subsequence(window)
    subsequence = [window[position] for position in sorted(set(positions))]
    assert (
        len(subsequence)
        == reference_lcs_length(words, window)
        == reference_lcs_length(words, subsequence)
    )
