"""Test the license scan against brute-force matching of blocks and templates. The texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridpanel.llm import licenses
from gridpanel.llm.license_templates import TEMPLATES, LicenseTemplate
from gridpanel.llm.licenses import block_stride, scan_licenses
from gridpanel.llm.queries import document_licenses
from gridpanel.llm.query_sql import DOCUMENT_LICENSES_SQL
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_text, run_sql, write_corpus


def test_document_licenses_matches_reference_sql_and_manual_counts(spark, odd_corpus):
    result_df = document_licenses(spark, odd_corpus)
    assert_same_table(result_df, run_sql(DOCUMENT_LICENSES_SQL, odd_corpus))
    assert collect_sorted_rows(result_df.where("doc_id IN (10000, 20000)")) == [
        (10_000, 0, 0, None, None, "", "", 0.0),
        (20_000, 12, 4, 0, 6, "apache,cc-by,mit", "apache,cc-by,mit", 0.0),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    word_lists = [rng.sample(vocabulary[:20], size) for size in (1, 3, 5, 5, 10, 15)]
    templates = [
        LicenseTemplate(f"t{i}", words[0], " ".join(words))
        for i, words in enumerate(word_lists)
    ]
    texts = [
        rng.choices(vocabulary, range(1, 31), k=rng.randrange(150)) for _ in range(60)
    ]
    expected = set()
    for doc_id, words in enumerate(texts):
        for template, template_words in zip(templates, word_lists):
            stride = block_stride(template)
            for start in range(0, max(len(words) - stride, 1), stride):
                block = words[start : start + 2 * stride]
                containment = len(set(block) & set(template_words)) / len(
                    template_words
                )
                if containment >= threshold:
                    label = template.label if template.marker in block else None
                    expected.add(
                        (doc_id, start, start + len(block) - 1, label, containment)
                    )
    docs = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    result_df = scan_licenses(docs, templates, threshold=threshold).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert (
        Counter(collect_sorted_rows(result_df)) == Counter(expected)
        and len({label for *_, label, _ in expected if label}) > 1
    )


def test_detects_notices_with_line_breaks_or_a_changed_word(spark):
    wrapped_notices = [
        template.text.upper().replace(" ", "\n * ") for template in TEMPLATES
    ]
    texts = [
        f"{generate_text(i, 50 + i)} {notice} {generate_text(i, 50)}"
        for i, notice in enumerate(wrapped_notices)
    ]
    texts += [
        "Distributed under the MIT license.",
        "Released under the Zlib license.",
        "All the rights of man.",
    ]
    result_df = scan_licenses(
        make_documents_df(spark, list(enumerate(texts)))
    ).selectExpr("doc_id", "notices.label")
    *notice_labels, reworded, unknown_license, unrelated = (
        labels for _, labels in collect_sorted_rows(result_df)
    )
    assert all(
        template.label in labels
        for template, labels in zip(TEMPLATES, notice_labels, strict=True)
    )
    assert (reworded, unknown_license, unrelated) == (["mit"], [None], [])


def test_blocks_above_threshold_are_scored_and_labeled_only_by_marker(spark, tmp_path):
    text_by_label = {template.label: template.text for template in TEMPLATES}
    removed_words = {
        "mit": "hereby",
        "bsd": "Redistribution",
        "isc": "fee",
        "unlicense": "unencumbered",
        "lgpl": "Lesser",
    }
    texts = [
        text_by_label[label].replace(word, "") for label, word in removed_words.items()
    ] + ["Released under the Zlib license"]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    result_df = document_licenses(spark, data_dir)
    matches = collect_sorted_rows(result_df.where("score >= 0.8"), "doc_id", "labels")
    assert matches == list(enumerate(["mit", "bsd", "isc", "unlicense", "gpl", ""]))
    assert_same_table(result_df, run_sql(DOCUMENT_LICENSES_SQL, data_dir))


def test_reads_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = make_documents_df(
        spark, [(1, "All rights reserved"), (2, "No notice")]
    ).withColumn("text", count_reads("text"))
    assert collect_sorted_rows(
        scan_licenses(docs).selectExpr("doc_id", "size(notices)")
    ) == [(1, 1), (2, 0)]
    assert read_count.value == 2


def test_non_matching_texts_contribute_to_vocabulary_order(spark, monkeypatch):
    vocabularies = []
    original_prefix_index = licenses._prefix_index

    def spy_prefix_index(templates, vocabulary, threshold):
        vocabularies.append(vocabulary)
        return original_prefix_index(templates, vocabulary, threshold)

    monkeypatch.setattr(licenses, "_prefix_index", spy_prefix_index)
    scan_licenses(
        make_documents_df(spark, list(enumerate(["a b b b b c", "a", "a c"]))),
        [LicenseTemplate("t", None, "a b c")],
    )
    assert vocabularies == [["b", "c", "a"]]


@pytest.mark.parametrize("name, named_by", [("kit", [0, 1]), ("café", [4])])
def test_matching_is_case_insensitive_for_ascii_only(spark, name, named_by):
    spellings = [
        "KIT",
        "é KIT",
        "\N{KELVIN SIGN}IT",
        "KİT",
        "CAFé",
        "CAFÉ",
        "kit\N{NO-BREAK SPACE}",
    ]
    docs = make_documents_df(
        spark,
        [(doc_id, f"{spelling} License") for doc_id, spelling in enumerate(spellings)],
    )
    result_df = scan_licenses(
        docs,
        [LicenseTemplate(name, None, f"{name} license")],
        {f"{name} license": name},
    )
    counts_df = result_df.selectExpr(
        "doc_id", "size(mentions) AS mentions", "size(notices) AS notices"
    )
    assert collect_sorted_rows(counts_df.where("mentions + notices > 0")) == [
        (doc_id, 1, 1) for doc_id in named_by
    ]


def test_preserves_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " -\n"),
        (4, "(MIT license)"),
        (4, "(MIT license)"),
        (None, "All rights reserved."),
    ]
    result_df = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(mentions)", "size(notices)"
    )
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 2, 1, 0),
        (4, 2, 1, 0),
        (None, 3, 0, 1),
    ]
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)
    assert scan_licenses(make_documents_df(spark, rows).limit(0)).isEmpty()
