"""Corpus fixtures: the smallest sample corpus plus synthetic edge-case rows, and an empty corpus."""

import pytest
from hypothesis import settings

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, write_corpus

settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_corpus(samples, tmp_path_factory) -> str:
    duplicate_html = "<p>Same\r\n\r\npage"
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        samples / "sf0.001",
        documents=[
            *EDGE_CASE_DOCUMENTS,
            (
                20_000,
                "CC by cc BY: MIT\nlicense; Apache-License, mİt license, GNU general",
            ),
            (
                20_001,
                f"{generate_text(6, 30_000)} {generate_text(5, 30)} Released under the MIT License.",
            ),
        ],
        labels=[(None, 1), (10_000, 0), (10_001, None), (-7, 0), (-7, 0), (99_999, 1)],
        benchmark=[
            (None, generate_text(4, 30)),
            (900, None),
            (901, ""),
            (902, "one"),
            *[(903, generate_text(5, 30))] * 2,
        ],
        embeddings=[
            *[(vec_id, [0.5] * 64) for vec_id in range(1_000, 1_008)],
            (1_000, [0.5] * 64),
            (None, [1.0] * 64),
            (-50, [0.0] * 64),
            (1_050, None),
            *[
                (1_100 + 50 * i, [9.0] * 63 + [invalid])
                for i, invalid in enumerate([None, float("nan"), -float("inf")])
            ],
        ],
        pages=[
            (1_000, None, None),
            (1_001, "", ""),
            (1_002, "http://example.org/a b\r\nWARC-Type: x?é=1", duplicate_html),
            *[(999, "http://example.org/", duplicate_html)] * 2,
            (None, "http://example.org/", duplicate_html),
            (None, None, "alone"),
            (1_003, "not a url", "<p>" + generate_text(1, 400_000)),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
