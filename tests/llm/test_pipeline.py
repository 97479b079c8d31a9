"""Test the pipeline end to end, and every job on empty input tables."""

import pytest

import corpus_pipeline
from gridpanel.llm import queries
from gridpanel.llm.simhash import find_near_duplicates
from gridpanel.storage.workspace import materialize

JOBS = [
    queries.packed_documents,
    queries.benchmark_leaks,
    queries.document_licenses,
    queries.document_shards,
    queries.near_duplicate_groups,
    queries.nearest_vectors,
    queries.archived_pages,
    queries.page_texts,
    queries.document_token_counts,
    queries.document_toxicity,
    corpus_pipeline.run,
]


def collect_doc_ids(df) -> set:
    return {row.doc_id for row in df.select("doc_id").collect()}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_pipeline_drops_flagged_documents_at_each_stage_and_packs_the_rest(
    spark, odd_corpus
):
    stage_dfs = [queries.read_table(spark, odd_corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], odd_corpus)))
        assert (
            stage_dfs[-1].dtypes == stage_dfs[0].dtypes
            and stage_dfs[-1].count() < stage_dfs[-2].count()
        )
    raw_df, non_toxic_df, deduped_df, clean_df = stage_dfs

    assert collect_doc_ids(non_toxic_df) == collect_doc_ids(
        queries.document_toxicity(spark, odd_corpus).where("predicted = 0")
    )
    canonical_df = (
        find_near_duplicates(non_toxic_df).where("doc_id <=> component_id").distinct()
    )
    assert (
        collect_doc_ids(deduped_df) == collect_doc_ids(canonical_df)
        and deduped_df.count() == canonical_df.count()
    )
    assert collect_doc_ids(clean_df) == collect_doc_ids(deduped_df) - collect_doc_ids(
        queries.benchmark_leaks(spark, odd_corpus).where("contaminated")
    )
    assert (
        collect_doc_ids(corpus_pipeline.run(spark, odd_corpus))
        == collect_doc_ids(clean_df)
        < collect_doc_ids(raw_df)
    )
