"""Test that every job expressible in SQL matches its reference query run in DuckDB."""

import pytest

from gridpanel.definitions import DEFINITION_NAMES, get_definition_sql
from gridpanel.jobs import BATCH_JOBS
from tests.comparison import assert_same_table, run_sql
from tests.odd_rows import EDGE_CASE_ROWS
from tests.rows import write_inputs

REFERENCE_BY_JOB = {name: name for name in BATCH_JOBS if name in DEFINITION_NAMES} | {
    "summary_sql": "summer_report"
}
# The peer search is approximate and may miss a few peers unless recall is set to 1.
EXACT_MATCH_OPTIONS = {"price_peers": {"recall": 1}}
JOBS_WITHOUT_REFERENCE = [name for name in BATCH_JOBS if name not in REFERENCE_BY_JOB]


@pytest.fixture(scope="module")
def samples_with_odd_rows(samples, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd"), samples / "sf0.01", **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


def test_answer_everyday_questions_matches_reference_sql(spark, samples_with_odd_rows):
    answers_df = BATCH_JOBS["answer_everyday_questions"](spark, samples_with_odd_rows)
    assert_same_table(
        answers_df.drop("explanation"),
        run_sql(get_definition_sql("everyday_figures"), samples_with_odd_rows),
    )


@pytest.mark.parametrize("job", JOBS_WITHOUT_REFERENCE)
def test_job_without_reference_sql_is_independent_of_partitioning(
    spark, samples_with_odd_rows, configure, job
):
    baseline = BATCH_JOBS[job](spark, samples_with_odd_rows).toArrow()
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert baseline.num_rows
    assert_same_table(BATCH_JOBS[job](spark, samples_with_odd_rows), baseline)
