"""Answer natural-language questions: generate SQL, run it, summarize the result and choose a chart."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.assistant.findings import findings, unpivot_result
from gridpanel.assistant.query import FailedQueryError, run_query
from gridpanel.assistant.writers import (
    LanguageModel,
    generate_sql_from_keywords,
    generate_sql_with_model,
)
from gridpanel.concurrency import run_concurrently
from gridpanel.operators.joins import union_all
from gridpanel.plans.summary import read_summary
from gridpanel.storage.workspace import create_small_df, materialize, create_empty_df

STANDARD_QUESTIONS = (
    "What was the average electricity price by state in 2024?",
    "Are temperature and residential prices related?",
    "How did the industrial price change over time?",
    "How do prices compare by leading fuel in each year?",
)
INFORMAL_QUESTIONS = (
    "Maximum price in 2023?",
    "Average price in QB in July 2023?",
    "Lowest temperature in summer 2023?",
    "How many months had a price above 20?",
    "Total wind generation in all states except QB?",
    "Top 5 states by average residential price?",
    "Compare average residential, commercial and industrial prices.",
    "Average price by year?",
    "Average price during blackouts?",
)

_ANSWERS_SCHEMA = "question_number int, label string, value double, refused boolean, explanation string"


@dataclass(frozen=True)
class Answer:
    """The SQL generated for a question, its full result, and a single row of findings."""

    sql: str
    result: DataFrame
    findings: DataFrame


def ask(
    summary: DataFrame, question: str, model: LanguageModel | None = None
) -> Answer:
    """Answer a question about the summary, generating SQL with ``model`` if given, otherwise by phrase matching."""
    if model:
        sql = generate_sql_with_model(question, model)
    else:
        sql = generate_sql_from_keywords(
            question, lambda code: not summary.where(F.col("state") == code).isEmpty()
        )
    try:
        result_df = materialize(run_query(summary, sql))
    except PySparkException as error:
        raise FailedQueryError(f"The query failed: {error.getMessage()}") from error
    return Answer(
        sql,
        result_df,
        findings(result_df).select(
            F.lit(question).alias("question"), F.lit(sql).alias("sql"), "*"
        ),
    )


def answer_question(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = STANDARD_QUESTIONS,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return one row per question with its generated SQL, text answer and recommended chart."""
    summary_df = materialize(read_summary(spark, data_dir))
    answers = run_concurrently(
        spark, *(partial(ask, summary_df, question, model) for question in questions)
    )
    return union_all(answer.findings for answer in answers)


def answer_everyday_questions(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = INFORMAL_QUESTIONS,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return the exact values that answer each question, with an explanation and the executed SQL.

    Each question has one row per ``label``: the state, year or measure a value belongs to, or null for a single
    value. A question that cannot be answered, or whose query fails, gets one ``refused`` row with the reason.
    """
    summary_df = materialize(read_summary(spark, data_dir))

    def build_answer_rows(question_number: int, question: str) -> DataFrame:
        try:
            answer = ask(summary_df, question, model)
            explanation = f"{answer.findings.first().answer} SQL: {answer.sql}"
        except Exception as error:
            # A model client can raise any exception, and one failed question must not block the others.
            return create_small_df(
                spark,
                [(question_number, None, None, True, f"Not answered. {error}")],
                _ANSWERS_SCHEMA,
            )
        return unpivot_result(answer.result).select(
            F.lit(question_number), "*", F.lit(False), F.lit(explanation)
        )

    empty_df = create_empty_df(spark, _ANSWERS_SCHEMA)
    answer_dfs = run_concurrently(
        spark,
        *(
            partial(build_answer_rows, *numbered_question)
            for numbered_question in enumerate(questions, 1)
        ),
    )
    return union_all([empty_df, *(df.toDF(*empty_df.columns) for df in answer_dfs)])
