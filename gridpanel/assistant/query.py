"""Validate and run a single SQL query, from a caller or a language model, against the summary table.

Validation rejects statements that would modify data. It is not a sandbox: a query can read whatever the session can.
"""

import re

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from gridpanel.plans.summary import add_column_comments, read_summary
from gridpanel.sources.stored import SUMMARY_TABLE

SUMMER_REPORT_SQL = f"""
SELECT state, year, COUNT(*) AS months, MAX(price_residential) AS top_residential_price,
       MAX(highest_temp_f) AS hottest_f, SUM(generation_wind) AS wind_generation
FROM {SUMMARY_TABLE}
WHERE year ≥ 2021 AND month ≥ 6 AND month ≤ 8 AND price ≠ 0
GROUP BY state, year
"""

# Maps Unicode comparison symbols to their SQL operators.
_OPERATOR_TRANSLATION = str.maketrans({"≥": ">=", "≤": "<=", "≠": "!="})

# Constructs that could execute arbitrary code: reflection and script transforms.
_UNSAFE_SQL_PATTERN = re.compile(
    r"""\b(?:try_reflect|reflect|java_method|identifier)`?\s*(?:\(|/\*|--) | \busing\s*(?:r?['"]|/\*|--)""",
    re.IGNORECASE | re.VERBOSE,
)
# String literals and comments. After an ambiguous token, such as a nested comment, the rest is treated as code.
_LITERAL_OR_COMMENT_PATTERN = re.compile(
    r"""(?P<literal> '(?:[^'\\]|\\[^'])*+' | "(?:[^"\\]|\\[^"])*+"
                   | (?<![rR])'(?:[^'\\]|\\.)*+' )
      | (?P<comment> --(?:\\\n|[^\r\n])*+ | /\*(?!\+)(?:(?!/\*|\*/).)*+\*/ )
      | `[^`]*+` | (?:['"]|/\*).*""",
    re.DOTALL | re.VERBOSE,
)


class RefusedQueryError(ValueError):
    """Raised when the SQL is not a single permitted query. Nothing was executed."""


class FailedQueryError(RuntimeError):
    """Raised when a query parses but Spark cannot analyze or execute it."""


def run_query(summary_df: DataFrame, text: str) -> DataFrame:
    """The result of one SQL query over the summary, which is offered as ``state_month_summary``."""
    spark = summary_df.sparkSession
    query = text.translate(_OPERATOR_TRANSLATION).strip().rstrip("; \t\r\n")
    masked_query = _LITERAL_OR_COMMENT_PATTERN.sub(
        lambda text: (
            "''" if text["literal"] else " " if text["comment"] else text.group()
        ),
        query,
    )
    # Spark performs variable substitution before parsing, so it also applies inside literals.
    if unsafe_match := _UNSAFE_SQL_PATTERN.search(masked_query) or re.search(
        r"\$\{", query
    ):
        raise RefusedQueryError(f"A query may not use {unsafe_match.group()!r}.")
    add_column_comments(summary_df).createOrReplaceTempView(SUMMARY_TABLE)
    try:
        # Spark executes commands eagerly, so validate the SQL inside a CTE, where the grammar only allows a query.
        spark.sql(f"SELECT * FROM (WITH checked AS (\n{query}\n) SELECT 1)")
        return spark.sql(query)
    except ParseException as error:
        raise RefusedQueryError(
            f"Only a single query is accepted: {error.getMessage()}"
        ) from error
    except PySparkException as error:
        raise FailedQueryError(f"The query failed: {error.getMessage()}") from error


def summary_sql(
    spark: SparkSession, data_dir: str, text: str = SUMMER_REPORT_SQL
) -> DataFrame:
    """Run a SQL query against the summary. Defaults to a summer report per state and year."""
    return run_query(read_summary(spark, data_dir), text)
