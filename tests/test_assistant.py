"""Test SQL queries and natural-language questions. The questions and LLM responses are synthetic."""

import pytest

from gridpanel.assistant.findings import unpivot_result
from gridpanel.assistant.phrases import UnansweredQuestionError
from gridpanel.assistant.query import FailedQueryError, RefusedQueryError, run_query
from gridpanel.assistant.questions import answer_everyday_questions, ask
from gridpanel.plans.summary import read_summary
from gridpanel.storage.workspace import materialize
from tests.comparison import collect_sorted_rows
from tests.rows import generation, price, make_reading, write_inputs


@pytest.fixture(scope="module")
def summary(spark, tmp_path_factory):
    """Build a three-month summary of three gas states and one coal state whose prices and temperatures rise together."""
    base_prices = {"TX": 10, "CA": 20, "VA": 30, "WV": 40}
    months = ("2022-12", "2023-01", "2023-02")
    monthly_prices = [
        (state, month, base + i)
        for state, base in base_prices.items()
        for i, month in enumerate(months)
    ]
    data_dir = write_inputs(
        tmp_path_factory.mktemp("questions"),
        raw_prices=[
            price(state, month, str(value), sector)
            for state, month, value in monthly_prices
            for sector in ("ALL", "RES")
        ],
        raw_generation=[
            generation(state, month, "5", "COL" if state == "WV" else "NG")
            for state, month, _ in monthly_prices
        ],
        raw_weather=[
            make_reading(state, f"{month}-01", datatype, 2 * value - degrees_below_mean)
            for state, month, value in monthly_prices
            for datatype, degrees_below_mean in (("TAVG", 0), ("TMIN", 5))
        ],
    )
    return materialize(read_summary(spark, data_dir))


def test_query_allows_unicode_operators_comments_and_trailing_semicolon(summary):
    query = """WITH dear AS (SELECT * FROM state_month_summary WHERE price ≥ 40) -- note
              SELECT month FROM dear WHERE month ≠ 1;"""
    assert collect_sorted_rows(run_query(summary, query)) == [(2,), (12,)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "DROP VIEW state_month_summary",
        "SET spark.sql.shuffle.partitions=1",
        "SELECT 1; SELECT 2",
        "SELECT 1) SELECT 1) UNION (WITH other AS ((SELECT 1",
        "CREATE TABLE copied AS SELECT * FROM state_month_summary",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM one",
        "FROM state_month_summary INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT state",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.name')",
        "SELECT reflect /* it's */ ('java.lang.System', 'getProperty', 'user.name')",
        "SELECT r'\\', `reflect`('java.lang.System', 'getProperty', 'user.name')",
        "SELECT 1 AS `'`, /* /* */ ' */ reflect('java.lang.System', 'getProperty', 'user.name')",
        "SELECT TRANSFORM(state) USING 'cat' FROM state_month_summary",
        "SELECT '${{spark.master}}'",
    ],
)
def test_rejects_unsafe_or_invalid_sql_before_execution(spark, summary, tmp_path, text):
    with pytest.raises(RefusedQueryError):
        run_query(summary, text.format(folder=tmp_path))
    assert not any(tmp_path.iterdir()) and not spark.catalog.tableExists("copied")
    assert spark.conf.get("spark.sql.shuffle.partitions") != "1"


def test_allows_blocked_keywords_in_literals_and_comments(summary):
    query = r"""SELECT 'priced using' AS note, "reflect(", 'it\'s identifier(', count(*) /* using 'x' */
               FROM state_month_summary -- java_method("""
    assert collect_sorted_rows(run_query(summary, query)) == [
        ("priced using", "reflect(", "it's identifier(", 12)
    ]


def test_failed_query_reports_underlying_error(summary):
    with pytest.raises(FailedQueryError, match="price_of_tea"):
        run_query(summary, "SELECT price_of_tea FROM state_month_summary")


@pytest.mark.parametrize(
    ("question", "rows", "said", "chart"),
    [
        ("What did electricity cost in Texas in 2023?", 1, "is 11.50.", "none"),
        ("What was the price in West Virginia before 2023?", 1, "is 40.00.", "none"),
        (
            "Compare the residential price in CA and Virginia",
            2,
            "from 21.00 (CA) to 31.00 (VA)",
            "bar",
        ),
        (
            "How did prices change over time?",
            3,
            "from 25.00 (2022-12) to 27.00 (2023-2)",
            "line",
        ),
        (
            "Is temperature related to residential prices?",
            12,
            "1.00, strong and positive",
            "scatter",
        ),
        (
            "Is gas generation correlated with the price in each state?",
            3,
            "No correlation",
            "bar",
        ),
        (
            "How do prices compare by leading fuel in each year?",
            4,
            "compare them with care",
            "grouped_bar",
        ),
        ("Total coal generation between 2022 and 2023", 1, "is 15.00.", "none"),
        ("Top 2 prices", 2, "to 42.00 (WV, 2023-2)", "line"),
        ("What was the price in Ohio by year?", 0, "No rows match.", "none"),
    ],
)
def test_ask_returns_answer_and_chart_type(summary, question, rows, said, chart):
    findings = ask(summary, question).findings.first()
    assert (findings.row_count, findings.chart) == (rows, chart)
    assert said in findings.answer
    assert ("with care" in findings.answer) == ("with care" in said)


@pytest.mark.parametrize(
    ("question", "figures"),
    [
        ("What was the maximum price in 2023?", {None: 42}),
        ("What was the highest residential price in 2022?", {None: 40}),
        ("What was the average price in Texas in February 2023?", {None: 12}),
        ("What was the average price in Texas in July 2023?", {None: None}),
        ("Average price in all states except Texas", {None: 31}),
        ("Average price in TX and CA together, excluding January", {None: 16}),
        (
            "Compare residential and commercial prices in 2023",
            {"price_residential": 26.5, "price_commercial": None},
        ),
        ("Compare the price in 2022 and 2023", {"2022": 25, "2023": 26.5}),
        (
            "What are the top 5 states by residential price?",
            {"WV": 41, "VA": 31, "CA": 21, "TX": 11},
        ),
        ("Bottom 2 states by average price since February 2023", {"TX": 12, "CA": 22}),
        ("Which state had the lowest temperature?", {"TX": 15}),
        ("Which year had the most gas generation?", {"2023": 30}),
        ("Which month was the most expensive in California?", {"CA, 2023-2": 22}),
        (
            "Which months had a price of at least 41?",
            {"WV, 2023-1": 41, "WV, 2023-2": 42},
        ),
        ("How many months had a price above 20?", {None: 8}),
        ("How many states had a price below 30.5?", {None: 3}),
        ("Average price when the temperature was over 80", {None: 41.5}),
        ("How much coal power in winter 2023?", {None: 15}),
        ("When was the price lowest in Virginia?", {"VA, 2022-12": 30}),
        ("Highest average temperature in Q1 2023", {None: 84}),
        ("How many months had a price between 11 and 20 cents?", {None: 3}),
        ("Top two states by price in 2023-01", {"WV": 41, "VA": 31}),
        ("How did the price change in 2023?", {"2023-1": 26, "2023-2": 27}),
        ("Minimum price from January to March 2023", {None: 11}),
        ("Total gas generation from December 2022 to January 2023", {None: 30}),
    ],
)
def test_common_questions_return_expected_values(summary, question, figures):
    assert dict(unpivot_result(ask(summary, question).result).collect()) == figures


@pytest.mark.parametrize(
    ("question", "cause"),
    [
        ("", "Name a measure"),
        ("Who runs the grid in Texas?", "Name a measure"),
        ("What is the average price in USD?", "no place called USD"),
        ("Average price during blackouts?", "about: blackouts"),
        ("Median price on weekends", "about: median weekends"),
        ("Average price above 20%", "about: %"),
        ("Average gas price", "no measure 'gas price'"),
        ("What was the price change between 2021 and 2023?", "about: change"),
        ("What is the cheapest state?", "about: state"),
        ("How many months had a price above 20 degrees?", "not measured in degrees"),
        ("Highest average price", "states, years or months"),
        ("How many states had an average price above 20?", "single months"),
        ("Top 3 states by price in each year", "within groups"),
        ("Compare summer and winter prices", "can be compared"),
        ("Are price, temperature and coal related?", "exactly two"),
    ],
)
def test_unsupported_question_raises_instead_of_returning_partial_answer(
    summary, question, cause
):
    with pytest.raises(UnansweredQuestionError, match=cause):
        ask(summary, question)


def test_rejected_and_failed_questions_do_not_abort_batch(spark, inputs):
    responses = {
        "First?": "SELECT price / 0 FROM state_month_summary",
        "Second?": "REFUSED: No outages are recorded.",
        "Fourth?": "SELECT state, price FROM state_month_summary",
    }
    data_dir = inputs(raw_prices=[price("TX", "2023-01", "9")])
    questions = ["First?", "Second?", "Third?", "Fourth?"]
    answers = collect_sorted_rows(
        answer_everyday_questions(
            spark, data_dir, questions, lambda prompt: responses[prompt.split()[-1]]
        )
    )
    assert [row[:4] for row in answers] == [
        *((question_id, None, None, True) for question_id in (1, 2, 3)),
        (4, "TX", 9, False),
    ]
    assert (
        "DIVIDE_BY_ZERO" in answers[0][4]
        and "No outages" in answers[1][4]
        and responses["Fourth?"] in answers[3][4]
    )


def test_llm_prompt_includes_schema_and_generated_sql_is_validated(summary):
    def fake_complete(prompt: str) -> str:
        assert (
            "price_residential" in prompt
            and "cents per kWh" in prompt
            and prompt.endswith("How many?")
        )
        return "Here it is:\n```sql\nSELECT count(*) AS months FROM state_month_summary WHERE year ≥ 2023\n```"

    assert collect_sorted_rows(ask(summary, "How many?", fake_complete).result) == [
        (8,)
    ]
    with pytest.raises(RefusedQueryError):
        ask(summary, "Tidy up", lambda _: "DROP TABLE state_month_summary")
