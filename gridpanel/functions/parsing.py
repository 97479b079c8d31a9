"""Parse feed strings into decimals, periods and dates. Invalid input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are too lenient for the feeds (non-ASCII digits, '2023-1'), so validate the format first.
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
PERIOD_PATTERN = r"^(?!0000)\d\d\d\d-(?:0[1-9]|1[0-2])\z"


def parse_decimal(col_name: str, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if it is non-numeric or overflows the type."""
    # Range-check scientific notation as a double first: even try_cast throws on values such as 1e-999999999.
    return F.expr(rf"""
        CASE WHEN {col_name} RLIKE r'^ *{_DIGITS} *\z' THEN try_cast({col_name} AS {decimal_type})
             WHEN {col_name} RLIKE r'^ *{_DIGITS}[eE][+-]?[0-9]++ *\z' THEN
                 CASE WHEN abs(try_cast({col_name} AS double)) < 1e-20 THEN cast(0 AS {decimal_type})
                      WHEN abs(try_cast({col_name} AS double)) < 1e38 THEN try_cast({col_name} AS {decimal_type}) END
        END""")


def parse_period(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM`` string into the first day of that month."""
    return F.expr(
        f"CASE WHEN {col_name} RLIKE r'{PERIOD_PATTERN}' THEN try_cast({col_name} AS date) END"
    )


def parse_day(col_name: str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` into a date, ignoring any trailing time or time zone."""
    # Fast path: detect the feed's usual format by its separators to avoid running the regex on the largest table.
    return F.expr(rf"""
        CASE WHEN {col_name} < '0001' THEN NULL
             WHEN instr({col_name}, '-') = 5 AND instr({col_name}, 'T') = 11 AND NOT contains({col_name}, ' ')
                 THEN try_cast({col_name} AS date)
             WHEN {col_name} RLIKE r'^\d\d\d\d-\d\d-\d\d' THEN try_cast(left({col_name}, 10) AS date)
        END""")


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so that each is evaluated only once per row.

    Predicate pushdown inlines an expression into every downstream filter on its result, which would parse
    the same string three or four times. A generator prevents this, while filters on other columns are
    still pushed down to the scan.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def require_parsed(parsed: Column, source_col: str) -> Column:
    """Return the parsed value, or raise an error quoting the input if parsing failed. Null input stays null."""
    message = F.concat(
        F.lit(f"Cannot read {source_col} '"), F.col(source_col), F.lit("'")
    )
    return F.coalesce(
        parsed, F.when(F.col(source_col).isNotNull(), F.raise_error(message))
    )
