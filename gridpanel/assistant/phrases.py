"""Parse natural-language questions by phrase matching. Questions with any unrecognized word are rejected."""

import re
from dataclasses import dataclass
from itertools import pairwise

from gridpanel.schemas import FUELS, GENERATION_MEASURES, MEASURES, SECTOR_COLUMNS
from gridpanel.sources.stations import US_STATES


class UnansweredQuestionError(ValueError):
    """Raised when a question cannot be answered as phrased. The message gives the reason."""


@dataclass(frozen=True)
class ParsedQuestion:
    """The query components extracted from a question.

    ``figures`` lists the aggregates to apply to each measure ("avg", "sum", "max" or "min"), or holds exactly one of
    "months" or "states" (counts), "corr" or "rows" (unaggregated monthly rows). ``first`` is the row limit, applied
    after sorting in ``direction``.
    """

    measures: list[str]
    figures: list[str]
    groups: list[str]
    conditions: list[str]
    places: list[str]
    first: int | None
    direction: str


# Natural-language aliases for each measure. Earlier patterns take precedence.
_MEASURE_PATTERNS = {
    **{
        name: rf"{name.removeprefix('price_')}(?: (?:price|rate|cost)s?)?"
        for name in SECTOR_COLUMNS.values()
    },
    "price_other": r"other (?:sector )?(?:price|rate)s?",
    "days_with_snow": r"snowy? days|days with snow",
    "days_with_precipitation": r"(?:wet|rainy) days|days with (?:rain|precipitation)",
    "total_snowfall_inches": r"snow(?:fall)?",
    "total_precipitation_inches": r"rain(?:fall)?|precipitation",
    "avg_wind_speed_mph": r"wind speeds?",
    "avg_temp_max_f": r"daily highs?(?: temperatures?)?",
    "avg_temp_min_f": r"daily lows?(?: temperatures?)?",
    "highest_temp_f": r"(?<=highest )temperatures?",
    "lowest_temp_f": r"(?<=lowest )temperatures?",
    "avg_temp_f": r"temperatures?",
    **{
        f"generation_{fuel}": fuel.replace("natural_", "(?:natural )?")
        + "(?: generation| power)?"
        for fuel in FUELS
    },
    "price": r"(?:overall )?(?:price|rate|cost)s?",
}
_ADDITIVE_MEASURES = {
    *GENERATION_MEASURES,
    *(name for name in MEASURES if name.startswith(("total_", "days_"))),
}
_UNIT_PATTERNS = {
    "price": r"cents(?: per kwh)?",
    "temp": r"degrees(?: fahrenheit| f)?",
    "inches": "inch(?:es)?",
    "mph": "mph",
    "generation": "thousand mwh",
}
_NUMBER_WORDS = "one two three four five six seven eight nine ten".split()
_MONTH_NAMES = "january february march april may june july august september october november december".split()
# Normalization rules, applied in this order.
_SYNONYMS = {
    **{word: str(number) for number, word in enumerate(_NUMBER_WORDS, 1)},
    **{name[:3]: name for name in _MONTH_NAMES},
    **{
        rf"([0-9]{{4}})-{number:02d}": rf"{name} \1"
        for number, name in enumerate(_MONTH_NAMES, 1)
    },
    r"electricity ": "",
    r"most expensive": "highest price",
    r"cheapest|least expensive": "lowest price",
    r"(?:hottest|warmest)(?: temperature)?": "highest temperature",
    r"coldest(?: temperature)?": "lowest temperature",
    r"wettest": "highest precipitation",
    r"snowiest": "highest snowfall",
    r"windiest": "highest wind speed",
    r"maximum|max|largest|greatest|peak": "highest",
    r"minimum|min|smallest": "lowest",
    r"mean": "average",
    r"(average|highest|lowest) monthly": r"\1",
    r"(highest|lowest) and (highest|lowest) (temperatures?)": r"\1 \3 and \2 \3",
    r"^when": "which month",
    r"((?:by|per) (?:state|year|month)) and (state|year|month)": r"\1 by \2",
}
_AGGREGATE_PATTERNS = {
    "avg": "average",
    "sum": "total|sum",
    "max": "highest",
    "min": "lowest",
}
_COMPARISON_OPERATORS = {
    **dict.fromkeys(["above", "over", "more than", "higher than", "greater than"], ">"),
    **dict.fromkeys(["below", "under", "less than", "lower than"], "<"),
    "at least": ">=",
    "at most": "<=",
}
_GROUP_BY_PATTERNS = {
    ("year", "month"): r"(?:by|per|each|every) month|over time|trend",
    ("year",): r"(?:by|per|each|every) year",
    ("state",): r"(?:by|per|each|every) state",
    (
        "generation_profile",
    ): r"(?:by|per|each) (?:leading fuel|main fuel|generation profile)",
}
# Winter starts in December of the previous year, represented as month 0.
_MONTHS = {
    **{name: (number,) for number, name in enumerate(_MONTH_NAMES, 1)},
    **{
        "winter": (0, 1, 2),
        "spring": (3, 4, 5),
        "summer": (6, 7, 8),
        "autumn": (9, 10, 11),
        "fall": (9, 10, 11),
    },
    **{
        f"q{quarter}": tuple(range(3 * quarter - 2, 3 * quarter + 1))
        for quarter in range(1, 5)
    },
}
_STOP_WORDS = frozenset(
    "a across all an and are at been between by did do does during electricity ever fell for give had has have how "
    "in is it list me of on please recorded s show tell that the there to was were what when with".split()
)

_AMBIGUOUS_RANKING_MESSAGE = "Say whether states, years or months are to be ranked, or ask for one figure at a time."

_STATE_CODES = {name.lower(): code for code, name, _ in US_STATES}
_PLACE_OR_WORD_PATTERN = re.compile(
    rf"\b(?:(?i:({'|'.join(_STATE_CODES)}))|([A-Z]{{2,}})|\w+)\b"
)
_LIST_SEPARATOR = r"(?:,? and |,? or |, | (?:vs|versus) )"
_YEAR = r"(?:19|20)\d\d"
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_YEARS = rf"{_YEAR}(?:{_LIST_SEPARATOR}{_YEAR})*"
_PLACES = rf"@\w+(?:{_LIST_SEPARATOR}@\w+)*"
_PERIODS = rf"{_MONTH}(?:(?:{_LIST_SEPARATOR}| to | through ){_MONTH})*(?: (?:of |in )?{_YEARS})?|{_YEARS}"
_DATE = rf"(?:{_MONTH} (?:of )?)?{_YEAR}"
_NUMBER = r"-?[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?"
_EXCEPT = r"(?:except|excluding|other than|outside|but not|not)(?: for| in| of)?"


class _PhraseConsumer:
    """Consume phrases from a normalized question (lowercased, with places replaced by ``@CODE``)."""

    def __init__(self, question: str):
        def normalize_token(match: re.Match) -> str:
            code = _STATE_CODES[match[1].lower()] if match[1] else match[2]
            return f"@{code}" if code else match[0].lower()

        self._rest = _PLACE_OR_WORD_PATTERN.sub(
            normalize_token, " ".join(question.split())
        )
        for pattern, replacement in _SYNONYMS.items():
            self._rest = re.sub(rf"\b(?:{pattern})\b", replacement, self._rest)
        self.text = self._rest

    def find(self, pattern: str) -> list[re.Match]:
        return list(re.finditer(rf"(?<![\w@])(?:{pattern})(?!\w)", self._rest))

    def take(self, pattern: str) -> list[re.Match]:
        matches = self.find(pattern)
        for match in matches:
            self._rest = (
                self._rest[: match.start()]
                + " " * len(match[0])
                + self._rest[match.end() :]
            )
        return matches

    def unused(self) -> list[str]:
        return [
            word
            for word in re.findall(r"\w+|[^\w\s.,;:?!'’-]", self._rest)
            if word not in _STOP_WORDS
        ]


def parse_question(question: str) -> ParsedQuestion:
    """Parse a question. Raises ``UnansweredQuestionError`` if any part of it is unrecognized or ambiguous."""
    consumer = _PhraseConsumer(question)
    thresholds = _extract_thresholds(consumer)
    top_n_matches = consumer.take(
        r"(top|bottom) ([0-9]{1,9})(?: (state|year|month)s?)?"
    )
    conditions, implied_groups, places = _extract_filters(consumer)
    which_matches = consumer.take(r"(?:which|what) (state|year|month)(s?)")
    groups = [
        name
        for names, pattern in _GROUP_BY_PATTERNS.items()
        if consumer.take(pattern)
        for name in names
    ]
    if (
        consumer.text.startswith("how")
        and consumer.take("changed?")
        and "year" not in groups
    ):
        groups += ["year", "month"]
    count_targets = [
        match[1] for match in consumer.take(r"(?:how many|number of) (months|states)")
    ]
    amount_matches = consumer.take("how much|how many")
    correlation_matches = consumer.take(r"correlat\w+|related|relation(?:ship)?")
    comparison_matches = consumer.take(r"compare[ds]?|comparison|versus|vs")
    combine_matches = consumer.take("combined|together")
    superlatives = [match[0] for match in consumer.take("most|least")]
    consumer.take("(?:all|across) states|state of")
    requested_measures, measure_filters = _extract_measures(
        consumer, thresholds, paired=bool(correlation_matches or comparison_matches)
    )
    measures = requested_measures or list(
        dict.fromkeys(name for name, _ in measure_filters)
    )
    aggregates = [
        aggregate
        for aggregate, pattern in _AGGREGATE_PATTERNS.items()
        if consumer.take(pattern)
    ]
    _require(
        not consumer.unused(),
        f"The summary cannot tell anything about: {' '.join(consumer.unused())}.",
    )
    _require(
        len(count_targets + top_n_matches + which_matches) + bool(correlation_matches)
        <= 1,
        "Ask for one count, correlation or ranking at a time.",
    )

    min_max_aggs = [
        aggregate for aggregate in aggregates if aggregate in ("max", "min")
    ]
    sum_avg_aggs = [
        aggregate for aggregate in aggregates if aggregate not in min_max_aggs
    ]
    default_aggs = [
        (
            "sum"
            if (amount_matches or superlatives)
            and _ADDITIVE_MEASURES.issuperset(measures)
            else "avg"
        )
    ]
    ascending = (
        "min" in min_max_aggs
        or "least" in superlatives
        or (top_n_matches and top_n_matches[0][1] == "bottom")
    )
    limit = None
    if count_targets:
        _require(
            not requested_measures,
            "A count needs a threshold for each measure, such as 'a price above 20'.",
        )
        _require(
            _aggregates_name_monthly_measures(aggregates, measures),
            "Thresholds apply to single months, not to means or totals.",
        )
        aggregates = count_targets
    elif correlation_matches:
        _require(len(measures) == 2, "A correlation needs exactly two measures.")
        _require(
            _aggregates_name_monthly_measures(aggregates, measures),
            "Correlations are between single months' values.",
        )
        aggregates = ["corr"]
    elif which_matches and which_matches[0][2]:
        _require(
            not requested_measures and not aggregates and not groups,
            "Say how many, as in 'top 5 states'.",
        )
        aggregates, implied_groups = ["rows"], []
    elif top_n_matches or which_matches:
        grain, limit = (
            (top_n_matches[0][3], int(top_n_matches[0][2]))
            if top_n_matches
            else (which_matches[0][1], 1)
        )
        _require(
            top_n_matches or min_max_aggs or superlatives,
            "Say whether the highest or the lowest is meant.",
        )
        _require(
            len(measures) == 1 and max(len(sum_avg_aggs), len(min_max_aggs)) < 2,
            "A ranking goes by one figure.",
        )
        _require(not groups, "Rankings within groups need SQL.")
        if grain in ("state", "year"):
            aggregates, implied_groups = sum_avg_aggs or min_max_aggs or default_aggs, [
                grain
            ]
        else:
            aggregates, implied_groups = sum_avg_aggs or ["rows"], (
                ["year", "month"] if sum_avg_aggs else []
            )
    else:
        is_measure_name = re.search(
            "est (?:average|total) ", consumer.text
        ) and _aggregates_name_monthly_measures(sum_avg_aggs, measures)
        _require(
            not (min_max_aggs and sum_avg_aggs)
            or (is_measure_name and len(measures) == 1),
            _AMBIGUOUS_RANKING_MESSAGE,
        )
        aggregates, implied_groups = min_max_aggs or sum_avg_aggs or default_aggs, (
            [] if combine_matches else implied_groups
        )
    groups = list(dict.fromkeys(groups + implied_groups))
    _require(limit is not None or not superlatives, _AMBIGUOUS_RANKING_MESSAGE)
    _require(
        groups or len(measures) > 1 or not comparison_matches,
        "Only measures, states and years can be compared.",
    )
    conditions += map(" ".join, measure_filters)
    return ParsedQuestion(
        measures,
        aggregates,
        groups,
        conditions,
        places,
        limit,
        "ASC" if ascending else "DESC",
    )


def _extract_thresholds(consumer: _PhraseConsumer) -> list[tuple[re.Match, str]]:
    """Extract thresholds such as "above 20 cents", each with its SQL predicate.

    A year after "over" or "between" is treated as a period, not a threshold.
    """
    unit_pattern = f"(?: (?P<unit>{'|'.join(_UNIT_PATTERNS.values())}))?"
    range_matches = consumer.take(
        rf"between (?!{_YEAR}\b)({_NUMBER}) and ({_NUMBER}){unit_pattern}"
    )
    bound_matches = consumer.take(
        rf"(?!over {_YEAR}\b)({'|'.join(_COMPARISON_OPERATORS)}) ({_NUMBER}){unit_pattern}"
    )
    thresholds = [
        (match, f"BETWEEN {match[1]} AND {match[2]}") for match in range_matches
    ]
    thresholds += [
        (match, f"{_COMPARISON_OPERATORS[match[1]]} {match[2]}")
        for match in bound_matches
    ]
    return [(match, predicate.replace(",", "")) for match, predicate in thresholds]


def _extract_measures(
    consumer: _PhraseConsumer, thresholds: list, paired: bool
) -> tuple[list[str], list[tuple[str, str]]]:
    """Return the requested measures, and a (measure, SQL predicate) pair for each threshold that follows a measure.

    Requested measures must form a list or, if ``paired``, may be joined by "to" or "with". This prevents "gas price"
    from being parsed as two measures.
    """
    patterns = [
        *((name, name) for name in MEASURES if "_" in name),
        *_MEASURE_PATTERNS.items(),
    ]
    mentions = sorted(
        (*match.span(), name)
        for name, pattern in patterns
        for match in consumer.take(pattern)
    )
    _require(mentions, f"Name a measure of: {', '.join(MEASURES)}.")
    requested_mentions, measure_filters = list(mentions), []
    for match, predicate in thresholds:
        preceding_mentions = [
            mention for mention in mentions if mention[0] < match.start()
        ]
        _require(preceding_mentions, f"Name the measure before '{match[0]}'.")
        *_, name = preceding_mentions[-1]
        unit_pattern = "|".join(
            ["", *(unit for keyword, unit in _UNIT_PATTERNS.items() if keyword in name)]
        )
        _require(
            re.fullmatch(unit_pattern, match["unit"] or ""),
            f"{name} is not measured in {match['unit']}.",
        )
        requested_mentions = [
            mention
            for mention in requested_mentions
            if mention != preceding_mentions[-1]
        ]
        measure_filters.append((name, predicate))
    for (start, end, _), (next_start, next_end, _) in pairwise(requested_mentions):
        separator_match = re.search(
            rf",|\b(?:and|versus|vs{'|to|with' * paired})\b",
            consumer.text[end:next_start],
        )
        _require(
            separator_match,
            f"The summary has no measure '{consumer.text[start:next_end]}'.",
        )
    return list(dict.fromkeys(name for *_, name in requested_mentions)), measure_filters


def _require(condition: object, message: str) -> None:
    if not condition:
        raise UnansweredQuestionError(message)


def _aggregates_name_monthly_measures(
    aggregates: list[str], measures: list[str]
) -> bool:
    """Check whether every aggregate keyword is just part of a monthly measure's name, as in "average temperature"."""
    prefixes = {"avg": "avg_", "sum": "total_", "max": "highest_", "min": "lowest_"}
    return all(
        any(name.startswith(prefixes[aggregate]) for name in measures)
        for aggregate in aggregates
    )


def _extract_filters(
    consumer: _PhraseConsumer,
) -> tuple[list[str], list[str], list[str]]:
    """Return the place and time filters, the grouping implied by listing several values, and all place codes."""

    def extract_codes(matches: list[re.Match]) -> list[str]:
        return list(
            dict.fromkeys(
                code for match in matches for code in re.findall(r"@(\w+)", match[0])
            )
        )

    excluded = extract_codes(consumer.take(f"{_EXCEPT} {_PLACES}"))
    included = extract_codes(consumer.take(_PLACES))
    codes_by_operator = {"NOT IN": excluded, "IN": included}
    conditions = [
        f"state {operator} ({', '.join(map(repr, codes))})"
        for operator, codes in codes_by_operator.items()
        if codes
    ]
    conditions += [
        f"NOT ({_build_period_filter(match[1])})"
        for match in consumer.take(f"{_EXCEPT} ({_PERIODS})")
    ]

    for range_match in consumer.take(
        rf"(?:between ({_DATE}|{_MONTH}) and |(?:from )?({_DATE})(?: to | through |-))({_DATE})"
    ):
        start = range_match[1] or range_match[2]
        end = range_match[3]
        first_month = _parse_month_numbers(
            f"{start} {end[-4:]}" if start in _MONTHS else start
        )[0]
        last_month = _parse_month_numbers(end)[-1]
        _require(
            first_month <= last_month, f"'{range_match[0]}' ends before it starts."
        )
        conditions.append(f"year * 12 + month BETWEEN {first_month} AND {last_month}")
    _require(
        not consumer.find(f"between {_MONTH}"),
        "Give a range of months as in 'June to August'.",
    )
    for keyword, (operator, end) in {
        "since": (">=", 0),
        "after": (">", -1),
        "before": ("<", 0),
        "until": ("<=", -1),
    }.items():
        for bound_match in consumer.take(f"{keyword} ({_DATE})"):
            conditions.append(
                f"year * 12 + month {operator} {_parse_month_numbers(bound_match[1])[end]}"
            )

    periods = [
        match[1] for match in consumer.take(rf"(?:from (?={_MONTH} t))?({_PERIODS})")
    ]
    periods_with_year = [period for period in periods if re.search(_YEAR, period)]
    for alternatives in (
        periods_with_year,
        [period for period in periods if period not in periods_with_year],
    ):
        if alternatives:
            conditions.append(
                f"({' OR '.join(map(_build_period_filter, alternatives))})"
            )
    years = set(re.findall(_YEAR, " ".join(periods_with_year)))
    _require(
        len(years) < 2 or "winter" not in " ".join(periods_with_year),
        "Ask for one winter at a time: each spans two years.",
    )
    return (
        conditions,
        ["year"] * (len(years) > 1) + ["state"] * (len(included) > 1),
        included + excluded,
    )


def _parse_months(period: str) -> list[int]:
    months = []
    for range_keyword, name in re.findall(rf"(to |through )?({_MONTH})", period):
        if range_keyword:
            first_month = months.pop()
            months += range(
                first_month - 12 * (first_month > _MONTHS[name][0]), _MONTHS[name][0]
            )
        months += _MONTHS[name]
    return months


def _parse_month_numbers(period: str) -> list[int]:
    months = _parse_months(period) or range(1, 13)
    return [
        int(year) * 12 + month for year in re.findall(_YEAR, period) for month in months
    ]


def _build_period_filter(period: str) -> str:
    months = _parse_months(period)
    years = re.findall(_YEAR, period)
    if years and min(months, default=1) < 1:
        return f"year * 12 + month IN ({', '.join(map(str, _parse_month_numbers(period)))})"
    values_by_column = {
        "year": years,
        "month": [str((month - 1) % 12 + 1) for month in months],
    }
    return " AND ".join(
        f"{name} IN ({', '.join(values)})"
        for name, values in values_by_column.items()
        if values
    )
