"""Synthetic edge-case rows for the input feeds. Malformed values are intentional."""

from datetime import datetime

from tests.rows import (
    days_after_load,
    generation,
    make_monthly_body,
    page,
    price,
    make_reading,
    update,
    make_weather_page,
)

_FIRST_ID = 10**9
_STATES = ("QB", "qb", " QB", "", "Ö", "\U0001f600", "￿", None)
_NUMBERS = (
    "9.105",
    "-9.105",
    " 9.10 ",
    "+.5",
    "5.",
    "1e2",
    "0",
    "99999999.994",
    "1e30",
    "NaN",
    "1,2",
    "",
    "٣",
    None,
)
_PERIODS = (
    "2023-05",
    "1999-12",
    "2031-01",
    "0000-01",
    "2023-13",
    "2023-5",
    "2023-05-01",
    " 2023-05",
    "",
    None,
)
_DAYS = (
    "2024-02-29T23:00-08:00",
    "1999-12-31",
    "2023-02-29",
    "2023-5-01T00",
    "02023-5-01T0",
    "2023/05/01",
    "",
    None,
)
_VALUES = (
    1.005,
    -1.005,
    0.004,
    -0.0,
    1e8,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
)
# Falls in the daylight saving gap, so this local time does not exist in the US Pacific time zone.
_DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 1)


def _build_monthly_rows(make_row, codes: tuple) -> list[dict]:
    rows = [
        make_row(state, "2023-05", "7.25", code) for state in _STATES for code in codes
    ]
    rows += [
        make_row("ODD", period, "3.5", code) for period in _PERIODS for code in codes
    ]
    rows += [
        make_row(f"N{i}", "2023-05", raw_value, code)
        for i, raw_value in enumerate(_NUMBERS)
        for code in codes[:2]
    ]
    rows += [
        make_row(
            "QC", "2023-05", str(i % 7), codes[0], ingested_at=days_after_load(i // 2)
        )
        for i in range(60)
    ]
    return rows * 2 + [
        make_row("QD", "2023-05", "1.5", codes[0], ingested_at=_DST_GAP_TIMESTAMP)
    ]


def _build_reading_rows() -> list[dict]:
    datatypes = ("TMAX", "TMIN", "PRCP", "AWND", "tmax", None)
    rows = [
        make_reading("ODD", day, datatype, 5.5)
        for day in _DAYS
        for datatype in datatypes
    ]
    rows += [
        make_reading(state, "2023-05-01", "TAVG", -3.0)
        for state in _STATES
        if state is not None
    ]
    for day, value in enumerate(_VALUES, start=1):
        rows += [
            make_reading("ODD", f"2023-05-{day:02d}", datatype, value)
            for datatype in datatypes
        ]
    rows += [make_reading("WET", f"2023-05-0{day}", "PRCP", 9e7) for day in (1, 2)]
    return rows * 2 + [
        make_reading(
            "ODD",
            "2023-05-20",
            "TMAX",
            70.0,
            station=None,
            ingested_at=_DST_GAP_TIMESTAMP,
        )
    ]


def _build_update_rows(rows: list[dict]) -> list[dict]:
    """Convert rows to updates with out-of-order ingestion timestamps, each delivered twice."""
    return [
        update(_FIRST_ID + i, i * 7 % 40 + 0.5, row)
        for i, row in enumerate(reversed(rows))
    ] * 2


def _build_monthly_pages() -> list[dict]:
    def make_record(state: str) -> dict:
        codes = {
            "stateid": state,
            "location": state,
            "sectorid": "ALL",
            "fueltypeid": "NG",
        }
        return {
            "period": "2023-05",
            **codes,
            "price": 1.5,
            "Price": "2",
            "note": {"quoted": 'a "b": 1'},
        }

    full_page_records = [make_record("A"), make_record("B")]
    bodies = [
        make_monthly_body(full_page_records, "2"),
        make_monthly_body(full_page_records, "many"),
        make_monthly_body([make_record("C"), {}], 9),
        make_monthly_body([{"period": None}]),
        make_monthly_body([], 0),
        make_monthly_body(full_page_records)[:-9],
        make_monthly_body(full_page_records) + "x",
        *(
            '{"response": {"data": null}}',
            '{"response": {"data": {}}}',
            '{"response": 1}',
            "[]",
            "null",
            "",
            None,
        ),
    ]
    loads = [[bodies[1], body, bodies[2]] for body in bodies] + [
        [body] for body in bodies
    ]
    pages = [
        (f"odd-{load_idx}", 2 * page_idx, body)
        for load_idx, load in enumerate(loads)
        for page_idx, body in enumerate(load)
    ]
    pages += [("odd-5", 2, bodies[3]), ("odd-2", 0, None)]
    return [
        page(
            _FIRST_ID + i,
            offset,
            body,
            load_id=load_id,
            status=(200, 200, 200, 399, 200, None, 400)[i % 7],
        )
        for i, (load_id, offset, body) in enumerate(pages)
    ]


def _build_weather_pages() -> list[dict]:
    records = [
        {"date": "2023-05-01", "datatype": "TMAX", "value": value}
        for value in (1, 1.5, "7", True, None, [1])
    ]
    bodies = (
        records,
        records[:2],
        [{}],
        [],
        "{}",
        '{"results": null}',
        '{"results": 3}',
        "[]",
        "{} {}",
        "{",
        "",
        None,
    )
    responses = [
        (body, station) for body in bodies for station in ("ODD-1", "unlisted")
    ]
    return [
        make_weather_page(
            _FIRST_ID + i,
            body,
            station,
            page_offset=2 * (i % 3),
            load_id=f"odd-{i % 4}",
        )
        for i, (body, station) in enumerate(responses)
    ]


_PRICES = _build_monthly_rows(price, ("ALL", "RES", "all", None))
_PRICES += [
    price("APART", "2023-05", "50" if code == "ALL" else "1", code)
    for code in ("ALL", "RES", "COM", "IND")
]
_GENERATION = _build_monthly_rows(generation, ("NG", "WND", "PET", None))

EDGE_CASE_ROWS = {
    "stations": [{"station_id": "ODD-1", "state": "ODD"}],
    "raw_prices": _PRICES,
    "raw_generation": _GENERATION,
    "raw_weather": _build_reading_rows(),
    "price_updates": _build_update_rows(_PRICES),
    "generation_updates": _build_update_rows(_GENERATION),
    "weather_updates": _build_update_rows(_build_reading_rows()),
    "price_pages": _build_monthly_pages(),
    "generation_pages": _build_monthly_pages(),
    "weather_pages": _build_weather_pages(),
}
