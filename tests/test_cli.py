"""The command line, on the tests' own session."""

import csv

import pyarrow.parquet as pq
import pytest

from gridpanel.cli import ENERGY_KEY_ENV_VAR, main
from gridpanel.jobs import BATCH_JOBS, STREAM_JOBS
from tests.comparison import collect_sorted_rows
from tests.rows import to_arrow_table, price, update


@pytest.fixture
def data_dir(spark, inputs):
    return inputs(
        raw_prices=[
            price("TX", "2023-01", "9"),
            price("TX", "2023-02", "10"),
            price("CA", "2023-01", "20"),
        ]
    )


def counting_model(prompt: str) -> str:
    """A language model made up for the tests."""
    return "SELECT count(*) AS months FROM state_month_summary"


def test_every_job_is_listed_with_its_purpose(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == [*BATCH_JOBS, *STREAM_JOBS]


def test_a_job_takes_parameters_and_saves_its_result(data_dir, tmp_path):
    saving = ["--save", str(tmp_path / "means"), "--format", "csv"]
    main(
        [
            "run",
            "mean_price_by_state_year",
            "--data",
            data_dir,
            "--set",
            'states=["TX"]',
            *saving,
        ]
    )
    saved = [
        row
        for path in tmp_path.glob("means/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert saved == [{"state": "TX", "year": "2023", "avg_price": "9.5", "months": "2"}]
    with pytest.raises(
        SystemExit, match="does not take colour. It takes: states, years"
    ):
        main(
            [
                "run",
                "mean_price_by_state_year",
                "--data",
                data_dir,
                "--set",
                "colour=red",
            ]
        )


def test_questions_go_to_the_stored_summary(data_dir, warehouse, capsys):
    stored = ["--warehouse", warehouse.root]
    main(
        [
            "run",
            "state_month_summary",
            "--data",
            data_dir,
            "--set",
            "run_time=2026-07-02",
            *stored,
        ]
    )
    assert set(
        collect_sorted_rows(warehouse.read("state_month_summary"), "transformed_at")
    ) == {("2026-07-02 00:00:00",)}
    main(["ask", "What was the price in Texas?", *stored])
    assert "is 9.50." in capsys.readouterr().out
    main(["ask", "Anything?", "--model", f"{__name__}:counting_model", *stored])
    assert "is 3.00." in capsys.readouterr().out
    with pytest.raises(SystemExit, match="Only a single query"):
        main(["sql", "DROP TABLE state_month_summary", *stored])


def test_a_stream_catches_up_and_stops(data_dir, warehouse, tmp_path, capsys):
    (tmp_path / "price_updates").mkdir()
    arrived = to_arrow_table(
        "price_updates", [update(1, 1, price("TX", "2023-03", "15"))]
    )
    pq.write_table(arrived, tmp_path / "price_updates" / "first.parquet")
    folders = [
        "--landing",
        str(tmp_path),
        "--data",
        data_dir,
        "--warehouse",
        warehouse.root,
    ]
    main(
        ["stream", "stream_price_alerts", *folders, "--batch-files", "price_updates=1"]
    )
    assert "new_month" in capsys.readouterr().out


def test_fetching_needs_the_access_keys(monkeypatch, tmp_path):
    monkeypatch.delenv(ENERGY_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=ENERGY_KEY_ENV_VAR):
        main(["fetch", "--landing", str(tmp_path)])
