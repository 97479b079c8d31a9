"""Fetch the feeds, run jobs and ask questions from the command line."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime
from pkgutil import resolve_name

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gridpanel.assistant.phrases import UnansweredQuestionError
from gridpanel.assistant.query import FailedQueryError, RefusedQueryError, run_query
from gridpanel.assistant.questions import ask
from gridpanel.jobs import BATCH_JOBS, STREAM_JOBS
from gridpanel.plans.summary import read_summary
from gridpanel.session import get_local_session, get_spark_submit_session
from gridpanel.sources.client import Client
from gridpanel.sources.fetch import land_feeds
from gridpanel.sources.landed_files import load_weather_files
from gridpanel.sources.stations import FIRST_DAY, us_stations
from gridpanel.storage.tables import TableNotFoundError, Warehouse
from gridpanel.streaming.jobs import StreamConfig

ENERGY_KEY_ENV_VAR = "GRIDPANEL_ENERGY_KEY"
WEATHER_KEY_ENV_VAR = "GRIDPANEL_WEATHER_KEY"

# These errors have self-explanatory messages and are shown without a traceback.
_USER_FACING_ERRORS = (
    FailedQueryError,
    PySparkException,
    RefusedQueryError,
    TableNotFoundError,
    UnansweredQuestionError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, printing results to stdout and logging any writes."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gridpanel").setLevel(logging.INFO)
    try:
        options.command(options)
    except _USER_FACING_ERRORS as error:
        raise SystemExit(str(error)) from error


def _cmd_list(_: argparse.Namespace) -> None:
    descriptions = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in (BATCH_JOBS | STREAM_JOBS).items()
    }
    print(
        "\n".join(
            f"{name:33}{description.replace('``', '')}"
            for name, description in descriptions.items()
        )
    )


def _cmd_fetch(options: argparse.Namespace) -> None:
    if missing := [
        name
        for name in (ENERGY_KEY_ENV_VAR, WEATHER_KEY_ENV_VAR)
        if not os.environ.get(name)
    ]:
        raise SystemExit(
            f"Put the feeds' access keys into the environment: {', '.join(missing)}"
        )
    spark = _get_session(options)
    stations = (
        spark.read.parquet(options.stations) if options.stations else us_stations(spark)
    )
    clients = Client(os.environ[ENERGY_KEY_ENV_VAR]), Client(
        os.environ[WEATHER_KEY_ENV_VAR]
    )
    land_feeds(stations, *clients, options.landing, options.first_day, options.last_day)


def _cmd_load_files(options: argparse.Namespace) -> None:
    _output_result(
        load_weather_files(
            Warehouse(_get_session(options), options.warehouse), options.landing
        ),
        options,
    )


def _cmd_run(options: argparse.Namespace) -> None:
    job = BATCH_JOBS[options.job]
    parameters = dict(options.set) | (
        {"output_dir": options.warehouse} if options.warehouse else {}
    )
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(parameters.keys() - accepted):
        raise SystemExit(
            f"{options.job} does not take {', '.join(unknown)}. It takes: {', '.join(accepted) or 'none'}"
        )
    _output_result(job(_get_session(options), options.data, **parameters), options)


def _stream(options: argparse.Namespace) -> None:
    spark = _get_session(options)
    config = StreamConfig(
        Warehouse(spark, options.warehouse),
        options.landing,
        options.data,
        dict(options.batch_files),
    )
    job = STREAM_JOBS[options.job](config)
    if options.every:
        job.follow(options.every)
        spark.streams.awaitAnyTermination()
    else:
        _output_result(job.drain(), options)


def _cmd_sql(options: argparse.Namespace) -> None:
    _output_result(run_query(_load_summary(options), options.text), options)


def _cmd_ask(options: argparse.Namespace) -> None:
    answer = ask(_load_summary(options), options.text, options.model)
    findings = answer.findings.first().asDict()
    print(
        "\n".join(
            f"{name:13}{value}" for name, value in findings.items() if value is not None
        )
    )
    _output_result(answer.result, options)


def _get_session(options: argparse.Namespace) -> SparkSession:
    return (
        get_local_session(options.cores)
        if options.cores
        else get_spark_submit_session()
    )


def _load_summary(options: argparse.Namespace) -> DataFrame:
    return read_summary(_get_session(options), options.warehouse)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.save(options.save, options.format, header=True)
    else:
        result.show(options.rows)


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as JSON, an ISO date or datetime, or else a plain string."""
    name, value = text.split("=", 1)
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridpanel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser(
        "list", help="name every job and say what it does"
    ).set_defaults(command=_cmd_list)

    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--cores",
        type=int,
        help="run on this machine, in place of the session of spark-submit",
    )
    output_args = argparse.ArgumentParser(add_help=False, parents=[spark_args])
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    output_args.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    output_args.add_argument(
        "--format", default="parquet", help="file format for --save"
    )
    repeatable = {"type": _parse_parameter, "action": "append", "default": []}

    fetch = commands.add_parser(
        "fetch", parents=[spark_args], help="land the responses of the three live feeds"
    )
    fetch.add_argument("--landing", required=True, help="new folder for the responses")
    fetch.add_argument(
        "--stations",
        help="Parquet table of station_id and state; by default one per US state",
    )
    fetch.add_argument("--first-day", type=date.fromisoformat, default=FIRST_DAY)
    fetch.add_argument("--last-day", type=date.fromisoformat, default=date.today())
    fetch.set_defaults(command=_cmd_fetch)

    files = commands.add_parser(
        "load-files",
        parents=[output_args],
        help="load weather responses saved as JSON files",
    )
    files.add_argument(
        "--landing", required=True, help="folder with one file per response"
    )
    files.add_argument("--warehouse", required=True, help="folder for the tables")
    files.set_defaults(command=_cmd_load_files)

    run = commands.add_parser("run", parents=[output_args], help="run a batch job")
    run.add_argument("job", choices=BATCH_JOBS, metavar="job")
    run.add_argument(
        "--data",
        required=True,
        help="folder of input tables, a warehouse, or catalog:NAMESPACE",
    )
    run.add_argument(
        "--warehouse", help="folder for the tables of a job that stores any"
    )
    run.add_argument(
        "--set", metavar="NAME=VALUE", help="a parameter of the job", **repeatable
    )
    run.set_defaults(command=_cmd_run)

    stream = commands.add_parser(
        "stream", parents=[output_args], help="run a streaming job"
    )
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    stream.add_argument(
        "--data", required=True, help="folder with the stations and the raw tables"
    )
    stream.add_argument(
        "--warehouse",
        required=True,
        help="folder for the tables and the job's progress",
    )
    stream.add_argument(
        "--batch-files",
        metavar="TABLE=COUNT",
        help="most files of a table per batch",
        **repeatable,
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    stream.set_defaults(command=_stream)

    for name, command, language in (
        ("sql", _cmd_sql, "SQL"),
        ("ask", _cmd_ask, "plain English"),
    ):
        query = commands.add_parser(
            name, parents=[output_args], help=f"query the stored summary in {language}"
        )
        query.add_argument("text")
        query.add_argument(
            "--warehouse",
            required=True,
            help="folder of stored tables, or catalog:NAMESPACE",
        )
        query.set_defaults(command=command)
        if command is _cmd_ask:
            model_help = "a function that sends a prompt to a language model and returns its reply"
            query.add_argument(
                "--model", metavar="MODULE:FUNCTION", type=resolve_name, help=model_help
            )
    return parser
