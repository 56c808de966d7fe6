"""The command line: run any job on a folder of tables, run the services, build and test the models."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.consolidation import current_versions
from sluicebox.operators.rules import RULE_SETS, Rule
from sluicebox.plans.models.assertions import CURATED_ORDER_CHECKS
from sluicebox.plans.models.orders import Model, curated_orders, rejected_orders
from sluicebox.registry import get_all_jobs
from sluicebox.schemas import CDC_TABLES, ORDERS, SILVER, TOPIC_PREFIX, Table
from sluicebox.session import build_session, connector_settings, object_store_settings
from sluicebox.sinks.failures import run_checks
from sluicebox.sinks.layers import Layers
from sluicebox.sinks.tables import materialize
from sluicebox.sources.messages import ArchiveSource, BrokerSource
from sluicebox.sources.tables import read_table
from sluicebox.streaming.cleansing.service import serve
from sluicebox.streaming.ingest.landing import route_changes
from sluicebox.streaming.ingest.mirror import Mirror, mirror_tables
from sluicebox.streaming.ingest.orphans import (
    MAX_ORPHAN_WAIT,
    WaitingRoom,
    buffer_orphans,
)
from sluicebox.workspace import exists, staged

_CLOCK_PARAMS = ("clock", "stream_clock", "model_clock")


def moment(text: str) -> datetime:
    """``now``, or a time in ISO format, which is UTC unless it names a zone."""
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def rule_set(name: str) -> Sequence[Rule]:
    if name not in RULE_SETS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(RULE_SETS)}")
    return RULE_SETS[name]


def captured_table(name: str) -> Table:
    tables = {table.captured_as: table for table in CDC_TABLES}
    if name not in tables:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(tables)}")
    return tables[name]


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_OPTION_PARSERS: dict[type, Callable[[str], Any]] = {
    datetime: moment,
    timedelta: seconds,
    Rule: rule_set,
    int: int,
    float: float,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return arguments.command(
        build_session(master=arguments.master, settings=_build_spark_conf(arguments)),
        arguments,
    )


def _build_spark_conf(arguments: argparse.Namespace) -> dict[str, str]:
    given = vars(arguments).values()
    connectors = connector_settings(
        broker=any(isinstance(value, BrokerSource) for value in given),
        object_store=any("s3a://" in str(value) for value in given),
    )
    store = (
        object_store_settings(arguments.store_endpoint)
        if arguments.store_endpoint
        else {}
    )
    return connectors | store | dict(arguments.conf)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result = arguments.job(
        spark, arguments.data_dir, **_get_keyword_options(arguments, arguments.job)
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)
    return 0


def _serve(spark: SparkSession, arguments: argparse.Namespace) -> int:
    options = _get_keyword_options(arguments, serve)
    return _await_query(
        serve(
            spark,
            arguments.source,
            _build_layers(arguments),
            arguments.checkpoint,
            **options,
        )
    )


def _route(spark: SparkSession, arguments: argparse.Namespace) -> int:
    tables = [
        replace(table, topic_prefix=arguments.topic_prefix)
        for table in arguments.tables
    ]
    messages = arguments.source.subscribed(
        [table.topic for table in tables]
    ).read_changes(spark)
    return _await_query(
        route_changes(messages, tables, arguments.output, arguments.checkpoint).run(
            arguments.source.ends
        )
    )


def _mirror(spark: SparkSession, arguments: argparse.Namespace) -> int:
    mirror = Mirror.under(arguments.output)
    options = _get_keyword_options(arguments, mirror_tables)
    return _await_query(
        mirror_tables(
            spark,
            arguments.source,
            arguments.export,
            mirror,
            arguments.checkpoint,
            **options,
        )
    )


def _hold(spark: SparkSession, arguments: argparse.Namespace) -> int:
    state = f"{arguments.checkpoint}/waiting_room"
    room = WaitingRoom(
        spark, arguments.output, arguments.quarantine, state, arguments.longest_wait
    )
    orders = read_table(spark, arguments.export, ORDERS)
    return _await_query(
        buffer_orphans(arguments.source, orders, room, arguments.checkpoint)
    )


def _await_query(query: StreamingQuery | None) -> int:
    if query is not None:
        query.awaitTermination()
    return 0


def _build_layers(arguments: argparse.Namespace) -> Layers:
    late = (
        getattr(arguments, "late", None) or f"{arguments.quarantine.rstrip('/')}_late"
    )
    return Layers(arguments.silver, arguments.quarantine, late)


def _models(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """The layers are logs, so an order counts in its newest version, and only if that lies in silver."""
    if not exists(spark, arguments.silver):
        raise FileNotFoundError(f"there is no silver layer at {arguments.silver}")
    orders = current_versions(
        _build_layers(arguments).read(spark, SILVER.schema).fillna({"batch_id": -1})
    )
    current = staged(orders.where("layer = 'silver'").drop("layer"))

    def build(model: Model) -> DataFrame:
        name = model.__name__
        return materialize(
            model(current, arguments.clock), name, location=f"{arguments.output}/{name}"
        )

    curated = build(curated_orders)
    build(rejected_orders)
    report = run_checks(
        curated, CURATED_ORDER_CHECKS, f"{arguments.output}/failures", arguments.clock
    ).collect()
    for check in sorted(report):
        print(
            f"{'PASS' if check.passed else 'FAIL'} {check.check_name}: {check.failures} failures"
        )
    return 0 if all(check.passed for check in report) else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluicebox", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark",
    )
    parser.add_argument(
        "--store-endpoint", metavar="URL", help="a self-hosted store for s3a:// paths"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run = commands.add_parser("run", help="run a job on a folder of tables")
    jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            jobs.add_parser(name, help=summary, description=description), job
        )

    def service(
        name: str, summary: str, command: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary)
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--brokers",
            dest="source",
            type=BrokerSource,
            metavar="HOST:PORT",
            help="run for good",
        )
        source.add_argument(
            "--stored",
            dest="source",
            type=ArchiveSource,
            metavar="PATH",
            help="run to their end",
        )
        for folder in (*folders, "checkpoint"):
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        subparser.set_defaults(command=command)
        return subparser

    cleansing = service(
        "serve", "cleanse the order topic", _serve, "silver", "quarantine"
    )
    cleansing.add_argument(
        "--late",
        metavar="FOLDER",
        help="for closed windows; by default QUARANTINE_late",
    )
    _add_keyword_options(cleansing, serve)
    for capturing in (
        service(
            "route", "land each table's changes in a typed folder", _route, "output"
        ),
        service(
            "mirror",
            "archive all topics and keep a copy of each table",
            _mirror,
            "export",
            "output",
        ),
    ):
        capturing.add_argument(
            "--tables",
            type=captured_table,
            nargs="+",
            default=CDC_TABLES,
            metavar="TABLE",
        )
        capturing.add_argument("--topic-prefix", default=TOPIC_PREFIX)
    holding = service(
        "hold",
        "hold changes back until their order has come",
        _hold,
        "export",
        "output",
        "quarantine",
    )
    holding.add_argument(
        "--longest-wait", type=seconds, default=MAX_ORPHAN_WAIT, metavar="SECONDS"
    )

    models = commands.add_parser(
        "models", help="rebuild both models and test them; exits with 1 if a test fails"
    )
    for layer in ("silver", "quarantine"):
        models.add_argument(f"--{layer}", required=True, metavar="FOLDER")
    models.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="for the two tables and the stored failures",
    )
    models.add_argument("--clock", type=moment, default="now", metavar="MOMENT")
    models.set_defaults(command=_models)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    parser.set_defaults(command=_run, job=job)
    _add_keyword_options(parser, job)


def _add_keyword_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Offer each keyword-only parameter of the function whose type can be read from text.

    A job's fixed moments suit only the sample tables. Here its clock is now, and other moments must be given.
    """
    hints = typing.get_type_hints(function)
    for name, default in (function.__kwdefaults__ or {}).items():
        kinds = (hints[name], *typing.get_args(hints[name]))
        dated = isinstance(default, datetime)
        if read := next(
            (_OPTION_PARSERS[kind] for kind in kinds if kind in _OPTION_PARSERS), None
        ):
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=read,
                nargs="+" if hints[name] == Sequence[int] else None,
                default="now" if dated else argparse.SUPPRESS,
                required=dated and name not in _CLOCK_PARAMS,
                metavar=None if read is str else read.__name__.upper(),
                help=(
                    "default: now"
                    if name in _CLOCK_PARAMS
                    else None if dated else f"default: {_format_default(default)}"
                ),
            )


def _get_keyword_options(
    arguments: argparse.Namespace, function: Callable
) -> dict[str, Any]:
    return {
        name: value
        for name, value in vars(arguments).items()
        if name in (function.__kwdefaults__ or {})
    }


def _format_default(value: Any) -> str:
    """A default as it would be given on the command line."""
    if isinstance(value, timedelta):
        return f"{value.total_seconds():g}"
    return next(
        (name for name, rules in RULE_SETS.items() if rules is value),
        str(value).lower(),
    )
