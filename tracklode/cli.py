"""Command-line interface. See `python -m tracklode --help`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracklode.catalog.views import run_sql
from tracklode.ingest.daily import update_store
from tracklode.ingest.load import load_landing
from tracklode.ingest.rules import LoadRules
from tracklode.plans import jobs
from tracklode.session import get_session
from tracklode.sources.landing import Landing
from tracklode.sources.store import Store
from tracklode.streaming.loading import start_delivery_load_stream


def _build_parser() -> argparse.ArgumentParser:
    query_args = argparse.ArgumentParser(add_help=False)
    query_args.add_argument(
        "--data",
        required=True,
        action="append",
        help="a store, landing folder or export; repeatable",
    )
    query_args.add_argument(
        "--output",
        help="new folder to write the whole result to as Parquet, instead of showing it",
    )
    query_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    load_args = argparse.ArgumentParser(add_help=False)
    load_args.add_argument(
        "--landing", required=True, help="the folder of landed pages"
    )
    load_args.add_argument("--store", required=True, help="the store to load into")
    load_args.add_argument(
        "--extended",
        action="store_true",
        help="also store ids, flags, codes and positions",
    )

    parser = argparse.ArgumentParser(
        prog="tracklode", description="Load and analyse playlist data on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")
    run = commands.add_parser("run", parents=[query_args], help="run a job")
    run.add_argument("job", help="a name that the jobs command lists")
    run.add_argument("--store", help="the store that a writing job writes to")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    commands.add_parser(
        "sql", parents=[query_args], help="query the tables with Spark SQL"
    ).add_argument("statement")
    commands.add_parser(
        "load",
        parents=[load_args],
        help="load the complete deliveries that are new since last time",
    )
    commands.add_parser(
        "update",
        parents=[load_args],
        help="load, then update the history, lineage and summaries",
    )
    follow = commands.add_parser(
        "follow", parents=[load_args], help="load deliveries as a stream"
    )
    follow.add_argument(
        "--every", help="keep looking at this interval, such as '5 minutes'"
    )
    unused = commands.add_parser(
        "unused", help="list a store's folders and files that no table holds any more"
    )
    unused.add_argument("--store", required=True)
    return parser


def _parse_job_options(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Parse the job's keyword arguments from `--store` and `--set`. Raises ValueError if any is unknown or invalid."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    settings = [setting.partition("=")[::2] for setting in args.set]
    options = {}
    for name, text in settings + ([("store_dir", args.store)] if args.store else []):
        if name not in parameters:
            raise ValueError(
                f"{args.job} takes no {name}; its parameters are: {', '.join(parameters) or 'none'}"
            )
        parse = {int: int, datetime: datetime.fromisoformat, type(None): str}.get(
            type(parameters[name].default)
        )
        try:
            options[name] = (parse or json.loads)(text)
        except ValueError:
            raise ValueError(f"cannot read {text!r} as {name}") from None
    return options


def _build_load_rules(args: argparse.Namespace) -> LoadRules:
    return LoadRules(extended=args.extended)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_session()


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tracklode").setLevel(logging.INFO)
    match args.command:
        case "jobs":
            for name, job in jobs().items():
                print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        case "run":
            job = jobs().get(args.job) or parser.error(
                f"there is no job {args.job}; the jobs command lists them"
            )
            try:
                options = _parse_job_options(job, args)
            except ValueError as error:
                parser.error(str(error))
            _write_or_show(job(_get_or_create_session(), args.data, **options), args)
        case "sql":
            _write_or_show(
                run_sql(_get_or_create_session(), args.data, args.statement), args
            )
        case "load":
            load_landing(
                _get_or_create_session(),
                args.landing,
                args.store,
                _build_load_rules(args),
            ).show()
        case "update":
            update_store(
                _get_or_create_session(),
                args.landing,
                args.store,
                _build_load_rules(args),
            )
        case "follow":
            landing = Landing(_get_or_create_session(), args.landing)
            store = Store(_get_or_create_session(), args.store)
            start_delivery_load_stream(
                landing, store, _build_load_rules(args), every=args.every
            ).awaitTermination()
        case "unused":
            for path in Store(_get_or_create_session(), args.store).unused_paths():
                print(path)
