"""Load, query, export and forecast coding-assistant telemetry with Spark."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tokentrail.forecast.features import is_test_row, build_training_set
from tokentrail.forecast.scoring import score_texts
from tokentrail.forecast.store import TRAINERS, load_model, train_model
from tokentrail.forecast.tuning import choose_forest
from tokentrail.jobs import event_table, ingest, summaries
from tokentrail.operators import reports, usage
from tokentrail.operators.adhoc import run_select_query
from tokentrail.operators.directory import select_standard_columns
from tokentrail.operators.pack import to_log_batches
from tokentrail.plans.catalog import runs
from tokentrail.session import build_session
from tokentrail.sources import exports
from tokentrail.sources.lines import read_lines
from tokentrail.sources.scratch import create_literal_df
from tokentrail.sources.tables import read_table
from tokentrail.sources.warehouse import Warehouse
from tokentrail.streaming import aggregates, feeds, sessions, tool_calls
from tokentrail.streaming import ingest as stream_ingest

LISTINGS = {
    "recent": usage.recent_events,
    "preview": usage.preview_events,
    "users-by-tokens": usage.top_users_by_tokens,
    "users-by-events": usage.top_users_by_events,
}

FOREST_SETTINGS = ("trees", "max_depth", "max_bins", "seed")

# Each streaming job, the source it reads, and the option that gives its further input, if any.
STREAM_JOBS = {
    "logs": (stream_ingest.ingest_logs, feeds.read_log_stream, "quarantine_path"),
    "dedupe": (stream_ingest.dedupe_events, feeds.read_event_stream, None),
    "unanswered-calls": (
        tool_calls.unanswered_tool_calls,
        feeds.read_event_stream,
        None,
    ),
    "jsonl": (stream_ingest.append_jsonl, feeds.read_feed_stream, None),
    "events": (stream_ingest.ingest_feed, feeds.read_feed_stream, None),
    "scores": (stream_ingest.score_feed, feeds.read_feed_stream, "model"),
    "hourly-usage": (aggregates.hourly_usage, feeds.read_feed_stream, None),
    "user-totals": (aggregates.user_totals, feeds.read_feed_stream, None),
    "tokens-by-level": (
        aggregates.tokens_by_level,
        feeds.read_feed_stream,
        "employees",
    ),
    "rate-limit-alerts": (aggregates.rate_limit_alerts, feeds.read_feed_stream, None),
    "regression": (aggregates.online_regression, feeds.read_feed_stream, None),
    "sessions": (sessions.user_sessions, feeds.read_feed_stream, None),
}

# How the path given with each of those options becomes the job's argument.
_STREAM_INPUTS = {
    "quarantine_path": lambda _, path: path,
    "model": load_model,
    "employees": read_table,
}

Outcome = DataFrame | dict
Command = Callable[[SparkSession, argparse.Namespace], Outcome]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its outcome as JSON lines, and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        _output_result(
            args.command(spark or build_session(args.local_cores), args), args
        )
    except BrokenPipeError:
        # The reader, such as head, has seen enough.
        return 0
    except (ValueError, FileNotFoundError, AnalysisException) as refusal:
        print(f"error: {refusal}", file=sys.stderr)
        return 1
    return 0


def _output_result(outcome: Outcome, args: argparse.Namespace) -> None:
    if isinstance(outcome, dict):
        print(json.dumps(outcome))
    elif args.output:
        print(json.dumps({"folder": exports.export_json(outcome, args.output)}))
    else:
        shown = max(args.show, getattr(args, "limit", None) or 0)
        records = exports.to_json_records(outcome).take(shown + 1)
        for row in records[:shown]:
            print(row.record)
        if len(records) > shown:
            print(
                f"first {shown} rows shown; --output writes them all", file=sys.stderr
            )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Replace the event and employee tables from JSONL and CSV files."""
    report = ingest.ingest(
        spark, args.logs, args.employees, args.warehouse, args.strict, args.keys
    )
    return asdict(report)


def _append(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Append every event of new log files to the event table."""
    warehouse = Warehouse(spark, args.warehouse)
    added, quarantined = ingest.append_logs(
        args.logs, warehouse, args.evolve, args.keys, args.load_name
    )
    return {"appended": added, "quarantined_lines": quarantined}


def _merge(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Append only those events of new log files that are not stored yet."""
    report, quarantined = ingest.merge_logs(args.logs, Warehouse(spark, args.warehouse))
    return asdict(report) | {"quarantined_lines": quarantined}


def _validate(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Count log lines by status, and quarantine the bad ones."""
    verdicts = ingest.validate_logs(read_lines(spark, args.logs), args.quarantine)
    return verdicts.groupBy("status").count()


def _tables(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """List the stored tables and their columns."""
    warehouse = Warehouse(spark, args.warehouse)
    return {name: warehouse.list_columns(name) for name in warehouse.list_tables()}


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Compute the dashboard's panels, or one of its named reports."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.report is None:
        return summaries.dashboard(warehouse)
    return reports.run_report(args.report, warehouse.events(), warehouse.employees())


def _usage(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Show events and tokens by day, hour and model, from the summaries alone."""
    return summaries.stored_usage_panels(Warehouse(spark, args.warehouse)).orderBy(
        "panel", "label"
    )


def _list(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """List the newest events, any whole events, or the top users."""
    listing = LISTINGS[args.what]
    return listing(
        Warehouse(spark, args.warehouse).events(),
        **_validate_options(args, listing, "limit"),
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Fetch one user's events between two dates, both included."""
    events = Warehouse(spark, args.warehouse).events()
    if "event_date" not in events.columns:
        events = event_table.with_event_date(events)
    return event_table.lookup_events(events, args.user, args.first, args.last)


def _run(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Execute a ready-made run by name; without a name, list them."""
    available = runs()
    if args.name is None:
        return {name: run.summary for name, run in available.items()}
    if args.name not in available:
        raise ValueError(f"unknown run {args.name!r}")
    return available[args.name].function(spark, args.warehouse)


def _sql(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Run one read-only SELECT over telemetry_events and employees."""
    return run_select_query(
        args.text, Warehouse(spark, args.warehouse).main_tables(), args.parameters
    )


def _summarize(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Replace the hourly, daily and sketch summaries of the event table."""
    warehouse = Warehouse(spark, args.warehouse)
    summaries.refresh_usage_rollups(warehouse)
    summaries.write_activity_sketches(warehouse.events(), warehouse)
    return {"tables": [*summaries.ROLLUP_TABLES.values(), summaries.SKETCHES_TABLE]}


def _export(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Export events as JSON records or as log files, or employees as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.what == "employees":
        employees = select_standard_columns(warehouse.employees())
        return {"folder": exports.export_csv(employees, args.to, args.compression)}
    render = to_log_batches if args.what == "logs" else exports.to_json_records
    return {
        "folder": exports.export_lines(
            render(warehouse.events()), args.to, args.compression
        )
    }


def _train(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Fit a token forecast on a table and save it."""
    settings = _validate_options(args, TRAINERS[args.kind], *FOREST_SETTINGS)
    model = train_model(
        read_table(spark, args.table), args.model, args.kind, args.key, **settings
    )
    return {"kind": args.kind, "models": model.codes.count()}


def _tune(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Try forests of several sizes and depths on held-out rows, and save the best."""
    training = build_training_set(read_table(spark, args.table), args.key)
    settings = _validate_options(args, choose_forest, *FOREST_SETTINGS)
    return choose_forest(
        training, is_test_row(args.key, args.test_share), args.model, **settings
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Score a table of requests with a saved forecast."""
    return score_texts(load_model(spark, args.model), read_table(spark, args.requests))


def _predict(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Score one request with a saved forecast."""
    request = (args.prompt_length, args.model_name, args.model_code)
    columns = "prompt_length string, model string, model_code bigint"
    return score_texts(
        load_model(spark, args.model), create_literal_df(spark, [request], columns)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Run a streaming job over a folder that receives files."""
    build, read_source, option = STREAM_JOBS[args.job]
    arguments = {"path": args.to, "checkpoint": args.checkpoint}
    arguments |= _validate_options(args, build, "max_lateness", "keys")
    if option is not None:
        if getattr(args, option) is None:
            raise ValueError(f"the {args.job} job needs {_flag(option)}")
        arguments[option] = _STREAM_INPUTS[option](spark, getattr(args, option))
    job = build(read_source(spark, args.source), **arguments)
    if args.result:
        return job.result()
    if args.every is None:
        report = {"rows_per_flush": job.drain()}
        if job.set_aside and (count := job.set_aside().count()):
            report["set_aside_so_far"] = count
        return report
    job.start(args.every)
    spark.streams.awaitAnyTermination()
    return {}


def _validate_options(
    args: argparse.Namespace, function: Callable, *options: str
) -> dict:
    """Those of the options that were given. One that the function does not take is refused."""
    given = {
        name: getattr(args, name) for name in options if getattr(args, name) is not None
    }
    if unknown := sorted(given.keys() - inspect.signature(function).parameters.keys()):
        raise ValueError(
            f"{function.__name__} takes no {', '.join(map(_flag, unknown))}"
        )
    return given


def _flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tokentrail", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    parser.add_argument(
        "--output", help="write a result's rows to this folder as JSON lines"
    )
    parser.add_argument(
        "--show", type=int, default=200, help="rows to print without --output"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        sub.set_defaults(command=command)
        for option in required:
            sub.add_argument(option, required=True, metavar="PATH")
        return sub

    load = add(_ingest, "--logs", "--employees", "--warehouse")
    load.add_argument(
        "--strict", action="store_true", help="fail on bad lines, keep the tables"
    )
    append = add(_append, "--logs", "--warehouse")
    append.add_argument(
        "--evolve", action="store_true", help="add columns for new bag keys"
    )
    append.add_argument(
        "--load-name", help="a load counts once; by default its files name it"
    )
    add(_merge, "--logs", "--warehouse")
    add(_validate, "--logs", "--quarantine")
    add(_tables, "--warehouse")
    add(_dashboard, "--warehouse").add_argument(
        "--report", help=", ".join(reports.REPORTS)
    )
    add(_usage, "--warehouse")
    listing = add(_list, "--warehouse")
    listing.add_argument("what", choices=list(LISTINGS))
    listing.add_argument("--limit", type=int, help="the number of rows")
    lookup = add(_lookup, "--warehouse")
    lookup.add_argument("user")
    for end in ("first", "last"):
        lookup.add_argument(
            end, type=dt.date.fromisoformat, help="a date, such as 2024-03-31"
        )
    add(_run, "--warehouse").add_argument("name", nargs="?")
    sql = add(_sql, "--warehouse")
    sql.add_argument("text")
    sql.add_argument(
        "--parameters", type=json.loads, default=[], help="JSON list of values for ?"
    )
    add(_summarize, "--warehouse")
    export = add(_export, "--warehouse", "--to")
    export.add_argument("what", choices=["events", "logs", "employees"])
    export.add_argument("--compression", help="a Spark codec, such as gzip")
    train = add(_train, "--table", "--model")
    train.add_argument("--kind", choices=list(TRAINERS), default="forest")
    tune = add(_tune, "--table", "--model")
    tune.add_argument(
        "--test-share", type=float, default=0.2, help="the share of rows held out"
    )
    for command in (train, tune):
        command.add_argument(
            "--key", default="id", help="the column that identifies a row"
        )
    for setting in FOREST_SETTINGS:
        train.add_argument(_flag(setting), type=int, help="for a forest")
        is_searched = setting in ("trees", "max_depth")
        tune.add_argument(_flag(setting), type=int, nargs="+" if is_searched else None)
    add(_score, "--model", "--requests")
    predict = add(_predict, "--model")
    predict.add_argument("prompt_length")
    predict.add_argument("--model-name")
    predict.add_argument("--model-code", type=int)
    stream = add(_stream, "--source", "--to", "--checkpoint")
    stream.add_argument("job", choices=list(STREAM_JOBS))
    for option in _STREAM_INPUTS:
        stream.add_argument(_flag(option), metavar="PATH")
    stream.add_argument(
        "--result", action="store_true", help="only read the output so far"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--max-lateness", help="forget windows older than this, such as '3 days'"
    )
    for command in (load, append, stream):
        command.add_argument(
            "--keys",
            type=json.loads,
            help='the bag keys that get columns: {"attr": ["user.id"]}',
        )
    return parser
