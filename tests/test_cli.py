"""CLI tests. All log lines, valid and malformed, are synthetic."""

import json
from pathlib import Path

import pytest

from tests.builders import make_log_line, make_log_event, write_lines
from tokentrail import cli
from tokentrail.forecast.store import load_model


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert cli.main([str(arg) for arg in args], spark) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def make_request_event(event_id, tokens):
    return make_log_event(
        event_id, {"user.email": "x@y", "model": "m", "output_tokens": tokens}
    )


def test_ingest_and_query_end_to_end(run, tmp_path):
    logs = write_lines(
        tmp_path / "a.jsonl", [make_log_line(make_request_event("a", 3)), "oops"]
    )
    new_logs = write_lines(
        tmp_path / "b.jsonl",
        [make_log_line(make_request_event("a", 3), make_request_event("b", 4)), "["],
    )
    employees = write_lines(tmp_path / "staff.csv", ["email,level", "x@y,L2"])
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    statuses = run("validate", "--logs", logs, "--quarantine", tmp_path / "bad")
    assert {row["status"] for row in statuses} == {"ok", "not_json"}
    key_args = ("--keys", '{"attr": ["output_tokens"]}')
    assert (
        run(
            "ingest",
            "--logs",
            logs,
            "--employees",
            employees,
            *key_args,
            *warehouse_args,
        )[0]["events"]
        == 1
    )
    expected_counts = {
        "inserted": 1,
        "skipped": 1,
        "set_aside": 0,
        "quarantined_lines": 1,
    }
    assert run("merge", "--logs", new_logs, *warehouse_args) == [expected_counts]
    assert run("dashboard", "--report", "tokens_by_level", *warehouse_args) == [
        {"level": "L2", "tokens": 7}
    ]

    run(
        "export",
        "logs",
        "--to",
        tmp_path / "exported",
        "--compression",
        "gzip",
        *warehouse_args,
    )
    assert (
        run("append", "--logs", tmp_path / "exported", *warehouse_args)[0]["appended"]
        == 2
    )
    assert run("run", "usage_metrics", *warehouse_args) == [
        {"events": 4, "users": 1, "total_tokens": 14}
    ]
    assert run("usage", *warehouse_args)[-1] == {
        "panel": "model",
        "label": "m",
        "events": 4,
        "tokens": 14,
    }
    query = "SELECT DISTINCT id FROM telemetry_events WHERE attr_output_tokens = ?"
    assert run("sql", query, "--parameters", '["4"]', *warehouse_args) == [{"id": "b"}]

    assert [
        row["id"] for row in run("list", "recent", "--limit", 3, *warehouse_args)
    ] == ["a", "a", "b"]
    (preview_row,) = run("list", "preview", "--limit", 1, *warehouse_args)
    assert preview_row["raw_attributes"]["model"] == "m"
    assert run("list", "users-by-tokens", *warehouse_args)[0]["tokens"] == 14
    assert len(run("lookup", "x@y", "2024-03-10", "2024-03-10", *warehouse_args)) == 4
    assert run("lookup", "x@y", "2024-03-11", "2024-04-01", *warehouse_args) == []

    (export,) = run(
        "export", "employees", "--to", tmp_path / "staff-export", *warehouse_args
    )
    (csv_path,) = Path(export["folder"]).glob("*.csv")
    assert (
        csv_path.read_text() == "email,full_name,practice,level,location\nx@y,,,L2,\n"
    )

    run("summarize", *warehouse_args)
    assert "tokens" in run("tables", *warehouse_args)[0]["daily_usage"]


def test_train_and_score(run, tiny_dir, tmp_path):
    model_args = ("--model", tmp_path / "model")
    table_path = f"{tiny_dir}/realtime_events.parquet"
    run(
        "train",
        "--table",
        table_path,
        "--kind",
        "linear",
        "--key",
        "arrival_no",
        *model_args,
    )
    scores = run(
        "--show",
        5,
        "score",
        "--requests",
        f"{tiny_dir}/prediction_requests.parquet",
        *model_args,
    )
    assert len(scores) == 5
    assert all((row["prediction"] is None) != (row["error"] is None) for row in scores)
    assert run("predict", 120, "--model-code", 0, *model_args)[0]["prediction"] > 0
    assert (
        run("predict", 120, "--model-name", "unheard of", *model_args)[0]["error"]
        == "unknown_model"
    )


def test_tuned_forest_scores_requests(run, tiny_dir, tmp_path):
    table_args = (
        "--table",
        f"{tiny_dir}/realtime_events.parquet",
        "--key",
        "arrival_no",
    )
    report = run(
        "tune", *table_args, "--model", tmp_path, "--trees", 2, "--max-depth", 1, 4
    )
    assert [(row["max_depth"], row["chosen"]) for row in report] == [
        (1, False),
        (4, True),
    ]
    assert (
        run("predict", 120, "--model-code", 0, "--model", tmp_path)[0]["prediction"] > 0
    )


def test_train_applies_forest_hyperparameters(spark, run, tiny_dir, tmp_path):
    table_args = (
        "--table",
        f"{tiny_dir}/realtime_events.parquet",
        "--key",
        "arrival_no",
    )
    hyperparameter_args = ("--trees", 3, "--max-depth", 2, "--max-bins", 8, "--seed", 7)
    run("train", *table_args, "--model", tmp_path, *hyperparameter_args)
    forest = load_model(spark, str(tmp_path)).forest
    actual = (
        len(forest.trees),
        forest.getMaxDepth(),
        forest.getMaxBins(),
        forest.getSeed(),
    )
    assert actual == (3, 2, 8, 7)


def test_max_lateness_is_accepted_only_for_windowed_jobs(spark, capsys, run, tmp_path):
    write_lines(tmp_path / "inbox" / "a.jsonl", ['{"user_id": "u", "ts": 90000000}'])
    options = [
        f"--source={tmp_path}/inbox",
        f"--to={tmp_path}/out",
        "--max-lateness=1 day",
    ]
    run("stream", "hourly-usage", *options, f"--checkpoint={tmp_path}/state")
    assert (
        '"nextBatchWatermarkMs":3600000'
        in (tmp_path / "state" / "commits" / "0").read_text()
    )
    assert (
        cli.main(["stream", "jsonl", *options, f"--checkpoint={tmp_path}/other"], spark)
        == 1
    )
    assert "takes no --max-lateness" in capsys.readouterr().err


def test_streaming_jobs_can_be_chained(run, tmp_path):
    def run_stream(job, source, *options):
        output_args = ("--to", tmp_path / job, "--checkpoint", tmp_path / "state" / job)
        return run("stream", job, "--source", tmp_path / source, *output_args, *options)

    for batch_index, ids in enumerate(["aab", "bc"]):
        events = [make_request_event(event_id, 1) for event_id in ids]
        write_lines(
            tmp_path / "inbox" / f"{batch_index}.jsonl", [make_log_line(*events)]
        )
        run_stream("logs", "inbox", "--quarantine-path", tmp_path / "bad")
        assert run_stream("dedupe", "logs") == [{"rows_per_flush": [len(ids)]}]
    assert sorted(row["id"] for row in run_stream("dedupe", "logs", "--result")) == [
        "a",
        "b",
        "c",
    ]


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("DROP TABLE employees", "must start with SELECT"),
        ("SELECT nope FROM employees", "`nope`"),
    ],
)
def test_invalid_query_is_reported_without_traceback(
    spark, capsys, tmp_path, text, reason
):
    assert cli.main(["sql", text, "--warehouse", str(tmp_path)], spark) == 1
    assert reason in capsys.readouterr().err
