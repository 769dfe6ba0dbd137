"""Input readers and scratch output locations for the runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokentrail import schemas
from tokentrail.sources.lines import restore_files, restore_unordered
from tokentrail.sources.scratch import new_scratch_path
from tokentrail.sources.warehouse import Warehouse


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table."""
    return Warehouse(spark, data_dir).table(schemas.EVENTS_TABLE)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the optional employee directory."""
    return Warehouse(spark, data_dir).employees()


def read_events_and_employees(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the event table and the employee directory."""
    return events(spark, data_dir), employees(spark, data_dir)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw log lines."""
    return Warehouse(spark, data_dir).table("log_lines")


def stage_log_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived log lines as JSONL files and return the staging path."""
    return restore_unordered(
        read_log_lines(spark, data_dir), new_scratch_path(spark, "logs")
    )


def read_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed log envelopes awaiting ingestion, numbered by ``batch_id``."""
    return Warehouse(spark, data_dir).table("log_batches")


def read_employee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of employee directory exports."""
    return Warehouse(spark, data_dir).table("employee_lines")


def stage_employee_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived employee directory exports as CSV files and return the staging path."""
    return restore_files(
        read_employee_lines(spark, data_dir), new_scratch_path(spark, "directory")
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded live feed."""
    return Warehouse(spark, data_dir).table("realtime_events")


def read_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated token prediction requests."""
    return Warehouse(spark, data_dir).table("prediction_requests")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat turns and their text."""
    return Warehouse(spark, data_dir).table("conversations")


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse for one run's output."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
