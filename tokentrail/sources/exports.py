"""JSON Lines and CSV exports for downstream systems. Each export replaces the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from tokentrail.functions.columns import to_column
from tokentrail.functions.json_safe import to_json_safe
from tokentrail.sources import generations

# RFC 4180: quotes are escaped by doubling them, and whitespace is part of a field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Each compressed file is read by a single task, so cap the number of lines per file.
LINES_PER_COMPRESSED_FILE = 100_000


def to_json_records(rows: DataFrame) -> DataFrame:
    """Serialize each row as a strict JSON object in a ``record`` column, including null fields."""
    fields = [
        to_json_safe(to_column(f.name), f.dataType).alias(f.name) for f in rows.schema
    ]
    return rows.select(
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("record")
    )


def export_lines(lines_df: DataFrame, path: str, compression: str | None = None) -> str:
    """Write a single string column as UTF-8 lines and return the output directory."""
    writer = lines_df.write
    if compression:
        writer = writer.option("maxRecordsPerFile", LINES_PER_COMPRESSED_FILE)
    with generations.replacing(
        lines_df.sparkSession, path, {"format": "jsonl"}
    ) as output_dir:
        writer.text(output_dir, compression)
    return output_dir


def export_json(rows: DataFrame, path: str, compression: str | None = None) -> str:
    """Write a DataFrame as strict JSON Lines and return the output directory."""
    return export_lines(to_json_records(rows), path, compression)


def export_csv(rows: DataFrame, path: str, compression: str | None = None) -> str:
    """Write a flat DataFrame as CSV with a header and return the output directory.

    Nulls and empty strings are both written as empty fields.
    """
    with generations.replacing(
        rows.sparkSession, path, {"format": "csv"}
    ) as output_dir:
        rows.write.csv(
            output_dir, compression=compression, emptyValue="", **_CSV_OPTIONS
        )
    return output_dir


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`export_csv`, validating each file's header against the schema."""
    export_dir = generations.get_current_dir(spark, path)
    return spark.read.csv(
        export_dir,
        schema,
        multiLine=True,
        enforceSchema=False,
        lineSep="\n",
        **_CSV_OPTIONS,
    )
