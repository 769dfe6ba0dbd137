"""Atomic output replacement using versioned directories.

Tables, exports and models are stored as directories of numbered generations::

    telemetry_events.parquet/v000001-3f9c20ab/...
    telemetry_events.parquet/v000002-77d01e5c/...   <- current

A generation is published by adding a marker file after all its data is written. Readers see
the previous generation while a write is in progress, a failed job has no visible effect, and
caller-supplied paths are never deleted. :func:`list_superseded_dirs` lists what can be expired.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tokentrail.sources import files

_GENERATION_DIR_GLOB = "v" + "[0-9]" * 6 + "-*"
_PUBLISH_MARKER_GLOB = "_published-*.json"


@dataclass(frozen=True)
class Generation:
    """A published directory and the metadata recorded by its writer."""

    folder: str
    description: dict


def get_current_generation(spark: SparkSession, path: str) -> Generation | None:
    """Return the latest published generation of an output, or ``None`` if there is none."""
    return find_latest_published(spark, path, _GENERATION_DIR_GLOB)


def find_latest_published(
    spark: SparkSession, path: str, pattern: str
) -> Generation | None:
    """Return the last published directory, by name, under ``path`` that matches a glob pattern."""
    markers = files.find(spark, path, f"{pattern}/{_PUBLISH_MARKER_GLOB}")
    if not markers:
        return None
    description = json.loads(files.read_text(spark, markers[-1]))
    return Generation(posixpath.dirname(markers[-1]), description)


def list_generation_dirs(spark: SparkSession, path: str) -> list[str]:
    """List an output's generation directories, including unpublished ones, oldest first."""
    return files.find(spark, path, _GENERATION_DIR_GLOB)


def get_current_dir(spark: SparkSession, path: str) -> str:
    """Return the current generation's directory, or ``path`` if none is published."""
    generation = get_current_generation(spark, path)
    return generation.folder if generation else path


@contextmanager
def replacing(spark: SparkSession, path: str, description: dict) -> Iterator[str]:
    """Yield a new generation directory to write to, and publish it if the block succeeds."""
    existing_dirs = list_generation_dirs(spark, path)
    next_version = (
        int(posixpath.basename(existing_dirs[-1])[1:7]) + 1 if existing_dirs else 1
    )
    generation_dir = f"{path}/v{next_version:06d}-{uuid.uuid4().hex[:8]}"
    yield generation_dir
    publish_generation(spark, generation_dir, description)


def publish_generation(
    spark: SparkSession, generation_dir: str, description: dict
) -> None:
    """Publish a generation, or update its metadata if it is already published."""
    marker_version = len(files.find(spark, generation_dir, _PUBLISH_MARKER_GLOB)) + 1
    marker_name = _PUBLISH_MARKER_GLOB.replace("*", f"{marker_version:06d}")
    files.create_text(spark, f"{generation_dir}/{marker_name}", json.dumps(description))


def list_superseded_dirs(spark: SparkSession, path: str) -> list[str]:
    """List directories older than the current generation, which a retention policy can delete."""
    generation = get_current_generation(spark, path)
    if generation is None:
        return []
    return [
        directory
        for directory in list_generation_dirs(spark, path)
        if directory < generation.folder
    ]
