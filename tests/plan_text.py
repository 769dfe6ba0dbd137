"""Physical plans as text."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def executed_plan(frame: DataFrame) -> str:
    """The formatted plan; the final adaptive one if the frame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        frame.explain("formatted")
    return text.getvalue()


def shuffled_bytes(frame: DataFrame) -> float:
    """Collect the frame, and return the uncompressed size of all that it shuffled."""
    frame.collect()
    stages = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", executed_plan(frame)
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in stages
    )
