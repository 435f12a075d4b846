"""Marked stages: staged results that a restarted job can trust or must redo.

A stage attempt is written to its own folder ``<staging>/<stage>-<attempt>`` and counts as done
only once its completion marker exists, so a stop during the write leaves an unmarked folder
that later runs ignore (and never delete).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meshwork.session import write_marker

STAGE_MARKER = "_STAGE_COMPLETE"


def completed_attempt(spark: SparkSession, staging: str, stage: str) -> str | None:
    """The folder of a completed attempt of ``stage`` under ``staging``, if one exists."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{staging}/{stage}-*/{STAGE_MARKER}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if not found:
        return None
    return sorted(str(s.getPath().getParent().toString()) for s in found)[0]


def run_stage(spark: SparkSession, df: DataFrame, staging: str, stage: str) -> str:
    """Write ``df`` as a new attempt of ``stage`` and mark it complete; returns its folder.

    An attempt is complete only once its marker exists, so a stop during the write leaves an
    unmarked folder that later runs ignore (it is never read, and never deleted by the job).
    """
    folder = f"{staging}/{stage}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    write_marker(spark, f"{folder}/{STAGE_MARKER}")
    return folder


def written_once(spark: SparkSession, write: Callable[[str], None], out_path: str, staging: str) -> str:
    """Write a job's result under ``out_path`` unless a complete one is there; returns its folder.

    Every attempt has its own folder, named after the job's ``staging`` folder, so a restart
    neither takes a half-written result for a whole one nor that of another job for its own.
    """
    name = f"result-{zlib.crc32(staging.encode()):08x}"
    done = completed_attempt(spark, out_path, name)
    if done:
        return done
    folder = f"{out_path}/{name}-{uuid.uuid4().hex[:12]}"
    write(folder)
    write_marker(spark, f"{folder}/{STAGE_MARKER}")
    return folder
