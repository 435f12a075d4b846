"""Tables kept as numbered version folders ``<base>/v=NNNNNN`` on shared storage.

A version is visible once Spark's job commit has written its ``_SUCCESS`` marker, so a load
that stops half-way leaves an invisible folder and the previous version stays current.
Nothing is ever deleted; a new load writes the next number.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def committed_versions(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """``(version, folder)`` of every committed version under ``base``, oldest first."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/v=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    out = []
    for status in found:
        folder = str(status.getPath().getParent().toString())
        out.append((int(folder.rsplit("v=", 1)[1]), folder))
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the highest committed version under ``base``, or None."""
    versions = committed_versions(spark, base)
    return versions[-1][1] if versions else None


def next_version_path(spark: SparkSession, base: str) -> str:
    """Folder for the version after the highest one present (committed or not)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/v=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    numbers = [int(str(s.getPath().getName()).split("=", 1)[1]) for s in found]
    return f"{base.rstrip('/')}/v={(max(numbers) + 1) if numbers else 0:06d}"
