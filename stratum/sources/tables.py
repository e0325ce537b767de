"""Versioned Parquet tables on any Hadoop-compatible file system.

A table is a folder of versions, ``<root>/version=<n>-<attempt>/``.  A
version counts once Spark has written its ``_SUCCESS`` marker, so a job that
dies half-way leaves no visible change, and a version that is already
committed is not written again after a restart.  Re-running a job replaces
the table (a new version becomes current) without appending to it, and
nothing is deleted: an abandoned attempt is simply never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """``(version, tag, path)`` of every version of ``root`` whose write completed."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        # version=<n>[-<tag>]-<attempt>: the number is first, the attempt last.
        number, _, rest = name[len(VERSION_PREFIX):].partition("-")
        if number.isdigit() and rest and fs.exists(status.getPath().suffix("/_SUCCESS")):
            tag = rest.rpartition("-")[0]
            out.append((int(number), tag, status.getPath().toString()))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """``{version: path}`` for every version of ``root`` whose write completed."""
    out: dict[int, str] = {}
    for n, _, path in _committed(spark, root):
        out.setdefault(n, path)
    return out


def committed_tags(spark: SparkSession, root: str) -> set[str]:
    """Tags given to committed versions (for example the batch each one applied)."""
    return {tag for _, tag, _ in _committed(spark, root) if tag}


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return max(versions) if versions else None


def write_version(df: DataFrame, root: str, version: int | None = None, tag: str = "") -> str:
    """Write ``df`` as a version of the table at ``root``; return the version's path.

    With ``version`` None the next number is taken.  A version already
    committed is returned as it is, which makes a re-run after a restart
    apply once.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    if version is None:
        version = max(versions) + 1 if versions else 0
    if version in versions:
        return versions[version]
    if "/" in tag:
        raise ValueError("a version tag may not contain '/'")
    label = f"-{tag}" if tag else ""
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{version:010d}{label}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Read a committed version (the current one by default)."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(versions[max(versions) if version is None else version])


def read_all_versions(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Union of every committed version: a table that grows by appended versions."""
    paths = list(committed_versions(spark, root).values())
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)
