"""Publishing table snapshots so that reruns are safe.

A snapshot is a folder of one or more complete Parquet tables, in
the same layout as an export, so a snapshot can be read as the input of the
next job. It lives at a location derived from the job name and a
fingerprint of its inputs, so rerunning the same job on the same inputs
finds the same location:

    <location>/attempt-<k>/<table>.parquet/part-*.parquet
    <location>/attempt-<k>/_COMMITTED

Every write goes into a new ``attempt-<k>`` folder and the ``_COMMITTED``
marker is created only after all of its tables are written. Readers use the
lowest committed attempt. A job that stopped half way leaves an attempt
without a marker, which is ignored; the rerun writes the next attempt, and a
rerun after success writes nothing and returns the committed snapshot. No
folder is ever deleted or overwritten, and inputs are only read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from threadfold.session import work_root
from threadfold.sources.files import hadoop_fs
from threadfold.sources.tables import table_path

MARKER = "_COMMITTED"


def _statuses(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    fs, jpath, _ = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return [(path, -1, -1)]
    found = []
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        st = files.next()
        found.append((str(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
    return sorted(found)


def fingerprint(spark: SparkSession, paths: list[str], *parts: object) -> str:
    """A short stable hash of the input files (name, size, modification time) and parameters.

    The library version is part of it, so a release that changes what a job
    computes never picks up a snapshot an older release published.
    """
    from threadfold import __version__

    digest = hashlib.sha256(f"threadfold {__version__}\n".encode())
    for path in paths:
        for name, size, mtime in _statuses(spark, path):
            digest.update(f"{name}|{size}|{mtime}\n".encode())
    for part in parts:
        digest.update(f"{part!r}\n".encode())
    return digest.hexdigest()[:16]


def snapshot_location(spark: SparkSession, job: str, key: str) -> str:
    """Where the snapshot of ``job`` for inputs ``key`` lives, under the shared folder."""
    return f"{work_root(spark)}/snapshots/{job}/{key}"


def _attempts(spark: SparkSession, location: str) -> list[tuple[int, bool]]:
    fs, jpath, jvm = hadoop_fs(spark, location)
    if not fs.exists(jpath):
        return []
    found = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt-") and name[8:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)
            found.append((int(name[8:]), bool(fs.exists(marker))))
    return sorted(found)


def committed_attempt(spark: SparkSession, location: str) -> str | None:
    """Folder of the lowest committed attempt at ``location``, if any."""
    for number, done in _attempts(spark, location):
        if done:
            return f"{location}/attempt-{number}"
    return None


def publish(
    spark: SparkSession, location: str, tables: dict[str, DataFrame], sort_keys: dict[str, str] | None = None
) -> str:
    """Write ``tables`` as one snapshot at ``location`` unless one is committed there; returns its folder.

    ``sort_keys`` names a column per table to sort each output file by, so
    Parquet row-group statistics let later key lookups skip data.
    """
    done = committed_attempt(spark, location)
    if done is not None:
        return done
    attempts = _attempts(spark, location)
    target = f"{location}/attempt-{attempts[-1][0] + 1 if attempts else 0}"
    for name, rows in tables.items():
        key = (sort_keys or {}).get(name)
        out = rows.sortWithinPartitions(key) if key else rows
        out.write.mode("errorifexists").parquet(table_path(target, name))
    fs, _, jvm = hadoop_fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, MARKER), False).close()
    return target
