"""Read-only lookup arrays that executors map from files instead of holding them in memory.

Spark writes the arrays to the shared folder, ``SparkContext.addFile`` hands the
files to every executor, also to those that join later, and workers map them:
one copy per machine, of which only the pages in use take up memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadfold.llm.components import new_folder
from threadfold.sources.files import hadoop_fs


def packed(*arrays: np.ndarray) -> bytes:
    """One-dimensional arrays as a record: their number, sizes in bytes and data, each at a multiple of eight bytes.

    The record lacks one byte to the next multiple; the line feed that Spark
    writes after it fills that place.
    """
    sizes = np.array([len(arrays), *[a.nbytes for a in arrays]], np.int64)
    parts = [sizes.tobytes()]
    for a in arrays:
        parts += [a.tobytes(), bytes(-a.nbytes % 8)]
    return b"".join([*parts, bytes(7)])


def ship(records: DataFrame, name: str) -> list[str]:
    """Give the ``packed`` records in the only column of ``records`` to all executors; returns the names of the files."""
    spark = records.sparkSession
    path = new_folder(spark, name)
    records.select(F.col(records.columns[0]).cast("string")).write.option("lineSep", "\n").text(path)
    fs, folder, _ = hadoop_fs(spark, path)
    names = []
    for status in fs.listStatus(folder):
        file = status.getPath()
        if file.getName().startswith("part-") and status.getLen():
            spark.sparkContext.addFile(file.toString())
            names.append(file.getName())
    return sorted(names)


@lru_cache(maxsize=8)
def _maps(names: tuple[str, ...]) -> list[list[np.ndarray]]:
    records = []
    for name in names:
        data, at = np.memmap(SparkFiles.get(name), np.uint8, "r"), 0
        while at < len(data):
            count = int(data[at : at + 8].view(np.int64)[0])
            sizes = data[at + 8 : at + 8 * (count + 1)].view(np.int64)
            at += 8 * (count + 1)
            arrays = []
            for size in sizes.tolist():
                arrays.append(data[at : at + size])
                at += size + -size % 8
            records.append(arrays)
            at += 8
    return records


def maps(names: Sequence[str]) -> list[list[np.ndarray]]:
    """The records in these files, as bytes to be viewed in the types they were packed in."""
    return _maps(tuple(names))
