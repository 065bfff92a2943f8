"""Keeping the result of a step of an iterative job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from threadfold.session import work_root


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    A lost executor costs no recomputation, and the plan starts anew. A
    checkpoint would compute the rows twice and hand on what the planner has
    derived about them, which doubles with every round of a loop.
    """
    spark = frame.sparkSession
    path = f"{work_root(spark)}/steps/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
