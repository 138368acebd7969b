"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starmetrics.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write the rows once, below the session's checkpoint folder, and read them from there.

    Later jobs then neither repeat the work nor depend on the executors that did it.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
