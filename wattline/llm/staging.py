"""Tables kept for later steps in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattline.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back.

    Later steps then start from storage: nothing is computed twice, and an
    executor that is lost costs only its own tasks.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
