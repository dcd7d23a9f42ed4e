"""Publishing a report as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def publish_report(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier copy) and return the table read back.

    Files become visible only when the write job commits, so a stopped run
    leaves no partially visible table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
