"""Writers for results.

JSON Lines for small result sets that people read, Parquet for the enriched export
and loads that other jobs read back. Every writer replaces its own folder whole and
touches nothing beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the rows of ``df`` as JSON Lines (NULL fields are omitted)."""
    df.write.mode("overwrite").json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with the rows of ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
