"""Access to the stored input tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridworks.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root``."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))
