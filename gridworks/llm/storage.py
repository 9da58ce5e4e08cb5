"""Intermediate tables in the cluster's shared folder, and texts on their way to Python tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridworks.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return the stored copy.

    The copy cuts the lineage: later stages, retries after a lost executor and
    repeated uses read it instead of computing ``df`` again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows with texts that a Python task is handed at once.
TEXTS_PER_BATCH = 1000


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` of every row, for functions that run in Python tasks.

    Lowers the session's Arrow batch size where it is larger than ``TEXTS_PER_BATCH``, so that
    a batch of long texts, and all that is made from it, stays small.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(key)) <= TEXTS_PER_BATCH:
        docs.sparkSession.conf.set(key, str(TEXTS_PER_BATCH))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
