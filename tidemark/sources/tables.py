"""Access to the input tables of a data folder, and to a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BARS = "bars"
UNIVERSE_LINES = "universe_lines"
SIGNALS = "signals"
RUN_FILES = "run_files"
RATE_CARD = "rate_card"
CORPORATE_ACTIONS = "corporate_actions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables use it, so every executor
    can read what another wrote.  The setting is read from the session and
    never changed here; a session without it is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; it must name a folder every executor can reach")
    return f"{root.rstrip('/')}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts the lineage (a lost executor re-reads files instead of recomputing
    the plan) and, unlike an unpersisted ``checkpoint``, computes the plan
    only once.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing is stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
