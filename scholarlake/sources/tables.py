"""Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scholarlake.schemas import TABLES
from scholarlake.session import run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    What follows no longer depends on the executors that computed it, so the write's
    shuffle files are removed at its end, not with some later garbage collection.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a written layer; a missing layer is a quiet ``None``, not an error."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now, so a missing path is reported here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
