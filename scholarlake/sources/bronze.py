"""Raw snapshot files, as a batch or as a stream.

All readers give the same shape: ``path`` (relative to the bronze root
when read from a folder), ``modified_at``, ``size_bytes`` and ``content``,
the whole text of the file.  Each file is one row, so files are never
split; the harvest bounds their size by its per-request limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from scholarlake.schemas import SNAPSHOT_FILE

SNAPSHOT_GLOB = "*.{json,txt}"


def _relative(path: Column, root: str) -> Column:
    # Keep paths relative to the bronze root so results do not depend on
    # where the folder is mounted.
    bare = root.rstrip("/").split("://", 1)[-1]
    return F.regexp_replace(path, r"^[a-zA-Z]+:(//)?" + _quote(bare) + "/", "")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def _as_snapshot_rows(raw: DataFrame, root: str) -> DataFrame:
    return raw.select(
        _relative(F.col("_metadata.file_path"), root).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )


def read_snapshot_folder(spark: SparkSession, root: str) -> DataFrame:
    """All snapshot files under ``root``, flat or in ``snapshot=`` folders.

    ``wholetext`` makes each file one row; ``recursiveFileLookup`` is needed
    because flat files next to partition folders would otherwise be skipped.
    A file that cannot be read keeps its row, with null ``size_bytes`` and
    ``content``: the text reader leaves it out, a listing of the folder has it.
    The folder is listed first, so a file that arrives meanwhile is read or left
    out, but never reported as unreadable.  Only paths are compared; texts stay
    in the tasks that read them.
    """
    def reader(kind: str) -> DataFrameReader:
        return (spark.read.format(kind).option("recursiveFileLookup", True).option("pathGlobFilter", SNAPSHOT_GLOB))

    listed = reader("binaryFile").load(root).select(
        _relative(F.col("_metadata.file_path"), root).alias("path"), F.col("modificationTime").alias("modified_at"))
    texts = _as_snapshot_rows(reader("text").option("wholetext", True).option("ignoreCorruptFiles", True).load(root), root)
    unread = listed.join(texts.select("path"), "path", "left_anti")
    return texts.unionByName(unread, allowMissingColumns=True)


def stream_snapshot_folder(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot files arriving in ``root``, oldest modification time first."""
    reader = (spark.readStream.format("text")
              .option("wholetext", True)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", SNAPSHOT_GLOB))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_snapshot_rows(reader.load(root), root)


def stream_snapshot_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a snapshot-file table as they are appended to it.

    The table is a folder of parquet parts (or a single part); every new
    part is read once, in modification order, and the source's own log
    keeps progress across restarts.
    """
    reader = spark.readStream.schema(SNAPSHOT_FILE).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
