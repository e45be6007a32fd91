"""Triage of raw snapshot files and the list of works they hold.

Input is any DataFrame of snapshot-file rows (``path``, ``content``; see
``scholarlake.sources.bronze``).  A file is usable only when its whole
text is one JSON array; every other file is reported with its reason and
skipped, never failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.json import OK, array_read, document_parts, element_texts

IS_OBJECT = r"^\s*\{"
# What may hold a number that Spark's JSON functions round: a very long one, a long one with an exponent, a very large or small one.
LONG_NUMBER = r"[0-9.]{39}|[0-9.]{16}[eE]|[0-9][eE][+-]?[0-9]{3}"


def explode_parsed(df: DataFrame, array_col: str, pos_col: str, value_col: str) -> DataFrame:
    """One row per element of a computed array, with its 0-based position.

    For a plain explode Spark infers a filter (array not null and not
    empty) and pushes it below the projection that computes the array,
    copying the JSON parse into an interpreted filter.  The outer form
    infers nothing; its placeholder rows for null or empty arrays are
    dropped by position above the explode, where the parse is done.
    """
    others = [c for c in df.columns if c != array_col]
    out = df.select(*others, F.posexplode_outer(array_col).alias(pos_col, value_col))
    return out.where(F.col(pos_col).isNotNull())


def triaged(files: DataFrame) -> DataFrame:
    """Snapshot rows with ``status`` and, for usable files, ``elements``.

    The document read is its own column, so it runs once per file however
    often the status and elements refer to it.
    """
    read = files.withColumn("_read", array_read(F.col("content")))
    status, elements = document_parts(F.col("content"), F.col("_read"))
    return (read.withColumn("_status", status)
            .select(*files.columns, F.col("_status").alias("status"),
                    F.when(F.col("_status") == OK, elements).alias("elements")))


def triage_files(files: DataFrame) -> DataFrame:
    """One row per file: path, status and n_works.

    status is ``unreadable`` (no content), ``malformed`` (not exactly one
    standard JSON value: empty, cut short, NaN/Infinity tokens, trailing
    junk), ``not_a_list`` (one value that is not an array) or ``ok``.
    n_works counts the array elements of ``ok`` files, nulls and
    non-objects included, and is null otherwise.
    """
    return file_report(triaged(files))


def file_report(triaged_files: DataFrame) -> DataFrame:
    """path, status and n_works of files that ``triaged`` has parsed already."""
    return triaged_files.select(
        "path", "status",
        F.when(F.col("status") == OK, F.size("elements")).cast("bigint").alias("n_works"),
    )


def bronze_elements(files: DataFrame, already_triaged: bool = False) -> DataFrame:
    """One row per array element of the usable files, in file order.

    Columns: source_file, work_pos (0-based), element (the element's JSON
    text, null for a JSON null).  Every element is kept, so works repeated
    across snapshots all appear.  Pass ``already_triaged`` with the output
    of ``triaged`` to reuse one parse.
    """
    # ``elements`` is null except for usable files, so no status filter is
    # needed; see ``explode_parsed`` for why the outer form is used.
    return explode_parsed((files if already_triaged else triaged(files)).select(
        F.col("path").alias("source_file"), "elements"), "elements", "work_pos", "element")


def read_bronze_works(files: DataFrame) -> DataFrame:
    """source_file, work_pos, work_id and title of every element of usable files."""
    elements = bronze_elements(files)
    record = F.when(F.col("element").rlike(IS_OBJECT),
                    F.from_json("element", "id string, title string"))
    return elements.select(
        "source_file", F.col("work_pos").cast("int").alias("work_pos"),
        record.getField("id").alias("work_id"), record.getField("title").alias("title"),
    )


def json_roundtrip(files: DataFrame) -> DataFrame:
    """Each element of the usable files decoded and encoded again as JSON text.

    Each element is read as a variant of its own, which keeps every value's
    JSON type (strings stay quoted, numbers keep their digits), and written
    back with explicit nulls and unescaped Unicode; a null element gives the
    text ``null``.  An element that no variant can hold stops the job with an
    error.  Repeated keys need ``spark.sql.variant.allowDuplicateKeys``.
    The rare files with very long numbers are split by Python's decoder, which
    leaves every digit as it is.
    """
    long = triaged(files.where(F.col("content").rlike(LONG_NUMBER))).where(F.col("elements").isNotNull())
    exact = explode_parsed(long.select(F.col("path").alias("source_file"), element_texts("content").alias("_texts")), "_texts", "work_pos", "work_json")
    files = files.where(~F.col("content").rlike(LONG_NUMBER))
    values = F.get(F.from_json(F.concat(F.lit("["), F.col("content"), F.lit("]")), "array<array<variant>>"), F.lit(0))
    zipped = triaged(files).select(
        F.col("path").alias("source_file"),
        F.when(F.col("elements").isNotNull(), F.arrays_zip(F.col("elements").alias("text"), values.alias("value"))).alias("_zip"))
    pairs = explode_parsed(zipped, "_zip", "work_pos", "e")
    lost = F.raise_error(F.concat(F.lit("no variant can hold element "), F.col("work_pos"), F.lit(" of "), F.col("source_file")))
    return exact.withColumn("work_pos", F.col("work_pos").cast("int")).unionByName(pairs.select(
        "source_file", F.col("work_pos").cast("int").alias("work_pos"),
        F.when(F.col("e.text").isNull(), F.lit("null")).otherwise(
            F.coalesce(F.to_json(F.col("e.value")), lost.cast("string"))).alias("work_json"),
    ))
