"""Flatten nested work records to one clean row per authorship (silver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.json import STRICT_JSON
from scholarlake.functions.nested import first_institution, topic_columns
from scholarlake.functions.numbers import lenient_int
from scholarlake.operators.bronze import IS_OBJECT, bronze_elements, explode_parsed
from scholarlake.schemas import SILVER_COLUMNS, WORK_RECORD


def parse_work(element: Column) -> Column:
    """A work record from its JSON text; null for null or non-object elements."""
    return F.when(element.rlike(IS_OBJECT), F.from_json(element, WORK_RECORD, STRICT_JSON))


def work_columns(work: Column) -> list[Column]:
    """work_id, title, cleaned year and citations and the topic path of a work."""
    return [
        work.getField("id").alias("work_id"),
        work.getField("title").alias("title"),
        lenient_int(work.getField("publication_year")).alias("publication_year"),
        lenient_int(work.getField("cited_by_count")).alias("cited_by_count"),
        *topic_columns(work.getField("primary_topic")),
    ]


def flatten_authorships(works: DataFrame, work_col: str = "work", keep: list[str] | None = None,
                        require: Column | None = None) -> DataFrame:
    """One row per authorship of each work, in order; null titles dropped.

    Works with a null or empty authorship list give no rows (the plain,
    not the outer, explode).  author_name and author_id are null when the
    author is absent; institution is the first listed affiliation only.
    ``keep`` names columns carried through unchanged (such as the file
    and position of the work); ``require`` is a further condition on the
    work's cleaned columns for it to give rows at all.  Only the needed
    fields are projected before the explode, so a work's other columns
    are not repeated.
    """
    keep = keep or []
    w = F.col(work_col)
    # Untitled works get no authorship list, so they give no rows without a
    # filter being pushed onto the parse.
    slim = works.select(*keep, *work_columns(w), w.getField("authorships").alias("_authorships"))
    gate = F.col("title").isNotNull() if require is None else F.col("title").isNotNull() & require
    slim = slim.withColumn("_authorships", F.when(gate, F.col("_authorships")))
    rows = explode_parsed(slim, "_authorships", "author_pos", "_a")
    a = F.col("_a")
    return (rows
            .select(
                *[c for c in ["work_id", "title", "publication_year", "cited_by_count", "topic", "domain", "field"]],
                a.getField("author").getField("display_name").alias("author_name"),
                a.getField("author").getField("id").alias("author_id"),
                first_institution(a.getField("institutions")).alias("institution"),
                *keep,
                F.col("author_pos").cast("int").alias("author_pos"),
            ))


def bronze_to_silver_rows(files: DataFrame, already_triaged: bool = False,
                          require: Column | None = None) -> DataFrame:
    """Silver rows of a set of snapshot files, in silver column order.

    Bad files are skipped (see ``triage_files``); each object element with
    a non-null authorship list gives one row per authorship.  ``require``
    keeps only works meeting a condition on their cleaned columns.
    """
    elements = bronze_elements(files, already_triaged).select(
        "source_file", F.col("work_pos").cast("int").alias("work_pos"),
        parse_work(F.col("element")).alias("work"),
    )
    return flatten_authorships(elements, keep=["source_file", "work_pos"], require=require).select(*SILVER_COLUMNS)


def corpus_authorships(works: DataFrame) -> DataFrame:
    """Silver-like rows straight from the nested corpus table, for a full build.

    Same cleaning as silver; there is no file, so only author_pos is kept.
    """
    nested = works.select(F.struct(*[F.col(c) for c in ["id", "title", "publication_year",
                                                         "cited_by_count", "primary_topic",
                                                         "authorships"]]).alias("work"))
    return flatten_authorships(nested).select(
        "work_id", "title", "publication_year", "cited_by_count", "topic", "domain", "field",
        "author_name", "author_id", "institution", "author_pos")


def lenient_numbers(works: DataFrame) -> DataFrame:
    """work_id with year and citations parsed by ``lenient_int``."""
    return works.select(F.col("id").alias("work_id"),
                        lenient_int(F.col("publication_year")).alias("publication_year"),
                        lenient_int(F.col("cited_by_count")).alias("cited_by_count"))


def topic_hierarchy(works: DataFrame) -> DataFrame:
    """work_id with its topic, domain and field names."""
    return works.select(F.col("id").alias("work_id"), *topic_columns(F.col("primary_topic")))
