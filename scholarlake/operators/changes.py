"""What changed from one snapshot of a search term to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.json import OK
from scholarlake.functions.numbers import lenient_int
from scholarlake.functions.text import snapshot_term, snapshot_time
from scholarlake.operators.bronze import IS_OBJECT, triaged
from scholarlake.sources.tables import stored


def snapshot_changes(files: DataFrame) -> DataFrame:
    """Works that entered, left or changed their citations since the snapshot before of the same term.

    Columns: source_file, previous_file, work_id, change, citations_before, citations_after.
    A term's usable files are ordered by the time in their names, then by path; files named
    otherwise are left out.  Every file is parsed once: its few needed values are stored, and
    each row then counts towards two comparisons, with the file before and with the one after.
    """
    record = lambda e: F.when(e.rlike(IS_OBJECT), F.from_json(e, "id string, cited_by_count string"))
    works = stored(
        triaged(files).select("path", "status", F.posexplode_outer(F.transform("elements", record)).alias("place", "work"))
        .select("path", "status", "place", F.col("work.id").alias("work_id"), lenient_int(F.col("work.cited_by_count")).alias("citations")),
        "changes").where(F.col("status") == OK).drop("status")
    in_order = Window.partitionBy("term").orderBy(snapshot_time(F.col("path")), "path")
    neighbours = (works.select("path").distinct().withColumn("term", snapshot_term(F.col("path"))).where("term IS NOT NULL")
                  .select("path", F.lag("path").over(in_order).alias("before"), F.lead("path").over(in_order).alias("after")))
    sides = F.array(F.struct(F.col("path").alias("source_file"), F.col("before").alias("previous_file"), F.lit(True).alias("later")),
                    F.struct(F.col("after").alias("source_file"), F.col("path").alias("previous_file"), F.lit(False).alias("later")))
    compared = (works.where("work_id IS NOT NULL").join(neighbours, "path").select("work_id", "place", "citations", F.inline(sides))
                .where("source_file IS NOT NULL AND previous_file IS NOT NULL"))
    first = lambda later: F.min(F.when(F.col("later") == later, F.struct("place", "citations")))["citations"]  # of repeats in a file
    both = compared.groupBy("source_file", "previous_file", "work_id").agg(
        first(False).alias("citations_before"), first(True).alias("citations_after"))
    change = (F.when(F.col("citations_before").isNull(), "entered").when(F.col("citations_after").isNull(), "left")
              .when(F.col("citations_before") != F.col("citations_after"), "changed"))
    return (both.withColumn("change", change).where("change IS NOT NULL")
            .select("source_file", "previous_file", "work_id", "change", "citations_before", "citations_after"))
