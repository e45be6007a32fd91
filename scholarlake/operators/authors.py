"""Authors told apart by their ids: who is the same person, and how they rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.text import composed
from scholarlake.operators.components import connected_components
from scholarlake.operators.latest import latest_work_candidates
from scholarlake.operators.ranking import global_positions


def merge_author_ids(silver: DataFrame) -> DataFrame:
    """author_id, person_id (the smallest id of the same person) and ids, the number of that person's ids.

    Ids with a name and an institution in common are one person, over any number of such
    links.  Names agree up to surrounding spaces, case and the way accents are typed.  All ids
    of a name at an institution are linked with the smallest of them, never pair by pair.
    """
    silver = silver.where("author_id IS NOT NULL")
    places = (silver.select("author_id", F.lower(F.trim("author_name")).alias("name"), "institution")
              .where("name <> '' AND trim(institution) <> ''").distinct()
              .withColumn("name", composed("name")))
    least = places.groupBy("name", "institution").agg(F.min("author_id").alias("b"))
    persons = connected_components(places.join(least, ["name", "institution"]).select(F.col("author_id").alias("a"), "b"))
    ids = persons.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    merged = persons.join(ids, "component").select(F.col("node").alias("author_id"), "component", "ids")
    return (silver.select("author_id").distinct().join(merged, "author_id", "left")
            .select("author_id", F.coalesce("component", "author_id").alias("person_id"), F.coalesce("ids", F.lit(1)).alias("ids")))


def author_h_index(silver: DataFrame) -> DataFrame:
    """author_id, author_names, works, citations and h_index, every work counted once at its latest count.

    An author's works are reduced to how many have each citation count, and only those few
    numbers are put in order, so no list of works is sorted.
    """
    named = silver.where("author_id IS NOT NULL").groupBy("author_id").agg(F.array_sort(F.collect_set("author_name")).alias("author_names"))
    written = silver.where("author_id IS NOT NULL AND work_id IS NOT NULL").select("author_id", "work_id").distinct()
    latest = latest_work_candidates(silver).select("work_id", "cited_by_count")
    counts = written.join(latest, "work_id").groupBy("author_id", "cited_by_count").agg(F.count(F.lit(1)).alias("works"))
    reached = F.sum("works").over(Window.partitionBy("author_id").orderBy(F.desc("cited_by_count")))  # works with at least as many
    index = counts.withColumn("reached", reached).groupBy("author_id").agg(
        F.sum("works").alias("works"), F.sum(F.col("works") * F.col("cited_by_count")).alias("citations"),
        F.greatest(F.lit(0), F.max(F.least("reached", "cited_by_count"))).alias("h_index"))
    return named.join(index, "author_id").select("author_id", "author_names", "works", "citations", "h_index")


def _ranked(silver: DataFrame, key: str, rank: str) -> DataFrame:
    totals = silver.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("cited_by_count").alias("total_citations"))
    return global_positions(totals, [F.desc("total_citations"), F.asc(key)], rank).withColumn(rank, F.col(rank).cast("long"))


def author_id_rankings(silver: DataFrame) -> DataFrame:
    """Every author id's rank by citations, its names, and the best rank that one of these names reaches.

    Namesakes share the rank of their name.  Both rankings are complete; ranks are numbered
    partition by partition, so no task sorts all authors.
    """
    names = silver.where("author_id IS NOT NULL AND author_name IS NOT NULL").select("author_id", "author_name").distinct()
    named = (names.join(_ranked(silver, "author_name", "name_rank"), "author_name").groupBy("author_id")
             .agg(F.array_sort(F.collect_set("author_name")).alias("author_names"), F.min("name_rank").alias("name_rank")))
    return _ranked(silver, "author_id", "rank").join(named, "author_id", "left").select(
        "rank", "author_id", F.coalesce("author_names", F.array().cast("array<string>")).alias("author_names"),
        "total_citations", "name_rank")
