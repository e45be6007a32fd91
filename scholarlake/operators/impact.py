"""Works across snapshots and institutions: growth of citations, and who publishes together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.text import snapshot_time
from scholarlake.operators.latest import latest_work_candidates

PAIR_BLOCK = 64  # institutions of a work whose pairs one row makes


def institution_collaborations(silver: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Every pair of institutions with works in common: shared_works, and each one's works_a and works_b.

    A work with n institutions has about n * n / 2 pairs.  Its list is cut into blocks that are
    dealt out with the names behind them, so the pairs of a very large work are made by many tasks.
    """
    members = silver.where("work_id IS NOT NULL AND institution IS NOT NULL").select("work_id", "institution").distinct()
    works = members.groupBy("institution").agg(F.count(F.lit(1)).alias("works"))
    lists = members.groupBy("work_id").agg(F.array_sort(F.collect_set("institution")).alias("names")).where(F.size("names") > 1)
    start = F.explode(F.sequence(F.lit(1), F.size("names") - 1, F.lit(block))).alias("start")
    blocks = (lists.select("work_id", "names", start)
              .select("work_id", "start", F.slice("names", F.col("start"), F.size("names")).alias("names")).repartition("work_id", "start"))
    firsts = blocks.select("names", F.posexplode(F.slice("names", 1, block)).alias("k", "institution_a"))
    pairs = firsts.select("institution_a", F.explode(F.slice("names", F.col("k") + 2, F.size("names"))).alias("institution_b"))
    shared = pairs.groupBy("institution_a", "institution_b").agg(F.count(F.lit(1)).alias("shared_works"))
    return (shared.join(works.select(F.col("institution").alias("institution_a"), F.col("works").alias("works_a")), "institution_a")
            .join(works.select(F.col("institution").alias("institution_b"), F.col("works").alias("works_b")), "institution_b")
            .select("institution_a", "institution_b", "shared_works", "works_a", "works_b"))


def institution_impact(silver: DataFrame) -> DataFrame:
    """institution, works, citations and mean_score, its works' mean citations relative to those of their field and year.

    Each work counts once, with its latest values, in full for each of its institutions.
    Works without a field are left out; where a field and year have no citations, scores are 0.
    """
    works = latest_work_candidates(silver).where("field IS NOT NULL").select("work_id", "field", "publication_year", "cited_by_count")
    peers = works.groupBy("field", "publication_year").agg(F.avg("cited_by_count").alias("usual"))
    scored = works.join(peers, ["field", "publication_year"]).select(
        "work_id", "cited_by_count", F.when(F.col("usual") > 0, F.col("cited_by_count") / F.col("usual")).otherwise(0.0).alias("score"))
    members = silver.where("work_id IS NOT NULL AND institution IS NOT NULL").select("work_id", "institution").distinct()
    return members.join(scored, "work_id").groupBy("institution").agg(
        F.count(F.lit(1)).alias("works"), F.sum("cited_by_count").alias("citations"), F.avg("score").alias("mean_score"))


def citation_growth(silver: DataFrame) -> DataFrame:
    """Per work seen at two times or more: its first and latest citations, the gain, and the gain per day.

    Both ends of a work are found in one aggregation, so its snapshots in between are
    reduced to two rows inside each partition.
    """
    seen = silver.where("work_id IS NOT NULL").withColumn("seen", snapshot_time(F.col("source_file")))
    row = F.struct("seen", "cited_by_count", "title", "topic")
    first = F.min_by(row, F.struct("seen", "source_file", "work_pos", "author_pos")).alias("first")
    last = F.max_by(row, F.struct("seen", "source_file", -F.col("work_pos"), -F.col("author_pos"))).alias("last")
    gain = F.col("last.cited_by_count") - F.col("first.cited_by_count")
    days = (F.unix_seconds("last.seen") - F.unix_seconds("first.seen")) / 86400
    return (seen.groupBy("work_id").agg(first, last).where("first.seen < last.seen")
            .select("work_id", "last.title", "last.topic", F.col("first.seen").alias("first_seen"), F.col("last.seen").alias("last_seen"),
                    F.col("first.cited_by_count").alias("citations_first"), F.col("last.cited_by_count").alias("citations_last"),
                    gain.alias("gain"), (gain / days).alias("gain_per_day")))
