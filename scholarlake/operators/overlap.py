"""How many works topics and institutions share, from small stored summaries.

A summary is a theta sketch of a name's work ids.  It holds up to 2 ** 12 ids exactly and a
uniform sample of more, so two summaries can be intersected.  Each call of ``add_rows`` adds
the summaries of its own rows; reading unites those of a name, so old rows are never needed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LG_ENTRIES = 12
KINDS = ("topic", "institution")


def add_rows(rows: DataFrame, root: str) -> None:
    """Add the works of authorship rows to the summaries under ``root``, and the pairs of names that occur together."""
    rows = rows.where("work_id IS NOT NULL")
    for kind in KINDS:
        ids = F.concat(F.lit("="), F.col("work_id"))  # sketches skip empty texts
        (rows.where(F.col(kind).isNotNull()).groupBy(kind).agg(F.theta_sketch_agg(ids, LG_ENTRIES).alias("works"))
         .write.mode("append").parquet(f"{root}/{kind}"))
    rows.select(*KINDS).na.drop().distinct().write.mode("append").parquet(f"{root}/pairs")


def shared_works(spark: SparkSession, root: str) -> DataFrame:
    """topic, institution, topic_works, institution_works and shared_works of every pair that occurs together.

    Numbers are exact while a name has no more than 4,096 works, and estimates with a
    standard error of 1.6 % beyond.  Institutions are joined first: most of their
    summaries are small, so little is moved to meet the topics' larger ones.
    """
    pairs = spark.read.parquet(f"{root}/pairs").distinct()
    for kind in reversed(KINDS):
        united = spark.read.parquet(f"{root}/{kind}").groupBy(kind).agg(F.theta_union_agg("works", LG_ENTRIES).alias(f"{kind}_sketch"))
        pairs = pairs.join(united, kind)
    size = F.theta_sketch_estimate
    topic, institution = F.col("topic_sketch"), F.col("institution_sketch")
    return pairs.select(*KINDS, size(topic).alias("topic_works"), size(institution).alias("institution_works"),
                        size(F.theta_intersection(topic, institution)).alias("shared_works"))
