"""Stored cursor-paged API responses joined up into work lists.

A chain is one harvest run of one search term.  Its first page was
requested with cursor ``*``; each later page was requested with the
``next_cursor`` of the page before.  The walk stops before a page that
failed (status other than 200, unparseable body, no results) and after a
page without a next cursor or whose cursor leads to no stored page or
back to a page already walked.

Chains are linked lists, so the walk is a list ranking: pointer doubling
finds the page at every step from the first page in O(log n) joins,
without gathering a chain in one task.  Each round checkpoints its
tables to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.json import MALFORMED, STRICT_JSON, json_document
from scholarlake.session import shared_dir

CHAIN = ["run_id", "concept_name"]
FIRST_CURSOR = "*"
ALL_WORKS = 2**31 - 1  # a limit that no chain reaches
BODY_SCHEMA = "meta: struct<next_cursor: string>, results: array<string>, mark: string"


def stored_pages(pages: DataFrame) -> DataFrame:
    """One page per (chain, request cursor), the earliest fetched, with its state.

    Columns: run_id, concept_name, cursor, next_cursor, usable (status
    200, a JSON object body and a non-empty results array), results (the
    element texts), fetched_at, and for a failed page its problem: a status
    other than 200, or ``malformed`` for a body that is not valid JSON.
    """
    first = (pages.groupBy(*CHAIN, "request_cursor")
             .agg(F.min(F.struct("fetched_at", "response_id", "status_code", "body")).alias("_p")))
    # One strict read of ``[body,{mark}]``: a body that is exactly one JSON
    # object gives two elements, the first its parsed meta and results.  The
    # mark is a hash of the body, so no body can complete the brackets itself.
    mark = F.xxhash64("_p.body").cast("string")
    read = first.select(*CHAIN, F.col("request_cursor").alias("cursor"),
                        F.col("_p.status_code").alias("status_code"), F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.body").alias("_text"),
                        mark.alias("_mark"),
                        F.from_json(F.concat(F.lit("["), F.col("_p.body"), F.lit(',{"mark":"'), mark, F.lit('"}]')),
                                    f"array<struct<{BODY_SCHEMA}>>", STRICT_JSON).alias("_read"))
    body = F.when((F.size("_read") == 2) & (F.get("_read", F.lit(1))["mark"] == F.col("_mark")), F.get("_read", F.lit(0)))
    out = read.select(*CHAIN, "cursor", "status_code", "fetched_at", "_text", body.alias("_b"))
    usable = ((F.col("status_code") == 200) & F.col("_b").isNotNull()
              & (F.coalesce(F.size(F.col("_b.results")), F.lit(0)) > 0))
    problem = (F.when(F.col("status_code") != 200, F.col("status_code").cast("string"))
               .when(F.col("_b").isNull() & (json_document(F.col("_text"))["status"] == MALFORMED), F.lit(MALFORMED)))
    return out.select(*CHAIN, "cursor", F.col("_b.meta.next_cursor").alias("next_cursor"),
                      usable.alias("usable"), F.col("_b.results").alias("results"), "fetched_at", problem.alias("problem"))


def _links(nodes: DataFrame) -> DataFrame:
    u = nodes.select(*CHAIN, F.col("cursor").alias("src"), F.col("next_cursor").alias("_nc"))
    v = nodes.select(*CHAIN, F.col("cursor").alias("_nc"))
    return u.join(v, CHAIN + ["_nc"]).select(*CHAIN, "src", F.col("_nc").alias("dst"))


def walk_positions(pages: DataFrame, max_steps: int) -> DataFrame:
    """(run_id, concept_name, cursor, step) of every page the walk visits.

    ``step`` counts from 0 at the first page.  At most ``max_steps``
    steps are taken per chain: a chain never needs more pages than works
    it may keep, as every usable page holds at least one.  Nor does it take
    more steps than it has pages; if its cursors lead back to a page, only
    the first visit counts.
    """
    nodes = pages.where("usable").select(*CHAIN, "cursor", "next_cursor")
    jump = _links(nodes).checkpoint()
    lengths = nodes.groupBy(*CHAIN).agg(F.count(F.lit(1)).alias("pages"))
    visited = nodes.where(F.col("cursor") == FIRST_CURSOR).join(lengths, CHAIN).select(
        *CHAIN, "pages", "cursor", F.lit(0).cast("int").alias("step")).checkpoint()
    longest = visited.agg(F.max("pages")).first()[0] or 0
    rounds = math.ceil(math.log2(max(2, min(longest, max_steps))))
    for k in range(rounds):
        span = 1 << k
        v = visited.alias("v")
        j = jump.alias("j")
        further = (v.join(j, (F.col("v.run_id") == F.col("j.run_id"))
                          & (F.col("v.concept_name") == F.col("j.concept_name"))
                          & (F.col("v.cursor") == F.col("j.src")))
                   .select(F.col("v.run_id"), F.col("v.concept_name"), F.col("v.pages"), F.col("j.dst").alias("cursor"),
                           (F.col("v.step") + span).cast("int").alias("step"))
                   .where(F.col("step") < F.least(F.lit(max_steps), F.col("pages"))))
        visited = visited.unionByName(further).checkpoint()
        if k + 1 < rounds:
            a = jump.alias("a")
            b = jump.alias("b")
            jump = (a.join(b, (F.col("a.run_id") == F.col("b.run_id"))
                           & (F.col("a.concept_name") == F.col("b.concept_name"))
                           & (F.col("a.dst") == F.col("b.src")))
                    .select(F.col("a.run_id"), F.col("a.concept_name"), F.col("a.src"), F.col("b.dst"))
                    .checkpoint())
    return visited.groupBy(*CHAIN, "cursor").agg(F.min("step").alias("step"))


def walk(pages: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Parse the stored pages once and walk every chain.

    Returns (stored pages, visited steps).  The parsed pages are
    checkpointed, so bodies are parsed once however many rounds run.
    """
    shared_dir(pages.sparkSession)
    stored = stored_pages(pages).checkpoint()
    return stored, walk_positions(stored, limit)


def chain_works(pages: DataFrame, limit: int, walked: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Works of every chain in walk order, the first ``limit`` of each.

    Columns: run_id, concept_name, page_seq (1-based step), position
    (1-based over the chain) and element (the work's JSON text).
    """
    stored, steps = walked or walk(pages, limit)
    walked_pages = steps.join(stored, CHAIN + ["cursor"]).select(
        *CHAIN, "step", F.size("results").alias("_n"), "results")
    # A chain holds at most ``limit`` walked pages, so this window is bounded.
    before = F.sum("_n").over(Window.partitionBy(*CHAIN).orderBy("step")
                              .rowsBetween(Window.unboundedPreceding, -1))
    walked_pages = walked_pages.withColumn("_offset", F.coalesce(before, F.lit(0))).where(F.col("_offset") < limit)
    works = walked_pages.select(*CHAIN, (F.col("step") + 1).cast("int").alias("page_seq"), "_offset",
                                F.posexplode("results").alias("_i", "element"))
    return (works.withColumn("position", (F.col("_offset") + F.col("_i") + 1).cast("int"))
            .where(F.col("position") <= limit)
            .select(*CHAIN, "page_seq", "position", "element"))


def cut_short(pages: DataFrame, limit: int, walked: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Chains that met a failed page before they had ``limit`` works: run_id, concept_name, failed_cursor, fetched_at, problem.

    A page without works ends a chain in the usual way and is no failure.
    """
    stored, steps = walked or walk(pages, limit)
    last = (steps.join(stored, CHAIN + ["cursor"]).groupBy(*CHAIN)
            .agg(F.max_by("next_cursor", "step").alias("failed_cursor"), F.sum(F.size("results")).alias("works"))
            .where(F.col("works") < limit).select(*CHAIN, "failed_cursor"))
    failed = stored.where("problem IS NOT NULL").select(*CHAIN, F.col("cursor").alias("failed_cursor"), "fetched_at", "problem")
    return last.join(failed, CHAIN + ["failed_cursor"]).unionByName(failed.where(F.col("failed_cursor") == FIRST_CURSOR))
