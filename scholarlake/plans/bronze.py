"""Harvest jobs: select works per requested concept and land bronze snapshots.

Snapshot documents are written with Spark's text writer, one file per
document, under ``snapshot=<file name>/request=<request time>/`` in the
bronze folder, always in append mode: earlier snapshots are never
replaced, and two requests with the same term in one run land in
separate folders.  ``scholarlake.sources.read_snapshot_folder`` reads
this layout and flat files alike.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.functions.text import snapshot_file_name
from scholarlake.operators import harvest as hv
from scholarlake.operators import pages as pg
from scholarlake.schemas import HARVEST_REQUEST
from scholarlake.session import run_dir, shared_dir
from scholarlake.sources.tables import read_table

DEFAULT_RUN_ID = "0000a001"  # run id of names that are only formed, not written
DEFAULT_TERM = "Artificial intelligence"


@dataclass
class HarvestRun:
    """What a harvest run selected, wrote and could not resolve."""

    selected: DataFrame   # request key, concept_id, rank, work_id, cited_by_count
    files: DataFrame      # concept_name, requested_at, file_name, n_works
    unmatched: DataFrame  # requests without a catalog match
    bronze_dir: str


def write_documents(docs: DataFrame, bronze_dir: str, replace: bool = False) -> None:
    """Append one text file per document (columns file_name, requested_at, content).

    With ``replace``, a document takes the place of an earlier one with the same name and time.
    """
    (docs.select(F.col("content").alias("value"),
                 F.col("file_name").alias("snapshot"),
                 F.date_format("requested_at", "yyyyMMddHHmmssSSSSSS").alias("request"))
     .repartition("snapshot", "request")
     .write.mode("overwrite" if replace else "append").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot", "request").text(bronze_dir))


def harvest_requests(spark: SparkSession, requests: DataFrame, catalog: DataFrame, works: DataFrame,
                     bronze_dir: str | None = None, run_ts: dt.datetime | None = None,
                     run_id: str | None = None, from_date: str = hv.DEFAULT_FROM_DATE,
                     default_limit: int = hv.DEFAULT_LIMIT) -> HarvestRun:
    """Resolve all requests, select their works and write one snapshot each.

    A run without a time or an id of 8 hex digits takes the current time and a new id.
    Requests without a match are appended to the table ``<bronze_dir>_unmatched``.
    """
    shared_dir(spark)
    bronze_dir = (bronze_dir or run_dir(spark, "bronze")).rstrip("/")
    run_ts, run_id = run_ts or dt.datetime.now(dt.timezone.utc), run_id or uuid.uuid4().hex[:8]
    resolved = hv.resolve_concepts(requests, catalog).checkpoint()
    selected = hv.select_for_requests(resolved, works, catalog, from_date, default_limit).checkpoint()
    docs = hv.snapshot_contents(resolved, hv.attach_records(selected, works), F.lit(run_ts).cast("timestamp"), run_id)
    docs = docs.persist()
    write_documents(docs, bronze_dir)
    # Keep the small per-file report and release the documents themselves.
    files = docs.select("concept_name", "requested_at", "file_name", "n_works").checkpoint()
    docs.unpersist()
    unmatched = resolved.where(F.col("concept_id").isNull()).select("concept_name", "requested_at")
    unmatched.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{bronze_dir}_unmatched")
    return HarvestRun(selected.drop("fingerprint"), files, unmatched, bronze_dir)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "harvest_requests")


def resolve_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each harvest request's term resolved to at most one catalog concept."""
    return hv.resolve_concepts(_requests(spark, tables_dir), read_table(spark, tables_dir, "concept_catalog")) \
        .select("concept_name", "requested_at", "concept_id", "display_name", "matches")


def works_for_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalog concept, the distinct works tagged with it."""
    return hv.works_for_concepts(read_table(spark, tables_dir, "works"),
                                 read_table(spark, tables_dir, "concept_catalog"))


def published_since(spark: SparkSession, tables_dir: str, from_date: str = hv.DEFAULT_FROM_DATE) -> DataFrame:
    """Corpus works published on or after a date (default 2023-01-01)."""
    return hv.published_since(read_table(spark, tables_dir, "works"), from_date)


def top_works_per_concept(spark: SparkSession, tables_dir: str, limit: int = hv.DEFAULT_LIMIT,
                          from_date: str = hv.DEFAULT_FROM_DATE) -> DataFrame:
    """The most cited recent works of every catalog concept, as a harvest picks them."""
    return hv.top_works_per_concept(read_table(spark, tables_dir, "works"),
                                    read_table(spark, tables_dir, "concept_catalog"), limit, from_date)


def snapshot_name(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The snapshot file name of each harvest request from its term, time and a run id."""
    return hv.snapshot_names(_requests(spark, tables_dir), run_id)


def write_bronze_snapshots(spark: SparkSession, tables_dir: str, bronze_dir: str | None = None,
                           run_ts: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Write one snapshot per resolved request; concept_name, file_name, n_works."""
    run = harvest_requests(spark, _requests(spark, tables_dir), read_table(spark, tables_dir, "concept_catalog"),
                           read_table(spark, tables_dir, "works"), bronze_dir, run_ts, run_id)
    return run.files.select("concept_name", "file_name", "n_works")


def harvest_scheduled_concepts(spark: SparkSession, tables_dir: str, bronze_dir: str | None = None,
                               run_ts: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Harvest every requested concept; one row per request and kept work."""
    run = harvest_requests(spark, _requests(spark, tables_dir), read_table(spark, tables_dir, "concept_catalog"),
                           read_table(spark, tables_dir, "works"), bronze_dir, run_ts, run_id)
    return run.selected.select("concept_name", "requested_at", "concept_id", "rank", "work_id", "cited_by_count")


def harvest_concept_snapshot(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM,
                             limit: int = hv.DEFAULT_LIMIT, from_date: str = hv.DEFAULT_FROM_DATE,
                             bronze_dir: str | None = None, run_ts: dt.datetime | None = None,
                             run_id: str | None = None) -> DataFrame:
    """Harvest one search term: concept_id, rank, work_id, cited_by_count."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    request = spark.createDataFrame([(term, limit, run_ts)], HARVEST_REQUEST)
    run = harvest_requests(spark, request, read_table(spark, tables_dir, "concept_catalog"),
                           read_table(spark, tables_dir, "works"), bronze_dir, run_ts, run_id, from_date, limit)
    return run.selected.select("concept_id", "rank", "work_id", "cited_by_count")


@dataclass
class PagesRun:
    """Works rebuilt from stored pages, the chains cut short and the bronze folder."""

    works: DataFrame
    cut_short: DataFrame
    bronze_dir: str


def pages_to_works(spark: SparkSession, tables_dir: str, limit: int = hv.DEFAULT_LIMIT) -> DataFrame:
    """run_id, concept_name, page_seq, position, work_id of every walked work."""
    works = pg.chain_works(read_table(spark, tables_dir, "api_pages"), limit)
    return works.select(*pg.CHAIN, "page_seq", "position",
                        F.get_json_object("element", "$.id").alias("work_id"))


def chain_documents(works: DataFrame, chains: DataFrame) -> DataFrame:
    """``chains`` (run_id, concept_name, ...) with ``content``, the JSON array of their works, and ``n_works``."""
    lists = works.groupBy(*pg.CHAIN).agg(F.array_sort(F.collect_list(F.struct("position", "element"))).alias("_w"))
    elements = F.transform("_w", lambda w: F.coalesce(w.getField("element"), F.lit("null")))
    return chains.join(lists, pg.CHAIN, "left").select(
        *chains.columns, F.coalesce(F.size("_w"), F.lit(0)).cast("bigint").alias("n_works"),
        F.concat(F.lit("["), F.coalesce(F.array_join(elements, ",\n"), F.lit("")), F.lit("]")).alias("content"))


def rebuild_from_pages(spark: SparkSession, pages: DataFrame, limit: int = hv.DEFAULT_LIMIT,
                       bronze_dir: str | None = None) -> PagesRun:
    """Walk every stored chain and land its works as one snapshot file, ``[]`` if it has none.

    Chains cut short by a failed page are also written to the table ``<bronze_dir>_cut_short``.
    """
    bronze_dir = (bronze_dir or run_dir(spark, "bronze")).rstrip("/")
    walked = pg.walk(pages, limit)
    works = pg.chain_works(pages, limit, walked).checkpoint()
    first_fetch = pages.groupBy(*pg.CHAIN).agg(F.min("fetched_at").alias("requested_at"))
    name = snapshot_file_name(F.col("concept_name"), F.col("requested_at"), F.col("run_id"))
    write_documents(chain_documents(works, first_fetch.withColumn("file_name", name)), bronze_dir)
    out = works.select(*pg.CHAIN, "position", F.get_json_object("element", "$.id").alias("work_id"))
    cut_short = pg.cut_short(pages, limit, walked).checkpoint()
    cut_short.write.mode("append").parquet(f"{bronze_dir}_cut_short")
    return PagesRun(out, cut_short, bronze_dir)


def harvest_from_stored_pages(spark: SparkSession, tables_dir: str, limit: int = hv.DEFAULT_LIMIT,
                              bronze_dir: str | None = None) -> DataFrame:
    """run_id, concept_name, position, work_id of the works landed per chain."""
    return rebuild_from_pages(spark, read_table(spark, tables_dir, "api_pages"), limit, bronze_dir).works


# Reference SQL (DuckDB dialect) over views of the input tables, with the
# default parameters of the jobs above.  Tests compare the jobs with it.
def _harvest_sql() -> dict[str, str]:
    from scholarlake.plans.silver import lenient_int_sql

    resolved = """
resolved AS (
  SELECT r.concept_name, r.requested_at, r.row_limit, m.concept_id, m.display_name,
         coalesce(m.matches, 0)::BIGINT AS matches
  FROM harvest_requests r LEFT JOIN (
    SELECT * FROM (
      SELECT r.concept_name, r.requested_at, c.concept_id, c.display_name,
             row_number() OVER (PARTITION BY r.concept_name, r.requested_at
                                ORDER BY (lower(c.display_name) = lower(r.concept_name)) DESC,
                                         c.works_count DESC NULLS LAST, c.concept_id) AS rn,
             count(*) OVER (PARTITION BY r.concept_name, r.requested_at) AS matches
      FROM (SELECT DISTINCT concept_name, requested_at FROM harvest_requests) r
      JOIN concept_catalog c ON contains(lower(c.display_name), lower(r.concept_name))
    ) WHERE rn = 1
  ) m ON m.concept_name = r.concept_name AND m.requested_at = r.requested_at
)"""
    tagged = f"""
records AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM works)),
tagged AS (
  SELECT concept_id, id AS work_id, publication_date, {lenient_int_sql('cited_by_count')} AS cited_by_count
  FROM (SELECT *, unnest(list_distinct(list_transform(concepts, lambda c: c.id))) AS concept_id FROM records)
  WHERE concept_id IN (SELECT concept_id FROM concept_catalog)
),
ranked AS (
  SELECT concept_id, work_id, cited_by_count,
         row_number() OVER (PARTITION BY concept_id ORDER BY cited_by_count DESC, work_id NULLS LAST)::INTEGER
           AS rank
  FROM tagged WHERE publication_date >= DATE '2023-01-01'
)"""
    name = ("'works_' || replace(concept_name, ' ', '_') || '_' || "
            "strftime({ts}, '%Y%m%d_%H%M%S') || '_{run}.json'")
    return {
        "resolve_concepts": f"WITH {resolved} SELECT concept_name, requested_at, concept_id, display_name, "
                            "matches FROM resolved",
        "works_for_concepts": f"WITH {tagged} SELECT * FROM tagged",
        "published_since": "SELECT id AS work_id, publication_date FROM works "
                           "WHERE publication_date >= DATE '2023-01-01'",
        "top_works_per_concept": f"WITH {tagged} SELECT concept_id, rank, work_id, cited_by_count FROM ranked "
                                 "WHERE rank <= 500",
        "snapshot_name": "SELECT concept_name, requested_at, "
                         + name.format(ts="requested_at AT TIME ZONE 'UTC'", run=DEFAULT_RUN_ID)
                         + " AS file_name FROM harvest_requests",
        "harvest_scheduled_concepts": f"WITH {resolved}, {tagged} "
                                      "SELECT r.concept_name, r.requested_at, r.concept_id, k.rank, k.work_id, "
                                      "k.cited_by_count FROM resolved r JOIN ranked k USING (concept_id) "
                                      "WHERE k.rank <= coalesce(r.row_limit, 500)",
        "write_bronze_snapshots": f"WITH {resolved}, {tagged} "
                                  "SELECT r.concept_name, "  # for a run at this time with the default id
                                  + name.format(ts="TIMESTAMP '2027-01-01 00:00:00'", run="' || printf('%08x', "
                                                f"{int(DEFAULT_RUN_ID, 16)} - 1 + row_number() OVER (PARTITION BY "
                                                "replace(r.concept_name, ' ', '_') ORDER BY r.requested_at, r.concept_name)) || '")
                                  + " AS file_name, count(k.rank)::BIGINT AS n_works "
                                  "FROM resolved r LEFT JOIN ranked k ON k.concept_id = r.concept_id "
                                  "AND k.rank <= coalesce(r.row_limit, 500) WHERE r.concept_id IS NOT NULL "
                                  "GROUP BY r.concept_name, r.requested_at",
        "harvest_concept_snapshot": f"""
WITH {tagged}, chosen AS (
  SELECT concept_id FROM concept_catalog
  WHERE contains(lower(display_name), lower('{DEFAULT_TERM}'))
  ORDER BY (lower(display_name) = lower('{DEFAULT_TERM}')) DESC, works_count DESC NULLS LAST, concept_id
  LIMIT 1
)
SELECT concept_id, rank, work_id, cited_by_count FROM ranked WHERE concept_id IN (SELECT concept_id FROM chosen)
AND rank <= 500""",
    }


_WALK = """
WITH RECURSIVE stored AS (
  SELECT run_id, concept_name, request_cursor AS cursor,
         arg_min(status_code, (fetched_at, response_id)) AS status_code,
         arg_min(body, (fetched_at, response_id)) AS body
  FROM api_pages GROUP BY run_id, concept_name, request_cursor
), pages AS (
  SELECT run_id, concept_name, cursor,
         coalesce(status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                  AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0, false)
           AS usable,
         json_extract_string(body, '$.meta.next_cursor') AS next_cursor,
         json_extract(body, '$.results') AS results
  FROM stored
), walk(run_id, concept_name, cursor, step, seen) AS (
  SELECT run_id, concept_name, cursor, 0, [cursor] FROM pages WHERE cursor = '*' AND usable
  UNION ALL
  SELECT n.run_id, n.concept_name, n.cursor, w.step + 1, list_append(w.seen, n.cursor)
  FROM walk w
  JOIN pages c ON c.run_id = w.run_id AND c.concept_name = w.concept_name AND c.cursor = w.cursor
  JOIN pages n ON n.run_id = w.run_id AND n.concept_name = w.concept_name AND n.cursor = c.next_cursor
  WHERE n.usable AND NOT list_contains(w.seen, n.cursor) AND w.step + 1 < 500
), walked AS (
  SELECT w.run_id, w.concept_name, w.step, p.results, json_array_length(p.results) AS n,
         coalesce(sum(json_array_length(p.results)) OVER (PARTITION BY w.run_id, w.concept_name ORDER BY w.step
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
  FROM walk w JOIN pages p USING (run_id, concept_name, cursor)
), works AS (
  SELECT run_id, concept_name, CAST(step + 1 AS INTEGER) AS page_seq,
         CAST(offs + i + 1 AS INTEGER) AS position,
         json_extract_string(results, '$[' || i || '].id') AS work_id
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM walked)
)
"""
PAGES_TO_WORKS_SQL = _WALK + "SELECT * FROM works WHERE position <= 500"
HARVEST_FROM_STORED_PAGES_SQL = (_WALK + "SELECT run_id, concept_name, position, work_id FROM works "
                                 "WHERE position <= 500")
HARVEST_SQL = _harvest_sql()
