"""Run one scholarlake job from the command line.

    python -m scholarlake JOB TABLES_DIR OUTPUT_DIR [--master URL]

JOB is any job name listed by ``python -m scholarlake --list``.
Exploration jobs take a filter selection: ``--domain``, ``--topic``,
``--years LO-HI`` and ``--institution NAME`` (repeatable).  The job
reads its input tables from TABLES_DIR (``<table>.parquet`` folders or
files) and its result is written as parquet to OUTPUT_DIR, which must not
exist yet.  Jobs that keep layers or progress put them in the folder that
``--layers`` names, or else in a new one under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scholarlake.operators.explore import ExploreFilters
from scholarlake.plans import bronze, dashboard, gold, gold_marts, refresh, replay, research, silver
from scholarlake.streaming import live_marts, snapshots

JOBS = {
    **{name: getattr(dashboard, name) for name in [
        "load_master", "filter_authorships", "distinct_works", "headline_kpis", "works_per_year",
        "top_authors_by_citations", "top_institutions_by_volume", "most_cited_works", "detail_rows",
        "category_totals", "author_chart_order", "year_bounds", "domain_facet", "topic_facet", "institution_facet", "kpis_by_topic",
        "top_authors_per_topic", "works_per_year_by_domain", "dashboard_session"]},
    **{name: getattr(gold_marts, name) for name in [
        "yearly_trends", "author_totals", "institution_totals", "collapse_works", "top_works_per_topic",
        "namesake_authors", "approx_topic_reach"]},
    **{name: getattr(research, name) for name in [
        "merge_author_ids", "author_h_index", "author_id_rankings", "institution_collaborations", "citation_growth",
        "topic_institution_overlap", "institution_impact"]},
    **{name: getattr(bronze, name) for name in [
        "resolve_concepts", "works_for_concepts", "published_since", "top_works_per_concept", "snapshot_name",
        "write_bronze_snapshots", "harvest_concept_snapshot", "harvest_scheduled_concepts", "pages_to_works",
        "harvest_from_stored_pages"]},
    **{name: getattr(silver, name) for name in [
        "triage_bronze_files", "read_bronze_works", "json_roundtrip", "bronze_to_silver", "snapshot_changes", "layer_counts",
        "lenient_numbers", "topic_hierarchy", "flatten_corpus_authorships"]},
    "silver_to_gold": gold.silver_to_gold,
    "publish_master": gold.publish_master,
    "refresh_batch": refresh.refresh_batch,
    "maintain_gold_marts": live_marts.maintain_gold_marts,
    "refresh_problems": refresh.refresh_problems,
    "replay_stored_harvests": replay.replay_stored_harvests,
    **{name: getattr(snapshots, name) for name in [
        "refresh_incremental", "stream_triage_quarantine", "stream_triage_quarantine_report", "stream_latest_citations",
        "stream_yearly_trends_approx", "upsert_latest_works"]},
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scholarlake", description="Run one scholarlake job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="JOB", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from the environment)")
    parser.add_argument("--domain", default="All", help="exploration filter: domain (default All)")
    parser.add_argument("--topic", default="All", help="exploration filter: topic (default All)")
    parser.add_argument("--years", default=None, help="exploration filter: LO-HI, inclusive")
    parser.add_argument("--institution", action="append", default=[],
                        help="exploration filter: an institution to keep (repeatable)")
    parser.add_argument("--layers", default=None,
                        help="folder of the layers that the job writes; the next run with it goes on from there")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    from scholarlake.session import build_session

    spark = build_session(f"scholarlake-{args.job}", args.master)
    job = JOBS[args.job]
    kwargs = {}
    if "filters" in inspect.signature(job).parameters:
        lo, hi = (int(y) for y in args.years.split("-", 1)) if args.years else (None, None)
        kwargs["filters"] = ExploreFilters(args.domain, args.topic, lo, hi, tuple(args.institution))
    elif args.job == "topic_facet":
        kwargs["domain"] = args.domain
    if args.layers:
        folder = next((p for p in ("root", "bronze_dir", "silver_dir", "gold_dir") if p in inspect.signature(job).parameters), None)
        if folder is None:
            parser.error(f"{args.job} keeps no layers")
        kwargs[folder] = args.layers
    # The output folder must not exist yet: results never replace a folder
    # the caller named.
    job(spark, args.tables_dir, **kwargs).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
