"""Harvest selection: resolve search terms, tag works, pick the most cited.

The concept search and the cursor-paged work listing of the public
scholarly API become table operations over a concept catalog and a
corpus table, for all requests in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.numbers import lenient_int
from scholarlake.functions.text import snapshot_file_name
from scholarlake.operators.ranking import top_k_per_group

DEFAULT_LIMIT = 500
SCHEDULED_LIMIT = 200
DEFAULT_FROM_DATE = "2023-01-01"
REQUEST_KEY = ["concept_name", "requested_at"]


def _term_matches(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(catalog entry, request) pairs where the lower-cased name contains the term.

    Containment is matched as an exact equi-join: every substring of a
    catalog name with the length of some requested term is joined to the
    terms of that length, so no pair of name and term is compared one by
    one.  Only the distinct term lengths (a handful of small numbers)
    reach the Spark driver.
    """
    # Distinct keys: a request stored twice still counts each match once.
    terms = requests.select(*REQUEST_KEY, F.lower("concept_name").alias("_term")).distinct()
    names = catalog.select("concept_id", "display_name", "works_count",
                           F.lower("display_name").alias("_name"))
    lengths = sorted(r[0] for r in terms.select(F.length("_term")).distinct().collect() if r[0] is not None)
    subs = names.select("*", F.explode(F.array(*[F.lit(n) for n in lengths or [0]])).alias("_len"))
    starts = F.when(F.length("_name") >= F.col("_len"),
                    F.sequence(F.lit(1), F.length("_name") - F.col("_len") + 1))
    subs = subs.select("*", F.explode(starts).alias("_at")).select(
        "concept_id", "display_name", "works_count", "_name",
        F.substring(F.col("_name"), F.col("_at"), F.col("_len")).alias("_term"))
    return (subs.join(terms, "_term").dropDuplicates(REQUEST_KEY + ["concept_id"])
            .select("concept_id", "display_name", "works_count", "_name", *REQUEST_KEY, "_term"))


def resolve_concepts(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each request's term to at most one catalog concept.

    An entry matches when its lower-cased name contains the lower-cased
    term.  The chosen match is an exact (lower-cased) name first, then the
    greater works_count (null smallest), then the smaller concept_id.
    Unmatched requests keep a row with null concept and ``matches`` 0.
    """
    m = _term_matches(requests, catalog)
    preference = F.struct(
        (F.col("_name") != F.col("_term")).alias("not_exact"),
        F.col("works_count").isNull().alias("no_count"),
        # ~n orders like -n without overflowing at the smallest long.
        F.bitwise_not(F.col("works_count")).alias("neg_count"),
        F.col("concept_id").alias("concept_id"),
        F.col("display_name").alias("display_name"),
    )
    best = m.groupBy(*REQUEST_KEY).agg(F.min(preference).alias("_best"), F.count(F.lit(1)).alias("matches"))
    return (requests.select(*REQUEST_KEY, *[c for c in requests.columns if c not in REQUEST_KEY])
            .join(best, REQUEST_KEY, "left")
            .select(*REQUEST_KEY,
                    *[c for c in requests.columns if c not in REQUEST_KEY],
                    F.col("_best.concept_id").alias("concept_id"),
                    F.col("_best.display_name").alias("display_name"),
                    F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches")))


def record_fingerprint(works: DataFrame) -> Column:
    """A 96-bit fingerprint of a whole record (xxHash64 and Murmur3 of its JSON text).

    The text names every field and its nulls, which hashes of the columns skip.
    Exact repeats share it; distinct records collide with odds near
    n^2 / 2^97, and a collision would also need the same id to matter.
    """
    text = F.to_json(F.struct(*works.columns), {"ignoreNullFields": "false"})
    return F.struct(F.xxhash64(text).alias("x"), F.hash(text).alias("m"))


def distinct_records(works: DataFrame) -> DataFrame:
    """One row per distinct record: fingerprint, id, date, citations and tags.

    Only these fields cross the shuffle, not the whole record with its
    authorship lists; exact repeats are also merged inside each partition
    before it.
    """
    return (works.select(record_fingerprint(works).alias("fingerprint"), "id", "publication_date",
                         "cited_by_count", "concepts")
            .dropDuplicates(["fingerprint", "id"]))


def tagged_works(works: DataFrame, catalog: DataFrame) -> DataFrame:
    """(concept_id, work fields, fingerprint) for every catalog tag of a distinct record.

    A tag repeated inside one record counts once; concept ids not in the
    catalog and records without a concept list give nothing.
    """
    records = distinct_records(works).select(
        F.explode(F.array_distinct(F.col("concepts").getField("id"))).alias("concept_id"),
        F.col("id").alias("work_id"), "publication_date",
        lenient_int(F.col("cited_by_count")).alias("cited_by_count"), "fingerprint",
    )
    known = catalog.select("concept_id").distinct()
    return records.join(known, "concept_id", "left_semi")


def works_for_concepts(works: DataFrame, catalog: DataFrame) -> DataFrame:
    """concept_id, work_id, publication_date and lenient citations per tag."""
    return tagged_works(works, catalog).drop("fingerprint")


def published_since(works: DataFrame, from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """work_id and publication_date of the works published on or after a date."""
    return (works.where(F.col("publication_date") >= F.to_date(F.lit(from_date)))
            .select(F.col("id").alias("work_id"), "publication_date"))


def _record_order() -> list[Column]:
    # Most cited first, then id with nulls last; the record's fingerprint
    # settles any remaining tie so the ranking is deterministic.  Records
    # tied this far give identical output rows.
    return [F.desc("cited_by_count"), F.asc_nulls_last("work_id"), F.asc("fingerprint")]


def ranked_candidates(works: DataFrame, catalog: DataFrame, limit: int = DEFAULT_LIMIT,
                      from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """The ``limit`` most cited works since ``from_date`` of every concept.

    Columns: concept_id, rank, work_id, cited_by_count and fingerprint.
    """
    recent = works.where(F.col("publication_date") >= F.to_date(F.lit(from_date)))
    return top_k_per_group(tagged_works(recent, catalog), ["concept_id"], _record_order(), limit).select(
        "concept_id", "rank", "work_id", "cited_by_count", "fingerprint")


def attach_records(selected: DataFrame, works: DataFrame) -> DataFrame:
    """Add the full raw ``record`` of each selected work, found by fingerprint.

    Only records whose fingerprint was selected are kept before their
    repeats are merged, so this reads the corpus once and moves little.
    """
    wanted = selected.select(F.col("fingerprint").alias("_fp"), F.col("work_id").alias("_id")).distinct()
    corpus = works.select(record_fingerprint(works).alias("fingerprint"), "id",
                          F.struct(*[F.col(c) for c in works.columns]).alias("record"))
    same = (F.col("fingerprint") == F.col("_fp")) & F.col("id").eqNullSafe(F.col("_id"))
    records = (corpus.join(wanted, same, "left_semi")
               .dropDuplicates(["fingerprint", "id"])
               .select(F.col("fingerprint").alias("_fp"), F.col("id").alias("_id"), "record"))
    return (selected.join(records, (F.col("fingerprint") == F.col("_fp")) & F.col("work_id").eqNullSafe(F.col("_id")))
            .drop("_fp", "_id"))


def top_works_per_concept(works: DataFrame, catalog: DataFrame, limit: int = DEFAULT_LIMIT,
                          from_date: str = DEFAULT_FROM_DATE) -> DataFrame:
    """concept_id, rank, work_id and cited_by_count of the harvest selection."""
    return ranked_candidates(works, catalog, limit, from_date).drop("fingerprint")


def request_limit(requests: DataFrame, default: int = DEFAULT_LIMIT) -> Column:
    """A request's own limit, or the caller's default when it is null."""
    return F.coalesce(F.col("row_limit"), F.lit(default))


def select_for_requests(resolved: DataFrame, works: DataFrame, catalog: DataFrame,
                        from_date: str = DEFAULT_FROM_DATE, default_limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per resolved request, its most cited recent works up to its own limit.

    Only the requested concepts are ranked, once, to the largest limit any request asks for,
    and each request keeps its own prefix; repeated terms share the work.
    """
    matched = resolved.where(F.col("concept_id").isNotNull()).withColumn(
        "_limit", request_limit(resolved, default_limit))
    # One number reaches the Spark driver: the largest limit asked for.
    top = matched.agg(F.max("_limit")).first()[0] or 1
    ranked = ranked_candidates(works, matched.select("concept_id"), int(top), from_date)
    return (matched.join(ranked, "concept_id")
            .where(F.col("rank") <= F.col("_limit"))
            .select(*REQUEST_KEY, "concept_id", "rank", "work_id", "cited_by_count", "fingerprint"))


def snapshot_contents(resolved: DataFrame, selected: DataFrame, run_ts: Column, run_id: str) -> DataFrame:
    """One JSON array document per resolved request, works in rank order.

    Names carry the run's id, counted up for further requests whose term reads the same.

    A request's document is bounded by its own limit.  Records are
    written with explicit nulls and unescaped Unicode; a resolved request
    without works gets ``[]``.
    """
    # One document per distinct request, each work once, even if a request
    # row was stored twice.
    matched = resolved.where(F.col("concept_id").isNotNull()).dropDuplicates(REQUEST_KEY)
    docs = (selected.dropDuplicates(REQUEST_KEY + ["rank"]).groupBy(*REQUEST_KEY)
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("rank"), F.to_json(F.col("record"), {"ignoreNullFields": "false"}).alias("json")
            ))).alias("_works")))
    alike = Window.partitionBy(F.replace("concept_name", F.lit(" "), F.lit("_"))).orderBy("requested_at", "concept_name")
    number = (F.lit(int(run_id, 16)) + F.row_number().over(alike) - 1) % (1 << 32)
    return (matched.withColumn("_id", F.lower(F.lpad(F.hex(number), 8, "0"))).join(docs, REQUEST_KEY, "left")
            .select(*REQUEST_KEY, "concept_id",
                    snapshot_file_name(F.col("concept_name"), run_ts, F.col("_id")).alias("file_name"),
                    F.coalesce(F.size("_works"), F.lit(0)).cast("bigint").alias("n_works"),
                    F.concat(F.lit("["),
                             F.coalesce(F.array_join(F.transform("_works", lambda w: w.getField("json")), ",\n"),
                                        F.lit("")),
                             F.lit("]")).alias("content")))


def snapshot_names(requests: DataFrame, run_id: str) -> DataFrame:
    """File name of each request's snapshot from its term, time and a run id."""
    return requests.select("concept_name", "requested_at",
                           snapshot_file_name(F.col("concept_name"), F.col("requested_at"),
                                              F.lit(run_id)).alias("file_name"))
