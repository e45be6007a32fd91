"""Explicit schemas of every layer.

Inference over an empty snapshot gives an empty struct, and a typed
number column turns ``"2024"`` into null, so every read names its schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A bronze work record.  The two numbers are read as text on purpose and
# coerced later by ``lenient_int``; other keys of the record are ignored.
WORK_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("publication_year", T.StringType()),
    T.StructField("cited_by_count", T.StringType()),
    T.StructField("primary_topic", T.StructType([
        T.StructField("display_name", T.StringType()),
        T.StructField("domain", T.StructType([T.StructField("display_name", T.StringType())])),
        T.StructField("field", T.StructType([T.StructField("display_name", T.StringType())])),
    ])),
    T.StructField("authorships", T.ArrayType(T.StructType([
        T.StructField("author", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("display_name", T.StringType()),
        ])),
        T.StructField("institutions", T.ArrayType(T.StructType([
            T.StructField("display_name", T.StringType()),
        ]))),
    ]))),
])

# The corpus table: a work record plus its concept tags and date.
CORPUS_WORK = T.StructType(
    [f for f in WORK_RECORD.fields if f.name in ("id", "title", "publication_year")]
    + [T.StructField("publication_date", T.DateType())]
    + [f for f in WORK_RECORD.fields if f.name in ("cited_by_count", "primary_topic", "authorships")]
    + [T.StructField("concepts", T.ArrayType(T.StructType([T.StructField("id", T.StringType())])))]
)

# One row per authorship per snapshot; source_file, work_pos and
# author_pos give every row its place and define "first".
SILVER = T.StructType([
    T.StructField("work_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("publication_year", T.LongType()),
    T.StructField("cited_by_count", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("institution", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("work_pos", T.IntegerType()),
    T.StructField("author_pos", T.IntegerType()),
])
SILVER_COLUMNS = [f.name for f in SILVER.fields]
ROW_ORDER = ["source_file", "work_pos", "author_pos"]
HIERARCHY = ["domain", "field", "topic"]

# Raw snapshot files as rows: where a file lies, when it arrived and its text.
SNAPSHOT_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
])

CONCEPT_CATALOG = T.StructType([
    T.StructField("concept_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("concept_level", T.IntegerType()),
    T.StructField("works_count", T.LongType()),
])

HARVEST_REQUEST = T.StructType([
    T.StructField("concept_name", T.StringType()),
    T.StructField("row_limit", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

API_PAGE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("concept_name", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_cursor", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "works": CORPUS_WORK,
    "authorship_rows": SILVER,
    "snapshot_files": SNAPSHOT_FILE,
    "concept_catalog": CONCEPT_CATALOG,
    "harvest_requests": HARVEST_REQUEST,
    "api_pages": API_PAGE,
}
