"""Null-safe access into nested work records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_columns(primary_topic: Column) -> list[Column]:
    """Topic, domain and field names of a primary topic.

    Struct access propagates nulls, so each name is null when any struct
    on its own path is null; the three are independent of each other.
    """
    return [
        primary_topic.getField("display_name").alias("topic"),
        primary_topic.getField("domain").getField("display_name").alias("domain"),
        primary_topic.getField("field").getField("display_name").alias("field"),
    ]


def first_institution(institutions: Column) -> Column:
    """Name of the first listed institution; null for a null or empty list.

    Later affiliations are never used, even when the first is unnamed.
    """
    return F.get(institutions, 0).getField("display_name")
