"""Column functions: number coercion, strict JSON, labels and file names."""

from scholarlake.functions.numbers import lenient_int
from scholarlake.functions.json import (
    STRICT_JSON,
    json_document,
)
from scholarlake.functions.text import (
    format_count,
    snapshot_file_name,
    snapshot_time,
    truncate_label,
)
from scholarlake.functions.nested import first_institution, topic_columns

__all__ = [
    "STRICT_JSON",
    "first_institution",
    "format_count",
    "json_document",
    "lenient_int",
    "snapshot_file_name",
    "snapshot_time",
    "topic_columns",
    "truncate_label",
]
