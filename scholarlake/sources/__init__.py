"""Readers of the input tables, raw snapshot folders and written layers."""

from scholarlake.sources.tables import read_layer, read_table, table_path
from scholarlake.sources.bronze import read_snapshot_folder, stream_snapshot_folder, stream_snapshot_table

__all__ = [
    "read_layer",
    "read_snapshot_folder",
    "read_table",
    "stream_snapshot_folder",
    "stream_snapshot_table",
    "table_path",
]
