"""String helpers: display labels, counts with separators, snapshot names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LABEL_WIDTH = 50
# Stamp of a snapshot file name: works_<term>_<yyyyMMdd>_<HHmmss>_<8 hex>.json
SNAPSHOT_STAMP = r"_([0-9]{8}_[0-9]{6})_[0-9a-fA-F]{8}\.json"
SNAPSHOT_TERM = r"works_([^/]*)" + SNAPSHOT_STAMP


def truncate_label(col: Column, width: int = LABEL_WIDTH) -> Column:
    """Shorten a label to ``width`` code points plus ``...`` when longer."""
    return F.when(F.length(col) > width, F.concat(F.substring(col, 1, width), F.lit("..."))).otherwise(col)


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode form NFC, in which an accented letter reads the same however it was typed.

    No built-in function composes accents; apply it to distinct values.
    """
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def format_count(col: Column) -> Column:
    """Whole number with a comma every three digits: ``1,234,567``."""
    return F.format_number(col, 0)


def snapshot_file_name(term: Column, at: Column, run_id: Column) -> Column:
    """``works_<term>_<yyyyMMdd_HHmmss>_<run id>.json``, spaces as underscores.

    Only U+0020 is replaced; case, accents and other characters are kept,
    so the same inputs always give the same name.
    """
    return F.concat(
        F.lit("works_"), F.replace(term, F.lit(" "), F.lit("_")), F.lit("_"),
        utc_stamp(at), F.lit("_"), run_id, F.lit(".json"),
    )


def utc_stamp(at: Column) -> Column:
    """``yyyyMMdd_HHmmss`` of an instant in UTC, whatever the session time zone."""
    # Local times skip an hour when clocks change, so the instant is never formatted as one.
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_seconds(at.cast("timestamp")))
    return F.translate(F.substring(utc.cast("string"), 1, 19), " -:", "_")


def snapshot_term(path: Column) -> Column:
    """The search term in a snapshot path, spaces as underscores; null if the name is of another form."""
    return F.when(path.rlike(SNAPSHOT_TERM), F.regexp_extract(path, SNAPSHOT_TERM, 1))


def snapshot_time(path: Column) -> Column:
    """The harvest time stamped in a snapshot path, as a UTC timestamp."""
    stamp = F.regexp_extract(path, SNAPSHOT_STAMP, 1)
    # The stamp is UTC wall time; the offset says so in any session time zone.
    return F.when(stamp != "", F.to_timestamp(F.concat(stamp, F.lit("+0000")), "yyyyMMdd_HHmmssxx"))
