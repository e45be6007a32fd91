"""Strict JSON parsing of whole snapshot documents.

A snapshot file is usable only when its whole text is exactly one
standard JSON value that is an array.  Spark's JSON reader stops after the
first complete value and ignores what follows, so the document is wrapped
as ``[<text>,<mark>]``: junk after the value either breaks the wrapper or
changes its element count, which must be exactly two.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Jackson options that turn off every extension to standard JSON.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

OK = "ok"
MALFORMED = "malformed"
NOT_A_LIST = "not_a_list"
UNREADABLE = "unreadable"


def _mark(content: Column) -> Column:
    return F.xxhash64(content).cast("string")


def array_read(content: Column) -> Column:
    """``[<text>,[<mark>]]`` read as ``array<array<string>>``: one parse of a document.

    The mark is a hash of the text, so no text can complete the brackets itself.
    """
    return F.from_json(F.concat(F.lit("["), content, F.lit(',["'), _mark(content), F.lit('"]]')), "array<array<string>>", STRICT_JSON)


def document_parts(content: Column, read: Column) -> tuple[Column, Column]:
    """(status, elements) of a document from its text and its ``array_read``.

    A usable document needs nothing beyond that one read; only documents
    that fail it are parsed again, as ``[<text>,0]``, to tell the kinds of
    failure apart.
    """
    usable = content.rlike(r"^\s*\[") & read.isNotNull() & (F.size(read) == 2) & F.get(read, 0).isNotNull() & (
        F.get(F.get(read, 1), 0) == _mark(content))
    wrapped = F.from_json(F.concat(F.lit("["), content, F.lit(',"'), _mark(content), F.lit('"]')), "array<string>", STRICT_JSON)
    valid = wrapped.isNotNull() & (F.size(wrapped) == 2) & (F.get(wrapped, 1) == _mark(content))
    status = (
        F.when(content.isNull(), F.lit(UNREADABLE))
        .when(usable, F.lit(OK))
        .when(~valid, F.lit(MALFORMED))
        .otherwise(F.lit(NOT_A_LIST))
    )
    return status, F.when(usable, F.get(read, 0))


@F.pandas_udf(ArrayType(StringType()))
def element_texts(arrays: pd.Series) -> pd.Series:
    """The text of every element of valid JSON arrays, character by character."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, strict=True)

    def split(text: str) -> list[str]:
        at, found = text.index("[") + 1, []
        while True:
            while text[at] in " \t\n\r,":
                at += 1
            if text[at] == "]":
                return found
            end = decoder.raw_decode(text, at)[1]
            found.append(text[at:end])
            at = end

    return arrays.map(split)


def json_document(content: Column) -> Column:
    """Classify a document and split a top-level array into element texts.

    Returns ``struct<status STRING, elements ARRAY<STRING>>``: status is
    ``unreadable`` for null text, ``malformed`` unless the text is exactly
    one JSON value (white space around it allowed), ``not_a_list`` for a
    value that is not an array and ``ok`` otherwise.  ``elements`` holds
    the JSON text of each array element (null for a JSON null) and is set
    only for ``ok`` documents.
    """
    status, elements = document_parts(content, array_read(content))
    return F.struct(status.alias("status"), elements.alias("elements"))
