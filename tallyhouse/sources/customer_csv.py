"""Read customer CSV files as records of string fields.

Spark's CSV source maps every file in a scan to one header by position and provides no row numbers.
These files each have their own header, so the task that reads a file splits it into records one
chunk at a time, and built-in expressions then split the records into fields.
"""

import codecs
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import with_columns_evaluated_once
from tallyhouse.schemas import CUSTOMER_FIELDS
from tallyhouse.sources.landing import CHUNK_BYTES, FileOpener, parse_files

# Strings treated as null, matching the default NA values in pandas.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\Z)"
# Used while more input may follow: an unclosed quote matches to the end of the buffer.
_PARTIAL_RECORD = _RECORD.replace('*+")?+', r'*+(?:"|\Z))?+')


def read_customer_csv(
    files: DataFrame,
    keep_cols: Sequence[str] = ("file_id",),
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Return one row per record with the file's `keep_cols`, `row_no` and the four customer fields.

    Fields are matched by header name. Missing columns and missing trailing fields are null. A
    record with more fields than its header has all fields set to null, `read_error` set to
    `too_many_fields` and its original text in `raw_text`.
    """
    has_extra_fields = F.size("values") > F.size("header")
    return _parse_records(files, keep_cols).select(
        *keep_cols,
        "row_no",
        *(
            F.when(~has_extra_fields, _get_field_value(F.lit(name), null_values)).alias(
                name
            )
            for name in CUSTOMER_FIELDS
        ),
        F.when(has_extra_fields, "too_many_fields").alias("read_error"),
        F.when(has_extra_fields, F.col("record")).alias("raw_text"),
    )


def discover_customer_csv(files: DataFrame) -> DataFrame:
    """Return one row per record with a `fields` map of every column in the file's header.

    Only empty strings are converted to null. Values beyond the header's columns are ignored.
    """
    names = F.array_distinct("header")
    fields = F.map_from_arrays(
        names, F.transform(names, lambda name: _get_field_value(name, [""]))
    )
    return _parse_records(files, ["file_id"]).select(
        "file_id", "row_no", fields.alias("fields")
    )


def _parse_records(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    schema_ddl = "header string, first_row_no bigint, records array<string>"
    numbered_records = (
        parse_files(files, "customers", keep_cols, _iter_file_chunks, schema_ddl)
        .withColumn("header", _split_fields(F.col("header")))
        .select(
            *keep_cols,
            "header",
            "first_row_no",
            F.posexplode("records").alias("offset", "record"),
        )
        .withColumn("row_no", F.col("first_row_no") + F.col("offset"))
    )
    return with_columns_evaluated_once(
        numbered_records, {"values": _split_fields(F.col("record"))}
    )


def _iter_file_chunks(open_file: FileOpener) -> Iterator[list[tuple]]:
    header, row_no = None, 1
    for records in _iter_complete_records(open_file):
        if header is None and records:
            header = records.pop(0)
        if records:
            yield [(header, row_no, records)]
            row_no += len(records)


def _iter_complete_records(open_file: FileOpener) -> Iterator[list[str]]:
    """Yield each chunk's non-empty records, buffering the last one as it may be incomplete."""
    decoder = codecs.getincrementaldecoder("utf-8-sig")("replace")
    remainder = ""
    with open_file() as stream:
        while chunk := stream.read(max(CHUNK_BYTES, len(remainder))):
            text = remainder + decoder.decode(chunk)
            matches = [
                match for match in re.finditer(_PARTIAL_RECORD, text) if match[1]
            ]
            remainder = text[matches.pop().start() :] if matches else ""
            yield [match[1] for match in matches]
    yield list(
        filter(None, re.findall(_RECORD, remainder + decoder.decode(b"", final=True)))
    )


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.transform(fields, unquote)


def _get_field_value(name: Column, null_values: Sequence[str]) -> Column:
    value = F.get("values", (F.array_position("header", name) - 1).cast("int"))
    return F.when(~value.isin(*null_values), value)
