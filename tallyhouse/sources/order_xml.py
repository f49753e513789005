"""Read order XML files as records of string fields. Each `<order>` element is one order line.

Spark's XML source returns the records before a syntax error and silently drops the rest. A
malformed file must be rejected entirely, so the task that reads each file uses a strict parser.
"""

from codecs import iterdecode
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import WHITE_SPACE, strip_to_null
from tallyhouse.schemas import LINE_FIELDS, string_columns_ddl
from tallyhouse.sources.landing import CHUNK_BYTES, FileOpener, parse_files

# Maximum number of order lines buffered until a file is known to be well-formed. Files that fill
# the buffer are validated in a separate pass before any rows are emitted.
HELD_LINES = 100_000


def read_order_xml(
    files: DataFrame, keep_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return one row per order line with the file's `keep_cols`, `row_no` and six trimmed fields.

    Tag names are matched literally, without namespace resolution. A malformed file instead yields
    `read_error` rows with its content in `raw_text`, one chunk per row, and `row_no` counting down
    from 0.
    """
    return _parse_records(
        files, keep_cols, f"struct<{string_columns_ddl(LINE_FIELDS)}>"
    ).select(
        *keep_cols,
        "row_no",
        *(strip_to_null(F.col("fields")[name]).alias(name) for name in LINE_FIELDS),
        "read_error",
        "raw_text",
    )


def discover_order_xml(files: DataFrame) -> DataFrame:
    """Return one row per order line with a `fields` map of all its child elements.

    Malformed files are skipped.
    """
    fields = F.transform_values("fields", lambda _, text: strip_to_null(text))
    return (
        _parse_records(files, ["file_id"], "map<string, string>")
        .filter(F.isnull("read_error"))
        .select("file_id", "row_no", fields.alias("fields"))
    )


def _parse_records(
    files: DataFrame, keep_cols: Sequence[str], fields_type: str
) -> DataFrame:
    schema_ddl = (
        f"row_no bigint, fields {fields_type}, read_error string, raw_text string"
    )
    return parse_files(files, "orders", keep_cols, _iter_record_batches, schema_ddl)


def _iter_record_batches(open_file: FileOpener) -> Iterator[list[tuple]]:
    records = (
        (row_no, line, None, None)
        for row_no, line in enumerate(_iter_order_lines(open_file), 1)
    )
    try:
        batch = list(islice(records, HELD_LINES))
        if len(batch) == HELD_LINES:
            validator = expat.ParserCreate("utf-8")
            for chunk in _iter_byte_chunks(open_file):
                validator.Parse(chunk, not chunk)
    except expat.ExpatError as error:
        if any(text.strip(WHITE_SPACE) for text in _iter_text_chunks(open_file)):
            for chunk_index, text in enumerate(_iter_text_chunks(open_file)):
                yield [(-chunk_index, None, f"malformed_xml: {error}", text)]
        return
    while batch:
        yield batch
        batch = list(islice(records, HELD_LINES))


def _iter_order_lines(open_file: FileOpener) -> Iterator[dict[str, str | None]]:
    """Yield a dict of child tags to text for each `order` element directly under the root.

    Completed elements are removed from the tree after each chunk to bound memory use.
    """
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    for chunk in _iter_byte_chunks(open_file, CHUNK_BYTES // 16):
        parser.Parse(chunk, not chunk)
        for root in document:
            completed = root[:-1] if chunk else root[:]
            del root[: len(completed)]
            for element in completed:
                if element.tag == "order":
                    yield {child.tag: _get_direct_text(child) for child in element}


def _get_direct_text(element: Element) -> str | None:
    if not len(element):
        return element.text
    return "".join(filter(None, [element.text, *(child.tail for child in element)]))


def _iter_byte_chunks(
    open_file: FileOpener, size: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield the file's bytes in chunks, followed by an empty chunk to signal EOF."""
    with open_file() as stream:
        while chunk := stream.read(size):
            yield chunk
    yield b""


def _iter_text_chunks(open_file: FileOpener) -> Iterator[str]:
    return iterdecode(_iter_byte_chunks(open_file), "utf-8", "replace")
