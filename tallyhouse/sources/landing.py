"""Read delivered files into a DataFrame from a landing folder or an archive table.

Both sources produce one row per file, with `file_id` (arrival order), `source_file`, `feed`,
`size_bytes` and `file_checksum`. An expected file that is missing has a null size and checksum.
Archived files have their bytes in `content`. Landing files have only a `location`, which tasks read
as a stream, so they can be any size and are opened only by the steps that need them.
"""

import hashlib
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.ranking import count_before, with_running_aggregates
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import materialize

EXTENSIONS = {"customers": ".csv", "orders": ".xml"}
CHUNK_BYTES = 1 << 20

# Each call opens a new stream at the start of the same file.
FileOpener = Callable[[], BinaryIO]

_LISTING_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_ns bigint"
)


def read_landing(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Return the files under a folder recursively, inferring each file's feed from its extension.

    `folder` may also point to a single file. A missing folder is treated as empty.

    A manifest lists the expected files by `file_id`, `source_file` and relative `path`, and its
    other columns pass through. Without one, the folder is listed and its files are numbered by
    modification time, then by path in natural sort order.
    """
    if manifest is not None:
        size = F.arrow_udf(_get_file_sizes, "bigint")("location")
        manifest_files = _with_location(manifest, Folder(spark, folder)).withColumn(
            "size_bytes", size
        )
        return _with_feed_and_checksum(
            _repartition_files(manifest_files, "location")
        ).drop("path")

    padded_path = F.regexp_replace("path", r"\d+", "0" * 20 + "$0")
    arrival_order = [
        "modified_ns",
        F.regexp_replace(padded_path, r"0*(\d{20})", "$1"),
        "path",
    ]
    listing = materialize(list_files(spark, folder))
    numbered_files = with_running_aggregates(
        listing, [], arrival_order, file_id=count_before()
    )
    return describe_files(numbered_files.drop("modified_ns"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files with their relative `path`, `location`, `size_bytes` and `modified_ns`.

    One task lists the top level, then subfolders are listed in parallel. Names that start with a
    dot are treated as in-progress uploads and skipped.
    """
    root = Folder(spark, folder)
    uri = root.arrow_uri
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))
    is_file = root.is_file()

    def expand(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root_path = FileSystem.from_uri(uri)
            prefix = f"{posixpath.dirname(root_path) if is_file else root_path}/"
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"])).cast(schema)
                for path in batch["path"].filter(batch["is_folder"]).to_pylist():
                    selector = FileSelector(
                        prefix + path, allow_not_found=True, recursive=recursive
                    )
                    rows = [
                        (
                            info.path.removeprefix(prefix),
                            not info.is_file,
                            info.size,
                            info.mtime_ns,
                        )
                        for info in fs.get_file_info(
                            [root_path] if is_file else selector
                        )
                    ]
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(schema))
                    )

        return entries.mapInArrow(list_folders, _LISTING_SCHEMA).where(
            ~F.col("path").rlike(r"(^|/)\.")
        )

    root_entry = (
        spark.range(1, numPartitions=1)
        .selectExpr("''", "true", "id", "id")
        .toDF(*schema.names)
    )
    entries = expand(
        _repartition_files(expand(root_entry, recursive=False), "path"), recursive=True
    )
    files = entries.where(~F.col("is_folder")).drop("is_folder")
    return (
        files.withColumn("location", F.lit(uri))
        if is_file
        else _with_location(files, root)
    )


def describe_files(files: DataFrame, root: Folder | None = None) -> DataFrame:
    """Add `feed` and `file_checksum` to a file listing and rename `path` to `source_file`.

    `files` must have `path` and `size_bytes`, plus `location` if `root` is not given.
    """
    repartitioned = _repartition_files(
        _with_location(files, root) if root else files, "location"
    )
    return _with_feed_and_checksum(repartitioned).withColumnRenamed(
        "path", "source_file"
    )


def read_archive(archive: DataFrame) -> DataFrame:
    """Read files from an archive table that stores each file's text, or null for a missing file."""
    return archive.withColumns(
        {
            "size_bytes": F.octet_length("content").cast("bigint"),
            "file_checksum": F.sha2("content", 256),
            "content": F.col("content").cast("binary"),
        }
    )


def unpack_archive(archive: DataFrame, folder: str) -> DataFrame:
    """Extract an archive table's files into a folder, byte for byte, and return their manifest.

    Files are named by `file_id`, since archived names may collide or point outside the folder.
    """
    # Spark's writers cannot produce byte-exact files, so tasks use Arrow filesystems.
    root_uri = Folder(archive.sparkSession, folder).arrow_uri
    feed_extensions = (
        F.when(F.col("feed") == feed, suffix) for feed, suffix in EXTENSIONS.items()
    )
    extension = F.coalesce(*feed_extensions, F.lit(".dat"))
    files = archive.select(
        "file_id",
        "source_file",
        "received_at",
        F.concat(F.pmod(F.hash("file_id"), 16), F.lit("/"), "file_id", extension).alias(
            "path"
        ),
        F.col("content").cast("binary"),
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                if content.is_valid:
                    _write_atomically(fs, f"{root_path}/{path}", content.as_buffer())
            yield batch.drop_columns("content")

    return materialize(files.mapInArrow(write_files, files.drop("content").schema))


def parse_files(
    files: DataFrame,
    feed: str,
    keep_cols: Sequence[str],
    parse: Callable[[FileOpener], Iterable[list[tuple]]],
    schema_ddl: str,
) -> DataFrame:
    """Parse each non-empty file of a feed, prepending the file's `keep_cols` to every row.

    `parse` must yield lists of rows that match `schema_ddl`.
    """
    source_col = "content" if "content" in files.columns else "location"
    feed_files = files.where(
        (F.col("feed") == feed) & (F.col("size_bytes") > 0)
    ).select(*keep_cols, source_col)
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            file_metadata = batch.drop_columns(source_col)
            for index, file in enumerate(batch[source_col]):
                for rows in parse(lambda file=file: fs_cache.open(file.as_py())):
                    metadata = file_metadata.take(pa.repeat(index, len(rows)))
                    parsed = pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    yield pa.record_batch(
                        metadata.columns + parsed.columns, [*keep_cols, *schema.names]
                    )

    return (
        feed_files
        if source_col == "content"
        else _repartition_files(feed_files, source_col)
    ).mapInArrow(
        lambda batches: _resize_batches(parse_batches(batches)),
        StructType([*feed_files.drop(source_col).schema, *schema]),
    )


class _FileSystemCache:
    """Opens files by URI, caching one filesystem connection per scheme and host."""

    def __init__(self):
        self._roots: dict[tuple[str, str], tuple[FileSystem, str]] = {}

    def open(self, file: str | bytes) -> BinaryIO:
        if isinstance(file, bytes):
            return io.BytesIO(file)
        fs, path = self._resolve(file)
        return fs.open_input_stream(path, compression=None)

    def size(self, location: str) -> int | None:
        fs, path = self._resolve(location)
        return fs.get_file_info(path).size

    def checksum(self, location: str) -> str | None:
        if self.size(location) is None:
            return None
        digest = hashlib.sha256()
        with self.open(location) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                digest.update(chunk)
        return digest.hexdigest()

    def _resolve(self, location: str) -> tuple[FileSystem, str]:
        scheme, host, path, *_ = urlsplit(location)
        if (scheme, host) not in self._roots:
            self._roots[scheme, host] = FileSystem.from_uri(f"{scheme}://{host}/")
        fs, root_path = self._roots[scheme, host]
        return fs, root_path.rstrip("/") + unquote(path)


def _get_file_sizes(locations: pa.Array) -> pa.Array:
    return pa.array(map(_FileSystemCache().size, locations.to_pylist()), pa.int64())


def _compute_checksums(locations: pa.Array) -> pa.Array:
    return pa.array(
        map(_FileSystemCache().checksum, locations.to_pylist()), pa.string()
    )


def _repartition_files(files: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a file listing to distribute the files across tasks.

    Spark would otherwise size partitions by the short path strings rather than the file contents.
    """
    return files.repartition(get_shuffle_partitions(files.sparkSession), partition_col)


def _with_location(files: DataFrame, root: Folder) -> DataFrame:
    encoded_path = F.replace(F.url_encode("path"), F.lit("+"), F.lit(quote(" ")))
    return files.withColumn(
        "location", F.concat(F.lit(f"{root.arrow_uri}/"), encoded_path)
    )


def _with_feed_and_checksum(files: DataFrame) -> DataFrame:
    checksum = F.arrow_udf(_compute_checksums, "string")("location")
    return files.withColumns({"feed": _infer_feed("path"), "file_checksum": checksum})


def _infer_feed(path_col: str) -> Column:
    return F.coalesce(
        *(
            F.when(F.lower(path_col).endswith(suffix), feed)
            for feed, suffix in EXTENSIONS.items()
        )
    )


def _resize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _write_atomically(fs: FileSystem, path: str, content: pa.Buffer) -> None:
    """Write via a hidden temp file so that failed or retried tasks never expose a partial file."""
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
