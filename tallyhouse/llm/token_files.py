"""Write a corpus as bit-packed token ids in document order, and read it back.

The output folder contains one shard (see `token_shards`) per `doc_id` range and a Parquet table,
`manifest`, listing the shards and their global token offsets. The manifest is written last and
readers ignore unlisted shards, so failed or retried tasks cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_binary_array, slice_batches
from tallyhouse.llm.columns import select_texts
from tallyhouse.llm.ranges import estimate_range_count
from tallyhouse.llm.token_shards import IDS_PER_BLOCK, ShardReader, ShardWriter
from tallyhouse.llm.tokenizing import END_ID, make_encoder_getter
from tallyhouse.storage.folder import Folder

_SHARDS_SCHEMA = (
    "shard bigint, file string, bits bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    num_shards: int | None = None,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    Writes at most `num_shards` files; the default scales with corpus size. A null or empty text
    encodes to just `end_id`. Rows with a null id come first, and rows with duplicate ids are all
    written, ordered by text. An empty input produces an empty manifest. Raises `FileExistsError`
    if the folder already has a manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists("manifest"):
        raise FileExistsError(target / "manifest")
    uri = target.arrow_uri
    get_encoder = make_encoder_getter(spark, tokenizer_path, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, 1 << 21)
        if (first_slice := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        filename = f"shard-{shard_id:06}-{uuid.uuid4().hex}.ids"
        bits = max(get_encoder().largest_id.bit_length(), 1)
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}", compression=None) as stream:
            writer = ShardWriter(stream, bits, block_ids)
            for batch in chain([first_slice], slices):
                writer.append(batch["doc_id"], *get_encoder().encode(batch["text"]))
            writer.finish()
        counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "file": filename, "bits": bits, **counts}]
        )

    # The unpartitioned window is safe because there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        select_texts(docs)
        .repartitionByRange(num_shards or estimate_range_count(docs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shard, _SHARDS_SCHEMA)
        .withColumn(
            "start", F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
        )
        .write.parquet(target / "manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its `file`, counts and global token offset (`start`)."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
        Folder(spark, folder) / "manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**62
) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start`, `n_tokens` and `ids`.

    The `start` column is the document's global token offset, and `ids` holds little-endian 32-bit
    integers. Only documents that overlap the token range `[start, stop)` are returned, and only
    their blocks are read.
    """
    uri = Folder(spark, folder).arrow_uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _documents(ShardReader(file), entry["start"], start, stop)

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    matching_shards = read_manifest(spark, folder).filter(overlaps)
    partitioned_by_shard = matching_shards.repartitionById(
        max(matching_shards.count(), 1), F.col("shard").cast("int")
    )
    return partitioned_by_shard.mapInArrow(read_shards, _DOCUMENTS_SCHEMA)


def _documents(
    shard: ShardReader, base_offset: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    start_doc = np.searchsorted(shard.offsets[1:], start - base_offset, side="right")
    stop_doc = np.searchsorted(shard.offsets[:-1], stop - base_offset)
    boundaries = (
        start_doc
        + 1
        + np.flatnonzero(np.diff(shard.offsets[start_doc:stop_doc] // _IDS_PER_READ))
    )
    for low, high in pairwise([start_doc, *boundaries, max(start_doc, stop_doc)]):
        offsets = shard.offsets[low : high + 1]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[low:high],
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
