"""A group of Parquet tables with atomic multi-table commits.

Data files are immutable. A small versioned manifest lists the files of each table, and changes
become visible to readers only when the next manifest is published. A run that stops before then
leaves only unreferenced files behind. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import empty_table, is_broadcastable
from tallyhouse.storage.folder import Folder, list_input_files, normalize_file_uri

Transform = Callable[[DataFrame], DataFrame]

_IN_USE = 2**63


@dataclass
class Manifest:
    """One store version. `epoch` changes on reset; `batches` holds each stream's last batch id."""

    version: int = 0
    epoch: str = field(default_factory=lambda: uuid.uuid4().hex)
    schemas: dict[str, str] = field(default_factory=dict)
    files: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def with_paths(self, convert: Callable[[str], str]) -> "Manifest":
        """Return a copy with `convert` applied to every file path."""
        files = {
            table: list(map(convert, paths)) for table, paths in self.files.items()
        }
        return replace(self, files=files)


class TableStore:
    """A transactional store for the tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifests = Folder(spark, self.folder / "_manifests")
        # Data files written by this instance: folder -> file path -> version that removed the file.
        self._written: dict[str, dict[str, int]] = {}

    def initialize(
        self, schemas: Mapping[str, str], *, reset: bool = False
    ) -> "TableStore":
        """Create any missing tables. With `reset`, drop all tables first."""
        latest = self._latest() or Manifest()
        manifest = Manifest(version=latest.version) if reset else latest
        missing = {
            name: ddl for name, ddl in schemas.items() if name not in manifest.schemas
        }
        if missing or reset:
            manifest.schemas |= missing
            manifest.files |= {name: [] for name in missing}
            self.publish(manifest)
        return self

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables at the latest committed version."""
        manifest = self._latest()
        if manifest is None:
            raise FileNotFoundError(
                f"No tables in {self.folder.path}; initialise them first."
            )
        return Snapshot(self, manifest)

    def read(self, table: str) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator["Snapshot"]:
        """Yield a snapshot and commit its changes if, and only if, the block exits normally."""
        snapshot = self.snapshot()
        yield snapshot
        self.publish(snapshot.manifest)

    def publish(self, manifest: Manifest) -> None:
        """Commit a manifest as the next version. Fails if another writer committed first."""
        manifest.version += 1
        # Paths inside the store are kept relative, so that its folder can be moved or copied.
        relative_manifest = manifest.with_paths(
            lambda path: path.removeprefix(self.folder / "")
        )
        self._manifests.publish_text(
            f"{manifest.version:012d}.json", json.dumps(asdict(relative_manifest))
        )

    def write_files(self, table: str, df: DataFrame) -> list[str]:
        """Write a DataFrame to new, uncommitted data files and return their paths."""
        path = self.folder.fresh_path(f"{table}/")
        self._written[path] = {}
        df.write.parquet(path)
        files = list_input_files(self.spark.read.schema(df.schema).parquet(path))
        self._written[path] = dict.fromkeys(files, _IN_USE)
        return files

    def clean_up(self, keep_versions: int = 0) -> None:
        """Delete data files written by this instance that were replaced or never committed.

        Readers of the previous `keep_versions` versions are unaffected. Files added with `adopt`
        or by other runs are never deleted; see `unlisted_files`. Call this between transactions.
        """
        manifest = self.snapshot().manifest
        referenced = set().union(*manifest.files.values())
        for folder, files in list(self._written.items()):
            for path, version in list(files.items()):
                files[path] = (
                    _IN_USE if path in referenced else min(version, manifest.version)
                )
                if files[path] + keep_versions <= manifest.version:
                    self.folder.discard(path)
                    del files[path]
            if not files:
                self.folder.discard(folder)
                del self._written[folder]

    def unlisted_files(self) -> DataFrame:
        """Return the `path` and `length` of the store's data files not in the latest manifest."""
        referenced = [
            (path,)
            for paths in self.snapshot().manifest.files.values()
            for path in paths
        ]
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
        return (
            self.spark.read.load(self.folder.path, "binaryFile", **options)
            .select("path", "length")
            .join(
                self.spark.createDataFrame(referenced, "path string"),
                "path",
                "left_anti",
            )
        )

    def _latest(self) -> Manifest | None:
        name = self._manifests.last_match("[0-9]*.json")
        if name is None:
            return None
        relative_manifest = Manifest(**json.loads(self._manifests.read_text(name)))
        return relative_manifest.with_paths(
            lambda path: path if ":/" in path else self.folder / path
        )


class Snapshot:
    """A consistent view of a store's tables. Its changes are isolated until they are committed."""

    def __init__(self, store: TableStore, manifest: Manifest):
        self.spark = store.spark
        self.manifest = manifest
        self._store = store

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents; later changes do not affect the result."""
        return self._scan(table, self.manifest.files[table])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return a scan of the newly written files."""
        new_files = self._write(table, df)
        self.manifest.files[table] = self.manifest.files[table] + new_files
        return self._scan(table, new_files)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.manifest.files[table] = self._write(table, df)

    def adopt(self, table: str, path: str) -> None:
        """Register existing Parquet files with a table. They are never copied or modified."""
        self.manifest.files[table] = self.manifest.files[table] + self._list(
            table, path
        )

    def rewrite(self, table: str, row_filter: Transform, transform: Transform) -> None:
        """Apply `transform` to only the files that contain a row selected by `row_filter`.

        The cost scales with the affected files, not the table size. `transform` receives all rows
        of those files, possibly none, and may add new rows. A small table is rewritten in full.
        """
        files = self.manifest.files[table]
        rewrite_all = not files or is_broadcastable(self.read(table))
        affected = set(files) if rewrite_all else self._files_holding(table, row_filter)
        new_files = self._write(table, transform(self._scan(table, sorted(affected))))
        self.manifest.files[table] = [
            path for path in files if path not in affected
        ] + new_files

    def merge(
        self,
        table: str,
        source: DataFrame,
        keys: Sequence[str],
        transform: Transform | None = None,
    ) -> None:
        """Rewrite the files that contain any key in `source`, using null-safe key matching.

        Without a `transform`, this is an upsert: source rows replace target rows with the same key.
        """
        key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
        source_keys = source.select(key.alias("merge_key")).distinct()
        condition = key.eqNullSafe(F.col("merge_key"))

        def upsert(target: DataFrame) -> DataFrame:
            unmatched = target.join(source_keys, condition, "left_anti")
            return unmatched.unionByName(source.select(*target.columns))

        self.rewrite(
            table,
            lambda target: target.join(source_keys, condition, "left_semi"),
            transform or upsert,
        )

    def compact(self, table: str) -> None:
        """Compact a table fragmented by many small writes into evenly sized files."""
        self.replace(table, self.read(table).hint("rebalance"))

    def _files_holding(self, table: str, row_filter: Transform) -> set[str]:
        with_file_path = self.read(table).withColumn(
            "data_file", F.col("_metadata.file_path")
        )
        matched_files = row_filter(with_file_path).select("data_file").distinct()
        paths = {normalize_file_uri(row.data_file) for row in matched_files.collect()}
        if unlisted := paths.difference(self.manifest.files[table]):
            raise RuntimeError(
                f"Table {table} does not list its file {unlisted.pop()}."
            )
        return paths

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        schema = self.manifest.schemas[table]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _list(self, table: str, path: str) -> list[str]:
        return list_input_files(self._scan(table, [path]))

    def _write(self, table: str, df: DataFrame) -> list[str]:
        schema = StructType.fromDDL(self.manifest.schemas[table])
        return self._store.write_files(table, df.to(schema))
