"""Parquet tables with atomic commits, so a job can be safely rerun after failing at any point.

Data is always written to a new folder. It becomes visible when a small commit file with a manifest
referencing it is published; that file also records the load ID. Each table supports one writer at a
time and any number of readers. A superseded folder is retained for a few more commits for in-flight
readers, and is then deleted by the run that wrote it.
"""

import bisect
import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from dwellmark.sources import folders
from dwellmark.sources.report_files import write_partitioned

# Number of most recent table versions that remain readable.
RETAINED_VERSIONS = 4

# Maps each partition to the IDs of the writes that hold its rows, oldest first.
Layers = dict[str, list[str]]


class CommitLog:
    """Commit log in a table's ``_commits`` folder, with one entry per applied load, numbered consecutively from 0.

    The full log is never listed, so commits stay fast as a stream accumulates batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_commits"

    def next_version(self) -> int:
        """Return the next unused version, which equals the number of commits so far."""
        upper_bound = 1
        while not self._is_free(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._is_free
        )

    def version_of(self, load_id: str) -> int | None:
        """Return the version at which a load was committed, or None if it is uncommitted."""
        attempted = map(int, folders.list_names(self._spark, self._attempts(load_id)))
        return next(
            (
                version
                for version in attempted
                if self._entry(version).get("load_id") == load_id
            ),
            None,
        )

    def has_load(self, load_id: str) -> bool:
        return self.version_of(load_id) is not None

    def note(self, version: int | None = None) -> dict:
        """Return the manifest for ``version`` (default: latest), or an empty dict if there is no such commit."""
        return self._entry(self.next_version() - 1 if version is None else version).get(
            "note", {}
        )

    def append(self, version: int, load_id: str, manifest: dict) -> None:
        """Commit ``version``, failing if another writer has already committed it."""
        if not self._is_free(version):
            raise RuntimeError(
                f"another writer committed to {self._folder} during load {load_id!r}"
            )
        # The attempt marker is only a lookup hint. The load is committed once the log entry is published.
        folders.make_folder(self._spark, f"{self._attempts(load_id)}/{version}")
        entry = json.dumps({"load_id": load_id, "note": manifest}, sort_keys=True)
        folders.publish_note(self._spark, self._path(version), entry)

    def _entry(self, version: int) -> dict:
        return (
            {}
            if self._is_free(version)
            else json.loads(folders.read_text_file(self._spark, self._path(version)))
        )

    def _is_free(self, version: int) -> bool:
        return not folders.exists(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _attempts(self, load_id: str) -> str:
        return f"{self._folder}/attempts/load-{quote(load_id, safe='')}"


class _WriteTracker:
    """Tracks the folders created by one table instance for cleanup. Folders from other runs are never deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, str] = {}
        self._in_use = deque(maxlen=RETAINED_VERSIONS)

    def new(self, prefix: str) -> tuple[str, str]:
        """Register a new write and return its ID and folder path."""
        write_id = uuid.uuid4().hex
        self._folders[write_id] = prefix + write_id
        return write_id, self._folders[write_id]

    def committed(self, referenced_write_ids: Iterable[str]) -> None:
        """Record a new version's writes and delete tracked writes that no retained version references."""
        self._in_use.append(set(referenced_write_ids))
        for write_id in self._folders.keys() - set().union(*self._in_use):
            self._remove(self._folders.pop(write_id))

    def keep_only(self, referenced_paths: set[str]) -> None:
        """Delete tracked partition folders not in ``referenced_paths``, and any writes left with no partitions."""
        for write_id, folder in list(self._folders.items()):
            entries = {
                f"{folder}/{name}" for name in folders.list_names(self._spark, folder)
            }
            for path in (
                entries - referenced_paths
                if entries & referenced_paths
                else [self._folders.pop(write_id)]
            ):
                self._remove(path)

    def _remove(self, tracked_path: str) -> None:
        file_system, hadoop_path = folders.resolve(self._spark, tracked_path)
        file_system.delete(hadoop_path, True)


class _LayerFiles:
    """Parquet storage for a partitioned table, with one folder per write and one subfolder per partition."""

    def __init__(
        self, spark: SparkSession, data_path: str, schema: str, partition_by: str
    ):
        self._spark = spark
        self._data = data_path
        self._schema = schema
        self._partition_by = partition_by
        self.own = _WriteTracker(spark)

    def write(self, df: DataFrame, repartition: bool = True) -> Layers:
        write_id, folder = self.own.new(f"{self._data}/write_id=")
        write_partitioned(
            df, folder, self._partition_by, mode="errorifexists", gather=repartition
        )
        prefix = f"{self._partition_by}="
        names = folders.list_names(self._spark, folder)
        return {
            name.removeprefix(prefix): [write_id]
            for name in names
            if name.startswith(prefix)
        }

    def read(self, layers: Layers) -> DataFrame:
        paths = [
            self.folder(write_id, name)
            for name, write_ids in sorted(layers.items())
            for write_id in write_ids
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(f"{self._schema}, write_id string").option(
            "basePath", self._data
        )
        return reader.parquet(*paths).select(
            *empty_table(self._spark, self._schema).columns
        )

    def unused_folders(self, versions: Collection[Layers]) -> list[str]:
        """List write folders not referenced by ``versions``, plus unreferenced partition folders in other writes."""
        referenced_paths = {
            self.folder(write_id, name)
            for layers in versions
            for name in layers
            for write_id in layers[name]
        }
        unused_paths = []
        for folder in (
            f"{self._data}/{name}"
            for name in folders.list_names(self._spark, self._data)
        ):
            partitions = {
                f"{folder}/{name}"
                for name in folders.list_names(self._spark, folder)
                if "=" in name
            }
            unused_paths += (
                sorted(partitions - referenced_paths)
                if partitions & referenced_paths
                else [folder]
            )
        return unused_paths

    def folder(self, write_id: str, partition: str) -> str:
        return f"{self._data}/write_id={write_id}/{self._partition_by}={partition}"


class PartitionedTable:
    """A table where each load overwrites or appends to some partitions, leaving the others untouched.

    ``schema`` includes the ``partition_by`` column. Partitions are named by their string value,
    which must be safe to use in a path without escaping, such as a date or a number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self._spark = spark
        self._files = _LayerFiles(spark, f"{path}/data", schema, partition_by)
        self._log = CommitLog(spark, path)

    def has_load(self, load_id: str) -> bool:
        return self._log.has_load(load_id)

    def partitions(
        self,
        predicate: Callable[[str], bool] = lambda partition: True,
        before: str | None = None,
    ) -> list[str]:
        """List matching partition names, as of the latest version or just ``before`` a recent load."""
        return sorted(filter(predicate, self._layers_before(before)))

    def read(
        self, partitions: Iterable[str] | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all), as of the latest version or just ``before`` a recent load."""
        layers = self._layers_before(before)
        names = layers if partitions is None else partitions
        return self._files.read({name: layers.get(name, []) for name in names})

    def written_by(self, load_id: str) -> DataFrame:
        """Read the rows written by a recent load."""
        version = self._log.version_of(load_id)
        previous_ids = _referenced_writes(self._layers(version - 1))
        layers = self._layers(version)
        return self._files.read(
            {
                name: sorted(set(write_ids) - previous_ids)
                for name, write_ids in layers.items()
            }
        )

    def commit(
        self,
        load_id: str,
        df: DataFrame,
        replacing: Iterable[str],
        repartition: bool = True,
    ) -> None:
        """Overwrite the partitions in ``replacing`` with ``df``, which must have no rows for other existing partitions.

        ``repartition`` writes fewer files at the cost of a shuffle.
        """
        version = self._log.next_version()
        replaced = set(replacing)
        retained = {
            name: write_ids
            for name, write_ids in self._layers(version - 1).items()
            if name not in replaced
        }
        new_layers = self._files.write(df, repartition)
        if conflicts := sorted(new_layers.keys() & retained.keys()):
            raise ValueError(
                f"load {load_id!r} has rows for partitions that it does not replace: {conflicts}"
            )
        self._publish(version, load_id, retained, new_layers)

    def append(self, load_id: str, df: DataFrame, repartition: bool = True) -> None:
        """Append ``df`` to its partitions as a new layer, without rewriting existing files.

        ``repartition`` writes fewer files at the cost of a shuffle.
        """
        version = self._log.next_version()
        self._publish(
            version,
            load_id,
            self._layers(version - 1),
            self._files.write(df, repartition),
        )

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame], max_layers: int = 8
    ) -> None:
        """Compact the newest layers of partitions that exceed ``max_layers``, applying ``merge_fn`` to their rows.

        An older layer is included only if it is at most twice the combined size of the newer ones. Small loads
        therefore avoid rewriting a large layer, and each row is rewritten a logarithmic number of times.
        """
        version = self._log.next_version()
        retained = self._layers(version - 1)
        to_compact = {}
        for name, write_ids in retained.items():
            if len(write_ids) > max_layers:
                sizes = [
                    folders.get_size_bytes(
                        self._spark, self._files.folder(write_id, name)
                    )
                    for write_id in write_ids
                ]
                start = len(write_ids) - 2
                while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                    start -= 1
                retained[name], to_compact[name] = write_ids[:start], write_ids[start:]
        if to_compact:
            self._publish(
                version,
                f"compaction {version}",
                retained,
                self._files.write(merge_fn(self._files.read(to_compact))),
            )

    def merge_small_layers(self, threshold_bytes: int) -> None:
        """Compact each partition's layers under ``threshold_bytes`` into one, if it has several. Rows are unchanged."""
        version = self._log.next_version()
        retained = self._layers(version - 1)
        to_compact = {}
        for name, write_ids in retained.items():
            sizes = {
                write_id: folders.get_size_bytes(
                    self._spark, self._files.folder(write_id, name)
                )
                for write_id in write_ids
            }
            small_ids = [
                write_id for write_id in write_ids if sizes[write_id] < threshold_bytes
            ]
            if len(small_ids) > 1:
                retained[name], to_compact[name] = [
                    write_id for write_id in write_ids if write_id not in small_ids
                ], small_ids
        if to_compact:
            self._publish(
                version,
                f"compaction {version}",
                retained,
                self._files.write(self._files.read(to_compact)),
            )

    def free_superseded(self) -> None:
        """Immediately delete this instance's files not used by the latest version, invalidating older versions."""
        layers = self._layers()
        referenced_paths = {
            self._files.folder(write_id, name)
            for name, write_ids in layers.items()
            for write_id in write_ids
        }
        self._files.own.keep_only(referenced_paths)

    def superseded_folders(self, kept_versions: int = RETAINED_VERSIONS) -> list[str]:
        """List folders no retained version uses, e.g. from earlier runs. They are safe to delete between loads."""
        next_version = self._log.next_version()
        return self._files.unused_folders(
            [
                self._layers(version)
                for version in range(next_version - kept_versions, next_version)
            ]
        )

    def _layers(self, version: int | None = None) -> Layers:
        return {
            name: write_ids.split()
            for name, write_ids in self._log.note(version).items()
        }

    def _layers_before(self, load_id: str | None) -> Layers:
        return self._layers(
            None if load_id is None else self._log.version_of(load_id) - 1
        )

    def _publish(
        self, version: int, load_id: str, retained: Layers, new_layers: Layers
    ) -> None:
        layers = _append_layers(retained, new_layers)
        self._log.append(
            version,
            load_id,
            {name: " ".join(write_ids) for name, write_ids in layers.items()},
        )
        self._files.own.committed(_referenced_writes(layers))


class TableGroup:
    """Partitioned tables that are committed atomically through a single shared manifest.

    ``tables`` maps each table name to its schema and partition column.
    """

    def __init__(self, spark: SparkSession, path: str, **tables: tuple[str, str]):
        self._files = {
            name: _LayerFiles(spark, f"{path}/{name}", *layout)
            for name, layout in tables.items()
        }
        self._log = CommitLog(spark, path)

    def has_load(self, load_id: str) -> bool:
        return self._log.has_load(load_id)

    def partitions(self, table: str, predicate: Callable[[str], bool]) -> list[str]:
        return sorted(filter(predicate, self._log.note().get(table, {})))

    def read(self, table: str, partitions: Iterable[str]) -> DataFrame:
        layers = self._log.note().get(table, {})
        return self._files[table].read(
            {name: layers.get(name, []) for name in partitions}
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables as of the same commit."""
        manifest = self._log.note()
        return {
            table: files.read(manifest.get(table, {}))
            for table, files in self._files.items()
        }

    def commit(
        self,
        load_id: str,
        table_dfs: Mapping[str, DataFrame],
        dropping: Mapping[str, Collection[str]],
    ) -> None:
        """Atomically drop the partitions in ``dropping`` from the tables in ``table_dfs`` and append the new rows."""
        version = self._log.next_version()
        manifest = self._log.note(version - 1)
        for table, df in table_dfs.items():
            retained = {
                name: write_ids
                for name, write_ids in manifest.get(table, {}).items()
                if name not in dropping.get(table, ())
            }
            manifest[table] = _append_layers(retained, self._files[table].write(df))
        self._log.append(version, load_id, manifest)
        for table, layers in manifest.items():
            self._files[table].own.committed(_referenced_writes(layers))


class SnapshotTable:
    """A table that is fully overwritten by each load."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._data = f"{path}/data"
        self._schema = schema
        self._log = CommitLog(spark, path)
        self._own = _WriteTracker(spark)

    def has_load(self, load_id: str) -> bool:
        return self._log.has_load(load_id)

    def read(self) -> DataFrame:
        manifest = self._log.note()
        if not manifest:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._data}/{manifest['write_id']}"
        )

    def commit(self, load_id: str, df: DataFrame) -> None:
        version = self._log.next_version()
        write_id, folder = self._own.new(f"{self._data}/")
        df.write.parquet(folder)
        self._log.append(version, load_id, {"write_id": write_id})
        self._own.committed([write_id])


def _append_layers(retained: Layers, new_layers: Layers) -> Layers:
    return retained | {
        name: retained.get(name, []) + write_ids
        for name, write_ids in new_layers.items()
    }


def _referenced_writes(layers: Layers) -> set[str]:
    return {write_id for write_ids in layers.values() for write_id in write_ids}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)
