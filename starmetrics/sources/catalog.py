"""Warehouse tables in a catalog namespace, stored as external Parquet.

Each rebuild writes a table's rows to a fresh version folder and then points
the catalog entry at it with ``ALTER TABLE ... SET LOCATION``.  Readers see the
old rows or the new rows, never a half-written table.

Tables that belong together are published as one build: all versions are written
first, then one manifest names them.  Readers who open a build see its tables and
no others, whatever is written meanwhile.  The manifest is also the log of appended
batches: each is written on its own and counts once its name is in the manifest, so
a batch that is delivered or retried again adds nothing.  One session at a time
publishes to a location.  Nothing is deleted: old versions stay
for the owner of the location to expire.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmetrics.sources.tables import conform


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


@dataclass(frozen=True)
class Layout:
    """Physical layout of a stored table: partition columns, buckets, and the order of rows in each file."""

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    sort_by: tuple[str, ...] = ()

    @property
    def plain(self) -> bool:
        return not self.partition_by and not (self.bucket_by and self.buckets)


MANIFEST = "_builds"
SORTED_BLOCK = 16 << 20  # bytes of a row group in files whose order lets scans skip some
_MANIFEST_SCHEMA = "name string, version string, batch string"


@dataclass
class Build:
    """Versions of tables that belong together, and the batches appended to each table since."""

    versions: dict[str, str]
    batches: dict[str, dict[str, str | None]] = field(default_factory=dict)

    def parts(self, name: str) -> list[str]:
        """Everything the table's rows are in; merged batches are in its version."""
        return [self.versions[name], *filter(None, self.batches.get(name, {}).values())]


class TableStore:
    """A namespace of Parquet tables rooted at ``location``.

    ``location`` must be a folder every executor can reach (a shared or
    object-store path on a cluster).
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str,
                 file_format: str = "parquet"):
        self.spark = spark
        self.namespace = namespace
        self.location = location.rstrip("/")
        self.file_format = file_format
        self._run = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        self._seq = 0
        self._lock = threading.Lock()

    # -- namespace and tables -------------------------------------------
    def ensure_namespace(self) -> None:
        """``CREATE SCHEMA IF NOT EXISTS`` at the store's location."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote(self.namespace)} "
            f"LOCATION '{self.location}'"
        )

    def qualified(self, name: str) -> str:
        return f"{_quote(self.namespace)}.{_quote(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def _new_version_path(self, name: str) -> str:
        with self._lock:
            self._seq += 1
            seq = self._seq
        return f"{self.location}/{name}/v-{self._run}-{seq:03d}"

    def create_table(self, name: str, schema: StructType) -> None:
        """Create an empty typed table; does nothing if the table exists."""
        if self.exists(name):
            return
        path = self._new_version_path(name)
        self.spark.createDataFrame([], schema).write.format(self.file_format).save(path)
        self._register(name, schema, path)

    def _register(self, name: str, schema: StructType, path: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl(schema)}) "
            f"USING {self.file_format} LOCATION '{path}'"
        )

    def replace(self, name: str, df: DataFrame, schema: StructType | None = None,
                layout: Layout | None = None) -> DataFrame:
        """Store ``df`` as the whole content of table ``name``; never appends.

        The rows are written to a new version folder first; only a completed
        write is swapped in.  A plain table is repointed with ``SET
        LOCATION``; a table with a physical ``layout`` (partitions or buckets)
        is written as a new versioned table and ``name`` becomes a view of it.
        Returns the stored table.
        """
        if schema is not None:
            df = conform(df, schema)
        self.point(name, self.write_version(name, df, layout), df.schema)
        return self.table(name)

    def write_version(self, name: str, df: DataFrame, layout: Layout | None = None) -> str:
        """Write a new version of a table that nobody reads yet; returns where it is.

        A plain version is a folder; one with a physical layout is a catalog
        table of its own, marked by ``table:``.
        """
        path = self._new_version_path(name)
        if layout is None or layout.plain:
            writer = df.write
            if layout and layout.sort_by:
                writer = df.sortWithinPartitions(*layout.sort_by).write.option("parquet.block.size", SORTED_BLOCK)
            writer.format(self.file_format).mode("errorifexists").save(path)
            return path
        version = f"{name}__{path.rsplit('/', 1)[-1].replace('-', '_')}"
        # Rebalancing keeps a partition value's rows in few files and splits large values.
        data = df.hint("rebalance", *layout.partition_by) if layout.partition_by else df
        writer = data.write.format(self.file_format).option("path", path)
        if layout.partition_by:
            writer = writer.partitionBy(*layout.partition_by)
        if layout.bucket_by:
            writer = writer.bucketBy(layout.buckets, *layout.bucket_by).sortBy(*layout.bucket_by)
        writer.saveAsTable(f"{self.namespace}.{version}")
        return f"table:{version}"

    def open_version(self, version: str, schema: StructType, *appended: str) -> DataFrame:
        """Rows of one version and of batches appended to it, with the columns of ``schema``."""
        columns = [F.col(f"`{f.name}`") for f in schema.fields]
        if not version.startswith("table:"):
            return self.spark.read.schema(schema).format(self.file_format).load([version, *appended]).select(*columns)
        frame = self.spark.table(f"{self.namespace}.{version.removeprefix('table:')}").select(*columns)
        return frame.union(self.open_version(appended[0], schema, *appended[1:])) if appended else frame

    def point(self, name: str, version: str, schema: StructType, *appended: str) -> None:
        """Make the catalog's ``name`` show a version that has been written, and batches appended to it."""
        if version.startswith("table:") or appended:
            if self.exists(name) and not self._is_view(name):
                # An external table: dropping the entry keeps its files.
                self.spark.sql(f"DROP TABLE {self.qualified(name)}")
            columns = ", ".join(_quote(f.name) for f in schema.fields)
            sources = [self.qualified(part.removeprefix("table:")) if part.startswith("table:")
                       else f"{self.file_format}.{_quote(part)}" for part in (version, *appended)]
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS "
                           + " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources))
            return
        if self._is_view(name):
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{version}'")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            self._register(name, schema, version)

    def publish(self, build: Build, schemas: dict[str, StructType], changed: Iterable[str] | None = None) -> None:
        """Record a build as the newest one, then show its (changed) tables in the catalog."""
        rows = [(name, version, None) for name, version in build.versions.items()]
        rows += [(name, version, batch) for name, log in build.batches.items() for batch, version in log.items()]
        self.write_version(MANIFEST, self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1))
        for name in build.versions if changed is None else changed:
            version, *appended = build.parts(name)
            self.point(name, version, schemas[name], *appended)

    def newest_build(self) -> Build:
        """The newest published build, with all batches appended to it."""
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).format(self.file_format).load(self.newest_version(MANIFEST))
        build = Build({})
        for name, version, batch in manifest.collect():
            if batch is None:
                build.versions[name] = version
            else:
                build.batches.setdefault(name, {})[batch] = version
        return build

    def newest(self, name: str, schema: StructType) -> DataFrame:
        """Rows of the table's newest plain version, also one that another session stored."""
        return self.open_version(self.newest_version(name), schema)

    def _is_view(self, name: str) -> bool:
        if not self.exists(name):
            return False
        table = self.spark.catalog.getTable(f"{self.namespace}.{name}")
        return table.tableType == "VIEW"

    def newest_version(self, name: str) -> str:
        """The version folder of ``name`` that was committed last (it holds ``_SUCCESS``)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        base = jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
        fs = base.getFileSystem(conf)
        newest, newest_order = None, (-1, "")
        if fs.exists(base):
            for status in fs.listStatus(base):
                folder = status.getPath()
                marker = jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
                if status.isDirectory() and folder.getName().startswith("v-") and fs.exists(marker):
                    order = (fs.getFileStatus(marker).getModificationTime(), folder.getName())
                    if order > newest_order:
                        newest, newest_order = folder.toString(), order
        if newest is None:
            raise FileNotFoundError(f"no complete version of {name!r} under {self.location}")
        return newest

    def append(self, name: str, df: DataFrame, batch: str, schemas: dict[str, StructType],
               layout: Layout | None = None) -> Build:
        """Append rows to a table of the newest build under the name of their batch.

        Columns are matched by name.  A batch that was appended before adds
        nothing, and one that is stopped half-way leaves nothing to be seen.
        Returns the newest build.
        """
        build = self.newest_build()
        log = build.batches.setdefault(name, {})
        if batch not in log:
            log[batch] = self.write_version(f"{name}_batches", conform(df, schemas[name]), layout)
            self.publish(build, schemas, [name])
        return build

    def merge_batches(self, name: str, schemas: dict[str, StructType], layout: Layout | None = None) -> Build:
        """Write a table and all batches appended to it as one new version; the batches stay in the log."""
        build = self.newest_build()
        build.versions[name] = self.write_version(
            name, self.open_version(build.versions[name], schemas[name], *build.parts(name)[1:]), layout)
        build.batches[name] = dict.fromkeys(build.batches.get(name, {}))
        self.publish(build, schemas, [name])
        return build

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")
