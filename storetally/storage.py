"""Storage layer: shared scratch directory, Parquet tables with atomic commits, and text exports."""

import json
import re
import tempfile
from bisect import bisect
from collections.abc import Callable, Collection, Container, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from storetally.columns import within_date_range

# --- File system access for metadata files ----------------------------------------------------------------------------


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str | None = None) -> bool:
        """Return whether this path exists, or its child ``name`` if given."""
        return self._files.exists(self._child(name) if name else self._root)

    def last_number(self, file_name_fn: Callable[[int], str]) -> int:
        """Return the last number in a file sequence 1, 2, 3, ..., or 0. Binary search keeps long sequences cheap."""
        upper_bound = 1
        while self.exists(file_name_fn(upper_bound)):
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            key=lambda number: not self.exists(file_name_fn(number)),
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._root) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def read_json(self, name: str) -> dict:
        """Read a file containing a single JSON record."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, record: dict) -> None:
        """Create a JSON file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        target = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, ensure_ascii=False).encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move_to(self, target: "Folder") -> None:
        """Move the directory to an unused path on the same file system."""
        self._files.mkdirs(target._root.getParent())
        if target.exists() or not self._files.rename(self._root, target._root):
            raise OSError(f"could not move {self.path} to {target.path}")

    def sibling(self, suffix: str) -> "Folder":
        """Return the sibling directory formed by appending ``suffix`` to this path."""
        return Folder(
            self._spark,
            self._files.makeQualified(self._root).toString().rstrip("/") + suffix,
        )

    @contextmanager
    def draft_subfolder(self) -> Iterator["Folder"]:
        """Yield a hidden staging directory to write to and move into place. It is deleted on exit unless moved."""
        staging_dir = Folder(self._spark, f"{self.path}/_draft-{uuid4().hex}")
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._root, True)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        temp_dir = self._child(name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"


# --- Intermediate results that tolerate executor loss -----------------------------------------------------------------

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting, and then makes a temporary folder that goes when it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = Folder(spark, tempfile.gettempdir()).temporary_subfolder(
            "storetally"
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    return Folder(spark, get_shared_dir(spark)).temporary_subfolder(prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    Unlike a checkpoint, the result has actual size statistics and supports column pruning.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, "rows"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits, as long-running jobs require."""
    with Folder(
        rows.sparkSession, get_shared_dir(rows.sparkSession)
    ).draft_subfolder() as folder:
        yield _write_and_reload(rows, folder.path)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions within the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


# --- Table versioning and atomic commits ------------------------------------------------------------------------------
# Overwriting a directory in place loses data if the job fails midway. Instead, each write goes to a new directory under
# data/ and is committed by a numbered manifest under versions/ that lists the current directories. Files from earlier
# runs are never modified or deleted.


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's data directories, relative to its root. Version 0 means nothing is committed yet."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    details: dict = field(default_factory=dict)


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


class VersionLog:
    """The commit log of a single table."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._spark = spark
        self._log = Folder(spark, f"{self.root}/versions")

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        return self.numbered(self._log.last_number(_version_file_name))

    def numbered(self, number: int) -> TableVersion:
        """Return the version with the given number."""
        return (
            TableVersion(**self._log.read_json(_version_file_name(number)))
            if number
            else TableVersion()
        )

    def require_current(self) -> TableVersion:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return version

    def new_folder(self) -> str:
        """Generate a unique data directory name. Readers ignore the directory until it is committed."""
        return f"data/{uuid4().hex}"

    def path(self, folder: str) -> str:
        """Resolve a directory against the table root."""
        return f"{self.root}/{folder}"

    def publish(self, after: TableVersion, folders: list[str], **metadata) -> None:
        """Commit ``folders`` as a new version. Raise ``FileExistsError`` if another job committed since ``after``."""
        version = TableVersion(after.number + 1, folders, after.details | metadata)
        self._log.create_json(_version_file_name(version.number), asdict(version))

    def unused_paths(self) -> list[str]:
        """List data directories not referenced by the current version, for retention cleanup between writes."""
        referenced_dirs = {folder.split("/")[1] for folder in self.current().folders}
        data_dirs = Folder(self._spark, self.path("data")).names()
        return [
            self.path(f"data/{name}")
            for name in data_dirs
            if name not in referenced_dirs
        ]


# --- Parquet tables with atomic overwrite, upsert by key and refresh by date ------------------------------------------

DEFAULT_BUCKETS = 32


class StoredTable:
    """A versioned Parquet table that supports full overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.current().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is unaffected by later writes."""
        version = self.versions.require_current()
        return self._scan(version.folders, _get_version_schema(version))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(self.versions.current(), self._write(rows), rows.schema)

    @contextmanager
    def replacing(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Stage ``rows`` and yield the staged data. Commit the overwrite only if the block succeeds."""
        base_version = self.versions.current()
        folders = self._write(rows)
        yield self._scan(folders, rows.schema)
        self._publish(base_version, folders, rows.schema)

    def append(self, rows: DataFrame, batch: int | None = None, **metadata) -> None:
        """Append rows as a new data directory. Passing a streaming ``batch`` ID makes the append idempotent."""
        version = self.versions.current()
        if not self.has_batch(batch):
            schema = _get_version_schema(version) if version.number else rows.schema
            written = (
                []
                if version.number and rows.isEmpty()
                else self._write(_conform_to_schema(rows, schema))
            )
            self._publish(
                version, version.folders + written, schema, batch=batch, **metadata
            )

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the stream writing to this table has already committed the given micro-batch."""
        return batch is not None and batch <= self.note("batch", -1)

    def note(self, name: str, default: object = None) -> object:
        """Return a value from the current version's commit metadata."""
        return self.versions.current().details.get(name, default)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = self.versions.new_folder()
        rows.write.parquet(self.versions.path(folder))
        return [folder]

    def _publish(
        self, after: TableVersion, folders: list[str], schema: StructType, **metadata
    ) -> None:
        non_null_metadata = {
            name: value for name, value in metadata.items() if value is not None
        }
        self.versions.publish(
            after, folders, schema=schema.jsonValue(), **non_null_metadata
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.versions.path, folders))


class CalendarTable(StoredTable):
    """A table with one row per day. Its size is bounded regardless of input volume, so it is not partitioned."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        super().__init__(spark, path)
        self.date_column = date_column

    def upsert(self, rows: DataFrame) -> None:
        """Upsert by date in a single query, so ``rows`` is evaluated only once."""
        version = self.versions.current()
        schema = _get_version_schema(version) if version.number else rows.schema
        existing_df = self._scan(version.folders, schema)
        updates_df = _conform_to_schema(rows, schema)
        combined_df = (
            existing_df.withColumn("_new", lit(False))
            .union(updates_df.withColumn("_new", lit(True)))
            .repartition(1)
        )
        flagged_df = combined_df.withColumn(
            "_renewed", F.max("_new").over(Window.partitionBy(self.date_column))
        )
        merged_df = flagged_df.filter(col("_new") == col("_renewed")).select(
            *schema.names
        )
        self._publish(version, self._write(merged_df), schema)


class PartitionedTable(StoredTable):
    """A table with one directory per partition. Updates rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, **layout):
        super().__init__(spark, path)
        metadata = self.versions.current().details
        # Layout arguments apply only to the first write; later writers use the committed layout.
        self.layout = {
            name: metadata.get(name, value) for name, value in layout.items()
        }
        self.clustered_by: list[str] = []

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without scanning the others."""
        return self._scan_partitions(self.versions.require_current(), partitions)

    def replace_partitions(
        self, partitions: Collection[str], rows: DataFrame, **metadata
    ) -> None:
        """Overwrite the given partitions with ``rows``."""
        self._rewrite(self.versions.current(), partitions, rows, **metadata)

    def changed_since(self, number: int) -> set[str]:
        """Return the partitions written or deleted since version ``number``."""
        return set(
            map(
                _parse_partition_value,
                {*self.versions.numbered(number).folders}
                ^ {*self.versions.current().folders},
            )
        )

    def _partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        raise NotImplementedError

    def _scan_partitions(
        self, version: TableVersion, partitions: Collection[str]
    ) -> DataFrame:
        return self._scan(
            [
                folder
                for folder in version.folders
                if _parse_partition_value(folder) in partitions
            ],
            _get_version_schema(version),
        )

    def _rewrite(
        self,
        version: TableVersion,
        partitions: Collection[str],
        rows: DataFrame,
        **metadata,
    ) -> None:
        schema = _get_version_schema(version) if version.number else rows.schema
        self._swap(
            version,
            partitions,
            self._write(_conform_to_schema(rows, schema)) if partitions else [],
            schema,
            **metadata,
        )

    def _swap(
        self,
        version: TableVersion,
        partitions: Collection[str],
        written: list[str],
        schema: StructType,
        **metadata,
    ) -> None:
        if any(_parse_partition_value(folder) not in partitions for folder in written):
            raise ValueError(
                "some rows lie outside the part of the table that they are to replace"
            )
        unchanged_folders = [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._publish(version, unchanged_folders + written, schema, **metadata)

    def _write(self, rows: DataFrame) -> list[str]:
        return self._write_placed(rows.withColumn("folder", self._partition()))

    def _write_placed(self, rows_with_partition: DataFrame) -> list[str]:
        folder = self.versions.new_folder()
        path = self.versions.path(folder)
        # Rebalance to coalesce small partitions into fewer files and split skewed ones across tasks.
        sorted_df = rows_with_partition.hint(
            "rebalance", "folder"
        ).sortWithinPartitions("folder", *self.clustered_by)
        sorted_df.write.options(
            **bloom_filter_options(*self.clustered_by[:1])
        ).partitionBy("folder").parquet(path)
        return [f"{folder}/{name}" for name in Folder(self.spark, path).names()]

    def _publish(
        self, after: TableVersion, folders: list[str], schema: StructType, **metadata
    ) -> None:
        super()._publish(after, folders, schema, **self.layout, **metadata)


class KeyedTable(PartitionedTable):
    """A table upserted by non-null key, hash-partitioned on the first key column into ``buckets`` directories."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, path, buckets=buckets)
        self.keys = list(keys)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return existing rows that match ``rows`` on the first key column, scanning only the relevant buckets."""
        join_key = self.keys[0]
        return self.read_partitions(self._buckets_of(rows)).join(
            rows.select(join_key).distinct(), join_key, "left_semi"
        )

    def upsert(
        self,
        rows: DataFrame,
        delete_when: Column | None = None,
        newer_by: str | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert rows, replacing all existing rows with the same key. Rows matching ``delete_when`` act as deletes.

        With ``newer_by``, a row is ignored if the existing one has a higher value in that column, so replaying stale
        input never overwrites newer data. The streaming ``batch`` ID is recorded for :meth:`has_batch`.
        """
        not_deleted = (
            lit(True) if delete_when is None else ~delete_when.eqNullSafe(True)
        )
        version = self.versions.current()
        if not version.number:
            self._publish(
                version, self._write(rows.filter(not_deleted)), rows.schema, batch=batch
            )
            return
        with temporary_table(
            _conform_to_schema(rows, _get_version_schema(version))
        ) as updates_df:
            buckets = self._buckets_of(updates_df)
            existing_df = self._scan_partitions(version, buckets)
            if newer_by:
                joined_df = updates_df.join(
                    existing_df.select(*self.keys, col(newer_by).alias("_stored")),
                    self.keys,
                    "left",
                )
                updates_df = joined_df.filter(
                    isnull("_stored") | (col("_stored") <= col(newer_by))
                ).drop("_stored")
            merged_df = existing_df.join(
                updates_df, self.keys, "left_anti"
            ).unionByName(updates_df.filter(not_deleted))
            self._rewrite(version, buckets, merged_df, batch=batch)

    def _partition(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(self.layout["buckets"])).cast("string")

    def _buckets_of(self, rows: DataFrame) -> set[str]:
        return {
            bucket for (bucket,) in rows.select(self._partition()).distinct().collect()
        }


class BatchedTable(PartitionedTable):
    """An append-only streaming table, partitioned by ``batch`` and sorted by its lookup column."""

    def __init__(self, spark: SparkSession, path: str, lookup_column: str):
        super().__init__(spark, path)
        self.clustered_by = [lookup_column]

    def read_batches(self, batch_ids: Container[int]) -> DataFrame:
        """Read the given micro-batches without scanning the others."""
        version = self.versions.require_current()
        partitions = {
            partition
            for partition in map(_parse_partition_value, version.folders)
            if int(partition) in batch_ids
        }
        return self._scan_partitions(version, partitions)

    def _partition(self) -> Column:
        return col("batch").cast("string")


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by ``day`` or ``month`` according to ``grain``, with a separate partition for null dates.

    With ``lookup_column``, each file is sorted by that column and then by date, and has a Bloom filter on the column,
    so point lookups can skip non-matching files and pages.
    """

    UNDATED = "undated"
    PERIOD_LENGTHS = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str,
        grain: str = "day",
        lookup_column: str | None = None,
    ):
        super().__init__(spark, path, grain=grain)
        self.date_column = date_column
        self.clustered_by = [lookup_column, date_column] if lookup_column else []
        self._period_length = self.PERIOD_LENGTHS[self.layout["grain"]]

    def read_between(
        self,
        start_date: date | None,
        end_date: date | None,
        months: Collection[int] | None = None,
    ) -> DataFrame:
        """Read an inclusive date range, limited to the given months of the year, with partition pruning.

        Each filter is optional. Rows with a null date are included only when no filter is given.
        """
        if not (start_date or end_date or months):
            return self.read()
        version = self.versions.require_current()
        lower_bound, upper_bound = (
            day.isoformat()[: self._period_length]
            for day in (start_date or date.min, end_date or date.max)
        )
        partitions = {
            partition
            for partition in map(_parse_partition_value, version.folders)
            if lower_bound <= partition <= upper_bound
        }
        partitions = {
            partition
            for partition in partitions
            if not months or int(partition.split("-")[1]) in months
        }
        return self._scan_partitions(version, partitions).filter(
            within_date_range(col(self.date_column), start_date, end_date)
        )

    def replace_days(self, rows: DataFrame, dates_df: DataFrame) -> None:
        """Overwrite the dates in ``dates_df`` with ``rows``. Dates with no replacement rows are cleared."""
        # One row per calendar day, so safe to broadcast.
        target_dates_df = broadcast(dates_df.select(self.date_column).distinct())
        rows = rows.join(target_dates_df, self.date_column, "left_semi").select(
            *rows.columns
        )
        if self.exists():
            self.revise(dates_df.filter(isnotnull(self.date_column)), lambda _: rows)
        else:
            self.replace(rows)

    def revise(
        self, dates_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows for the given dates and commit. A null date selects the undated rows."""
        version = self.versions.require_current()
        # One value per calendar day, so safe to collect.
        affected_dates = {
            day for (day,) in dates_df.select(self._day()).distinct().collect()
        }
        if not affected_dates:
            return
        partitions = {day[: self._period_length] for day in affected_dates}
        is_affected = self._day().isin(affected_dates)
        existing_df = self._scan_partitions(version, partitions)
        transformed_df = _conform_to_schema(
            transform(existing_df.filter(is_affected)), existing_df.schema
        )
        # Route transformed rows outside the affected dates to a sentinel partition, which fails the commit.
        updates_df = transformed_df.withColumn(
            "folder", when(is_affected, self._partition()).otherwise("stray")
        )
        unchanged_df = existing_df.filter(~is_affected).withColumn(
            "folder", self._partition()
        )
        self._swap(
            version,
            partitions,
            self._write_placed(updates_df.union(unchanged_df)),
            existing_df.schema,
        )

    def _day(self) -> Column:
        return coalesce(col(self.date_column).cast("string"), lit(self.UNDATED))

    def _partition(self) -> Column:
        return substring(self._day(), 1, self._period_length)


def bloom_filter_options(*columns: str) -> dict[str, bool]:
    """Return write options enabling Parquet Bloom filters, which apply once a column outgrows dictionary encoding."""
    return {f"parquet.bloom.filter.enabled#{name}": True for name in columns}


def _get_version_schema(version: TableVersion) -> StructType:
    return StructType.fromJson(version.details["schema"])


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    expected = {column.name: column.dataType.simpleString() for column in schema}
    if dict(rows.dtypes) != expected:
        raise ValueError(
            f"the table has the columns {expected}, not {dict(rows.dtypes)}"
        )
    return rows.select(*schema.names)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


# --- Warehouse table catalog ------------------------------------------------------------------------------------------

# Upserted tables and their key columns.
KEYED_TABLES = {
    "briefing_analysis": ["report_date"],
    "campaign_crawls": ["report_date"],
    "campaign_runs": ["report_date"],
    "chat_answers": ["message_id"],
    "chat_intent_counts": ["message_date", "route", "intent"],
    "competitor_analysis": ["report_date", "brand"],
    "competitor_runs": ["report_date"],
    "customer_summary": ["cust_key"],
    "daily_stats": ["report_date"],
    "landed_accounts": ["report_date"],
    "landed_shop_days": ["report_date", "crawl_id"],
    "live_customers": ["cust_key"],
    "model_replies": ["report_date", "kind", "brand"],
    "model_reply_parts": ["report_date", "kind", "brand", "part"],
    "monthly_buyers": ["month"],
    "order_sightings": ["order_no", "extract_id"],
    "order_status_history": ["order_no"],
    "order_versions": ["order_key"],
    "product_totals": ["product"],
    "prompt_answers": ["prompt_hash"],
    "shipping_backlog": ["order_no"],
}

# Tables refreshed by date, with their date columns and optional lookup columns.
DATE_PARTITIONED_TABLES = {
    "campaigns": "report_date",
    "competitor_products": "report_date",
    "product_sales": "order_date",
    "sales_summaries": "order_date",
}
LOOKUP_COLUMNS = {"product_sales": "product", "sales_summaries": "product"}

# Streaming sinks: one-row-per-day tables with their date columns, and batch-partitioned ones with their lookup columns.
CALENDAR_TABLES = {"ad_shop_days": "report_date", "daily_shop_stats": "order_date"}
BATCHED_TABLES = {"order_ledger": "cust_key"}


@dataclass(frozen=True)
class Warehouse:
    """A catalog of tables under one root directory, accessed by name, e.g. ``warehouse["daily_stats"].read()``.

    New date-partitioned tables use ``grain`` (``day`` or ``month``), and new keyed tables get ``buckets`` hash
    partitions. Updates rewrite each affected partition, so finer partitioning makes small updates cheaper.
    """

    spark: SparkSession
    path: str
    grain: str = "day"
    buckets: int = DEFAULT_BUCKETS

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, coarsely partitioned for bulk loads."""
        return cls(
            spark, create_scratch_dir(spark, "warehouse"), grain="month", buckets=2
        )

    def __getitem__(self, name: str) -> StoredTable:
        path = f"{self.path}/{name}"
        if name in KEYED_TABLES:
            return KeyedTable(self.spark, path, KEYED_TABLES[name], self.buckets)
        if name in DATE_PARTITIONED_TABLES:
            return DatePartitionedTable(
                self.spark,
                path,
                DATE_PARTITIONED_TABLES[name],
                self.grain,
                LOOKUP_COLUMNS.get(name),
            )
        if name in CALENDAR_TABLES:
            return CalendarTable(self.spark, path, CALENDAR_TABLES[name])
        if name in BATCHED_TABLES:
            return BatchedTable(self.spark, path, BATCHED_TABLES[name])
        return StoredTable(self.spark, path)

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.path}/stream_progress/{stream_name}"

    def unused_paths(self) -> list[str]:
        """List data directories not referenced by any table's current version. The library never deletes them."""
        return [
            path
            for name in Folder(self.spark, self.path).names()
            for path in self[name].versions.unused_paths()
        ]


# --- Text exports for users and downstream systems, one directory each at <output>/<name> -----------------------------
# An export is written to a hidden staging directory and renamed into place, so a failed run leaves the previous export
# readable. The replaced export is backed up to <output>.retired/, where a retention policy can expire it.
# Nothing else in the output directory is modified. Reading the part files in name order preserves row order.

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Marker file that distinguishes an export from an externally created directory.
EXPORT_MARKER_FILE = "_EXPORT"
BACKUP_SUFFIX = ".retired"

# RFC 4180 quoting. Without the second option the parser drops NUL characters in front of a quote.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_DIALECT = {
    **CSV_QUOTING,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _publish(
    spark: SparkSession, output: str, name: str, write_fn: Callable[[str], None]
) -> str:
    root = Folder(spark, output)
    now = datetime.now(UTC)
    target = Folder(spark, f"{root.path}/{name}")
    if target.exists() and not target.exists(EXPORT_MARKER_FILE):
        raise FileExistsError(
            f"{target.path} is not an earlier export; choose another output folder"
        )
    if not target.exists():
        _restore_export_backup(root, name, target)

    with root.draft_subfolder() as staging_dir:
        write_fn(staging_dir.path)
        staging_dir.create_json(EXPORT_MARKER_FILE, {"published_at": now.isoformat()})
        backup_dir = root.sibling(f"{BACKUP_SUFFIX}/{name}.{now:%Y%m%dT%H%M%S.%f}")
        if target.exists():
            target.move_to(backup_dir)
        try:
            staging_dir.move_to(target)
        except BaseException:
            if backup_dir.exists() and not target.exists():
                backup_dir.move_to(target)
            raise
    return target.path


def _restore_export_backup(root: Folder, name: str, target: Folder) -> None:
    """Restore the latest backup, if any. A run killed between its two renames leaves no export in place."""
    backups = [
        backup
        for backup in root.sibling(BACKUP_SUFFIX).names()
        if backup.rsplit(".", 2)[0] == name
    ]
    if backups:
        root.sibling(f"{BACKUP_SUFFIX}/{backups[-1]}").move_to(target)


def write_json(rows: DataFrame, output: str, name: str) -> str:
    """Export UTF-8 JSON Lines with unescaped Unicode and explicit nulls, and return the export directory."""
    return _publish(
        rows.sparkSession,
        output,
        name,
        rows.write.option("ignoreNullFields", False).json,
    )


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a JSON export."""
    return spark.read.json(folder, schema, mode="FAILFAST")


def write_csv(
    rows: DataFrame, output: str, name: str, header: Sequence[str] | None = None
) -> str:
    """Export CSV files and return the export directory.

    Each file starts with a byte-order mark, without which spreadsheet programs garble Korean text.
    """
    first_column, *other_columns = header or rows.columns
    renamed_df = rows.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
    return _publish(
        rows.sparkSession, output, name, renamed_df.write.options(**CSV_DIALECT).csv
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export by column position. Empty string fields are returned as ``''``."""
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
    return reader.csv(folder, schema).fillna("")


def write_documents(documents: DataFrame, output: str, name: str) -> str:
    """Write each row's ``document`` to its ``file_name``, which must be unique, and return the export directory.

    Spark's writers cannot set file names, so each task writes its rows through PyArrow. Files are created atomically,
    which makes task retries idempotent.
    """

    def write_export(staging_path: str) -> None:
        uri = re.sub(
            "^s3[an]:", "s3:", Folder(documents.sparkSession, staging_path).uri()
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(uri)
            fs.create_dir(folder)
            for batch in batches:
                for file_name, document in zip(*batch.columns):
                    temp_path = f"{folder}/.{uuid4().hex}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(f"{document.as_py()}\n".encode())
                    fs.move(temp_path, f"{folder}/{file_name.as_py()}")
                yield batch.select(["file_name"])

        documents.select("file_name", "document").mapInArrow(
            write_partition, "file_name string"
        ).count()

    return _publish(documents.sparkSession, output, name, write_export)


# --- Job run history and locking to prevent concurrent runs -----------------------------------------------------------

DEFAULT_LEASE = timedelta(hours=12)


class AlreadyRunning(RuntimeError):
    """Raised when another run of the job is still in progress."""


def _start_file_name(run: int) -> str:
    return f"{run:010d}.start.json"


def _end_file_name(run: int) -> str:
    return f"{run:010d}.end.json"


class RunLog:
    """A log of job runs, stored as numbered start and end records in a directory.

    A killed run leaves no end record and blocks other runs until its lease expires.
    """

    def __init__(
        self, spark: SparkSession, path: str, lease: timedelta = DEFAULT_LEASE
    ):
        self._folder = Folder(spark, path)
        self._lease = lease

    def latest(self) -> dict | None:
        """Return the latest run's ``run`` and ``started_at``, plus ``finished_at`` and its outcome if it has ended."""
        run = self._folder.last_number(_start_file_name)
        if not run:
            return None
        return self._folder.read_json(
            _end_file_name(run)
            if self._folder.exists(_end_file_name(run))
            else _start_file_name(run)
        )

    @contextmanager
    def exclusive(self) -> Iterator[dict]:
        """Hold the job lock for one run. Values added to the yielded dict are recorded as the run's result."""
        record = self._start()
        result: dict = {}
        try:
            yield result
        except BaseException as error:
            self._end(record, error=f"{type(error).__name__}: {error}")
            raise
        self._end(record, result=result)

    def _start(self) -> dict:
        now, last_run = datetime.now(UTC), self.latest()
        if (
            last_run
            and "finished_at" not in last_run
            and now - datetime.fromisoformat(last_run["started_at"]) < self._lease
        ):
            raise AlreadyRunning(
                f"run {last_run['run']} started at {last_run['started_at']} and has not finished"
            )
        record = {
            "run": last_run["run"] + 1 if last_run else 1,
            "started_at": now.isoformat(),
        }
        try:
            self._folder.create_json(_start_file_name(record["run"]), record)
        except FileExistsError as error:
            raise AlreadyRunning(
                f"run {record['run']} has just been started by another job"
            ) from error
        return record

    def _end(self, record: dict, **outcome) -> None:
        end_record = {**record, "finished_at": datetime.now(UTC).isoformat(), **outcome}
        self._folder.create_json(_end_file_name(record["run"]), end_record)


# --- Concurrent execution of independent writes -----------------------------------------------------------------------


def run_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], object]]
) -> dict[str, object]:
    """Run steps concurrently and wait for all of them. Return their results or raise all failures as a group."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"these steps failed: {', '.join(failures)}", list(failures.values())
        )
    return {name: future.result() for name, future in futures.items()}
