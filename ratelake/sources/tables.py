"""Catalog-registered Parquet tables that support idempotent reloads.

Each table assumes a single writer. Plain Parquet has no transactions, so a rewrite that reads from
its target is first written to a sibling staging folder. A pending marker is written before any
existing rows are overwritten; after an interruption, the next writer uses it to finish the rewrite.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelake.sources import files

Day = date | None

_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedWrite:
    """Rows in a staging folder, ready to overwrite part or all of a table."""

    folder: files.ScratchFolder
    rows: DataFrame


class Table:
    """An external Parquet table, named `database.table`, that is overwritten in full."""

    def __init__(self, spark: SparkSession, name: str, path: str, schema: StructType):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self._name = name
        self._staging = f"{self.path}_staging"
        self._is_open = False

    @property
    def name(self) -> str:
        """The table's catalog name. Accessing it registers the table if needed."""
        self.open()
        return self._name

    def open(self) -> None:
        """Create the table in the catalog, or validate its location if it already exists."""
        if self._is_open:
            return
        if self.spark.catalog.tableExists(self._name):
            self._check_location()
        else:
            create_database(
                self.spark, self._name.rpartition(".")[0], self.path.rpartition("/")[0]
            )
            self._create()
        self._is_open = True

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def stored(self) -> DataFrame | None:
        """Read the data files directly, for use by writers. Return None before the first write."""
        self.finish_rewrite()
        if not any(files.iter_child_names(self.spark, self.path)):
            return None
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which must not be read from this table."""
        self.finish_rewrite()
        self._overwrite(rows, ())

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table via staging, so `rows` may be read from this table."""
        self._stage_and_publish(rows, ())

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write `rows` to a new staging folder without modifying the table."""
        folder = files.ScratchFolder(self.spark, self._staging)
        rows.write.parquet(folder.path)
        return StagedWrite(
            folder, self.spark.read.schema(rows.schema).parquet(folder.path)
        )

    def publish(self, staged: StagedWrite, days: Iterable[Day] = ()) -> None:
        """Commit staged rows. The write is recoverable once the pending marker is written."""
        self.finish_rewrite()
        marker = {
            "folder": staged.folder.name,
            "days": [_format_partition_value(day) for day in days],
        }
        files.write_note(self.spark, self._pending_note, marker)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete the rewrite recorded in the pending marker, if any."""
        marker = files.read_metadata(self.spark, self._pending_note)
        if marker:
            rows = self.spark.read.schema(self.schema).parquet(
                f"{self._staging}/{marker['folder']}"
            )
            self._overwrite(
                rows, [_parse_partition_value(value) for value in marker["days"]]
            )
            files.write_note(self.spark, self._pending_note, {})

    @property
    def _pending_note(self) -> str:
        return f"{self._staging}/pending.json"

    def _stage_and_publish(self, rows: DataFrame, days: Iterable[Day]) -> None:
        staged = self.stage(rows)
        self.publish(staged, days)
        staged.folder.remove()

    def _overwrite(self, rows: DataFrame, days: Iterable[Day]) -> None:
        self.open()
        rows.select(self.schema.names).write.mode("overwrite").parquet(self.path)
        self.spark.catalog.refreshTable(self.name)

    def _create(self, partition_clause: str = "") -> None:
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({columns}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(self.path)}"
        )

    def _check_location(self) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._name}").collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        if files.qualify_path(self.spark, location) != self.path:
            raise ValueError(
                f"{self._name} is registered at {location}, not at {self.path}."
            )


class DayPartitionedTable(Table):
    """A table partitioned by day, where each load touches only the affected partitions.

    These methods collect only partition dates to the driver, so the result size stays bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        day_column: str = "dt_partition",
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, name, path, schema)
        self.day_column = day_column
        self.sort_by = sort_by

    def days(self) -> list[Day]:
        """List the partition dates in storage, including those not registered in the catalog."""
        prefix = f"{self.day_column}="
        names = files.iter_child_names(self.spark, self.path)
        partition_values = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return sort_days(map(_parse_partition_value, partition_values))

    def writes(self, day: Day) -> int:
        """Count the writes with files in a partition, using the job ID in Spark's file names."""
        names = files.iter_child_names(self.spark, self._folder(day))
        return len({re.sub(r"^part-\d+-|[-.]c\d+\..*", "", name) for name in names})

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the table through the catalog, optionally filtered to `days`."""
        rows = super().read().select(self.schema.names)
        return (
            rows
            if days is None
            else rows.filter(build_day_filter(self.day_column, days))
        )

    def stored(self, days: Iterable[Day] | None = None) -> DataFrame | None:
        """Read the partitions for `days` (default: all) from storage. Return None if none exist."""
        self.finish_rewrite()
        stored_days = (
            self.days() if days is None else sort_days(set(self.days()) & set(days))
        )
        if not stored_days:
            return None
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, stored_days)).select(self.schema.names)

    def replace(
        self, rows: DataFrame, days: Iterable[Day] = (), *, regroup: bool = True
    ) -> list[Day]:
        """Overwrite only the partitions present in `rows` and return their dates.

        Partitions listed in `days` are truncated if `rows` has no data for them. For `regroup`, see
        `write_days`.
        """
        self.finish_rewrite()
        return self._overwrite(rows, days, regroup)

    def rewrite(self, rows: DataFrame, days: Sequence[Day]) -> None:
        """Overwrite the partitions for `days` with `rows`, which may be read from those partitions.

        Staging is skipped if none of them exist yet. An interruption can then leave partial
        output, so recomputing `rows` from that output must give the same result.
        """
        self.finish_rewrite()
        if set(self.days()).isdisjoint(days):
            self._overwrite(rows, days)
        else:
            self._stage_and_publish(rows, days)

    def clear(self, days: Iterable[Day]) -> None:
        """Truncate any existing partitions for `days`."""
        for day in set(days).intersection(self.days()):
            struct_df = self.spark.range(0).select(
                F.lit(None).cast(self.schema).alias("row")
            )
            empty_df = struct_df.select("row.*").drop(self.day_column)
            empty_df.write.mode("overwrite").parquet(self._folder(day))
            self.spark.catalog.refreshTable(self.name)

    def append(self, rows: DataFrame) -> list[Day]:
        """Append `rows` and return the partition dates written."""
        self.finish_rewrite()
        written_days = self._write(rows, "append")
        self.register(written_days)
        return written_days

    def append_new(
        self, rows: DataFrame, key: str, days: Sequence[Day], near: Column | None = None
    ) -> None:
        """Idempotently append the rows whose `key` is not already in the table.

        All rows must fall on `days`, and duplicates must share a partition. `near` is an optional
        predicate that limits the scan of stored rows; every input row must satisfy it.
        """
        stored_df = self.stored(days)
        if stored_df is not None:
            stored_df = stored_df if near is None else stored_df.filter(near)
            # Semi-join before the anti-join so a small batch never shuffles the stored keys.
            existing_keys = stored_df.select(key).join(
                rows.select(key), key, "left_semi"
            )
            rows = rows.join(existing_keys, key, "left_anti")
        if days:
            self._write(rows, "append")
        self.register(set(self.days()).intersection(days))

    def refresh_groups(
        self, rows: DataFrame, groups: DataFrame, days: Sequence[Day]
    ) -> None:
        """Rewrite `days`, replacing the groups listed in `groups` from `rows` and keeping the rest.

        If none of these partitions exist yet, all of `rows` are written.
        """
        stored_df = self.stored(days)
        if stored_df is not None:
            updates_df = rows.join(groups, groups.columns, "left_semi").select(
                self.schema.names
            )
            rows = updates_df.unionByName(
                stored_df.join(groups, groups.columns, "left_anti")
            )
        self.rewrite(rows, days)

    def register(self, days: Iterable[Day]) -> None:
        """Add the partitions for `days` to the catalog and invalidate cached file listings."""
        literals = ("NULL" if day is None else f"'{day}'" for day in sort_days(days))
        partitions = " ".join(
            f"PARTITION ({self.day_column} = {day})" for day in literals
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(self.name)

    def recover(self) -> None:
        """Register all partitions found in storage without modifying data files."""
        name = self.name
        if self.days():
            self.spark.catalog.recoverPartitions(name)

    def _overwrite(
        self, rows: DataFrame, days: Iterable[Day], regroup: bool = True
    ) -> list[Day]:
        written_days = self._write(rows, "overwrite", regroup)
        if days_to_clear := set(days).difference(written_days):
            self.clear(days_to_clear)
        self.register(written_days)
        return written_days

    def _write(self, rows: DataFrame, mode: str, regroup: bool = True) -> list[Day]:
        self.open()
        output_df = rows.select(self.schema.names)
        return write_days(
            output_df,
            self.path,
            mode,
            self.day_column,
            sort_by=self.sort_by,
            regroup=regroup,
        )

    def _folder(self, day: Day) -> str:
        return f"{self.path}/{self.day_column}={_format_partition_value(day)}"

    def _create(self) -> None:
        super()._create(f"PARTITIONED BY ({self.day_column})")
        if self.days():
            self.spark.catalog.recoverPartitions(self._name)


def write_days(
    rows: DataFrame,
    path: str,
    mode: str,
    day_column: str = "dt_partition",
    *,
    split_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    regroup: bool = True,
) -> list[Day]:
    """Write day-partitioned Parquet to `path`, bypassing the catalog, and return the dates written.

    Mode "overwrite" uses dynamic partition overwrite, and `sort_by` enables data skipping on read.
    `regroup` rebalances rows so small partitions get one file and large ones get evenly sized
    files. Disable it to avoid the shuffle when each task already holds only a few days.
    """
    partition_columns = [*split_by, day_column]
    observation = Observation()
    (
        (rows.hint("rebalance", *partition_columns) if regroup else rows)
        .observe(observation, F.collect_set(F.struct(day_column)).alias("days"))
        .sortWithinPartitions(*partition_columns, *sort_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )
    return sort_days(row[0] for row in observation.get["days"])


def register_external_table(
    spark: SparkSession, name: str, path: str, database_path: str
) -> str:
    """Register existing Parquet data as an external table and return its name."""
    create_database(spark, name.rpartition(".")[0], database_path)
    spark.catalog.createTable(
        name, path=files.qualify_path(spark, path), source="parquet"
    )
    if "=" in next(files.iter_child_names(spark, path), ""):
        spark.catalog.recoverPartitions(name)
    return name


def is_partitioned_by(spark: SparkSession, table: str, column: str) -> bool:
    return any(
        c.isPartition and c.name.lower() == column
        for c in spark.catalog.listColumns(table)
    )


def create_database(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(path)}"
    )


def collect_distinct_days(
    rows: DataFrame, day: Column | str = "dt_partition"
) -> list[Day]:
    """Return the distinct days in `rows`, sorted."""
    return sort_days(row[0] for row in rows.select(day).distinct().collect())


def sort_days(days: Iterable[Day]) -> list[Day]:
    """Sort days in ascending order, with None first."""
    return sorted(days, key=lambda day: day or date.min)


def build_day_filter(column: str, days: Iterable[Day]) -> Column:
    """Build a null-safe `column IN days` predicate. On a partition column, it enables pruning."""
    days = list(days)
    predicate = F.col(column).isin([day for day in days if day is not None])
    return predicate | F.col(column).isNull() if None in days else predicate


def within(column: Column | str, start: Day = None, end: Day = None) -> Column:
    """Build an inclusive date range predicate. A bound of None leaves that side unbounded."""
    day = F.col(column) if isinstance(column, str) else column
    start_predicate = day.isNotNull() if start is None else day >= start
    return start_predicate if end is None else start_predicate & (day <= end)


def group_files_by_day(rows: DataFrame, day_column: str) -> dict[Day, list[str]] | None:
    """Group input files by partition date. Return None if any path lacks a day partition."""
    files_by_day = defaultdict(list)
    for path in files.list_input_files(rows):
        match = re.search(rf"(?i)/{day_column}=(\d{{4}}-\d\d-\d\d|{_NO_DAY})/", path)
        if not match:
            return None
        files_by_day[_parse_partition_value(match[1])].append(path)
    return dict(files_by_day)


def _format_partition_value(day: Day) -> str:
    return _NO_DAY if day is None else day.isoformat()


def _parse_partition_value(label: str) -> Day:
    return None if label == _NO_DAY else date.fromisoformat(label)


def _quote_sql_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
