"""Raw-to-refined jobs: daily loads, backfills and upserts."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.utc import utc_day
from ratelake.plans import transforms
from ratelake.plans.lake import Lake
from ratelake.plans.progress import RunCheckpoint
from ratelake.schemas import REFINED_RATES
from ratelake.sources import files
from ratelake.sources.tables import (
    Day,
    DayPartitionedTable,
    StagedWrite,
    collect_distinct_days,
    group_files_by_day,
    is_partitioned_by,
    build_day_filter,
    within,
)

DAYS_PER_STEP = 32


def refine_days(
    lake: Lake, days: Sequence[date], raw_table: str | None = None
) -> list[date]:
    """Load `days` from a raw table (default: the raw rates) into the refined table.

    Every partition that receives rows is fully overwritten; other partitions are left
    untouched. Returns the days written.
    """
    raw_df, is_partitioned = _open_raw(lake, raw_table)
    dated_df = raw_df.filter(
        build_day_filter("dt_partition", days) & F.col("date").isNotNull()
    )
    return lake.refined_rates.replace(
        transforms.refine(dated_df), regroup=not is_partitioned
    )


def _open_raw(lake: Lake, raw_table: str | None) -> tuple[DataFrame, bool]:
    """Return a raw table and whether it is partitioned by day, so refining needs no shuffle."""
    if raw_table is None:
        return lake.raw_rates.read(), True
    return lake.spark.table(raw_table), is_partitioned_by(
        lake.spark, raw_table, "dt_partition"
    )


@dataclass(frozen=True)
class BackfillResult:
    """Summary of one `backfill` call. Days completed by an interrupted attempt count as skipped."""

    loaded_days: list[date]
    skipped_days: list[date]
    rows_in_range: int
    rows_set_aside: int


def backfill(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    raw_table: str | None = None,
    days_per_step: int = DAYS_PER_STEP,
) -> BackfillResult:
    """Rebuild the refined partitions from `start` to `end` in resumable batches.

    Undated rows go to `quarantine.undated_rates`. Each refined day is built from every raw
    partition with rows for it, so the result does not depend on how the range is split into runs.
    """
    raw_df, is_partitioned = _open_raw(lake, raw_table)
    day = _refined_day()
    partition_in_range = (
        within("dt_partition", start, end) | F.col("dt_partition").isNull()
    )
    in_range_df = raw_df.filter(
        within(day, start, end) | (day.isNull() & partition_in_range)
    )
    if raw_table is None:
        # Partition pruning is safe because ingestion partitions every row by its own date.
        in_range_df = in_range_df.filter(partition_in_range)
    elif (
        is_partitioned
        and (start or end)
        and (index := _days_by_folder(lake, raw_table)) is not None
    ):
        first_day = start or date.min
        last_day = end or date.max
        matching_partitions = [
            partition
            for partition, days in index.items()
            if any(first_day <= d <= last_day for d in days)
        ]
        in_range_df = in_range_df.filter(
            partition_in_range | build_day_filter("dt_partition", matching_partitions)
        )

    partitions_by_day: dict[Day, set[Day]] = defaultdict(set)
    row_counts: dict[Day, int] = defaultdict(int)
    for target_day, partition, row_count in (
        in_range_df.groupBy(day, "dt_partition").count().collect()
    ):
        partitions_by_day[target_day].add(partition)
        row_counts[target_day] += row_count

    undated_df = raw_df.filter(
        build_day_filter("dt_partition", partitions_by_day.pop(None, ())) & day.isNull()
    )
    undated_rates(lake, raw_df).replace(undated_df)

    checkpoint = RunCheckpoint(lake, "backfill", start, end)
    skipped_days = checkpoint.days("refined")
    pending_days = sorted(set(partitions_by_day).difference(skipped_days))
    for batch in batched(pending_days, days_per_step):
        source_partitions = set().union(
            *(partitions_by_day[target_day] for target_day in batch)
        )
        refined_df = transforms.refine(
            raw_df.filter(build_day_filter("dt_partition", source_partitions))
        )
        lake.refined_rates.replace(
            refined_df.filter(build_day_filter("date", batch)),
            regroup=not is_partitioned,
        )
        checkpoint.add("refined", batch)
    checkpoint.complete()
    return BackfillResult(
        pending_days, skipped_days, sum(row_counts.values()), row_counts[None]
    )


def _refined_day() -> Column:
    return F.when(F.col("dt_partition").isNotNull(), utc_day("date"))


def _days_by_folder(lake: Lake, raw_table: str) -> dict[Day, list[date]] | None:
    """Map each partition of an external raw table to the refined days it has rows for.

    The mapping is cached by a fingerprint of each partition's file names, so only new and changed
    partitions are scanned. The cache is safe to delete. Returns None if the partition directories
    are not named by date.
    """
    raw_df = lake.spark.table(raw_table)
    cache_path = lake.path("state", "raw_days", f"{raw_table}.json")
    files_by_partition = group_files_by_day(raw_df, "dt_partition")
    if files_by_partition is None:
        return None
    fingerprints = {
        partition: files.compute_version(paths)
        for partition, paths in files_by_partition.items()
    }
    cache = files.read_metadata(lake.spark, cache_path)
    changed_partitions = [
        partition
        for partition, fingerprint in fingerprints.items()
        if fingerprint not in cache
    ]
    if changed_partitions:
        grouped = raw_df.filter(
            build_day_filter("dt_partition", changed_partitions)
        ).groupBy("dt_partition")
        days_by_partition = dict(
            grouped.agg(F.collect_set(_refined_day().cast("string"))).collect()
        )
        cache |= {
            fingerprints[partition]: days_by_partition.get(partition, [])
            for partition in changed_partitions
        }
        files.write_note(
            lake.spark,
            cache_path,
            {fingerprint: cache[fingerprint] for fingerprint in fingerprints.values()},
        )
    return {
        partition: [*map(date.fromisoformat, cache[fingerprint])]
        for partition, fingerprint in fingerprints.items()
    }


def undated_rates(lake: Lake, raw_df: DataFrame) -> DayPartitionedTable:
    """Return the table in which a backfill quarantines the undated rows of `raw_df`."""
    return lake.day_table("quarantine", "undated_rates", raw_df.schema)


@dataclass(frozen=True)
class MergeResult:
    """The days rewritten by an upsert, and a `log` of their rows with each row's merge `action`.

    The log is backed by the staged files, so call `discard` once it is no longer needed.
    """

    days: list[date]
    staged: StagedWrite

    @property
    def log(self) -> DataFrame:
        return self.staged.rows

    def discard(self) -> None:
        self.staged.folder.remove()


def upsert(lake: Lake, quotes: DataFrame) -> MergeResult:
    """Upsert the latest quote per coin and day into the refined table, rewriting only those days.

    A quote is 'inserted' if its coin and day are new. An existing row is 'updated' if the quote is
    at least as recent, and 'kept' otherwise. Repeating the merge leaves the values unchanged.
    """
    table = lake.refined_rates
    days = collect_distinct_days(
        quotes.filter(F.col("timestamp").isNotNull()), utc_day("timestamp")
    )
    existing_df = table.stored(days)
    incoming_df = transforms.get_closing_rows(quotes)
    if existing_df is None:
        merged_df = incoming_df.withColumn("action", F.lit("inserted"))
    else:
        merged_df = _merge(existing_df, incoming_df)
    staged = table.stage(merged_df)
    table.publish(staged)
    return MergeResult(days, staged)


def _merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    join_keys = ["coin_name", "date"]
    values = F.struct(*(name for name in REFINED_RATES.names if name not in join_keys))
    old, new = F.col("old"), F.col("new")
    joined_df = existing_df.select(*join_keys, values.alias("old")).join(
        incoming_df.select(*join_keys, values.alias("new")), join_keys, "full"
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(
            new["timestamp_data_collected"] >= old["timestamp_data_collected"],
            "updated",
        )
        .otherwise("kept")
    )
    merged_row = F.when(action == "kept", old).otherwise(new)
    merged_df = joined_df.select(
        *join_keys, merged_row.alias("row"), action.alias("action")
    )
    return merged_df.select(*join_keys, "row.*", "action").select(
        *REFINED_RATES.names, "action"
    )
