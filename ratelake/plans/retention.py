"""Retention for the raw quotes: archive old intraday quotes and retain closing quotes.

Duplicate deliveries are identical rows, so a restart cannot tell from the archive alone whether a
row was already moved. Each move is therefore staged and checkpointed first. The archive partitions
are then overwritten before the raw ones; the next run resumes any move left in the checkpoint.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.ranking import latest_per_group
from ratelake.plans.lake import Lake
from ratelake.schemas import RAW_QUOTES
from ratelake.sources import files
from ratelake.sources.tables import (
    DayPartitionedTable,
    collect_distinct_days,
    group_files_by_day,
    build_day_filter,
)

_DISPOSITION = "fate"
_STAYS = "stays"
_MOVES = "moves"
_ARCHIVED = "archived"


def get_archive_table(lake: Lake, path: str) -> DayPartitionedTable:
    """The table `archive.quotes`, which may lie on other storage than the lake."""
    name = f"{lake.prefix}archive.quotes"
    return DayPartitionedTable(lake.spark, name, path, RAW_QUOTES, sort_by=["name"])


def expire(lake: Lake, cutoff: date, archive_path: str) -> list[date]:
    """Archive all but each coin's closing quote for days before `cutoff`; return the changed days.

    Duplicates of a quote are retained or archived together, and undated rows are retained. A
    partition is read only if its files changed since it was last processed, and rewritten only if
    it has rows to archive.
    """
    raw_table = lake.raw_quotes
    archive = get_archive_table(lake, archive_path)
    if f"{archive.path}/".startswith(f"{raw_table.path}/"):
        raise ValueError("The archive must lie outside the raw table.")
    checkpoint_path = lake.path("progress", "retention.json")
    checkpoint = files.read_metadata(lake.spark, checkpoint_path)
    if "move" in checkpoint:
        _resume_archive_move(raw_table, archive, **checkpoint.pop("move"))

    fingerprints = _fingerprint_expired_days(raw_table, cutoff)
    processed = checkpoint.get("settled", {})
    pending_days = [
        date.fromisoformat(day)
        for day in fingerprints
        if fingerprints[day] != processed.get(day)
    ]
    if not pending_days:
        files.write_note(lake.spark, checkpoint_path, checkpoint)
        return []
    staged = archive.stage(
        _with_disposition(raw_table.stored(pending_days), archive.stored(pending_days))
    )
    if days := collect_distinct_days(staged.rows.filter(F.col(_DISPOSITION) == _MOVES)):
        move = {
            "folder": staged.folder.path,
            "target": archive.path,
            "days": list(map(str, days)),
        }
        files.write_note(lake.spark, checkpoint_path, checkpoint | {"move": move})
        changed_df = staged.rows.filter(build_day_filter("dt_partition", days))
        archive.replace(changed_df.filter(F.col(_DISPOSITION) != _STAYS))
        raw_table.rewrite(changed_df.filter(F.col(_DISPOSITION) == _STAYS), days)
    files.write_note(
        lake.spark,
        checkpoint_path,
        {"settled": processed | _fingerprint_expired_days(raw_table, cutoff)},
    )
    staged.folder.remove()
    return days


def _with_disposition(quotes: DataFrame, archived_df: DataFrame | None) -> DataFrame:
    closing_df = latest_per_group(
        quotes, ["name", "dt_partition"], ["timestamp", "quote_id"]
    )
    closing_df = closing_df.select("quote_id", F.lit(_STAYS).alias(_DISPOSITION))
    tagged_df = quotes.join(closing_df, "quote_id", "left").fillna(
        {_DISPOSITION: _MOVES}
    )
    if archived_df is None:
        return tagged_df
    return tagged_df.unionByName(archived_df.withColumn(_DISPOSITION, F.lit(_ARCHIVED)))


def _resume_archive_move(
    raw_table: DayPartitionedTable,
    archive: DayPartitionedTable,
    folder: str,
    target: str,
    days: Sequence[str],
) -> None:
    """Resume an interrupted move, retaining any quotes added to the raw table in the meantime."""
    if target != archive.path:
        raise ValueError(
            f"A stopped run has to be completed first; its archive is {target}."
        )
    dates = list(map(date.fromisoformat, days))
    staged_df = raw_table.spark.read.parquet(folder).filter(
        build_day_filter("dt_partition", dates)
    )
    archive.replace(staged_df.filter(F.col(_DISPOSITION) != _STAYS))
    moved_df = staged_df.filter(F.col(_DISPOSITION) == _MOVES).select(RAW_QUOTES.names)
    existing_df = raw_table.stored(dates)
    if moved_df.exceptAll(existing_df).isEmpty():
        raw_table.rewrite(existing_df.exceptAll(moved_df), dates)


def _fingerprint_expired_days(
    raw_table: DayPartitionedTable, cutoff: date
) -> dict[str, str]:
    """Return a fingerprint of each expired partition's files, for change detection."""
    expired_df = raw_table.stored(
        [day for day in raw_table.days() if day and day < cutoff]
    )
    files_by_day = (
        {}
        if expired_df is None
        else group_files_by_day(expired_df, raw_table.day_column)
    )
    return {
        str(day): files.compute_version(paths) for day, paths in files_by_day.items()
    }
