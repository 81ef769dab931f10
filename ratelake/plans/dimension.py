"""Coin dimension tables maintained from full snapshots of the coin list."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.analytics.coins import ATTRIBUTES, listings
from ratelake.operators.calendar import (
    history_window,
    last_day,
    with_run_id,
    with_calendar,
)
from ratelake.plans.lake import Lake
from ratelake.schemas import BOOLEAN, DATE, STRING, build_struct
from ratelake.sources import files
from ratelake.sources.tables import (
    DayPartitionedTable,
    Table,
    collect_distinct_days,
    build_day_filter,
)

# `last_seen` is the latest snapshot containing the version; it is the table's high-water mark.
VERSIONS_SCHEMA = build_struct(
    ticker=STRING,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
    **dict.fromkeys(ATTRIBUTES, STRING),
    last_seen=DATE,
)

# Each attribute is stored with its snapshot date, so an older snapshot cannot overwrite it.
CURRENT_COINS_SCHEMA = build_struct(
    ticker=STRING,
    first_seen=DATE,
    last_seen=DATE,
    **dict.fromkeys(ATTRIBUTES, build_struct(seen=DATE, value=STRING)),
)


def apply_snapshots(lake: Lake, snapshots: DataFrame) -> DayPartitionedTable:
    """Carry `refined.coin_versions` forward through the snapshots it has not seen yet.

    A version lasts while a ticker stays listed with the same attributes; `valid_to` is the first
    snapshot that no longer shows it. Snapshots that were applied before are passed over. A new one
    that is older than the newest applied changes versions that have closed, so the table is then
    rebuilt; that raises a ValueError unless `snapshots` holds all the applied ones too.

    The table has a folder for each `valid_to`, so a snapshot in order adds the versions that it
    closes and rewrites only the open ones.
    """
    table = lake.day_table(
        "refined", "coin_versions", VERSIONS_SCHEMA, "ticker", by="valid_to"
    )
    listings_df = listings(snapshots).withColumn("valid_from", F.col("snapshot_date"))
    existing_df = table.stored()
    input_dates = set(collect_distinct_days(snapshots)) - {None}
    metadata_path = f"{table.path}_snapshots.json"
    applied_dates = (
        set()
        if existing_df is None
        else _get_applied_snapshot_dates(
            existing_df, files.read_metadata(lake.spark, metadata_path)
        )
    )
    late_dates = {
        day
        for day in input_dates - applied_dates
        if day < max(applied_dates, default=day)
    }
    if late_dates and not applied_dates <= input_dates:
        raise ValueError(
            f"The snapshot of {min(late_dates)} is older than the newest one applied. "
            "Pass all snapshots to rebuild the versions."
        )

    if late_dates or not applied_dates:
        versions_df = _build_versions(listings_df)
        replaced_partitions = table.days()
    else:
        # Reconstruct the latest applied snapshot from the open versions.
        open_df = existing_df.filter(F.col("valid_to").isNull())
        open_df = open_df.withColumnRenamed("last_seen", "snapshot_date")
        new_df = listings_df.filter(
            build_day_filter("snapshot_date", input_dates - applied_dates)
        )
        versions_df = _build_versions(
            open_df.select(listings_df.columns).unionByName(new_df)
        )
        replaced_partitions = [None]
    # A crash must not leave an unwritten snapshot marked as applied. Dates past the high-water mark
    # are ignored on read, so they can be recorded before the write; late dates only after it.
    files.write_note(
        lake.spark,
        metadata_path,
        {"days": sorted(map(str, applied_dates | input_dates - late_dates))},
    )
    if existing_df is None or input_dates - applied_dates:
        # Stage the initial load too, because a partial write would look like a complete table.
        staged = table.stage(versions_df)
        table.publish(staged, replaced_partitions)
        staged.folder.remove()
    if late_dates:
        files.write_note(
            lake.spark, metadata_path, {"days": sorted(map(str, input_dates))}
        )
    return table


def _get_applied_snapshot_dates(versions_df: DataFrame, metadata: dict) -> set[date]:
    """Combine the dates in the versions with those in the metadata, which covers no-op snapshots."""
    version_dates = set(
        collect_distinct_days(
            versions_df, F.explode(F.array("valid_from", "last_seen"))
        )
    )
    metadata_dates = map(date.fromisoformat, metadata.get("days", ()))
    return version_dates | {
        day for day in metadata_dates if version_dates and day < max(version_dates)
    }


def _build_versions(listings_df: DataFrame) -> DataFrame:
    window = history_window("ticker", "snapshot_date")
    attributes = F.struct(*ATTRIBUTES)
    is_unchanged = (F.lag("snapshot_date").over(window) == F.col("previous_day")) & (
        F.lag(attributes).over(window) == attributes
    )
    return (
        with_run_id(with_calendar(listings_df, "snapshot_date"), window, is_unchanged)
        .groupBy("ticker", "run", *ATTRIBUTES)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("next_day", "snapshot_date").alias("valid_to"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(VERSIONS_SCHEMA.names)
    )


def merge_snapshots(lake: Lake, snapshots: DataFrame) -> Table:
    """Merge snapshots into `refined.coins`. The merge is idempotent and order-independent.

    Every ticker ever listed keeps one row, with the latest non-null value of each attribute.
    """
    table = lake.table("refined", "coins", CURRENT_COINS_SCHEMA)
    snapshot_date = F.col("snapshot_date")
    incoming_df = listings(snapshots, distinct=False).select(
        "ticker",
        snapshot_date.alias("first_seen"),
        snapshot_date.alias("last_seen"),
        *(
            F.when(
                F.col(name).isNotNull(),
                F.struct(snapshot_date.alias("seen"), F.col(name).alias("value")),
            ).alias(name)
            for name in ATTRIBUTES
        ),
    )
    existing_df = table.stored()
    combined_df = (
        incoming_df if existing_df is None else existing_df.unionByName(incoming_df)
    )
    table.rewrite(
        combined_df.groupBy("ticker").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(F.max(name).alias(name) for name in ATTRIBUTES),
        )
    )
    return table


def flatten_current_coins(coins_df: DataFrame) -> DataFrame:
    """Flatten the structs of `refined.coins`; `is_listed` flags tickers in the latest snapshot."""
    return coins_df.select(
        "ticker",
        "first_seen",
        "last_seen",
        (F.col("last_seen") == last_day(coins_df, "last_seen")).alias("is_listed"),
        *(F.col(name)["value"].alias(name) for name in ATTRIBUTES),
    )
