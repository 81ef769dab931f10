"""Analyze coin list snapshots and reconcile them with quotes."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.operators.calendar import join_as_of_day, history_window, with_calendar
from ratelake.operators.components import label_components
from ratelake.operators.ranking import top_n_per_group
from ratelake.operators.skew import with_group_aggregates
from ratelake.session import materialize
from ratelake.sources.tables import collect_distinct_days, build_day_filter

# Maps each coin attribute to its field in `crypto_info`.
ATTRIBUTES = {
    "symbol": "symbol",
    "display_name": "name",
    "name_full": "name_full",
    "icon_url": "icon_url",
}


def attribute_columns(*attributes: str) -> list[Column]:
    """Return the given attributes (default: all) of a raw coin row as flat columns."""
    return [
        F.col("crypto_info")[ATTRIBUTES[name]].alias(name)
        for name in attributes or ATTRIBUTES
    ]


def listings(
    snapshots: DataFrame, *attributes: str, distinct: bool = True
) -> DataFrame:
    """Flatten snapshots to `ticker`, `snapshot_date` and the given attributes (default: all)."""
    flattened = snapshots.select(
        F.col("name").alias("ticker"),
        F.col("dt_partition").alias("snapshot_date"),
        *attribute_columns(*attributes),
    )
    return flattened.distinct() if distinct else flattened


def detect_listing_changes(snapshots: DataFrame) -> DataFrame:
    """Detect tickers listed, relisted, delisted or renamed between consecutive snapshots."""
    ticker_window = history_window("ticker", "snapshot_date")
    all_listings = listings(snapshots, "display_name", distinct=False)
    history = with_calendar(
        all_listings.distinct(), "snapshot_date", days_of=all_listings
    ).withColumns(
        {
            "seen_before": F.lag("snapshot_date").over(ticker_window),
            "seen_next": F.lead("snapshot_date").over(ticker_window),
            "name_before": F.lag("display_name").over(ticker_window),
        }
    )
    name = F.col("display_name")
    previous_name = F.col("name_before")
    in_previous_snapshot = F.col("seen_before") == F.col("previous_day")
    current_event = (
        F.when(F.col("previous_day").isNull(), F.lit(None))
        .when(F.col("seen_before").isNull(), "listed")
        .when(~in_previous_snapshot, "relisted")
        .when(name != previous_name, "renamed")
    )
    delisting_event = F.when(
        ~F.col("seen_next").eqNullSafe(F.col("next_day")), "delisted"
    )

    def build_event(
        date_col: str, event_type: Column, old_name: Column, new_name: Column
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("snapshot_date"),
            "ticker",
            event_type.alias("event"),
            old_name.alias("old_name"),
            new_name.alias("new_name"),
        )

    events = F.array(
        build_event(
            "snapshot_date",
            current_event,
            F.when(in_previous_snapshot, previous_name),
            name,
        ),
        build_event("next_day", delisting_event, name, F.lit(None).cast("string")),
    )
    return history.select(F.inline(events)).filter(F.col("event").isNotNull())


def with_coin_names(refined: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add coin names to each refined row from the coin's latest snapshot as of that day."""
    names = listings(snapshots, "display_name", "name_full").withColumns(
        {"coin_name": F.col("ticker"), "date": F.col("snapshot_date")}
    )
    value_cols = ["snapshot_date", "display_name", "name_full"]
    return join_as_of_day(refined, names, "coin_name", "date", value_cols)


def find_unmatched_coins(refined: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find tickers that are only quoted or only listed on days with both quotes and a snapshot.

    `near_match` is a ticker in the other source that differs only in leading or trailing spaces
    and ASCII case.
    """
    columns = ("date", "ticker", "from_quotes")
    quoted = refined.select("dt_partition", "coin_name", F.lit(True)).toDF(*columns)
    listed = snapshots.select("dt_partition", "name", F.lit(False)).toDF(*columns)
    shared_days = set(collect_distinct_days(quoted, "date")).intersection(
        collect_distinct_days(listed, "date")
    )
    combined = quoted.unionByName(listed).filter(
        build_day_filter("date", shared_days - {None})
    )

    ticker = F.col("ticker")
    is_quoted = F.col("is_quoted")
    is_listed = F.col("is_listed")
    normalized_ticker = F.translate(
        F.trim(ticker), string.ascii_uppercase, string.ascii_lowercase
    )
    tickers = (
        combined.groupBy("date", "ticker")
        .agg(
            F.bool_or("from_quotes").alias("is_quoted"),
            F.bool_or(~F.col("from_quotes")).alias("is_listed"),
        )
        .withColumn("spelling", normalized_ticker)
    )
    with_variants = with_group_aggregates(
        materialize(tickers),
        ["date", "spelling"],
        "ticker",
        first_quoted=(F.min, F.when(is_quoted, ticker)),
        first_listed=(F.min, F.when(is_listed, ticker)),
    )
    near_match = F.when(is_quoted, F.col("first_listed")).otherwise(
        F.col("first_quoted")
    )
    return with_variants.filter(is_quoted != is_listed).select(
        "date",
        ticker,
        F.when(is_quoted, "not_listed").otherwise("not_quoted").alias("problem"),
        near_match.alias("near_match"),
    )


def build_ticker_lineage(snapshots: DataFrame) -> DataFrame:
    """Group each coin's historical tickers as connected components over shared icon URLs.

    Each ticker is linked only to the minimum ticker with the same icon, so the edge count is linear
    rather than quadratic in the number of tickers sharing an icon.
    """
    all_listings = listings(snapshots, "icon_url", distinct=False)
    icons = (
        all_listings.filter(F.col("icon_url") != "")
        .select("ticker", "icon_url")
        .distinct()
    )
    edges = with_group_aggregates(
        icons, ["icon_url"], "ticker", least=(F.min, "ticker")
    )
    edges = edges.filter(F.col("ticker") != F.col("least")).select("ticker", "least")

    tickers = all_listings.groupBy("ticker").agg(
        F.max("snapshot_date").alias("last_seen")
    )
    latest_first = F.struct(-F.unix_date("last_seen"), "ticker")
    lineages = with_group_aggregates(
        label_components(tickers, "ticker", materialize(edges)),
        ["component"],
        "ticker",
        lineage_size=(F.sum, F.lit(1)),
        newest=(F.min, latest_first),
    )
    return lineages.select(
        "ticker",
        F.col("component").alias("lineage"),
        "lineage_size",
        F.col("newest.ticker").alias("current_ticker"),
    )


def build_lineage_history(refined: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one daily series per coin, mapping historical tickers to the current one.

    If several tickers in a lineage are quoted on the same day, prefer the current ticker, then the
    lowest. A ticker that was never listed is its own lineage.
    """
    renamed = build_ticker_lineage(snapshots).filter(
        F.col("ticker") != F.col("current_ticker")
    )
    rates = refined.select(
        F.col("coin_name").alias("ticker"), "date", "exchange_rate", "market_cap"
    )
    remapped = rates.join(
        renamed.select("ticker", "current_ticker"), "ticker", "left"
    ).select(
        F.coalesce("current_ticker", "ticker").alias("coin_name"),
        "date",
        F.col("ticker").alias("quoted_as"),
        "exchange_rate",
        "market_cap",
    )
    priority_order = [F.col("quoted_as") != F.col("coin_name"), "quoted_as"]
    return top_n_per_group(remapped, ["coin_name", "date"], priority_order, 1).drop(
        "position"
    )
