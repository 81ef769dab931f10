"""Small pre-aggregated tables that serve queries without scanning the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from ratelake.analytics.estimates import build_activity_sketches
from ratelake.plans.lake import Lake
from ratelake.schemas import DATE, build_struct
from ratelake.sources.tables import Table

ACTIVITY_SCHEMA = build_struct(date=DATE, coins=BinaryType())


def store_activity(lake: Lake, refined_df: DataFrame) -> Table:
    """Upsert one sketch of the traded coins per day into `summary.activity`.

    Only the days in `refined_df` are replaced, so a daily run can pass just its own day.
    """
    table = lake.table("summary", "activity", ACTIVITY_SCHEMA)
    sketches_df = build_activity_sketches(refined_df)
    existing_df = table.stored()
    if existing_df is not None:
        sketches_df = sketches_df.unionByName(
            existing_df.join(sketches_df, "date", "left_anti")
        )
    table.rewrite(sketches_df)
    return table
