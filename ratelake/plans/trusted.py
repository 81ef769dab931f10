"""A trusted copy of the daily history, with clearly invalid values corrected or set to null.

The refined table is not modified. All repairs are row-level, so any subset of days can be published
independently, and the only shuffle is the repartition by day on write.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.measures import not_negative, positive
from ratelake.plans.lake import Lake
from ratelake.schemas import DATE, DOUBLE, MEASURE_SOURCES, STRING, build_struct
from ratelake.sources.tables import Day, DayPartitionedTable

# Tolerance around the daily low-high range, and candidate factors for fixing a shifted decimal point.
TOLERANCE_BAND = (0.99, 1.01)
DECIMAL_SHIFT_FACTORS = (0.01, 0.1, 10.0, 100.0)

_MEASURE_TYPES = dict.fromkeys(MEASURE_SOURCES, DOUBLE)
TRUSTED_RATES_SCHEMA = build_struct(
    coin_name=STRING, date=DATE, **_MEASURE_TYPES, repairs=STRING
)
REPAIR_LOG_SCHEMA = build_struct(
    coin_name=STRING, date=DATE, measure=STRING, old_value=DOUBLE, new_value=DOUBLE
)


def get_trusted_rates_table(lake: Lake) -> DayPartitionedTable:
    return lake.day_table(
        "trusted", "exchange_rates", TRUSTED_RATES_SCHEMA, "coin_name", by="date"
    )


def repair_log(lake: Lake) -> DayPartitionedTable:
    return lake.day_table(
        "trusted", "repair_log", REPAIR_LOG_SCHEMA, "coin_name", by="date"
    )


def publish(lake: Lake, refined_df: DataFrame) -> list[Day]:
    """Overwrite the days of `refined_df` in the trusted table and repair log, and return them.

    Stale log entries are removed for days that no longer need any repair.
    """
    repaired_df = repair(refined_df)
    days = get_trusted_rates_table(lake).replace(repaired_df)
    changes_df = repaired_df.select("coin_name", "date", F.inline("changes"))
    repair_log(lake).replace(changes_df, days)
    return days


def repair(refined_df: DataFrame) -> DataFrame:
    """Apply the repairs to the measures in sequence, each to the output of the previous one.

    `repairs` names those that changed the row, or is null. `changes` lists each `measure` whose
    `new_value` differs from its `old_value`.
    """
    measures = F.struct(*_MEASURE_TYPES)
    df = refined_df.withColumns(
        {"_first": measures, "repairs": F.lit(None).cast(STRING)}
    )
    for name, repair_fn in _REPAIRS.items():
        df = df.withColumn("_before", measures).withColumns(repair_fn())
        updated_repairs = F.when(
            F.col("_before") != measures, F.concat_ws(",", "repairs", F.lit(name))
        )
        df = df.withColumn("repairs", updated_repairs.otherwise(F.col("repairs")))

    def build_change_record(measure: str) -> Column:
        old = F.col("_first")[measure]
        new = F.col(measure)
        fields = (
            F.lit(measure).alias("measure"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), F.struct(*fields))

    changes = F.array_compact(F.array(*map(build_change_record, _MEASURE_TYPES)))
    return df.withColumn("changes", changes).drop("_first", "_before")


def _nullify_invalid_values() -> dict[str, Column]:
    """Set non-positive measures to null, except for volume, which may be zero."""
    return {
        m: (not_negative if m == "volume_exchanged" else positive)(m)
        for m in _MEASURE_TYPES
    }


def _swap_inverted_high_low() -> dict[str, Column]:
    high = F.col("highest_rate")
    low = F.col("lowest_rate")
    return {
        "highest_rate": F.when(high < low, low).otherwise(high),
        "lowest_rate": F.when(high < low, high).otherwise(low),
    }


def _fix_decimal_shift() -> dict[str, Column]:
    """Rescale a rate outside the day's tolerance band if exactly one factor brings it inside."""

    def is_in_band(value: Column) -> Column:
        return value.between(
            TOLERANCE_BAND[0] * F.col("lowest_rate"),
            TOLERANCE_BAND[1] * F.col("highest_rate"),
        )

    rate = F.col("exchange_rate")
    candidates = [
        F.when(is_in_band(rate * factor), rate * factor)
        for factor in DECIMAL_SHIFT_FACTORS
    ]
    should_rescale = ~is_in_band(rate) & (
        F.least(*candidates) == F.greatest(*candidates)
    )
    return {
        "exchange_rate": F.when(should_rescale, F.least(*candidates)).otherwise(rate)
    }


def _derive_missing() -> dict[str, Column]:
    """Derive a missing rate, market cap or supply from the other two."""
    rate, cap, supply = map(F.col, ("exchange_rate", "market_cap", "supply_ammount"))
    return {
        "exchange_rate": F.coalesce(rate, cap / supply),
        "market_cap": F.coalesce(cap, rate * supply),
        "supply_ammount": F.coalesce(supply, cap / rate),
    }


_REPAIRS: dict[str, Callable[[], dict[str, Column]]] = {
    "blanked": _nullify_invalid_values,
    "swapped": _swap_inverted_high_low,
    "rescaled": _fix_decimal_shift,
    "derived": _derive_missing,
}
