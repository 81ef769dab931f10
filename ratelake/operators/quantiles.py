"""Exact quantiles of groups that are too large for one task.

Spark's `percentile` collects a group's values in a single task. Here, a first pass builds a
quantile sketch per group and brackets each requested quantile. While a bracket may hold too many
values, another pass sketches its contents and narrows it. The final pass keeps individual values
only inside the brackets and just counts those in between, so the input to a group's final task is
bounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
# Maximum number of values in a bracket. One pass is enough for groups of over a billion values.
MAX_BRACKET_VALUES = 1_000_000

# Half the width of a bracket, in multiples of the rank error that the sketch guarantees.
_MARGIN = 3
# A narrowing pass splits a bracket into _STEPS intervals and keeps at most _KEPT_STEPS of them.
_STEPS, _KEPT_STEPS = 1_000, 8


@dataclass(frozen=True)
class Quantile:
    """The value at rank ceil(`share` * n) among n values in ascending order.

    With `averaged`, a quantile that falls exactly between two values is their mean.
    """

    share: Fraction
    averaged: bool = False

    def positions(self, n: Column) -> list[Column]:
        scaled = n * self.share.numerator
        denominator = F.lit(self.share.denominator)
        lower_rank = F.greatest(
            F.call_function("div", scaled + denominator - 1, denominator), F.lit(1)
        )
        upper_rank = F.least(F.call_function("div", scaled, denominator) + 1, n)
        return [lower_rank, upper_rank] if self.averaged else [lower_rank]


MEDIAN = Quantile(Fraction(1, 2), averaged=True)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    sums: Mapping[str, Column] | None = None,
    accuracy: int = SKETCH_ACCURACY,
    max_bracket_values: int = MAX_BRACKET_VALUES,
) -> DataFrame:
    """Return one row per group with `row_count`, `value_count`, `min_value`, `max_value`, the named
    `quantiles` of the non-null values, and the named `sums`, which need no extra pass.

    One row per group is broadcast, so `keys` must be low-cardinality (such as days) and non-null.
    """
    sums = sums or {}
    brackets = find_brackets(
        df, keys, value_col, list(quantiles.values()), accuracy, max_bracket_values
    )
    value = F.col(value_col)
    bounds = _bracket_bounds(len(quantiles))
    interval_index = reduce(add, ((value > high).cast("int") for _, high in bounds))
    bracketed = F.when(
        reduce(or_, (value.between(low, high) for low, high in bounds)), value
    )
    buckets = (
        df.join(F.broadcast(brackets.drop("_n")), list(keys))
        .groupBy(*keys, interval_index.alias("_stretch"), bracketed.alias("_bracketed"))
        .agg(
            F.count("*").alias("row_count"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
    )

    window = Window.partitionBy(*keys).orderBy("min_value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = buckets.withColumns(
        {
            "_last": F.sum("value_count").over(running_window),
            "_n": F.sum("value_count").over(full_window),
        }
    )
    return ranked.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("value_count").alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *(
            _select_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        *(F.sum(name).alias(name) for name in sums),
    )


def find_brackets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[Quantile],
    accuracy: int = SKETCH_ACCURACY,
    max_bracket_values: int = MAX_BRACKET_VALUES,
) -> DataFrame:
    """Return each group's value count (`_n`) and a lower and upper bound for each quantile in order
    (`_edges`), with at most `max_bracket_values` values strictly between each pair of bounds.
    """
    margin = _MARGIN / accuracy
    probabilities = [
        min(max(float(quantile.share) + sign * margin, 0.0), 1.0)
        for quantile in quantiles
        for sign in (-1, 1)
    ]
    bounds = F.percentile_approx(value_col, probabilities, accuracy).alias("_edges")
    brackets = df.groupBy(*keys).agg(F.count(value_col).alias("_n"), bounds)
    to_df = partial(
        df.sparkSession.createDataFrame, schema=brackets.schema.toNullable()
    )
    collected = brackets.toArrow()
    bracket_size = (
        max(collected["_n"].to_pylist(), default=0) * 2 * (_MARGIN + 1) / accuracy
    )
    while bracket_size > max_bracket_values:
        collected = _narrow_brackets(
            df, to_df(collected), keys, value_col, quantiles
        ).toArrow()
        bracket_size *= _KEPT_STEPS / _STEPS
    return to_df(collected)


def _bracket_bounds(count: int) -> list[tuple[Column, Column]]:
    return [(F.col("_edges")[2 * i], F.col("_edges")[2 * i + 1]) for i in range(count)]


def _narrow_brackets(
    df: DataFrame,
    brackets: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[Quantile],
) -> DataFrame:
    """Tighten each bound to within one or two sketch intervals of its quantile.

    Values equal to a bound are excluded from the sketch, so ties cannot stall the search.
    """
    value = F.col(value_col)
    probabilities = [step / _STEPS for step in range(_STEPS + 1)]
    sketches, bounds = [], []
    for i, (quantile, (low, high)) in enumerate(
        zip(quantiles, _bracket_bounds(len(quantiles)))
    ):
        bracketed = F.when((value > low) & (value < high), value)
        name = f"_sketch_{i}"
        fields = (
            F.count_if(value <= low).alias("before"),
            F.count(bracketed).alias("size"),
            F.percentile_approx(bracketed, probabilities, SKETCH_ACCURACY).alias(
                "steps"
            ),
        )
        sketches.append(F.struct(*fields).alias(name))
        sketch, positions = F.col(name), quantile.positions(F.col("_n"))
        first_step, last_step = (
            F.try_divide((position - sketch["before"]) * _STEPS, sketch["size"])
            for position in (positions[0], positions[-1])
        )
        lower_idx = F.floor(first_step) - 1
        upper_idx = F.ceil(last_step) + 1
        bounds += (
            F.coalesce(F.get(sketch["steps"], _clamp(lower_idx, -1, _STEPS)), low),
            F.coalesce(F.get(sketch["steps"], _clamp(upper_idx, 0, _STEPS + 1)), high),
        )
    groups = df.join(F.broadcast(brackets), list(keys)).groupBy(*keys).agg(*sketches)
    groups = groups.join(F.broadcast(brackets), list(keys))
    return groups.select(*keys, "_n", F.array(*bounds).alias("_edges"))


def _clamp(value: Column, lower: int, upper: int) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper)).cast("int")


def _select_quantile(quantile: Quantile) -> Column:
    last_rank = F.col("_last")
    single_value = F.when(
        F.col("min_value") == F.col("max_value"), F.col("min_value")
    ).otherwise(
        F.raise_error("A quantile lies outside the bracket that its sketch guarantees.")
    )
    values = [
        F.max(
            F.when(
                (position > last_rank - F.col("value_count")) & (position <= last_rank),
                single_value,
            )
        )
        for position in quantile.positions(F.col("_n"))
    ]
    return values[0] if len(values) == 1 else (values[0] + values[1]) / 2
