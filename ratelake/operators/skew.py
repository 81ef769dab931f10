"""Salting operators for skewed keys that are too large for one task.

To join a per-key result back to skewed data, the rows are salted, the result is computed on the
distinct (key, salt) pairs, and the join uses both key and salt. This spreads a hot key over all
tasks without replicating rare keys. When the result is already a table, `salted_join` salts only
the hot keys and needs no extra shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.session import get_shuffle_partitions

SALT = "_salt"
# Number of sampled rows that represent half of an average shuffle partition.
_SAMPLES_PER_PARTITION = 100

Aggregate = Callable[[Column | str], Column]


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys whose row count exceeds half of an average shuffle partition of `rows`.

    There are always fewer of them than twice the number of partitions, regardless of data size.
    """
    key_counts = rows.groupBy(key).agg(F.count("*").alias("rows"))
    threshold = key_counts.agg(F.sum("rows")).scalar() / (
        2 * get_shuffle_partitions(rows.sparkSession)
    )
    return [row[key] for row in key_counts.filter(F.col("rows") > threshold).collect()]


def with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    """Add a salt column by hashing `salt_by`. The salt is deterministic across task retries."""
    return rows.withColumn(
        SALT, F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(rows.sparkSession))
    )


def salted_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    lookup_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the columns that `lookup_fn` computes for the distinct `keys` of `rows`.

    `lookup_fn` must preserve its input columns and return each input row at most once. Rows whose
    key it omits, or whose key is null, get nulls.
    """
    salted = with_salt(rows, salt_by)
    lookup_keys = salted.select(*keys, SALT).distinct()
    return salted.join(lookup_fn(lookup_keys), [*keys, SALT], "left").drop(SALT)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has few rows per `key`, salting the hot keys.

    A key gets one salt value for each half of an average shuffle partition that it fills. Rows are
    salted by hashing `salt_by`, and the key's lookup rows are replicated once per salt value. Hot
    keys, at most about two per partition, are detected by sampling, which affects load balancing
    but never the result. This takes two extra scans of `rows`, so it should be materialized.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("the join must not keep unmatched rows of the table")
    sample_size = 2 * get_shuffle_partitions(rows.sparkSession) * _SAMPLES_PER_PARTITION
    sample = rows.select(key).sample(
        sample_size / max(rows.count(), sample_size), seed=0
    )
    key_counts = sample.filter(F.col(key).isNotNull()).groupBy(key).count()
    if not (
        hot_counts := key_counts.filter(
            F.col("count") > _SAMPLES_PER_PARTITION
        ).collect()
    ):
        return rows.join(lookup_df, key, how)
    keys, counts = ([F.lit(value) for value in column] for column in zip(*hot_counts))
    sampled_count = F.map_from_arrays(F.array(keys), F.array(counts))[F.col(key)]
    num_salts = F.when(
        F.col(key).isin(keys), F.ceil(sampled_count / _SAMPLES_PER_PARTITION)
    ).otherwise(1)
    salted = rows.withColumn(SALT, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated = lookup_df.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, SALT], how).drop(SALT)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row, like a window function but safe for skewed groups.

    Each aggregate is a pair such as `(F.min, "price")`. The function must give the same result when
    reapplied to its own partial results, as min, max and sum do. Keys must not be null.
    """
    salted = with_salt(rows, salt_by)
    partial_aggs = salted.groupBy(*keys, SALT).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, [*keys, SALT]).drop(SALT)
