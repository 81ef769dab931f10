"""Internal document schema shared by the operators, and materialization of intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.session import materialize, setting
from ratelake.sources.files import ScratchFolder

BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def digest(*cols: Column | str) -> Column:
    """Hash the columns to a 128-bit key, wide enough to make collisions negligible at any scale."""
    halves = (F.lpad(F.hex(F.xxhash64(F.lit(seed), *cols)), 16, "0") for seed in (1, 2))
    return F.unhex(F.concat(*halves))


def unpack_documents(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project documents onto a fixed schema so input columns cannot collide with internal ones.

    The columns are `doc_id`, `data` (the text as UTF-8 bytes), `others` (all non-text columns) and
    `row_key`. Only rows with the same id and text share a `row_key`, and it is never null, so it
    is a safe join key even when ids are null or duplicated.
    """
    input_cols = documents.columns
    aliases = [f"c{i}" for i in range(len(input_cols))]
    id_alias = aliases[input_cols.index(id_col)]
    text_alias = aliases[input_cols.index(text_col)]
    return documents.toDF(*aliases).select(
        digest(id_alias, text_alias).alias("row_key"),
        F.col(id_alias).alias("doc_id"),
        F.col(text_alias).cast("binary").alias("data"),
        F.struct(*(alias for alias in aliases if alias != text_alias)).alias("others"),
    )


def row_sort_key() -> Column:
    """Return the sort key for unpacked rows: id (nulls last), with `row_key` as the tiebreaker."""
    return F.struct(F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "row_key")


def repack_documents(df: DataFrame, original_df: DataFrame, text_col: str) -> DataFrame:
    """Restore unpacked rows to the columns of `original_df`, using `data` as the text column."""
    columns = [F.col(f"others.c{i}") for i in range(len(original_df.columns))]
    columns[original_df.columns.index(text_col)] = F.col("data").cast("string")
    return df.select(columns).toDF(*original_df.columns)


def select_one_row_per_key(
    df: DataFrame, selected_keys: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Return one unpacked row of `df` for each `row_key` in `selected_keys`.

    `all_keys` is a narrow table with the `row_key` of every row. It is used to find duplicate keys,
    so that only the documents with those keys need to be deduplicated.
    """
    duplicate_keys = all_keys.groupBy("row_key").count().filter(F.col("count") > 1)
    duplicate_keys = store(duplicate_keys.join(selected_keys, "row_key", "left_semi"))
    if duplicate_keys.isEmpty():
        return df.join(selected_keys, "row_key", "left_semi")
    unique_df = df.join(
        selected_keys.join(duplicate_keys, "row_key", "left_anti"),
        "row_key",
        "left_semi",
    )
    deduplicated_df = df.dropDuplicates(["row_key"]).join(
        duplicate_keys, "row_key", "left_semi"
    )
    return unique_df.unionByName(deduplicated_df)


def store(df: DataFrame, folder: ScratchFolder | None = None) -> DataFrame:
    """Materialize `df` to the shared folder, eagerly delete its shuffle files and return a scan.

    Spark would otherwise keep shuffle files until the next garbage collection, so peak disk usage
    would be the sum of all steps instead of the largest one. Arrow batches are capped at
    `BATCH_BYTES` because an executor holds several copies of each batch off-heap.
    """
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, ARROW_BATCH_BYTES_CONF, f"{BATCH_BYTES}b"
    ):
        return materialize(df, folder)
