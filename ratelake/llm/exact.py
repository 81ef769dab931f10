"""Exact deduplication, aggregated in three stages so that large duplicate groups cause no skew.

1. Each task pre-aggregates identical texts within each batch, before any shuffle.
2. Local groups that share a digest are merged by digest and salt. This spreads a hot key, such as
   a text that makes up a third of the corpus, across all tasks.
3. The per-salt winners, at most one per task, are merged by digest.

The digest is only used to co-locate texts. Every stage compares the full content, and results are
joined back on the winning row's number, so hash collisions cannot produce false duplicates.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm.batches import map_batches
from ratelake.llm.frames import (
    select_one_row_per_key,
    repack_documents,
    store,
    unpack_documents,
)
from ratelake.operators.skew import SALT, with_salt
from ratelake.session import create_scratch_folder

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def find_duplicates(
    documents: DataFrame,
    ignored: bytes = WHITE_SPACE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, a `kept` flag and `text_sha256` for each input row.

    Texts are compared and hashed after removing the ASCII characters in `ignored`. Each duplicate
    group keeps the row whose original text has the most code points, with ties broken by lowest id;
    `keep_id` is that row's id.

    Null text is treated as empty, so null, empty and blank texts form one group. Null ids sort
    last. Duplicate rows are all returned and counted, and exactly one row per group is kept. Texts
    are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return _resolve_duplicates(
        unpack_documents(documents, id_col, text_col), ignored
    ).drop("row_key")


def drop_duplicates(
    documents: DataFrame,
    ignored: bytes = WHITE_SPACE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_duplicates` keeps, with all columns unchanged."""
    rows = unpack_documents(documents, id_col, text_col)
    resolved = _resolve_duplicates(rows, ignored)
    return repack_documents(
        select_one_row_per_key(rows, resolved.filter("kept"), resolved),
        documents,
        text_col,
    )


def _resolve_duplicates(rows: DataFrame, ignored: bytes) -> DataFrame:
    if not ignored.isascii():
        raise ValueError("only ASCII characters can be ignored")
    with create_scratch_folder(rows.sparkSession) as folder:
        local_groups = store(_group_within_batches(rows, ignored), folder)
        salted_groups = store(
            _merge_groups(_filter_shared_digests(local_groups), ["digest", SALT]),
            folder,
        )
        global_groups = _merge_groups(
            salted_groups.filter(F.col("content").isNotNull()), ["digest"]
        )
        group_results = salted_groups.select(
            "group", F.col("winner.number").alias("leader")
        ).join(
            global_groups.select(
                F.col("group").alias("leader"),
                F.col("winner").alias("best"),
                F.col("size").alias("total"),
            ),
            "leader",
        )
        members = local_groups.join(group_results, "group", "left").select(
            F.explode("members").alias("member"),
            F.coalesce("best", "winner").alias("best"),
            F.coalesce("total", "size").alias("group_size"),
            "text_sha256",
        )
        return store(
            members.select(
                "member.doc_id",
                F.col("best.doc_id").alias("keep_id"),
                "group_size",
                (F.col("member.number") == F.col("best.number")).alias("kept"),
                "text_sha256",
                "member.row_key",
            )
        )


def _group_within_batches(rows: DataFrame, ignored: bytes) -> DataFrame:
    """Return one row per distinct `content` per batch, with the `winner`'s number as `group`."""
    data = F.coalesce("data", F.lit(b""))
    # The minimum struct is kept. Row numbers are non-deterministic, so materialize them before use.
    member = F.struct(
        (-F.length(data.cast("string"))).alias("shortness"),
        F.col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        "row_key",
        F.monotonically_increasing_id().alias("number"),
    )
    texts = rows.select(data.alias("content"), member.alias("member"))
    schema = texts.select(
        "content", F.array("member").alias("members")
    ).schema.toNullable()
    groups = map_batches(
        texts, partial(_deduplicate_batches, ignored), schema
    ).withColumns(
        {
            "digest": _digest("content"),
            "text_sha256": F.sha2("content", 256),
            "winner": F.array_min("members"),
            "size": F.size("members").cast("long"),
        }
    )
    return with_salt(groups.withColumn("group", F.col("winner.number")), "group")


def _digest(content: str) -> Column:
    return F.xxhash64(content)


def _deduplicate_batches(
    ignored: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.translate(None, ignored) for text in batch["content"].to_pylist())
        encoded = pa.array(texts, pa.binary()).dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        members = pa.ListArray.from_arrays(
            np.r_[0, np.bincount(group_ids).cumsum()],
            batch["member"].take(group_ids.argsort()),
        )
        yield pa.record_batch({"content": encoded.dictionary, "members": members})


def _filter_shared_digests(local_groups: DataFrame) -> DataFrame:
    """Return the groups that share a digest with another group. The rest need no merging."""
    keys = ["digest", SALT]
    groups_per_digest = F.sum("count").over(Window.partitionBy("digest"))
    shared_keys = (
        local_groups.groupBy(keys)
        .count()
        .withColumn("count", groups_per_digest)
        .filter(F.col("count") > 1)
    )
    return local_groups.join(shared_keys, keys, "left_semi")


def _merge_groups(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign the overall `winner` and total `size` to groups with the same `keys` and content.

    `content` is set to null for every group except the one containing the winner.
    """
    window = Window.partitionBy(*keys, "content")
    merged = groups.select(
        "group",
        "digest",
        "content",
        F.min("winner").over(window).alias("winner"),
        F.sum("size").over(window).alias("size"),
    )
    is_winner = F.col("group") == F.col("winner.number")
    return merged.withColumn("content", F.when(is_winner, F.col("content")))
