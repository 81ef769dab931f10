"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Fingerprints within Hamming distance `d` agree on `k` of any `d + k` blocks (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). The distinct fingerprints are therefore
partitioned into one trie for each choice of `k` blocks and each value of those blocks; `k` grows
with the corpus to keep the tries small. Each task traverses pairs of trie nodes and prunes a pair
as soon as their paths differ in more than `d` bits. No link is missed, and each task emits only a
spanning forest of the links it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import map_groups, map_rows
from ratelake.llm.frames import (
    select_one_row_per_key,
    repack_documents,
    row_sort_key,
    store,
    unpack_documents,
)
from ratelake.operators.components import label_components, merge_roots
from ratelake.operators.skew import salted_join
from ratelake.session import create_scratch_folder
from ratelake.sources.files import ScratchFolder

SEED = 42
# A trie with more fingerprints is split into parts of this size, which are joined pairwise.
TRIE_SIZE = 50_000
# Fingerprints are keyed by enough blocks to keep the average trie size at or below this value.
MEAN_TRIE_SIZE = 200
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 18


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Rows are linked if their fingerprints differ in at most `max_distance` bits. `component_id` is
    the smallest id in the connected component, and is null only if all of its ids are null. Null
    and blank texts have fingerprint zero and are linked like any other text. Duplicate rows are all
    returned, in the same component. Texts are never truncated, and other columns are ignored.
    """
    hashed = _compute_fingerprints(
        unpack_documents(documents, id_col, text_col), shingle_words
    )
    with create_scratch_folder(documents.sparkSession) as folder:
        members = store(_find_components(hashed, max_distance, folder), folder)
        representatives = store(_select_representatives(members), folder)
        labels = salted_join(
            members.drop("leader"), representatives, "component", "fingerprint"
        )
        labels = store(
            labels.select("fingerprint", F.col("leader.doc_id").alias("component_id"))
        )
    labelled = salted_join(hashed, labels, "fingerprint", "row_key")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `find_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, ties between equal ids are broken by a
    hash of the text, and only one copy of a duplicate row is retained.
    """
    rows = unpack_documents(documents, id_col, text_col)
    with create_scratch_folder(documents.sparkSession) as folder:
        hashed = _compute_fingerprints(rows, shingle_words, folder)
        members = _find_components(hashed, max_distance, folder)
        deduplicated = select_one_row_per_key(
            rows,
            store(_select_representatives(members).select("leader.row_key")),
            hashed,
        )
    return repack_documents(deduplicated, documents, text_col)


def fingerprint(data: bytes | None, shingle_words: int) -> int:
    """Return a text's unsigned SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    is treated as a single shingle.
    """
    words = (data or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return links between distinct fingerprints that produce the same connected components as
    linking every pair within `max_distance`."""
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must lie between 0 and 62")
    masks = key_masks(fingerprints.count(), max_distance)
    masks = F.array(*(F.lit(_to_signed_int64(mask)).cast("long") for mask in masks))
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "trie"
        ),
    )
    oversized_tries = entries.groupBy("trie").count().filter(F.col("count") > TRIE_SIZE)
    num_parts = F.coalesce(F.ceil(F.col("count") / TRIE_SIZE), F.lit(1))
    replicated = (
        entries.join(oversized_tries, "trie", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .filter((F.col("own") != F.col("other")) | (num_parts == 1))
    )
    group_key = F.xxhash64("trie", F.least("own", "other"), F.greatest("own", "other"))
    return map_groups(
        replicated.select(group_key.alias("trie"), "fingerprint"),
        ["trie"],
        ["fingerprint"],
        partial(_join_tries, max_distance),
        "node long, parent long",
    )


def key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match on at least one.

    The number of blocks per mask grows with `num_fingerprints`.
    """
    for blocks_per_key in (2, 3, 4):
        num_blocks = max_distance + blocks_per_key
        if num_fingerprints / 2 ** (64 * blocks_per_key / num_blocks) <= MEAN_TRIE_SIZE:
            break
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return list(map(sum, combinations(block_masks, blocks_per_key)))


def _compute_fingerprints(
    rows: DataFrame, shingle_words: int, folder: ScratchFolder | None = None
) -> DataFrame:
    def hash_text(data: bytes | None) -> tuple[int]:
        return (_to_signed_int64(fingerprint(data, shingle_words)),)

    return store(
        map_rows(
            rows, hash_text, ["data"], "fingerprint long", keep=["row_key", "doc_id"]
        ),
        folder,
    )


def _find_components(
    hashed: DataFrame, max_distance: int, folder: ScratchFolder
) -> DataFrame:
    """Return each distinct fingerprint with its `component` and its first row as `leader`."""
    distinct = store(
        hashed.groupBy("fingerprint").agg(F.min(row_sort_key()).alias("leader")), folder
    )
    links = store(link_fingerprints(distinct, max_distance), folder)
    return label_components(distinct, "fingerprint", links)


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(F.min("leader").alias("leader"))


def _join_tries(
    budget: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    keys = batch["fingerprint"].to_numpy()
    path, suffix_mask, left, right = _build_tries(keys.view(np.uint64), bounds)
    root = np.arange(len(keys))
    # Pairing a node with itself only adds the pair of its children, so start from sibling pairs.
    stack = [(left[suffix_mask > 0], right[suffix_mask > 0])]
    while stack:
        nodes_a, nodes_b = stack.pop()
        if len(nodes_a) > _PAIRS_AT_ONCE:
            stack += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
            continue
        unknown_bits = suffix_mask[nodes_a] | suffix_mask[nodes_b]
        is_candidate = (
            np.bitwise_count((path[nodes_a] ^ path[nodes_b]) & ~unknown_bits) <= budget
        )
        is_match = is_candidate & (unknown_bits == 0)
        root = merge_roots(root, nodes_a[is_match], nodes_b[is_match])
        nodes_a = nodes_a[is_candidate & ~is_match]
        nodes_b = nodes_b[is_candidate & ~is_match]
        if len(nodes_a):
            expand_a = suffix_mask[nodes_a] >= suffix_mask[nodes_b]
            expanded = np.where(expand_a, nodes_a, nodes_b)
            fixed = np.where(expand_a, nodes_b, nodes_a)
            stack.append((np.r_[left[expanded], right[expanded]], np.r_[fixed, fixed]))
    children = np.flatnonzero(root != np.arange(len(keys)))
    yield pa.record_batch({"node": keys[children], "parent": keys[root[children]]})


def _build_tries(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build a path-compressed trie from the sorted keys between each pair of consecutive bounds.

    Node `i` is the leaf for key `i`, and node `len(keys) + i` is the branch between it and the next
    key. The returned arrays hold, for each node, a key from its subtree, a mask of the suffix bits
    not fixed by its path, and its two children.
    """
    num_keys = len(keys)
    branch_masks = np.r_[keys[:-1] ^ keys[1:], np.uint64(0)]
    branch_masks[bounds[1:] - 1] = 0
    for shift in (1, 2, 4, 8, 16, 32):
        branch_masks |= branch_masks >> np.uint64(shift)
    left, right, first, last = (np.tile(np.arange(num_keys), 2) for _ in range(4))
    ending_at = np.arange(num_keys)
    starting_at = np.arange(num_keys)
    for mask in np.unique(branch_masks[branch_masks > 0]):
        indices = np.flatnonzero(branch_masks == mask)
        node = num_keys + indices
        left[node], right[node] = ending_at[indices], starting_at[indices + 1]
        first[node], last[node] = first[left[node]], last[right[node]]
        starting_at[first[node]] = ending_at[last[node]] = node
    return (
        np.tile(keys, 2),
        np.r_[np.zeros(num_keys, np.uint64), branch_masks],
        left,
        right,
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
