"""Co-locate linked documents in equal-sized shards using balanced label propagation.

Linked documents are first split evenly across shards, ordered by their smallest neighbour id. In
each round, a join looks up the shards of each document's neighbours, and the document proposes a
move to the shard with the most neighbours. The highest-gain moves are accepted, up to a quota for
each pair of shards (Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive
Graphs", 2013). Unlinked documents then fill every shard to the same size.

Everything runs as DataFrame operations. The driver collects only a histogram of the proposed moves
for each pair of shards, which scales to a few dozen shards.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from ratelake.llm.frames import digest, store, unpack_documents
from ratelake.llm.ordering import with_offsets
from ratelake.operators.skew import salted_join
from ratelake.session import create_scratch_folder
from ratelake.sources.files import ScratchFolder

# A proposed move is prioritized by its gain class, then by a hash bucket within that class.
_GAIN_CLASSES = 6
_RANDOM_BUCKETS = 16
# Propagation stops when a round cannot reduce the remaining edge cut by more than this fraction.
_MIN_IMPROVEMENT = 0.01


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    shards: int = 16,
    max_rounds: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    slack: float = 0.0,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and gapless `slot` in that shard.

    `links` has two id columns. A row's size is its text's length in UTF-8 bytes plus one. Each
    shard's total differs from the mean shard size by at most the largest row size or the fraction
    `slack` of the mean, whichever is greater. Balance takes priority, so a linked group larger than
    that tolerance may be split.

    Null text is treated as empty, and a text larger than a shard leaves other shards smaller or
    empty. Rows that share a linked id move together, but each gets its own slot. Rows with a null
    id have no links. Duplicate links add weight; self-loops, links to null or unknown ids, and
    other columns are ignored. Ties are broken by hash, so the result is deterministic.
    """
    data = F.coalesce("data", F.lit(b""))
    observation = Observation()
    rows = unpack_documents(documents, id_col, text_col).select(
        "row_key",
        "doc_id",
        (F.length(data).cast("long") + 1).alias("size"),
        F.crc32(data).alias("text_crc32"),
    )
    with create_scratch_folder(rows.sparkSession) as folder:
        size_metrics = F.sum("size").alias("total"), F.max("size").alias("largest")
        rows = store(rows.observe(observation, *size_metrics), folder)
        target_size = (observation.get.get("total") or 1) / shards
        tolerance = max(observation.get.get("largest") or 0, slack * target_size)
        labels, loads = _propagate_labels(
            rows, links, shards, target_size + tolerance, max_rounds, folder
        )
        assigned = store(
            _rebalance_shards(
                rows.join(labels, "doc_id", "left"),
                loads,
                target_size,
                tolerance,
                folder,
            )
        )
    first_ranks = dict(
        assigned.groupBy("shard").agg(F.min("rank")).coalesce(1).collect()
    )
    first_rank = _long_array_literal(
        first_ranks.get(shard, 0) for shard in range(shards)
    )[F.col("shard")]
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("rank") - first_rank).alias("slot"),
    )


def link_exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link each document to the smallest id with the same text, emitting one link per duplicate."""
    rows = unpack_documents(documents, id_col, text_col).filter(
        F.col("doc_id").isNotNull()
    )
    digests = store(
        rows.select("doc_id", digest(F.coalesce("data", F.lit(b""))).alias("text"))
    )
    groups = digests.groupBy("text").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    groups = store(groups.filter(F.col("first") < F.col("last")))
    duplicates = salted_join(digests, groups, "text", "doc_id")
    return duplicates.filter(F.col("doc_id") != F.col("first")).select(
        "doc_id", "first"
    )


@dataclass(frozen=True)
class _MovePlan:
    """The priority cutoff for accepted moves between each pair of shards, and their total gain."""

    direction: str
    admitted: dict[tuple[int, int], int]
    gain: int


def _propagate_labels(
    rows: DataFrame,
    links: DataFrame,
    shards: int,
    capacity: float,
    max_rounds: int,
    folder: ScratchFolder,
) -> tuple[DataFrame, list[int]]:
    """Return each linked id's `shard` and `anchor`, and the shard loads, from the round with the
    smallest edge cut."""
    links = links.toDF("a", "b").filter(F.col("a") != F.col("b"))
    directed_edges = (
        F.struct(F.col(src).alias("doc_id"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    edges = store(links.select(F.inline(F.array(*directed_edges))), folder)
    nodes = rows.groupBy("doc_id").agg(F.sum("size").alias("size"))
    anchors = edges.groupBy("doc_id").agg(
        F.min(F.least("doc_id", "neighbour")).alias("anchor")
    )
    labels = _initialize_labels(
        store(nodes.join(anchors, "doc_id"), folder), shards, folder
    )

    best = None
    for round_index in range(max_rounds + 1):
        proposals = store(_propose_moves(labels, edges, shards, round_index), folder)
        sums = (F.sum(name).alias(name) for name in ("size", "cut", "gain"))
        histogram = proposals.groupBy(
            "shard", "target", "place", "lesser", "greater"
        ).agg(*sums)
        histogram = histogram.coalesce(1).collect()
        edge_cut, loads = sum(row.cut for row in histogram), [0] * shards
        for row in histogram:
            loads[row.shard] += row.size
        if best is None or edge_cut < best[0]:
            best = edge_cut, proposals.select("doc_id", "shard", "anchor"), loads

        # Move only towards smaller ids or only towards larger ones, or two nodes would oscillate.
        plans = (
            _admit_moves(histogram, direction, loads, capacity)
            for direction in ("lesser", "greater")
        )
        best_plan = max(plans, key=lambda plan: plan.gain)
        if 2 * best_plan.gain <= _MIN_IMPROVEMENT * edge_cut:
            break
        cutoffs = _long_array_literal(
            best_plan.admitted.get(divmod(pair, shards), 0) for pair in range(shards**2)
        )
        should_move = F.col(best_plan.direction) & (
            F.col("place") < cutoffs[F.col("shard") * shards + F.col("target")]
        )
        shard = F.when(should_move, F.col("target")).otherwise(F.col("shard"))
        labels = proposals.select("doc_id", "size", shard.alias("shard"))
    return best[1:]


def _initialize_labels(
    nodes: DataFrame, shards: int, folder: ScratchFolder
) -> DataFrame:
    """Split linked nodes evenly across shards, ordered by anchor.

    With random initialization, two clusters can converge on one shard and block each other.
    """
    total_size = nodes.agg(F.sum("size")).first()[0] or 1
    # Sort each anchor into the middle of its group, so that a large group fills its hub's shard.
    tiebreaker = F.when(F.col("doc_id") == F.col("anchor"), 0).otherwise(
        F.xxhash64("doc_id")
    )
    nodes = nodes.withColumn("lot", tiebreaker)
    ordered = with_offsets(nodes, [], ["anchor", "lot"], F.col("size"), folder)
    shard = F.floor((F.col("offset") + F.col("size") / 2) / total_size * shards).cast(
        "int"
    )
    return store(ordered.select("doc_id", "size", shard.alias("shard")), folder)


def _propose_moves(
    labels: DataFrame, edges: DataFrame, shards: int, round_index: int
) -> DataFrame:
    """Add each node's `cut` edge count and `anchor`, the smallest id among it and its neighbours.

    A node that would gain from moving also gets its `target` shard, its `gain`, its priority
    (`place`), and whether it has neighbours with `lesser` and `greater` ids in that shard.
    """
    neighbour_labels = labels.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("there")
    )
    messages = salted_join(edges, neighbour_labels, "neighbour", "doc_id")
    messages = messages.unionByName(labels, allowMissingColumns=True)

    def count_votes(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("there") == shard))
                for shard in range(shards)
            )
        )

    is_lesser = F.col("neighbour") < F.col("doc_id")
    vote_counts = messages.groupBy("doc_id").agg(
        F.max("size").alias("size"),
        F.max("shard").alias("shard"),
        F.min(F.least("doc_id", "neighbour")).alias("anchor"),
        F.count("there").alias("degree"),
        count_votes(is_lesser).alias("below"),
        count_votes(~is_lesser).alias("above"),
    )

    def score_shard(count: Column, shard: Column) -> Column:
        tiebreaker = F.xxhash64("anchor", shard)
        return F.struct(
            (count + F.col("above")[shard]).alias("votes"),
            tiebreaker,
            shard.alias("shard"),
        )

    local_degree = F.col("below")[F.col("shard")] + F.col("above")[F.col("shard")]
    gain = F.col("best.votes") - local_degree
    target = F.col("best.shard")
    gain_class = F.greatest(_GAIN_CLASSES - 1 - F.floor(F.log2(gain)), F.lit(0))
    move_cols = {
        "target": target,
        "gain": gain,
        "place": gain_class * _RANDOM_BUCKETS
        + F.pmod(F.xxhash64("doc_id", F.lit(round_index)), _RANDOM_BUCKETS),
        "lesser": F.col("below")[target] > 0,
        "greater": F.col("above")[target] > 0,
    }
    return (
        vote_counts.filter(F.col("shard").isNotNull())
        .withColumn("best", F.array_max(F.transform("below", score_shard)))
        .withColumns(
            {name: F.when(gain > 0, value) for name, value in move_cols.items()}
        )
        .select(
            "doc_id",
            "size",
            "shard",
            "anchor",
            (F.col("degree") - local_degree).alias("cut"),
            *move_cols,
        )
    )


def _admit_moves(
    histogram: Sequence[Row], direction: str, loads: Sequence[int], capacity: float
) -> _MovePlan:
    """Accept moves in priority order. The quota for a pair of shards is the number of bytes
    proposed in the opposite direction plus the target shard's spare capacity."""
    sizes = Counter()
    gains = Counter()
    requested_bytes = Counter()
    for row in (row for row in histogram if row[direction]):
        sizes[row.place, row.shard, row.target] += row.size
        gains[row.place, row.shard, row.target] += row.gain
        requested_bytes[row.shard, row.target] += row.size
    swap_quotas = {
        (source, target): min(size, requested_bytes[target, source])
        for (source, target), size in requested_bytes.items()
    }
    spare_capacity = [max(capacity - load, 0) for load in loads]

    admitted, blocked_pairs, gain = {}, set(), 0
    for (priority, source, target), size in sorted(sizes.items()):
        swapped_bytes = min(size, swap_quotas[source, target])
        if (source, target) in blocked_pairs or size - swapped_bytes > spare_capacity[
            target
        ]:
            blocked_pairs.add((source, target))
            continue
        swap_quotas[source, target] -= swapped_bytes
        spare_capacity[target] -= size - swapped_bytes
        admitted[source, target] = priority + 1
        gain += gains[priority, source, target]
    return _MovePlan(direction, admitted, gain)


def _rebalance_shards(
    rows: DataFrame,
    loads: Sequence[int],
    target_size: float,
    tolerance: float,
    folder: ScratchFolder,
) -> DataFrame:
    """Sort all rows by shard, split them into ranges of `target_size`, and add their `rank`.

    Unlinked rows are distributed in proportion to each shard's spare capacity. They sort to both
    ends of a shard, where the boundaries fall, with the linked rows between them ordered by anchor.
    A boundary that would split an anchor's group moves to the nearer end of that group, provided
    the group's size is within `tolerance`.
    """
    spare_capacity = [max(target_size - load, 0) for load in loads]
    hash_bounds = _long_array_literal(
        int(2**31 * total / (sum(spare_capacity) or 1))
        for total in accumulate(spare_capacity[:-1])
    )
    row_hash = F.pmod(F.xxhash64("row_key"), 2**31)
    is_unlinked = F.col("shard").isNull()
    ordered = rows.withColumns(
        {
            "stretch": F.coalesce(
                "shard", F.size(F.filter(hash_bounds, lambda bound: bound <= row_hash))
            ),
            "side": F.when(is_unlinked, row_hash % 2 * 2).otherwise(1),
        }
    )
    ordered = with_offsets(
        ordered, [], ["stretch", "side", "anchor", "row_key"], F.col("size"), folder
    )

    def get_shard(offset: Column, size: Column) -> Column:
        return F.least(
            F.floor((offset + size / 2) / target_size), F.lit(len(loads) - 1)
        ).cast("int")

    row_shard = get_shard(F.col("offset"), F.col("size"))
    group_keys = ["stretch", "anchor"]
    groups = (
        ordered.filter(~is_unlinked)
        .groupBy(group_keys)
        .agg(
            get_shard(F.min("offset"), F.sum("size")).alias("joint"),
            (
                (F.min(row_shard) < F.max(row_shard)) & (F.sum("size") <= tolerance)
            ).alias("is_mended"),
        )
    )
    # Safe to broadcast: there is at most one such group per shard boundary.
    adjusted = ordered.join(F.broadcast(groups.filter("is_mended")), group_keys, "left")
    shard = F.coalesce("joint", row_shard).alias("shard")
    return adjusted.select("doc_id", "size", "text_crc32", shard, "rank")


def _long_array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<long>")
