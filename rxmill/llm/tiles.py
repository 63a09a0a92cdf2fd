"""Pairwise comparison of the sets in a neighbourhood, using tiles of bounded size.

Each neighbourhood is partitioned into blocks, and a tile is a pair of blocks. Most tiles are tiny,
so they are grouped into bundles and each bundle is indexed in a single R-tree.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm import count_tree
from rxmill.llm.batches import pieces, find_run_starts
from rxmill.llm.components import local_connected_components
from rxmill.llm.shingles import Similarity, shingle_sets
from rxmill.sources.scratch import materialize_lookup

TILE_KEYS = ["leader", "low_block", "high_block"]
FOREST_SCHEMA = "set_id long, root long, links long"
TOKEN_BATCH_SIZE = 4096


def deal_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members (``leader``, ``set_id``, ``weight``, ``passive``) to tiles and bundles.

    Any two members with the same leader are paired in exactly one tile, unless both are passive.
    """
    is_passive = F.col("passive")
    other_block = F.col("other")

    def aggregate_block_stats(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        num_blocks = F.least(F.ceil(weight / block_weight), F.count_if(condition)).cast(
            "int"
        )
        return F.struct(weight.alias("weight"), num_blocks.alias("blocks"))

    sizes = members.groupBy("leader").agg(
        aggregate_block_stats(~is_passive).alias("actives"),
        aggregate_block_stats(is_passive).alias("passives"),
        F.count("*").alias("members"),
    )
    sizes = materialize_lookup(
        sizes.filter("actives.blocks > 0 AND members > 1"), "neighbourhoods"
    )
    active_blocks = F.col("actives.blocks")
    passive_blocks = F.col("passives.blocks")
    total_blocks = active_blocks + passive_blocks
    workload = (
        F.col("actives.weight") * total_blocks
        + F.col("passives.weight") * active_blocks
    )
    num_bundles = (sizes.agg(F.sum(workload)).first()[0] or 0) // block_weight + 1

    set_hash = F.hash("set_id")
    own_block = F.when(is_passive, active_blocks + F.pmod(set_hash, passive_blocks))
    own_block = own_block.otherwise(F.pmod(set_hash, active_blocks))
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_passive, active_blocks).otherwise(total_blocks) - 1
    )
    return (
        members.join(sizes, "leader")
        .withColumn("other", F.explode(paired_blocks))
        .select(
            "set_id",
            "leader",
            F.least(own_block, other_block).alias("low_block"),
            F.greatest(own_block, other_block).alias("high_block"),
            F.when(own_block == other_block, count_tree.BOTH_SIDES)
            .otherwise(own_block)
            .alias("side"),
        )
        .withColumn("bundle", F.pmod(F.xxhash64(*TILE_KEYS), num_bundles))
    )


def prune_tile_batch(bundle: pa.Table, similarity: Similarity) -> pa.Table:
    """Keep members with at least one candidate pair in the R-tree built from ``counts``."""
    counts = [vector.values.to_numpy() for vector in bundle["counts"]]
    has_candidate = np.zeros(len(bundle), bool)
    for indices in _find_candidate_pairs(bundle, counts, similarity):
        has_candidate[indices] = True
    return bundle.drop_columns("counts").filter(has_candidate)


def verify_tile_batch(bundle: pa.Table, similarity: Similarity) -> pa.Table:
    """Verify candidate pairs among members with ``text``, ``copies`` and earlier ``leaders``.

    Each member with a verified match gets the ``root`` of its connected component and ``links``,
    the total ``copies`` of its matches. A pair is counted only under its first shared leader.
    """
    text_chunks = pieces(bundle["text"].combine_chunks())
    sets = [
        shingles
        for chunk in text_chunks
        for shingles in shingle_sets(chunk, similarity.words)
    ]
    counts = [count_tree.count_vector(shingles) for shingles in sets]
    left, right = _find_candidate_pairs(bundle, counts, similarity)

    earlier_leaders = [leaders.values.to_numpy() for leaders in bundle["leaders"]]
    is_new_pair = _compute_intersection_sizes(earlier_leaders, left, right) == 0
    left = left[is_new_pair]
    right = right[is_new_pair]
    overlap = _compute_intersection_sizes(sets, left, right)
    sizes = np.array([len(s) for s in sets])
    is_similar = similarity.holds(overlap, sizes[left] + sizes[right] - overlap)
    left, right = left[is_similar], right[is_similar]

    ids = bundle["set_id"].to_numpy()
    copies = bundle["copies"].to_numpy()
    links = np.bincount(
        np.r_[left, right], copies[np.r_[right, left]], len(ids)
    ).astype(np.int64)
    roots = ids[local_connected_components(len(ids), left, right)]
    return pa.table({"set_id": ids, "root": roots, "links": links}).filter(links > 0)


def _find_candidate_pairs(
    bundle: pa.Table, counts: list[np.ndarray], similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.column_stack([bundle[name].to_numpy() for name in TILE_KEYS])
    tile_ids = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
    return count_tree.find_candidate_pairs(
        counts, tile_ids, bundle["side"].to_numpy(), similarity
    )


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact intersection size by matrix product per connected component."""
    roots = local_connected_components(len(sets), left, right)
    pair_order = np.argsort(roots[left], kind="stable")
    overlaps = np.zeros(len(left), np.int64)
    for pairs in np.split(pair_order, find_run_starts(roots[left][pair_order]))[1:]:
        members = np.flatnonzero(roots == roots[left[pairs[0]]])
        pair_coords = np.searchsorted(members, left[pairs]), np.searchsorted(
            members, right[pairs]
        )
        tokens = np.concatenate([sets[member] for member in members])
        rows = np.repeat(
            np.arange(len(members)), [len(sets[member]) for member in members]
        )
        _, token_ids, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = token_counts[token_ids] > 1
        rows = rows[is_shared]
        columns = (np.cumsum(token_counts > 1) - 1)[token_ids[is_shared]]
        for start in range(0, np.count_nonzero(token_counts > 1), TOKEN_BATCH_SIZE):
            in_batch = (columns >= start) & (columns < start + TOKEN_BATCH_SIZE)
            incidence = np.zeros(
                (len(members), columns[in_batch].max() - start + 1), np.float32
            )
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            overlaps[pairs] += (incidence @ incidence.T)[pair_coords].astype(np.int64)
    return overlaps
