"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

1. Convert each text to a shingle set and a point: its vector of shingle counts per hash bucket.
   Identical sets are deduplicated before the join.
2. A corpus does not fit in one R-tree, so partition the points into candidate groups by prefix
   filtering. Similar sets share some of their rarest shingles, and all sets with such a shingle go
   to the group of the lowest set id among them, the leader. Large groups are split into blocks, and
   each pair of blocks forms a tile of bounded size. Neither step loses a matching pair.
3. Each task indexes the points of many tiles in an R-tree and bounds the overlap of two sets by the
   sum of their element-wise minima.
4. Fetch the text only for sets with a remaining candidate pair. Tasks verify those pairs on the
   actual sets and return link counts and a spanning forest, so the pairs are never shuffled.
"""

from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.llm.batches import make_text_udf
from rxmill.llm.columns import document_key, unique_column_name, text_or_empty
from rxmill.llm.components import connected_components
from rxmill.llm.count_tree import count_vector
from rxmill.llm.shingles import (
    Similarity,
    estimate_frequency_levels,
    compute_prefix_keys,
    shingle_sets,
)
from rxmill.llm.tiles import (
    FOREST_SCHEMA,
    prune_tile_batch,
    deal_tiles,
    verify_tile_batch,
)
from rxmill.sources.bulky import bloom_filter_join
from rxmill.sources.scratch import materialize_lookup, materialize

# A set's weight is its shingle count plus a fixed overhead, which bounds both bytes and pairs per block.
BLOCK_WEIGHT = 1_000_000
SET_WEIGHT = 2_000


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if their shingle sets meet the similarity threshold, and ``n_links`` counts
    the other rows a row is linked to. ``component_id`` is the smallest non-null ``doc_id`` in the
    row's connected component. Duplicate rows and rows sharing an id count as separate documents.

    A text shorter than the shingle size yields one shingle. A null or blank text yields none and is
    never linked. Texts are never truncated, and shingles are identified by a 58-bit hash. Other
    columns are ignored, and empty input yields empty output.
    """
    components_df = _assign_components(
        documents, similarity, block_weight, every_link=True
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` component, leaving the columns unchanged.

    Keeps the row with the smallest ``doc_id`` (nulls last), breaking ties by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept. All blank texts are kept.

    Link counts are not needed here, so large near-duplicate groups skip the all-pairs comparison.
    """
    components_df = _assign_components(
        documents, similarity, block_weight, every_link=False
    )
    key_col = unique_column_name(documents, "key")
    key_counts = (
        components_df.filter("n_links > 0")
        .groupBy(F.col("key").alias(key_col), "is_first")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)), "duplicates"
    )
    keyed_df = documents.withColumn(key_col, document_key())
    unique_df = bloom_filter_join(
        keyed_df, duplicate_keys.select(key_col), [key_col], "anti", "affected-keys"
    )
    repeated_df = bloom_filter_join(
        keyed_df, duplicate_keys.filter("is_first"), [key_col], "semi", "repeated-keys"
    )
    return unique_df.union(repeated_df.dropDuplicates([key_col])).drop(key_col)


def _assign_components(
    documents: DataFrame, similarity: Similarity, block_weight: int, every_link: bool
) -> DataFrame:
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(f"{similarity} needs at least one word and 1 to 100 percent")
    texts = documents.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )
    rows = _compute_set_features(texts, similarity)
    sets = _get_distinct_sets(rows)
    points = _select_set_representatives(rows, sets)

    def compare_members(members: DataFrame) -> DataFrame:
        candidates = _prune_candidates(
            deal_tiles(members, block_weight), points, similarity
        )
        return _verify_candidates(candidates, sets, texts, similarity)

    members = _build_candidate_groups(points, sets, similarity)
    if every_link:
        forest = compare_members(members.withColumn("passive", F.lit(False)))
    else:
        forest = _find_spanning_edges(members, compare_members, block_weight)
    linked_sets = _summarize_linked_sets(sets, forest)
    return rows.join(
        materialize_lookup(linked_sets, "linked-sets"), "fingerprint", "left"
    ).select(
        "doc_id",
        "key",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (F.col("key") == F.coalesce("first.key", "key")).alias("is_first"),
    )


def _compute_set_features(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Add row ids and replace each text with its set's size, fingerprint, count vector and prefix."""
    frequency_levels = estimate_frequency_levels(texts, similarity.words)

    def compute_features(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, similarity.words)
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            "counts": pa.array(map(count_vector, sets), pa.list_(pa.int32())),
            "prefix": pa.array(
                [
                    compute_prefix_keys(shingles, frequency_levels, similarity)
                    for shingles in sets
                ]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = (
        "n_shingles long, fingerprint binary, counts array<int>, prefix array<long>"
    )
    features_df = texts.withColumn(
        "set", make_text_udf(compute_features, schema)("text")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return materialize(features_df.select("doc_id", "key", "set.*", row_id), "shingled")


def _get_distinct_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its number of ``copies`` and its ``first`` row."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    sets = rows.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    sets = sets.agg(
        F.min("row").alias("set_id"),
        F.count("*").alias("copies"),
        F.min(sort_key).alias("first"),
    )
    return materialize(sets, "shingle-sets")


def _select_set_representatives(rows: DataFrame, sets: DataFrame) -> DataFrame:
    duplicate_sets = materialize_lookup(
        sets.filter("copies > 1").select("fingerprint", "set_id"), "copied-sets"
    )
    joined_df = rows.filter("n_shingles > 0").join(
        duplicate_sets, "fingerprint", "left"
    )
    return joined_df.filter("set_id IS NULL OR set_id = row").withColumn(
        "set_id", F.col("row")
    )


def _build_shared_postings(points: DataFrame) -> DataFrame:
    """Return one row per set and shared prefix shingle, with the lowest set id as ``leader``.

    The frequency sketch marks most shingles as rare, and those need a single shuffle. Hot shingles
    are pre-aggregated before the shuffle, so that no task has to hold all the sets of one hot key.
    """
    postings = points.select(F.explode("prefix").alias("shingle"), "set_id")
    aggregations = {"leader": F.min("set_id"), "uses": F.count("*")}
    shingle_window = Window.partitionBy("shingle")
    rare_postings = postings.filter("shingle >= 0")
    rare_postings = rare_postings.withColumns(
        {name: agg.over(shingle_window) for name, agg in aggregations.items()}
    )
    hot_postings = postings.filter("shingle < 0")
    hot_stats = hot_postings.groupBy("shingle").agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    return rare_postings.union(hot_postings.join(hot_stats, "shingle")).filter(
        "uses > 1"
    )


def _build_candidate_groups(
    points: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``leader``, ``set_id`` and ``weight`` rows such that similar sets share a leader.

    Similar sets share a known minimum number of prefix shingles. Each set can safely discard fewer
    than half that number, so it is dropped from the groups where it has the fewest shingles.
    """
    set_window = Window.partitionBy("set_id")
    weight = (F.col("n_shingles") + SET_WEIGHT).alias("weight")
    members = (
        _build_shared_postings(points)
        .groupBy("set_id", "leader")
        .agg(F.count("*").alias("uses"))
        .join(sets, "set_id")
        .withColumn("needed", similarity.prefix_overlap(F.col("n_shingles")))
        .withColumn("shared", F.sum("uses").over(set_window))
        .withColumn(
            "given_up", F.sum("uses").over(set_window.orderBy("uses", F.desc("leader")))
        )
        .filter("shared >= needed AND 2 * given_up >= needed")
        .select("leader", "set_id", weight)
    )
    return materialize(members, "members")


def _find_spanning_edges(
    members: DataFrame, compare: Callable[[DataFrame], DataFrame], block_weight: int
) -> DataFrame:
    """Return a subset of the links that yields the same connected components as all of them.

    A large group is first compared against one of its blocks. A second pass skips pairs within its
    largest component and compares only the remaining members against the whole group.
    """
    num_blocks = F.ceil(F.sum("weight") / block_weight).alias("blocks")
    large_groups = materialize_lookup(
        members.groupBy("leader").agg(num_blocks).filter("blocks > 1"), "large"
    )
    is_passive = F.zeroifnull(F.pmod(F.xxhash64("set_id"), F.col("blocks"))) > 0
    forest = compare(
        members.join(large_groups, "leader", "left").withColumn("passive", is_passive)
    )
    if large_groups.isEmpty():
        return forest
    rooted_df = materialize(
        _with_component_root(members.join(large_groups, "leader"), forest),
        "rooted-members",
    )
    largest_root = F.max(F.struct("count", "root"))["root"].alias("core")
    largest_components = materialize_lookup(
        rooted_df.groupBy("leader", "root").count().groupBy("leader").agg(largest_root),
        "cores",
    )
    second_pass_df = rooted_df.join(largest_components, "leader").withColumn(
        "passive", F.col("root") == F.col("core")
    )
    return forest.union(compare(second_pass_df))


def _prune_candidates(
    tiled_df: DataFrame, points: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the tile members that still have a candidate pair after R-tree pruning."""
    tile_batches = tiled_df.join(points.select("set_id", "counts"), "set_id").groupBy(
        "bundle"
    )
    candidates = tile_batches.applyInArrow(
        lambda batch: prune_tile_batch(batch, similarity), tiled_df.schema
    )
    return materialize(candidates, "survivors")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a reachable ``root`` and a ``links`` count for each set and tile with a verified link."""
    leaders = candidates.groupBy("set_id").agg(F.collect_set("leader").alias("leaders"))
    candidate_keys = leaders.join(sets, "set_id").select(
        "set_id", "leaders", "copies", "first.key"
    )
    candidate_texts = bloom_filter_join(
        texts, candidate_keys, ["key"], "inner", "wanted-texts"
    ).drop("doc_id", "key")
    forest = (
        candidates.join(candidate_texts.dropDuplicates(["set_id"]), "set_id")
        .withColumn(
            "leaders", F.filter("leaders", lambda leader: leader < F.col("leader"))
        )
        .groupBy("bundle")
        .applyInArrow(lambda batch: verify_tile_batch(batch, similarity), FOREST_SCHEMA)
    )
    return materialize(forest, "link-forest")


def _with_component_root(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Add ``root``: the smallest ``set_id`` in each set's connected component of the forest."""
    roots = connected_components(forest.select(F.col("set_id").alias("node"), "root"))
    rooted_df = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return rooted_df.withColumn("root", F.coalesce("root", "set_id"))


def _summarize_linked_sets(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the component's ``first`` row and ``n_links`` for each set with duplicates or links."""
    degrees = forest.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = sets.join(degrees, "set_id", "left")
    linked_sets = linked_sets.withColumn(
        "n_links", F.col("copies") - 1 + F.zeroifnull("links")
    )
    linked_sets = _with_component_root(linked_sets.filter("n_links > 0"), forest)
    first_rows = linked_sets.groupBy("root").agg(F.min("first").alias("first"))
    return (
        linked_sets.drop("first")
        .join(first_rows, "root")
        .select("fingerprint", "first", "n_links")
    )
