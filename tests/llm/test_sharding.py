"""Tests for sharding: balance, contiguous slots and offsets, skew, edge cases and output files."""

import itertools
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rxmill.llm import sharding
from rxmill.llm.sharding import assign_shards, write_shards
from tests.helpers import to_multiset
from tests.llm import corpora
from tests.llm.corpora import make_df, numbered, random_text

TEXTS = [random_text(seed, random.Random(seed).randrange(200)) for seed in range(400)]


def assert_is_balanced_layout(layout, input_rows, num_shards):
    assert to_multiset((row.doc_id, row.text) for row in layout) == to_multiset(
        input_rows
    )
    assert all(row.size == len((row.text or "").encode()) + 8 for row in layout)
    assert {row.shard for row in layout} <= set(range(num_shards))
    target_size = sum(row.size for row in layout) / num_shards
    max_row_size = max(row.size for row in layout)
    for shard in range(num_shards):
        shard_rows = sorted(
            (r.slot, r.shard_offset, r.size) for r in layout if r.shard == shard
        )
        offsets = list(
            itertools.accumulate((size for *_, size in shard_rows), initial=0)
        )
        assert [row[:2] for row in shard_rows] == list(enumerate(offsets[:-1]))
        assert abs(offsets[-1] - target_size) <= max_row_size


def test_shards_are_balanced_and_independent_of_partitioning(spark):
    rows = list(enumerate(TEXTS))
    layout = assign_shards(make_df(spark, rows), 7).collect()
    assert_is_balanced_layout(layout, rows, 7)
    with corpora.without_broadcasts(spark):
        assert to_multiset(
            assign_shards(make_df(spark, rows[::-1]), 7, partition_bytes=5000)
        ) == to_multiset(layout)


def test_small_groups_are_colocated_and_skewed_group_is_split(spark):
    rows = list(
        enumerate([*TEXTS, *[text[:40] for text in TEXTS] * 3, *["copy " * 60] * 800])
    )
    layout = assign_shards(make_df(spark, rows), 24, partition_bytes=20_000).collect()
    assert_is_balanced_layout(layout, rows, 24)
    shards_by_text = defaultdict(set)
    for row in layout:
        shards_by_text[row.text].add(row.shard)
    assert len(shards_by_text.pop("copy " * 60)) > 8
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_do_not_cause_partition_skew(spark, monkeypatch, doc_id):
    original_earlier_totals = sharding._earlier_totals
    max_group_bytes = {}

    def spy_earlier_totals(sizes, key):
        max_group_bytes[key] = max(
            total for _, total in sizes.groupBy(key).sum("size").collect()
        )
        return original_earlier_totals(sizes, key)

    monkeypatch.setattr(sharding, "_earlier_totals", spy_earlier_totals)
    rows = [*enumerate(TEXTS), *[(doc_id, "copy " * 60)] * 800]
    layout = assign_shards(make_df(spark, rows), 24, partition_bytes=20_000).collect()
    assert_is_balanced_layout(layout, rows, 24)
    assert max_group_bytes["partition"] < 2 * 20_000


def test_handles_edge_cases(spark):
    rows = corpora.edge_case_rows()
    sharded_df = assign_shards(corpora.with_colliding_columns(make_df(spark, rows)), 24)
    assert_is_balanced_layout(sharded_df.collect(), rows, 24)
    corpora.assert_input_columns_preserved(sharded_df, "size", "shard", "slot")
    assert assign_shards(make_df(spark, []), 24).collect() == []
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(make_df(spark, rows), 0)


def test_write_shards_preserves_slot_order(spark, tmp_path):
    sharded_df = assign_shards(numbered(spark, TEXTS), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert written_texts == [
        row.text for row in sharded_df.orderBy("shard", "slot").collect()
    ]
