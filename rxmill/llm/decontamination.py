"""Detect benchmark contamination in a corpus using suffix arrays over the training texts.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every benchmark suffix. The corpus is never shuffled. The
benchmark is sent to the tasks in blocks of bounded size, and each block takes one corpus pass.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.batches import group_into_lists, pieces, concat_ranges, make_text_udf
from rxmill.llm.columns import unique_column_name, text_or_empty, expand_struct
from rxmill.llm.suffix_array import SuffixArray
from rxmill.llm.words import ALPHANUMERIC_MASK, TokenizedTexts, tokenize_texts
from rxmill.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 1024 * 1024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against the benchmark (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all the words of a shorter item. Adds:

    * ``n_words``: the number of words in the document;
    * ``n_hit``: the number of words covered by any matching window;
    * ``hit_spans``: the matched ranges, as word offsets with an exclusive end;
    * ``item_ids``: the sorted, distinct ids of the items with a matching window;
    * ``longest_match``: the word count of the longest exact match containing a window, or 0;
    * ``contaminated``: whether any window matches.

    Null or empty texts have no words, so such items have no windows. Items with a null id count
    toward matches but are omitted from ``item_ids``. Texts are never truncated.

    Every input row gets a result, including duplicates and rows with a null id, and empty input
    yields empty output. The added columns overwrite existing columns of the same name.
    """
    overlap_col = unique_column_name(documents, "overlap")
    searched_df = _search_blocks(documents, benchmark, window, block_bytes, overlap_col)
    overlap = F.col(overlap_col)
    return searched_df.withColumns(
        {
            "n_words": overlap["n_words"],
            "n_hit": _count_covered_words(overlap["hit_spans"]),
            "hit_spans": overlap["hit_spans"],
            "item_ids": F.sort_array(
                F.array_distinct(F.array_compact(overlap["item_ids"]))
            ),
            "longest_match": overlap["longest_match"],
            "contaminated": overlap["longest_match"] > 0,
        }
    ).drop(overlap_col)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    overlap_col = unique_column_name(documents, "overlap")
    searched_df = _search_blocks(documents, benchmark, window, block_bytes, overlap_col)
    return searched_df.filter(F.col(overlap_col)["longest_match"] == 0).drop(
        overlap_col
    )


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match for each item that shares a word with the corpus.

    The result has ``item_id``, ``length`` in words, ``item_start``, and one location of the match:
    ``doc_id`` and ``doc_start``. If there are several, the choice depends on the partitioning.
    """
    id_types = dict(
        documents.select("doc_id").dtypes + benchmark.select("item_id").dtypes
    )
    schema = "item_id {item_id}, length long, item_start long, doc_id {doc_id}, doc_start long"
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    block_dfs = [
        texts.mapInArrow(
            functools.partial(_find_longest_match_per_item, *block),
            schema.format(**id_types),
        )
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    location_cols = ["item_start", "doc_id", "doc_start"]
    best_match = F.min(
        F.struct((-F.col("length")).alias("shortness"), *location_cols, "length")
    ).alias("best")
    matches_df = (
        functools.reduce(DataFrame.union, block_dfs).groupBy("item_id").agg(best_match)
    )
    return matches_df.select(
        "item_id", *(f"best.{name}" for name in ["length", *location_cols])
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
    """Yield ids and tokens of distinct items, hash-partitioned into blocks of about ``block_bytes``."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    num_blocks = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    for block_idx in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in block.columns)
        yield ids, tokenize_texts(texts, ALPHANUMERIC_MASK)


def _search_blocks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    output_col: str,
) -> DataFrame:
    schema = (
        "n_words long, hit_spans array<struct<start: long, end: long>>, "
        f"item_ids array<{benchmark.select('item_id').dtypes[0][1]}>, longest_match long"
    )
    block_col = unique_column_name(documents, "latest")
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        overlap = make_text_udf(
            functools.partial(_find_shard_overlaps, *block, window), schema
        )(text_or_empty())
        if block_idx == 0:
            documents = expand_struct(documents, F.struct(overlap.alias(output_col)))
        else:
            combined_df = expand_struct(
                materialize(documents, "searched"), F.struct(overlap.alias(block_col))
            )
            documents = combined_df.withColumn(
                output_col, _merge_block_results(F.col(output_col), F.col(block_col))
            ).drop(block_col)
    return documents


def _merge_block_results(left: Column, right: Column) -> Column:
    return F.struct(
        left["n_words"].alias("n_words"),
        F.sort_array(F.concat(left["hit_spans"], right["hit_spans"])).alias(
            "hit_spans"
        ),
        F.concat(left["item_ids"], right["item_ids"]).alias("item_ids"),
        F.greatest(left["longest_match"], right["longest_match"]).alias(
            "longest_match"
        ),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of sorted spans. Spans from different blocks may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("end")), add_span
    )["words"]


def _find_shard_overlaps(
    item_ids: pa.Array, items: TokenizedTexts, window: int, texts: pa.Array
) -> pa.Array:
    """Search one corpus shard for one block of benchmark items."""
    tokenized = tokenize_texts(texts, ALPHANUMERIC_MASK)
    index = SuffixArray(tokenized)
    token_to_item = items.owners()
    window_sizes = np.minimum(items.counts(), window)[token_to_item]
    longest_match = np.zeros(len(texts), np.int64)
    hit_mask = np.zeros(len(index.tokens), bool)
    doc_item_pairs = [np.zeros(0, np.int64)]

    for length, starts, low, high in index.search(items):
        covers_window = window_sizes[starts] <= length
        # Identical benchmark passages share a suffix array range, so visit each range only once.
        range_starts, first_idx, range_idx = np.unique(
            low[covers_window], return_index=True, return_inverse=True
        )
        range_sizes = high[covers_window][first_idx] - range_starts
        positions = index.order[concat_ranges(range_starts, range_sizes)]
        doc_idx, _ = index.locate(positions)
        longest_match[doc_idx] = length
        is_window = window_sizes[starts[covers_window]] == length
        if is_window.any():
            for offset in range(length):
                hit_mask[positions + offset] = True
            range_doc_pairs = np.unique(
                np.repeat(np.arange(len(range_starts)), range_sizes) * len(texts)
                + doc_idx
            )
            bounds = np.searchsorted(
                range_doc_pairs, np.arange(len(range_starts) + 1) * len(texts)
            )
            queries = (
                range_idx[is_window] * len(item_ids)
                + token_to_item[starts[covers_window][is_window]]
            )
            queries, query_items = np.divmod(np.unique(queries), len(item_ids))
            doc_counts = np.diff(bounds)[queries]
            doc_idx = range_doc_pairs[concat_ranges(bounds[queries], doc_counts)] % len(
                texts
            )
            doc_item_pairs.append(
                doc_idx * len(item_ids) + np.repeat(query_items, doc_counts)
            )

    doc_idx, item_idx = np.divmod(
        np.unique(np.concatenate(doc_item_pairs)), max(len(item_ids), 1)
    )
    span_doc_idx, span_bounds = index.locate(
        np.flatnonzero(np.diff(hit_mask, prepend=False))
    )
    spans = pa.StructArray.from_arrays(
        [span_bounds[::2], span_bounds[1::2]], ["start", "end"]
    )
    fields = {
        "n_words": tokenized.counts(),
        "hit_spans": group_into_lists(spans, span_doc_idx[::2], len(texts)),
        "item_ids": group_into_lists(item_ids.take(item_idx), doc_idx, len(texts)),
        "longest_match": longest_match,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_longest_match_per_item(
    item_ids: pa.Array, items: TokenizedTexts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the longest match of each item in each shard of a partition."""
    token_to_item = items.owners()
    for batch in batches:
        row_offset = 0
        for shard in pieces(batch["text"]):
            index = SuffixArray(tokenize_texts(shard, ALPHANUMERIC_MASK))
            lengths, positions = np.zeros((2, len(token_to_item)), np.int64)
            for length, starts, low, _ in index.search(items):
                lengths[starts], positions[starts] = length, index.order[low]
            best_starts = np.lexsort((-lengths, token_to_item))[
                items.offsets[:-1][items.counts() > 0]
            ]
            best_starts = best_starts[lengths[best_starts] > 0]
            doc_idx, doc_starts = index.locate(positions[best_starts])
            yield pa.record_batch(
                {
                    "item_id": item_ids.take(token_to_item[best_starts]),
                    "length": lengths[best_starts],
                    "item_start": best_starts
                    - items.offsets[token_to_item[best_starts]],
                    "doc_id": batch["doc_id"].take(row_offset + doc_idx),
                    "doc_start": doc_starts,
                }
            )
            row_offset += len(shard)
