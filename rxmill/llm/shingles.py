"""Word shingling, with a rarest-first shingle ordering for prefix filtering."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.llm.batches import count_hash_buckets
from rxmill.llm.words import NON_WHITESPACE_MASK, hash_words, tokenize_texts

SKETCH_BUCKETS = 2**20
HOT_LEVEL = 5

# Keys only generate candidate pairs, so a collision adds a comparison but never changes the result.
KEY_MASK = 2**48 - 1

# Extend each prefix by 1/25 of the required overlap so a few chance matches don't yield a candidate.
SLACK_DIVISOR = 25 * 100

# A shingle id has 58 low bits of hash and 6 high bits that decrease as its byte length increases.
HASH_BITS = 58
MAX_SHINGLE_LENGTH = 63
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Similarity(NamedTuple):
    """A minimum Jaccard similarity of ``percent`` between sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def holds(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the threshold."""
        return 100 * overlap >= self.percent * union

    def prefix_length(self, size: int) -> int:
        """Return a prefix length exceeding the number of shingles a similar set can be missing."""
        return (
            size * (100 - self.percent) // 100
            + size * self.percent // SLACK_DIVISOR
            + 1
        )

    def prefix_overlap(self, size: Column) -> Column:
        """Return the minimum prefix overlap of two similar sets under any shared ordering."""
        return (
            F.floor(F.floor(size * self.percent / 100) * self.percent / SLACK_DIVISOR)
            + 1
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle ids of each text.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text with no words yields none.
    """
    words = tokenize_texts(texts, NON_WHITESPACE_MASK)
    word_counts = words.counts()
    # Pad each text to complete short shingles and keep them from running into the next text.
    pad_positions = np.repeat(words.offsets[1:], width)
    word_hashes = np.insert(hash_words(words.vocabulary)[words.ids], pad_positions, 0)
    word_lengths = np.insert(
        pc.binary_length(words.vocabulary).to_numpy()[words.ids], pad_positions, 0
    )

    num_windows = len(word_hashes) - width
    shingle_hashes = np.zeros(num_windows, np.uint64)
    shingle_lengths = np.zeros(num_windows, np.int64)
    for offset in range(width):
        shingle_hashes = (
            shingle_hashes ^ word_hashes[offset : offset + num_windows]
        ) * HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 29
        shingle_lengths += word_lengths[offset : offset + num_windows]
    inverted_lengths = (
        MAX_SHINGLE_LENGTH - np.minimum(shingle_lengths, MAX_SHINGLE_LENGTH)
    ).astype(np.uint64)
    ids = inverted_lengths << HASH_BITS | shingle_hashes >> (64 - HASH_BITS)

    starts = words.offsets[:-1] + width * np.arange(len(texts))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(ids[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


def estimate_frequency_levels(documents: DataFrame, width: int) -> np.ndarray:
    """Return a log-scale frequency level for each bucket of a fixed-size sketch of all shingles.

    Level zero means that no shingle in the bucket is notably frequent. Each higher level doubles
    the bucket's excess count over the noise floor.
    """

    def compute_buckets(texts: pa.Array) -> np.ndarray:
        return _sketch_buckets(np.concatenate(shingle_sets(texts, width)))

    counts = count_hash_buckets(documents, compute_buckets, SKETCH_BUCKETS)
    median_count = np.median(counts)
    excess = (counts - median_count) / (2 * np.sqrt(median_count + 1))
    return np.log2(np.maximum(excess, 1)).astype(np.uint8)


def compute_prefix_keys(
    shingles: np.ndarray, levels: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return the join keys for a set's prefix, ordered by frequency level, then longest first.

    Longer shingles are assumed to be rarer. Hot shingles, which may occur in very many texts, get
    negative keys.
    """
    shingle_levels = levels[_sketch_buckets(shingles)]
    prefix_indices = np.argsort(shingle_levels, kind="stable")[
        : similarity.prefix_length(len(shingles))
    ]
    keys = shingles[prefix_indices].view(np.int64) & KEY_MASK
    return np.where(shingle_levels[prefix_indices] < HOT_LEVEL, keys, ~keys)


def _sketch_buckets(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (SKETCH_BUCKETS - 1)


def _sorted_unique(ids: np.ndarray) -> np.ndarray:
    sorted_ids = np.sort(ids)
    is_first = np.ones(len(sorted_ids), bool)
    np.not_equal(sorted_ids[1:], sorted_ids[:-1], out=is_first[1:])
    return sorted_ids[is_first]
