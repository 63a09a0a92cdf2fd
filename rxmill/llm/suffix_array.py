"""A word-level suffix array over a shard of texts, with vectorized multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from rxmill.llm.words import TokenizedTexts


class SuffixMatches(NamedTuple):
    """The query suffixes whose first ``length`` words occur in the shard.

    The suffix starting at query word ``starts[i]`` occurs at positions ``order[low[i]:high[i]]``.
    """

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A generalized suffix array over multiple texts. Matches never cross text boundaries."""

    def __init__(self, words: TokenizedTexts):
        num_texts = len(words.offsets) - 1
        self.vocabulary = words.vocabulary
        # Terminate each text with a unique sentinel token outside the vocabulary.
        sentinels = len(words.vocabulary) + np.arange(num_texts)
        self.tokens = np.insert(
            words.ids.astype(np.int64), words.offsets[1:], sentinels
        )
        self.text_starts = words.offsets[:-1] + np.arange(num_texts)
        self.order = sort_suffixes(self.tokens)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.text_starts, positions, side="right") - 1
        return text_indices, positions - self.text_starts[text_indices]

    def search(self, queries: TokenizedTexts) -> Iterator[SuffixMatches]:
        """Binary-search every suffix of the query texts, extending matches by one word per step.

        The last result that includes a suffix gives its longest match.
        """
        shard_word_ids = (
            pc.index_in(queries.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        query_tokens = shard_word_ids[queries.ids]
        suffix_lengths = queries.offsets[1:][queries.owners()] - np.arange(
            len(query_tokens)
        )
        starts = np.flatnonzero(query_tokens >= 0)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            word_ids = query_tokens[starts + length]
            low = self._first_at_least(word_ids, length, low, high)
            high = self._first_at_least(word_ids + 1, length, low, high)
            length += 1
            matched = low < high
            yield SuffixMatches(length, starts[matched], low[matched], high[matched])
            can_extend = matched & (suffix_lengths[starts] > length)
            starts = starts[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def _first_at_least(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            is_less = self.tokens[self.order[mid] + depth] < word_ids[pending]
            low[pending[is_less]] = mid[is_less] + 1
            high[pending[~is_less]] = mid[~is_less]
            pending = pending[low[pending] < high[pending]]
        return low


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Return the suffix start positions, sorted by prefix doubling (Manber and Myers, 1993).

    Token values must lie between zero and ``len(tokens)``, and the last token must be unique. Each
    pass sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    order = np.arange(size)
    rank = tokens.copy()
    tied = np.arange(size)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[np.minimum(suffixes + step, size - 1)]
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_boundary = keys[1:] != keys[:-1]
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(
            np.where(np.r_[True, is_boundary], tied, 0)
        )
        tied = tied[~(np.r_[True, is_boundary] & np.r_[is_boundary, True])]
        step *= 2
    return order
