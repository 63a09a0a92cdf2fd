"""Vectorized text tokenization and corpus word counts."""

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmill.llm.batches import pieces
from rxmill.llm.columns import text_digest, text_or_empty
from rxmill.sources.scratch import materialize

# Lookup tables marking the UTF-8 bytes that belong to a word. Non-ASCII bytes always do.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

MAX_WORD_LENGTH = 32
SUBSTRINGS_PER_BATCH = 50_000


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of a batch. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def tokenize_texts(texts: pa.Array, word_byte_mask: bytes) -> TokenizedTexts:
    """Split non-null texts into ASCII-lowercased tokens, each a maximal run of word bytes."""
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    lowered = pc.ascii_lower(texts).cast(pa.large_string())
    _, text_offsets, data = pc.binary_join_element_wise(lowered, empty, space).buffers()
    text_offsets = np.frombuffer(text_offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data, np.uint8, text_offsets[-1])

    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_mask), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(np.r_[0, np.cumsum(ends - starts)]),
        pa.py_buffer(data[is_word_byte]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    as_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(words))


def count_words(
    documents: DataFrame,
    preprocess: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> DataFrame:
    """Return each alphabetic ``word`` and its corpus frequency (``uses``) after ``preprocess``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.concat_tables(
                map(_count_batch_words, map(preprocess, pieces(batch["text"])))
            )
            sums = counts.group_by("word").aggregate([("uses", "sum")])
            yield from sums.rename_columns(counts.column_names).to_batches()

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word string, uses long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts"
    )


def with_dictionary_matches(
    names: DataFrame, dictionary: DataFrame, normalize: Callable[[str], str] = str
) -> DataFrame:
    """Return each distinct ``name`` with ``known``, the dictionary rows whose ``word`` it contains.

    Substrings are passed through ``normalize`` before lookup. The lookup is a join, so both sides
    may be arbitrarily large.
    """

    def generate_substrings(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in batch.to_pylist():
            name, substrings = row["name"], set()
            for start in range(len(name)):
                for end in range(
                    start + 1, min(start + MAX_WORD_LENGTH, len(name)) + 1
                ):
                    word = normalize(name[start:end])
                    if not word.isalpha():
                        break
                    substrings.add(word)
                if len(substrings) >= SUBSTRINGS_PER_BATCH or start == len(name) - 1:
                    yield from (
                        {"key": row["key"], "word": word} for word in substrings
                    )
                    substrings = set()

    def explode_substrings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(map(generate_substrings, batches))
        while chunk := list(itertools.islice(rows, SUBSTRINGS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    names = (
        names.select("name").distinct().withColumn("key", text_digest(F.col("name")))
    )
    names = materialize(names, "names")
    matches = names.mapInArrow(explode_substrings, "key binary, word string").join(
        dictionary, "word"
    )
    matches_by_key = matches.groupBy("key").agg(
        F.collect_set(F.struct(*dictionary.columns)).alias("known")
    )
    names = names.join(matches_by_key, "key", "left")
    return names.select("name", F.coalesce("known", F.array()).alias("known"))


def get_most_common_words(documents: DataFrame, top_k: int) -> dict[str, int]:
    """Return the ``top_k`` most frequent alphabetic words and their counts, in descending order.

    A histogram of the counts gives the minimum qualifying frequency. Filtering on it first avoids
    each task sending ``top_k`` rows of its own.
    """
    counts = count_words(documents)
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("uses")))
    histogram = counts.groupBy("uses").count().withColumn("as_common", cumulative_count)
    min_frequency = (
        histogram.filter(F.col("as_common") >= top_k).agg(F.max("uses")).first()[0] or 0
    )
    candidates = counts.filter(F.col("uses") >= min_frequency)
    return dict(candidates.orderBy(F.desc("uses"), "word").limit(top_k).collect())


def _count_batch_words(texts: pa.Array) -> pa.Table:
    tokenized = tokenize_texts(texts, ALPHANUMERIC_MASK)
    counts = pa.table(
        {
            "word": tokenized.vocabulary.cast(pa.string()),
            "uses": np.bincount(tokenized.ids),
        }
    )
    alphabetic_pattern = rf"^\pL{{1,{MAX_WORD_LENGTH}}}$"
    return counts.filter(pc.match_substring_regex(counts["word"], alphabetic_pattern))
