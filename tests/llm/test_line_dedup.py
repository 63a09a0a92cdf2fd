"""Tests for line deduplication against an all-pairs baseline, and for the underlying edit distance."""

import math
import random
import re
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from rxmill.llm import line_dedup
from rxmill.llm.edit_distance import banded_edit_distance, is_within_edit_distance
from rxmill.llm.line_dedup import deduplicate_lines
from rxmill.sources import scratch
from tests.helpers import to_multiset
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_df, numbered, random_text


def add_typos(rng, text, n_edits, alphabet="abé𝒳"):
    """Apply random insertions, deletions and substitutions to produce synthetic test text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein_within_limit(spark, limit):
    rng = random.Random(limit)
    words = [
        "".join(rng.choices("abé𝒳", k=length)) for length in [0, 1, 4, 9, 90] * 400
    ]
    pairs = [(word, add_typos(rng, word, rng.randrange(9))) for word in words]
    df = make_df(spark, pairs, one=corpora.TEXT, other=corpora.TEXT)
    full_distance = F.levenshtein("one", "other")
    banded_distance = banded_edit_distance(F.col("one"), F.col("other"), limit)
    assert (
        df.filter(
            ~banded_distance.eqNullSafe(F.when(full_distance <= limit, full_distance))
        ).collect()
        == []
    )


def test_distance_check_fast_paths_match_levenshtein(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abé𝒳 ", k=length)) for length in [0, 1, 4, 9, 90] * 200
    ]
    texts += ["ab" * 50, "a " + "b" * 70] * 50
    pairs = [(text, add_typos(rng, text, rng.randrange(9), "ab ")) for text in texts]
    df = make_df(spark, pairs, one=corpora.TEXT, other=corpora.TEXT)
    df = df.withColumn("edits", F.explode(F.lit([0, 1, 2, 3, 5, 80])))
    is_within = is_within_edit_distance(F.col("one"), F.col("other"), F.col("edits"))
    expected = F.levenshtein("one", "other") <= F.col("edits")
    assert df.filter(~is_within.eqNullSafe(expected)).collect() == []


def test_distance_check_is_exact_at_boundary_for_long_texts(spark):
    rng, pairs = random.Random(5), []
    for length, alphabet, _ in product(
        [150, 400, 1500], ["abéè©𝒳𝒴 ", "éè©ĩ", "ab"], range(40)
    ):
        text = "".join(rng.choices(alphabet, k=length))
        start = rng.randrange(length // 8)
        end = length - rng.randrange(length // 8)
        middle = add_typos(
            rng, text[start:end], rng.randrange(1, length // 10), alphabet
        )
        pairs.append(
            (text, text[:start] + middle[rng.choice([0, 0, 30]) :] + text[end:])
        )
    pairs += [pair[::-1] for pair in pairs]
    df = make_df(spark, pairs, one=corpora.TEXT, other=corpora.TEXT)
    df = df.withColumn("distance", F.levenshtein("one", "other")).filter("distance > 0")
    df = df.withColumn("spare", F.explode(F.lit([-1, 0, 20])))
    is_within = is_within_edit_distance(
        F.col("one"), F.col("other"), F.col("distance") + F.col("spare")
    )
    assert set(to_multiset(df.select("spare", is_within))) == {
        (-1, False),
        (0, True),
        (20, True),
    }


def test_distance_check_quickly_accepts_very_long_text_with_insertions(spark):
    words = random_text(1, 36_000).split()
    edited_words = [
        f"{word} too" if i % 300 == 0 else word for i, word in enumerate(words)
    ]
    df = make_df(
        spark,
        [(" ".join(words), " ".join(edited_words))],
        one=corpora.TEXT,
        other=corpora.TEXT,
    )
    start_time = time.monotonic()
    assert df.select(
        is_within_edit_distance(F.col("one"), F.col("other"), F.lit(10_000))
    ).first()[0]
    assert time.monotonic() - start_time < 30


def test_distance_check_is_exact_at_maximum_alignment_shift(spark):
    pairs = []
    for length, n_deleted, n_inserted in product(
        [200, 700, 2500], [0, 1, 7, 30, 70], [1, 8, 30, 90]
    ):
        # Deliberately corrupt the copies: delete characters at one end and insert at the other.
        text = random_text(length, length)[:length]
        pairs += [
            (text, text[n_deleted:] + "#" * n_inserted),
            (text, "#" * n_inserted + text[: length - n_deleted]),
        ]
    pairs += [pair[::-1] for pair in pairs]
    df = make_df(spark, pairs, one=corpora.TEXT, other=corpora.TEXT)
    df = df.withColumn("spare", F.explode(F.lit([-1, 0, 1])))
    limit = F.levenshtein("one", "other") + F.col("spare")
    df = scratch.materialize(df.withColumn("edits", limit), "drifting")
    is_within = is_within_edit_distance(F.col("one"), F.col("other"), F.col("edits"))
    assert set(to_multiset(df.select("spare", is_within))) == {
        (-1, False),
        (0, True),
        (1, True),
    }


def test_distance_check_quickly_rejects_very_long_similar_text(spark):
    words = random_text(1, 36_000).split()
    # Deliberately corrupt the copy by replacing every fifth word with a placeholder.
    edited_words = [
        "#" * len(word) if i % 5 == 0 else word for i, word in enumerate(words)
    ]
    df = make_df(
        spark,
        [(" ".join(words), " ".join(edited_words))],
        one=corpora.TEXT,
        other=corpora.TEXT,
    )
    start_time = time.monotonic()
    assert not df.select(
        is_within_edit_distance(F.col("one"), F.col("other"), F.lit(2_000))
    ).first()[0]
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    ("max_edits", "chars_per_edit"), [(0, 2), (1, 4), (2, 16), (3, 6)]
)
def test_deduplication_matches_brute_force(spark, max_edits, chars_per_edit):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abcé𝒳 ", k=length)) for length in range(0, 52, 2)
    ]
    lines = [
        add_typos(rng, rng.choice(base_lines), rng.randrange(5)) for _ in range(500)
    ]
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, 500, 5)]
    expected = brute_force.without_repeated_lines(texts, max_edits, chars_per_edit)
    with corpora.without_broadcasts(spark):
        deduped_df = deduplicate_lines(
            numbered(spark, texts), max_edits, chars_per_edit, 3
        )
        actual = to_multiset(
            deduped_df.select("doc_id", "text", "n_exact_lines", "n_near_lines")
        )
    assert actual == to_multiset((doc_id, *row) for doc_id, row in enumerate(expected))


def test_edit_limit_scales_with_line_length(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PASS_CHARS", 15_000)
    rng = random.Random(7)
    lengths = [16, 31, 48, 57, 85, 112, 129, 194, 290]
    base_lines = ["".join(rng.choices("abcé𝒳 ", k=length)) for length in lengths] + [
        "ab" * 40
    ]
    texts = [
        add_typos(rng, s, rng.randrange(len(s) // 10 + 2)) for s in base_lines * 16
    ]
    expected = brute_force.without_repeated_lines(texts, math.inf, 16)
    deduped_df = deduplicate_lines(numbered(spark, texts))
    actual = to_multiset(
        deduped_df.select("doc_id", "text", "n_exact_lines", "n_near_lines")
    )
    assert actual == to_multiset((doc_id, *row) for doc_id, row in enumerate(expected))


def test_long_lines_are_removed_at_edit_limit_and_kept_above_it(spark):
    texts, expected_counts = [], []
    for length, (inserted, n_deleted), extra_edits in product(
        [900, 5000], [("#", 0), ("#", 1), ("", 1)], [0, 1]
    ):
        # Deliberately corrupt the copy with one synthetic edit in each of its leading segments.
        line = copy = random_text(len(texts), length)[:length]
        for pos in reversed(range(0, 14 * (length // 16 + extra_edits), 14)):
            copy = copy[: pos + 7] + inserted + copy[pos + 7 + n_deleted :]
        texts += [line, copy]
        expected_counts += [0, 1 - extra_edits]
    deduped_df = deduplicate_lines(numbered(spark, texts))
    assert to_multiset(deduped_df.select("doc_id", "n_near_lines")) == to_multiset(
        enumerate(expected_counts)
    )


def test_matches_segments_at_maximum_shift(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FEWEST_TILES", 200)
    rng, texts = random.Random(11), []
    for length, (inserted, n_deleted), direction in product(
        range(16, 400, 3), [("#", 0), ("", 1)], [1, -1]
    ):
        # Deliberately corrupt the copy: one synthetic edit at one end, the rest near the other end.
        line = "".join(rng.choices("abcdefghé𝒳", k=length))
        copy = line[:-1] + "#"
        for pos in reversed(range(0, 14 * (length // 16 - 1), 14)):
            copy = copy[: pos + 7] + inserted + copy[pos + 7 + n_deleted :]
        texts += [line[::direction], copy[::direction]]
    deduped_df = deduplicate_lines(numbered(spark, texts))
    expected = to_multiset((doc_id, doc_id % 2) for doc_id in range(len(texts)))
    assert to_multiset(deduped_df.select("doc_id", "n_near_lines")) == expected


def test_segments_and_probes_are_not_materialized_or_shuffled(spark, monkeypatch):
    written_dfs, original_write = [], scratch._written

    def write_spy(df, path):
        written_dfs.append(df)
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_written", write_spy)
    texts = [f"{affix}{random_text(n, 60)}{affix}" for n in range(50) for affix in "ab"]
    with corpora.without_broadcasts(spark):
        deduplicate_lines(numbered(spark, texts))
        assert not any("signature" in df.columns for df in written_dfs)
        (pairs_df,) = (
            df for df in written_dfs if "signature" in corpora.get_executed_plan(df)
        )
        assert len(pairs_df.collect()) == 50
    plan = corpora.get_executed_plan(pairs_df).partition("== Initial Plan ==")[0]
    shuffle_keys = re.findall(r"- Exchange \w+\((?:\w+\()?(\w+)", plan)
    assert shuffle_keys.count("tile") == 1 and "signature" not in shuffle_keys
    assert spark.conf.get(scratch.CLEANUP_SETTING) == "false"


def get_join_input_counts(plan, is_join_input=False):
    """Yield the input row count for each side of every join in an executed plan."""
    if is_join_input and plan.metrics().contains("numOutputRows"):
        yield plan.metrics().apply("numOutputRows").value()
        is_join_input = False
    if plan.nodeName().endswith("QueryStage"):
        yield from get_join_input_counts(plan.plan(), is_join_input)
    for i in range(plan.children().size()):
        yield from get_join_input_counts(
            plan.children().apply(i), is_join_input or "Join" in plan.nodeName()
        )


def test_prunes_probes_before_join_and_avoids_global_sort(spark, monkeypatch):
    written_dfs, original_write = [], scratch._written

    def write_spy(df, path):
        written_dfs.append(df)
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_written", write_spy)
    texts = [
        f"{affix}{random_text(n, 60 + 5 * n)}{affix}"
        for n in range(50)
        for affix in "ab"
    ]
    deduplicate_lines(numbered(spark, texts))
    (pairs_df,) = (
        df for df in written_dfs if "signature" in corpora.get_executed_plan(df)
    )
    assert len(pairs_df.collect()) == 50
    plan = pairs_df._jdf.queryExecution().executedPlan().executedPlan()
    assert max(get_join_input_counts(plan)) < sum(map(len, texts)) / 3
    assert not any(
        "rangepartitioning" in corpora.get_executed_plan(df) for df in written_dfs
    )


@pytest.mark.parametrize(("hashed", "generated"), [(0, "true"), (2**21, "false")])
def test_all_join_strategies_remove_the_same_lines(
    spark, monkeypatch, hashed, generated
):
    monkeypatch.setattr(line_dedup, "MOST_HASHED_SEGMENTS", hashed)
    # Several of these characters share the same final UTF-8 byte.
    rng = random.Random(13)
    alphabet = "aé©ĩжя中丩𝒳"
    base_lines = [
        "".join(rng.choices(alphabet, k=length)) for length in [20, 50, 90, 170]
    ]
    texts = [
        add_typos(rng, s, rng.randrange(len(s) // 10 + 2), alphabet)
        for s in base_lines * 12
    ]
    texts += ["é" * 40, "©" * 40]
    expected = brute_force.without_repeated_lines(texts, math.inf, 16)
    spark.conf.set(line_dedup.GENERATED_CODE_SETTING, generated)
    try:
        deduped_df = deduplicate_lines(numbered(spark, texts))
    finally:
        spark.conf.unset(line_dedup.GENERATED_CODE_SETTING)
    actual = to_multiset(
        deduped_df.select("doc_id", "text", "n_exact_lines", "n_near_lines")
    )
    assert actual == to_multiset((doc_id, *row) for doc_id, row in enumerate(expected))


def get_join_output_counts(plan):
    """Yield the output row count of every join in an executed plan."""
    if "Join" in plan.nodeName():
        yield plan.metrics().apply("numOutputRows").value()
    if plan.nodeName().endswith("QueryStage"):
        yield from get_join_output_counts(plan.plan())
    for i in range(plan.children().size()):
        yield from get_join_output_counts(plan.children().apply(i))


@pytest.mark.parametrize(
    "passage", [random_text(1000, 30), "so on " * 30], ids=["plain", "periodic"]
)
def test_shared_passage_does_not_cause_quadratic_join_output(
    spark, monkeypatch, passage
):
    writes, original_write = [], scratch._written

    def write_spy(df, path):
        writes.append((df, original_write(df, path)))
        return writes[-1][1]

    monkeypatch.setattr(scratch, "_written", write_spy)
    texts = [
        f"{random_text(n, 5)} {passage} {random_text(n + 400, 5)}" for n in range(400)
    ]
    texts += [f"#{text}#" for text in texts[::20]]
    deduped_df = deduplicate_lines(numbered(spark, texts))
    expected = to_multiset((doc_id, int(doc_id >= 400)) for doc_id in range(len(texts)))
    assert to_multiset(deduped_df.select("doc_id", "n_near_lines")) == expected
    assert max(materialized_df.count() for _, materialized_df in writes) < 20 * len(
        texts
    )
    (matches_df,) = (
        df for df, _ in writes if "signature" in corpora.get_executed_plan(df)
    )
    matches_df.collect()
    plan = matches_df._jdf.queryExecution().executedPlan().executedPlan()
    assert max(get_join_output_counts(plan)) < sum(map(len, texts))


@pytest.mark.parametrize(("bucket_lines", "hashed"), [(1, 2**21), (4, 0)])
def test_finds_near_duplicates_within_outside_and_across_hot_buckets(
    spark, monkeypatch, bucket_lines, hashed
):
    monkeypatch.setattr(line_dedup, "MOST_HASHED_SEGMENTS", hashed)
    rng = random.Random(bucket_lines)
    alphabet = "abcdAé©\x00𝒳 "
    base_lines = [
        "".join(rng.choices(alphabet, k=length)) for length in [33, 70, 130, 240]
    ]
    base_lines += ["abc" * 30, "ab" * 20 + base_lines[1]]
    texts = [
        add_typos(rng, line, rng.randrange(len(line) // 12)) for line in base_lines * 14
    ]
    # Give each line a unique prefix and suffix so that none has a trivial match.
    texts = [f"{chr(0x400 + n)}{text}{chr(0x400 + n)}" for n, text in enumerate(texts)]
    expected = brute_force.without_repeated_lines(texts, math.inf, 16)
    deduped_df = deduplicate_lines(numbered(spark, texts), bucket_lines=bucket_lines)
    actual = to_multiset(
        deduped_df.select("doc_id", "text", "n_exact_lines", "n_near_lines")
    )
    assert actual == to_multiset((doc_id, *row) for doc_id, row in enumerate(expected))


def test_finds_near_duplicate_requiring_both_hot_and_rare_segments(spark):
    hot_segment = random_text(1000, 3)[:14]
    texts = [
        random_text(n, 50)[:112] + hot_segment + random_text(n + 100, 50)[:98]
        for n in range(60)
    ]
    # Deliberately corrupt the copy with a synthetic edit in every segment except the 4th and 9th.
    edit_positions = {
        14 * segment + 7 for segment in range(16) if segment not in (3, 8)
    }
    texts.append(
        "".join(
            "#" if pos in edit_positions else char for pos, char in enumerate(texts[30])
        )
    )
    deduped_df = deduplicate_lines(numbered(spark, texts))
    assert to_multiset(
        deduped_df.filter("n_near_lines > 0").select("doc_id")
    ) == to_multiset([(60,)])


def test_removes_later_near_duplicate_within_document_and_with_null_id(spark):
    (a, b), (c, d), (e, f) = (
        [f"{affix}{random_text(n, 30)}{affix}" for affix in "xy"] for n in range(3)
    )
    deduped_df = deduplicate_lines(
        make_df(spark, [(None, f"{a}\n{b}\n{c}"), (1, f"{d}\n{f}\n{e}")])
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(None, a, 3, 0, 2), (1, f"{d}\n{f}", 3, 0, 1)]
    )


def test_keeps_only_first_page_number_footer(spark):
    bodies = [random_text(n, 12) for n in range(100)]
    texts = [
        f"{bodies[n]}\n\nAll rights are reserved, page {n:02} of many"
        for n in range(100)
    ]
    deduped_df = deduplicate_lines(numbered(spark, texts))
    assert to_multiset(deduped_df.select("text")) == to_multiset(
        [(texts[0],), *((f"{b}\n",) for b in bodies[1:])]
    )
    assert "Python" not in corpora.get_executed_plan(deduped_df)


def test_removes_same_lines_from_duplicate_rows(spark):
    deduped_df = deduplicate_lines(
        make_df(spark, [(1, "a"), (2, "a\nb\nb"), (2, "a\nb\nb")])
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(1, "a", 1, 0, 0), (2, "b", 3, 2, 0), (2, "b", 3, 2, 0)]
    )


def test_duplicate_row_is_not_a_near_duplicate_of_itself(spark):
    row = (1, random_text(1, 40))
    assert to_multiset(deduplicate_lines(make_df(spark, [row, row]))) == to_multiset(
        [(*row, 1, 0, 0)] * 2
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*corpora.edge_case_rows(), (12, "a" * 150_000 + "b" + "a" * 150_000)]
    deduped_df = deduplicate_lines(corpora.with_colliding_columns(make_df(spark, rows)))
    expected = [*rows[:3], (None, ""), *rows[4:-1], (12, "")]
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)
    assert deduped_df.filter("doc_id = 2").first().n_lines == 0
    corpora.assert_input_columns_preserved(deduped_df)
    with corpora.without_broadcasts(spark):
        shuffled_df = deduplicate_lines(
            corpora.with_colliding_columns(make_df(spark, rows))
        )
        assert shuffled_df.columns == deduped_df.columns and to_multiset(
            shuffled_df
        ) == to_multiset(deduped_df)
    assert deduplicate_lines(make_df(spark, [])).collect() == []
