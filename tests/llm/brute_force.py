"""Brute-force reference implementations used as test oracles for the operators."""

import hashlib
import itertools
import re
import string
from collections import Counter

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def ngrams(words, n):
    if len(words) < n:
        return [tuple(words)] if words else []
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def quality_counts(text):
    words = tokenize_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def contamination(texts, items, ngram_size=10):
    """Yield each text's word count, contaminated word count and matching benchmark item IDs."""
    item_ids_by_ngram = {}
    for item_id, item in items:
        for ngram in ngrams(tokenize_normalized(item), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        words = tokenize_normalized(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        yield len(words), len(hit_positions), tuple(sorted(matched_ids - {None}))


def longest_common_run_length(left, right):
    longest, runs = 0, {}
    for left_word in left:
        runs = {
            j: runs.get(j - 1, 0) + 1
            for j, right_word in enumerate(right)
            if right_word == left_word
        }
        longest = max([longest, *runs.values()])
    return longest


def jaccard_components(rows, shingle_size, threshold_percent):
    """Return each row's ID, shingle count, component ID and degree in the similarity graph."""
    sets = [
        set(
            ngrams(
                tokenize_on_whitespace((text or "").translate(ASCII_LOWERCASE_MAP)),
                shingle_size,
            )
        )
        for _, text in rows
    ]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in itertools.combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(sets[left]), len(sets[right])))
        overlap = (
            len(sets[left] & sets[right])
            if 100 * min_size >= threshold_percent * max_size
            else 0
        )
        if overlap and 100 * overlap >= threshold_percent * (
            min_size + max_size - overlap
        ):
            degrees.update((left, right))
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    ids = [row[0] for row in rows]
    component_ids = [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (ids[i], len(sets[i]), component_ids[i], degrees[i]) for i in range(len(rows))
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def without_repeated_lines(texts, max_edits, chars_per_edit):
    """Yield each deduplicated text in order, with its exact and near-duplicate line counts."""
    seen = {}
    for text in texts:
        kept_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if not tokenize_on_whitespace(line):
                kept_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(
                abs(len(line) - len(seen_line)) <= edit_limit
                and edit_distance(line, seen_line) <= edit_limit
                for seen_line, edit_limit in seen.items()
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            seen[line] = min(max_edits, len(line) // chars_per_edit)
        yield "\n".join(kept_lines), n_exact, n_near


def is_luhn_valid(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def personal_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match[0])

    def is_card(match):
        return 16 <= len(extract_digits(match)) <= 19 and is_luhn_valid(
            extract_digits(match)
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]( ?[0-9]|-[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return _find_spans(text, rules)


def secret_spans(text):
    assignment_prefix = (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    )
    rules = {
        "assign": (
            assignment_prefix + "([A-Za-z0-9+/_.=-]+)",
            lambda m: len(m[1]) >= 8,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    return sorted(_find_spans(text, rules), key=lambda span: span[1])


def _find_spans(text, rules):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
