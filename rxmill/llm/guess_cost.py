"""Estimate password strength from the minimum-cost segmentation into guessable patterns.

Based on Wheeler, "Low-Budget Password Strength Estimation" (USENIX Security 2016). Costs are in
bits, the base-2 logarithm of the number of guesses an attacker needs, so part costs are additive.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

PART_BITS = 2.0
REPEAT_COUNT_BITS = 3.0
CHARACTER_BITS = math.log2(10)
MAX_REPEAT_UNIT_LENGTH = 16

# Leetspeak substitutions, and the unshifted and shifted rows of a QWERTY keyboard.
LEET_SUBSTITUTIONS = str.maketrans("013457@$!", "oieastasi")
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = f"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})[-./_]?"
DATE_PATTERNS = (
    (re.compile(_YEAR), math.log2(200)),
    (re.compile(_DAY_AND_MONTH + "[0-9]{2}"), math.log2(366 * 100)),
    (re.compile(_DAY_AND_MONTH + _YEAR), math.log2(366 * 200)),
    (re.compile(f"{_YEAR}[-./_]?{_MONTH}[-./_]?{_DAY}"), math.log2(366 * 200)),
)


class GuessEstimate(NamedTuple):
    """A password's cost in bits, and the pattern types in its minimum-cost segmentation."""

    bits: float
    parts: list[str]


def rank_words(words: Iterable[str]) -> dict[str, float]:
    """Map each lowercase word to its rank in the word list, and non-word prefixes to infinity."""
    ranks = {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}
    return {
        word[:end]: math.inf for word in ranks for end in range(1, len(word))
    } | ranks


def estimate_guess_cost(password: str, word_ranks: Mapping[str, int]) -> GuessEstimate:
    """Split a password into words, dates, repeats, keyboard walks and brute-force spans.

    Each part costs its own bits plus ``PART_BITS`` for the choice of pattern type. ``word_ranks``
    comes from ``rank_words``. Runs in time linear in the password length.
    """
    length = len(password)
    min_bits = [0.0] + [math.inf] * length
    backpointers = [(0, "")] * (length + 1)
    spans = _OpenRuns()
    repeats = _OpenRuns()
    walks = _OpenRuns()

    def update_min_cost(kind: str, start: int, end: int, bits: float) -> None:
        if bits < min_bits[end]:
            min_bits[end], backpointers[end] = bits, (start, kind)

    for pos in range(length):
        base_bits = min_bits[pos] + PART_BITS
        for kind, end, bits in _match_fixed_parts(password, pos, word_ranks):
            update_min_cost(kind, pos, end, base_bits + bits)

        spans.open("any", base_bits - pos * CHARACTER_BITS, pos)
        bits, start = spans["any"]
        update_min_cost(
            "brute_force", start, pos + 1, bits + (pos + 1) * CHARACTER_BITS
        )

        walks = _extend_keyboard_walks(password, pos, walks, min_bits)
        for bits, start in walks.values():
            update_min_cost("keyboard_walk", start, pos + 1, bits)

        for unit_length in range(1, min(MAX_REPEAT_UNIT_LENGTH, (pos + 1) // 2) + 1):
            first_start, second_start, end = (
                pos + 1 - 2 * unit_length,
                pos + 1 - unit_length,
                pos + 1,
            )
            previous_run = repeats.pop((unit_length, second_start), None)
            if password[first_start:second_start] == password[second_start:end]:
                unit_bits = min(
                    unit_length * CHARACTER_BITS,
                    _compute_word_bits(password[second_start:end], word_ranks),
                )
                repeats.open(
                    (unit_length, end),
                    min_bits[first_start] + PART_BITS + unit_bits,
                    first_start,
                )
                if previous_run:
                    repeats.open((unit_length, end), *previous_run)
                bits, start = repeats[unit_length, end]
                update_min_cost("repeat", start, end, bits + REPEAT_COUNT_BITS)

    parts, end = [], length
    while end:
        end, kind = backpointers[end]
        parts.append(kind)
    return GuessEstimate(min_bits[length], parts[::-1])


class _OpenRuns(dict):
    """Matches that can still be extended, mapping each state to its minimum cost and start index."""

    def open(self, state: object, bits: float, start: int) -> None:
        self[state] = min(self.get(state, (math.inf, 0)), (bits, start))


def _match_fixed_parts(
    password: str, start: int, word_ranks: Mapping[str, int]
) -> Iterator[tuple[str, int, float]]:
    for end in range(start + 1, len(password) + 1):
        word = password[start:end].lower()
        if (
            word not in word_ranks
            and word.translate(LEET_SUBSTITUTIONS) not in word_ranks
        ):
            break
        yield "word", end, _compute_word_bits(password[start:end], word_ranks)
    for pattern, bits in DATE_PATTERNS:
        if date_match := pattern.match(password, start):
            yield "date", date_match.end(), bits


def _compute_word_bits(token: str, word_ranks: Mapping[str, int]) -> float:
    """Return log2 of the word's rank, plus penalties for uppercase and leetspeak characters."""
    word = token.lower()
    normalized = word if word in word_ranks else word.translate(LEET_SUBSTITUTIONS)
    if normalized not in word_ranks:
        return math.inf
    num_uppercase = sum(map(str.isupper, token))
    case_bits = (
        min(num_uppercase, 1)
        if token.isupper() or token.istitle()
        else 2 * num_uppercase
    )
    return (
        math.log2(word_ranks[normalized])
        + case_bits
        + 2 * sum(map(str.__ne__, word, normalized))
    )


def _extend_keyboard_walks(
    password: str, pos: int, walks: _OpenRuns, min_bits: list[float]
) -> _OpenRuns:
    """Return the walks ending at ``pos``, keyed by direction. The first key and each turn add bits."""
    extended_walks = _OpenRuns()
    if pos and password[pos - 1] in KEY_POSITIONS and password[pos] in KEY_POSITIONS:
        prev_key = KEY_POSITIONS[password[pos - 1]]
        curr_key = KEY_POSITIONS[password[pos]]
        step = (curr_key[0] - prev_key[0], curr_key[1] - prev_key[1])
        if step in ADJACENT_KEY_OFFSETS:
            turn_bits = math.log2(len(ADJACENT_KEY_OFFSETS))
            extended_walks.open(
                step,
                min_bits[pos - 1]
                + PART_BITS
                + math.log2(len(KEY_POSITIONS))
                + turn_bits,
                pos - 1,
            )
            for direction, (bits, start) in walks.items():
                extended_walks.open(
                    step, bits + (0.5 if direction == step else turn_bits), start
                )
    return extended_walks
