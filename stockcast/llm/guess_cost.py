"""Estimate the guesses needed to crack a password when common patterns are tried first (based on Wheeler, 2016).

A value is split into segments: dictionary words, dates, repeats, keyboard walks and brute-force spans.
Guess counts multiply across segments, so their logarithms add up, and dynamic programming over the
prefixes finds the minimum-cost segmentation. All costs are in bits.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from math import inf, log2
from string import ascii_lowercase, digits
from typing import NamedTuple

# Common passwords, placeholder words and words found in code near credentials, roughly ordered by frequency.
COMMON_WORDS = """
    password secret token key test admin example changeme your my the api here pass none null true false
    default dummy sample placeholder redacted value string user root login welcome letmein qwerty iloveyou
    change me insert replace enter todo hidden empty required optional unknown undefined new old current
    access auth private public client server master guest demo fake foo bar baz name id env config settings
    get set self this os environ getenv process request response data args options params input read file
    dragon monkey football baseball soccer sunshine princess shadow superman batman trustno hunter hello
    freedom whatever starwars computer internet summer winter spring autumn love angel flower cookie cheese
    orange banana purple silver golden tiger ninja mustang michael jordan jennifer thomas robert daniel
    correct wrong invalid incorrect expired missing valid strong weak long short too not and for with
""".split()

# The common words, excluding those that people use as real passwords.
PLACEHOLDER_WORDS = frozenset(COMMON_WORDS).difference("""
    welcome letmein qwerty iloveyou dragon monkey football baseball soccer sunshine princess shadow superman
    batman trustno hunter hello freedom whatever starwars computer internet summer winter spring autumn love
    angel flower cookie cheese orange banana purple silver golden tiger ninja mustang michael jordan jennifer
    thomas robert daniel
    """.split())

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, 0), (1, -1)}

# Maps leetspeak digits and symbols, as well as uppercase letters, to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    "@4310$57!" + ascii_lowercase.upper(), "aaeiossti" + ascii_lowercase
)

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}|{_YEAR}([-./_]?){_MONTH}\3{_DAY}"
)
_FULL_YEAR = re.compile("(?:19|20)[0-9]{2}")

# Penalty for each segment after the first, since the attacker must also guess its kind.
SEGMENT_BITS = 2.0

# Longer walks and repeated units count as several segments, which keeps the runtime linear in the input length.
MAX_WALK_LENGTH = 32
MAX_UNIT = 16
MAX_COUNT = 32


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class GuessCostModel:
    """Estimates guess costs using the dictionary ``words``, which must be lowercase and ordered by frequency."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS) -> None:
        self._ranks = {
            word: rank for rank, word in enumerate(dict.fromkeys(words), start=1)
        }
        self._prefixes = {
            word[:size] for word in self._ranks for size in range(1, len(word) + 1)
        }
        alphabet_layout = _build_keyboard_layout(
            [ascii_lowercase], [ascii_lowercase.upper()]
        )
        self._layouts = [
            _build_keyboard_layout(_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS),
            alphabet_layout,
            _build_keyboard_layout([digits], []),
        ]

    def bits(self, value: str) -> float:
        """Return the cost of the optimal segmentation, or 0 for an empty value."""
        segments = self.segment(value)
        return sum(segment.bits for segment in segments) + SEGMENT_BITS * max(
            len(segments) - 1, 0
        )

    def is_placeholder(self, value: str) -> bool:
        """Return whether ``value`` segments into one letters-only walk, or only placeholder words, symbols and repeats."""
        segments = self.segment(value)
        if value.isalpha() and [segment.kind for segment in segments] == ["walk"]:
            return True
        return all(
            self._is_filler(segment.kind, value[segment.start : segment.end])
            for segment in segments
        )

    def segment(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, in order."""
        min_costs = [0.0]
        best_segments = [Segment("start", 0, 0, 0.0)]
        brute_force = Segment("brute force", 0, 0, inf)
        for end, matches in enumerate(self.patterns(value), start=1):
            # Brute-force cost is per character, so the best span either extends the previous one or restarts here.
            if min_costs[end - 1] < min_costs[brute_force.start] + brute_force.bits:
                brute_force = brute_force._replace(start=end - 1, bits=0.0)
            brute_force = brute_force._replace(
                end=end, bits=brute_force.bits + character_bits(value[end - 1])
            )
            last_segment = min(
                [brute_force, *matches],
                key=lambda segment: min_costs[segment.start] + segment.bits,
            )
            min_costs.append(
                min_costs[last_segment.start] + last_segment.bits + SEGMENT_BITS
            )
            best_segments.append(last_segment)
        segments, end = [], len(value)
        while end:
            segments.append(best_segments[end])
            end = best_segments[end].start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[list[Segment]]:
        """Yield the word, date, repeat and keyboard walk matches ending at each character."""
        walks = (_match_keyboard_walks(value, layout) for layout in self._layouts)
        for matches in zip(
            self._words(value), _match_dates(value), self._repeats(value), *walks
        ):
            yield [segment for segments in matches for segment in segments]

    def _is_filler(self, kind: str, token: str) -> bool:
        if kind == "repeat":
            unit = token[: (token + token).index(token, 1)]
            return len(unit) == 1 or self.is_placeholder(unit)
        return token.lower() in PLACEHOLDER_WORDS or not any(map(str.isalnum, token))

    def _words(self, value: str) -> Iterator[list[Segment]]:
        normalised, starts = value.translate(_LEET_TRANSLATION), []
        for end in range(1, len(value) + 1):
            starts = [
                start
                for start in (*starts, end - 1)
                if normalised[start:end] in self._prefixes
            ]
            ranks = (
                (start, self._ranks.get(normalised[start:end])) for start in starts
            )
            yield [
                Segment(
                    "word",
                    start,
                    end,
                    log2(rank) + _leet_and_case_bits(value[start:end]),
                )
                for start, rank in ranks
                if rank
            ]

    def _repeats(self, value: str) -> Iterator[list[Segment]]:
        """Yield the repeats ending at each character: a unit repeated up to ``MAX_COUNT`` times, or for its full run."""
        get_unit_bits, run_lengths = cache(self.bits), {}
        for end in range(1, len(value) + 1):
            periods = (
                period
                for period in range(1, min(MAX_UNIT, end - 1) + 1)
                if value[end - 1 - period] == value[end - 1]
            )
            run_lengths = {
                period: run_lengths.get(period, period) + 1 for period in periods
            }
            matches, longest_run = [], 0
            for period, run_length in run_lengths.items():
                # If a shorter unit covers the same run, score the run using that unit.
                if run_length >= 2 * period and run_length > longest_run:
                    bits = get_unit_bits(value[end - period : end])
                    max_repeats = run_length // period
                    longest_run = run_length
                    for count in (*range(2, min(max_repeats, MAX_COUNT)), max_repeats):
                        matches.append(
                            Segment(
                                "repeat", end - count * period, end, bits + log2(count)
                            )
                        )
            yield matches


def character_bits(character: str) -> float:
    """Return a character's brute-force cost from the size of its class: digit, letter, other ASCII or non-ASCII."""
    return log2(
        100
        if not character.isascii()
        else 10 if character.isdigit() else 26 if character.isalpha() else 33
    )


def _leet_and_case_bits(word: str) -> float:
    """Return one bit per leet substitution and uppercase letter. Title case or all caps counts as a single bit."""
    n_uppercase = sum(map(str.isupper, word))
    is_common_casing = word.isupper() or (n_uppercase == 1 and word[0].isupper())
    return (1 if is_common_casing else n_uppercase) + sum(
        not character.isalpha() for character in word
    )


def _match_dates(value: str) -> Iterator[list[Segment]]:
    for end in range(1, len(value) + 1):
        matches = []
        for start in (
            range(max(end - 10, 0), end - 3) if value[end - 1].isdigit() else ()
        ):
            if _FULL_YEAR.fullmatch(value, start, end):
                matches.append(Segment("date", start, end, log2(200)))
            elif date_match := _DATE.fullmatch(value, start, end):
                matches.append(
                    Segment(
                        "date",
                        start,
                        end,
                        log2(365 * 100) + 2 * any(date_match.groups()),
                    )
                )
        yield matches


def _build_keyboard_layout(
    unshifted_rows: Iterable[str], shifted_rows: Iterable[str]
) -> dict[str, tuple[int, int, bool]]:
    """Map each character to its ``(row, column, is_shifted)`` key position."""
    return {
        character: (row, column, is_shifted)
        for is_shifted, rows in ((False, unshifted_rows), (True, shifted_rows))
        for row, keys in enumerate(rows)
        for column, character in enumerate(keys)
    }


def _match_keyboard_walks(
    value: str, layout: dict[str, tuple[int, int, bool]]
) -> Iterator[list[Segment]]:
    """Yield the walks of three or more adjacent keys ending at each character.

    The cost accounts for the starting key, the length, and each change of direction or shift state.
    """
    active_walks: dict[int, float] = {}
    prev_key = prev_step = None
    for end, key in enumerate(map(layout.get, value), start=1):
        step = (
            (key[0] - prev_key[0], key[1] - prev_key[1]) if key and prev_key else None
        )
        if step in _ADJACENT_KEY_OFFSETS:
            turn_bits, shift_bits = (
                log2(len(_ADJACENT_KEY_OFFSETS)) * (step != prev_step),
                key[2] != prev_key[2],
            )
            active_walks = {
                start: bits + turn_bits + shift_bits
                for start, bits in active_walks.items()
                if end - start <= MAX_WALK_LENGTH
            }
            active_walks[end - 2] = log2(2 * len(layout)) + shift_bits
        else:
            active_walks = {}
        prev_key, prev_step = key, step
        yield [
            Segment("walk", start, end, bits + log2(end - start))
            for start, bits in active_walks.items()
            if end - start > 2
        ]
