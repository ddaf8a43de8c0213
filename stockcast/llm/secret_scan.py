"""Detect and mask credentials in text.

Three base regexes detect secrets by format. In addition, every value found in a credential context is scored by
:mod:`stockcast.llm.guess_cost`. A value with a high guess cost is reported regardless of its format. A low-cost
value is also reported in a high-confidence context, such as the password in a URL, unless it looks like a
placeholder.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.columns import unwrap_with_text
from stockcast.llm.guess_cost import COMMON_WORDS, GuessCostModel
from stockcast.llm.workers import cache_per_worker, apply_text_udf

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")
MIN_BITS = 28.0

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_MIN_VALUE_LENGTH = 6
_MIN_HEX_LENGTH = 24

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE_FLAGS,
)
_AWS_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile(f"[0-9a-f]{{{_MIN_HEX_LENGTH},}}")

_KEY_NAME = "(?:api|access|auth|private|secret|signing|encryption)[_-]?key"
_HIGH_CONFIDENCE_NAME = rf"(?:pass(?:word|wd|phrase|code)|(?<![a-z])pwd|{_KEY_NAME})"
_NAME = rf"(?:{_HIGH_CONFIDENCE_NAME}|(?<![a-z])pass|secret|token|credentials?)"
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`]*[^\s"'`.,;)\]}>]))"""
_ASSIGNED_VALUE = rf"""["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}"""

# Credential contexts as (pattern, is_high_confidence) pairs. Names such as "token" or "pass" are ambiguous.
# The last matched group captures the value.
_CONTEXT_PATTERNS = [
    (re.compile(pattern, _IGNORE_CASE_FLAGS), is_high_confidence)
    for pattern, is_high_confidence in (
        (_NAME + _ASSIGNED_VALUE, False),
        (_HIGH_CONFIDENCE_NAME + _ASSIGNED_VALUE, True),
        (rf"--(?:password|passwd|secret|token|api-key)[ \t]+(?!-){_VALUE}", True),
        (
            rf"""pass(?:word|phrase|code) (?:is|was):? (?=["']|[a-z]*+[^a-z\s.,;:?)-]){_VALUE}""",
            True,
        ),
        (r"authorization:[ \t]*(?:bearer|basic)[ \t]+([a-z0-9+/_.~=-]+)", True),
        (r"://[^\s/:@]*:([^\s/@]+)@", True),
    )
]

# The assignment and context patterns can only match if the lowercased text contains one of these keywords.
_PREFILTER_KEYWORDS = (
    b"pass",
    b"pwd",
    b"secret",
    b"token",
    b"credential",
    b"key",
    b"authorization",
    b"://",
)

# References to a secret stored elsewhere: variables, templates, calls and lookups.
_REFERENCE = re.compile(
    r"\$\{|\$\(|\$[A-Z_]+$|\{\{|<[\w -]+>?$|[a-z_][a-z_.]+[(\[][a-z_]*$"
)

# Short false positives, matched with their preceding character: a bare word or number, a 0/1 flag or a parameter.
_PROSE_OR_CODE = re.compile(r"\s(?:[^\W\d]+|\d{1,3})[):?]*|=[01]|.[%$:{]\w+\}?")

_HEX_MAP = bytes(byte in b"0123456789abcdef" for byte in range(256))
_OFFSET_FIELDS = [(name, pa.int64()) for name in ("start", "end", "value_start")]
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), *_OFFSET_FIELDS, ("guess_bits", pa.float64())]
)


class Span(NamedTuple):
    """The location of a detected secret as code point offsets, with an exclusive end.

    Attributes:
        value_start: offset of the secret value. For an assignment, ``start`` points to the name before it.
        guess_bits: the guess cost of a ``credential``, in bits.
    """

    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float | None = None

    @classmethod
    def of(cls, kind: str, match: re.Match) -> "Span":
        return cls(kind, *match.span(), match.start(match.lastindex or 0))


class SecretScanner:
    def __init__(
        self, min_bits: float = MIN_BITS, words: Sequence[str] = COMMON_WORDS
    ) -> None:
        self._min_bits = min_bits
        self._model = GuessCostModel(words)

    def spans(self, data: bytes) -> list[Span]:
        """Return the secrets in UTF-8 text, sorted by start and then ``KINDS`` order. Different kinds may overlap."""
        text = data.decode(errors="replace")
        lowered = data.lower()
        findings = [
            Span.of("access", match) for match in _AWS_ACCESS_KEY.finditer(text)
        ]
        if b"\1" * _MIN_HEX_LENGTH in data.translate(_HEX_MAP):
            findings += [Span.of("hex", match) for match in _HEX.finditer(text)]
        if any(keyword in lowered for keyword in _PREFILTER_KEYWORDS):
            findings += [
                Span.of("assign", match)
                for match in _ASSIGN.finditer(text)
                if len(match[2]) >= _MIN_VALUE_LENGTH
            ]
            findings += self._credentials(text)
        return sorted(
            findings, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
        )

    def masked(self, data: bytes, mask: str) -> str | None:
        """Replace each secret with ``mask``, merging overlapping spans. Return None if there are no secrets."""
        if not (spans := self.spans(data)):
            return None
        text = data.decode(errors="replace")
        parts = []
        cursor = 0
        for start, end in sorted((span.value_start, span.end) for span in spans):
            if start >= cursor:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*parts, text[cursor:]])

    def _credentials(self, text: str) -> Iterator[Span]:
        candidates: dict[tuple[int, int], bool] = defaultdict(bool)
        for pattern, is_high_confidence in _CONTEXT_PATTERNS:
            for match in pattern.finditer(text):
                candidates[match.span(match.lastindex)] |= is_high_confidence
        for (start, end), is_high_confidence in candidates.items():
            value = text[start:end]
            is_plausible = len(value) >= _MIN_VALUE_LENGTH or (
                is_high_confidence
                and not _PROSE_OR_CODE.fullmatch(text, start - 1, end)
            )
            if is_plausible and not _REFERENCE.match(value):
                bits = self._model.bits(value)
                if bits >= self._min_bits or (
                    is_high_confidence and not self._model.is_placeholder(value)
                ):
                    yield Span("credential", start, end, start, bits)


def find_secrets(
    docs: DataFrame, min_bits: float = MIN_BITS, words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Add a ``secrets`` column holding an array of :class:`Span` records, which is empty for null or empty text.

    The kinds are ``assign`` (a password, secret, token or API key assignment, spanning the name and a value of six
    or more characters), ``access`` (an AWS access key id), ``hex`` (24 or more hex digits) and ``credential``.
    Rows are scanned independently, so document ids, row order and duplicates do not affect the result.

    Args:
        min_bits: the minimum guess cost for a value to be reported as a ``credential``. In high-confidence
            contexts, values below this threshold are also reported unless they are placeholders.
        words: the attacker's dictionary, lowercase and sorted by descending frequency.
    """
    get_scanner = cache_per_worker(
        docs.sparkSession, partial(SecretScanner, min_bits, words)
    )
    return docs.withColumn(
        "secrets",
        apply_text_udf(lambda text: get_scanner().spans(text), pa.list_(_SPAN_TYPE)),
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "<SECRET>",
    min_bits: float = MIN_BITS,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Replace the values detected by :func:`find_secrets` with ``mask``, preserving all rows, other text and nulls."""
    get_scanner = cache_per_worker(
        docs.sparkSession, partial(SecretScanner, min_bits, words)
    )
    masked = apply_text_udf(lambda text: get_scanner().masked(text, mask), pa.string())
    return unwrap_with_text(
        docs.select(F.struct("*").alias("doc"), masked.alias("masked")), F.col("masked")
    )
