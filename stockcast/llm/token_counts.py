"""Linear-time WordPiece token counting without materialising the tokens (Song et al., 2021).

Greedy longest-match-first tokenisation normally backtracks after every token. Here each node of the vocabulary
trie stores a failure link and the number of tokens emitted when a mismatch follows that link. Each character
is therefore read once, and only a running count is kept.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from stockcast.llm.columns import with_struct_fields
from stockcast.llm.workers import BoundedCache, cache_per_worker, apply_text_udf

# Split on whitespace, treating each punctuation mark or ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_START, _INSIDE, _NOWHERE = 0, 1, -1
_COUNTS_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("n_words", pa.int64()), ("n_unknown", pa.int64())]
)

# The three counts are packed into one integer so that a single sum aggregates all of them.
_PACKED_COUNT_BASE = 1 << 32


@dataclass(frozen=True)
class WordPieces:
    """A subword vocabulary, split into word-initial and continuation pieces.

    An empty initial piece is a standalone word-start marker, emitted when no other initial piece matches.
    """

    initial: frozenset[str]
    following: frozenset[str]

    @classmethod
    def of_tokens(
        cls, tokens: Iterable[str], continuation_prefix: str = "##"
    ) -> "WordPieces":
        """Build a vocabulary from WordPiece tokens, where ``continuation_prefix`` marks continuation pieces."""
        tokens = set(tokens)
        suffixes = {token for token in tokens if token.startswith(continuation_prefix)}
        return cls(
            frozenset(tokens - suffixes),
            frozenset(token.removeprefix(continuation_prefix) for token in suffixes),
        )

    @classmethod
    def of_sentencepiece(cls, model_file: str) -> "WordPieces":
        """Build a vocabulary from the non-special pieces of a SentencePiece model, which marks word-initial pieces."""
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i)
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        }
        initial = {piece for piece in pieces if piece.startswith("▁")}
        return cls(
            frozenset(piece[1:] for piece in initial), frozenset(pieces - initial)
        )


class WordPieceCounter:
    """Counts tokens using a trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: WordPieces) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in vocabulary.initial}
        terminal_nodes |= {
            self._insert(_INSIDE, piece) for piece in vocabulary.following
        }
        self.failure, self.popped = [_NOWHERE] * len(self.children), [0] * len(
            self.children
        )
        self._link(terminal_nodes)
        self._runs = BoundedCache(self._count_run)

    def count_word(self, word: str) -> int | None:
        """Return the token count of a non-empty word, or None if greedy matching cannot tokenise it."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, count = _START, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                count, node = count + popped[node], failure[node]
                if node == _NOWHERE:
                    return None
            node = child
        while node > _INSIDE:
            count, node = count + popped[node], failure[node]
        return count if node == _INSIDE else None

    def count_text(self, text: bytes) -> tuple[int, int, int]:
        """Return the number of tokens, words and unknown words in a text."""
        packed_word_counts, n_tokens = divmod(
            sum(map(self._runs.__getitem__, text.split())), _PACKED_COUNT_BASE
        )
        n_unknown, n_words = divmod(packed_word_counts, _PACKED_COUNT_BASE)
        return n_tokens, n_words, n_unknown

    def _count_run(self, chunk: bytes) -> int:
        packed_counts = 0
        for word in _WORD.findall(chunk.decode(errors="replace")):
            packed_counts += _PACKED_COUNT_BASE + (
                self.count_word(word) or 1 + _PACKED_COUNT_BASE * _PACKED_COUNT_BASE
            )
        return packed_counts

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, which works because a failure link never points to a longer match."""
        if _START in terminal_nodes:
            self.failure[_START], self.popped[_START] = _INSIDE, 1
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _INSIDE, 1
                    continue
                fallback = self.failure[parent]
                count = self.popped[parent]
                while fallback != _NOWHERE and character not in self.children[fallback]:
                    fallback, count = (
                        self.failure[fallback],
                        count + self.popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self.failure[node], self.popped[node] = (
                        self.children[fallback][character],
                        count,
                    )


def count_tokens(docs: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """Add ``n_tokens``, ``n_words`` and ``n_unknown`` columns for each text.

    Words are split on whitespace and punctuation; case and accents are preserved. There is no word length
    limit, and a word that cannot be tokenised counts as one unknown token. Null and empty texts get zero
    counts. Rows are processed independently, so ids, ordering and duplicates do not affect the result.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, partial(WordPieceCounter, vocabulary)
    )
    return with_struct_fields(
        docs,
        apply_text_udf(lambda text: get_counter().count_text(text), _COUNTS_TYPE),
        _COUNTS_TYPE.names,
    )
