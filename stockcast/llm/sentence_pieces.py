"""Encode and decode text with a SentencePiece BPE model, using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own text.
Each prefix therefore has a unique last token: the vocabulary match that ends there and is compatible with the
last token of the preceding prefix. An Aho-Corasick automaton finds the matches, one forward pass fills the
table, and backtracking recovers the token ids. This avoids running pairwise merges on the input text.
"""

import math
import re
from array import array
from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise
from pathlib import Path
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from stockcast.errors import ConfigurationError
from stockcast.llm.columns import with_struct_fields
from stockcast.llm.workers import BoundedCache, cache_per_worker, apply_text_udf

SPACE = "▁"

_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("ids", _IDS_TYPE), ("decoded", pa.string())])
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")
_NO_TOKEN = -1

# Uses about 160 MB per worker.
_WORD_CACHE_SIZE = 900_000


class SentencePieceCodec:
    """BPE encoder and decoder that matches the sentencepiece library's output, using it only for normalisation."""

    def __init__(self, model_bytes: bytes) -> None:
        model = _parse_model(model_bytes)
        self._normalise = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        ).normalize
        self._pieces = [entry.piece for entry in model.pieces]
        self._scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == entry.NORMAL
        }
        piece_to_id = {piece: token for token, piece in enumerate(self._pieces)}
        self._byte_ids = [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)]
        self._matcher = ahocorasick.Automaton()
        for piece in self._scores:
            # Skip unreachable pieces: a piece can only be emitted if merging its own characters produces it.
            if self._history(piece)[-1][0] == piece:
                self._matcher.add_word(piece, (piece_to_id[piece], len(piece)))
        self._matcher.make_automaton()
        self._surfaces = pa.array(
            [
                _get_surface_bytes(entry, model.trainer_spec.unk_surface)
                for entry in model.pieces
            ]
        )
        self._is_control = np.array(
            [entry.type == entry.CONTROL for entry in model.pieces]
        )
        self._trims_first_space = model.normalizer_spec.add_dummy_prefix
        self._trims_all_spaces = model.normalizer_spec.remove_extra_whitespaces
        self._split = _build_word_pattern(self._scores).findall
        self._histories, self._pairs = BoundedCache(self._history), BoundedCache(
            self._compatible, capacity=250_000
        )
        self._words = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)

    def encode(self, text: str) -> np.ndarray:
        words = self._split(self._normalise(text))
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, replacing each invalid UTF-8 byte with U+FFFD."""
        # A multi-byte character cannot span a control token.
        segments = np.split(ids, np.flatnonzero(self._is_control[ids]))
        return "".join(map(self._spelled, segments))[self._added_spaces(ids) :]

    def _spelled(self, ids: np.ndarray) -> str:
        surfaces = self._surfaces.take(ids)
        text_bytes = surfaces.buffers()[2].to_pybytes()[: surfaces.total_values_length]
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub("�", text_bytes.decode(errors="surrogateescape"))

    def _encode_word(self, word: str) -> bytes:
        # last_token[i] is the last token of the prefix ending at character i; last_token[-1] is a start sentinel.
        last_token = [_NO_TOKEN] * (len(word) + 1)
        is_compatible = self._pairs
        for end, (token, length) in self._matcher.iter(word):
            if last_token[end] == _NO_TOKEN and (
                (previous := last_token[end - length]) == _NO_TOKEN
                or is_compatible[previous, token]
            ):
                last_token[end] = token
        ids, end = array("i"), len(word) - 1
        while end >= 0:
            if (token := last_token[end]) == _NO_TOKEN:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
                end -= 1
            else:
                ids.append(token)
                end -= len(self._pieces[token])
        ids.reverse()
        return ids.tobytes()

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return a piece's BPE merge history as one (first symbol, last symbol, next merge score) tuple per step."""
        symbols, states = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            states.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return states
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE builds two adjacent tokens without merging across their boundary. Leftmost wins ties."""
        left, right = (iter(self._histories[self._pieces[token]]) for token in pair)
        (_, left_edge, left_score), (right_edge, _, right_score) = next(left), next(
            right
        )
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left)
            else:
                right_edge, _, right_score = next(right)

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in the decoded text that were added by the normaliser."""
        count = 0
        for token in ids:
            piece = self._pieces[token]
            if piece == SPACE and self._trims_all_spaces:
                count += 1
            elif not self._is_control[token]:
                return count + (
                    piece.startswith(SPACE)
                    and (self._trims_first_space or self._trims_all_spaces)
                )
        return count


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``ids`` column of token ids, without BOS or EOS tokens. Null or empty text gives an empty array.

    Rows are encoded independently, so document ids, row order and duplicates do not affect the result.

    Raises:
        ConfigurationError: if the model is not BPE with byte fallback, or has a piece that is user-defined,
            is unused or spans a word boundary.
    """
    get_codec = _make_codec_loader(docs, model_file)
    return docs.withColumn(
        "ids",
        apply_text_udf(
            lambda text: get_codec().encode(text.decode(errors="replace")), _IDS_TYPE
        ),
    )


def decode_ids(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Null arrays are treated as empty and null ids are skipped."""
    get_codec = _make_codec_loader(df, model_file)

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [get_codec().decode(ids.values.to_numpy()) for ids in id_lists], pa.string()
        )

    return df.withColumn(
        "decoded",
        decode_batch(F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")),
    )


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Add both ``ids`` and ``decoded`` in one pass, to inspect how the model encodes and reconstructs each text."""
    get_codec = _make_codec_loader(docs, model_file)

    def encode_and_decode(text: bytes) -> tuple[np.ndarray, str]:
        ids = get_codec().encode(text.decode(errors="replace"))
        return ids, get_codec().decode(ids)

    return with_struct_fields(
        docs,
        apply_text_udf(encode_and_decode, _ROUND_TRIP_TYPE),
        _ROUND_TRIP_TYPE.names,
    )


def _make_codec_loader(
    df: DataFrame, model_file: str
) -> Callable[[], SentencePieceCodec]:
    model_bytes = Path(model_file).read_bytes()
    _parse_model(model_bytes)
    return cache_per_worker(df.sparkSession, partial(SentencePieceCodec, model_bytes))


def _parse_model(model_bytes: bytes) -> "sentencepiece_model_pb2.ModelProto":
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    if (
        model.trainer_spec.model_type != model.trainer_spec.BPE
        or not model.trainer_spec.byte_fallback
    ):
        raise ConfigurationError(
            "only SentencePiece models of the BPE type with byte fallback are supported"
        )
    normal_pieces = {
        entry.piece for entry in model.pieces if entry.type == entry.NORMAL
    }
    if not set("".join(normal_pieces)) <= normal_pieces:
        raise ConfigurationError("every character of a piece must be a piece itself")
    for entry in model.pieces:
        if entry.type in (
            entry.USER_DEFINED,
            entry.UNUSED,
        ) or SPACE in entry.piece.lstrip(SPACE):
            raise ConfigurationError(
                f"the piece {entry.piece!r} is user-defined, unused or reaches across words"
            )
    return model


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits at boundaries no piece spans: before spaces and between a word and most punctuation."""
    marks_after_alnum = set(re.findall(r"(?<=[^\W_])[\W_]", SPACE.join(pieces)))
    delimiters = re.escape(
        SPACE + "".join(mark for mark in punctuation if mark not in marks_after_alnum)
    )
    return re.compile(
        rf"{SPACE}*+[^\W_]++(?=[{delimiters}])|{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
    )


def _get_surface_bytes(
    entry: "sentencepiece_model_pb2.ModelProto.SentencePiece", unk_surface: str
) -> bytes:
    if entry.type == entry.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    return (
        {entry.CONTROL: "", entry.UNKNOWN: unk_surface}
        .get(entry.type, entry.piece.replace(SPACE, " "))
        .encode()
    )
