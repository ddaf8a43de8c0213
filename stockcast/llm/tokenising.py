"""Encode text with a ``tokenizers`` definition, packing the ids as little-endian unsigned 32-bit integers."""

import json
import re
import struct

import regex
from tokenizers import Tokenizer

from stockcast.llm.workers import BoundedCache

ID_BYTES = 4

# Normaliser and pre-tokenizer config of word-level BPE tokenizers, which lowercase text and drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WORDS = regex.compile(_WORD_PATTERN)

# Printable ASCII and Latin-1 letters are already NFC, with the same casing and categories in all Unicode versions.
# "<" is excluded because special tokens start with it.
_PLAIN_TEXT = re.compile("[!-;=-~À-ÿ]+")

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_UNICODE = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class TokenIdEncoder:
    """Encodes text to the same ids as the underlying tokenizer, without adding special tokens.

    Word-level tokenizers encode whitespace-delimited chunks independently, so ids are cached per chunk and
    plain words are passed directly to the tokenizer's model. Other tokenizers receive the full text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._runs = (
            BoundedCache(self._encode_run)
            if _is_word_level(json.loads(tokenizer_json))
            else None
        )

    def encode(self, text: bytes) -> bytes:
        if self._runs is None:
            return self._encode_whole(text.decode(errors="replace"))
        return b"".join(map(self._runs.__getitem__, text.split()))

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_run(self, chunk: bytes) -> bytes:
        if chunk.isalpha():
            return self._encode_word(chunk.lower())
        text = chunk.decode(errors="replace")
        if not _PLAIN_TEXT.fullmatch(text):
            return self._encode_whole(text)
        return b"".join(
            [self._encode_word(word.encode()) for word in _WORDS.findall(text.lower())]
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a normalised word, which is often cached even if its capitalised or punctuated form is not."""
        if cached_ids := self._runs.get(word):
            return cached_ids
        byte_level_word = (
            word.decode()
            if word.isascii()
            else word.decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return pack_ids([token.id for token in self._merge(byte_level_word)])


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_word_level(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and all(
            re.fullmatch(r"<\S+", token["content"]) for token in config["added_tokens"]
        )
    )
