import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockcast.llm.packing import assemble_sequences, pack_documents
from stockcast.llm.queries import PACKING_TOKENIZER, packed_pieces, read_table
from stockcast.llm.tokenising import TokenIdEncoder, pack_ids
from stockcast.llm.workers import resolve_tokenizer_path
from tests.builders import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    build_edge_case_rows,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(library):
    return TokenIdEncoder(library.to_str())


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def sort_by_packed_position(pieces, sequence_length):
    """Sort pieces by sequence and offset, asserting that they fill the sequences contiguously."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@settings(max_examples=400, deadline=None)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x17F))
    | st.text("'sStrelLvmd. 1É×<|")
)
def test_cached_encoding_matches_reference_tokenizer(encoder, library, text):
    assert encoder.encode(text.encode()) == pack_ids(encode_token_ids(library, text))


def test_latin_characters_match_reference_tokenizer(encoder, library):
    text = " ".join(
        f"A{chr(codepoint)}b {chr(codepoint) * 2}" for codepoint in range(0x180)
    )
    assert encoder.encode(text.encode()) == pack_ids(encode_token_ids(library, text))


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    bpe_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    text = EDGE_CASE_TEXTS[5]
    assert TokenIdEncoder(bpe_tokenizer.to_str()).encode(text.encode()) == pack_ids(
        encode_token_ids(bpe_tokenizer, text)
    )


def test_edge_case_rows_round_trip_through_packing(spark, library):
    docs = with_colliding_columns(
        create_documents_df(spark, build_edge_case_rows(), 3), "ids", "part", "offset"
    )
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=1, length=100
    )
    sorted_pieces = sort_by_packed_position(pieces_df.collect(), 100)
    rebuilt_docs = []
    for piece in sorted_pieces:
        if piece.start == 0:
            rebuilt_docs.append([piece.doc_id, piece.doc_tokens, b""])
        assert len(rebuilt_docs[-1][2]) == 4 * piece.start
        rebuilt_docs[-1][2] += piece.ids
    expected = (
        (doc_id, [*encode_token_ids(library, text), 1])
        for doc_id, text, _ in build_edge_case_rows()
    )
    assert Counter(map(tuple, rebuilt_docs)) == Counter(
        (doc_id, len(ids), pack_ids(ids)) for doc_id, ids in expected
    )

    sequences = sorted(assemble_sequences(pieces_df, pad_id=7, length=100).collect())
    token_bytes = b"".join(piece.ids for piece in sorted_pieces)
    assert b"".join(row.ids for row in sequences) == token_bytes + pack_ids(
        [7] * (-len(token_bytes) // 4 % 100)
    )
    assert [boundary.length for row in sequences for boundary in row.boundaries] == [
        piece.length for piece in sorted_pieces
    ]


def test_power_of_two_length_is_not_padded_and_empty_input_yields_no_pieces(spark):
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = pack_documents(
        create_documents_df(spark, [(doc_id, "") for doc_id in range(4)], 1),
        tokenizer_path,
        end_id=1,
    )
    assert (
        np.frombuffer(
            assemble_sequences(pieces_df, pad_id=0).first().ids, "<u4"
        ).tolist()
        == [1] * 4
    )
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer_path, end_id=1).count()
        == 0
    )


def test_query_checksums(spark, small_dir, library, capsys):
    ids_by_doc = {
        row.doc_id: [*encode_token_ids(library, row.text), 1]
        for row in read_table(spark, small_dir).collect()
    }
    pieces_df = packed_pieces(spark, small_dir)
    assert "Exchange" not in get_query_plan(pieces_df, capsys)
    sorted_pieces = sort_by_packed_position(pieces_df.collect(), 2048)
    assert sum(piece.length for piece in sorted_pieces) == sum(
        map(len, ids_by_doc.values())
    )
    for piece in sorted_pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[piece.start : piece.start + piece.length])
        )
