from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from stockcast.errors import ConfigurationError
from stockcast.llm.queries import PIECE_MODEL, read_table, sentence_piece_digests
from stockcast.llm.sentence_pieces import SentencePieceCodec, decode_ids, encode_texts
from stockcast.llm.workers import resolve_tokenizer_path
from tests.builders import collect_sorted
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    with_colliding_columns,
)

FRAGMENTS = [*" ▁\n=*.,_(aeé漢🙂0", "  ", " " * 7, "--", "the", "ing", "tion", "<s>"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())


@settings(max_examples=400, deadline=None)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_codec_matches_sentencepiece_on_arbitrary_text(codec, library, text):
    ids = codec.encode(text)
    assert ids.tolist() == library.encode(text)
    assert codec.decode(ids) == library.decode(ids.tolist())


def test_merge_tie_breaking_matches_sentencepiece(codec, library):
    for text in (
        f"a{character * count}b" for character in " =-*a." for count in range(70)
    ):
        assert codec.encode(text).tolist() == library.encode(text)


def test_concatenated_vocabulary_pieces_match_sentencepiece(codec, library):
    for ids in (
        np.random.default_rng(0).permutation(np.arange(259, 31_999)).reshape(-1, 20)
    ):
        text = "".join(library.id_to_piece(ids.tolist()))
        assert codec.encode(text).tolist() == library.encode(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 270)
        | st.sampled_from([0, 1, 2, 28705])
        | st.integers(0, 31_999),
        max_size=12,
    )
)
@example([197, 1, 131])
def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library, ids):
    assert codec.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_edge_case_rows_round_trip(spark, library):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    rows = decode_ids(
        encode_texts(
            with_colliding_columns(
                create_documents_df(spark, build_edge_case_rows(), 1), "ids"
            ),
            model_path,
        ),
        model_path,
    ).collect()
    assert [row.ids for row in rows] == [
        library.encode(text or "") for _, text, _ in build_edge_case_rows()
    ]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for _, text, _ in build_edge_case_rows()
    ]
    assert_colliding_columns_preserved(rows)
    null_ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(264, NULL)) AS rows(ids)"
    ).coalesce(1)
    assert [row.decoded for row in decode_ids(null_ids_df, model_path).collect()] == [
        "",
        "a",
    ]
    assert encode_texts(create_documents_df(spark, []), model_path).count() == 0


def test_rejects_non_bpe_models():
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ConfigurationError, match="BPE"):
        SentencePieceCodec(model.SerializeToString())


def test_query_matches_sentencepiece(spark, small_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        return doc.doc_id, len(ids), *digests

    docs = read_table(spark, small_dir).collect()
    assert collect_sorted(sentence_piece_digests(spark, small_dir)) == sorted(
        map(build_expected_row, docs)
    )
