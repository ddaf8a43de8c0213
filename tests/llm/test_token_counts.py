from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stockcast.llm.queries import PIECE_MODEL, read_table, word_piece_counts
from stockcast.llm.token_counts import WordPieceCounter, WordPieces, count_tokens
from stockcast.llm.workers import BoundedCache, resolve_tokenizer_path
from tests.builders import collect_sorted
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    with_colliding_columns,
)

PIECES = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=25)


def reference_greedy_token_count(word, vocabulary):
    start, count = 0, 0
    while start < len(word):
        pieces = vocabulary.following if start else vocabulary.initial
        start = next(
            (end for end in range(len(word), start, -1) if word[start:end] in pieces),
            None,
        )
        if start is None:
            return None
        count += 1
    return count


def count_tokens_with_library(vocabulary):
    """Return a reference token-counting function backed by the ``tokenizers`` library.

    The library can't match an empty piece, so every word and initial piece is prefixed with a space.
    """
    initial = (f" {piece}" for piece in vocabulary.initial)
    tokens = ["[UNK]", *initial, *(f"\n{piece}" for piece in vocabulary.following)]
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(
        models.WordPiece(
            token_to_id, continuing_subword_prefix="\n", max_input_chars_per_word=10**6
        )
    )
    pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def count_text(text):
        words = [f" {word}" for word, _ in pre_tokenizer.pre_tokenize_str(text or "")]
        encoded = tokenizer.encode(words, is_pretokenized=True)
        return len(encoded.ids), len(set(encoded.word_ids)), encoded.ids.count(0)

    return count_text


@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=14), max_size=30))
def test_automaton_matches_greedy_reference(initial, continuation, words):
    for single_chars in (frozenset(), frozenset("ab")):
        vocabulary = WordPieces(initial | single_chars, continuation | single_chars)
        counter = WordPieceCounter(vocabulary)
        assert [counter.count_word(word) for word in words] == [
            reference_greedy_token_count(word, vocabulary) for word in words
        ]


@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=14), max_size=30))
def test_empty_initial_piece_matches_greedy_reference_with_word_start_marker(
    initial, continuation, words
):
    for single_chars in (frozenset(), frozenset("ab")):
        counter = WordPieceCounter(
            WordPieces(initial | {""}, continuation | single_chars)
        )
        prefixed_vocabulary = WordPieces(
            frozenset(f"▁{piece}" for piece in initial | {""}),
            continuation | single_chars,
        )
        assert [counter.count_word(word) for word in words] == [
            reference_greedy_token_count(f"▁{word}", prefixed_vocabulary)
            for word in words
        ]


def test_counts_every_digit_of_a_number():
    counter = WordPieceCounter(
        WordPieces.of_sentencepiece(resolve_tokenizer_path(PIECE_MODEL))
    )
    assert (
        counter.count_text(b"1234567890")
        == counter.count_text(b"a1234567890")
        == (11, 1, 0)
    )


def test_failure_transition_emits_multiple_pieces():
    counter = WordPieceCounter(
        WordPieces.of_tokens(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    )
    assert [
        counter.count_word(word) for word in ("abcdz", "abcdy", "abcdx", "abcd")
    ] == [4, 3, 1, None]


def test_edge_case_rows_match_reference_tokenizer(spark):
    vocabulary = WordPieces.of_sentencepiece(resolve_tokenizer_path(PIECE_MODEL))
    rows = [
        row for row in build_edge_case_rows() if not (row[1] or "").startswith("xxx")
    ]
    result_rows = count_tokens(
        with_colliding_columns(create_documents_df(spark, rows), "N_TOKENS"), vocabulary
    ).collect()
    reference_counter = count_tokens_with_library(vocabulary)
    assert [(row.n_tokens, row.n_words, row.n_unknown) for row in result_rows] == [
        reference_counter(row[1]) for row in rows
    ]
    assert_colliding_columns_preserved(result_rows)
    assert count_tokens(create_documents_df(spark, []), vocabulary).count() == 0


def test_very_long_word_is_not_truncated():
    counter = WordPieceCounter(
        WordPieces.of_tokens(["x", "##xx", "##x", "##" + "x" * 50 + "y"])
    )
    assert counter.count_text(b"x" * 200_001) == (100_001, 1, 0)


def test_query_matches_reference_tokenizer(spark, small_dir):
    reference_counter = count_tokens_with_library(
        WordPieces.of_sentencepiece(resolve_tokenizer_path(PIECE_MODEL))
    )
    docs = read_table(spark, small_dir).collect()
    assert collect_sorted(word_piece_counts(spark, small_dir)) == sorted(
        (row.doc_id, *reference_counter(row.text)) for row in docs
    )


def test_cache_does_not_exceed_capacity():
    cache = BoundedCache(str.upper, capacity=10)
    for i in range(500):
        assert cache[f"w{i}"] == f"W{i}" and len(cache) <= 10
    assert "w0" not in cache
