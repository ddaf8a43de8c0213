import random
import re

import pytest

from stockcast.llm.line_dedup import Chunker, remove_duplicate_chunks
from stockcast.llm.lookups import MAX_BROADCAST_BYTES
from stockcast.llm.queries import deduplicated_lines, read_table
from tests.builders import collect_sorted, nulls_last, setting
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    generate_lines,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

BLOCK = generate_lines("block", 30)


def reference_paragraphs(data):
    """Return paragraph byte spans, extending forwards and backwards from each non-blank line to exceed 50 words."""
    nonblank_lines = [line for line in re.finditer(rb".*\n", data) if line[0].split()]
    spans = set()
    for ordered_lines in (nonblank_lines, nonblank_lines[::-1]):
        for i, line in enumerate(ordered_lines):
            n_words = 0
            for other_line in ordered_lines[i : i + 51]:
                if (n_words := n_words + len(other_line[0].split())) > 50:
                    spans.add(
                        (
                            min(line.start(), other_line.start()),
                            max(line.end(), other_line.end()),
                        )
                    )
                    break
    return spans


def reference_deduplicate(rows, chunker=Chunker()):
    """Deduplicate chunks and paragraphs by exact byte match, in a single pass ordered by document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=nulls_last):
        data = (text or "").encode()
        terminated_data, duplicate_offsets = (
            data if data.endswith(b"\n") else data + b"\n"
        ), set()
        for start, end in sorted(
            {chunk[:2] for chunk in chunker.chunks(data)}
            | reference_paragraphs(terminated_data)
        ):
            duplicate_offsets.update(
                range(start, end) if terminated_data[start:end] in seen else ()
            )
            seen.add(terminated_data[start:end])
        deduplicated = bytes(
            byte
            for offset, byte in enumerate(terminated_data)
            if offset not in duplicate_offsets
        )
        results[doc_id, text] = (
            (deduplicated if terminated_data == data else deduplicated[:-1]).decode()
            if duplicate_offsets
            else text
        )
    return sorted(
        ((doc_id, results[doc_id, text]) for doc_id, text in rows), key=nulls_last
    )


def split_into_chunks(text_lines):
    data = "\n".join([*text_lines, ""]).encode()
    return [data[start:end] for start, end, _ in Chunker().chunks(data)]


def test_chunks_cover_text_and_span_multiple_lines():
    padded_lines = [line for text_line in BLOCK for line in (text_line, " ", "")]
    for text_lines in (BLOCK, padded_lines, ["same"] * 40):
        chunks = split_into_chunks(text_lines)
        assert b"".join(chunks).decode() == "\n".join([*text_lines, ""])
        assert all(
            sum(bool(line.strip()) for line in chunk.split(b"\n")) >= 2
            for chunk in chunks
        )
    assert split_into_chunks(["", "only one line", " "]) == []


def test_chunk_boundaries_are_shift_resistant():
    inner_chunks = set(split_into_chunks(BLOCK)[2:-1])
    assert len(inner_chunks) > 4
    for shift in range(12):
        assert inner_chunks <= set(
            split_into_chunks(
                [*generate_lines(shift, shift), *BLOCK, *generate_lines("after", 3)]
            )
        )


@pytest.mark.parametrize(
    ("hash_bits", "broadcast_bytes"), [(63, 1 << 24), (2, 1 << 24), (63, 2000)]
)
def test_matches_brute_force_despite_hash_collisions(spark, hash_bits, broadcast_bytes):
    rng = random.Random(0)

    def generate_document(seed):
        block = rng.choice([BLOCK, BLOCK[5:20], [], BLOCK + BLOCK])
        suffix = rng.choice(["", "\n", "\n\n"])
        return (
            "\n".join(
                [
                    *generate_lines(seed, rng.randrange(4)),
                    *block,
                    *generate_lines(-seed, rng.randrange(3)),
                ]
            )
            + suffix
        )

    rows = [row[:2] for row in build_edge_case_rows()] + [
        (doc_id, generate_document(doc_id)) for doc_id in range(100, 150)
    ]
    rows += [
        rows[-1],
        (None, "\n".join(BLOCK)),
        (60, "\n".join(generate_lines(60, 9))),
        (60, "\n".join(generate_lines(60, 9))),
    ]
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        actual = remove_duplicate_chunks(
            with_colliding_columns(create_documents_df(spark, rows)),
            Chunker(hash_bits=hash_bits),
        ).collect()
    assert sorted(
        ((row.doc_id, row.text) for row in actual), key=nulls_last
    ) == reference_deduplicate(rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in actual
    )
    assert_colliding_columns_preserved(actual)
    remaining_lines = [line for row in actual for line in (row.text or "").split("\n")]
    assert set(remaining_lines) == {
        line for _, text in rows for line in (text or "").split("\n")
    }
    # Chunks at the boundary of a duplicate block also contain surrounding lines, so they are retained.
    assert sum(map(remaining_lines.count, BLOCK)) < 0.2 * sum(
        (text or "").count(line) for _, text in rows for line in BLOCK
    )


def test_keeps_shared_block_once_for_documents_with_same_id(spark):
    rows = [(7, "\n".join([*BLOCK, *generate_lines(seed, 4)])) for seed in "ab"]
    actual = remove_duplicate_chunks(
        with_colliding_columns(create_documents_df(spark, rows), "removed"), report=True
    ).collect()
    assert sorted((BLOCK[0] in row.text, bool(row.removed)) for row in actual) == [
        (False, True),
        (True, False),
    ]


@pytest.mark.parametrize("hash_bits", [63, 1])
def test_removes_duplicate_paragraph_regardless_of_context(spark, hash_bits):
    paragraph = generate_text("paragraph", 51)
    sentence = generate_text("sentence", 50)
    context_lines = {
        doc_id: [*generate_lines(doc_id, 3), sentence, *generate_lines(-doc_id, 3)]
        for doc_id in range(1, 8)
    } | {8: []}
    texts = {
        doc_id: "\n".join([*lines[:doc_id], paragraph, *lines[doc_id:]])
        for doc_id, lines in context_lines.items()
    }
    texts[2] = f"{paragraph}\n{texts[2]}"
    expected = {doc_id: "\n".join(lines) for doc_id, lines in context_lines.items()} | {
        1: texts[1],
        9: "",
    }
    docs_df = create_documents_df(spark, [*texts.items(), (9, texts[1])])
    actual = {
        row.doc_id: row
        for row in remove_duplicate_chunks(
            docs_df, Chunker(hash_bits=hash_bits), True
        ).collect()
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert actual[9].removed == [(0, len(texts[1].encode()))]


@pytest.mark.parametrize("hash_bits", [63, 1])
def test_removes_entire_duplicate_multiline_passage(spark, hash_bits):
    word_count_cases = [
        (26, 25),
        (50, 1),
        (18, 19, 18),
        (30, 30, 5),
        (2, 60, 3),
        (14, 13, 14, 13),
        (20, 0, 20, 20, 1),
        (9,) * 6,
    ]
    texts, expected = [], []
    for word_counts in word_count_cases:
        passage = [
            generate_text((word_counts, i), n_words)
            for i, n_words in enumerate(word_counts)
        ]
        for copy_index in range(6):
            prefix = generate_lines(
                (word_counts, copy_index, "before"), (copy_index + 1) % 4
            )
            suffix = generate_lines((word_counts, copy_index, "after"), copy_index % 3)
            texts.append("\n".join([*prefix, *passage, *suffix]))
            expected.append("\n".join([*prefix, *suffix]) if copy_index else texts[-1])
    result_df = remove_duplicate_chunks(
        create_documents_df(spark, enumerate(texts)), Chunker(hash_bits=hash_bits)
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected


def test_keeps_first_occurrence_of_duplicates_within_document(spark):
    short_block = [generate_text(("cycle", i), 20) for i in range(3)]
    long_block = generate_lines("long", 1500)
    result_df = remove_duplicate_chunks(
        create_documents_df(
            spark, [(1, "\n".join(short_block * 9)), (2, "\n".join(long_block * 2))]
        )
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "\n".join(short_block),
        2: "\n".join(long_block),
    }


def test_paragraph_candidates_can_be_disabled():
    text = "\n".join([generate_text("paragraph", 200), *BLOCK]).encode()
    assert (
        Chunker(paragraph_words=None).candidates(text)
        == Chunker().chunks(text)
        != Chunker().candidates(text)
    )


def test_query_reports_removed_spans(spark, medium_dir):
    original_texts = dict(
        read_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    actual = collect_sorted(deduplicated_lines(spark, medium_dir))
    assert [row[:2] for row in actual] == reference_deduplicate(
        list(original_texts.items())
    )
    assert any(n_chunks for _, _, n_chunks, _, _ in actual)
    for doc_id, text, n_chunks, n_bytes, spans in actual:
        data = bytearray(original_texts[doc_id].encode())
        for start, end in reversed(spans):
            del data[start:end]
        assert data.decode() in (text, text + "\n")
        assert (n_chunks, n_bytes) == (
            len(spans),
            len(original_texts[doc_id].encode()) - len(data),
        )
