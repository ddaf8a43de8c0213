from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stockcast.llm.queries import PACKING_TOKENIZER
from stockcast.llm.tokenising import pack_ids
from stockcast.llm.workers import resolve_tokenizer_path
from stockcast.runtime import stage_to_parquet
from tests.llm.corpus import (
    create_documents_df,
    generate_lines,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

BOILERPLATE_LINES = generate_lines("notice", 24)

# The token below is a fake credential for testing.
INJECTED_TEXTS = {
    100: "\n".join(generate_lines("clean", 10)),
    101: "buy now " * 100,
    102: "\n".join([*generate_lines(102, 20), *BOILERPLATE_LINES]),
    103: "\n".join([*generate_lines(103, 17), *BOILERPLATE_LINES]),
    104: generate_text("copied", 4000),
    105: generate_text("copied", 4000) + " again",
    106: f'{generate_text(106)} token = "9f3c1b7a5e2d4086bc71aa03de55" {generate_text(107)}',
}


@pytest.fixture(scope="module")
def results(spark):
    """Run the stages in order and return the input followed by each stage's output."""
    tables = [
        with_colliding_columns(
            create_documents_df(
                spark,
                [
                    *((*row[:2], None) for row in build_edge_case_rows()),
                    *INJECTED_TEXTS.items(),
                ],
            )
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(stage_to_parquet(stage(spark, tables[-1], ""), name))
    return tables


def planted_texts(docs):
    return dict(docs.filter("doc_id >= 100").select("doc_id", "text").collect())


def test_each_stage_applies_its_transformation(results):
    filtered, trimmed, deduplicated, masked = map(planted_texts, results[1:-1])
    assert filtered == {
        doc_id: text for doc_id, text in INJECTED_TEXTS.items() if doc_id != 101
    }
    assert BOILERPLATE_LINES[-1] not in trimmed[103] and trimmed[103].startswith(
        "\n".join(generate_lines(103, 17))
    )
    assert trimmed == filtered | {103: trimmed[103]}
    assert deduplicated == {
        doc_id: text for doc_id, text in trimmed.items() if doc_id != 105
    }
    assert masked == deduplicated | {
        106: f'{generate_text(106)} token = "<SECRET>" {generate_text(107)}'
    }
    assert all(table.dtypes == results[0].dtypes for table in results[1:-1])


def test_all_retained_documents_are_packed(results):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    ids_by_doc = defaultdict(bytes)
    for piece in results[-1].orderBy("sequence_id", "offset").collect():
        ids_by_doc[piece.doc_id] += piece.ids
    assert set(ids_by_doc) == {row.doc_id for row in results[-2].collect()}
    for doc_id, text in planted_texts(results[-2]).items():
        assert ids_by_doc[doc_id] == pack_ids([*tokenizer.encode(text).ids, 1])


def test_run_on_an_empty_table(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.count() == 0 and "sequence_id" in pieces_df.columns


def test_resume_reruns_only_incomplete_stages(spark, tmp_path, monkeypatch):
    stage_calls = []

    def filter_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 1")

    def fail_once_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return docs.filter(
            f"assert_true(doc_id < 3 OR {stage_calls.count('second') > 1}, 'stopped') IS NULL"
        )

    def run_and_collect_ids():
        output_df = corpus_pipeline.run_resumably(
            spark, str(tmp_path), str(tmp_path / "run")
        )
        return sorted(row.doc_id for row in output_df.collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    corpus_path = str(tmp_path / "documents.parquet")
    with_colliding_columns(
        create_documents_df(spark, [(1, "a"), (2, None), (3, "")])
    ).write.parquet(corpus_path)
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [2, 3]
    assert stage_calls == ["first", "second", "second"]
    with_colliding_columns(create_documents_df(spark, [(4, "new")])).write.parquet(
        corpus_path, "append"
    )
    assert run_and_collect_ids() == [2, 3, 4]
