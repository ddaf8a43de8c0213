import json

import pytest

from stockcast.cli import main
from stockcast.model.registry import ModelRegistry
from stockcast.operators.features import derive_features
from stockcast.operators.splits import is_pending, is_training
from stockcast.plans import features_sql, inputs_sql, publishing_sql, streams_sql
from stockcast.plans.index import QUERIES
from stockcast.schemas import INPUT_NAMES
from stockcast.sources.keyed import read_stored_table
from tests.comparison import assert_same_rows, run_sql


def run_cli(command):
    return main(command.split())


def test_train_then_forecast_and_serve(spark, small, small_dir, tmp_path):
    config_path = tmp_path / "inputs.json"
    model_args = f"--registry {tmp_path}/models --model trial"
    config_path.write_text(
        json.dumps(
            {
                name: {"location": f"{small_dir}/{name}.parquet"}
                for name in INPUT_NAMES[1:]
            }
        )
    )
    small.read("distributor").createOrReplaceTempView("ledger_view")

    assert (
        run_cli(
            f"train --config {config_path} --distributor table:ledger_view --feed1-fraction 0.5 {model_args} --trees 1"
        )
        == 0
    )
    training_df = derive_features(small.with_fractions(feed1=0.5).inputs()).filter(
        is_training()
    )
    assert (
        ModelRegistry(spark, f"{tmp_path}/models").describe("trial")["n_training"]
        == training_df.count()
    )

    assert (
        run_cli(
            f"forecast --data {small_dir} {model_args} --version 1 --target {tmp_path}/out"
        )
        == 0
    )
    pending_df = derive_features(small.inputs()).filter(is_pending())
    assert read_stored_table(spark, f"{tmp_path}/out").count() == pending_df.count()

    small.read("scoring_requests").write.parquet(f"{tmp_path}/inbox")
    assert (
        run_cli(
            f"serve {model_args} --inbox {tmp_path}/inbox --job-folder {tmp_path}/job --once"
        )
        == 0
    )
    assert (
        read_stored_table(spark, f"{tmp_path}/job/responses").count()
        == small.read("scoring_requests").count()
    )


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        (
            "write-back --rejects {folder}/rejects",
            "target",
            publishing_sql.PUBLISH_RESPONSES,
        ),
        ("load-uploads feed", "target/rows", inputs_sql.LOAD_FEED_FILES),
        ("merge-updates", "target", inputs_sql.MERGE_DISTRIBUTOR_UPDATES),
        ("refresh-features", "target", features_sql.REFRESH_FEATURES),
    ],
    ids=["write-back", "load-uploads", "merge-updates", "refresh-features"],
)
def test_batch_command_populates_target_table(
    spark, small_dir, tmp_path, command, table, sql
):
    assert (
        run_cli(
            f"{command.format(folder=tmp_path)} --data {small_dir} --target {tmp_path}/target"
        )
        == 0
    )
    assert_same_rows(
        read_stored_table(spark, f"{tmp_path}/{table}"), run_sql(sql, small_dir)
    )


def test_track_command_handles_out_of_order_files(spark, small, small_dir, tmp_path):
    small.read("distributor_updates").repartition(2).write.parquet(f"{tmp_path}/inbox")
    stream_args = (
        f"--inbox {tmp_path}/inbox --job-folder {tmp_path}/job --batch-files 1 --once"
    )
    assert run_cli(f"track pending-cells --data {small_dir} {stream_args}") == 0
    expected = run_sql(streams_sql.STREAM_PENDING_CELLS, small_dir)
    assert_same_rows(read_stored_table(spark, f"{tmp_path}/job/pending"), expected)


def test_lists_and_runs_builtin_queries(spark, small_dir, tmp_path, capsys):
    assert run_cli("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        run_cli(f"run limit_preview --data {small_dir} --output {tmp_path}/preview")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 10


def test_error_prints_message_and_returns_nonzero_exit_code(
    spark, small_dir, tmp_path, capsys
):
    assert (
        run_cli(
            f"forecast --data {small_dir} --registry {tmp_path} --version 3 --target {tmp_path}/out"
        )
        == 1
    )
    assert "error: no model named 'demand'" in capsys.readouterr().err
