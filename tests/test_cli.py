"""Tests for the CLI, run on the shared test SparkSession."""

from __future__ import annotations

import inspect
import shutil
from pathlib import Path

import pytest

from leadvalue.cli import main
from leadvalue.jobs import JOBS
from leadvalue.models.run_log import RunLog
from leadvalue.sources import load_table, save_table
from leadvalue.streaming.feeds import LABELS
from leadvalue.streaming.jobs import STREAMS


def test_list_shows_every_job_with_summary(capsys):
    main(["list"])
    summaries = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert summaries.keys() == {*JOBS, *STREAMS} and all(
        summary.endswith(".") for summary in summaries.values()
    )
    for job in JOBS.values():
        assert list(inspect.signature(job).parameters)[:3] == [
            "spark",
            "data_dir",
            "settings",
        ]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_cli_arguments_override_config_file(spark, tiny_dir, tmp_path):
    config_path = tmp_path / "settings.toml"
    result_path = f"{tmp_path}/sides.csv"
    config_path.write_text(
        f'test_share = 0.1\ntable_paths.synthetic_sales = "{tiny_dir}/synthetic_sales.parquet"'
    )
    main(
        [
            "run",
            "random_split",
            "--config",
            str(config_path),
            "--set",
            "test_share=0.4",
            "--result",
            result_path,
        ]
    )
    split_df = load_table(spark, result_path)
    assert split_df.filter("split = 'test'").count() == pytest.approx(
        0.4 * split_df.count(), abs=1
    )


def test_rejects_unknown_setting():
    with pytest.raises(SystemExit, match="Unknown settings: test_ratio"):
        main(["run", "random_split", "--set", "test_ratio=0.4"])


def test_train_accepts_arbitrary_table(spark, tmp_path, capsys):
    df = spark.range(400).selectExpr(
        "id % 7 AS age", "id AS post_raw_duration", "100 * (id % 7) AS `Net worth`"
    )
    save_table(df, f"{tmp_path}/rows.csv")
    param_args = ["--param", "trees=2", "--param", "depth=7", "--param", "loss=squared"]
    main(
        [
            "train",
            f"{tmp_path}/rows.csv",
            "--target",
            "Net worth",
            "--output",
            str(tmp_path),
            *param_args,
        ]
    )
    (run,) = RunLog(spark, f"{tmp_path}/run_log").read().collect()
    assert (
        run.params["depth"],
        run.metrics["n_features_test"],
        run.metrics["r2_test"],
    ) == ("7", 1, pytest.approx(1))
    assert "prediction" in capsys.readouterr().out


def test_stream_ingests_available_files_and_stops(spark, tiny_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{tiny_dir}/ltv_labels.parquet", tmp_path / "inbox" / "labels.parquet"
    )
    main(
        ["stream", "labels", "--inbox", f"{tmp_path}/inbox", "--output", str(tmp_path)]
    )
    assert (
        LABELS.read(spark, f"{tmp_path}/labels").count()
        == JOBS["label_table"](spark, tiny_dir).count()
    )
