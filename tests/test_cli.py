"""Tests for the CLI and checkpoint directory handling."""

import inspect
import json
from datetime import date
from types import SimpleNamespace

import pytest

from ledgerwatch import cli
from ledgerwatch.fraud.model import ForestSettings
from ledgerwatch.jobs import get_all_jobs
from ledgerwatch.plans import examples
from ledgerwatch.sources.workspace import materialize, get_checkpoint_dir
from tests.support import list_data_files


def _parse_job_arguments(*argv):
    return cli.get_job_kwargs(cli.build_parser().parse_args(argv))


def test_jobs_accept_spark_and_data_dir_and_help_lists_non_example_jobs():
    for job in get_all_jobs().values():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    help_text = cli.build_parser().format_help()
    for name, job in get_all_jobs().items():
        assert (name in help_text) == (job.__module__ != examples.__name__)


def test_options_are_parsed_to_parameter_types():
    job_kwargs = _parse_job_arguments(
        "score_new_transactions",
        "data",
        "--first-day",
        "2025-01-01",
        "--forest-trees",
        "7",
    )
    assert job_kwargs["first_day"] == date(2025, 1, 1)
    assert job_kwargs["forest"] == ForestSettings(trees=7)
    assert job_kwargs["model_dir"] is None
    assert _parse_job_arguments("predictions_top", "data") == {
        "limit": 50,
        "suspicious_only": None,
    }
    assert (
        _parse_job_arguments("predictions_top", "data", "--no-suspicious-only")[
            "suspicious_only"
        ]
        is False
    )


def test_required_secret_can_be_read_from_file(tmp_path):
    with pytest.raises(SystemExit):
        _parse_job_arguments("export_pseudonymized", "data")
    # Dummy secret for this test only.
    (tmp_path / "arguments").write_text("--secret\nmade up\n")
    assert (
        _parse_job_arguments("export_pseudonymized", "data", f"@{tmp_path}/arguments")[
            "secret"
        ]
        == "made up"
    )


def test_result_is_printed_or_saved(spark, odd_dir, tmp_path, capsys):
    command = ["list_transactions", odd_dir, "--state", "reversed"]
    cli.main(command)
    assert "REVERSED" in capsys.readouterr().out
    cli.main([*command, "--save", str(tmp_path / "page"), "--save-format", "json"])
    (output_file,) = list_data_files(tmp_path)
    assert json.loads(output_file.read_text())["event_id"] == "reversed"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(checkpoint_dir in file for file in files)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
