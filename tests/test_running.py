"""Tests for the CLI and checkpoint directory resolution."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from rainledger import cli
from rainledger.workspace import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from tests.building import (
    WEATHER_HEADER,
    make_weather_line,
    write_files,
    read_output_lines,
)


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["no-such-job"],
        ["write-district-monthly-report", "a", "b"],
        ["hot-spells", "a", "b"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert "usage: rainledger" in capsys.readouterr().err


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.commands())


def test_options_are_typed_and_keep_their_defaults():
    args = cli.build_parser().parse_args(["hot-spells", "data", "--threshold", "32.5"])
    assert (args.threshold, args.min_days) == (32.5, 3)


def test_report_command_writes_output_and_fails_on_rerun(spark, tmp_path, capsys):
    line = make_weather_line(1, "1/2/2020", precipitation_hours=3)
    weather_dir = write_files(tmp_path / "in", {"a.csv": [WEATHER_HEADER, line]})
    command = ["write-wettest-month-report", weather_dir, str(tmp_path / "out")]
    cli.main([*command, "--save", str(tmp_path / "saved")])
    assert len(read_output_lines(tmp_path / "out")) == 1
    assert spark.read.parquet(str(tmp_path / "saved")).first()[:3] == (2020, 1, 3.0)

    with pytest.raises(SystemExit) as exc_info:
        cli.main(command)
    assert exc_info.value.code == 1
    assert "exists already" in capsys.readouterr().err


def make_stub_session(master: str, **conf: str) -> SimpleNamespace:
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", **{CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_stub_session(master))


def test_local_mode_sets_default_checkpoint_dir():
    session = make_stub_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
