"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from crossgrain import cli
from crossgrain.queries import QUERIES
from crossgrain.sources.sinks import read_report
from tests.helpers import collect_sorted, get_sample_folder, write_text_files


@pytest.fixture
def job_file(spark, tmp_path):
    write_text_files(
        tmp_path,
        {
            "in/a.txt": "1:\n9,3,2021-05-06\n10,3,2021-05-06\n",
            "titles.txt": "1,2001,Only One\n",
            "job.conf": f"""
                # Settings
                R=2
                M = 1
                user_count=1

                files={tmp_path}/in
                titles={tmp_path}/titles.txt
                consolidated={tmp_path}/ratings
                quarantine={tmp_path}/bad lines
                output={tmp_path}/report
            """,
        },
    )
    return f"@{tmp_path}/job.conf"


@pytest.mark.parametrize(
    ("flags", "users"), [([], [9]), (["--legacy-rules"], [10]), (["-U", "2"], [9, 10])]
)
def test_flags_are_read_from_config_file_and_can_be_overridden(
    spark, tmp_path, job_file, flags, users
):
    cli.main(["report-from-files", job_file, *flags])
    report_df = read_report(spark, str(tmp_path / "report"))
    assert collect_sorted(report_df.select("user_id", "title")) == [
        (user_id, "Only One") for user_id in users
    ]


@pytest.mark.parametrize(
    ("flags", "message"),
    [
        (["-M", "0"], "must be at least 1"),
        (["-U", "-1"], "must be at least 1"),
        (["--titles", "/nowhere/titles.txt"], "input is missing"),
    ],
)
def test_invalid_arguments_exit_without_writing_output(
    tmp_path, job_file, capsys, flags, message
):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["report-from-files", job_file, *flags])
    assert message in capsys.readouterr().err
    assert {path.name for path in tmp_path.iterdir()} == {
        "in",
        "titles.txt",
        "job.conf",
    }


def test_logs_loaded_and_quarantined_counts(job_file, caplog):
    cli.main(["report-from-files", job_file])
    assert "Loaded 2 ratings" in caplog.text
    assert "Set 0 lines aside" in caplog.text


def test_model_hyperparameters_are_exposed_as_flags(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["fit-tastes", "--ratings", "in", "--output", "out", "--noise", "-0.5"]
        )
    assert "noise must be positive" in capsys.readouterr().err


def test_saves_query_result(spark, tmp_path):
    data_dir = get_sample_folder("sf0.001")
    output_path = str(tmp_path / "top")
    cli.main(
        [
            "query",
            "top_movies",
            "--data-dir",
            data_dir,
            "-M",
            "3",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_path).select("position")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_stream_processes_available_files_and_prints_result(tmp_path, job_file, capsys):
    path_args = ["--files", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    cli.main(["stream-files", *path_args, "--files-per-batch", "1"])
    assert capsys.readouterr().out.count("a.txt") == 2


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in [
        *([job] for job in cli.JOBS),
        *(["query", name] for name in QUERIES),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "--save" in capsys.readouterr().out


def test_readme_lists_every_job_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in (*cli.JOBS, *QUERIES) if f"`{name}`" not in readme] == []
