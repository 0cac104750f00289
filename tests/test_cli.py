from pathlib import Path

import pytest

from tests.compare import rows
from tracklode.cli import main
from tracklode.plans import jobs, reports
from tracklode.sources.landing import Landing
from tracklode.sources.store import Dataset


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(jobs())


def test_run_command_accepts_parameters_and_writes_output(spark, odd, tmp_path):
    output_path = str(tmp_path / "result")
    path_args = ["--data", str(odd), "--store", str(tmp_path), "--output", output_path]
    main(["run", "top_artists_report", "--set", "count=2", *path_args])
    assert (
        rows(spark.read.parquet(output_path))
        == rows(reports.top_artists_report(spark, str(odd)))[:2]
    )
    assert (tmp_path / "top_artists_report").is_dir()


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["mistyped"], "there is no job"),
        (["artist_stats", "--store", "somewhere"], "takes no store_dir"),
        (["trending_tracks", "--set", "count=many"], "cannot read 'many'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("command", ["load", "follow"])
def test_loaded_pages_can_be_queried(spark, odd, tmp_path, capsys, command):
    dataset = Dataset(spark, odd)
    landing = Landing(spark, tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    landing.write("all", dataset.search_pages, dataset.track_pages)
    landing.seal("all")
    main(
        [
            command,
            "--landing",
            str(landing.location),
            "--store",
            store_dir,
            "--extended",
        ]
    )
    main(
        [
            "sql",
            "SELECT max(artist_id) FROM tracks JOIN playlist_tracks USING (track_id)",
            "--data",
            store_dir,
        ]
    )
    assert "ar9" in capsys.readouterr().out


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"`{name}`" not in documentation] == []
