"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from ludomart.cli import main
from ludomart.plans.directory import discover_jobs
from ludomart.plans.places import open_warehouse
from tests.builders import write_data_folder, make_page, write_rows
from tests.comparing import collect_rows


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    pages = [
        make_page(1, number, [{"id": number}], has_next=True, entity="tags")
        for number in range(1, 23)
    ]
    return write_data_folder(tmp_path / "data", lookup_pages=pages)


def test_run_accepts_job_parameters_as_options(spark, data_dir, tmp_path, capsys):
    ingest_args = ["run", "ingest_tags", "--data", data_dir, "--target", str(tmp_path)]
    main(
        [
            *ingest_args,
            "--max-pages",
            "2",
            "--output",
            f"{tmp_path}/two",
            "--format",
            "csv",
        ]
    )
    assert collect_rows(spark.read.csv(f"{tmp_path}/two", header=True), "tag_id") == [
        ("1",),
        ("2",),
    ]
    main([*ingest_args, "--max-pages", "none", "--output", f"{tmp_path}/all"])
    assert spark.read.parquet(f"{tmp_path}/all").count() == 22

    main(["maintain", "--compact", f"{tmp_path}/store/tags"])
    assert len(capsys.readouterr().out.split()) == 4


def test_follow_replicate_and_build_populate_marts(spark, tmp_path):
    inbox = tmp_path / "inbox"
    target_args = ["--target", str(tmp_path)]
    write_rows(
        inbox / "game_pages.parquet/a",
        "game_pages",
        [make_page(1, 1, [{"id": 1, "genres": [{"id": 4}]}])],
    )
    write_rows(
        inbox / "lookup_pages.parquet/a",
        "lookup_pages",
        [make_page(1, 1, [{"id": 4}], entity="genres")],
    )
    for stream in ("games", "lookups"):
        main(["follow", stream, "--inbox", str(inbox), *target_args])
    main(["replicate", *target_args])
    main(["build", *target_args])
    assert collect_rows(
        open_warehouse(spark, str(tmp_path)).read("marts", "games_by_genre")
    ) == [(4, None, 1, None)]


def test_late_arriving_tag_links_to_previously_streamed_game(spark, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse = open_warehouse(spark, str(tmp_path))
    write_rows(
        inbox / "game_pages.parquet/a",
        "game_pages",
        [make_page(1, 1, [{"id": 1, "tags": [{"id": 4}]}])],
    )
    for name, pages in {
        "a": [],
        "b": [make_page(2, 1, [{"id": 4}], entity="tags")],
    }.items():
        write_rows(inbox / "lookup_pages.parquet" / name, "lookup_pages", pages)
        main(
            [
                "follow",
                "pages_to_marts",
                "--inbox",
                str(inbox),
                "--target",
                str(tmp_path),
                "--max-pages",
                "none",
            ]
        )
        assert collect_rows(warehouse.read("marts", "bridge_games_tags"), "tag_id") == [
            (4,)
        ] * len(pages)


def test_run_prints_result_when_output_is_omitted(data_dir, capsys):
    main(
        [
            "run",
            "release_day_gaps",
            "--data",
            data_dir,
            "--first-day",
            "2030-01-01",
            "--last-day",
            "2030-01-05",
        ]
    )
    assert "|2030-01-01|2030-01-05|" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_rejects_invalid_date(data_dir):
    with pytest.raises(SystemExit):
        main(["run", "backfill_games", "--data", data_dir, "--first-day", "2030-02-30"])
