import json
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from eventatlas import cli
from tests.support.rows import run_sql_definition, read_rows, write_rows


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys, monkeypatch):
    """Return a CLI runner that expands IN/ to the edge-case data directory and OUT to a temp directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command):
        cli.main(
            shlex.split(
                command.replace("IN/", f"{odd_dir}/").replace("OUT", str(tmp_path))
            )
        )
        return json.loads(capsys.readouterr().out)

    return run_command


FEED_ARGS = "--source IN/news_events.parquet --run-date 2026-06-11"
BOUNDARY_ARGS = "--boundaries IN/district_boundaries.parquet"


def test_pipeline_runs_as_individual_commands(run, odd_dir, tmp_path):
    assert run(f"validate {FEED_ARGS} --output OUT")["quarantined"] > 0
    assert run(f"sample {FEED_ARGS}")["row_count"] > 0
    run(f"extract {FEED_ARGS} --output OUT")
    run(f"clean --raw OUT/raw_events {BOUNDARY_ARGS} --output OUT --box -11 6 95 141")
    index_result = run("index --events OUT/clean_events --output OUT")
    assert index_result["row_count"] == len(
        run_sql_definition(odd_dir, "source_to_weekly_index")
    )
    assert (
        run("trend --weekly OUT/weekly_province.csv --output OUT")["weeks"]
        == index_result["weeks"]
    )
    matrix_result = run("matrix --events OUT/clean_events --output OUT")
    assert len(matrix_result["provinces"]) == index_result["provinces"]
    event_args = "--events OUT/clean_events --output OUT/web"
    run(f"prepare {event_args} --weekly OUT/weekly_province.csv {BOUNDARY_ARGS}")
    publish_result = run(
        f"publish {event_args} --summaries OUT/web --lookups --palette red blue"
    )
    assert len(publish_result["documents"]) == 16
    datasets = json.loads(
        (tmp_path / "web" / "province_datasets.json").read_text("utf-8")
    )
    assert [dataset["borderColor"] for dataset in datasets[:3]] == [
        "red",
        "blue",
        "red",
    ]
    assert list(
        run(f"refresh {FEED_ARGS} {BOUNDARY_ARGS} --output OUT --only extract")
    ) == ["extract"]


def test_update_commands_read_upstream_tables(run, odd_dir):
    assert run(f"update-raw {FEED_ARGS} --table OUT/raw --arrived-before 2030-01-01")[
        "months"
    ]
    run(f"update-clean --raw OUT/raw {BOUNDARY_ARGS} --table OUT/clean")
    assert run("update-index --events OUT/clean --table OUT/index --batch first") == {
        "version": 1
    }
    index_result = run("index --events OUT/clean --output OUT")
    assert index_result["row_count"] == len(
        run_sql_definition(odd_dir, "source_to_weekly_index")
    )


def test_boundary_commands(run):
    archive_args = "--archives IN/boundary_archives.parquet"
    assert run(f"ingest-boundaries {archive_args} --output OUT") == {
        "records": 4,
        "rejected": 1,
    }
    assert run(f"export-boundaries {archive_args} --output OUT") == {
        "maps": 2,
        "rejected": 1,
    }
    assert run(f"update-boundaries {archive_args} --table OUT/now")["rejected"] == {
        "unreadable": 1
    }

    run(f"extract {FEED_ARGS} --output OUT")
    clean_result = run(
        "clean --raw OUT/raw_events --boundaries OUT/now --output OUT --box 9 12 9 12"
    )
    assert clean_result["matched"] > 0 and clean_result["unmatched"] > 0


def test_stream_and_query_commands(run, odd_dir, tmp_path):
    write_rows(
        tmp_path / "in" / "1.parquet", "news_events", read_rows(odd_dir, "news_events")
    )
    assert run(f"stream clean --arrivals OUT/in --table OUT/live {BOUNDARY_ARGS}") == {
        "last_batch": 0
    }
    assert run("query null_counts --data IN/ --output OUT") == {"row_count": 14}


def test_spatial_query_runs_as_first_query_in_new_process(odd_dir, tmp_path):
    """Plans can depend on the IDs assigned to a session's first columns; a shared session masks this."""
    query_args = [
        "query",
        "nearest_district_for_unmatched",
        "--data",
        odd_dir,
        "--output",
        tmp_path,
    ]
    result = subprocess.run(
        [sys.executable, "-m", "eventatlas", *query_args],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert json.loads(result.stdout)["row_count"] > 0
