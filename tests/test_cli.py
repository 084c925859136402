"""End-to-end CLI tests, from input files to reports."""

import json
from operator import attrgetter
from pathlib import Path

import pytest

from jobtide import cli
from jobtide.streaming import tracking
from tests.made_up import (
    BOARD_URL,
    make_capture,
    make_detail_page,
    listing,
    make_modern_card,
    make_record,
    write_input,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Write inputs to a temp directory and provide a CLI runner returning (exit status, output)."""
    pages = [
        make_capture(
            "/a?page=1",
            make_modern_card("one", tags=["$90k"]) + make_modern_card("two"),
        ),
        *(
            make_capture(f"/remote-jobs/{slug}", make_detail_page("Go and Rust"))
            for slug in ("one", "two")
        ),
    ]
    write_input(tmp_path / "captures/0.parquet", "captures", pages)
    undated_records = [
        make_record(1, 1, "undated", category="web", description_raw="Go")
    ]
    write_input(tmp_path / "batches/0.parquet", "listing_batches", undated_records)
    write_input(tmp_path / "listings/0.parquet", "raw_listings", [listing("stored")])
    (tmp_path / "sources.json").write_text(
        '{"category": "web", "crawl_order": 1, "paths": ["/a"]}'
    )
    (tmp_path / "skills.csv").write_text("skill,category\nGo,language\nRust,language\n")
    monkeypatch.setenv("JOBTIDE_WAREHOUSE", str(tmp_path / "warehouse"))
    monkeypatch.setenv("JOBTIDE_BASE_URL", BOARD_URL)
    monkeypatch.delenv("JOBTIDE_JDBC_URL", raising=False)

    def run_command(command, *extra_args):
        status = cli.main(
            [arg.replace("./", f"{tmp_path}/") for arg in command.split()]
            + [*extra_args]
        )
        output = capsys.readouterr().out
        return status, json.loads(output) if output.startswith("{") else output

    return run_command


REFRESH_COMMAND = (
    "refresh --captures ./captures --sources ./sources.json --dictionary ./skills.csv"
)


def test_warehouse_lifecycle_end_to_end(run):
    status, report = run(REFRESH_COMMAND)
    assert status == 0 and report["ingest"]["loaded"] == {"web": 2}
    assert run("dashboard --to 2025-07-07 --output ./reports")[1]["ranked_pairs"] == 1
    _, filtered_report = run(
        "dashboard --to 2025-07-07 --output ./reports --skills Go --min-pairs 3"
    )
    assert (filtered_report["trend_series"], filtered_report["heat_map"]) == (1, 0)
    assert (
        "90000.00"
        in run("sql --param n=Go", "SELECT * FROM skill_salary WHERE skill = :n")[1]
    )

    assert run("load --batches ./batches/*.parquet")[1]["applied_records"] == 1
    assert run("refresh-trends")[0] == 0
    status, report = run("test")
    assert status == 3 and sum(not check["passed"] for check in report["checks"]) == 1
    assert "NULL" in run("show weekly_trends")[1]

    assert run("backfill --captures ./captures")[1] == {"incomplete": 1, "updated": 1}
    assert run("compact")[1]["superseded"]
    assert run("archive --today 2030-01-01")[1] == {"archived": 3}


def test_stream_processes_available_input_and_exits(run):
    assert run("seed --dictionary ./skills.csv")[1] == {"rows": 2, "bad_lines": 0}
    assert run("stream-trends --inbox ./batches")[0] == 0
    assert "Go" in run("show weekly_trends")[1]


def test_imports_listings_and_builds_single_mart_in_target(run, tmp_path):
    assert run("import --listings ./listings") == (0, {"passed": True, "problems": {}})
    write_input(tmp_path / "listings/1.parquet", "raw_listings", [listing("stored")])
    failure_report = {"passed": False, "problems": {"repeated_id": 2}}
    assert run("import --listings ./listings") == (3, failure_report)
    assert run("load --new-only --batches ./batches")[1]["listings_written"] == 1
    run("seed --dictionary ./skills.csv")
    assert run("build --mart skill_frequency --target ./trial")[0] == 0
    assert [mart_dir.name for mart_dir in (tmp_path / "trial/marts").iterdir()] == [
        "skill_frequency"
    ]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("stream-load --inbox ./batches", attrgetter("listings"), 1),
        (
            "stream-ingest --inbox ./captures --sources ./sources.json --listings ./listings",
            attrgetter("listings"),
            3,
        ),
        ("stream-mentions --inbox ./batches", tracking.mention_log, 1),
        ("stream-sightings --inbox ./batches", tracking.sightings_table, 1),
        ("stream-volume --inbox ./batches", tracking.category_volume_table, 1),
        ("stream-block-rate --inbox ./captures", tracking.block_rate_table, 1),
    ],
)
def test_each_stream_populates_its_sink_table(run, warehouse, command, table, rows):
    run("seed --dictionary ./skills.csv")
    assert run(command)[0] == 0
    assert table(warehouse).read().count() == rows


def test_seed_loads_example_dictionary(run):
    dictionary_path = Path(__file__).parents[1] / "examples" / "skills.csv"
    status, report = run("seed --dictionary", str(dictionary_path))
    assert status == 0 and report["rows"] > 20 and report["bad_lines"] == 0


def test_saved_pages_reports_page_layout(run, tmp_path):
    (tmp_path / "page.html").write_text(make_modern_card("one"))
    assert "modern" in run("saved-pages --folder ./")[1]


def test_predefined_query_prints_or_writes_results(spark, run, odd_data, tmp_path):
    assert "coverage_pct" in run(f"query marts.salary_coverage --data {odd_data}")[1]
    run(f"query marts.salary_coverage --data {odd_data} --output ./coverage")
    assert spark.read.parquet(str(tmp_path / "coverage")).count() == 1


@pytest.mark.parametrize(
    "command",
    [
        REFRESH_COMMAND.replace("skills.csv", "missing.csv"),
        f"{REFRESH_COMMAND} --max-pages 0",
        "dashboard --from 2025-02-01 --to 2025-01-01 --output ./reports",
        "load --batches ./captures",
        "seed --dictionary ./sources.json",
        "build",
        "database",
        "database-load --batches ./batches",
        "database-dashboard --output ./reports",
        "query marts.nothing --data ./captures",
    ],
)
def test_invalid_setting_fails_before_writing(run, tmp_path, command):
    assert run(command)[0] == 2
    assert not (tmp_path / "warehouse").exists()


def test_missing_setting_fails_before_spark_starts(run, monkeypatch):
    monkeypatch.delenv("JOBTIDE_BASE_URL")
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit, match="2"):
        run(REFRESH_COMMAND)
