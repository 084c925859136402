"""Tests for the dictionary file, saved pages, the database and the shared directory."""

import csv
import io
import random
import uuid
from types import SimpleNamespace

import pytest

from jobtide import runtime
from jobtide.operators.extract import describe_pages
from jobtide.queries import marts
from jobtide.schemas import BATCHES, CSV_LINES, LISTINGS
from jobtide.settings import SettingError
from jobtide.sources import dictionary
from jobtide.sources.inputs import read_saved_pages
from tests.compare import assert_rows, collect_sorted_rows
from tests.made_up import SETTINGS, make_df, make_legacy_card, make_modern_card

VARCHAR_KEY_DDL = "id VARCHAR(500)"


def test_malformed_dictionary_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    path = tmp_path / "skills.csv"
    path.write_bytes(
        b'skill,category\r\nGo,language\r\n\r\none\n"A, ""B""",\nst"ray,x\nGo,language\na,b,c'
    )
    valid_df, rejected_df = dictionary.parse_dictionary(
        dictionary.read_csv_lines(spark, str(path))
    )
    assert collect_sorted_rows(valid_df) == [
        ('A, "B"', None),
        ("Go", "language"),
        ("Go", "language"),
    ]
    assert collect_sorted_rows(rejected_df) == [
        (4, "one"),
        (6, 'st"ray,x'),
        (8, "a,b,c"),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, tmp_path, quoting):
    rng = random.Random(2)
    fields = [
        "".join(rng.choices('a,"" \t\\#é🚀\'', k=rng.randrange(5)))
        for _ in range(3_000)
    ]
    rows = list(zip(fields[::2], fields[1::2]))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("skill", "category"), *rows])
    (tmp_path / "skills.csv").write_bytes(buffer.getvalue().encode())
    loaded_df = dictionary.load_dictionary(spark, str(tmp_path / "skills.csv"))
    assert_rows(
        loaded_df, [(skill or None, category or None) for skill, category in rows]
    )


def test_preserves_control_characters_in_fields(spark):
    # Synthetic fields with characters that CSV parsers often treat specially.
    fields = [
        "a\rb",
        "\ra",
        "a\0b",
        "\0",
        "\N{BYTE ORDER MARK}a",
        chr(0xFFFF),
        "a\x01",
        "\\N",
    ]
    lines = [
        "header",
        *(f"{field},x" for field in fields),
        *(f'x,"{field}"' for field in fields),
    ]
    valid_df, _ = dictionary.parse_dictionary(
        make_df(spark, CSV_LINES, enumerate(lines))
    )
    assert_rows(
        valid_df,
        [*((field, "x") for field in fields), *(("x", field) for field in fields)],
    )


def test_saved_pages_are_read_as_whole_files_with_source_path(spark, tmp_path):
    pages = {
        "old.html": (
            f"é\r\n{make_legacy_card('a')}\n{make_legacy_card('b')}{make_modern_card('c')}",
            "legacy",
            2,
        ),
        "run 2/new.html": (
            make_modern_card("a") + make_modern_card("b", age="9d"),
            "modern",
            1,
        ),
        "none.html": ("\N{BYTE ORDER MARK}<p>No jobs</p>\n", "none", 0),
    }
    (tmp_path / "run 2").mkdir()
    (tmp_path / "notes.txt").write_text("not a page")
    for name, (html, _, _) in pages.items():
        (tmp_path / name).write_bytes(html.encode())
    assert_rows(
        describe_pages(read_saved_pages(spark, str(tmp_path)), SETTINGS),
        [
            (f"file:{tmp_path}/{name}", len(html.encode()), *rest)
            for name, (html, *rest) in pages.items()
        ],
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
