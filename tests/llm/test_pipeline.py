from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from jobtide.llm.queries import load_default_codec
from tests.llm.corpus import documents, make_df, make_text

ITEM = make_text(30, 1)
COPIED = make_text(200, 2)
LONG = make_text(40_000, 3)
# The email address is synthetic.
EXPECTED_TEXT_BY_ID = {
    1: COPIED,
    2: f"{make_text(20, 4)} [EMAIL]",
    3: LONG,
    4: make_text(20, 5),
    None: make_text(20, 6),
}
INPUT_ROWS = [
    *(
        (doc_id, text.replace("[EMAIL]", "mi@lo.example"), "aa")
        for doc_id, text in EXPECTED_TEXT_BY_ID.items()
    ),
    (4, EXPECTED_TEXT_BY_ID[4], "aa"),
    (5, None, "aa"),
    (6, "", None),
    (7, "1234 5678", "aa"),
    (8, "совсем другой язык", None),
    (9, COPIED.upper(), None),
    (10, f"{COPIED} kalo", "aa"),
    (11, f"{make_text(50, 7)} {ITEM}", "aa"),
]


def write_benchmark(spark, data_dir):
    benchmark_df = make_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


@pytest.mark.parametrize(
    "rows, kept", [(INPUT_ROWS, EXPECTED_TEXT_BY_ID), ([], {})], ids=["odd", "empty"]
)
def test_pipeline_applies_all_stages_with_consistent_input_schema(
    spark, tmp_path, monkeypatch, rows, kept
):
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path)
    input_counts = []

    def spy_on_stage(stage):
        def run(spark, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            input_counts.append(input_df.count())
            return stage(spark, input_df, data_dir)

        return run

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert input_counts == ([13, 9, 6, 5, 5] if rows else [0] * 5)
    tokens = load_default_codec().encode(list(kept.values())) if kept else pa.array([])
    assert {row.doc_id: row.token_ids for row in result} == dict(
        zip(kept, tokens.to_pylist())
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [("near_duplicates", [4, 9, 10]), ("decontamination", [11]), ("personal_data", [])],
)
def test_downstream_stage_handles_raw_input(spark, tmp_path, name, gone):
    write_benchmark(spark, tmp_path)
    rows = [(*row, None, None if row[1] is None else len(row[1])) for row in INPUT_ROWS]
    stage = dict(corpus_pipeline.STAGES)[name]
    output_rows = stage(spark, documents(spark, rows), str(tmp_path)).collect()
    assert Counter(row[0] for row in rows) == Counter(
        [*(row.doc_id for row in output_rows), *gone]
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in output_rows
    )
