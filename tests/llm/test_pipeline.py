from pathlib import Path

import pytest

import corpus_pipeline
from ratelake.llm.frames import store
from ratelake.llm.quality import UnfittedModelWarning
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)

# Synthetic corpus with one injected case for each pipeline stage.
ITEM = generate_prose("item", 36)
PASSAGE = generate_prose("passage", 100)
ORIGINAL = generate_prose("original", 2_000)
ARTICLE = generate_prose("article", 400)
CLEAN_ROWS = [(i, generate_prose(i, 30 + 40 * i)) for i in range(40)]
LOW_QUALITY_ROWS = [
    (100 + i, generate_prose(i, 60 + 9 * i).replace(" ", "$$$ ")) for i in range(20)
]
INJECTED_ROWS = [
    (200, ORIGINAL),
    (201, ORIGINAL + " again"),
    (202, f"{generate_prose(202, 170)} {PASSAGE}"),
    (203, f"{PASSAGE} {generate_prose(203, 170)}"),
    (204, f"{generate_prose(204, 70)} {ITEM}"),
    (205, ARTICLE),
    (
        206,
        " ".join(
            "edit" if i % 80 == 40 else w for i, w in enumerate(ARTICLE.split(" "))
        ),
    ),
]
DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long"


def write_corpus(spark, folder: Path, rows) -> str:
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in [*CLEAN_ROWS, *LOW_QUALITY_ROWS]
    ]
    tables = {
        "documents": make_df(
            spark,
            [(i, text, text and len(text) or 0) for i, text in rows],
            DOCUMENTS_SCHEMA,
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *INJECTED_ROWS]
    )
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, store(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in previous_df.collect()}
            - {row.doc_id for row in docs_df.collect()}
        )
    assert dropped_ids == [
        {doc_id for doc_id, _ in LOW_QUALITY_ROWS},
        {201},
        {206},
        {204},
    ]
    expected = [
        *CLEAN_ROWS,
        INJECTED_ROWS[0],
        (202, generate_prose(202, 170)),
        (203, generate_prose(203, 170)),
        INJECTED_ROWS[5],
    ]
    assert to_sorted_tuples(docs_df) == to_sorted_tuples(
        (i, text, len(text), *CONFLICTING_COLUMNS) for i, text in expected
    )


def test_removes_repeated_51_word_passage_under_400_bytes(spark, tmp_path):
    passage = generate_prose("short", 51)
    assert len(passage.encode()) < 400
    prefix = generate_prose(1, 80)
    suffix = generate_prose(2, 80)
    folder = write_corpus(
        spark, tmp_path, [(1, f"{prefix} {passage} !"), (2, f"{passage}\t{suffix}")]
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    expected = [(1, f"{prefix}\n!", len(prefix) + 2), (2, suffix, len(suffix))]
    assert (
        to_sorted_tuples(deduplicated_df.select("doc_id", "text", "n_chars"))
        == expected
    )


@pytest.mark.parametrize("stage, rows_left", [(1, 8), (2, 12), (3, 12), (4, 12)])
def test_downstream_stages_handle_edge_case_rows(spark, tmp_path, stage, rows_left):
    folder = write_corpus(spark, tmp_path, make_edge_case_rows())
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert (
        len(corpus_pipeline.STAGES[stage][1](spark, docs_df, folder).collect())
        == rows_left
    )


@pytest.mark.parametrize("rows, rows_left", [([], 0), (make_edge_case_rows(), 7)])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows, rows_left):
    with pytest.warns(UnfittedModelWarning):
        tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert tokens_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded"]
    assert [row.n_tokens > 0 for row in tokens_df.collect()] == [True] * rows_left
