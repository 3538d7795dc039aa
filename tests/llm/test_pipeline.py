from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def make_labelled_documents(spark, rows):
    columns = {
        "lang": F.when(F.col("doc_id") != 2, "xx"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return make_documents_df(spark, rows).withColumns(columns)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_text = random_text(11, 300)
    passage = random_text(12, 60)
    texts = [
        clean_text,
        f"{clean_text} and more",
        f"{random_text(13, 200)}({passage})",
        f"{random_text(14, 200)}<{passage}>",
        # Synthetic email address.
        f"{random_text(15, 50)} ann@mail.example.com",
        "123 456",
        passage,
    ]
    docs = with_conflicting_columns(
        make_labelled_documents(spark, [*enumerate(texts), *edge_case_rows()])
    )
    expected_dtypes, texts_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        texts_by_stage.append(
            {row.doc_id: row.text for row in rows if row.doc_id in range(len(texts))}
        )
    assert list(map(sorted, texts_by_stage)) == [
        [0, 1, 2, 3, 4, 6],
        [0, 2, 3, 4, 6],
        [0, 2, 3, 4],
        [0, 2, 3, 4],
    ]
    assert texts_by_stage[-1] == {
        0: clean_text,
        2: texts[2],
        3: f"{random_text(14, 200)}<>",
        4: f"{random_text(15, 50)} [EMAIL]",
    }

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, random_text(1, 20)), (3, random_text(1, 20))]]
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    make_labelled_documents(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [1][: len(rows)]
