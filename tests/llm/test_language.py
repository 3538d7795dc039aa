from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airprox.llm import language, queries
from airprox.llm.crf import TokenSequences, Crf
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LETTERS = {"north": "aeioustrnlk", "south": "aeioumbdgéñ", "east": "аеиоустрнл"}


@pytest.fixture(scope="module")
def model():
    return language.LanguageModel.fit(
        {lang: [random_text(0, 2000, alphabet)] for lang, alphabet in LETTERS.items()}
    )


@pytest.fixture
def tiny():
    rng = np.random.default_rng(0)
    sequences = TokenSequences(
        np.array([2, 0, 4, 1]),
        rng.integers(4, size=7),
        4,
        np.repeat(np.arange(4), 2),
        rng.integers(5, size=8),
    )
    return Crf(rng.normal(size=(3, 5)), rng.normal(size=(3, 3))), sequences


def labelling_probabilities(crf, sequences):
    """Yield each sequence's token slice and the probability of every possible labelling."""
    emission_scores = [
        crf.weights[:, sequences.feature[sequences.owner == token]].sum(axis=1)
        for token in sequences.token
    ]
    for start, stop in pairwise([0, *np.cumsum(sequences.lengths)]):
        potentials = {
            labels: np.exp(
                sum(map(np.take, emission_scores[start:stop], labels))
                + sum(crf.transitions[transition] for transition in pairwise(labels))
            )
            for labels in product(range(3), repeat=stop - start)
        }
        yield slice(start, stop), {
            labels: value / sum(potentials.values())
            for labels, value in potentials.items()
        }


def test_marginals_match_sum_over_all_labellings(tiny):
    expected = np.zeros((7, 3))
    for token_slice, probabilities in labelling_probabilities(*tiny):
        for labels, probability in probabilities.items():
            expected[token_slice] += probability * np.eye(3)[list(labels)]
    assert tiny[0].marginals(tiny[1]) == pytest.approx(expected)


def test_gradients_match_finite_differences(tiny):
    crf, sequences = tiny
    true_labels = np.array([0, 1, 2, 2, 0, 1, 1])

    def compute_log_likelihood():
        return sum(
            np.log(probabilities[tuple(true_labels[token_slice])])
            for token_slice, probabilities in labelling_probabilities(crf, sequences)
        )

    for params, gradients in zip(
        (crf.weights, crf.transitions), crf.gradients(sequences, true_labels)
    ):
        for index in np.ndindex(params.shape):
            baseline = compute_log_likelihood()
            params[index] += 1e-7
            assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_splits_code_switched_text_into_segments(model):
    parts = [
        (lang, random_text(7, num_words, LETTERS[lang]))
        for lang, num_words in (("east", 10), ("north", 40), ("south", 15))
    ]
    text = "\n12 ".join(part for _, part in parts)
    _, prediction = model.predict(pa.array(["ñé", text])).to_pylist()
    assert [
        (segment["lang"], text[segment["start"] : segment["end"]])
        for segment in prediction["segments"]
    ] == parts
    assert (prediction["lang_pred"], prediction["score"]) == (
        "north",
        pytest.approx(40 / 65, abs=0.03),
    )


def test_labels_ambiguous_word_from_context(model):
    texts = [
        f"{random_text(1, 8, LETTERS[lang])} aeiou {random_text(2, 8, LETTERS[lang])}"
        for lang in ("north", "south")
    ]
    segments_per_text = model.predict(pa.array(texts)).field("segments").to_pylist()
    assert [
        [segment["lang"] for segment in segments] for segments in segments_per_text
    ] == [["north"], ["south"]]


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark, model):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    rows = language.with_language(docs, model).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            has_letter
            == (row.lang_pred != "und")
            == (row.score > 0)
            == bool(row.segments)
        )
        assert row.score <= 1 and row.fields == "mine"


def test_filter_keeps_texts_with_dominant_language(spark, model):
    mixed_text = " ".join(random_text(3, 20, alphabet) for alphabet in LETTERS.values())
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            enumerate([random_text(4, 30, LETTERS["south"]), mixed_text, "123", None]),
        )
    )
    assert (
        language.filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 0").collect()
    )


def test_predicts_undetermined_without_training_labels(spark):
    for rows in ([], [(1, "some words")]):
        docs = make_documents_df(spark, rows).withColumn(
            "lang", F.lit(None).cast("string")
        )
        predictions_df = language.with_language(docs, language.train(docs))
        assert [row.lang_pred for row in predictions_df.collect()] == ["und"] * len(
            rows
        )


def test_held_out_accuracy(spark, sample, sample_documents):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.detect_document_languages(spark, sample.folder).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
