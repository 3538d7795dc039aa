import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airprox.llm import near_duplicates, queries
from airprox.llm.bagminhash import Bags, compute_signatures
from airprox.llm.near_duplicates import SimilarityConfig
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, settings


def shingles(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return (
        intersection / (left.total() + right.total() - intersection)
        if intersection
        else 0
    )


def brute_force_clusters(rows):
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    candidate_pairs = (
        (a, b) for a, b in combinations(bags, 2) if 0.79 < sizes[a] / sizes[b] < 1.26
    )
    return reference_connected_components(
        bags,
        [
            (a, b)
            for a, b in candidate_pairs
            if weighted_jaccard(bags[a], bags[b]) >= 0.8
        ],
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [3]),
        ([5, 1, 1], [7, 1, 2]),
        ([1000, 3], [700, 900]),
        ([1] * 300, [1] * 200 + [2] * 100),
        ([2**20], [3 * 2**18]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    trials, signature_size = 200, 160
    elements = (
        np.random.default_rng(0)
        .integers(2**64, size=(trials, 1, len(one)), dtype=np.uint64)
        .repeat(2, axis=1)
    )
    bags = Bags(
        elements.ravel(),
        np.tile(one + other, trials),
        np.arange(2 * trials + 1) * len(one),
    )
    signatures = compute_signatures(bags, signature_size)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = sum(map(min, one, other)) / sum(map(max, one, other))
    expected_std = np.sqrt(similarity * (1 - similarity) / signature_size)
    assert match_rates.mean() == pytest.approx(
        similarity, abs=4 * expected_std / np.sqrt(trials)
    )
    assert match_rates.std() == pytest.approx(expected_std, rel=0.25)


def test_exact_similarity_counts_repeated_shingles():
    texts = [
        "a b c d e " * 10,
        "A b c d e\n" * 4,
        "a b",
        "",
        random_text(1, 50),
        random_text(1, 45),
    ]
    pairs = list(combinations(range(len(texts)), 2))
    actual = Bags.of_shingles(pa.array(texts), 5).similarities(*np.array(pairs).T)
    assert actual.tolist() == [
        weighted_jaccard(shingles(texts[a]), shingles(texts[b])) for a, b in pairs
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_units", [5, 256])
def test_duplicate_classes_match_brute_force(spark, block_units):
    rng = random.Random(0)
    edit_chain = [random_text(1, 100)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    near_threshold = [
        apply_random_edits(random_text(2, 150), rng, rng.randint(1, 5))
        for _ in range(80)
    ]
    templated_texts = [
        f"{random_text(3, 80)} {random_text(100 + i, rng.randint(6, 30))}"
        for i in range(60)
    ]
    at_threshold = [
        random_text(4, 104),
        random_text(4, 84),
        random_text(5, 104),
        random_text(5, 83),
    ]
    texts = [
        *edit_chain,
        *near_threshold,
        *templated_texts,
        *at_threshold,
        *[random_text(6, 50)] * 90,
        "la " * 50,
        "la " * 500,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    actual = near_duplicates.duplicate_classes(
        make_documents_df(spark, rows), SimilarityConfig(block_units=block_units)
    ).collect()
    assert sorted(actual) == [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in brute_force_clusters(rows).items()
    ]


def test_deduplicates_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *edge_case_rows(),
                (None, random_text(2, 41)),
                (3000, random_text(1, 29_000)),
            ],
        )
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        (doc_id, text)
        for doc_id, text in edge_case_rows()
        if (text or "").strip() or doc_id == 1000
    }
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.duplicate_classes(make_documents_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("plan", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_sample_duplicates_match_brute_force(spark, sample, sample_documents, plan):
    with settings(spark, plan):
        actual = {
            row.doc_id: row.class_id
            for row in queries.text_duplicates(spark, sample.folder).collect()
        }
    assert actual == brute_force_clusters(
        (row["doc_id"], row["text"]) for row in sample_documents
    )
