import random
import re
from hashlib import sha256
from os.path import commonprefix
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airprox.llm import queries, repeats
from airprox.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=40)
        | st.text("aaaaaaabé", min_size=1, max_size=40),
        max_size=8,
    ),
    st.integers(1, 3),
)
def test_suffix_and_lcp_arrays_match_brute_force(strings, copies):
    data = "".join(f"{string}\0" for string in strings * copies).encode()
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    suffixes = [data[start : data.index(0, start)] for start in order]
    assert sorted(order) == list(range(len(data))) and suffixes == sorted(suffixes)
    assert lcp_array(text, order).tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def find_repeats_brute_force(rows, min_length=50):
    """Return the byte ranges to remove for each distinct (doc_id, text) row."""
    first_doc_ids, spans = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if (
                first_doc_ids.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                removal_mask[start : start + min_length] = b"x" * min_length
        spans[doc_id, text] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]
    return spans


def assert_matches_brute_force(docs, rows, min_length=50):
    actual = repeats.with_repeats(docs, min_length).collect()
    expected = find_repeats_brute_force(rows, min_length)
    assert len(actual) == len(rows) and any(expected.values())
    for row in actual:
        assert row.repeats == expected[row.doc_id, row.text], row.doc_id


def generate_overlapping_texts(count):
    """Yield (doc_id, text) rows that interleave random words with slices of shared passages, some periodic."""
    rng = random.Random(0)
    passages = [random_text(1, 60), random_text(2, 12), "ab" * 150, "=" * 200]
    for doc_id in rng.sample(range(-count, count), count):
        excerpts = (
            passage[rng.randrange(30) : rng.randrange(40, 400)]
            for passage in rng.choices(passages, k=3)
        )
        yield doc_id, "".join(
            excerpt + random_text(rng.randrange(50), rng.randrange(4))
            for excerpt in excerpts
        )


@pytest.mark.parametrize("length", [9, 50, 70])
def test_frequent_and_periodic_passages(spark, length):
    rows = list(generate_overlapping_texts(300))
    assert_matches_brute_force(make_documents_df(spark, rows), rows, length)


def test_small_batches_and_anchors_frequent_only_at_corpus_level(spark):
    rows = list(generate_overlapping_texts(200))
    limits = {
        "PORTION_BYTES": 2000,
        "CACHED_BYTES": 97,
        "CROWD_IN_BATCH": 3,
        "CROWD_IN_CORPUS": 5,
        "FRAGMENTS_PER_BUCKET": 100,
    }
    with mock.patch.multiple(repeats, **limits):
        assert_matches_brute_force(make_documents_df(spark, rows), rows)


def test_edge_case_rows_and_min_length_boundary(spark):
    passage = random_text(9, 30, "abcdef")
    rows = [
        *edge_case_rows(),
        *((-doc_id if doc_id else 5, text) for doc_id, text in edge_case_rows()),
    ]
    rows += [
        (10, passage),
        (11, f"<{passage[:49]}>"),
        (12, f"({passage[:50]})"),
        (13, passage[:25]),
        (14, passage[25:50]),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(make_documents_df(spark, rows)), rows
    )


def test_removal_preserves_character_boundaries_and_other_columns(spark):
    passage = random_text(9, 30, "abcdef")
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, f"é{passage}é"), (2, f"<ĩ{passage}è>"), (3, None), (4, passage)]
        )
    )
    deduplicated_df = repeats.remove_repeats(docs).select("doc_id", "text", "repeats")
    assert sorted(deduplicated_df.collect()) == [
        (1, f"é{passage}é", "mine"),
        (2, "<>", "mine"),
        (3, None, "mine"),
        (4, "", "mine"),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "short"), (2, None)], [(1, random_text(1, 50)), (2, random_text(2, 50))]],
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert (
        sorted(repeats.remove_repeats(make_documents_df(spark, rows)).collect()) == rows
    )


def test_sample_matches_brute_force_and_reuses_exchange(
    spark, sample, sample_documents
):
    expected = []
    for (doc_id, text), spans in find_repeats_brute_force(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    ).items():
        deduplicated = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                sha256(deduplicated).hexdigest(),
            )
        )
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = queries.repeated_passages(no_broadcast_session, sample.folder)
    assert sorted(result.collect()) == expected
    assert "ReusedExchange" in get_physical_plan(result)
