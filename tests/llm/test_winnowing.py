import random
import re
from functools import reduce

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airprox.llm import winnowing
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import LOW_SKEW_THRESHOLD_CONF, NO_BROADCAST_CONF, settings


def compute_rolling_hash(hashes):
    value = reduce(
        lambda acc, word_hash: (acc << 1 | acc >> 63) % 2**64 ^ word_hash, hashes
    )
    return value - (value >> 63 << 64)


def select_fingerprints(hashes, window):
    windows = (
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(positions, key=lambda pos: (hashes[pos] >> 30, -pos))
        for positions in windows
        if positions
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


@pytest.mark.parametrize(("k", "window"), [(5, 4), (1, 1), (6, 7)])
def test_edge_case_fingerprints_match_brute_force(spark, k, window):
    fingerprinted_df = winnowing.with_fingerprint(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows())), k, window
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprinted_df))
    rows = fingerprinted_df.collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        hashes = [
            xxh64_intdigest(word.encode(), 42)
            for word in regex.findall(
                f"(?V1){winnowing.WORD_PATTERN}", (row.text or "").lower()
            )
        ]
        hashes += [0] * (k - len(hashes) if hashes else 0)
        assert row.fingerprint == select_fingerprints(
            [
                compute_rolling_hash(hashes[i : i + k])
                for i in range(len(hashes) - k + 1)
            ],
            window,
        )


def test_ties_select_rightmost_hash(spark):
    rng = random.Random(0)
    arrays = [([rng.randint(-1, 1) << 40 for _ in range(size)],) for size in range(30)]
    rows = (
        spark.createDataFrame(arrays, "hashes array<long>")
        .select("hashes", winnowing.winnow(F.col("hashes"), 4))
        .collect()
    )
    assert all(
        fingerprints == select_fingerprints(hashes, 4) for hashes, fingerprints in rows
    )


def test_detects_shared_passages_at_guarantee_threshold(spark):
    rows = []
    for pair_id in range(60):
        passage = random_text(
            pair_id, winnowing.WINDOW + winnowing.GRAM_WORDS - 1, "abcdefgh"
        )
        rows += [
            (
                pair_id,
                f"{random_text(100 + pair_id, 9)} {passage} {random_text(200 + pair_id, 9)}",
            ),
            (100 + pair_id, f"{random_text(300 + pair_id, 20)}, {passage.upper()}!"),
        ]
    matches = winnowing.find_fingerprint_matches(
        winnowing.with_fingerprint(make_documents_df(spark, rows))
    ).collect()
    actual = {
        (match.doc_id, match.source_id, match.position - match.source_position)
        for match in matches
    }
    assert actual == {(100 + pair_id, pair_id, 11) for pair_id in range(60)}


def test_frequent_passage_triggers_skew_join(spark):
    docs = spark.range(9000, numPartitions=12).selectExpr(
        "id AS doc_id",
        "IF(id % 90 = 1, concat('only ', id), 'all of us say this') AS text",
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        matches = winnowing.find_fingerprint_matches(winnowing.with_fingerprint(docs))
        assert sorted(matches.collect()) == [
            (doc_id, 0, 0, 0) for doc_id in range(1, 9000) if doc_id % 90 != 1
        ]
    assert "skew=true" in get_physical_plan(matches)


def test_jaccard_similarity_reflects_text_overlap(spark):
    pairs = [
        (random_text(1, 900), random_text(1, 900)),
        (random_text(1, 900), f"{random_text(1, 450)} {random_text(2, 450)}"),
        (random_text(1, 9), random_text(2, 9)),
        (None, ""),
        ("", "x"),
    ]
    df = spark.createDataFrame(pairs, "one string, other string").select(
        *(winnowing.fingerprint(F.col(name)).alias(name) for name in ("one", "other"))
    )
    scores = [
        score
        for (score,) in df.select(
            winnowing.jaccard_similarity(df.one, df.other)
        ).collect()
    ]
    assert scores == [1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0]


def test_empty_input(spark):
    assert (
        winnowing.find_fingerprint_matches(
            winnowing.with_fingerprint(make_documents_df(spark, []))
        ).collect()
        == []
    )
