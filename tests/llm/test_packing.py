import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from airprox.llm import packing, queries
from airprox.llm.token_ids import tokenizer_file, unpack_ids
from tests.llm.corpus import (
    mixed_whitespace_texts,
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.BYTE_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def tokenize_rows(spark, rows):
    return packing.tokenize(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer_file(queries.BYTE_TOKENIZER),
        1,
    )


def group_by_sequence(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_tokens <= capacity
    return sequences


def test_each_placement_minimizes_sum_of_squares():
    capacity, fill_levels = 20, Counter()
    lengths = random.Random(0).choices(range(1, capacity + 1), k=400)

    def compute_sum_of_squares(sequence_id, length):
        level_counts = Counter((fill_levels + Counter({sequence_id: length})).values())
        return sum(
            count**2 for level, count in level_counts.items() if level < capacity
        )

    for length, (sequence_id, offset) in zip(
        lengths, map(packing.PartitionPacker(capacity).place, lengths)
    ):
        candidates = [
            candidate
            for candidate in [*fill_levels, len(fill_levels)]
            if fill_levels[candidate] + length <= capacity
        ]
        assert (compute_sum_of_squares(sequence_id, length), -offset) == min(
            (compute_sum_of_squares(candidate, length), -fill_levels[candidate])
            for candidate in candidates
        )
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length


def test_token_ids_match_reference_tokenizer(spark, ids_of):
    for row in tokenize_rows(
        spark, [*edge_case_rows(), *enumerate(mixed_whitespace_texts(3000))]
    ).collect():
        assert unpack_ids(row.ids) == ids_of(row.text), repr(row.text)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize(
            make_documents_df(spark, []), tokenizer_file("word_bpe_49k.json"), 1
        )


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, ids_of):
    placed_df = packing.place(
        packing.split_into_pieces(
            tokenize_rows(spark, edge_case_rows()), 100
        ).selectExpr("*", "1 AS lane", "2 AS turn"),
        3,
        100,
    )
    pieces = placed_df.collect()
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in edge_case_rows()]
    expected = Counter(
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    )
    assert (
        Counter((piece.doc_id, piece.start, *unpack_ids(piece.ids)) for piece in pieces)
        == expected
    )
    assert {(piece.lane, piece.turn) for piece in pieces} == {(1, 2)}

    ids_by_sequence = {
        sequence_id: unpack_ids(b"".join(piece.ids for piece in sequence_pieces))
        for sequence_id, sequence_pieces in group_by_sequence(pieces, 100).items()
    }
    padded_sequences = {
        row.sequence_id: (unpack_ids(row.ids), row.n_tokens)
        for row in packing.build_sequences(placed_df, 7, 100).collect()
    }
    assert padded_sequences == {
        sequence_id: (ids + [7] * (100 - len(ids)), len(ids))
        for sequence_id, ids in ids_by_sequence.items()
    }


def test_partition_estimate_accounts_for_document_count_and_size(spark):
    docs = make_documents_df(
        spark, [(0, None), *((doc_id, "é" * 500) for doc_id in range(1, 11))]
    )
    assert (
        packing.estimate_num_partitions(docs, lane_documents=4, lane_bytes=10_000) == 3
    )
    assert (
        packing.estimate_num_partitions(docs, lane_documents=4, lane_bytes=2_000) == 5
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        packing.place(
            queries.build_token_pieces(docs), packing.estimate_num_partitions(docs)
        ).collect()
        == []
    )


def test_packs_sample_with_low_padding_overhead(
    spark, sample, sample_documents, ids_of
):
    pieces = queries.packed_pieces(spark, sample.folder).collect()
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in sample_documents
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            crc32(token_ids[piece.start : piece.start + piece.length]),
            len(token_ids),
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens / (2048 * len(group_by_sequence(pieces, 2048))) > 0.95
