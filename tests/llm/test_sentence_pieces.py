from hashlib import sha256

import numpy as np
import pytest

from airprox.llm import queries, sentence_pieces
from airprox.llm.token_ids import tokenizer_file, unpack_ids
from tests.llm.corpus import (
    mixed_whitespace_texts,
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.PieceModel.load(tokenizer_file(queries.SENTENCE_PIECE_MODEL))


@pytest.mark.parametrize("table_bytes", [0, 500, sentence_pieces.MAX_BROADCAST_BYTES])
def test_encode_and_decode_match_sentencepiece(spark, model, table_bytes):
    input_rows = [*edge_case_rows(), *enumerate(mixed_whitespace_texts(2000))]
    docs = with_conflicting_columns(make_documents_df(spark, input_rows))
    processor = model.processor()
    encoded = sentence_pieces.encode(
        docs, model, sentence_pieces.build_chunk_table(docs, model), table_bytes
    )
    rows = sentence_pieces.decode(encoded, model).collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        ids = processor.encode(row.text or "", add_bos=True, add_eos=True)
        assert (unpack_ids(row.ids), row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            processor.decode(ids),
        ), repr(row.text)


def test_chunk_table_has_one_row_per_frequent_word(spark, model):
    chunk_table = sentence_pieces.build_chunk_table(
        make_documents_df(spark, enumerate(["the cat", "a cat", "the cat sat"])),
        model,
        min_uses=2,
    )
    actual = sorted(
        (row.chunk, row.uses, unpack_ids(row.ids)) for row in chunk_table.collect()
    )
    assert actual == [
        (" cat", 3, model.processor().encode("cat")),
        (" the", 2, model.processor().encode("the")),
    ]


def test_empty_input(spark, model):
    docs = make_documents_df(spark, [])
    encoded = sentence_pieces.encode(
        docs, model, sentence_pieces.build_chunk_table(docs, model)
    )
    assert sentence_pieces.decode(encoded, model).collect() == []


def test_sample_digests_match_sentencepiece(spark, model, sample, sample_documents):
    processor, expected = model.processor(), []
    for row in sample_documents:
        ids = processor.encode(row["text"], add_bos=True, add_eos=True)
        digests = (
            sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), processor.decode(ids).encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        queries.sentence_piece_round_trip(spark, sample.folder).collect()
    ) == sorted(expected)
