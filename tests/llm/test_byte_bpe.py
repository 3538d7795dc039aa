import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airprox.llm import queries
from airprox.llm.byte_bpe import ByteBpe
from airprox.llm.token_ids import tokenizer_file, unpack_ids
from tests.llm.corpus import mixed_whitespace_texts, random_text


def assert_matches_reference_tokenizer(path, chunks, uses_ranks):
    tokenizer = ByteBpe.load(path)
    reference = Tokenizer.from_file(str(path))
    assert bool(tokenizer.ranks) == uses_ranks
    for chunk, ids in zip(
        chunks, tokenizer.encode(pa.array(chunks, pa.string())).to_pylist(), strict=True
    ):
        assert (
            unpack_ids(ids) == reference.encode(chunk, add_special_tokens=False).ids
        ), repr(chunk)


def test_latin_characters_match_reference_in_every_context():
    templates = [
        "{}",
        " {}",
        " a{}",
        " {}a",
        " 1{}1",
        " .{}.",
        " {0}{0}x",
        " '{}",
        " \n{}",
        " {}<|endoftext|>",
    ]
    chunks = [
        template.format(chr(code_point))
        for code_point in range(0x300)
        for template in templates
    ]
    chunks += [
        *mixed_whitespace_texts(3000),
        *(f" {word}" for word in random_text(0, 5000).split()),
        " " + "a" * 20_000,
    ]
    random.Random(0).shuffle(chunks)
    assert_matches_reference_tokenizer(
        tokenizer_file(queries.BYTE_TOKENIZER), chunks, uses_ranks=True
    )


@pytest.mark.parametrize(
    "chunks",
    [[], [" latin"], ["日本語"], [" " * 1_100_000 + "x", " " + "ab" * 200_000]],
)
def test_homogeneous_batches_match_reference(chunks):
    assert_matches_reference_tokenizer(
        tokenizer_file(queries.BYTE_TOKENIZER), chunks, uses_ranks=True
    )


@pytest.mark.parametrize(
    ("tokens", "merges"),
    [
        pytest.param(["ab", "bc"], [["b", "c"], ["a", "b"]], id="merges out of order"),
        pytest.param(
            ["ab", "bc", "abc"],
            [["a", "b"], ["b", "c"], ["a", "bc"]],
            id="a token that never forms",
        ),
    ],
)
def test_falls_back_to_merges_when_token_ids_are_not_ranks(tmp_path, tokens, merges):
    config = json.loads(tokenizer_file(queries.BYTE_TOKENIZER).read_text())
    alphabet = [token for token in config["model"]["vocab"] if len(token) == 1]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(alphabet + tokens)},
        "merges": merges,
    }
    (tmp_path / "small.json").write_text(json.dumps(config | {"added_tokens": []}))
    assert_matches_reference_tokenizer(
        tmp_path / "small.json", [" abc", " cab"], uses_ranks=False
    )
