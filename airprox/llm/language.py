"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are affixes, character n-grams and lexicon membership. Learned transitions between adjacent words split
code-switched text into segments and resolve ambiguous words from context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    split_bytes,
    flatten_bytes,
    mix64,
    dictionary_encode,
    sizes_to_group_ids,
    find_run_offsets,
)
from airprox.llm.crf import TokenSequences, Crf
from airprox.llm.expressions import unique_column_name
from airprox.llm.frames import MB, bounded_sample, apply_text_udf, with_struct_fields
from airprox.llm.words import word_spans

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<start: int, end: int, lang: string>>"

NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (1, 2, 3, 4)
FEATURE_BITS = 18
LEXICON_MIN_COUNT = 3

MEAN_RUN_WORDS = 12
RUNS_PER_SEQUENCE = 5
SEQUENCES_PER_BATCH = 150
EPOCHS = 3


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, excluding words with no letters.

    `token` maps each word to a vocabulary entry, which is normalized to its lowercase letters.
    """

    per_text: np.ndarray
    token: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    letters: RollingHash
    token_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = flatten_bytes(texts)
        starts, stops = word_spans(data, text_offsets)
        vocabulary, token_ids = dictionary_encode(
            split_bytes(data, np.append(starts, len(data)))
        )
        letters, token_offsets = _extract_lowercase_letters(vocabulary)
        has_letter = (np.diff(token_offsets) > 0)[token_ids]
        starts = starts[has_letter]
        stops = stops[has_letter]
        word_counts = np.diff(np.searchsorted(starts, text_offsets))
        return cls(
            word_counts,
            token_ids[has_letter],
            starts,
            stops,
            RollingHash(letters),
            token_offsets,
        )

    @property
    def token_hashes(self) -> np.ndarray:
        return self.letters(self.token_bounds[:-1], self.token_bounds[1:])

    def chains(self, lexicons: Sequence[np.ndarray]) -> TokenSequences:
        """Build one CRF input sequence per text.

        N-grams and affixes use feature hashing. Each lexicon gets a dedicated feature id after the hashed range.
        """
        starts = self.token_bounds[:-1]
        stops = self.token_bounds[1:]
        token_ids = np.arange(len(starts))
        char_token_ids = sizes_to_group_ids(stops - starts)
        positions = np.arange(self.token_bounds[-1])
        spans = [
            (
                char_token_ids,
                positions,
                np.minimum(positions + size, stops[char_token_ids]),
            )
            for size in NGRAM_SIZES
        ]
        spans += [
            (token_ids, starts, np.minimum(starts + size, stops))
            for size in AFFIX_SIZES
        ]
        spans += [
            (token_ids, np.maximum(stops - size, starts), stops) for size in AFFIX_SIZES
        ]
        features = [
            (
                span_token_ids,
                (
                    mix64(self.letters(start, stop) + template_id)
                    >> (64 - FEATURE_BITS)
                ).view(np.int64),
            )
            for template_id, (span_token_ids, start, stop) in enumerate(spans)
        ]
        hashes = self.token_hashes
        for lexicon_idx, lexicon in enumerate(lexicons):
            matched_ids = np.flatnonzero(
                np.searchsorted(lexicon, hashes, "right")
                > np.searchsorted(lexicon, hashes)
            )
            features.append(
                (
                    matched_ids,
                    np.full(len(matched_ids), (1 << FEATURE_BITS) + lexicon_idx),
                )
            )
        feature_token_ids, feature_ids = map(np.concatenate, zip(*features))
        return TokenSequences(
            self.per_text, self.token, len(token_ids), feature_token_ids, feature_ids
        )


def _to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    return byte_offsets - np.searchsorted(np.flatnonzero(data >> 6 == 2), byte_offsets)


def _extract_lowercase_letters(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(vocabulary)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lowercase_table = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_table):
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    code_points = lowercase_table[code_points]
    letter_indices = np.flatnonzero(code_points)
    return code_points[letter_indices], np.searchsorted(
        letter_indices, _to_code_point_offsets(data, byte_offsets)
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    crf: Crf

    @classmethod
    def fit(cls, passages: dict[str, list[str]], seed: int = 0) -> LanguageModel:
        """Train on synthetic code-switched sequences generated from each language's passages."""
        corpora = {
            language: [
                word
                for word in " ".join(texts).split()
                if word.isprintable() and any(map(str.isalpha, word))
            ]
            for language, texts in sorted(passages.items())
        }
        corpora = {language: words for language, words in corpora.items() if words}
        if not corpora:
            return cls((), (), Crf.fit([], 0, 0, 0))

        # Build the lexicons from half of each corpus so that training also sees out-of-vocabulary words.
        lexicons = tuple(
            _build_lexicon(words[: len(words) // 2]) for words in corpora.values()
        )
        rng = np.random.default_rng(seed)
        num_batches = 8 + sum(map(len, corpora.values())) // (
            MEAN_RUN_WORDS * RUNS_PER_SEQUENCE * SEQUENCES_PER_BATCH
        )
        synthetic_batches = (
            _generate_code_switched_texts(list(corpora.values()), rng)
            for _ in range(num_batches)
        )
        batches = [
            (TokenizedTexts.of(texts).chains(lexicons), labels)
            for texts, labels in synthetic_batches
        ]
        return cls(
            tuple(corpora),
            lexicons,
            Crf.fit(batches, len(corpora), (1 << FEATURE_BITS) + len(corpora), EPOCHS),
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return one `PREDICTION_SCHEMA` struct per text."""
        words = TokenizedTexts.of(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        has_words = words.per_text > 0
        marginals = (
            self.crf.marginals(words.chains(self.lexicons))
            if has_words.any()
            else np.zeros((0, 1))
        )
        lang_fractions = (
            np.add.reduceat(marginals, sizes_to_offsets(words.per_text)[:-1][has_words])
            / words.per_text[has_words, None]
        )
        text_labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        text_labels[has_words], scores[has_words] = lang_fractions.argmax(
            axis=1
        ), lang_fractions.max(axis=1).clip(0, 1)

        word_labels = marginals.argmax(axis=1)
        text_ids = sizes_to_group_ids(words.per_text)
        run_offsets = find_run_offsets(text_ids, word_labels)
        first_word = run_offsets[:-1]
        last_word = run_offsets[1:] - 1
        data, text_offsets = flatten_bytes(texts)
        byte_offsets = np.stack(
            [
                text_offsets[text_ids[first_word]],
                words.starts[first_word],
                words.stops[last_word],
            ]
        )
        text_starts, *segment_bounds = _to_code_point_offsets(data, byte_offsets)
        fields = [
            *((bound - text_starts).astype(np.int32) for bound in segment_bounds),
            label_names.take(word_labels[first_word]),
        ]
        segments = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_ids[first_word], minlength=len(texts))),
            pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
        )
        return pa.StructArray.from_arrays(
            [label_names.take(text_labels), scores, segments],
            ["lang_pred", "score", "segments"],
        )


def _build_lexicon(words: list[str]) -> np.ndarray:
    tokenized = TokenizedTexts.of(pa.array(words, pa.string()))
    hashes, counts = np.unique(
        tokenized.token_hashes[tokenized.token], return_counts=True
    )
    return hashes[counts >= LEXICON_MIN_COUNT]


def _generate_code_switched_texts(
    corpora: list[list[str]], rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Concatenate word runs from randomly chosen corpora and return the texts with a label for each word."""
    texts, word_labels = [], []
    for run_labels in rng.integers(
        len(corpora), size=(SEQUENCES_PER_BATCH, RUNS_PER_SEQUENCE)
    ):
        sequence = []
        for label in run_labels:
            start = rng.integers(len(corpora[label]))
            run = corpora[label][start : start + rng.geometric(1 / MEAN_RUN_WORDS)]
            sequence += run
            word_labels += [label] * len(run)
        texts.append(" ".join(sequence))
    return pa.array(texts), np.array(word_labels)


def train(
    labelled_df: DataFrame,
    sample_documents: int = 2000,
    passage_chars: int = 1000,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model on a bounded sample of `text` and `lang`, balanced across languages.

    Samples one passage of `passage_chars` characters, at a random offset, from each of at most `sample_documents`
    distinct documents. Rows with a null text or language are ignored. Raises `ValueError` if there are more than
    `max_languages` distinct labels.
    """
    valid_df = labelled_df.select("lang", "text").dropna()
    lang_counts = valid_df.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not lang_counts:
        return LanguageModel.fit({})
    sample_fractions = [
        F.lit(item)
        for lang, count in lang_counts
        for item in (lang, sample_documents / len(lang_counts) / count)
    ]
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
        )
        + 1
    )
    passages_df = valid_df.select(
        "lang", F.substring("text", start, passage_chars).alias("text")
    )
    sample = bounded_sample(
        passages_df, F.create_map(*sample_fractions)[F.col("lang")], sample_documents
    ).to_pylist()
    return LanguageModel.fit(
        {
            lang: [row["text"] for row in sample if row["lang"] == lang]
            for lang, _ in lang_counts
        }
    )


def _prediction_column(model: LanguageModel) -> Column:
    chunk_bytes = 6 * MB // max(len(model.languages), 4)
    return apply_text_udf(
        lambda batches: map(model.predict, batches),
        "text",
        PREDICTION_SCHEMA,
        chunk_bytes,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `segments` columns, using only the full `text` and without a shuffle.

    `score` is the expected fraction of words in `lang_pred`; ties are broken alphabetically. `segments` are runs of
    words with the same most probable language, given as end-exclusive code point offsets. The result is `und` with
    score 0 and no segments if the text is null or has no letters, or if the model has no languages.
    """
    return with_struct_fields(docs, _prediction_column(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents in which a known language covers at least `min_score` of the words. Columns are unchanged."""
    score_col = unique_column_name(docs, "score")
    scored_df = docs.withColumn(score_col, _prediction_column(model)["score"])
    return scored_df.filter(
        (F.col(score_col) > 0) & (F.col(score_col) >= min_score)
    ).drop(score_col)
