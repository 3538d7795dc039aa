"""PII detection and redaction using candidate generators and boosted trees.

Fixed rules match email addresses, IPv4 addresses, valid card numbers and international phone numbers; these are always
reported. High-recall generators then produce candidates for other PII: obfuscated addresses, national phone numbers,
account and identity numbers, device addresses and secrets. Boosted trees score each candidate on its format and the
preceding words, and it is reported if its calibrated probability reaches the threshold for its kind.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm import pii_spans
from airprox.llm.boosting import NUM_BINS, BoostedTrees, fit_platt_scaling, sigmoid
from airprox.llm.frames import MB, bounded_sample, apply_text_udf
from airprox.llm.pii_examples import generate_synthetic_examples
from airprox.llm.pii_spans import MODEL_KINDS, RULE_KINDS, Span

PII_KINDS = (*RULE_KINDS, *MODEL_KINDS)
FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, probability: double>>"
)
FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
    }
)
Finding = tuple[str, int, int, float]

MIN_PRECISION = 0.97
THRESHOLDS = np.arange(0.5, 1, 0.05)
HOLDOUT_STRIDE = 4
CANDIDATES_PER_BATCH = 4096


def _build_feature_matrix(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    return np.minimum(
        [pii_spans.extract_features(text, span) for text, span in candidates],
        NUM_BINS - 1,
    )


def _matches_ground_truth(candidate: Span, true_spans: Sequence[Span]) -> bool:
    """Return whether the candidate has an intersection over union of at least 0.8 with a true span of the same kind."""
    kind, start, end = candidate
    return any(
        kind == true_kind
        and min(end, true_end) - max(start, true_start)
        >= 0.8 * (max(end, true_end) - min(start, true_start))
        for true_kind, true_start, true_end in true_spans
    )


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        min_precision: float = MIN_PRECISION,
    ) -> PiiModel:
        """Train on texts and their ground-truth spans, holding out a quarter of the texts for calibration.

        Each kind gets the lowest threshold, starting at 0.5, at which its holdout precision reaches `min_precision`.
        Kinds that never reach it are not reported.
        """
        samples = [
            (
                (text, span),
                _matches_ground_truth(span, true_spans),
                example_idx % HOLDOUT_STRIDE == 0,
                span[0],
            )
            for example_idx, (text, true_spans) in enumerate(examples)
            for span in pii_spans.find_candidate_spans(text, 0, len(text))
        ]
        if not samples:
            raise ValueError("the examples hold no candidate to learn from")
        candidates, *metadata = zip(*samples)
        features, (labels, is_holdout, kinds) = _build_feature_matrix(candidates), map(
            np.array, metadata
        )
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        margins, labels, kinds = (
            trees.margins(features[is_holdout]),
            labels[is_holdout],
            kinds[is_holdout],
        )
        calibration = fit_platt_scaling(margins, labels)
        probabilities = sigmoid(np.polyval(calibration, margins))

        def select_threshold(kind: str) -> float:
            labels_by_threshold = (
                (threshold, labels[(kinds == kind) & (probabilities >= threshold)])
                for threshold in THRESHOLDS
            )
            return next(
                (
                    threshold
                    for threshold, is_correct in labels_by_threshold
                    if len(is_correct) and is_correct.mean() >= min_precision
                ),
                np.inf,
            )

        return cls(
            trees, calibration, {kind: select_threshold(kind) for kind in MODEL_KINDS}
        )

    @classmethod
    def default(cls, num_examples: int = 8000) -> PiiModel:
        """Train on synthetic examples of common formats and hard negatives, for use on an unlabelled corpus."""
        return cls.fit(generate_synthetic_examples(num_examples))

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        rule_findings = [[] for _ in range(len(texts))]
        candidates = []
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pii_spans.PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            for line in pii_spans.find_candidate_lines(text):
                rule_findings[row] += [
                    (*span, 1.0) for span in pii_spans.find_rule_spans(text, *line)
                ]
                candidates += [
                    (row, text, span)
                    for span in pii_spans.find_candidate_spans(text, *line)
                ]

        model_findings = [[] for _ in rule_findings]
        for batch_start in range(0, len(candidates), CANDIDATES_PER_BATCH):
            batch = candidates[batch_start : batch_start + CANDIDATES_PER_BATCH]
            margins = self.trees.margins(
                _build_feature_matrix([(text, span) for _, text, span in batch])
            )
            for (row, _, span), probability in zip(
                batch, sigmoid(np.polyval(self.calibration, margins)).tolist()
            ):
                if probability >= self.thresholds[span[0]]:
                    model_findings[row].append((*span, probability))
        return list(map(_resolve_overlaps, rule_findings, model_findings))

    def redact(self, texts: pa.Array) -> pa.Array:
        findings = self.find(texts)
        redacted_texts = [
            _redact_text(texts[row].as_py(), row_findings)
            for row, row_findings in enumerate(findings)
            if row_findings
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, findings), pa.bool_()),
            pa.array(redacted_texts, texts.type),
        )


def _resolve_overlaps(by_rule: list[Finding], accepted: list[Finding]) -> list[Finding]:
    """Merge rule findings with accepted candidates, dropping candidates that the rule findings fully cover.

    Among overlapping candidates, keep the longest and break ties by highest probability.
    """
    max_end = max((end for _, _, end, _ in by_rule + accepted), default=0)
    rule_mask = bytearray(max_end)
    model_mask = bytearray(max_end)
    selected = list(by_rule)
    for _, start, end, _ in by_rule:
        rule_mask[start:end] = b"\1" * (end - start)
    for kind, start, end, probability in sorted(
        accepted, key=lambda finding: (finding[1] - finding[2], -finding[3])
    ):
        if not any(model_mask[start:end]) and not all(rule_mask[start:end]):
            model_mask[start:end] = b"\1" * (end - start)
            selected.append((kind, start, end, probability))
    return sorted(
        selected, key=lambda finding: (PII_KINDS.index(finding[0]), finding[1])
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def train(
    labelled_df: DataFrame,
    sample_rows: int = 20_000,
    min_precision: float = MIN_PRECISION,
) -> PiiModel:
    """Fit a model on at most `sample_rows` labelled rows, each with `text` and `spans` of `kind`, `start` and `end`."""
    valid_df = labelled_df.select("text", "spans").dropna()
    sample = bounded_sample(
        valid_df, sample_rows / max(valid_df.count(), 1), sample_rows
    ).to_pylist()
    examples = (
        (
            row["text"],
            [(span["kind"], span["start"], span["end"]) for span in row["spans"]],
        )
        for row in sample
    )
    return PiiModel.fit(examples, min_precision)


def with_findings(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `findings` column (`kind`, `start`, `end`, `probability`) for the full `text`, without a shuffle.

    Positions are end-exclusive code point offsets. Findings are sorted by kind in `PII_KINDS` order, then by start,
    and findings of different kinds may overlap. Rule findings have probability 1. Null text has no findings.
    """

    def detect_pii(batches: Iterable[pa.Array]) -> Iterable[pa.Array]:
        return (
            pa.array(model.find(texts), pa.list_(FINDING_ARROW_TYPE))
            for texts in batches
        )

    return docs.withColumn(
        "findings", apply_text_udf(detect_pii, "text", FINDINGS_SCHEMA, MB)
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each finding in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping findings are merged under the first one's placeholder. Nulls are preserved.
    """
    return docs.withColumn(
        "text",
        apply_text_udf(
            lambda batches: map(model.redact, batches), "text", "string", MB
        ),
    )


def format_findings(findings: Column) -> Column:
    """Format findings as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        ),
        ",",
    )
