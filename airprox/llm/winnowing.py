"""Document fingerprinting by winnowing, using only built-in functions and no shuffle.

Each k-gram of words gets a rolling hash. The minimum of every `window` consecutive hashes is selected (the rightmost on
a tie), along with the position of its first word. Two texts that share `window + k - 1` consecutive words are
guaranteed to share a selected hash, and matches shorter than `k` words are never detected. Case, punctuation and
whitespace are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm.expressions import skew_join_aggregate, let

GRAM_WORDS = 5
WINDOW = 4
# Kana and Chinese characters, which are written without spaces and count as a word each.
CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{CJK_RANGES}]]+|[{CJK_RANGES}]"
POSITION_MASK = (1 << 30) - 1

Combine = Callable[[Column, Column, int], Column]


def _sliding_reduce(items: Column, size: int, combine: Combine) -> Column:
    """Reduce the sliding window of `size` items at each position, in about log2(size) passes over the array.

    `combine(left, right, right_size)` merges two adjacent windows. Past the end of the array, `right` is null.
    """

    def merge(left: Column, left_size: int, right: Column, right_size: int) -> Column:
        shifted = F.slice(right, left_size + 1, F.size(right))
        return F.zip_with(left, shifted, lambda x, y: combine(x, y, right_size))

    if size == 1:
        return items
    if size % 2:
        return merge(_sliding_reduce(items, size - 1, combine), size - 1, items, 1)
    return let(
        _sliding_reduce(items, size // 2, combine),
        lambda half: merge(half, size // 2, half, size // 2),
    )


def _combine_rolling_hashes(left: Column, right: Column, words: int) -> Column:
    """Combine two cyclic polynomial hashes: rotate `left` by one bit per word in `right`, then XOR them."""
    return (
        F.shiftleft(left, words)
        .bitwiseOR(F.shiftrightunsigned(left, 64 - words))
        .bitwiseXOR(right)
    )


def gram_hashes(text: Column, k: int = GRAM_WORDS) -> Column:
    """Hash each k-gram of words. A shorter text yields one hash, and a text that is null or has no words yields none."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )

    def compute_rolling_hashes(hashes: Column) -> Column:
        padded = F.concat(
            hashes, F.array_repeat(F.lit(0).cast("long"), k - F.size(hashes))
        )
        num_grams = F.greatest(
            F.size(hashes) - (k - 1), F.least(F.size(hashes), F.lit(1))
        )
        return F.slice(
            let(
                padded, lambda items: _sliding_reduce(items, k, _combine_rolling_hashes)
            ),
            1,
            num_grams,
        )

    return let(
        F.transform(words, lambda word: F.xxhash64(word)), compute_rolling_hashes
    )


def winnow(hashes: Column, window: int = WINDOW) -> Column:
    """Select the window minima in order, as structs of `hash` and zero-based `position`.

    An array shorter than `window` is treated as a single window. Hashes are compared by their upper 34 bits, so that
    one integer can encode both the sort key and the position.
    """

    def select_minima(hashes: Column) -> Column:
        keys = F.transform(
            hashes,
            lambda value, pos: value.bitwiseOR(POSITION_MASK).bitwiseXOR(
                pos.cast("long")
            ),
        )
        minima = let(
            keys,
            lambda items: _sliding_reduce(
                items, window, lambda left, right, _: F.least(left, right)
            ),
        )
        selected = F.array_distinct(
            F.slice(minima, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(1)))
        )
        positions = F.transform(
            selected,
            lambda key: F.bitwise_not(key).bitwiseAND(POSITION_MASK).cast("int"),
        )
        return F.transform(
            positions,
            lambda pos: F.struct(hashes[pos].alias("hash"), pos.alias("position")),
        )

    return let(hashes, select_minima)


def fingerprint(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Compute the winnowing fingerprint of a text. It is empty only if the text is null or has no words."""
    if not 0 < k <= 64 or window < 1:
        raise ValueError("k must be 1 to 64, and the window at least 1")
    return winnow(gram_hashes(text, k), window)


def with_fingerprint(
    docs: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`. Each row is processed independently."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), k, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection, union = (
        F.size(set_op(left["hash"], right["hash"]))
        for set_op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection, union), F.lit(1.0))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated `hash:position` pairs, with hexadecimal hashes and decimal positions."""
    return F.array_join(
        F.transform(entries, lambda x: F.concat(F.hex(x.hash), F.lit(":"), x.position)),
        ",",
    )


def find_fingerprint_matches(docs: DataFrame) -> DataFrame:
    """Find matches with earlier documents, returning `doc_id`, `position`, `source_id` and `source_position`.

    Each hash is joined to its first occurrence only, so a common passage yields one row per occurrence, not per pair.
    Rows with a null id are ignored, and rows with the same id do not match each other.
    """
    entries = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.inline("fingerprint")
    )
    doc_ranges = entries.groupBy("hash").agg(
        F.min(F.struct("doc_id", "position")).alias("first"),
        F.max("doc_id").alias("last"),
    )
    matches = skew_join_aggregate(
        entries, doc_ranges.filter("first.doc_id < last"), "hash"
    ).filter("first.doc_id < doc_id")
    return matches.selectExpr(
        "doc_id",
        "position",
        "first.doc_id AS source_id",
        "first.position AS source_position",
    )
