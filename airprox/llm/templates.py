"""Main text extraction from web pages by site template removal.

Every element subtree is hashed. Spark counts the pages per host that contain each hash, and frequent subtrees are
removed. Frequency cannot detect content that varies between pages, such as adverts and comments, and does not work on
hosts with few pages, so elements that the markup identifies as boilerplate are removed as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from airprox.llm.expressions import unique_column_name
from airprox.llm.html_tree import BLOCK_SEPARATOR, Element, Page
from airprox.operators.lookup import Lookup
from airprox.operators.staging import materialize

HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Template detection thresholds: a subtree must occur on at least `min_pages` and `min_share` of its host's pages.

    Inside an element marked as the page's article, the required share is `article_share`, since articles quote
    each other. Pages are deduplicated by main text before counting.
    """

    min_pages: int = 4
    min_share: float = 0.3
    article_share: float = 0.8

    def main_text(self, page: Page, shares: Mapping[int, float]) -> str:
        """Extract the main text, one block per line, given each recurring subtree's share of the host's pages."""
        keep_mask = bytearray(b"\1" * len(page.fragments))
        article_mask = bytearray(len(page.fragments))
        for element in page.elements:
            size = element.stop - element.start
            if (
                element.is_furniture
                or self._is_template(element, shares)
                or _is_link_list(element)
            ):
                keep_mask[element.start : element.stop] = bytes(size)
            elif element.is_article:
                article_mask[element.start - 1 : element.stop] = b"\1" * (size + 1)
        return _join_text_blocks(
            compress(page.fragments, map(min, keep_mask, article_mask))
        ) or _join_text_blocks(compress(page.fragments, keep_mask))

    def _is_template(self, element: Element, shares: Mapping[int, float]) -> bool:
        return shares.get(element.digest, 0) >= (
            self.article_share if element.in_article else self.min_share
        )


def _is_link_list(element: Element) -> bool:
    return (
        not element.in_article
        and not element.has_title
        and element.link_chars >= 0.9 * element.chars
    )


def _join_text_blocks(fragments: Iterator[str]) -> str:
    return "\n".join(
        filter(
            None,
            (
                " ".join(block.split())
                for block in "".join(fragments).split(BLOCK_SEPARATOR)
            ),
        )
    )


def _extract_host() -> Column:
    return F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST_PATTERN, 1)


def find_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the recurring `subtree` hashes per `host`, each with its `share` of the host's distinct pages.

    The number of rows per host is at most its mean subtrees per page divided by `min_share`, regardless of page count.
    """

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_hashes, subtrees = [], []
            for html in batch["html"]:
                page = Page(html.as_py())
                content_hashes.append(
                    xxh3_64_intdigest(thresholds.main_text(page, {}).encode()) >> 1
                )
                subtrees.append(sorted({element.digest for element in page.elements}))
            columns = [
                batch["host"],
                pa.array(content_hashes, pa.int64()),
                pa.array(subtrees, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["host", "content", "subtrees"])

    pages_with_host = pages.select(_extract_host().alias("host"), "html").filter(
        "host != '' AND html != ''"
    )
    hashed_pages = pages_with_host.mapInArrow(
        hash_subtrees, "host string, content long, subtrees array<long>"
    )
    distinct_pages = hashed_pages.groupBy("host", "content").agg(
        F.min("subtrees").alias("subtrees")
    )

    # Hashes are non-negative, so -1 is a safe sentinel for counting the pages themselves.
    occurrences = distinct_pages.selectExpr(
        "host", "explode(array_append(subtrees, -1L)) AS subtree"
    )
    counts = occurrences.groupBy("host", "subtree").count()
    frequent = materialize(counts.filter(F.col("count") >= thresholds.min_pages))
    totals = frequent.filter("subtree < 0").selectExpr("host", "count AS pages")
    shares = (
        frequent.filter("subtree >= 0")
        .join(totals, "host")
        .selectExpr("host", "subtree", "count / pages AS share")
    )
    return shares.filter(F.col("share") >= thresholds.min_share)


def with_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add a `text` column to rows with a `url` and `html`: the non-boilerplate blocks in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed. If any text remains inside elements
    marked as article or main, only that text is kept. A null or empty page yields an empty string, unclosed tags are
    closed at the end of the page, and a page without a host is filtered by its markup alone.
    """

    def extract_main_text(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        shares = (dict(template.as_py() or ()) for template in templates)
        return pa.array(
            map(
                thresholds.main_text,
                (Page(html.as_py() or "") for html in htmls),
                shares,
            ),
            pa.string(),
        )

    template_col = unique_column_name(pages, "template")
    host_templates = (
        find_site_templates(pages, thresholds)
        .groupBy("host")
        .agg(F.collect_list(F.struct("subtree", "share")))
    )
    pages_with_host = pages.select(
        F.struct("*").alias("page"), _extract_host().alias("host")
    )
    joined = Lookup.of(host_templates.toDF("host", template_col)).attach(
        pages_with_host, ["host"], "left"
    )
    text = F.arrow_udf(extract_main_text, "string").asNondeterministic()(
        "html", F.map_from_entries(template_col)
    )
    return (
        joined.select("page.*", template_col)
        .withColumn("text", text)
        .drop(template_col)
    )
