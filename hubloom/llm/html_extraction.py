"""Extract the main text of web pages by removing each site's template.

The first pass hashes every page's element subtrees and counts, per host, how many pages contain
each one. The second pass removes frequently recurring subtrees and extracts the remaining text.
Boilerplate that varies between pages, such as rotating ads and reader comments, never recurs and is
removed using markup hints instead. Parsing twice avoids storing and shuffling parsed pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hubloom.llm.batches import iter_strings, iter_batch_slices
from hubloom.llm.html_page import Page
from hubloom.operators.skew import salted_join
from hubloom.runtime import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

# A null digest is a sentinel for the whole page, so its count is the host's total page count.
_OCCURRENCE_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        ("digest", pa.int64()),
        ("is_paragraph", pa.bool_()),
        ("content", pa.int64()),
    ]
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's pages that must contain a subtree."""

    min_pages: int
    min_share: float

    def is_met(self) -> Column:
        """Return the threshold predicate over the ``pages`` and ``host_pages`` columns."""
        required_pages = F.greatest(
            F.lit(self.min_pages), F.col("host_pages") * self.min_share
        )
        return F.col("pages") >= required_pages


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of its host's template.

    Articles often share stock sentences, so paragraphs have a higher threshold than containers.
    Pages with the same main text count once, so duplicate articles are not mistaken for a template.
    """

    containers: RecurrenceThreshold = RecurrenceThreshold(min_pages=3, min_share=0.5)
    paragraphs: RecurrenceThreshold = RecurrenceThreshold(min_pages=5, min_share=0.8)


def host_of(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def detect_site_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return each ``host`` with recurring subtrees, listing their digests in ``template``.

    Template size is bounded by the host's average subtree count per page divided by ``min_share``.

    Args:
        pages: DataFrame with ``host`` and ``html`` columns.
    """
    occurrences = (
        pages.where("host IS NOT NULL")
        .select("host", "html")
        .mapInArrow(_extract_subtree_occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA))
    )
    counts = occurrences.groupBy("host", "digest", "is_paragraph").agg(
        F.count_distinct("content").alias("pages")
    )
    min_pages = min(rule.containers.min_pages, rule.paragraphs.min_pages)
    counts = materialize(counts.where(F.col("pages") >= min_pages), "subtrees")
    host_totals = counts.where("digest IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    is_recurring = F.when(F.col("is_paragraph"), rule.paragraphs.is_met())
    return (
        salted_join(
            counts.where("digest IS NOT NULL"),
            host_totals,
            ["host"],
            spread_by="digest",
        )
        .where(is_recurring.otherwise(rule.containers.is_met()))
        .groupBy("host")
        .agg(F.collect_list("digest").alias("template"))
    )


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract the article text from each page's full HTML.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined in document order with a blank line between them. Null HTML, or a page with no
    article, yields an empty string. No template is applied if the URL is null or has no host. Each
    input row produces one output row, even if it is a duplicate or has a null id. Other columns are
    ignored, and empty input returns an empty result.

    Returns:
        ``page_id``, ``url`` and ``text``.
    """
    pages_with_host = pages.select(
        pages[id_column].alias("page_id"),
        pages[url_column].cast("string").alias("url"),
        pages[html_column].cast("string").alias("html"),
    ).withColumns(
        {"host": host_of(F.col("url")), "spread": F.xxhash64("page_id", "url")}
    )
    templates = materialize(detect_site_templates(pages_with_host, rule), "templates")

    @F.arrow_udf("string")
    def main_text(html_docs: pa.Array, template_digests: pa.Array) -> pa.Array:
        digest_sets = (set(digests.as_py() or ()) for digests in template_digests)
        texts = map(Page.main_text, map(Page, iter_strings(html_docs)), digest_sets)
        return pa.array(texts, pa.string(), size=len(html_docs))

    joined = salted_join(
        pages_with_host, templates, ["host"], spread_by="spread", how="left"
    )
    return joined.select("page_id", "url", main_text("html", "template").alias("text"))


def _extract_subtree_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages in (
            batch[row_slice] for row_slice in iter_batch_slices(batch["html"])
        ):
            rows = []
            for host, page in zip(
                pages["host"].to_pylist(), map(Page, iter_strings(pages["html"]))
            ):
                subtrees = {(tree.digest, tree.is_paragraph) for tree in page.blocks()}
                content_hash = xxhash.xxh3_64_intdigest(page.main_text().encode()) >> 1
                rows += [
                    (host, *subtree, content_hash)
                    for subtree in (*subtrees, (None, False))
                ]
            yield pa.record_batch(list(zip(*rows)), schema=_OCCURRENCE_SCHEMA)
