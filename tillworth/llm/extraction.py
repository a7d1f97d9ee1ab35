"""Extract the main text of web pages using the line-block distribution algorithm.

With its markup stripped, a page is a sequence of lines. Summing their lengths over a sliding window
gives a text density curve that rises sharply where an article begins and drops to zero where it
ends; menus and notices produce only small peaks. Pages are processed independently, so there is
no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, dropwhile, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworth.llm.columns import with_struct_fields
from tillworth.llm.page_lines import Element, Line, extract_page_lines
from tillworth.llm.workers import apply_text_udf

# Main-content markup is trusted if it contains the title or more than this share of the page text.
MAIN_SHARE = 0.25
# Weight multiplier for a region containing the title when selecting the main region.
TITLE_BONUS = 2


@dataclass(frozen=True, kw_only=True)
class LineBlocks:
    """Sliding window size, in lines, and the density threshold for article text.

    The threshold is ``surge_chars`` or, on a page with little text, ``surge_share`` of the main
    region's peak density.
    """

    window: int = 3
    surge_chars: int = 600
    surge_share: float = 0.5


def extract_main_text(
    pages: DataFrame, settings: LineBlocks = LineBlocks()
) -> DataFrame:
    """Extract the article from each page's ``html`` as ``text``, with ``n_chars`` in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, and whitespace within and between blocks collapses
    to one space. A null page, or one without an article, yields an empty string. Malformed markup
    is parsed on a best-effort basis. Returns one row per input row; the two columns replace any
    with the same name.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = pa.array(
            [extract_article_text(html, settings) for html in html_batch.to_pylist()],
            pa.string(),
        )
        lengths = pc.utf8_length(texts).cast(pa.int64())
        return pa.StructArray.from_arrays([texts, lengths], ["text", "n_chars"])

    return with_struct_fields(
        pages, apply_text_udf(extract_batch, "text string, n_chars long", "html")
    )


def extract_article_text(html: str, settings: LineBlocks = LineBlocks()) -> str:
    """Return the text from the first to the last dense region, plus a title directly before it.

    The region with the highest weight is the main region. Other regions are candidates if their
    container continues the main region's container. Regions in the same ``<article>`` element as
    the main region are kept regardless of density.
    """
    lines = extract_page_lines(html)
    main_lines = [line for line in lines if line.element.in_main]
    if _has_title(main_lines) or _total_weight(main_lines) > MAIN_SHARE * _total_weight(
        lines
    ):
        lines = main_lines
    regions = list(_split_regions(lines, settings.window))
    if not regions:
        return ""

    main_region = max(
        regions,
        key=lambda region: _total_weight(region.lines)
        * TITLE_BONUS ** _has_title(region.lines),
    )
    threshold = min(
        settings.surge_chars, settings.surge_share * main_region.peak, main_region.peak
    )
    candidates = [
        i for i, region in enumerate(regions) if region.box.continues(main_region.box)
    ]
    article = main_region.box if main_region.box.tag == "article" else None
    content_indices = [
        i
        for i in candidates
        if regions[i].box is article or regions[i].peak >= threshold
    ]
    article_lines = [
        line
        for i in candidates
        if content_indices[0] <= i <= content_indices[-1]
        for line in regions[i].lines
    ]
    if (
        content_indices[0]
        and not _has_title(article_lines)
        and _has_title(regions[content_indices[0] - 1].lines)
    ):
        article_lines = regions[content_indices[0] - 1].lines + article_lines
    return " ".join(line.text for line in article_lines)


class _TextRegion(NamedTuple):
    """Consecutive lines with nonzero text density in one layout container."""

    peak: int
    box: Element
    lines: list[Line]


def _split_regions(lines: list[Line], window: int) -> Iterator[_TextRegion]:
    """Split ``lines`` at layout container boundaries and where a window contains only links."""
    for container, group in groupby(lines, lambda line: line.element.box):
        container_lines = list(group)
        prefix_sums = [
            0,
            *accumulate([line.weight for line in container_lines] + [0] * window),
        ]
        densities = [
            end - start for start, end in zip(prefix_sums, prefix_sums[window:])
        ]
        for has_text, points in groupby(
            zip(densities, container_lines), lambda point: point[0] > 0
        ):
            if has_text:
                region_densities, region_lines = zip(*points)
                yield _TextRegion(
                    max(region_densities),
                    container,
                    list(dropwhile(lambda line: not line.weight, region_lines)),
                )


def _total_weight(lines: list[Line]) -> int:
    return sum(line.weight for line in lines)


def _has_title(lines: list[Line]) -> bool:
    return any(line.is_title for line in lines)
