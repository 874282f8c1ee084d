"""Extract the main text of web pages using tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio. Each line's ratio is smoothed over neighbouring lines,
and two-means clustering finds the threshold between content and boilerplate. The article consists
of the regions that contain content lines. Each region is extracted in full, so that its headings,
short paragraphs and lists are kept despite their low ratios.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dwellmark.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Line,
    parse_html_lines,
)
from dwellmark.llm.texts import map_texts

# Tags that can be part of a region but never form one on their own.
_NON_REGION_TAGS = (PROSE_TAGS - {"td"}) | frozenset(
    "ul ol dl figure hgroup header".split()
)

_LINK_DENSITY_THRESHOLD = 0.6
_REGION_LEVELS = 3

# Score multiplier, applied once for content in an article element and again if its container has a title.
_HEADING_LOOKBACK = 3

_AncestorMap = dict[Block, Block | None]


def main_text(html: Column, sigma: float = 1.0) -> Column:
    """Return a page's article text, one block per line, or an empty string if the page is null or has no article.

    Text is returned in document order, even if it spans multiple containers or article elements.
    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to single spaces. ``sigma``
    is the standard deviation of the Gaussian smoothing kernel, in lines.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article(page, sigma) for page in pages.to_pylist()], pa.string()
        )

    return map_texts(html, extract_batch, "string")


def extract_main_text(
    pages_df: DataFrame, sigma: float = 1.0, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column computed by :func:`main_text`, without a shuffle.

    All rows are kept, including duplicates. Pages are parsed in full regardless of length or nesting depth,
    and malformed markup is parsed on a best-effort basis. An existing ``text`` column is overwritten, and
    other columns are unchanged. Empty input produces an empty DataFrame.
    """
    return pages_df.withColumn("text", main_text(col(html_col), sigma))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted mean of each value and its neighbours."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal two-means split. Requires at least two values."""
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(sorted_values))
    centered_cumsum = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(centered_cumsum**2 / (lower_sizes * lower_sizes[::-1]))
    ]


def _extract_article(html: str, sigma: float) -> str:
    lines, blocks = parse_html_lines(html)
    boilerplate = _find_boilerplate_blocks(lines, blocks)
    non_link_chars = np.array(
        [
            0 if line.block in boilerplate else len(line.text) * (1 - line.link_share)
            for line in lines
        ]
    )
    if not non_link_chars.any():
        return ""
    # Ratios span orders of magnitude, so cluster on a log scale. An appended zero (pure markup) anchors the low end.
    ratios = gaussian_smooth(
        np.log1p(non_link_chars / [max(line.tags, 1) for line in lines]), sigma
    ) * (non_link_chars > 0)
    content_mask = ratios >= two_means_threshold(np.append(ratios, 0))
    containers, articles = _find_enclosing_blocks(lines, blocks)
    main_block = _find_main_block(
        lines, containers, articles, non_link_chars * ratios * content_mask
    )
    main_range = range(*_find_region_bounds(main_block, lines, blocks, content_mask))
    content_regions, aside_indices = _classify_regions(
        main_block,
        main_range,
        lines,
        blocks,
        containers,
        articles,
        boilerplate,
        content_mask,
    )

    selected_indices = {index for region in content_regions for index in region}
    for index in reversed(range(1, len(lines))):
        if (
            index in selected_indices
            and lines[index - 1].block.tag in HEADING_TAGS
            and lines[index].block.tag != "h1"
        ):
            selected_indices.add(index - 1)
    content_indices = sorted(index for index in selected_indices if content_mask[index])

    def is_article_line(index: int, line: Line) -> bool:
        in_content_span = content_indices[0] <= index <= content_indices[-1]
        in_article = articles[line.block] is not None
        if (
            line.block in boilerplate
            or index in aside_indices
            or not (in_content_span or index in selected_indices)
        ):
            return False
        if line.link_share > _LINK_DENSITY_THRESHOLD:
            return line.block.tag == "h1" or (
                (in_content_span or in_article)
                and line.block.tag in PROSE_TAGS - {"li"}
            )
        return in_content_span or in_article or line.block.tag in PROSE_TAGS

    return "\n".join(
        line.text for index, line in enumerate(lines) if is_article_line(index, line)
    )


def _find_boilerplate_blocks(lines: list[Line], blocks: list[Block]) -> set[Block]:
    """Return the boilerplate blocks, whose text is treated as markup.

    A block whose name suggests page layout is treated as a wrapper instead if it contains the main element,
    or both the title and most of the text.
    """
    cumulative_chars = np.cumsum(
        [0, *(len(line.text) * (line.block.tag != "h1") for line in lines)]
    )
    cumulative_titles = np.cumsum([0, *(line.block.tag == "h1" for line in lines)])
    wrappers = set()
    for block in reversed(blocks):
        if block.tag == "main" or block in wrappers:
            wrappers.add(block.parent)
    boilerplate = set()
    for block in blocks:
        is_layout = block.frame and block not in wrappers
        if (
            is_layout
            and block.tag in ("div", "form")
            and cumulative_titles[block.end] > cumulative_titles[block.first]
        ):
            is_layout = (
                2 * (cumulative_chars[block.end] - cumulative_chars[block.first])
                <= cumulative_chars[-1]
            )
        if (
            is_layout
            or (block.insert and block not in wrappers)
            or block.parent in boilerplate
        ):
            boilerplate.add(block)
    return boilerplate


def _find_enclosing_blocks(
    lines: list[Line], blocks: list[Block]
) -> tuple[_AncestorMap, _AncestorMap]:
    """Map each block to its nearest region container and nearest article element. Either may be the block itself."""
    containers, articles = {}, {}
    for block in blocks:
        is_paragraph = (
            block.tag == "div"
            and block.end - block.first == 1
            and lines[block.first].block is block
        )
        containers[block] = (
            containers[block.parent]
            if block.tag in _NON_REGION_TAGS or is_paragraph
            else block
        )
        articles[block] = (
            block if block.tag == "article" else articles.get(block.parent)
        )
    return containers, articles


def _find_main_block(
    lines: list[Line],
    containers: _AncestorMap,
    articles: _AncestorMap,
    weights: np.ndarray,
) -> Block:
    """The block that most directly holds the bulk of the content, or the article element around it."""
    titled_containers = {
        containers[line.block]
        for line in lines
        if line.block.tag == "h1" and line.link_share < _LINK_DENSITY_THRESHOLD
    }

    scores = defaultdict(float)
    for index in np.flatnonzero(weights):
        block = containers[lines[index].block]
        num_signals = (articles[block] is not None) + (
            block in titled_containers and block.tag not in ("html", "body")
        )
        for level in range(_REGION_LEVELS):
            if block:
                scores[block] += (
                    weights[index] * _HEADING_LOOKBACK**num_signals / 2**level
                )
                block = block.parent
    best_block = max(scores, key=scores.get)
    return articles[best_block] or best_block


def _find_region_bounds(
    region: Block, lines: list[Line], blocks: list[Block], content_mask: np.ndarray
) -> tuple[int, int]:
    """Return the region's line range, extended to same-named siblings with content and directly preceding headings."""
    start, end = region.first, region.end
    if region.tag == "section" or (region.names and region.tag != "article"):
        for block in blocks:
            is_matching_sibling = (block.parent, block.tag, block.names) == (
                region.parent,
                region.tag,
                region.names,
            )
            if is_matching_sibling and content_mask[block.first : block.end].any():
                start = min(start, block.first)
                end = max(end, block.end)
    while (
        start
        and lines[start - 1].block.tag in HEADING_TAGS
        and lines[start].block.tag != "h1"
    ):
        start -= 1
    return start, end


def _classify_regions(
    main_block: Block,
    main_range: range,
    lines: list[Line],
    blocks: list[Block],
    containers: _AncestorMap,
    articles: _AncestorMap,
    boilerplate: set[Block],
    content_mask: np.ndarray,
) -> tuple[list[list[int]], set[int]]:
    """Return the line indices of each content region, and those of sidebars and comments not identifiable by name.

    A sidebar consists mostly of links. A user comment has a linked byline, or is separated from the main content
    by a menu and lies outside both the main block's parent and the main element. A notice is a single short,
    unnamed paragraph before the title or after the main content.
    """
    ancestors, block = set(), main_block
    while block := block.parent:
        ancestors.add(block)
    content_blocks = {
        articles[line.block] or containers[line.block]
        for line, is_content in zip(lines, content_mask)
        if is_content
    }
    outermost_regions, nearby_blocks = {}, set()
    for block in blocks:
        outermost_regions[block] = outermost_regions.get(block.parent) or (
            block if block in content_blocks and block not in ancestors else None
        )
        if (
            block.parent in nearby_blocks
            or block.tag == "main"
            or (block is main_block.parent and block.tag not in ("html", "body"))
        ):
            nearby_blocks.add(block)
    regions = defaultdict(list)
    for index, line in enumerate(lines):
        if index not in main_range and line.block not in boilerplate:
            regions[outermost_regions[line.block] or containers[line.block]].append(
                index
            )

    lengths = np.array(
        [
            len(lines[index].text)
            for index in main_range
            if lines[index].block not in boilerplate
        ]
    )
    short_text_threshold = np.average(lengths, weights=lengths) / 2
    link_mask = np.array(
        [
            line.link_share > _LINK_DENSITY_THRESHOLD and line.block not in boilerplate
            for line in lines
        ]
    )
    cumulative_menu_lines = np.cumsum(
        link_mask & [line.block.tag not in PROSE_TAGS - {"li", "td"} for line in lines]
    )

    def is_byline(line: Line) -> bool:
        has_link = line.link_share > 0 and line.block not in boilerplate
        return (
            has_link
            and line.block.tag not in PROSE_TAGS
            and len(line.text) < short_text_threshold
        )

    def is_aside(region: Block, indices: list[int]) -> bool:
        if (
            2 * link_mask[indices].sum() > len(indices)
            and (~link_mask[indices] & content_mask[indices]).sum() <= 1
        ):
            return True
        if region in ancestors or region.parent is main_block.parent:
            return False
        start = indices[0]
        leading_lines = lines[
            start
            - (region.parent not in ancestors and region.parent.first < start) : start
            + 1
        ]
        if start >= main_range.stop and any(map(is_byline, leading_lines)):
            return True
        gap_start, gap_end = (
            (main_range[-1], start)
            if start >= main_range.stop
            else (indices[-1], main_range[0])
        )
        return (
            region not in nearby_blocks
            and cumulative_menu_lines[gap_end] - cumulative_menu_lines[gap_start] > 1
        )

    def is_notice(region: Block, indices: list[int]) -> bool:
        region_lines = [lines[index] for index in indices]
        has_name = (region.names and region not in ancestors) or any(
            line.block.names for line in region_lines
        )
        is_outside = (
            indices[0] >= main_range.stop or lines[main_range.start].block.tag == "h1"
        )
        is_short_paragraph = (
            sum(line.block.tag in PROSE_TAGS for line in region_lines) <= 1
            and sum(len(line.text) for line in region_lines) < short_text_threshold
        )
        return is_outside and is_short_paragraph and not has_name

    content_regions = [list(main_range)]
    aside_indices = set()
    for region, indices in regions.items():
        in_article = any(articles[lines[index].block] for index in indices)
        if not in_article and is_aside(region, indices):
            aside_indices.update(indices)
        elif content_mask[indices].any() and (
            in_article or not is_notice(region, indices)
        ):
            content_regions.append(indices)
    return content_regions, aside_indices
