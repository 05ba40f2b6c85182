"""Extract the main text of web pages using tag ratios (Weninger, Hsu and Han, WWW 2010).

1. Compute each line's text-to-tag ratio. Links, repeated comments or teasers, elements marked up
   as boilerplate, and anything outside the page's article do not count as text.
2. Smooth the ratios with a Gaussian kernel, so a short line is scored with its neighbours.
3. Split lines into dense and sparse using two clusters, with one centroid fixed at zero.
4. Score containers by their dense lines and select the best as content regions. Extracting whole
   regions preserves the article's headings and short paragraphs, even at its edges.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from martworks.llm.page_lines import (
    CONTAINER_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)
from martworks.llm.tasks import as_text, row_udf, with_fields

# A container with a headline is preferred if it has HEADLINE_SHARE of the top-scoring container's
# text. If there is none, every container with at least RIVAL_SHARE counts as content.
HEADLINE_SHARE, RIVAL_SHARE = 0.1, 0.5
# Maximum lines in a comment or teaser, and maximum characters in its byline (author and date).
RECORD_LINES, BYLINE_CHARS = 6, 60
# A line above this link density is a menu entry, unless it is a paragraph or heading.
MENU_LINK_SHARE = 0.6


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel weights at the boundaries."""
    radius = int(3 * sigma)
    if not radius:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return weighted[radius:-radius]


def dense_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper 2-means cluster, with the lower centroid fixed at zero."""
    dense = values > 0
    while dense.any():
        next_dense = dense & (values >= values[dense].mean() / 2)
        if next_dense.sum() == dense.sum():
            break
        dense = next_dense
    return dense


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the text of a page's content regions, in document order."""
    lines, blocks = parse_lines(html)
    chars = np.array([len(line.text) * (1 - line.link_share) for line in lines])
    eligible = _eligible_line_mask(lines, blocks, chars)
    chars = chars * eligible
    if not chars.any():
        return ""

    # The square root keeps one very long paragraph from making all others look sparse.
    ratios = np.sqrt(chars / [max(1, line.tags) for line in lines])
    dense = dense_cluster_mask(gaussian_smooth(ratios, sigma) * (chars > 0))
    regions = _select_content_regions(lines, blocks, chars, dense)
    is_menu = np.array([_is_menu_entry(line) for line in lines])
    content = _element_mask(len(lines), (region for region in regions if region.parent))
    if blocks[0] in regions:
        content |= _expand_dense_runs(lines, dense, eligible & ~is_menu)
    return "\n".join(
        line.text for line, keep in zip(lines, content & eligible & ~is_menu) if keep
    )


def _element_mask(n_lines: int, elements: Iterable[Element]) -> np.ndarray:
    """Return a mask of the lines inside any of the elements."""
    deltas = np.zeros(n_lines + 1, int)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return deltas.cumsum()[:-1] > 0


def _eligible_line_mask(
    lines: Sequence[Line], blocks: Sequence[Element], chars: np.ndarray
) -> np.ndarray:
    """Return a mask of non-boilerplate lines, limited to ``main`` and ``article`` if present."""
    chars_cumsum = np.append(0, chars.cumsum())
    is_core = _element_mask(
        len(lines), (block for block in blocks if block.tag in ("main", "h1"))
    )
    core_cumsum = np.append(0, is_core.cumsum())
    has_article = any(
        block.tag in ("article", "h2") for block in blocks if block.end > block.start
    )

    def is_page_wrapper(block: Element) -> bool:
        # For example, a page-wide form, a "sidebar-layout" container, or an unclosed menu.
        if (
            has_article
            and block.tag in ("form", "nav")
            and block.end - block.start == len(lines)
        ):
            return True
        has_core = core_cumsum[block.end] > core_cumsum[block.start]
        has_most_text = (
            chars_cumsum[block.end] - chars_cumsum[block.start] > chars_cumsum[-1] / 2
        )
        return block.tag != "header" and has_core and has_most_text

    boilerplate = (
        block for block in blocks if block.is_furniture and not is_page_wrapper(block)
    )
    eligible = ~_element_mask(len(lines), boilerplate)
    for tag in ("main", "article"):
        in_tag = eligible & _element_mask(
            len(lines), (block for block in blocks if block.tag == tag)
        )
        if chars[in_tag].any():
            eligible = in_tag
    outside_records = eligible & ~_element_mask(
        len(lines), _find_repeated_records(lines, blocks)
    )
    return outside_records if chars[outside_records].any() else eligible


def _find_repeated_records(
    lines: Sequence[Line], blocks: Sequence[Element]
) -> list[Element]:
    """Find short, repeated containers that all start with a byline or link, such as comments."""
    groups = defaultdict(list)
    for block in blocks:
        if block.tag in ("article", "div") and block.end - block.start > 1:
            groups[block.kind].append(block)

    def is_record(container: Element) -> bool:
        first = lines[container.start]
        is_byline = (
            len(first.text) <= BYLINE_CHARS and first.block.tag not in PROSE_TAGS
        )
        is_teaser = first.link_share == 1 and first.block.tag != "h1"
        return container.end - container.start <= RECORD_LINES and (
            is_byline or is_teaser
        )

    repeated = (
        group
        for group in groups.values()
        if len(group) > 1 and all(map(is_record, group))
    )
    return [container for group in repeated for container in group]


def _select_content_regions(
    lines: Sequence[Line],
    blocks: Sequence[Element],
    chars: np.ndarray,
    dense: np.ndarray,
) -> list[Element]:
    """Return the top-scoring containers, plus siblings that share the best one's names."""
    container_of = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        outer = container_of[block.parent.block]
        is_container = block.tag == "article" or (
            block.tag in CONTAINER_TAGS and block.end - block.start > 1
        )
        container_of[block] = (
            block if is_container and outer.tag != "article" else outer
        )

    scores, prose_chars, headlined = Counter(), Counter(), []
    for line, n_chars, is_dense in zip(lines, chars, dense):
        container = container_of[line.block]
        scores[container] += n_chars * is_dense
        if line.block.tag != "h1":
            prose_chars[container] += n_chars * (is_dense or line.block.tag == "p")
        elif n_chars and container.parent:
            headlined.append(container)

    ((best, max_score),) = scores.most_common(1)
    selected = [elem for elem in scores if scores[elem] >= RIVAL_SHARE * max_score]
    if headlined := [
        elem for elem in headlined if prose_chars[elem] >= HEADLINE_SHARE * max_score
    ]:
        best = max(headlined, key=prose_chars.get)
        selected = [best, *set(selected).intersection(headlined)]
    siblings = (
        elem
        for elem in blocks
        if elem.names == best.names and elem.parent is best.parent
    )
    return [*selected, *siblings] if best.names else selected


def _expand_dense_runs(
    lines: Sequence[Line], dense: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of dense lines and adjacent prose, for text outside any container."""
    is_candidate = dense | (eligible & [line.block.tag in PROSE_TAGS for line in lines])
    run_ids = np.cumsum(~is_candidate)
    return is_candidate & np.isin(run_ids, run_ids[dense])


def _is_menu_entry(line: Line) -> bool:
    is_prose = line.block.tag in PROSE_TAGS and line.block.tag != "li"
    return line.link_share > MENU_LINK_SHARE and not is_prose


def extract_main_text(
    pages: DataFrame, sigma: float = 1.0, column: str = "html"
) -> DataFrame:
    """Add ``text``, the main content of each full page, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. ``sigma`` is the smoothing width, in lines. Malformed HTML is parsed as in a
    browser, stopping at an unterminated tag or comment. Null, empty and boilerplate-only pages
    produce an empty string. Duplicate rows get the same result, and empty input gives empty output.
    Does not shuffle.
    """

    def extract(html: str) -> tuple[str, int]:
        text = main_text(html, sigma)
        return text, len(text)

    return with_fields(
        pages, row_udf(extract, "text string, n_chars long")(as_text(column))
    )
