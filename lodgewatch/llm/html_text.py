"""Extract the main text of web pages using line-block text density.

The markup is stripped and the text is split into lines, with blank lines inserted at structural boundaries. Line
lengths are summed over a sliding window. A run of text counts as a dense block if the sum reaches a threshold, and
it ends where the sum drops to zero (Chen, "General Web Page Content Extraction Based on the Line Block Distribution
Function", 2010). Blank lines are derived from element nesting rather than source line breaks, so minified and
indented pages give the same result. An article without article markup may span several dense blocks.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, dropwhile, pairwise, takewhile
from math import inf

import pyarrow as pa
from pyspark.sql import Column

from lodgewatch.llm.batches import decode_strings, apply_text_udf
from lodgewatch.llm.html_lines import (
    Element,
    Line,
    split_name_words,
    extract_page_lines,
)

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80
# A title starts the article if the text below it is at least this fraction of the largest dense block.
TITLED_BODY_SHARE = 0.25
# A separate article element shorter than this fraction of the main text is treated as a teaser for another page.
SECOND_BODY_SHARE = 0.6
# Lines with a higher link density are treated as menu entries, except for headings and sentences in the article.
MAX_LINK_DENSITY = 0.7

_SENTENCE_ENDS = tuple(".!?。")
# CSS class names that identify an article's lead paragraph.
_LEAD_WORDS = frozenset("intro lead lede standfirst".split())
# Headings that introduce reader comments or related-content sections.
_BOILERPLATE_HEADING = re.compile(
    r"((\d+|no|readers?'?|user) )?comments( \(\d+\))?|\d+ (comments?|repl(y|ies)|responses?)( (to|on) [“\"].*)?"
    r"|(add|leave|post) a (comment|reply)|related (articles|posts|stories)|you (may|might) also like",
    re.IGNORECASE,
)


def main_text(
    html_col: Column | str,
    window_lines: int = WINDOW_LINES,
    surge_chars: int = DENSITY_THRESHOLD_CHARS,
) -> Column:
    """Extract the article text from an HTML column, joining its blocks in page order with single spaces.

    Character references are decoded and whitespace within a block is collapsed. Boilerplate is removed: menus,
    headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments. Null, empty and
    boilerplate-only pages return an empty string. Pages are processed independently, without truncation or a shuffle,
    so duplicate rows and other columns do not affect the result. If two dense blocks tie, both are kept.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article(html, window_lines, surge_chars)
                for html in decode_strings(pages)
            ],
            pa.string(),
        )

    return apply_text_udf(html_col, lambda: extract_batch, "string")


def extract_article(
    html: str,
    window_lines: int = WINDOW_LINES,
    surge_chars: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Extract the article text from a single HTML page. See `main_text` for details."""
    content_lines = [
        line
        for line in _drop_comment_sections(extract_page_lines(html))
        if not _is_menu_entry(line)
    ]
    content_lines = _drop_nested_articles(content_lines, surge_chars)
    lines = _insert_blank_lines(content_lines, window_lines)
    line_lengths = [len(line.text) if line else 0 for line in lines]
    # Cap the density threshold so that a marked-up article is detected however short it is.
    surge_chars = min(
        surge_chars,
        max(
            (len(line.text) for line in content_lines if line.element.article),
            default=inf,
        ),
    )
    blocks, dense_blocks = (
        [
            [line for line in lines[span] if line]
            for span in find_dense_spans(line_lengths, window_lines, min_chars)
        ]
        for min_chars in (0, surge_chars)
    )
    return " ".join(
        line.text for line in _select_article_lines(blocks, dense_blocks, surge_chars)
    )


def find_dense_spans(
    line_lengths: list[int], window_lines: int, surge_chars: int
) -> list[slice]:
    """Return the spans of lines whose rolling character count reaches the density threshold.

    A span starts when the sum over the last `window_lines` lines becomes nonzero and ends when it returns to 0. The
    threshold is `surge_chars`, capped at half the page's peak sum so that very short articles are still detected.
    """
    prefix_sums = [0, *accumulate([*line_lengths, *[0] * window_lines])]
    window_sums = [
        prefix_sums[end] - prefix_sums[max(end - window_lines, 0)]
        for end in range(1, len(prefix_sums))
    ]
    threshold = min(surge_chars, max(window_sums) / 2)
    spans, start, reached_threshold = [], 0, False
    for index, window_sum in enumerate(window_sums):
        if window_sum:
            reached_threshold |= window_sum >= threshold
        else:
            if reached_threshold:
                spans.append(slice(start, index - window_lines + 1))
            start, reached_threshold = index + 1, False
    return spans


def _drop_comment_sections(lines: list[Line]) -> Iterator[Line]:
    """Drop lines from a boilerplate heading until its container ends or a heading of equal or higher rank begins."""
    section_heading = None
    for line in lines:
        element = line.element
        if section_heading and (
            "h1" <= element.heading <= section_heading.heading
            or not section_heading.container.holds(element)
        ):
            section_heading = None
        if (
            not section_heading
            and element.heading > "h1"
            and _BOILERPLATE_HEADING.fullmatch(line.text.rstrip(":"))
        ):
            section_heading = element
        if not section_heading:
            yield line


def _drop_nested_articles(lines: list[Line], surge_chars: int) -> list[Line]:
    """Drop nested articles as comments if the outer article has enough text and none of them contains the title."""
    outer_lines = [line for line in lines if line.element.articles < 2]
    outer_body_lines = [
        line
        for line in outer_lines
        if line.element.articles and not line.element.heading
    ]
    has_nested_title = any(
        _is_title(line) for line in lines if line.element.articles > 1
    )
    return (
        outer_lines
        if _total_chars(outer_body_lines) >= surge_chars and not has_nested_title
        else lines
    )


def _is_menu_entry(line: Line) -> bool:
    is_article_text = line.element.article and (
        line.element.heading or line.text.endswith(_SENTENCE_ENDS)
    )
    return not (
        is_article_text or _is_title(line)
    ) and line.link_chars > MAX_LINK_DENSITY * len(line.text)


def _insert_blank_lines(lines: list[Line], window_lines: int) -> list[Line | None]:
    """Insert blank lines, represented by None, at structural boundaries."""
    padded_lines: list[Line | None] = list(lines[:1])
    for previous, line in pairwise(lines):
        padded_lines += [
            *[None] * _count_blank_lines(previous, line, window_lines),
            line,
        ]
    return padded_lines


def _count_blank_lines(previous: Line, line: Line, window_lines: int) -> int:
    """Return the number of blank lines to insert between two lines.

    The gap is wide enough to end a block at the boundary of a marked-up article, but never inside one. After a title
    or lead paragraph, it can end a block only if the next line is a title.
    """
    n_in_article = previous.element.article + line.element.article
    keep_together = n_in_article == 2 or (
        (_is_title(previous) or _is_lead(previous)) and not _is_title(line)
    )
    distance = (
        window_lines
        if n_in_article == 1
        else _structural_distance(previous.element, line.element, window_lines)
    )
    return min(distance, window_lines - keep_together)


def _structural_distance(first: Element, second: Element, cutoff: int) -> int:
    """Return 0 for structurally equivalent elements, otherwise 1 plus the number of containers exited or entered."""
    a, b = first.container, second.container
    same_structure = a.depth == b.depth and (first is a) == (second is b)
    distance = 1
    while a is not b and (same_structure or distance < cutoff):
        same_structure = same_structure and (a.tag, a.style_name) == (
            b.tag,
            b.style_name,
        )
        ascend_a = a.depth >= b.depth
        ascend_b = b.depth >= a.depth
        a = a.outer if ascend_a else a
        b = b.outer if ascend_b else b
        distance += ascend_a + ascend_b
    return 0 if same_structure else distance


def _select_article_lines(
    blocks: list[list[Line]], dense_blocks: list[list[Line]], surge_chars: int
) -> list[Line]:
    """Select the lines that make up the article.

    In order of preference: the marked-up block containing the title, the content following the title, the marked-up
    blocks, or all dense blocks. `blocks` holds every text block, and `dense_blocks` those that reach the threshold.
    """
    article_blocks = list(filter(_is_marked_as_article, dense_blocks))
    if titled_blocks := [
        block for block in article_blocks if any(map(_is_title, block))
    ]:
        return max(titled_blocks, key=_total_chars)
    dense_start_ids = {id(block[0]) for block in dense_blocks}
    needs_title = not any(map(_has_title, dense_blocks))
    # Include content that misses the density threshold: lists or poems with short lines, and titles with only a byline.
    sections = [
        block
        for block in blocks
        if id(block[0]) in dense_start_ids
        or _total_chars(block) >= surge_chars
        or (needs_title and _has_title(block))
    ]
    sections_from_title = list(
        dropwhile(lambda section: not _has_title(section), sections)
    )
    chars_from_title = sum(
        map(
            _total_chars,
            takewhile(
                lambda section: not _is_marked_as_article(section), sections_from_title
            ),
        )
    )
    if sections_from_title and chars_from_title >= TITLED_BODY_SHARE * max(
        map(_total_chars, dense_blocks)
    ):
        return _merge_sections(blocks, sections_from_title, chars_from_title)
    max_block_chars = max(map(_total_chars, article_blocks or dense_blocks), default=0)
    if article_blocks or not dense_blocks:
        return [
            line
            for block in article_blocks
            if not _is_teaser(block, max_block_chars)
            for line in block
        ]
    return _merge_sections(blocks, sections, max_block_chars)


def _merge_sections(
    blocks: list[list[Line]], sections: list[list[Line]], main_chars: int
) -> list[Line]:
    """Merge sections into one article, including low-density lines between them or within their containers."""
    main_section = max(
        sections,
        key=lambda section: (not _is_link_list(section), _total_chars(section)),
    )

    def is_content(block: list[Line]) -> bool:
        return (
            block is main_section
            or _has_title(block)
            or not (_is_teaser(block, main_chars) or _is_link_list(block))
        )

    content_sections = list(filter(is_content, sections))
    # If the article uses paragraphs, treat trailing bare text in an unnamed container as boilerplate.
    while (
        not _is_bare_container_text(main_section)
        and _is_bare_container_text(content_sections[-1])
        and not any(line.element.style_name for line in content_sections[-1])
    ):
        content_sections.pop()

    lines = [line for block in filter(is_content, blocks) for line in block]
    containers = {
        line.element.container for section in content_sections for line in section
    }
    first_index = next(
        index for index, line in enumerate(lines) if line is content_sections[0][0]
    )
    contained_indices = [
        index
        for index, line in enumerate(lines)
        if line.element.container in containers
    ]
    start = first_index if _has_title(content_sections[0]) else contained_indices[0]
    stop = contained_indices[-1] + 1
    open_containers = [
        container
        for container in containers
        if container.tag not in ("html", "body")
        and container.holds(lines[stop - 1].element)
    ]
    outermost = min(
        open_containers, key=lambda container: container.number, default=None
    )
    return [
        *lines[start:stop],
        *takewhile(
            lambda line: outermost and outermost.holds(line.element), lines[stop:]
        ),
    ]


def _has_title(body: list[Line]) -> bool:
    return any(map(_is_title, body[:-1]))


def _is_marked_as_article(body: list[Line]) -> bool:
    return body[-1].element.article


def _is_teaser(body: list[Line], main_chars: int) -> bool:
    return (
        body[-1].element.articles > 0
        and _total_chars(body) < SECOND_BODY_SHARE * main_chars
    )


def _is_link_list(body: list[Line]) -> bool:
    """Check for multiple entries that are all mostly link text (e.g. a link plus a date) and are not sentences."""
    entries = [line for line in body if not line.element.heading]
    link_flags = (
        2 * line.link_chars > len(line.text) and not line.text.endswith(_SENTENCE_ENDS)
        for line in entries
    )
    return len(entries) > 1 and all(link_flags)


def _is_bare_container_text(body: list[Line]) -> bool:
    return all(
        line.element is line.element.container and not line.element.article
        for line in body
    )


def _is_title(line: Line) -> bool:
    return line.element.heading == "h1"


def _is_lead(line: Line) -> bool:
    return not _LEAD_WORDS.isdisjoint(
        split_name_words(
            f"{line.element.style_name} {line.element.container.style_name}"
        )
    )


def _total_chars(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)
