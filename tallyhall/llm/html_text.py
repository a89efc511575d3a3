"""Main text extraction using tag-path ratios, based on Wu et al., "Web News Extraction via Path Ratios".

Article paragraphs share a tag path and are dense in text and punctuation, unlike menus and notices.
Each path gets four features: text length and punctuation count, both in total and per block. These are
smoothed over similar paths, which boosts the headline, lists and emphasis within the article, then
combined by geometric mean. Paths that reach a given fraction of the best score are treated as content.
Paths whose markup identifies them as boilerplate are excluded. The job is a single map over the pages.
"""

import math
import re
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyhall.llm.tag_paths import (
    BLOCK_TAGS,
    HEADED_CELL_TAG,
    HEADING_TAGS,
    Block,
    TagPath,
    parse_page,
    get_block_text,
)
from tallyhall.llm.text import apply_text_udf

# Tags, and words in class, id and role attributes, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_PROSE_TAGS = frozenset("blockquote dl figure ol p pre table ul".split())
_SECTION_PART_TAGS = HEADING_TAGS | frozenset(
    "caption dd dt figcaption hgroup li tbody td tfoot th thead tr".split()
)
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？।؟،]")

# Fraction of a feature that propagates between a path and its parent, depending on the path's last tag.
_PROSE_DECAY = 0.85
_SECTION_DECAY = 0.9
_CONTAINER_DECAY = 0.5
_ARTICLE_DECAY = 0.1

_OUTSIDE_ARTICLE_WEIGHT = 0.05
_MAX_LINK_DENSITY = 0.6
_CHARS_PER_PUNCTUATION_MARK = 200


def main_text(html: Column | str, threshold: float = 0.4) -> Column:
    """Return a page's content blocks in order, separated by blank lines, or an empty string if it has none.

    Character references are decoded, and whitespace within a block, including line breaks, is collapsed to
    one space. A path is content if its score is at least ``threshold`` times the best score on the page.
    """
    return apply_text_udf(partial(_extract_batch, threshold=threshold), "string", html)


def with_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = 0.4
) -> DataFrame:
    """Add a ``text`` column with each page's main text, replacing any existing column of that name.

    Null is treated as an empty page. Pages are parsed in full regardless of length, depth or unclosed tags,
    and tied paths are all kept. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output.
    """
    return pages.withColumn("text", main_text(html_col, threshold))


def extract_main_text(html: str, threshold: float = 0.4) -> str:
    """Extract the main text from a single HTML page."""
    paths, blocks = parse_page(html)
    boilerplate_paths = _find_boilerplate_paths(paths, blocks, ("h1", "main"))
    if not _has_main_content(paths, blocks, boilerplate_paths):
        boilerplate_paths = _find_boilerplate_paths(paths, blocks, ("h1", "h2", "main"))
    article_paths = _find_article_paths(
        [path for path in paths if path not in boilerplate_paths]
    )
    blocks = [
        [(path, text) for path, text in block if path not in boilerplate_paths]
        for block in blocks
    ]
    blocks = _drop_link_lists(paths, blocks)
    features = _compute_path_features(blocks, article_paths)
    smoothed = _smooth_features(paths, features, article_paths)
    scores = {
        path: math.prod(values) ** (1 / len(values))
        for path, values in smoothed.items()
    }
    min_score = threshold * max((scores[path] for path in features), default=0)
    texts = (
        get_block_text(
            [(path, text) for path, text in block if scores[path] >= min_score]
        )
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def _extract_batch(pages: pa.Array, threshold: float) -> pa.Array:
    return pa.array(
        [extract_main_text(html, threshold) for html in pages.to_pylist()], pa.string()
    )


def _is_article(path: TagPath) -> bool:
    return path.tag in ("article", "main")


def _matches_with_descendants(paths: list[TagPath], predicate) -> set[TagPath]:
    """Return the paths that match the predicate, plus their descendants."""
    matches = set()
    for path in paths:
        if path.parent in matches or predicate(path):
            matches.add(path)
    return matches


def _matches_with_ancestors(paths: list[TagPath], predicate) -> set[TagPath]:
    """Return the paths that match the predicate, plus their ancestors."""
    matches = set()
    for path in reversed(paths):
        if path in matches or predicate(path):
            matches |= {path, path.parent}
    return matches


def _find_article_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return the paths inside the innermost article elements with a headline, falling back to any article element."""
    headline_ancestors = _matches_with_ancestors(paths, lambda path: path.tag == "h1")
    titled_articles = {
        path for path in paths if _is_article(path) and path in headline_ancestors
    }
    enclosing_paths = _matches_with_ancestors(
        paths, lambda path: not titled_articles.isdisjoint(path.children.values())
    )
    return _matches_with_descendants(
        paths,
        (
            (titled_articles - enclosing_paths).__contains__
            if titled_articles
            else _is_article
        ),
    )


def _has_main_content(
    paths: list[TagPath], blocks: list[Block], boilerplate_paths: set[TagPath]
) -> bool:
    """Check for an article element, or any text other than headings and links, outside the boilerplate."""
    if any(_is_article(path) for path in paths if path not in boilerplate_paths):
        return True
    non_body_paths = boilerplate_paths | _matches_with_descendants(
        paths, lambda path: path.tag == "a" or path.tag in HEADING_TAGS
    )
    return any(
        text.strip()
        for block in blocks
        for path, text in block
        if path not in non_body_paths
    )


def _find_boilerplate_paths(
    paths: list[TagPath], blocks: list[Block], headline_tags: tuple[str, ...]
) -> set[TagPath]:
    text_lengths = dict.fromkeys(paths, 0)
    for block in blocks:
        for path, text in block:
            text_lengths[path] += len(text.strip())
    for path in paths[:0:-1]:
        text_lengths[path.parent] += text_lengths[path]
    article_paths = _matches_with_descendants(paths, _is_article)
    article_ancestors = _matches_with_ancestors(paths, _is_article)
    headline_ancestors = _matches_with_ancestors(
        paths, lambda path: path.tag in headline_tags
    )
    code_paths = _matches_with_descendants(
        paths, lambda path: path.tag in ("pre", "code")
    )

    def is_page_level(path: TagPath) -> bool:
        return path not in article_paths and _ARTICLE_NAMES.isdisjoint(
            path.names | path.parent.names
        )

    def is_boilerplate(path: TagPath) -> bool:
        # An element containing the headline and most of the text is a layout wrapper or an unclosed tag.
        is_wrapper = (
            path in headline_ancestors
            and 2 * text_lengths[path] > text_lengths[paths[0]]
        )
        if (
            path.tag in _BOILERPLATE_TAGS
            or path.tag == "header"
            and is_page_level(path)
        ):
            return not (is_wrapper and path in article_ancestors)
        if is_wrapper or path in code_paths or path.tag in HEADING_TAGS:
            return False
        is_page_header = "header" in path.names and is_page_level(path)
        return (
            path.tag == "form"
            or is_page_header
            or not _BOILERPLATE_NAMES.isdisjoint(path.names)
        )

    return _matches_with_descendants(paths, is_boilerplate)


def _drop_link_lists(paths: list[TagPath], blocks: list[Block]) -> list[Block]:
    """Drop link-only rows, and the blocks of paths whose page-wide link density exceeds ``_MAX_LINK_DENSITY``."""
    link_paths = _matches_with_descendants(paths, lambda path: path.tag == "a")
    enclosing_block = {}
    excess_link_chars = dict.fromkeys(paths, 0.0)
    for path in paths:
        enclosing_block[path] = (
            path
            if path.tag in BLOCK_TAGS or not path.parent
            else enclosing_block[path.parent]
        )
    for block in blocks:
        for path, text in block:
            excess_link_chars[enclosing_block[path]] += len(text.strip()) * (
                (path in link_paths) - _MAX_LINK_DENSITY
            )
    link_lists = {
        path for path in paths if excess_link_chars[path] > 0 and path.tag != "h1"
    }
    text_blocks = (block for block in blocks if not _is_row_of_links(block, link_paths))
    return [
        [
            (path, text)
            for path, text in block
            if enclosing_block[path] not in link_lists
        ]
        for block in text_blocks
    ]


def _is_row_of_links(block: Block, link_paths: set[TagPath]) -> bool:
    """Check whether the block consists of multiple links with no words or punctuation outside them."""
    if (
        sum(is_link for is_link, _ in groupby(path in link_paths for path, _ in block))
        < 2
    ):
        return False
    non_link_text = "".join(text for path, text in block if path not in link_paths)
    return not any(map(str.isalnum, non_link_text)) and not _PUNCTUATION.search(
        non_link_text
    )


def _compute_path_features(
    blocks: list[Block], article_paths: set[TagPath]
) -> dict[TagPath, tuple[float, ...]]:
    """Compute each path's text length and punctuation count, in total and averaged per block."""
    totals = {}
    for block_index, block in enumerate(blocks):
        for path, text in block:
            if length := len(text.strip()):
                # Add a small length-based pseudocount so that pages without punctuation can still be ranked.
                num_marks = (
                    len(_PUNCTUATION.findall(text))
                    + length / _CHARS_PER_PUNCTUATION_MARK
                )
                total_length, total_marks, num_blocks, last_block_index = totals.get(
                    path, (0, 0, 0, None)
                )
                totals[path] = (
                    total_length + length,
                    total_marks + num_marks,
                    num_blocks + (last_block_index != block_index),
                    block_index,
                )
    outside_weight = 1 if article_paths.isdisjoint(totals) else _OUTSIDE_ARTICLE_WEIGHT
    return {
        path: _scale(
            (length, num_marks, length / num_blocks, num_marks / num_blocks),
            1 if path in article_paths else outside_weight,
        )
        for path, (length, num_marks, num_blocks, _) in totals.items()
    }


def _smooth_features(
    paths: list[TagPath], features: dict, article_paths: set[TagPath]
) -> dict[TagPath, tuple[float, ...]]:
    """Propagate features through the path tree, decaying along each edge and keeping the maximum at each path."""
    smoothed = {path: features.get(path, (0, 0, 0, 0)) for path in paths}
    body_path = max(features, key=features.get, default=None)
    body_ancestors = _matches_with_ancestors(paths, lambda path: path is body_path)
    edges = [
        (path, path.parent, _decay_factor(path, article_paths, body_ancestors))
        for path in paths[1:]
    ]
    for source, target, decay in [
        *reversed(edges),
        *((parent, child, decay) for child, parent, decay in edges),
    ]:
        smoothed[target] = tuple(
            map(max, smoothed[target], _scale(smoothed[source], decay))
        )
    return smoothed


def _decay_factor(
    path: TagPath, article_paths: set[TagPath], body_ancestors: set[TagPath]
) -> float:
    if path.tag == HEADED_CELL_TAG and path in body_ancestors:
        return _ARTICLE_DECAY
    if path.tag not in BLOCK_TAGS or path.tag in _SECTION_PART_TAGS:
        return 1.0
    if _is_article(path):
        return _ARTICLE_DECAY
    if path in article_paths or not _ARTICLE_NAMES.isdisjoint(path.parent.names):
        return _SECTION_DECAY
    return _PROSE_DECAY if path.tag in _PROSE_TAGS else _CONTAINER_DECAY


def _scale(values: tuple[float, ...], factor: float) -> tuple[float, ...]:
    return values if factor == 1 else tuple(value * factor for value in values)
