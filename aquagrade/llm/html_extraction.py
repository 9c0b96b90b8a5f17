"""Main-text extraction using tag-path ratios (based on Wu et al., 2013).

Article blocks share a few tag paths with long, punctuated text; menus and notices do not. For each page, the total
and per-block text length and punctuation count of each path are combined into one score. Scores are smoothed over
neighbouring paths to keep headings and lists with the surrounding prose, then thresholded relative to the maximum.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.llm.frames import valid_utf8_text, flat_map
from aquagrade.llm.html_blocks import HEADING_TAGS, Block, Page, TagPath, parse_page

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<!has-)(?<!with-)(?<!no-)\b(?:ads?|advert\w*|aside|banner|breadcrumbs?|comment(?:s|list)?|complementary|consent"
    r"|contentinfo|cookies?|copyright|foot|footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|recommended|related|replies|reply|share|side|sidebar|signup|social"
    r"|sponsor\w*|subscribe|toolbar|topbar|widget)\b"
)
_ARTICLE_NAME_PATTERN = re.compile(r"^main |\b(?:article|entry|post|story)\b")
_PUNCTUATION = ".,;:!?\u3001\u3002\uff0c\uff01\uff1f\u060c\u0964"

# Score decay factors for smoothing: per step out of a non-repeated element, and per step into any element.
_OUTWARD, _INWARD = 0.1, 0.9
# Score multiplier applied for each of: inside <main>, inside the only <article>, beside or below a headline.
_LANDMARK_BONUS = 6.0
# A path with more than this fraction of its text in links is treated as a link list.
_MAX_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Extract one row (page_id, url, text, n_chars) per row of `pages` (page_id, url, html), without a shuffle.

    Paths scoring at least `threshold` times the page's maximum are content, so tied paths are all kept. Null, empty
    and boilerplate-only pages produce an empty string. Duplicate rows, null ids and null URLs are preserved; other
    columns are dropped. Empty input produces an empty result.
    """

    def extract_row(page_id: int | None, url: str | None, raw_html: str) -> list[tuple]:
        return [(page_id, url, extract_page_text(raw_html, threshold))]

    html_df = pages.select(
        "page_id", F.col("url").cast("string"), valid_utf8_text("html")
    )
    text_df = flat_map(
        html_df, lambda: extract_row, "page_id long, url string, text string"
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(raw_html: str, threshold: float = 0.25) -> str:
    """Return a page's content blocks in document order, separated by blank lines."""
    page = parse_page(raw_html)
    boilerplate_paths = _find_boilerplate_paths(page)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        if block.path not in boilerplate_paths:
            blocks_by_path[block.path].append(block)
    articles = [
        path
        for path in page.paths
        if path.tag == "article" and path not in boilerplate_paths
    ]
    landmarks = [
        _get_subtree_paths(page, (path for path in page.paths if path.tag == "main")),
        _get_subtree_paths(
            page, articles if sum(path.n_elements for path in articles) == 1 else ()
        ),
        _get_subtree_paths(
            page, map(_get_heading_container, _find_headlines(blocks_by_path))
        ),
    ]
    raw_scores = {
        path: _compute_content_score(blocks)
        * _LANDMARK_BONUS ** sum(path in landmark for landmark in landmarks)
        for path, blocks in blocks_by_path.items()
    }
    scores = _smooth_scores(page, raw_scores, blocks_by_path)
    min_score = threshold * max(scores.values(), default=0.0)
    content_paths = {
        path for path, score in scores.items() if score >= min_score and score > 0
    }
    return "\n\n".join(
        block.text for block in page.blocks if block.path in content_paths
    )


def _compute_content_score(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's non-link text length and punctuation count, both total and per block."""
    n_chars = sum(len(block.text) - block.link_chars for block in blocks)
    n_punctuation = 1 + sum(
        map("".join(block.text for block in blocks).count, _PUNCTUATION)
    )
    return (
        n_chars
        * (n_chars / len(blocks))
        * n_punctuation
        * (n_punctuation / len(blocks))
    ) ** 0.25


def _smooth_scores(
    page: Page,
    raw_scores: dict[TagPath, float],
    blocks_by_path: dict[TagPath, list[Block]],
) -> dict[TagPath, float]:
    """Propagate scores through the tree and take the maximum for each path. Link lists keep their raw score.

    Scores propagate without decay out of repeated elements (such as sections or list items) and wrappers inside an
    article. A headline inherits the maximum score within its container.
    """
    article_paths = _get_subtree_paths(
        page, (path for path in page.paths if path.tag == "article")
    )
    propagated = defaultdict(float)
    descendant_max = defaultdict(float)
    for path in reversed(page.paths[1:]):
        skip_decay = (
            path.n_elements > 1
            or path.parent in article_paths
            or path.tag in ("blockquote", "ol", "ul")
        )
        raw_score = raw_scores.get(path, 0.0)
        propagated[path.parent] = max(
            propagated[path.parent],
            raw_score,
            propagated[path] * (1.0 if skip_decay else _OUTWARD),
        )
        descendant_max[path.parent] = max(
            descendant_max[path.parent], raw_score, descendant_max[path]
        )
    for path in page.paths[1:]:
        propagated[path] = max(propagated[path], propagated[path.parent] * _INWARD)
    scores = {}
    headlines = _find_headlines(blocks_by_path)
    for path, blocks in blocks_by_path.items():
        link_density = sum(block.link_chars for block in blocks) / sum(
            len(block.text) for block in blocks
        )
        is_link_list = link_density > _MAX_LINK_DENSITY and path.tag not in HEADING_TAGS
        inherited_score = (
            descendant_max[_get_heading_container(path)]
            if path in headlines
            else propagated[path]
        )
        scores[path] = (
            raw_scores[path] if is_link_list else max(raw_scores[path], inherited_score)
        )
    return scores


def _find_headlines(paths: Collection[TagPath]) -> set[TagPath]:
    """Return the <h1> paths, falling back to the <h2> path if there is exactly one <h2> element."""
    h1_paths, h2_paths = (
        {path for path in paths if path.tag == tag} for tag in ("h1", "h2")
    )
    return h1_paths or (
        h2_paths if sum(path.n_elements for path in h2_paths) == 1 else set()
    )


def _is_header(path: TagPath) -> bool:
    return path.tag in ("header", "hgroup") or "header" in path.names


def _get_heading_container(heading: TagPath) -> TagPath:
    return heading.parent.parent if _is_header(heading.parent) else heading.parent


def _find_boilerplate_paths(page: Page) -> set[TagPath]:
    """Return the paths that are hidden or marked as boilerplate, along with their descendants.

    Boilerplate markers are ignored on article wrappers, such as a form around the whole page, and on headings in
    the article's own header.
    """
    char_counts = Counter()
    h1_ancestors = set()
    wrappers = set()
    for block in page.blocks:
        char_counts[block.path] += len(block.text)
    total_chars = char_counts.total()
    for path in reversed(page.paths[1:]):
        char_counts[path.parent] += char_counts[path]
        if path.tag == "h1" or path in h1_ancestors:
            h1_ancestors.add(path.parent)
        if (
            path.tag == "main"
            or path in wrappers
            or (path in h1_ancestors and 2 * char_counts[path] > total_chars)
        ):
            wrappers.update((path, path.parent))
    article_paths = _get_subtree_paths(
        page,
        (
            path
            for path in page.paths
            if _ARTICLE_NAME_PATTERN.search(f"{path.tag} {path.names}")
        ),
    )
    article_headers = set(filter(_is_header, article_paths))

    def is_boilerplate(path: TagPath) -> bool:
        if (
            path in wrappers
            or path in article_headers
            or (path.tag == "article" and path in h1_ancestors)
        ):
            return False
        if (
            path.parent in article_headers
            and path.tag not in HEADING_TAGS
            and path not in h1_ancestors
        ):
            return True
        return path.tag in _BOILERPLATE_TAGS or bool(
            _BOILERPLATE_NAME_PATTERN.search(path.names)
        )

    return _get_subtree_paths(
        page, (path for path in page.paths if path.is_hidden or is_boilerplate(path))
    )


def _get_subtree_paths(page: Page, roots: Iterable[TagPath]) -> set[TagPath]:
    """Return the given paths and all their descendants."""
    subtree_paths = set(roots)
    for path in page.paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths
