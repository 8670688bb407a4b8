"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each element gets a density score that measures this, and a
density sum over its children, which peaks at the element containing the article's paragraphs. The minimum density
on the path from that element to the body is the threshold for classifying other parts of the page as content.

Density cannot distinguish a long notice or user comment from a paragraph, so boilerplate identifiable from the
markup is removed first. Pages are independent: no shuffle is needed, and a task holds one DOM tree at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from hexgrowth.llm.arrays import split_batches
from hexgrowth.llm.markup import BLOCK_TAGS, VOID_TAGS, parse_attributes, scan_tags
from hexgrowth.workspace import repartition_if_small

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Menus lower the threshold enough for any fine print to pass, so a separate region must also reach this fraction
# of the page's peak density sum.
_MIN_PEAK_RATIO = 0.25

_MAX_BYLINE_CHARS = 60

# Open elements that a start tag implicitly closes, per the HTML spec. Block tags also close an open paragraph.
_IMPLIED_END_TAGS = {
    "a": ["a"],
    "li": ["li"],
    "dt": ["dd", "dt"],
    "dd": ["dd", "dt"],
    "tr": ["tr"],
}
_IMPLIED_END_TAGS |= {"td": ["td", "th"], "th": ["td", "th"]}
_SCOPE_TAGS = ("dl", "menu", "ol", "table", "ul")

# Tags, ARIA roles, class/id words and headings that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav noscript object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORD = re.compile(
    "(?:bottom|left|main|page|reader|right|side|site|sub|top|user)?"
    "(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|copyright|discussion"
    "|foot|footer|gdpr|masthead|menu|modal|nav|navigation|newsletter|notice|pager|pagination|popup|promo|recommended"
    "|related|replies|reply|share|sharing|side|signup|social|sponsor|sponsored|subscribe|toolbar|topbar|widget)"
    "(?:area|bar|block|box|container|form|links|list|slot|unit|wrap|wrapper)?"
)
_BOILERPLATE_HEADING = re.compile(
    r"comments?|replies|advertisements?|sponsored(?: content| links)?|related (?:articles|links|posts|stories)"
)
_THREAD_HEADING = re.compile(
    r"(?:\d+|reader) (?:comments?|replies)|(?:comments?|replies)[ (:]*\d+|leave a (?:comment|reply)"
)

# Class name qualifiers that describe layout or topic rather than purpose, and words that mark an article container.
_QUALIFIER = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_A-Z].*")
_ARTICLE_WORDS = frozenset("article entry post story".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's full ``html``.

    Returns one row per input row, with ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are
    joined with newlines in document order. Null, empty and contentless pages produce empty text; malformed or deeply
    nested markup does not raise. Null and duplicate IDs and URLs are passed through, other columns are ignored, and
    empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            texts = pa.array(
                [main_text(html or "") for html in batch["html"].to_pylist()],
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "make_valid_utf8(html) AS html",
    )
    extracted_df = repartition_if_small(html_df).mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


class Element:
    """A DOM node. ``content`` holds its text and child elements in document order."""

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.in_article = (
            tag in ("article", "main") or parent is not None and parent.in_article
        )
        self.content: list[Element | str] = []
        self.children: list[Element] = []
        self.name_words: set[str] = set()
        self.own_chars = self.chars = self.tags = self.link_chars = self.links = (
            self.paragraphs
        ) = 0
        self.density = self.density_sum = 0.0
        self.peak = self
        self.has_title = self.is_furniture = self.is_content = False


def main_text(html: str) -> str:
    elements = _parse_elements(html)
    body = elements[0]
    _compute_subtree_counts(elements)
    _mark_boilerplate(elements)
    elements = [element for element in elements if not element.is_furniture]
    _compute_subtree_counts(elements)
    if not body.chars:
        return ""
    _measure_density(elements)
    _mark_content(elements)
    return "\n".join(
        filter(None, (" ".join(block.split()) for block in _content_blocks(body)))
    )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by how much rarer links are in the element than in the whole page."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * max(0.0, math.log(chars / max(link_chars, 1) * tags / max(links, 1), base))
    )


def _parse_elements(html: str) -> list[Element]:
    """Parse HTML and return the body and all its descendants in pre-order."""
    elements = [Element("body", "", None)]
    stack, depths = elements[:], {}

    def innermost_depth(tags) -> int:
        return max((depths[tag][-1] for tag in tags if depths.get(tag)), default=0)

    def pop_to_depth(depth: int) -> None:
        while len(stack) > depth:
            depths[stack.pop().tag].pop()

    for tag, attributes, raw_content, text in scan_tags(html):
        if tag.startswith("/") and depths.get(tag[1:]):
            pop_to_depth(depths[tag[1:]][-1])
        elif tag in ("/p", "/br"):
            stack[-1].content.append(Element("br", "", stack[-1]))
        elif (
            raw_content is None
            and tag not in ("", "html", "head", "body")
            and not tag.startswith("/")
        ):
            if tag in BLOCK_TAGS and tag != "br" and depths.get("p"):
                pop_to_depth(depths["p"][-1])
            if (
                tag in _IMPLIED_END_TAGS
                and (depth := innermost_depth(_IMPLIED_END_TAGS[tag]))
                and depth > innermost_depth(_SCOPE_TAGS)
            ):
                pop_to_depth(depth)
            elements.append(element := Element(tag, attributes, stack[-1]))
            stack[-1].content.append(element)
            stack[-1].children.append(element)
            if tag not in VOID_TAGS and not (
                tag in ("svg", "math") and attributes.endswith("/")
            ):
                depths.setdefault(tag, []).append(len(stack))
                stack.append(element)
        if text:
            stack[-1].content.append(text)
            stack[-1].own_chars += len(text.strip())
    return elements


def _compute_subtree_counts(elements: list[Element]) -> None:
    """Aggregate character, tag and link counts over each element's subtree, excluding boilerplate."""
    for element in reversed(elements):
        element.children = [
            child for child in element.children if not child.is_furniture
        ]
        element.chars, element.tags, element.link_chars, element.links = (
            element.own_chars,
            0,
            0,
            0,
        )
        element.has_title, element.paragraphs = element.tag in ("h1", "main"), int(
            element.tag == "p"
        )
        for child in element.children:
            element.chars += child.chars
            element.tags += child.tags + 1
            element.link_chars += child.link_chars
            element.links += child.links
            element.paragraphs += child.paragraphs
            element.has_title |= child.has_title
        if element.tag == "a" and "href" in element.attributes.lower():
            element.link_chars, element.links = element.chars, 1


def _mark_boilerplate(elements: list[Element]) -> None:
    for parent in elements:
        in_thread = after_prose = False
        for element in parent.children:
            # After the article text, a heading like "3 comments" starts a comment thread, even without a container.
            # Before the text, it is just a comment count.
            in_thread |= after_prose and bool(
                _THREAD_HEADING.fullmatch(_heading_text(element))
            )
            in_thread &= not element.has_title
            after_prose |= element.paragraphs > 0 and element.chars > _MAX_BYLINE_CHARS
            element.is_furniture = (
                parent.is_furniture
                or in_thread
                or _is_boilerplate(element, elements[0])
            )


def _is_boilerplate(element: Element, body: Element) -> bool:
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.tag == "header"
        and not _belongs_to_article(element)
    ):
        return True
    is_candidate = (
        _has_boilerplate_label(element)
        or body.has_title
        and (_is_comment_thread(element) or _is_copyright_notice(element))
    )
    if element.tag == "form":
        is_candidate |= (
            body.has_title
            or element.paragraphs < 2
            or 5 * element.chars < 4 * body.chars
        )
    if element.attributes:
        attributes = parse_attributes(element.attributes)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
            return True
        element.name_words = _name_words(attributes)
        has_boilerplate_name = any(map(_BOILERPLATE_WORD.fullmatch, element.name_words))
        has_boilerplate_name |= (
            "header" in element.name_words and not _belongs_to_article(element)
        )
        is_candidate |= (
            has_boilerplate_name
            and element.tag not in _HEADING_TAGS
            and element.parent.tag not in ("code", "pre")
        )
    # A form or a "sidebar-layout" wrapper may contain the whole page, including the article.
    return is_candidate and not (
        element.has_title and (element.paragraphs > 1 or 2 * element.chars > body.chars)
    )


def _name_words(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return {
        word.lower()
        for name in names
        for word in _NAME_WORDS.findall(_QUALIFIER.sub("", name))
    }


def _belongs_to_article(header: Element) -> bool:
    return header.in_article or any(
        element.name_words & _ARTICLE_WORDS for element in (header, header.parent)
    )


def _has_boilerplate_label(element: Element) -> bool:
    label = (
        _heading_text(element.children[0])
        if element.tag in _CONTAINER_TAGS and element.children
        else ""
    )
    return bool(
        _BOILERPLATE_HEADING.fullmatch(label) or _THREAD_HEADING.fullmatch(label)
    )


def _is_copyright_notice(element: Element) -> bool:
    """Return whether the element is a container that is outside any article and starts with a copyright sign."""
    if element.tag not in _CONTAINER_TAGS or element.in_article:
        return False
    leading = (
        element.children[0] if element.children and not element.own_chars else element
    )
    return (leading is element or leading.tag not in _CONTAINER_TAGS) and _own_text(
        leading
    ).lstrip().startswith("©")


def _heading_text(element: Element) -> str:
    """Return a heading's direct text, normalized and lowercased, or an empty string for other elements."""
    return (
        " ".join(_own_text(element).lower().split()).rstrip(" :()")
        if element.tag in _HEADING_TAGS
        else ""
    )


def _own_text(element: Element) -> str:
    return "".join(part for part in element.content if isinstance(part, str))


def _is_comment_thread(element: Element) -> bool:
    """Return whether the element consists mostly of posts, each a short byline followed by a text block."""
    posts = [
        child
        for child in element.children
        if len(child.children) > 1 and child.tag in ("article", "div", "li")
    ]
    posts = [
        post
        for post in posts
        if _is_byline(post.children[0])
        and any(c.tag in BLOCK_TAGS for c in post.children[1:])
    ]
    return len(posts) > 1 and 5 * sum(post.chars for post in posts) > 4 * element.chars


def _is_byline(element: Element) -> bool:
    is_plain_paragraph = element.tag in ("div", "p") and not (
        element.attributes or element.children
    )
    return (
        0 < element.chars <= _MAX_BYLINE_CHARS
        and element.tag not in _HEADING_TAGS
        and not is_plain_paragraph
    )


def _measure_density(elements: list[Element]) -> None:
    """Set each element's ``density``, ``density_sum`` and ``peak`` (the subtree node with the highest sum)."""
    page_link_ratio = max(elements[0].link_chars, 1) / elements[0].chars
    for element in reversed(elements):
        counts = element.chars, element.tags, element.link_chars, element.links
        element.density = composite_density(*counts, page_link_ratio)
        # An element's direct text counts as an additional child.
        element.density_sum = composite_density(
            element.own_chars, 1, 0, 0, page_link_ratio
        ) * (element.tag != "a")
        element.density_sum += sum(child.density for child in element.children)
        element.peak = element
        for child in element.children:
            if child.peak.density_sum >= element.peak.density_sum:
                element.peak = child.peak


def _mark_content(elements: list[Element]) -> None:
    body = elements[0]
    path = [_find_container(body.peak, body)]
    while path[-1] is not body:
        path.append(path[-1].parent)
    threshold = min(element.density for element in path)
    # The densest node may be only a section. Mark the whole enclosing article as content and don't search outside it.
    article = next(filter(_is_article, path[:-1]), None)
    (article or path[0]).is_content = True
    stack = [
        article or next((element for element in path if element.tag == "main"), body)
    ]
    while stack:
        parent = stack.pop()
        dense_children = (
            []
            if parent.is_content
            else [child for child in parent.children if child.density >= threshold]
        )
        for element in dense_children:
            has_low_peak = (
                element.peak.density_sum < _MIN_PEAK_RATIO * body.peak.density_sum
            )
            if element.peak is not parent.peak and not (
                has_low_peak and (element.tag in _CONTAINER_TAGS or parent is body)
            ):
                _find_container(element.peak, element).is_content = True
        stack += dense_children
    # Headings are too short to reach the density threshold, so include those that directly precede content.
    for parent in elements:
        for next_sibling, element in pairwise(reversed(parent.children)):
            element.is_content |= next_sibling.is_content and _is_heading_for(
                element, next_sibling
            )


def _is_heading_for(element: Element, next_sibling: Element) -> bool:
    """Return whether the element is its next sibling's heading. One above a titled article is the site name."""
    if element.tag in _HEADING_TAGS:
        return all(child.tag != "h1" for child in next_sibling.children)
    is_heading_wrapper = any(
        child.tag in _HEADING_TAGS and child.chars == element.chars
        for child in element.children
    )
    return (
        is_heading_wrapper
        and not next_sibling.has_title
        and all(c.tag not in _HEADING_TAGS for c in next_sibling.children[:1])
    )


def _is_article(element: Element) -> bool:
    return element.tag == "article" or any(
        child.tag == "h1" for child in element.children
    )


def _find_container(element: Element, root: Element) -> Element:
    """Return the nearest block container at or above a peak, so one long paragraph does not exclude its siblings."""
    while element is not root and not (
        element.tag in _CONTAINER_TAGS
        and (
            element.tag != "div"
            or any(child.tag in BLOCK_TAGS for child in element.children)
        )
    ):
        element = element.parent
    return element


def _content_blocks(body: Element) -> Iterator[str]:
    """Yield the text of the subtrees marked as content, split at block boundaries and skipping nested link lists."""
    block, stack = [], [(None, False), (body, False)]
    while stack:
        node, in_content = stack.pop()
        if isinstance(node, str):
            if in_content:
                block.append(node)
            continue
        if node is None or node.tag in BLOCK_TAGS:
            yield "".join(block)
            block = []
        if node is None or node.is_furniture or in_content and _is_link_list(node):
            continue
        in_content |= node.is_content
        if node.tag in BLOCK_TAGS:
            stack.append((None, False))
        stack += ((part, in_content) for part in reversed(node.content))


def _is_link_list(element: Element) -> bool:
    """Return whether the element is a list or container made up mostly of link text.

    A paragraph, heading, list item or table cell can be entirely a link and still be content.
    """
    is_list = (
        element.links > 1
        and element.tag in BLOCK_TAGS
        and element.tag != "p"
        and element.tag not in _HEADING_TAGS
    )
    is_container = element.tag in ("div", "section") and not element.has_title
    return (is_list or is_container) and 5 * element.link_chars > 4 * element.chars
