"""Extract the main text of a web page by scoring its DOM tree.

Each text block is scored on its length and comma count, and the score is propagated to its nearest ancestors.
An element's score is discounted by its link density. The highest-scoring element is kept, along with
any siblings that appear to continue the article.
"""

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.llm.batches import apply_text_udf

# HTML tags, grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "script style title textarea iframe noembed noframes".split()
IGNORED_TAGS = frozenset(
    "noscript template svg canvas object video audio button select datalist label".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol dl li dt dd figure table thead tbody tfoot tr".split()
)
CONTAINER_TAGS = frozenset(
    "body main article section div header hgroup form fieldset center td th".split()
)
CAPTION_TAGS = frozenset("address caption figcaption details summary legend".split())
BLOCK_TAGS = BOILERPLATE_TAGS | PROSE_TAGS | CONTAINER_TAGS | CAPTION_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Keywords in a class, id or role attribute that indicate an element's purpose.
COMMENT_WORDS = frozenset(
    "comment comments commentlist disqus discussion reply replies respond responses".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pager pagination toolbar topbar search
    masthead banner footer foot contentinfo copyright sidebar side rail aside complementary widget
    related recommended popular trending share sharing social tags
    notice alert alertdialog dialog modal popup overlay cookie cookies consent gdpr newsletter subscribe signup login
    ad ads adsbygoogle advert adverts advertisement advertising promo promotion sponsor sponsored""".split()
)
CONTENT_WORDS = frozenset(
    "article articlebody content entry main post story text".split()
)

# Fraction of a block's score propagated to its container, the container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 0.4, 0.15, 0.1)
# Score multiplier for elements explicitly marked up as an article.
ARTICLE_WEIGHT = 5
# Thresholds for a sibling of the best element: a fraction of the best score, and an absolute minimum.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
# Within an article, a container above this link density is navigation. Lists and tables have a higher limit.
MAX_LINK_DENSITY, MAX_LIST_LINK_DENSITY = 0.5, 0.8

_TAG_REST = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
_TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>{"|".join(RAW_TAGS)})(?=[\s/>]){_TAG_REST}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})>?
    | <[!?/][^>]*+>?
    | (?P<text>.[^<]*+)""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as "has-sidebar" or "tag-social" describe a page's layout or subject, not the element.
_NAME_WORD = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*|([a-z]+)")
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def extract_main_text(
    pages: DataFrame, html_column: str = "html", output_column: str = "text"
) -> DataFrame:
    """Add or replace ``output_column`` with each page's main text, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed; ``<br>`` ends a block.
    Null or empty pages, and pages without an article, yield an empty string. Score ties go to the first
    element. Time and memory are linear in page length regardless of nesting depth, and no shuffle is needed.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages.withColumn(
        output_column, apply_text_udf(html_column, lambda: extract_batch, "string")
    )


def main_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    page = _Page(html)
    _mark_boilerplate(page)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    if not blocks:
        return ""
    _aggregate_block_counts(page.elements, blocks)
    _propagate_scores(blocks)
    best = max(page.elements, key=_Element.score)
    root = _find_article_root(best)
    selected = set()
    for element in page.elements:
        if element is root or (
            element.parent is root.parent
            and _is_article_continuation(element, root, best.score())
        ):
            selected.add(element)
        elif element.parent in selected and not element.is_link_list():
            selected.add(element)
    return (
        "\n".join(block.text for block in blocks if block.element in selected)
        if best.score()
        else ""
    )


@dataclass(eq=False)
class _Element:
    """A block-level element. Counts include all of its descendants."""

    tag: str
    parent: "_Element | None"
    names: frozenset[str] = frozenset()
    article: "_Element | None" = None
    is_furniture: bool = False
    has_title: bool = False
    has_article: bool = False
    blocks: int = 0
    length: int = 0
    link_length: int = 0
    points: float = 0
    own_points: float = 0

    def link_density(self) -> float:
        return self.link_length / max(self.length, 1)

    def is_link_list(self) -> bool:
        if self.tag in ("ul", "ol", "dl", "table"):
            return self.blocks > 1 and self.link_density() > MAX_LIST_LINK_DENSITY
        is_container = self.tag in CONTAINER_TAGS and self.tag not in ("td", "th")
        return (
            is_container
            and not self.has_title
            and self.link_density() > MAX_LINK_DENSITY
        )

    def score(self) -> float:
        """Return the content score, discounted by link density. Markup hints boost it, except on article wrappers."""
        is_article = self.article is self
        hints = (
            self.has_title
            + (self.tag == "main" or bool(self.names & CONTENT_WORDS)) / 2
        )
        weight = (
            ARTICLE_WEIGHT * (1 + hints)
            if is_article
            else 1 + hints * (not self.has_article)
        )
        bonus = SIBLING_POINTS if is_article and self.has_title and self.points else 0
        return (self.points * weight + bonus) * (1 - self.link_density())


@dataclass
class _Block:
    element: _Element
    text: str
    link_length: int


class _Page:
    """A parsed page: its block-level elements (parents before children) and visible text blocks."""

    def __init__(self, html: str):
        self.elements = [_Element("body", None)]
        self.blocks: list[_Block] = []
        # Stack of open tags: (tag name, block-level element that owns its text, whether the text is visible).
        self._open = [("", self.elements[0], True)]
        self._open_counts: dict[str, int] = {}
        self._pieces, self._link_length = [], 0
        for _, is_end, tag, attributes, text in map(
            re.Match.groups, _TOKEN.finditer(html.removeprefix("\ufeff"))
        ):
            if text:
                self._add_text(text)
            elif tag and (tag := tag.lower()) not in ("html", "head", "body"):
                self._close(tag) if is_end else self._start(tag, attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._open[-1][2]:
            decoded = (
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._pieces.append(decoded)
            self._link_length += (
                len(decoded.strip()) if self._open_counts.get("a") else 0
            )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _Block(self._open[-1][1], text, min(self._link_length, len(text)))
            )
        self._pieces, self._link_length = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_anchor = tag == "a" and "href" not in attributes
        if (
            tag in VOID_TAGS
            or is_anchor
            or (tag in IGNORED_TAGS and raw_attributes.endswith("/"))
        ):
            return
        if tag == "a":
            self._close("a")
        while tag in BLOCK_TAGS and (
            (inner := self._open[-1][1].tag) == "p"
            or inner in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(inner)
        _, element, is_visible = self._open[-1]
        names = _extract_name_words(attributes)
        is_visible = (
            is_visible and tag not in IGNORED_TAGS and not _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS:
            element = _Element(tag, element, names, element.article)
            if tag == "article" or ("articlebody" in names and not element.article):
                element.article = element
            self.elements.append(element)
        elif names & BOILERPLATE_WORDS and element.tag != "pre":
            is_visible = False
        self._open.append((tag, element, is_visible))
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open[-1][1].tag in HEADING_TAGS:
            tag = self._open[-1][1].tag
        if tag in BLOCK_TAGS:
            self._end_block()
        # An inline end tag does not close block elements that were opened inside it.
        closes_blocks = tag in BLOCK_TAGS or tag in IGNORED_TAGS
        while self._open_counts.get(tag) and (
            closes_blocks or self._open[-1][0] not in BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break


def _extract_name_words(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        attributes[key]
        for key in ("class", "id", "role", "itemprop")
        if key in attributes
    )
    if not names:
        return frozenset()
    hyphenated = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names)
    return frozenset(_NAME_WORD.findall(f"{names} {hyphenated}".lower())) - {""}


def _is_hidden(attributes: dict[str, str]) -> bool:
    is_hidden_by_style = "style" in attributes and _HIDING_STYLE.search(
        attributes["style"].lower()
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(is_hidden_by_style)
    )


def _aggregate_block_counts(elements: list[_Element], blocks: list[_Block]) -> None:
    """Recompute each element's counts from the given blocks in its subtree."""
    for element in elements:
        element.blocks = element.length = element.link_length = 0
        element.has_title = element.has_article = False
    for block in blocks:
        block.element.blocks += 1
        block.element.length += len(block.text)
        block.element.link_length += block.link_length
        block.element.has_title |= block.element.tag == "h1"
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.blocks += element.blocks
        parent.length += element.length
        parent.link_length += element.link_length
        parent.has_title |= element.has_title
        parent.has_article |= (
            element.has_article or element.article is element or element.tag == "main"
        )


def _mark_boilerplate(page: _Page) -> None:
    """Flag boilerplate elements. Forms and keyword matches are exempt if they wrap the page's main content."""
    _aggregate_block_counts(page.elements, page.blocks)
    total_length = page.elements[0].length
    for element in page.elements[1:]:
        # A heading's id usually just repeats its text.
        names = (
            frozenset()
            if element.tag in HEADING_TAGS or element.tag == "main"
            else element.names
        )
        is_header = (element.tag == "header" or "header" in names) and not (
            element.article or names & CONTENT_WORDS
        )
        is_candidate = (
            is_header or element.tag == "form" or bool(names & BOILERPLATE_WORDS)
        )
        is_wrapper = (
            element.has_title or element.has_article
        ) and element.length > total_length / 2
        is_wrapper |= element.has_title and (
            element.has_article or element.article is element
        )
        is_boilerplate = element.tag in BOILERPLATE_TAGS or (
            bool(names & COMMENT_WORDS) and not element.has_title
        )
        element.is_furniture = (
            element.parent.is_furniture
            or is_boilerplate
            or (is_candidate and not is_wrapper)
        )


def _propagate_scores(blocks: list[_Block]) -> None:
    for block in blocks:
        length, element = len(block.text), block.element
        score = (
            min(length / 25, 1) + length / 100 + sum(map(block.text.count, ",،，、"))
        )
        is_paragraph = element.blocks == 1 or element.tag in PROSE_TAGS
        if (
            is_paragraph
            and element.parent
            and element.article is not element
            and element.tag != "main"
        ):
            element = element.parent
        element.own_points += score
        for weight in ANCESTOR_WEIGHTS:
            element.points += weight * score
            if not (element := element.parent):
                break


def _find_article_root(best: _Element) -> _Element:
    """Walk up from the best element while it is only part of an article or the sole content of its parent."""
    root = best.article or best
    while root.parent and (root.tag in PROSE_TAGS or root.parent.length == root.length):
        root = root.parent
    return root


def _is_article_continuation(
    sibling: _Element, root: _Element, best_score: float
) -> bool:
    """Return whether a sibling of the article root holds the article's title or more of its text."""
    if sibling.has_title and sibling.blocks == 1:
        return not root.has_title
    if sibling.link_density() > MAX_LINK_DENSITY / 2:
        return False
    matches_root = (sibling.tag, sibling.names) == (root.tag, root.names)
    has_min_score = sibling.own_points >= max(
        SIBLING_POINTS, SIBLING_SHARE * best_score
    )
    if root.article or root.has_article or root.tag == "main":
        return matches_root and has_min_score
    return (
        sibling.tag in PROSE_TAGS
        or has_min_score
        or (matches_root and (bool(root.names) or root.tag == "section"))
    )
