"""Split an HTML page into text blocks with markup-derived features. Tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# `zone` classifies the block by its markup: `main`, `chrome` (boilerplate such as menus and ads), `outside` the
# page's main region, or `unknown` if the page marks no such region. `steps` is the tree distance from the previous
# block, and `container` is the index of the parent block element.
BLOCKS_SCHEMA = """array<struct<
    text: string, tag: string, zone: string, link_share: double, container_share: double, container: int, steps: int
>>"""

# In order: elements that end a text block, elements with no end tag, elements whose content is not rendered as text,
# and elements whose start tag implicitly closes an open sibling.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that identify a page's boilerplate, its article, and the main column
# containing the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)([-_]*(body|content|text))?"
)
MAIN_COLUMN_NAME_PATTERN = re.compile(r"main([-_]*(body|content|text))?|content")
# Class names such as `has-sidebar` or `tag-social` describe an element's context or topic, not the element itself.
IGNORED_NAME_PATTERN = re.compile(r"(category|has|no|tag|with|without)[-_]")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python raises an error when parsing integers with thousands of digits. Valid code points need at most seven.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

PAGE, COLUMN, ARTICLE = range(3)
# Multiple articles with no headline and less than this fraction of the page's non-link text are treated as teasers.
MIN_ARTICLE_SHARE = 0.25


@dataclass
class _Element:
    tag: str
    number: int = 0
    parent: int = 0
    # Index and nesting depth of the nearest block element (this element or an ancestor).
    block: int = 0
    depth: int = 0
    is_unseen: bool = False
    is_chrome: bool = False
    # The most specific region declared by this element or an ancestor.
    region: int = PAGE


@dataclass
class _Block:
    text: str
    link_share: float
    element: _Element
    steps: int

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class _Segmenter(HTMLParser):
    """Collects a page's elements and blocks in one pass, without recursion."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("")]
        self.open = self.elements[:]
        self.open_tags = Counter()
        self.blocks: list[_Block] = []
        self.pieces: list[str] = []
        self.in_link = False
        self.link_chars = self.last_depth = self.lowest_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while (unclosed_tag := self.elements[self.open[-1].block].tag) in (
                "p",
                *CLOSED_BY_SIBLING.get(tag, ()),
            ):
                self.handle_endtag(unclosed_tag)
            self.end_block()
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self.open[-1]
        element = _Element(
            tag, len(self.elements), parent.number, parent.block, parent.depth
        )
        element.is_unseen = parent.is_unseen or _is_hidden(tag, attributes)
        element.is_chrome, region = _classify_element(tag, attributes)
        element.region = max(region, parent.region)
        if tag in BLOCK_TAGS or element.is_chrome:
            self.end_block()
            element.block, element.depth = element.number, parent.depth + 1
        if tag == "a":
            self.in_link = "href" in attributes
        self.elements.append(element)
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self.open_tags[tag]
        if not open_count and tag in ("p", "br"):
            self.handle_data(" ")
        while open_count and self.open_tags[tag] == open_count:
            if self.open[-1].block == self.open[-1].number:
                self.end_block()
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            self.in_link = self.in_link and closed.tag != "a"
        self.lowest_depth = min(self.lowest_depth, self.open[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unseen:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises an error for most such sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text as a new block, discarding it if blank."""
        if text := " ".join("".join(self.pieces).split()):
            element = self.elements[self.open[-1].block]
            tree_distance = self.last_depth + element.depth - 2 * self.lowest_depth
            self.blocks.append(
                _Block(
                    text, min(self.link_chars / len(text), 1.0), element, tree_distance
                )
            )
            self.last_depth = self.lowest_depth = element.depth
        self.pieces, self.link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return tag in HIDDEN_TAGS or (is_hidden and tag not in ("html", "body"))


def _classify_element(tag: str, attributes: dict[str, str]) -> tuple[bool, int]:
    """Return `(is_boilerplate, region)` for an element, based on its tag and attributes."""
    # Ignore heading ids, which usually just repeat the heading text.
    keys = (
        ("class", "role", "itemprop")
        if re.fullmatch(r"h\d", tag)
        else ("class", "role", "itemprop", "id")
    )
    names = (
        []
        if tag in ("html", "body")
        else " ".join(attributes.get(key, "") for key in keys).split()
    )
    relevant_names = " ".join(
        name for name in names if not IGNORED_NAME_PATTERN.match(name)
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or any(
        word.lower() in BOILERPLATE_KEYWORDS
        for word in NAME_PART_PATTERN.findall(relevant_names)
    )
    region_hints = [tag, *map(str.lower, names)] if tag in BLOCK_TAGS else []
    if any(map(ARTICLE_NAME_PATTERN.fullmatch, region_hints)):
        return is_boilerplate, ARTICLE
    return is_boilerplate, (
        COLUMN if any(map(MAIN_COLUMN_NAME_PATTERN.fullmatch, region_hints)) else PAGE
    )


def _find_boilerplate_elements(elements: list[_Element]) -> set[int]:
    """Return the indices of boilerplate elements and their descendants.

    Ancestors of `<main>` or of the article's headline are treated as wrappers, even if marked as boilerplate. The
    same applies to a form that encloses all of the page's regions.
    """

    def path_to_root(index: int) -> Iterator[int]:
        while index:
            yield index
            index = elements[index].parent

    wrappers = set()
    boilerplate = set()
    region_elements = [element for element in elements if element.region]
    for tag in ("main", "h1"):
        wrappers.update(
            path_to_root(
                next(
                    (
                        element.number
                        for element in region_elements
                        if element.tag == tag
                    ),
                    0,
                )
            )
        )
    if region_elements:
        common_ancestors = set(path_to_root(region_elements[0].parent)).intersection(
            path_to_root(region_elements[-1].number)
        )
        wrappers.update(
            index for index in common_ancestors if elements[index].tag == "form"
        )
    for element in elements:
        if element.parent in boilerplate or (
            element.is_chrome and element.number not in wrappers
        ):
            boilerplate.add(element.number)
    return boilerplate


def _select_main_region(blocks: list[_Block], num_articles: int) -> int:
    """Return the most specific region likely to hold the main text. Both arguments must exclude boilerplate."""
    article_blocks = [block for block in blocks if block.element.region == ARTICLE]
    is_large = sum(block.prose for block in article_blocks) >= MIN_ARTICLE_SHARE * sum(
        block.prose for block in blocks
    )
    if article_blocks and (
        num_articles <= 1
        or is_large
        or any(block.element.tag == "h1" for block in article_blocks)
    ):
        return ARTICLE
    return COLUMN if any(block.element.region == COLUMN for block in blocks) else PAGE


def blocks_of(html: str) -> list[dict]:
    """Return a page's visible text blocks in reading order, with the fields of `BLOCKS_SCHEMA`.

    Character references are decoded, and consecutive whitespace is collapsed to a single space.
    """
    parser = _Segmenter()
    parser.feed(
        OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    parser.end_block()
    boilerplate = _find_boilerplate_elements(parser.elements)
    candidates = [
        block for block in parser.blocks if block.element.number not in boilerplate
    ]
    region = _select_main_region(
        candidates,
        sum(
            element.tag == "article" and element.number not in boilerplate
            for element in parser.elements
        ),
    )

    def get_zone(element: _Element) -> str:
        if element.number in boilerplate:
            return "chrome"
        if region == PAGE:
            return "unknown"
        return (
            "main"
            if element.region >= (COLUMN if element.tag == "h1" else region)
            else "outside"
        )

    def get_container(block: _Block) -> int:
        return parser.elements[block.element.parent].block

    non_link_chars = Counter()
    for block in candidates:
        non_link_chars[get_container(block)] += block.prose
    max_non_link_chars = max([1, *non_link_chars.values()])
    return [
        {
            "text": block.text,
            "tag": block.element.tag,
            "zone": get_zone(block.element),
            "link_share": block.link_share,
            "container_share": non_link_chars[get_container(block)]
            / max_non_link_chars,
            "container": get_container(block),
            "steps": block.steps,
        }
        for block in parser.blocks
    ]
