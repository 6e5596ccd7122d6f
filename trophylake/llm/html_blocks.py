"""Parse a web page into text blocks, tolerating the malformed HTML common in web crawls."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Block-level elements, which start a new text block, and void elements, which have no content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that group blocks into page sections.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
# Elements whose end tag may be omitted before the next element of the same type.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Raw text elements, whose content is not markup, and elements whose content is not body text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot"
    " footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo recommended related replies reply respond search share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
# Tags and keywords that indicate main content, ranked by how tightly they usually enclose the article.
MAIN_AREA, NAMED_ARTICLE, ARTICLE = 1, 2, 3
_CONTENT_TAGS = {"main": MAIN_AREA, "article": ARTICLE}
_CONTENT_WORDS = {
    **dict.fromkeys(("content", "main"), MAIN_AREA),
    **dict.fromkeys(("article", "entry", "post", "story"), NAMED_ARTICLE),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BlockContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    ``content`` is the strongest content marker among those elements, or 0.
    ``furniture`` is the id of the innermost boilerplate element (menu, advert, comments, etc.), and
    ``containers`` holds the ids of the two innermost container elements.
    """

    tag: str = ""
    in_link: bool = False
    is_silent: bool = False
    content: int = 0
    furniture: int = 0
    containers: tuple[int, int] = (0, 0)


class Block(NamedTuple):
    text: str
    n_words: int
    link_density: float
    place: BlockContext


def _parse_attributes(attributes: str) -> tuple[set[str], bool, bool]:
    """Return an element's class, id, role and itemprop keywords, whether it is hidden, and whether it has an href."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return (
        {word.lower() for word in _NAME_WORD.findall(names)},
        is_hidden,
        "href" in values,
    )


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [("", BlockContext())]
        self._n_open: Counter[str] = Counter()
        self._n_elements = 0
        self._pieces: list[tuple[str, BlockContext]] = []

    def text(self, raw_text: str) -> None:
        context = self._open[-1][1]
        if not context.is_silent:
            self._pieces.append((_decode_entities(raw_text), context))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and (
            tag == "a" or tag in (self._open[-1][0], self._open[-1][1].tag)
        ):
            self.end(tag)
        if tag == "br":
            self.text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._open.append((tag, self._place_inside(tag, attributes)))
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close_block()
        while self._n_open[tag]:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def close_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join([text for text, _ in fragments]).split()):
            n_link_words = sum(
                [len(text.split()) for text, context in fragments if context.in_link]
            )
            _, context = max(fragments, key=lambda fragment: len(fragment[0].strip()))
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(1.0, n_link_words / len(words)),
                    context,
                )
            )

    def _place_inside(self, tag: str, attributes: str) -> BlockContext:
        parent = self._open[-1][1]
        # Ignore <html> and <body> attributes: their classes describe the page layout, e.g. "has-sidebar".
        use_attributes = attributes and tag not in ("html", "body")
        words, is_hidden, has_href = (
            _parse_attributes(attributes) if use_attributes else ((), False, False)
        )
        content = max(
            parent.content,
            _CONTENT_TAGS.get(tag, 0),
            *[_CONTENT_WORDS.get(word, 0) for word in words],
        )
        # A header inside an article contains its title. Any other header is treated as a site header.
        is_site_header = (
            (tag == "header" or "header" in words)
            and content < NAMED_ARTICLE
            and not self._n_open["main"]
        )
        is_boilerplate = (
            is_site_header
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        self._n_elements += 1
        return BlockContext(
            tag if tag in _BLOCK_TAGS else parent.tag,
            parent.in_link or (tag == "a" and has_href),
            parent.is_silent or is_hidden or tag in _NON_TEXT_TAGS,
            content,
            self._n_elements if is_boilerplate else parent.furniture,
            (
                (self._n_elements, parent.containers[0])
                if tag in _CONTAINER_TAGS
                else parent.containers
            ),
        )


def _decode_entities(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Python rejects integer strings with thousands of digits. Such character references are invalid anyway.
    return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", raw_text))


def extract_text_blocks(page: str | None) -> list[Block]:
    """Return the non-empty visible text blocks in page order, with entities decoded and whitespace normalized."""
    page = page or ""
    parser = _BlockParser()
    position = 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        is_end_tag, name, attributes = match.groups()
        if not name:
            continue
        tag = name.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
    parser.text(page[position:])
    parser.close_block()
    return parser.blocks
