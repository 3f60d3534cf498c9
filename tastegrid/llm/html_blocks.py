"""Parse HTML into a tree of block-level elements and text runs, dropping hidden and boilerplate markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = {"p", "pre", "blockquote"}
LIST_TAGS = {"dl", "menu", "ol", "table", "ul"}

# Block elements that can contain an article, followed by the remaining block elements.
_CONTAINER_TAGS = {
    "article",
    "aside",
    "center",
    "div",
    "footer",
    "form",
    "header",
    "main",
    "nav",
    "section",
    "td",
}
_MISC_BLOCK_TAGS = {
    "address",
    "caption",
    "dd",
    "details",
    "dialog",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "hgroup",
    "hr",
}
_BLOCK_TAGS = (
    HEADING_TAGS
    | PARAGRAPH_TAGS
    | LIST_TAGS
    | _CONTAINER_TAGS
    | _MISC_BLOCK_TAGS
    | {"li", "summary", "th", "tr"}
)
# Elements without an end tag.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Unclosed markup extends to the end of the page, as in a browser, so no text is scanned twice. The standard
# library's parser takes quadratic time on such pages.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*>?
           | (?P<raw>script|style|textarea|title)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
         )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*)))?"""
)

# Elements, roles and styles that are never part of an article.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Words in class names and ids that indicate boilerplate or content.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments consent cookie cookies copyright discussion disqus feedback footer gdpr masthead menu meta modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond "
    "responses share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# A name such as "has-sidebar" or "tag-social" describes the page and not the element.
_QUALIFIER_WORDS = {"and", "category", "has", "no", "tag", "with", "without"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, repr=False, slots=True)
class Node:
    """An HTML element, or a text run if `text` is set.

    `container` and `article` are the nearest ancestors of each kind, and `holds` has the tags of visible descendants.
    """

    tag: str
    parent: Node | None = None
    container: Node | None = None
    article: Node | None = None
    children: list[Node] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)
    classes: str = ""
    text: str = ""
    n_chars: int = 0
    n_link_chars: int = 0
    points: float = 0
    own_points: float = 0
    is_content: bool = False
    is_hidden: bool = False
    is_suspect: bool = False
    in_header: bool = False

    @property
    def link_density(self) -> float:
        return self.n_link_chars / self.n_chars

    @property
    def is_container_or_list(self) -> bool:
        return self.tag != "td" and (
            self.tag in _CONTAINER_TAGS or self.tag in LIST_TAGS
        )

    @property
    def is_heading(self) -> bool:
        """Whether this node is a heading, is part of a content header, or wraps only a heading."""
        return (
            self.tag in HEADING_TAGS
            or self.in_header
            or len(self.children) == 1
            and self.children[0].tag in HEADING_TAGS
        )


def parse_visible_nodes(html: str) -> list[Node]:
    """Return the nodes that contain visible text, in document order, starting with the root.

    Forms and elements with a boilerplate class or id are dropped unless they wrap the main content. For headers
    inside the content, only the headings are kept.
    """
    root, *nodes = _PageParser().read(html)
    text_nodes = [node for node in nodes if node.text]
    common_ancestors = (
        _get_ancestors(text_nodes[0]) & _get_ancestors(text_nodes[-1])
        if text_nodes
        else set()
    )
    for node in reversed(nodes):
        title_tags = HEADING_TAGS if node in common_ancestors else {"h1"}
        wraps_content = (
            "main" in node.holds or "p" in node.holds and node.holds & title_tags
        )
        if node.n_chars and (wraps_content or not node.is_suspect):
            node.parent.children.append(node)
            node.parent.holds.update(node.holds, [node.tag])
            node.parent.n_chars += node.n_chars
            node.parent.n_link_chars += node.n_link_chars
    visible = []
    stack = [root] if root.n_chars else []
    while stack:
        visible.append(stack.pop())
        stack += visible[-1].children
        visible[-1].children.reverse()
    return visible


def _get_ancestors(node: Node) -> set[Node]:
    ancestors = set()
    while node := node.parent:
        ancestors.add(node)
    return ancestors


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    name_words: set[str] = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if not words & _QUALIFIER_WORDS:
            name_words |= words
    return name_words


class _PageParser:
    """Builds the nodes of a single page. Inline elements get a node only if their text is hidden."""

    def __init__(self) -> None:
        self._boxes = [Node("body")]
        self._current = self._boxes[0]
        self._open: Counter[str] = Counter()
        self._run: list[str] = []
        self._n_link_chars = 0
        self._link_holder: Node | None = None

    def read(self, html: str) -> list[Node]:
        pos = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._text(html[pos:])
        while self._current.is_hidden:
            self._leave()
        self._end_run()
        return self._boxes

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        if tag == "br":
            self._text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or tag == "svg"
            and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        # Skip misleading names: heading ids derive from their text, and highlighted code has classes like "comment".
        use_names = attributes and tag not in HEADING_TAGS and not self._open["pre"]
        words = _extract_name_words(attributes) if use_names else set()
        role = attributes.get("role")
        parent = self._current
        is_header = tag == "header" or "header" in words
        is_content_header = is_header and bool(
            parent.article or parent.is_content or words & _ARTICLE_WORDS
        )
        is_suspect = (
            bool(words & _BOILERPLATE_WORDS)
            or is_header
            and not is_content_header
            or tag == "form"
        )
        is_hidden = (
            parent.is_hidden
            or tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            or (is_suspect and (tag == "header" or tag not in _BLOCK_TAGS))
        )
        if tag in _BLOCK_TAGS or is_hidden:
            node = self._current = self._add(tag)
            node.classes, node.article = attributes.get("class", ""), (
                node if tag == "article" else parent.article
            )
            node.is_hidden, node.is_suspect, node.in_header = (
                is_hidden,
                is_suspect,
                is_content_header or parent.in_header,
            )
            node.is_content = not node.in_header and bool(
                (words | {tag, role}) & _CONTENT_WORDS
            )
            self._open[tag] += 1
        elif tag == "a" and "href" in attributes:
            self._link_holder = parent

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
        if self._open[tag]:
            while self._leave().tag != tag:
                continue
        elif tag == "a":
            self._link_holder = None

    def _text(self, raw_text: str) -> None:
        is_byline = self._current.in_header and self._current.tag not in HEADING_TAGS
        if raw_text and not self._current.is_hidden and not is_byline:
            self._run.append(unescape(raw_text))
            self._n_link_chars += len(self._run[-1].strip()) if self._link_holder else 0

    def _add(self, tag: str) -> Node:
        parent = self._current
        container = (
            parent
            if parent.tag in _CONTAINER_TAGS or not parent.parent
            else parent.container
        )
        self._boxes.append(Node(tag, parent, container))
        return self._boxes[-1]

    def _leave(self) -> Node:
        self._end_run()
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if closed is self._link_holder:
            self._link_holder = None
        return closed

    def _end_run(self) -> None:
        if self._run and not self._current.is_hidden:
            if text := " ".join("".join(self._run).split()):
                node = self._add("")
                node.text, node.n_chars, node.n_link_chars = (
                    text,
                    len(text),
                    min(len(text), self._n_link_chars),
                )
            self._run, self._n_link_chars = [], 0
