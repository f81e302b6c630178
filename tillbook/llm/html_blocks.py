"""Segment an HTML page into text blocks with markup roles and layout features.

The parser is lenient and runs in linear time. It tolerates missing or unmatched end tags, and an
unclosed tag, comment or script extends to the end of the page.
"""

import math
import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe|template)(?=[\s/>])
        .*?(?:</(?P=raw)\s*+>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden", re.I)
# Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#0*+[0-9]{8,};?|(&#)0+(?=[0-9])")

# HTML tags grouped by category.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_WIDGET_TAGS = set("audio button canvas object select svg video".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CLOSED_BY_SIBLING = {
    "li": "li",
    "dd": "dd",
    "dt": "dd",
    "td": "td",
    "th": "td",
    "a": "a",
}

# Tokens in a class, id or role attribute that indicate an element's purpose.
_BOILERPLATE_NAMES = set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social subscribe toolbar "
    "widget".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())
_ADVERT_NAMES = set("ad ads advert advertisement adverts sponsor sponsored".split())
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Weight for text in the headline's container, and the fraction propagated to the grandparent.
_HEADLINE_PULL, _PASSED_UP = 3, 0.25

# Markup roles, from least to most likely to be main content. FURNITURE denotes boilerplate.
FURNITURE, UNMARKED, CONTENT, ARTICLE = range(4)

SHAPE_FEATURES = (
    "bias",
    "log_words",
    "link_share",
    "ends_sentence",
    "prose_tag",
    "headline",
    "container_share",
)


class Element:
    """A DOM tree node. ``chars`` counts the non-link characters in its subtree."""

    def __init__(self, tag: str, parent: "Element | None", role: int, hidden: bool):
        self.tag = tag
        self.parent = parent
        self.role = role
        self.hidden = hidden or bool(parent and parent.hidden)
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.box = self if parent is None or tag in _BLOCK_TAGS else parent.box
        self.container = parent.box if parent else self
        self.chars, self.has_headline = 0, False


class Block(NamedTuple):
    """The text between two block-level tags, with its innermost enclosing block element."""

    text: str
    link_share: float
    box: Element


class Page:
    """A parsed page: text blocks in document order, with markup roles and layout features."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self._elements = [Element("", None, UNMARKED, False)]
        self._open = self._elements[0]
        self._open_by_tag = defaultdict(list)
        self._parts: list[str] = []
        self._linked_chars = 0

        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.group("end", "tag", "attributes")
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()
        self._settle_roles()

    def shapes(self) -> list[tuple[float, ...]]:
        """Return each block's ``SHAPE_FEATURES``, which do not depend on class, id or role."""
        container_scores = self._container_shares()
        return [
            (
                1.0,
                math.log(text.count(" ") + 1),
                link_density,
                text[-1] in ".!?\N{IDEOGRAPHIC FULL STOP}",
                box.tag in _PROSE_TAGS,
                box.tag == "h1",
                container_scores[box.container],
            )
            for text, link_density, box in self.blocks
        ]

    def main_role(self) -> int:
        """Return the minimum role that identifies main content, or ``UNMARKED`` if none does.

        Marked content with less than a third of the text is likely a teaser and is ignored.
        """
        chars_by_role = [0] * (ARTICLE + 1)
        for block in self.blocks:
            chars_by_role[block.box.role] += len(block.text)
        threshold = sum(chars_by_role[UNMARKED:]) / 3
        return next(
            (
                role
                for role in (ARTICLE, CONTENT)
                if sum(chars_by_role[role:]) > threshold
            ),
            UNMARKED,
        )

    def _container_shares(self) -> dict[Element, float]:
        """Score each element from 0 to 1 by its amount of text, relative to the page maximum.

        Text in the headline's container is weighted higher. Nested elements such as lists and
        tables score at least as high as their container.
        """
        headline_containers = {
            block.box.container for block in self.blocks if block.box.tag == "h1"
        }
        scores = dict.fromkeys(self._elements, 0.0)
        for text, link_density, box in self.blocks:
            chars = len(text) * (1 - link_density)
            scores[box.container] += chars * (
                _HEADLINE_PULL if box.container in headline_containers else 1
            )
            scores[box.container.container] += chars * _PASSED_UP
        for element in self._elements[1:]:
            scores[element] = max(scores[element], scores[element.parent])
        max_score = max(1, *scores.values())
        return {element: (score / max_score) ** 2 for element, score in scores.items()}

    def _add_text(self, text: str) -> None:
        if not self._open.hidden:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REFERENCE.sub(
                        lambda match: match[1] or "\ufffd", text
                    )
                )
            self._parts.append(text)
            if self._open.linked:
                self._linked_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                box = self._open.box
                link_density = min(1.0, self._linked_chars / len(text))
                box.chars += len(text) * (1 - link_density)
                box.has_headline = box.tag == "h1"
                self.blocks.append(Block(text, link_density, box))
            self._parts, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _VOID_TAGS:
            if tag == "br":
                self._add_text(" ")
            return
        if sibling_group := _CLOSED_BY_SIBLING.get(tag):
            previous = self._open if tag == "a" else self._open.box
            if _CLOSED_BY_SIBLING.get(previous.tag) == sibling_group:
                self._close(previous.tag)
        is_self_closing = f" {attributes}".endswith(('"/', "'/", " /"))
        if tag in _BLOCK_TAGS or not is_self_closing:
            self._open = Element(tag, self._open, *_classify_element(tag, attributes))
            self._open_by_tag[tag].append(self._open)
            self._elements.append(self._open)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not (candidates := self._open_by_tag.get(tag)):
            return
        target = candidates[-1]
        # An inline end tag does not close a block element opened inside it.
        if tag in _BLOCK_TAGS or target.hidden or target.box is self._open.box:
            while self._open is not target.parent:
                self._open = self._open_by_tag[self._open.tag].pop().parent

    def _settle_roles(self) -> None:
        """Propagate roles down the tree.

        An element that contains the headline and most of the text is never boilerplate.
        """
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline
        for element in descendants:
            parent = element.parent
            has_most_text = 2 * element.chars > root.chars
            if element.role == FURNITURE and element.has_headline and has_most_text:
                element.role = UNMARKED
            roles = element.role, parent.role
            element.role = FURNITURE if FURNITURE in roles else max(roles)
            # An article's header is boilerplate, except for the headline.
            if element.tag == "h1" and parent.container.role == ARTICLE:
                element.role = ARTICLE


def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's role and whether its text is hidden, based only on its own markup."""
    tokens, hidden = {tag}, tag in _WIDGET_TAGS
    if attributes and tag not in ("html", "body"):
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        hidden = (
            hidden
            or "hidden" in values
            or values.get("aria-hidden") == "true"
            or bool(_INVISIBLE_STYLE.search(values.get("style", "")))
        )
        for label in " ".join(
            values.get(name, "") for name in ("class", "id", "role")
        ).split():
            if not label.startswith(_STATE_PREFIXES):
                tokens.update(map(str.lower, _NAME_TOKEN.findall(label)))
    is_advert = not tokens.isdisjoint(_ADVERT_NAMES)
    if tag not in _BLOCK_TAGS:
        return UNMARKED, hidden or is_advert
    if (
        is_advert
        or tag in _BOILERPLATE_TAGS
        or not tokens.isdisjoint(_BOILERPLATE_NAMES)
    ):
        return FURNITURE, hidden
    if tokens.isdisjoint(_CONTENT_NAMES):
        return UNMARKED, hidden
    return ARTICLE if tag == "article" else CONTENT, hidden
