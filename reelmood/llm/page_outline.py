"""Parse a web page into text blocks and score its containers for main content extraction."""

import re
from dataclasses import dataclass
from html import unescape
from itertools import batched
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
PAGE_TAGS = frozenset({"html", "head", "body"})
# Optional end tags: start tag -> (open elements it implicitly closes, elements that act as scope boundaries).
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords matched against classes, ids and roles.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disqus foot footer login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Classes containing these words describe a state (e.g. "has-sidebar") rather than the element's role.
STATE_WORDS = frozenset(
    "active category enabled has is layout no open tag with without".split()
)

# Fraction of a container's text weight that propagates to its parent container.
SCORE_PROPAGATION_FACTOR = 0.6
MAX_PATH_DEPTH = 8
MIN_MENU_LINKS = 3
MIN_MENU_LINK_DENSITY = 0.8

MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^>]*+(?<=/)> | .*?(?:</\1\s*>|\Z))
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
      | !--(?:-?>|.*?(?:-->|\Z))
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
GENERATED_NAME_PATTERN = re.compile(r"(?<![^\W_])[^\W\d_]*+\d++[^\W_]+")
NUMERIC_SUFFIX_PATTERN = re.compile(r"(?<=[-_])\d+")


class Tag(NamedTuple):
    """A parsed start tag: its normalized path component (``step``) and its effect on the element's score."""

    step: str
    is_clutter: bool
    is_header: bool
    bonus: float


@dataclass(slots=True)
class Element:
    """An HTML element with its block range ``[first_block, end_block)`` and aggregated text statistics.

    Boilerplate (``is_clutter``) is ignored along with its descendants. Forms and headers are only excluded from
    their enclosing container, since some sites wrap the whole page in one. A container inside them
    (``is_wrapped``) can still be selected if it is labeled as content.
    """

    name: str
    steps: tuple[str, ...]
    depth: int
    first_block: int
    is_clutter: bool = False
    is_header: bool = False
    is_wrapped: bool = False
    bonus: float = 1.0
    has_headline: bool = False
    weight: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    end_block: int = 0

    @property
    def path(self) -> str:
        return "/".join(self.steps)

    @property
    def score(self) -> float:
        return self.weight * self.bonus * (2 if self.has_headline else 1)


def parse_tag(name: str, raw_attributes: str) -> Tag:
    """Classify a start tag from its name and raw attribute string."""
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    labels, words = set(), set()
    for label in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        label_words = {
            word.lower()
            for word in NAME_WORD_PATTERN.findall(GENERATED_NAME_PATTERN.sub("", label))
        }
        if not label_words & STATE_WORDS:
            labels.add(NUMERIC_SUFFIX_PATTERN.sub("#", label.lower()))
            words |= label_words
    is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    # On inline elements, a class such as "comment" styles the text itself, e.g. in a code listing.
    hints = words if name in BLOCK_TAGS and name != "main" else set()
    is_boilerplate = bool(
        name in BOILERPLATE_TAGS or is_hidden or hints & BOILERPLATE_WORDS
    )
    is_header = name == "header" or (
        name in ("div", "section", "td") and "header" in hints
    )
    bonus = (
        3.0
        if name == "article"
        else 1.5 if name == "main" or words & ARTICLE_WORDS else 1.0
    )
    return Tag(".".join([name, *sorted(labels)]), is_boilerplate, is_header, bonus)


class PageOutline:
    """Linear-time HTML parser that accepts any string and tolerates missing or unmatched end tags.

    ``tag_cache`` caches parsed start tags and can be shared by the pages in a batch.
    """

    def __init__(self, html: str, tag_cache: dict[tuple[str, str], Tag]):
        self.containers: list[Element] = []
        self._known_tags = tag_cache
        self._blocks: list[str] = []
        self._headlines: set[int] = set()
        self._left_out: list[Element] = []
        self._pending: list[str] = []
        self._open = [Element("body", ("body",), 0, 0)]
        self._depths: dict[str, list[int]] = {"a": [], "p": [], "h1": []}

        for _, name, attributes, text in batched(
            [None, None, None, *MARKUP_PATTERN.split(html)], 4
        ):
            if name and name[0] == "/":
                self._end(name[1:].lower())
            elif name:
                self._start(name.lower(), attributes)
            if text and not self._open[-1].is_clutter:
                self._add_text(text)
        self._close_down_to(1)
        self._end_block()
        root = self._open[0]
        root.end_block, root.has_headline = len(self._blocks), False
        self.containers.append(root)

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, breaking ties by which closes first."""
        best = max(self.containers, key=lambda container: container.score)
        return best.path if best.score > 0 else None

    def text_at(self, path: str) -> str | None:
        """Return the text blocks at ``path``, one per line, or None if no container matches.

        Matches labeled as content are combined into one article. Otherwise only the highest-scoring match is used.
        """
        matches = [container for container in self.containers if container.path == path]
        if not matches:
            return None
        if matches[0].bonus == 1:
            matches = [max(matches, key=lambda container: container.score)]
        excluded = [
            element for element in self._left_out if element.depth > matches[0].depth
        ]
        header_blocks = (
            _get_block_indices([element for element in excluded if element.is_header])
            - self._headlines
        )
        menu_and_form_blocks = _get_block_indices(
            [element for element in excluded if not element.is_header]
        )
        return "\n".join(
            self._blocks[index]
            for index in sorted(
                _get_block_indices(matches) - header_blocks - menu_and_form_blocks
            )
        )

    def _start(self, name: str, attributes: str) -> None:
        depths = self._depths
        if name in BLOCK_TAGS:
            if depths["p"] and name != "br":
                self._close_down_to(depths["p"][-1])
            if not self._open[-1].is_clutter:
                self._end_block()
        if (
            name in VOID_TAGS
            or name in PAGE_TAGS
            or (name == "svg" and attributes.endswith("/"))
        ):
            return
        if name in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[name]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close_down_to(depth)

        parent = self._open[-1]
        # <main> does not inherit the boilerplate flag: such a parent was misclassified or never closed.
        element = Element(
            name,
            parent.steps,
            len(self._open),
            len(self._blocks),
            parent.is_clutter and name != "main",
        )
        if not element.is_clutter:
            tag = self._known_tags.get((name, attributes))
            if tag is None:
                tag = self._known_tags[name, attributes] = parse_tag(name, attributes)
            element.is_clutter, element.is_header, element.bonus = (
                tag.is_clutter,
                tag.is_header,
                tag.bonus,
            )
            element.is_wrapped = parent.is_wrapped or tag.is_header or name == "form"
            element.links = int(name == "a")
            if name in CONTAINER_TAGS:
                element.steps = (*parent.steps[1 - MAX_PATH_DEPTH :], tag.step)
        depths.setdefault(name, []).append(element.depth)
        self._open.append(element)

    def _end(self, name: str) -> None:
        if depths := self._depths.get(name):
            self._close_down_to(depths[-1])
        elif name in ("p", "br"):
            self._end_block()

    def _innermost(self, names: set[str]) -> int:
        return max(
            [depths[-1] for name in names if (depths := self._depths.get(name))],
            default=0,
        )

    def _add_text(self, raw_text: str) -> None:
        self._pending.append(unescape(raw_text))
        element = self._open[-1]
        char_count = len(raw_text.strip())
        element.chars += char_count
        if self._depths["a"]:
            element.link_chars += char_count
        else:
            element.weight += char_count

    def _end_block(self) -> None:
        if self._pending:
            if block := " ".join("".join(self._pending).split()):
                if self._depths["h1"]:
                    self._headlines.add(len(self._blocks))
                self._blocks.append(block)
            self._pending.clear()

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            if not element.is_clutter:
                self._credit(element, self._open[-1])
            self._depths[element.name].pop()

    def _credit(self, element: Element, parent: Element) -> None:
        """Record a closed element and add its text statistics to its parent, unless it is a menu, header or form."""
        name = element.name
        if name in BLOCK_TAGS:
            self._end_block()
        element.end_block = len(self._blocks)
        is_container = name in CONTAINER_TAGS and not element.is_header
        is_menu = (
            element.links >= MIN_MENU_LINKS
            and element.link_chars >= MIN_MENU_LINK_DENSITY * element.chars
            and element.bonus == 1
            and (is_container or name == "ul")
        )
        if (
            is_container
            and not is_menu
            and (element.bonus > 1 or not element.is_wrapped)
        ):
            self.containers.append(element)
        if not is_container:
            parent.has_headline |= element.has_headline or name == "h1"
        if is_menu or element.is_header or name == "form":
            self._left_out.append(element)
        else:
            parent.weight += element.weight * (
                SCORE_PROPAGATION_FACTOR if is_container else 1
            )
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links


def _get_block_indices(elements: list[Element]) -> set[int]:
    """Return the indices of all blocks covered by the elements, which may be nested."""
    indices, max_end = set(), 0
    for element in sorted(elements, key=lambda element: element.first_block):
        indices.update(range(max(element.first_block, max_end), element.end_block))
        max_end = max(max_end, element.end_block)
    return indices
