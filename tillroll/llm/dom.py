"""The blocks of an HTML page as a tree, from the markup as it comes."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page.
SILENT_TAGS = frozenset("script style template noscript head title svg math iframe object canvas audio video select option textarea button datalist".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an implied end does not reach across.
HOLDS = frozenset("ul ol dl table article section div body main aside blockquote form nav header footer".split())

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
# Quotes count only where a value begins.
_ATTRIBUTES = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>")
_NAME = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Block:
    """A block element: its own text runs, and how much of them is in links."""

    tag: str
    names: str
    parent: int
    runs: list[tuple[int, str]] = field(default_factory=list)  # position in the page, text
    text_chars: int = 0
    link_chars: int = 0


@dataclass
class Tag:
    """A tag of a page: where it starts and ends, its name in lower case (none for comments and declarations), and the rest of it."""

    start: int
    end: int
    closes: bool = False
    name: str = ""
    attributes: str = ""


def find_tags(page: str) -> Iterator[Tag]:
    """Tags in page order; a caller may send the place to go on from.

    Every character is read a bounded number of times, whatever is left open: a
    tag without an end is text, and once quotes hide the end of one, quotes no
    longer count.
    """
    last_end, quotes_count = page.rfind(">"), True
    at = page.find("<")
    while at >= 0:
        tag = None
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            tag = Tag(at, end + 3 if end >= 0 else len(page))
        elif at > last_end:
            return
        elif page[at + 1 : at + 2] in ("!", "?"):
            tag = Tag(at, page.find(">", at) + 1)
        elif name := _TAG.match(page, at):
            rest = _ATTRIBUTES.match(page, name.end()) if quotes_count else None
            quotes_count = rest is not None
            end = rest.end() if rest else page.find(">", name.end()) + 1
            tag = Tag(at, end, bool(name[1]), name[2].lower(), page[name.end() : end - 1]) if end else None
        go_on = (yield tag) if tag else None
        at = page.find("<", go_on or (tag.end if tag else at + 1))


class _OpenTags:
    """The open elements with the block each belongs to, and where the innermost of each kind is."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = [("page", 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[int] = [0]

    def open(self, tag: str, block: int) -> None:
        self._places[tag].append(len(self.stack))
        if tag in BLOCK_TAGS:
            self._blocks.append(len(self.stack))
        self.stack.append((tag, block))

    def close(self, k: int) -> None:
        """Close the element at place k and all inside it."""
        while len(self.stack) > k:
            tag, _ = self.stack.pop()
            self._places[tag].pop()
            if tag in BLOCK_TAGS:
                self._blocks.pop()

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of some kinds; 0 without one."""
        return max((self._places[t][-1] for t in tags if self._places.get(t)), default=0)

    @property
    def block_place(self) -> int:
        return self._blocks[-1]

    @property
    def block(self) -> int:
        return self.stack[-1][1]

    @property
    def in_link(self) -> bool:
        return bool(self._places.get("a"))


def parse_blocks(page: str) -> list[Block]:
    """Block elements in page order, parents before children; the first is the page itself.

    Text in inline elements belongs to the block around them, and a child block
    splits its parent's text into runs. Scripts, styles, comments and form
    controls are left out. Missing and stray end tags are tolerated.
    """
    blocks = [Block("page", "", -1)]
    opened = _OpenTags()
    pending: list[str] = []
    place, at = 0, 0
    unclosed: set[str] = set()  # silent elements that no later end tag closes

    def flush() -> None:
        nonlocal place
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks[opened.block].runs.append((place, text))
            blocks[opened.block].text_chars += len(text)
            place += 1

    tags = find_tags(page)
    tag = next(tags, None)
    while tag:
        said, at, go_on = page[at : tag.start], tag.end, None
        pending.append(said)
        if opened.in_link:
            blocks[opened.block].link_chars += len(said)
        name = tag.name
        if tag.closes:
            k = opened.innermost([name])
            # An inline end tag does not end blocks.
            if k and (name in BLOCK_TAGS or k > opened.block_place):
                if k <= opened.block_place:
                    flush()
                opened.close(k)
        elif name in SILENT_TAGS:
            end = None if name in unclosed else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            if end or name in ("script", "style"):
                at = go_on = end.end() if end else len(page)
            else:
                unclosed.add(name)
        elif name in BLOCK_TAGS:
            flush()
            k = opened.innermost(ENDS.get(name, set()) | {"p"})
            if k > opened.innermost(HOLDS):
                opened.close(k)
            if name not in VOID_TAGS:
                blocks.append(Block(name, " ".join("".join(n) for n in _NAME.findall(tag.attributes)).lower(), opened.block))
                opened.open(name, len(blocks) - 1)
        elif name in VOID_TAGS:
            pending.append(" " if name == "br" else "")
        elif name and not tag.attributes.endswith("/"):
            opened.open(name, opened.block)
        try:
            tag = tags.send(go_on)
        except StopIteration:
            tag = None
    pending.append(page[at:])
    flush()
    return blocks
