"""The leaf blocks of an HTML page, with what their ancestors and text look like."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that start a line of their own; text between their boundaries is one block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary"
    " table tbody td textarea tfoot th thead tr ul".split()
)
#: Elements that never close.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text a browser doesn't show as part of the page.
HIDDEN_TAGS = frozenset("script style template noscript title iframe object svg math".split())
#: Marks the main text in labelled pages: "1" from here inwards, "0" for a part that isn't.
LABEL = "data-main-text"

#: Class names under which sites commonly keep what isn't the main text.
ASIDE_NAMES = (
    "nav menu navigation breadcrumb header masthead banner footer copyright sidebar widget related recommended ad"
    " advert sponsor promo cookie consent notice alert popup modal newsletter subscribe form login search share social"
    " comment discussion reply pagination tag toolbar"
).split()
#: Class names under which sites commonly keep the main text.
MAIN_NAMES = "article main content post entry story text body".split()
#: Features of a block that stands in a part with such a name.
ASIDE, MAIN = "named as an aside", "named as main text"

NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """One leaf block: its text, its features, and its label on a labelled page."""

    text: str
    features: list[str]
    main: bool


@dataclass
class _Open:
    tag: str
    names: list[str] = field(default_factory=list)
    main: bool | None = None


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            labels = [o.main for o in self.open if o.main is not None]
            self.blocks.append(Block(text, self._features(text), bool(labels) and labels[-1]))
        self.parts, self.linked = [], 0

    def _features(self, text: str) -> list[str]:
        tags = [o.tag for o in self.open if o.tag in BLOCK_TAGS]
        found = {f"in:{t}" for t in tags} | {f"name:{n}" for o in self.open for n in o.names}
        found |= {f"own:{tags[-1] if tags else ''}", f"length:{min(len(text).bit_length(), 10)}"}
        found.add(f"linked:{min(4 * self.linked // len(text), 3)}")
        if text[-1] in ".!?…:;\"'”»)":
            found.add("sentence")
        names = {n for o in self.open for n in o.names}
        found |= {feature for feature, known in ((ASIDE, ASIDE_NAMES), (MAIN, MAIN_NAMES)) if names & set(known)}
        if "©" in text:
            found.add("copyright")
        return sorted(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if any(o.tag == "p" for o in self.open):  # a block element ends an open paragraph
                self._close("p")
        elif tag in VOID_TAGS:
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        values = {k: v or "" for k, v in attrs}
        names = NAME_PARTS.findall(f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".lower())
        label = values.get(LABEL)
        self.open.append(_Open(tag, [n.rstrip("s") for n in names], None if label is None else label == "1"))
        self.hidden += tag in HIDDEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.hidden -= sum(o.tag in HIDDEN_TAGS for o in self.open[i:])
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if any(o.tag == "a" for o in self.open):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """All blocks of a page in page order; none for a NULL or empty page."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
