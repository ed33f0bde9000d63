"""Turn a page into its tree of block elements, with the text blocks that each one holds."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

TAG = re.compile(
    r"""<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?P<close2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*+)>|<!--|<[!?/][^>]*>"""
)
#: Start of a tag or comment that the page's end cuts off; browsers show nothing from there.
UNFINISHED = re.compile("<[a-zA-Z/!?]")
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
#: Elements that lie inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text, or not markup.
HIDDEN = frozenset("script style title textarea template noscript iframe noembed noframes object svg math select".split())
#: An opening element closes an earlier one of these names, up to the container that may hold both.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
#: Deeper elements count as children of the one at this depth.
DEEPEST = 500


@dataclass
class Block:
    """A block element: its parent's place in the page (-1: none), its names, and its own text."""

    parent: int
    depth: int
    tag: str
    names: str
    truth: str = ""
    texts: list[str] = field(default_factory=list)
    linked: int = 0


def parse(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """All block elements of a page in order, and its (element, text) blocks in page order.

    Character references are decoded, and white space within a block becomes one space.
    """
    blocks = [Block(-1, 0, "page", "")]
    found: list[tuple[int, str]] = []
    stack, parts = [0], []
    linked, at, end = False, 0, len(page)
    last = page.rfind(">") + 1  # no tag ends later; without this, open tags cost a search each

    def flush() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                found.append((stack[-1], text))
                blocks[stack[-1]].texts.append(text)

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            parts.append(text)
            if linked:
                blocks[stack[-1]].linked += len(text)

    def close(names: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            tag = blocks[stack[i]].tag
            if tag in names:
                flush()
                del stack[i:]
                return
            if tag in within:
                return

    while at < end:
        tag = TAG.search(page, at, last)
        if not tag:
            add(UNFINISHED.split(page[at:], maxsplit=1)[0])
            break
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        if not name:
            if tag[0] == "<!--":
                stop = page.find("-->", at)
                at = end if stop < 0 else stop + 3
            continue
        closing = bool(tag["close"] or tag["close2"])
        if name in HIDDEN:
            if not closing:
                stop = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
                at = stop.end() if stop else end
                parts.append(" ")
        elif name in INLINE:
            if name == "a":
                linked = not closing
            elif name == "br":
                parts.append(" ")
        elif closing:
            linked = False
            flush()
            close((name,))
        else:
            linked = False
            flush()
            close(("p",))
            if name in CLOSES:
                close(*CLOSES[name])
            given = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(tag["rest"] or tag["rest2"] or "")}
            names = " ".join(given.get(k, "") for k in ("class", "id", "role")).lower()
            parent = stack[-1]
            blocks.append(Block(parent, blocks[parent].depth + 1, name, names, given.get("data-truth", "")))
            if name not in VOID and len(stack) < DEEPEST:
                stack.append(len(blocks) - 1)
    flush()
    return blocks, found
