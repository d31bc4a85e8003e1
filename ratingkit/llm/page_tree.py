"""HTML pages as trees of block elements with text runs and numeric features."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

# Elements inside a line of text; they open no block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text of the page.
HIDDEN = set("applet audio button canvas datalist head iframe math noscript object option script select style svg template textarea title video".split())
# What may stand in a head; anything else ends it, as its own end tag is optional.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
# What an opening tag ends, if the element is still open within the given limits.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

# Words in tag names and in class, id and role attributes, by what they say of an element; each also stands for longer
# words that begin with it.
WORDS = {
    "menu": "menu nav breadcrumb pagination pager tabs toolbar skip toc",
    "head": "header masthead banner topbar logo branding",
    "foot": "footer copyright colophon legal contentinfo",
    "side": "sidebar aside related recommend widget popular trending complementary more rail",
    "advert": "ad ads advert sponsor promo promotion teaser outbrain taboola",
    "notice": "cookie consent gdpr notice alert notification popup modal overlay paywall",
    "form": "form subscribe newsletter signup login search contact share social follow",
    "comment": "comment reply replies discussion disqus respond thread",
    "body": "article content main post story entry body text prose",
}
SHORT = {"ad", "ads", "nav", "toc", "more", "main", "text", "form", "post", "body", "rail"}
FAMILIES = [(name, {w for w in words.split() if w in SHORT}, tuple(w for w in words.split() if w not in SHORT)) for name, words in WORDS.items()]
TAGS = ["nav", "header", "footer", "aside", "form", "article", "main", "section", "div", "p", "li", "ul", "table", "blockquote"]
FEATURES = [*(f"tag_{t}" for t in TAGS), "heading", *(f"own_{f}" for f in WORDS), *(f"above_{f}" for f in WORDS), "above_article",
            "depth", "chars", "link_share", "density", "runs", "mean_run", "page_share", "sibling", "siblings", "sibling_chars", "before", "stops"]


def families(tag: str, attributes: dict[str, str | None]) -> list[int]:
    """For each family of words, whether the tag's name or its class, id or role has one."""
    said = " ".join([tag, *(attributes.get(a) or "" for a in ("class", "id", "role"))])
    tokens = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", said).lower())
    return [int(any(t in exact or t.startswith(longer) for t in tokens)) for _, exact, longer in FAMILIES]


class Node:
    """A block element, or a run of text between the blocks of an element."""

    __slots__ = ("tag", "parent", "own", "above", "depth", "children", "text", "chars", "linked", "nodes", "runs", "stops", "before")

    def __init__(self, tag: str, parent: int, own: list[int], above: list[int], depth: int):
        self.tag, self.parent, self.own, self.above, self.depth = tag, parent, own, above, depth
        self.children: list[int] = []
        self.text = ""
        self.chars = self.linked = self.runs = self.stops = self.before = 0
        self.nodes = 1


class PageTree(HTMLParser):
    """Parses a page, broken markup included. Nodes come in page order, parents before children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1, [0] * len(WORDS), [0] * (len(WORDS) + 1), 0)]
        self.open, self.hidden, self.links = [0], [], 0
        self.said: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_run()
        self.sum_up()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden.clear()
        if self.hidden:
            if tag not in INLINE and tag not in VOID:
                self.hidden.append(tag)
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "br":
            self.said.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag not in INLINE:
            self.end_run()
            if tag in VOID:
                return
            if self.nodes[self.open[-1]].tag == "p":
                self.open.pop()
            ends, within = ENDS.get(tag, (set(), set()))
            for at in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[at]].tag in within:
                    break
                if self.nodes[self.open[at]].tag in ends:
                    del self.open[at:]
                    break
            self.add(tag, families(tag, dict(attrs)))
            self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        drawn = "svg" in self.hidden or "math" in self.hidden
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE and (drawn or tag in ("svg", "math")):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
                return
            if not any(self.nodes[at].tag == tag for at in self.open[1:]):
                return
            self.hidden.clear()  # the block around it ends, and with it what was left open inside
        if tag == "a":
            self.links = 0
        elif tag not in INLINE:
            self.end_run()
            for at in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[at]].tag == tag:
                    del self.open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.said.append(data)
            self.linked += self.links * len(data)

    def add(self, tag: str, own: list[int]) -> Node:
        parent = self.nodes[self.open[-1]]
        above = [max(a, b) for a, b in zip(parent.above, [*parent.own, int(parent.tag in ("article", "main"))], strict=True)]
        parent.children.append(len(self.nodes))
        self.nodes.append(Node(tag, self.open[-1], own, above, parent.depth + 1))
        return self.nodes[-1]

    def end_run(self) -> None:
        text = " ".join("".join(self.said).split())
        if text:
            run = self.add("text", [0] * len(WORDS))
            run.text, run.chars, run.runs = text, len(text), 1
            run.linked = min(self.linked, len(text))
            run.stops = sum(map(text.count, ".,;:!?"))
        self.said, self.linked = [], 0

    def sum_up(self) -> None:
        before = 0
        for node in self.nodes:
            node.before = before
            before += node.chars
        for node in reversed(self.nodes[1:]):
            parent = self.nodes[node.parent]
            for name in ("chars", "linked", "nodes", "runs", "stops"):
                setattr(parent, name, getattr(parent, name) + getattr(node, name))

    def features(self) -> list[list[float]]:
        """One row of ``FEATURES`` per node."""
        total, out = self.nodes[0].chars or 1, []
        place = {child: at for node in self.nodes for at, child in enumerate(node.children)}
        for k, node in enumerate(self.nodes):
            parent = self.nodes[max(node.parent, 0)]
            # A run of text is described by the element that holds it.
            shown, beside = (parent, parent.children) if node.tag == "text" else (node, parent.children)
            out.append([
                *(float(shown.tag == t) for t in TAGS), float(shown.tag in ("h1", "h2", "h3", "h4", "h5", "h6")), *shown.own, *node.above,
                node.depth, math.log1p(node.chars), node.linked / (node.chars or 1), node.nodes / (node.chars + 1), node.runs,
                math.log1p(node.chars / (node.runs or 1)), node.chars / total, place.get(k, 0) / len(beside or [0]),
                min(len(beside), 50), math.log1p((parent.chars - node.chars) / max(1, len(beside) - 1)), node.before / total, node.stops / (node.chars or 1)])
        return out
