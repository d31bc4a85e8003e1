"""Example pages with known main text, to train the extractor on.

No labelled pages are needed: layouts are drawn at random from common ways to build a page, filled with
invented words, and each word of the main text carries an invisible mark.
"""

from __future__ import annotations

import random

MARK = "⁣"
SYLLABLES = "ba ce di fo gu ha ki lo me nu pa ri so te vu wa xe yo za sta tre pli gro".split()
CONTENT_NAMES = ["article", "article-body", "content", "main-content", "post", "post-content", "entry-content", "story", "text", "page", "wrap", "col-8", ""]
BOILERPLATE = {
    "menu": (["nav", "div", "ul"], ["menu", "main-nav", "navbar", "breadcrumbs", "pagination", "tabs", ""]),
    "head": (["header", "div"], ["header", "masthead", "site-header", "topbar", "logo"]),
    "foot": (["footer", "div"], ["footer", "site-footer", "copyright", "legal", ""]),
    "side": (["aside", "div", "section"], ["sidebar", "related", "widget", "popular-posts", "recommended"]),
    "advert": (["div", "section", "p"], ["ad", "ads", "advert", "sponsored", "promo", "ad-slot"]),
    "notice": (["div", "section"], ["cookie-banner", "consent", "notice", "alert", "popup", "modal"]),
    "form": (["form", "div"], ["newsletter", "subscribe", "search-form", "login", "share", "social-links"]),
    "comment": (["section", "div", "ol"], ["comments", "comment-list", "replies", "discussion", "disqus"]),
}


class Layouts:
    """Draws pages; the same seed gives the same pages."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, most: int, mark: str = "") -> str:
        words = ["".join(self.draw.choices(SYLLABLES, k=self.draw.randint(1, 3))) for _ in range(self.draw.randint(1, most))]
        return " ".join(mark + w + self.draw.choice(["", "", "", "", ",", "."]) for w in words).capitalize() + "."

    def named(self, tag: str, name: str, inside: str) -> str:
        attribute = self.draw.choice(["class", "class", "id"])
        return f'<{tag} {attribute}="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"

    def boilerplate(self, kind: str) -> str:
        tags, names = BOILERPLATE[kind]
        tag = self.draw.choice(tags)
        # A plain element needs its name; one that says what it is may go without.
        name = self.draw.choice(names if tag in ("nav", "footer") else [n for n in names if n])
        if tag in ("header", "aside", "form") and self.draw.random() < 0.4:
            name = ""
        count = self.draw.randint(1, 6)
        if kind in ("menu", "side") or kind in ("foot", "head") and self.draw.random() < 0.5:
            links = [f'<a href="/">{self.words(2 if kind == "menu" else 9)}</a>' for _ in range(count)]
            inside = "".join(f"<li>{x}</li>" for x in links)
            inside = inside if tag in ("ul", "ol") else f"<ul>{inside}</ul>" if self.draw.random() < 0.7 else " ".join(links)
        elif kind == "comment":
            one = self.draw.choice(["div", "li", "article"])
            inside = "".join(f'<{one} class="comment"><b>{self.words(2)}</b><p>{self.words(60)}</p></{one}>' for _ in range(count))
        elif kind == "form":
            inside = f"<label>{self.words(4)}</label><input name=q><p>{self.words(12)}</p>"
        else:
            inside = self.words(30) if tag == "p" or self.draw.random() < 0.6 else f"<p>{self.words(25)}</p>" * self.draw.randint(1, 2)
        return self.named(tag, name, inside)

    def main_part(self) -> str:
        kind = self.draw.random()
        said = self.words(self.draw.choice([2, 8, 60, 200]), MARK)
        if kind < 0.75:
            return self.draw.choice(["<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<p>{}", "<div>{}</div>"]).format(said)
        if kind < 0.85:
            return f"<h2>{self.words(8, MARK)}</h2>"
        if kind < 0.93:
            return "<ul>" + "".join(f"<li>{self.words(15, MARK)}</li>" for _ in range(self.draw.randint(1, 5))) + "</ul>"
        return self.draw.choice(["<blockquote><p>{}</p></blockquote>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>"]).format(said)

    def page(self) -> str:
        parts = [self.main_part() for _ in range(self.draw.choice([0, 1, 3, 8, 20]))]
        title = f"<h1>{self.words(10, MARK)}</h1>"
        parts.insert(0, f"<header>{title}</header>" if self.draw.random() < 0.15 else title)
        for kind in self.draw.choices(["advert", "form", "side", "notice", "comment"], k=self.draw.choice([0, 0, 1, 2])):
            at = len(parts) if kind == "comment" else self.draw.randint(1, len(parts))
            parts.insert(at, self.boilerplate(kind))
        tag = self.draw.choice(["article", "article", "main", "div", "div", "section"])
        main = self.named(tag, self.draw.choice(CONTENT_NAMES if tag in ("article", "main") else CONTENT_NAMES[:9]), "".join(parts))
        for _ in range(self.draw.choice([0, 0, 1, 2])):
            main = self.named("div", self.draw.choice(["wrap", "page", "container", "row", "content", ""]), main)
        above = [self.boilerplate(k) for k in ("head", "menu", "notice", "advert", "form") if self.draw.random() < 0.5]
        below = [self.boilerplate(k) for k in ("comment", "side", "advert", "form", "notice", "foot") if self.draw.random() < 0.5]
        self.draw.shuffle(above)
        return f"<html><head><title>{self.words(8)}</title></head><body>{''.join(above)}{main}{''.join(below)}</body></html>"
