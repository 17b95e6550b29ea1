"""Annotated web pages for training the block labeller, built from common page layouts.

Real pages carry no labels, but layouts repeat: what surrounds an article is marked up much alike
everywhere.  Each page mixes such parts around and inside an article.  The words are random
syllables, so that a model learns from structure and length and not from a subject.
"""

from __future__ import annotations

import random

#: Elements that hold what is not part of the article, with names they often carry.
AROUND = {
    "nav": ["", "menu", "navbar", "breadcrumbs", "pagination"],
    "header": ["", "site-header", "masthead", "top-bar"],
    "footer": ["", "site-footer", "copyright", "legal"],
    "aside": ["", "sidebar", "related", "widget"],
    "form": ["", "search", "newsletter", "login"],
    "section": ["comments", "related-posts", "share"],
    "ul": ["menu", "comments", "social", "tags"],
    "div": [
        "ad", "ads", "advert", "banner", "sponsored", "promo", "cookie-notice", "notice", "consent", "popup",
        "sidebar", "menu", "nav", "header", "footer", "comments", "comment", "replies", "share", "related", "login", "newsletter",
    ],
}
#: Elements that hold the article, with names they often carry.
ARTICLE = {"article": ["", "post", "entry"], "main": ["", "content"], "div": ["content", "article", "post-body", "entry-content", "story", "text"], "section": ["content", "article-body"]}
SYLLABLES = [a + b for a in ("", *"bcdfghklmnprstvwz", "th", "sh", "ch") for b in ("a", "e", "i", "o", "u", "en", "er", "on", "in")]


def page(rng: random.Random) -> list[tuple[str, bool]]:
    """HTML of one page in parts; for each part, whether its text belongs to the article."""

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice(["", ".", "."])

    def opening(tag: str, names: list[str]) -> str:
        name = rng.choice(names)
        return f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">' if name else f"<{tag}>"

    def around() -> list[tuple[str, bool]]:
        tag = rng.choice(list(AROUND))
        inner = []
        for _ in range(rng.randint(1, 6)):
            inner.append(rng.choice([
                f'<li><a href="#">{words(1, 3)}</a></li>', f"<p>{words(2, 40)}</p>", f"<div>{words(1, 20)}</div>",
                f"<h3>{words(1, 5)}</h3>", f'<a href="#">{words(1, 4)}</a>', words(3, 20), f"<label>{words(1, 3)}</label>",
            ]))
        return [(opening(tag, AROUND[tag]), False), *((x, False) for x in inner), (f"</{tag}>", False)]

    def article() -> list[tuple[str, bool]]:
        tag = rng.choice(["article", "article", *ARTICLE])
        parts = [(opening(tag, ARTICLE[tag]), False), (f"<h1>{words(1, 12)}</h1>", True)]
        for _ in range(rng.randint(1, 14)):
            parts.append((rng.choice([
                f"<p>{words(1, 90)}</p>", f"<p>{words(1, 90)}</p>", f"<p>{words(1, 90)}", f"<p><b>{words(1, 60)}<br>", f"<p>{words(1, 9)}</p>",
                f'<p>{words(2, 40)} <a href="#">{words(1, 4)}</a> {words(1, 20)}</p>', f"<h2>{words(1, 8)}</h2>",
                f"<ul><li>{words(1, 20)}</li><li>{words(1, 20)}</li></ul>", f"<blockquote>{words(3, 40)}</blockquote>",
                f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", f"<pre>{words(3, 30)}</pre>",
            ]), True))
            if rng.random() < 0.06:
                parts += around()
        return [*parts, (f"</{tag}>", False)]

    wrapped = rng.random() < 0.3
    parts = [("<html><head><title>x</title></head><body>" + '<div class="wrapper">' * wrapped, False)]
    for _ in range(rng.randint(0, 4)):
        parts += around()
    parts += article() if rng.random() < 0.97 else []
    for _ in range(rng.randint(0, 4)):
        parts += around()
    return [*parts, ("</div>" * wrapped + "</body></html>", False)]
