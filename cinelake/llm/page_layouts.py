"""Web pages laid out at random with known main text, to learn from: real pages carry no labels.

Each page puts an article among menus, notices, adverts, comments and the like, in one of several
styles: with the elements meant for each part, or with plain containers named by their class or id,
some of them with names that say nothing. An element's ``data-part`` tells whether it is main text.
"""

from __future__ import annotations

import random

CONTENT_NAMES = ["article", "content", "post", "entry", "main", "story", "article-body", "post-content", "entry-content", "text"]
#: Parts beside the main text: elements made for them and names that sites give them.
OTHER_PARTS = {
    "menu": (["nav"], ["nav", "menu", "navbar", "main-menu", "breadcrumb", "toc"]),
    "header": (["header"], ["header", "site-header", "masthead", "topbar", "logo"]),
    "footer": (["footer"], ["footer", "site-footer", "copyright", "bottom", "legal"]),
    "sidebar": (["aside"], ["sidebar", "widget", "related", "side-column", "recommended"]),
    "notice": (["div", "section"], ["cookie-notice", "notice", "alert", "consent", "gdpr-banner", "subscribe", "newsletter", "popup"]),
    "advert": (["div", "ins"], ["ad", "ads", "advert", "sponsored", "promo", "banner", "ad-slot"]),
    "form": (["form"], ["search-form", "login", "signup", "contact-form"]),
    "comments": (["section", "div"], ["comments", "comment-list", "reader-comments", "discussion", "replies", "disqus"]),
    "share": (["div", "ul"], ["share", "social", "share-buttons", "tags", "pagination"]),
}
LETTERS = "etaoinshrdlucmfwypvbgkqjxz"


def _sentence(r: random.Random) -> str:
    words = ["".join(r.choices(LETTERS, range(26, 0, -1), k=r.randint(1, 9))) for _ in range(r.randint(4, 22))]
    return " ".join(words).capitalize() + r.choice(".....?!")


def _text(r: random.Random, most: int) -> str:
    return " ".join(_sentence(r) for _ in range(r.randint(1, most)))


def _name(r: random.Random, names: list[str]) -> str:
    value = r.choice([r.choice(names), f"{r.choice(names)} {''.join(r.choices(LETTERS, k=4))}", f"site-{r.choice(names)}"])
    return f' {r.choice(["class", "class", "id"])}="{value}"'


def _links(r: random.Random) -> str:
    items = [f'<a href="/x">{" ".join(_sentence(r).split()[: r.randint(1, 4)])}</a>' for _ in range(r.randint(2, 9))]
    return "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if r.random() < 0.7 else " | ".join(items)


def _other(r: random.Random, kind: str) -> str:
    tags, names = OTHER_PARTS[kind]
    plain = r.random() < 0.5
    tag = "div" if plain else r.choice(tags)
    named = _name(r, names) if plain or tag in ("div", "section", "ins", "ul") or r.random() < 0.3 else ""
    if kind == "menu":
        inner = _links(r)
    elif kind == "comments":
        one = lambda: f'<div{_name(r, ["comment", "reply"]) if r.random() < 0.6 else ""}><p>{_text(r, 4)}</p></div>'
        inner = f"<h3>{_sentence(r)}</h3>" + "".join(one() for _ in range(r.randint(1, 8)))
    elif kind == "form":
        inner = f'<label>{_sentence(r)}</label><input name="q"><p>{_sentence(r)}</p><button>{_sentence(r)}</button>'
    else:
        inner = r.choice([_text(r, 2), f"<p>{_text(r, 3)}</p>", f"<h4>{_sentence(r)}</h4>{_links(r)}", f"<p>{_sentence(r)}</p>{_links(r)}"])
    return f'<{tag}{named} data-part="other">{inner}</{tag}>'


def _article(r: random.Random) -> str:
    parts = [f"<h1>{_sentence(r)}</h1>"] if r.random() < 0.8 else []
    if parts and r.random() < 0.2:
        parts = [f"<header>{parts[0]}</header>"]
    for _ in range(r.choice([1, 1, 2, 4, 8, 16])):
        text = _text(r, r.choice([1, 3, 8]))
        if r.random() < 0.15:
            text = text.replace(" ", ' <a href="/y">', 1).replace(".", "</a>.", 1)
        kinds = [f"<p>{text}</p>"] * 9 + [
            f"<h2>{_sentence(r)}</h2>", f"<ul><li>{_sentence(r)}</li><li>{_sentence(r)}</li></ul>", f"<blockquote><p>{text}</p></blockquote>",
            f"<div>{text}</div>", f"<pre>{text}</pre>", f"<table><tr><td>{_sentence(r)}</td><td>{_sentence(r)}</td></tr></table>",
        ]
        parts.append(r.choice(kinds))
    if r.random() < 0.25:
        parts.insert(r.randint(0, len(parts)), _other(r, r.choice(["advert", "share", "sidebar", "notice"])))
    if r.random() < 0.1:
        parts.append(_other(r, "comments"))
    tag = r.choice(["article", "article", "main", "div", "div", "section"])
    named = _name(r, CONTENT_NAMES) if tag in ("div", "section") and r.random() < 0.8 or r.random() < 0.2 else ""
    return f'<{tag}{named} data-part="text">{"".join(parts)}</{tag}>'


def random_page(seed: int) -> str:
    """A page that depends on the seed alone."""
    r = random.Random(seed)
    pick = lambda kinds, share: [_other(r, k) for k in kinds if r.random() < share]
    before = pick(["notice", "header", "menu", "advert", "form"], 0.5)
    after = pick(["share", "advert", "comments", "sidebar", "form", "notice", "footer"], 0.45)
    core = [_article(r)]
    if r.random() < 0.4:
        side = _other(r, "sidebar")
        core = [f'<div{_name(r, ["wrapper", "container", "page", "row", "layout"])}>', *r.sample([core[0], side], 2), "</div>"]
    return "<html><body>" + "".join([*before, *core, *after]) + "</body></html>"
