"""Labelled web pages for training the main-text model.

Every page is put together from page parts whose role is known: article text, or menus,
notices, adverts, comments and the like. All words are invented for training. Article and
other parts have texts of all lengths, so the model learns from where a block stands more
than from how it reads.
"""

from __future__ import annotations

import random

# Opening tags around article text; a page uses one chain of them.
ARTICLES = [
    "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main-content">', '<div class="post"><div class="entry-content">',
    '<div class="story-body">', '<section class="article-text">', '<div class="wrapper"><article class="post">', "<div>", "",
]
# Opening tags around everything else, and whether such a part also stands inside articles.
OTHERS = [
    ("<nav>", True), ("<header>", False), ("<footer>", True), ("<aside>", True), ("<form>", True), ('<div class="ad">', True), ('<div class="advert">', True),
    ('<div class="ads-banner">', True), ('<div class="sponsored">', True), ('<div class="sidebar">', False), ('<div id="sidebar">', False), ('<div class="menu">', False), ('<ul class="nav-links">', True),
    ('<div class="comments">', True), ('<section id="comments">', True), ('<div class="comment">', True), ('<ol class="comment-list">', True),
    ('<div class="cookie-notice">', True), ('<div class="notice">', True), ('<div class="consent-banner">', False), ('<div class="popup">', True), ('<div class="newsletter">', True),
    ('<div class="related-posts">', True), ('<div class="share-buttons">', True), ('<div class="breadcrumbs">', True), ('<div class="promo">', True), ('<div class="footer">', False), ('<div class="header">', False),
    ('<div role="navigation">', False), ('<div class="widget">', False), ('<div class="subscribe">', True), ('<div class="disclaimer">', True), ('<p class="notice">', True), ('<p class="ad">', True),
]
# Class names that an article may carry although they name other parts.
STATES = ["no-sidebar", "has-sidebar", "ad-free", "has-comments", "comments-closed", "no-header", "with-menu", "cookie-notice-accepted", "has-footer", "no-share-buttons"]
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo ar en il os".split()


def _words(r: random.Random, most: int) -> str:
    text = " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(1, most)))
    return text.capitalize() + r.choice([".", ".", ".", "", "!", " |"])


def _close(opening: str) -> str:
    return "".join(f"</{t.split()[0].rstrip('>')}>" for t in reversed(opening.split("<")[1:]))


def _part(r: random.Random, opening: str) -> str:
    """A part outside the article: links, a list or running text, now and then with a heading."""
    inner = []
    for _ in range(r.randint(1, 4)):
        text = _words(r, r.choice([2, 5, 40]))
        kind = r.randrange(5) if not opening.startswith(("<p", "<ul", "<ol")) else 5
        inner.append([f"<p>{text}</p>", f'<ul><li><a href="/x">{text}</a></li></ul>', text, f"<h3>{text}</h3>", f'<a href="/x">{text}</a><br>', text if opening.startswith("<p") else f"<li>{text}</li>"][kind])
    return f'{opening}{"".join(inner)}{_close(opening)}'


def labelled_pages(count: int, seed: int = 11) -> list[tuple[str, str]]:
    """Pages, and the same pages with every article block marked by a leading ``\\u0001``."""
    r, pages = random.Random(seed), []
    for _ in range(count):
        chain = r.choice(ARTICLES)
        body = [f"<h1>\x01{_words(r, 12)}</h1>"] * r.randint(0, 1)
        for _ in range(r.randint(1, 9)):
            text = f"\x01{_words(r, r.choice([1, 8, 60, 60]))}"
            body.append(r.choice([f"<p>{text}</p>"] * 6 + [f"<p><b>{text}</b></p>", f"<h2>{text}</h2>", f"<ul><li>{text}</li></ul>", f"<blockquote>{text}</blockquote>", f"<p>{text} <a href='/y'>{_words(r, 3)}</a></p>", f"<table><tr><td>{text}</td></tr></table>", f"<pre>{text}</pre>"]))
            if r.random() < 0.12:
                body.append(_part(r, r.choice([o for o, inside in OTHERS if inside])))
        around = lambda: "".join(_part(r, r.choice(OTHERS)[0]) for _ in range(r.randint(0, 3)))
        if chain.startswith(("<article>", "<main>", "<div>")) and r.random() < 0.4:
            chain = chain.replace(">", f' class="{" ".join(r.sample(STATES, r.randint(1, 3)))}">', 1)
        marked = f"<html><head><title>{_words(r, 6)}</title></head><body>{around()}{chain}{''.join(body)}{_close(chain)}{around()}</body></html>"
        pages.append((marked.replace("\x01", ""), marked))
    return pages
