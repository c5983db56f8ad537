"""Labelled pages to train the main-text model on.

Pages are put together at random from common layouts, so each block's label is
known: text slots are marked `+` for main text and `-` for anything else. The
words are invented, since the model looks at a block's shape and place only.
"""

from __future__ import annotations

import random

# Comes first in each block of main text of a labelled page.
MARK = "\ue000"

_BEFORE = (
    "<nav><ul><li><a>-</a></li><li><a>-</a></li><li><a>-</a></li></ul></nav>",
    "<nav><a>-</a> <a>-</a> <a>-</a></nav>",
    "<header><h1><a>-</a></h1><p>-</p><nav><ul><li><a>-</a></li><li><a>-</a></li></ul></nav></header>",
    '<div class="header"><div class="logo"><a>-</a></div><div class="menu"><ul><li><a>-</a></li><li><a>-</a></li></ul></div></div>',
    '<div id="menu"><ul><li><a>-</a></li><li><a>-</a></li><li><a>-</a></li><li><a>-</a></li></ul></div>',
    '<div class="ad">-.</div>', '<div class="advert"><p>-.</p><p><a>-</a></p></div>', '<div class="banner sponsored"><a>-.</a></div>',
    '<div class="cookie-notice"><p>-.</p><button>-</button></div>', '<div class="notice">-. -.</div>', '<div role="alert" class="alert">-.</div>',
    '<div class="breadcrumbs"><a>-</a> <a>-</a> -</div>', '<form class="search"><label>-</label><input></form>',
    '<aside class="sidebar"><h2>-</h2><p>-. -.</p><ul><li><a>-</a></li><li><a>-</a></li></ul></aside>',
)
_MAIN = ("<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
         '<div id="content"><div class="post">{}</div></div>', '<div class="article-body">{}</div>', '<section class="entry story">{}</section>',
         '<article class="post"><header><h1>+</h1></header>{}</article>', "<div>{}</div>")
_PARTS = (
    "<p>+. +. +.</p>", "<p>+. +. +. +. +. +.</p>", "<p>+.</p>", "<p>+</p>", "<p>+. <a>+</a> +. +.</p>", "<p>+. +. +. +.</p><p>+. +.</p>",
    "<p><b>+.<br><p>+. +.</p>", "<h2>+</h2><p>+. +. +.</p>", "<h3>+</h3><p>+. +.</p>", "<ul><li>+</li><li>+.</li><li>+. +.</li></ul>",
    "<blockquote><p>+. +.</p></blockquote>", "<div>+. +. +.</div>", "<pre>+ + +</pre>", "<table><tr><td>+</td><td>+</td></tr></table>",
    "<ol><li>+. +.</li><li>+.</li></ol>", "<section><h2>+</h2><p>+. +.</p></section>", "<figure><img><figcaption>+.</figcaption></figure>",
)
_INSIDE = ('<div class="ad">-.</div>', "<aside><p>-. -.</p></aside>", '<div class="share social"><a>-</a> <a>-</a></div>',
           '<div class="related"><h3>-</h3><ul><li><a>-</a></li><li><a>-</a></li></ul></div>', "<form><p>-.</p><input><button>-</button></form>",
           '<div class="newsletter subscribe"><p>-. -.</p></div>', '<section class="comments"><h2>-</h2><div class="comment"><p>-. -.</p></div></section>')
_AFTER = (
    "<footer>© -. -.</footer>", "<footer><p>© -</p><ul><li><a>-</a></li><li><a>-</a></li></ul></footer>", '<div class="footer">© - -.</div>',
    '<div id="footer"><p>-. -.</p><p><a>-</a></p></div>',
    '<section id="comments"><h3>-</h3><article class="comment"><p>-. -. -.</p></article><article class="comment"><p>-.</p></article></section>',
    '<div class="comments"><h2>-</h2><div class="comment"><b>-</b><p>-. -.</p></div><div class="comment reply"><p>-. -. -. -.</p></div></div>',
    '<ol class="comment-list"><li class="comment"><p>-. -.</p></li><li class="comment"><p>-.</p></li></ol>',
    '<aside><h2>-</h2><ul><li><a>-</a></li><li><a>-</a></li></ul></aside>', '<div class="sidebar widget"><p>-. -. -.</p></div>',
    '<form class="login"><p>-</p><label>-</label><input></form>', '<div class="promo sponsored"><p>-. -.</p></div>',
)


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """`count` pages whose main blocks begin with MARK; the same ones for the same seed."""
    rng = random.Random(seed)

    def some(choices: tuple, low: int, high: int) -> list[str]:
        return [rng.choice(choices) for _ in range(rng.randint(low, high))]

    def phrase() -> str:
        words = ["".join(rng.choices("aeiounrstlhd", k=rng.randint(2, 9))) for _ in range(rng.randint(1, 12))]
        return " ".join(words).capitalize()

    def page() -> str:
        body = ["<h1>+</h1>"] * (rng.random() < 0.7) + some(_PARTS, 1, 9)
        for part in some(_INSIDE, 0, 2):
            body.insert(rng.randint(1, len(body)), part)
        html = "".join(some(_BEFORE, 0, 4)) + rng.choice(_MAIN).format("".join(body)) + "".join(some(_AFTER, 0, 3))
        if rng.random() < 0.3:
            html = f'<div class="page wrapper">{html}</div>'
        out = []
        for piece in html.replace(">+", f">{MARK}+").replace(">-", "> -").split("<"):
            tag, end, text = piece.rpartition(">")
            out.append(tag + end + "".join(phrase() if c in "+-" else c for c in text))
        return "<html><body>" + "<".join(out) + "</body></html>"
    return [page() for _ in range(count)]
