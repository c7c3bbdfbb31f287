"""Main text of web pages: boosted trees judge the block elements, and one consistent reading of the tree is chosen."""

from __future__ import annotations

import random
import re
from functools import cache
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

from candlewick.llm.batches import with_results
from candlewick.llm.trees import BoostedTrees, fit_trees
from candlewick.workspace import ship_package

_MARKUP = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|[!?/][^>]*>)""")
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object textarea select button title canvas audio video".split())
#: Those of them whose content is never markup: without a closing tag, they take the rest of the page.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin a block of their own; all others are part of the text around them.
GROUPS = ("html body", "article main", "section div center", "nav menu", "aside", "header hgroup", "footer", "form fieldset dialog",
          "p blockquote pre figure figcaption address", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table thead tbody tfoot tr td th caption", "details summary head")
BLOCKS = {tag: k for k, group in enumerate(GROUPS) for tag in group.split()}
#: What an opening tag closes if it is still open, up to the nearest element of the second set.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
           "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, {"html"})}
#: Words in class, id and role that speak for or against the main text.
TOKENS = (
    "article content main post entry story body text prose paragraph",
    "nav navigation menu navbar breadcrumb breadcrumbs toc pagination pager tabs",
    "ad ads advert advertisement sponsor sponsored promo promotion banner adsense",
    "cookie cookies consent notice alert gdpr popup modal overlay newsletter subscribe signup login",
    "comment comments commentlist commentform reply replies respond discussion disqus thread",
    "sidebar aside widget related recommended share social tags meta byline author",
    "header masthead top footer bottom copyright legal",
)
_MEANING = {token: k for k, group in enumerate(TOKENS) for token in group.split()}


class Page:
    """Block elements of a page in order, each with its parent, and the page's text blocks with the element that holds each."""

    def __init__(self, html: str):
        self.parents, self.kinds, self.meanings, self.links = [-1], [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._text: list[str] = []
        at, linked, ends = 0, 0, {}
        while m := _MARKUP.search(html, at):
            self._text.append(unescape(html[at:m.start()]))  # a reference never goes on behind a tag
            if linked:
                self.links[self._open[-1][1]] += m.start() - at
            at = m.end()
            tag = (m[2] or "").lower()
            if m[0] == "<!--":
                end = html.find("-->", at)
                at = len(html) if end < 0 else end + 3
            elif tag in HIDDEN:
                if not m[1] and not m[3].endswith("/"):
                    if tag in RAW:
                        close = _closing(tag).search(html, at)
                        at = close.end() if close else len(html)
                    else:
                        if tag not in ends:
                            ends[tag] = _ends(tag, html)
                        at = ends[tag].get(at, at)  # what follows an element that is never closed is text of the page
                self._text.append(" ")
            elif tag == "a":
                linked = not m[1]
            elif tag in BLOCKS:
                self._flush()
                linked = 0
                self._end(tag) if m[1] else self._begin(tag, m[3])
            elif tag in ("br", "hr", "img", "input"):
                self._text.append(" ")
        self._text.append(unescape(html[at:]))
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((self._open[-1][1], text))

    def _begin(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0][:1] == "h" == tag[:1] and self._open[-1][0][1:].isdigit() and tag[1:].isdigit():
            self._open.pop()  # a paragraph or heading ends where the next block begins
        if tag in _CLOSES:
            ends, scope = _CLOSES[tag]
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k][0] in scope:
                    break
                if self._open[k][0] in ends:
                    del self._open[k:]
                    break
        meaning = 0
        if attributes:
            for values in _ATTRIBUTE.findall(attributes):
                for token in _TOKEN.findall("".join(values)):
                    if (k := _MEANING.get(token.lower())) is not None:
                        meaning |= 1 << k
        self._open.append((tag, len(self.parents)))
        self.parents.append(self._open[-2][1])
        self.kinds.append(BLOCKS[tag])
        self.meanings.append(meaning)
        self.links.append(0)

    def _end(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                return


@cache
def _closing(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\s*>", re.IGNORECASE)


@cache
def _tags(tag: str) -> re.Pattern:
    return re.compile(rf"""<(/?){tag}(?=[\s/>])((?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.IGNORECASE)


def _ends(tag: str, html: str) -> dict[int, int]:
    """Where the elements of a kind end that have a closing tag of their own, by the end of their opening tag."""
    waiting, ends = [], {}
    for m in _tags(tag).finditer(html):
        if not m[1]:
            if not m[2].endswith("/"):
                waiting.append(m.end())
        elif waiting:
            ends[waiting.pop()] = m.end()
    return ends


def describe(page: Page) -> np.ndarray:
    """Features of every element: kind, attribute words, depth, siblings, and the size and density of its subtree."""
    n = len(page.parents)
    size, links, stops, nodes, depth, order, children = ([0] * n for _ in range(7))
    above = [0] * n  # attribute words and kinds of all ancestors
    for owner, text in page.blocks:
        size[owner] += len(text)
        stops[owner] += text.count(".") + text.count(",")
    own = size.copy()
    for k in range(1, n):
        parent = page.parents[k]
        depth[k] = depth[parent] + 1
        order[k] = children[parent]
        children[parent] += 1
        above[k] = above[parent] | page.meanings[parent] | 1 << len(TOKENS) + page.kinds[parent]
    links[:] = page.links
    for k in range(n - 1, 0, -1):
        parent = page.parents[k]
        size[parent] += size[k]
        links[parent] += links[k]
        stops[parent] += stops[k]
        nodes[parent] += nodes[k] + 1
    sizes, parents = np.array(size, float), np.maximum(page.parents, 0)
    bits = lambda values, count: (np.array(values)[:, None] >> np.arange(count)) & 1
    return np.column_stack([
        np.array(page.kinds)[:, None] == np.arange(len(GROUPS)), bits(page.meanings, len(TOKENS)), bits(above, len(TOKENS) + len(GROUPS)),
        np.minimum(depth, 12), np.minimum(order, 20), np.minimum(np.array(children)[parents], 30), np.minimum(children, 30),
        np.log1p(sizes), np.log1p(own), sizes / np.maximum(sizes[parents], 1), sizes / max(1.0, sizes[0]),
        np.array(links) / np.maximum(sizes, 1), np.array(stops) / np.maximum(sizes, 1), np.log1p(sizes / (np.array(nodes) + 1)),
    ]).astype(np.float32)


def decode(page: Page, odds: np.ndarray) -> list[str]:
    """Text blocks of the most probable reading in which everything below a dropped element is dropped as well."""
    keep, drop = (-np.logaddexp(0, -odds)).tolist(), (-np.logaddexp(0, odds)).tolist()
    parents = page.parents
    for k in range(len(parents) - 1, 0, -1):  # children come after their parents
        keep[parents[k]] += max(keep[k], drop[k])
        drop[parents[k]] += drop[k]
    kept = [True] * len(parents)
    for k in range(1, len(parents)):
        kept[k] = kept[parents[k]] and keep[k] > drop[k]
    return [text for owner, text in page.blocks if kept[owner]]


MARK = "\ue000"  # begins every block of main text in the made-up training pages


def _training_page(rng: random.Random) -> str:
    """A page made up for training, in one of many layouts; its main text is marked."""
    chance = lambda p: rng.random() < p
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuvéñü") for _ in range(rng.randint(2, 9)))
    words = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    prose = lambda a=1, b=80: ". ".join(words(1, 14).capitalize() for _ in range(rng.randint(1, 1 + rng.randint(a, b) // 10))) + "."
    pick = lambda *options: rng.choice(options)
    named = lambda *names: f' {pick("class", "class", "id")}="{pick("", "", "site-", "js-", "page-")}{pick(*names)}"'
    some = lambda p, make: make() if chance(p) else ""
    links = lambda: "".join(f'<li><a href="/{word()}">{words(1, 2)}</a></li>' for _ in range(rng.randint(2, 9)))

    def nav() -> str:
        return pick(f"<nav><ul>{links()}</ul></nav>", f"<div{named('nav', 'menu', 'navbar', 'breadcrumbs')}><ul>{links()}</ul></div>", f"<ul{named('menu', 'navigation')}>{links()}</ul>")

    def advert() -> str:
        return pick(f"<div{named('ad', 'ads', 'advert', 'banner', 'promo', 'sponsored')}>{prose()}</div>", f"<aside{named('ad', 'promo')}><p>{prose()}</p></aside>")

    def notice() -> str:
        return f"<div{named('cookie-notice', 'consent', 'alert', 'newsletter', 'popup')}><p>{prose(1, 30)}</p>{some(.5, lambda: '<button>OK</button>')}</div>"

    def form() -> str:
        return f"<form><p>{words(2, 8)}</p><label>{word()}</label><input name=q></form>"

    def sidebar() -> str:
        inner = "".join(pick(f"<h3>{words(1, 4)}</h3><ul>{links()}</ul>", f"<p>{prose()}</p>", f"<div>{prose()}</div>") for _ in range(rng.randint(1, 4)))
        return pick(f"<aside>{inner}</aside>", f"<div{named('sidebar', 'widget', 'related')}>{inner}</div>")

    def comments() -> str:
        each = "".join(pick(f"<li><p>{prose()}</p></li>", f"<div{named('comment', 'reply')}><p>{prose()}</p></div>", f"<p>{prose()}</p>", f"<article{named('comment')}><p>{prose()}</p></article>") for _ in range(rng.randint(1, 8)))
        return pick(f"<section{named('comments', 'discussion', 'replies')}><h2>{words(1, 3)}</h2>{each}</section>", f"<div{named('comments', 'disqus-thread')}>{each}</div>")

    def block() -> str:
        text = MARK + prose()
        return pick(*[f"<p>{text}</p>"] * 8, f"<p><b>{text}<br><p>{MARK}{prose()}</p>", f"<h2>{MARK}{words(1, 8)}</h2>", f"<blockquote><p>{text}</p></blockquote>",
                    "<ul>" + "".join(f"<li>{MARK}{pick(prose(1, 20), words(1, 4))}</li>" for _ in range(rng.randint(1, 6))) + "</ul>",
                    f"<div>{text}</div>", f"<pre>{text}</pre>", f"<figure><img src=x><figcaption>{MARK}{words(2, 9)}</figcaption></figure>",
                    f"<table><tr><th>{MARK}{word()}</th><td>{MARK}{words(1, 5)}</td></tr></table>", f'<p>{text} <a href="/x">{words(1, 6)}</a></p>')

    inserts = lambda: some(.1, lambda: pick(advert, notice, form, lambda: f"<div{named('share', 'social', 'related')}>{links()}</div>")())
    title = f"<h1>{MARK}{words(1, 12)}</h1>"
    title = pick(title, title, title, f"<header>{title}</header>", "")
    body = title + "".join(block() + inserts() for _ in range(pick(1, 2, 4, 8, 16)))
    # Sites also name the main text after what surrounds it ("post social-article", "article-body share").
    mixed = lambda: f' class="{pick("post", "article", "article-body", "content", "story")} {pick("share", "social-article", "related-post", "has-sidebar", "top-story", "widget")}"'
    if chance(.15):
        body = f"<div{mixed()}>{body}</div>"
    main = pick(*[f"<article{some(.2, mixed)}>{body}{some(.2, comments)}</article>"] * 5, f"<main>{body}</main>", f"<main><article>{body}</article></main>", f"<div{named('content', 'main', 'post-body', 'entry', 'article-text')}>{body}</div>",
                f"<section{named('content', 'story')}>{body}</section>", f"<div><div>{body}</div></div>", body)
    top = pick("", f"<header>{words(1, 5)}</header>", f"<header><h2>{words(1, 4)}</h2>{nav()}</header>", f"<div{named('header', 'masthead', 'top')}>{words(1, 6)}</div>")
    foot = pick("", f"<footer>&copy; {words(1, 20)}</footer>", f"<footer><p>{prose()}</p>{nav()}</footer>", f"<div{named('footer', 'copyright', 'legal')}><p>{prose(1, 20)}</p></div>")
    page = some(.15, notice) + top + some(.7, nav) + some(.5, advert) + some(.1, form) + some(.15, sidebar) + main + some(.2, comments) + some(.2, sidebar) + some(.15, advert) + foot + some(.1, notice)
    return f"<html><head><title>{words(1, 5)}</title></head><body>{pick(*[page] * 5, *[f'<div>{page}</div>'] * 3, f'<form{named("form", "page")}>{page}</form>')}</body></html>" if chance(.95) else page


@cache
def element_model(pages: int = 700, seed: int = 5) -> BoostedTrees:
    """Fit the trees on the elements of made-up pages; an element counts as main text if any block below it is marked."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = Page(_training_page(rng))
        main = [0.0] * len(page.parents)
        for owner, text in page.blocks:
            main[owner] = max(main[owner], float(text[0] == MARK))
        page.blocks = [(owner, text.replace(MARK, "")) for owner, text in page.blocks]
        for k in range(len(main) - 1, 0, -1):
            main[page.parents[k]] = max(main[page.parents[k]], main[k])
        rows.append(describe(page))
        labels += main
    return fit_trees(np.vstack(rows), np.array(labels), trees=45, depth=5, rate=0.3)


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page, its blocks joined by an empty line."""
    parsed = [Page(html or "") for html in pages]
    features = [describe(page) for page in parsed]
    if not features:
        return []
    odds = np.split(model.predict(np.vstack(features)), np.cumsum([len(f) for f in features])[:-1])
    return ["\n\n".join(decode(page, o)) for page, o in zip(parsed, odds)]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per row of ``pages``: its id, the columns of ``keep``, and ``text string``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by an empty line. A null or empty page, or one without main text, gives an empty text. An empty table
    gives an empty result; other columns are ignored, and so is one in ``keep`` that is named ``text`` as the result is.
    """
    ship_package(pages.sparkSession)
    model = element_model()
    kept = [id_col, *[c for c in keep if c != "text"]]
    return with_results(pages, kept, html_col, lambda texts: {"text": main_texts(texts, model)}, "text string")
