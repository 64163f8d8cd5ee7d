"""The main text of web pages, by boosted trees over the elements of their DOM.

Each block element has features: what its tag and its attributes' words suggest, the same for
its ancestors, depth, text and link density of its subtree, and its place among its siblings.
Trees give the odds that it belongs to the article. Decoding then chooses for the whole tree
at once: reading down from the root, the article begins once, parts of it may be cut out,
and nothing below a cut comes back.

The trees are fitted to pages whose markup names its parts, laid out anew in several ways
with other tags and attributes, so that the model doesn't depend on one site's markup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches, with_columns
from marketlens.llm.boosted_trees import BINS, fit, log_odds
from marketlens.llm.storage import corpus_table
from marketlens.llm.words import slices

# Pages that the trees are fitted to, at most: those with the smallest hashes.
TRAINING_PAGES = 200
# Log odds that a part of the article must fall short by to be cut out.
CUT_COST = 3.0

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)"
                    r"((?:[^>\"']|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)>?", re.S)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_KEEP = re.compile(r"data-part=(\w+)")
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small "
              "span strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never read, and those of them whose content isn't markup.
_UNREAD = set("button form head iframe noscript object script select style svg template "
              "textarea title".split())
_RAW = set("script style textarea title iframe noscript".split())
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                   "td": {"td", "th"}, "th": {"td", "th"}}
_MAIN_WORDS = set("article body content entry main post story text".split())
_OTHER_WORDS = set(
    "ad ads advert advertisement aside banner breadcrumb comment comments complementary consent "
    "contentinfo cookie disqus footer form header login menu modal nav navbar navigation newsletter "
    "notice pagination popup promo recommended related replies search share sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget".split())
_OTHER_TAGS = set("aside dialog footer header menu nav".split())


@dataclass
class Node:
    tag: str
    parent: int
    words: set[str]
    unread: bool
    part: str
    text: int = 0
    linked: int = 0
    marks: int = 0
    tags: int = 0
    children: list[int] = field(default_factory=list)


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its texts with their elements. A text
    of one blank marks the edge of a block."""
    nodes, texts = [Node("", -1, set(), False, "")], []
    here, links, at, size = 0, 0, 0, len(html)
    lower = None
    while at < size:
        found = _TOKEN.search(html, at)
        plain = html[at:found.start() if found else size]
        if plain and not nodes[here].unread:
            plain = unescape(plain) if "&" in plain else plain
            texts.append((here, plain))
            nodes[here].text += len(plain)
            nodes[here].linked += len(plain) if links else 0
            nodes[here].marks += sum(map(plain.count, ".,;!?"))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), found[1]
        if tag in _INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            nodes[here].tags += 1
            continue
        texts.append((here, " "))
        if closing:
            up = here
            while up and nodes[up].tag != tag:
                up = nodes[up].parent
            here, links = (nodes[up].parent, 0) if up else (here, links)
            continue
        if tag in _EMPTY:
            continue
        closed = _CLOSED_BY_NEXT.get(tag, ())
        if nodes[here].tag == "p" or nodes[here].tag in closed:
            here = nodes[here].parent
        attributes = found[3]
        words = {w for m in _ATTRIBUTE.finditer(attributes)
                 for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        part = _KEEP.search(attributes)
        nodes[here].children.append(len(nodes))
        nodes.append(Node(tag, here, words, nodes[here].unread or tag in _UNREAD,
                          part[1] if part else nodes[here].part))
        here = len(nodes) - 1
        if tag in _RAW:
            lower = lower or html.lower()
            end = lower.find(f"</{tag}", at) if len(lower) == size else html.find(f"</{tag}", at)
            at = end if end >= 0 else size
    return nodes, texts


def features(nodes: list[Node]) -> np.ndarray:
    """A row of binned features for each element."""
    sums = np.array([(n.text, n.linked, n.marks, n.tags + 1, n.tag == "p") for n in nodes], float)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    rows = np.zeros((len(nodes), 15))
    for i, node in enumerate(nodes[1:], 1):
        above, beside = rows[node.parent], nodes[node.parent].children
        main = (node.tag in ("article", "main")) + len(node.words & _MAIN_WORDS)
        other = (node.tag in _OTHER_TAGS) + len(node.words & _OTHER_WORDS)
        same = sum(nodes[c].tag == node.tag for c in beside) if len(beside) < 50 else 50
        rows[i, :9] = (main, other, min(15, above[2] + main), min(15, above[3] + other),
                       above[4] + 1, node.tag == "p", node.tag in ("ul", "ol", "li"),
                       np.log2(len(beside)), np.log2(1 + same))
    text = np.maximum(sums[:, 0], 1)
    rows[:, 9:] = np.stack([np.log2(text), 15 * sums[:, 0] / text[0], 15 * sums[:, 1] / text,
                            np.log2(text / sums[:, 3]) + 1, np.log2(1 + sums[:, 2]),
                            np.log2(1 + sums[:, 4])], 1)
    return np.clip(rows, 0, BINS - 1).astype(np.uint8)


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Which elements belong to the article, by the best choice for the whole tree."""
    inside, cut, before = odds.copy(), -odds, -odds
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        inside[up] += max(inside[i], cut[i] - CUT_COST)
        cut[up] += cut[i]
        before[up] += max(inside[i], before[i])
    kept, ended = [False] * len(nodes), [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        if kept[node.parent]:
            kept[i] = not node.unread and inside[i] >= cut[i] - CUT_COST
            ended[i] = not kept[i]
        else:
            ended[i] = ended[node.parent] or node.unread
            kept[i] = not ended[i] and inside[i] > before[i]
    return kept


# Layouts for training: {main}, {menu} and {note} are a page's article, menu and small print.
_LAYOUTS = (
    "<body><nav>{menu}</nav><div class=ad>{note}</div><article data-part=main>{main}</article>"
    "<footer>{note}</footer></body>",
    "<body><header><p>{note}</p>{menu}</header><main><article data-part=main>{main}<aside data-part=no>"
    "<p>{note}</p></aside></article></main><section class=comments><p>{note}</p><p>{other}</p></section>"
    "<footer>{note}</footer></body>",
    "<body><div class=menu>{menu}</div><div id=content data-part=main>{main}<div class='share' "
    "data-part=no>{menu}</div></div><div class=sidebar>{menu}<p>{note}</p></div><div class=footer>"
    "{note}</div></body>",
    "<body><div>{menu}</div><div><div><div data-part=main>{main}</div></div><div class='cookie-notice'>"
    "<p>{note}</p></div><div id=comments><div class=comment><p>{other}</p></div></div></div>"
    "<div>{note}</div></body>",
    "<body><div class=banner><p>{note}</p></div><div class=post data-part=main><div>{main}</div>"
    "<div class=advert data-part=no><p>{note}</p></div></div><aside><p>{other}</p></aside></body>",
)


def _part(html: str, tag: str) -> str:
    found = re.search(rf"<{tag}\b[^>]*>(.*?)</{tag}>", html, re.S | re.I)
    return found[1] if found else ""


def _examples() -> list[tuple[str, str, str]]:
    """Plain articles of several lengths, for pages of which none names its article."""
    sentence = "A sentence follows the one before it, and says a little more. "
    return [(f"<h1>{sentence[:20]}</h1>" + "".join(
                f"<p>{sentence * (1 + i * longest % 5)}</p>" for i in range(longest)) + "<p>So.</p>",
             "<ul><li><a href=/a>Home</a></li><li><a href=/b>About us</a></li></ul>",
             "&copy; The owner") for longest in (1, 2, 3, 5, 8, 13) for _ in range(3)]


def fit_trees(pages: list[str]) -> list[tuple]:
    """Fit the trees to the pages among these that have an ``article`` element, and to a few
    plain examples."""
    rows, labels = [], []
    articles = [(_part(p, "article"), _part(p, "nav"), _part(p, "footer")) for p in pages]
    articles = [a for a in articles if a[0]] + _examples()
    for i, (main, menu, note) in enumerate(articles):
        other = re.sub(r"<[^>]*>", " ", articles[i - 1][0])[:300]
        for layout in _LAYOUTS:
            nodes, _ = parse(layout.format(main=main, menu=menu, note=note, other=other))
            rows.append(features(nodes)[1:])
            labels += [node.part == "main" for node in nodes[1:]]
    return fit(np.concatenate(rows), np.array(labels, float))


def _training_pages(pages: DataFrame, html: str) -> list[str]:
    """The TRAINING_PAGES different pages with an article whose hashes are smallest.

    The hashes alone are sorted, so that no more pages than these reach the driver.
    """
    articles = pages.where(F.col(html).contains("<article")).select(
        F.xxhash64(html).alias("hash"), F.col(html).alias("page"))
    last = articles.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).agg(
        F.max("hash")).first()[0]
    chosen = articles.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("page"))
    return [page for _, page in sorted(chosen.collect())]


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the html column by the page's main text, and add n_chars, its length.

    Character references are decoded and white space becomes single blanks. A null or empty
    page, and one without an article, has an empty text.
    """
    trees = fit_trees(_training_pages(pages, html))
    rest = [c for c in pages.columns if c not in (html, text, "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html):
                parsed = [parse(page or "") for page in part.column(html).to_pylist()]
                odds = log_odds(trees, np.concatenate([features(nodes) for nodes, _ in parsed]))
                results, at = [], 0
                for nodes, texts in parsed:
                    kept = decode(nodes, odds[at:at + len(nodes)])
                    at += len(nodes)
                    results.append(" ".join("".join(
                        t if kept[i] else " " for i, t in texts).split()))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), pa.array(results, pa.string()),
                     pa.array(list(map(len, results)), pa.int64())], names=[*rest, text, "n_chars"])

    return map_batches(pages, extract,
                       with_columns(pages.select(*rest).schema, **{text: "string", "n_chars": "long"}))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"))
