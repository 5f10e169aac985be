"""Main text of web pages by scoring the document tree.

Every paragraph earns points for its length and its commas, less for the share of its text that
lies in links. It passes them to its container in full and to the containers above in falling
parts. The best container is taken together with the ordinary text beside it; an article element
counts as one container and is taken whole. Menus, forms, adverts, comments and the like are left
out wherever they stand, but a name alone never costs a page its article: an element that holds
the article, or the most text, is kept whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.workspace import without

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr br".split())
_LEFT_OUT = frozenset("head title script style noscript template button select textarea option input iframe object svg canvas audio "
                      "video".split())
#: Elements beside the article, unless they hold it.
_ASIDE = frozenset("nav footer aside menu dialog".split())
#: Words of a class, id or role that name something other than the article.
_OTHER = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|"
                    r"subscri\w+|signup|login|sidebar|side|complementary|menu|nav\w*|breadcrumbs?|toolbar|masthead|footer|contentinfo|comments?|"
                    r"disqus|repl(?:y|ies)|respond|discussion|related|recommend\w*|shar(?:e|ing)|social|widget|search|pag(?:er|ination)|skip)"
                    r"(?:$|[\s_-])", re.I)
#: Such names inside an article: on their own, or with a word for a part of a page, so that "side-effects" names a section.
_PART = re.compile(r"(?:^|\s)(?:[a-z]+[_-]+)?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|"
                   r"subscri\w+|signup|login|sidebar|menu|nav|breadcrumbs?|toolbar|comments?|disqus|replies|respond|related|recommend\w*|shar(?:e|ing)|"
                   r"social|widget|search|pag(?:er|ination))(?:[_-]+(?:\d+|slot|unit|bar|box|list|section|area|block|panel|wrap(?:per)?|container|widget|"
                   r"links?|buttons?|form|thread|posts?|articles?|stories|items?|icons?|media))*(?:$|\s)", re.I)
_ARTICLE = frozenset(("article", "main"))
#: Elements that a start tag of the same group ends when it was left open, up to the nearest container.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_HOLDS = frozenset("html body article main section div table ul ol dl blockquote".split())
#: Share of links that makes a list entry a menu entry, and one that ordinary text stays below.
_LINKED, _FEW_LINKS = 0.8, 0.5
#: What text in a doubtful element counts for on a page that has an article elsewhere.
_DOUBTFUL = 0.2
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
_SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f][\"')\]\u201d\u2019\u00bb]*$")


class _Tree(HTMLParser):
    """Elements with their parents, and the text blocks between starts and ends of block elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # By element: its parent, its tag, whether it never has text, whether it seems to be no article, whether it lies in one.
        self.parents, self.tags, self.out, self.doubtful, self.within = [-1], ["html"], [False], [False], [False]
        self.stack = [0]
        # Places in the stack of elements that aren't inline, and how many elements of each tag are open.
        self.outer, self.open = [0], Counter(("html",))
        self.blocks: list[tuple[int, str, float, int]] = []  # container, text, share of links, innermost element
        self.parts: list[str] = []
        self.linked = 0
        self.links = 0

    def _block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text and not self.out[self.stack[-1]]:
                holder = self.stack[self.outer[-1]]
                self.blocks.append((holder, text, min(1.0, self.linked / len(text)), self.stack[-1]))
            self.parts, self.linked = [], 0

    def _close(self, position: int) -> None:
        self._block()
        for node in self.stack[position:]:
            self.links -= self.tags[node] == "a"
            self.open[self.tags[node]] -= 1
        del self.stack[position:]
        while self.outer[-1] >= position:
            self.outer.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        if tag not in _INLINE:
            self._block()
            ends = _ENDS.get(tag, _ENDS["p"])
            for position in self.outer[:0:-1] if any(self.open[t] for t in ends) else ():
                open_tag = self.tags[self.stack[position]]
                if open_tag in ends:
                    self._close(position)
                    if open_tag == tag or open_tag != "p":
                        break
                elif open_tag in _HOLDS:
                    break
        out, doubtful = self.out[self.stack[-1]] or tag in _LEFT_OUT, False
        if not out and tag not in _ARTICLE and tag not in ("body", "html"):
            inside = self.within[self.stack[-1]]
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            out = any(k == "hidden" or (k, v) == ("aria-hidden", "true") for k, v in attrs)
            doubtful = (tag == "form" or tag in _ASIDE or bool(named and (_PART if inside else _OTHER).search(named))
                        or not inside and (tag == "header" or bool(re.search(r"(?:^|\s)(?:site-?)?header(?:$|\s)", named))))
        if doubtful or out and not self.out[self.stack[-1]]:
            self._block()
        self.within.append(tag in _ARTICLE or self.within[self.stack[-1]])
        self.parents.append(self.stack[-1])
        self.tags.append(tag)
        self.out.append(out)
        self.doubtful.append(doubtful)
        if tag not in _INLINE:
            self.outer.append(len(self.stack))
        self.stack.append(len(self.tags) - 1)
        self.open[tag] += 1
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        for position in range(len(self.stack) - 1, 0, -1):
            node = self.stack[position]
            if self.tags[node] == tag:
                if tag in _INLINE and not self.out[node] and not self.doubtful[node]:
                    self.links -= tag == "a"
                    self.open[tag] -= 1
                    del self.stack[position]
                else:
                    self._close(position)
                return
            if tag in _INLINE and self.tags[node] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.out[self.stack[-1]]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def _ordinary(tag: str, text: str, links: float) -> bool:
    """Whether a block is running text: few links, and an element made for text or a whole sentence."""
    return links < _FEW_LINKS and (tag not in _HOLDS and tag != "form" or bool(_SENTENCE.search(text)))


def _sums(parents: list[int], own: list[float]) -> list[float]:
    """What every element holds together with all elements in it."""
    total = own.copy()
    for node in range(len(parents) - 1, 0, -1):
        total[parents[node]] += total[node]
    return total


def _weights(tree: _Tree) -> list[float]:
    """What the text in each element counts for; 0 leaves it out."""
    tags, parents = tree.tags, tree.parents
    # The doubtful element that each element belongs to, 0 for none, and -1 in a menu, a footer and the like.
    part, own, ordinary = [0], [0.0] * len(tags), {0: 0}
    for node in range(1, len(tags)):
        above = part[parents[node]]
        part.append(above if above < 0 or not tree.doubtful[node] else -1 if tags[node] in _ASIDE else node)
    for holder, text, links, inner in tree.blocks:
        own[inner] += len(text)
        if part[inner] >= 0 and _ordinary(tags[holder], text, links):
            ordinary[part[inner]] = ordinary.get(part[inner], 0) + len(text)
    held, kept = _sums(parents, own), {}

    def keep(node: int, weight: float) -> None:
        while node > 0:
            if tree.doubtful[node]:
                kept.setdefault(node, weight)
            node = parents[node]

    articles = [max(found, key=lambda n: (held[n], -n)) for tag in _ARTICLE if (found := [n for n, t in enumerate(tags) if t == tag and held[n]])]
    for node in articles:
        keep(node, 1.0)
    keep(max(ordinary, key=lambda n: (ordinary[n], -n)), _DOUBTFUL if articles else 1.0)
    weights = [1.0]
    for node in range(1, len(tags)):
        weights.append(weights[parents[node]] * (kept.get(node, 0.0) if tree.doubtful[node] else 1.0))
    return weights


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by blank lines; empty for a page without one."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    if _CUT_OFF.match(tree.rawdata):
        # A comment or tag that never ends takes the rest of the page, as in a browser.
        tree.rawdata = ""
    tree.close()
    tree._block()
    tags, parents, weights = tree.tags, tree.parents, _weights(tree)
    blocks = [b for b in tree.blocks if weights[b[3]]]
    scores: dict[int, float] = {}
    for holder, text, links, inner in blocks:
        if links >= _LINKED and tags[holder] in ("li", "ul", "ol"):
            continue
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links) * weights[inner]
        node = parents[holder] if holder and tags[holder] not in _HOLDS else holder
        share = 1.0
        while node >= 0 and share > 0.01:
            scores[node] = scores.get(node, 0) + points * share
            node, share = parents[node], share / 2
    if not scores:
        # Nothing but lists of links: an article if the page calls it one, otherwise a menu.
        scores = {holder: 0.0 for holder, *_ in blocks if tree.within[holder]}
        if not scores:
            return ""
    best = max(scores, key=lambda n: (scores[n], -n))
    above = best
    while above >= 0 and tags[above] not in _ARTICLE:
        above = parents[above]
    if above >= 0:
        taken = {above}
    else:
        size, linked, ordinary = ([0.0] * len(tags) for _ in range(3))
        for holder, text, links, _ in blocks:
            size[holder] += len(text)
            linked[holder] += len(text) * links
            ordinary[holder] += _ordinary(tags[holder], text, links)
        size, linked, ordinary = (_sums(parents, x) for x in (size, linked, ordinary))
        # Paragraphs and headings of the container above stand beside the best one too.
        taken = {best, *(n for n, parent in enumerate(parents)
                         if parent == parents[best] and ordinary[n] and linked[n] < _FEW_LINKS * size[n])}
    inside = []
    for node, parent in enumerate(parents):
        inside.append(node in taken or (parent >= 0 and inside[parent]))
    return "\n\n".join(text for holder, text, *_ in blocks if inside[holder])


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``name`` instead of the column ``html``.

    A null, empty or text-free page gives the empty string. An input column called ``name`` is replaced.
    """
    others = without(pages, name, html).columns
    rows = pages.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{html}`").alias(name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
