"""The main text of a web page, found by scoring its element tree.

Elements that are never part of an article (scripts, menus, forms, side
columns, notices, adverts, reader comments and page headers and footers, told
by their tag, role or class) are left out first, unless they turn out to be
wrappers: they hold the page's only article or most of its text. Every paragraph then passes
points for its length and commas to the elements around it, discounted by the
share of its text inside links and halved with each level. The container
with the most points wins; siblings with a good part of its points belong to
it, but for links that stand outside any paragraph. The article or main element
around it is taken whole.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import map_batches

# Elements whose content is not text of the page; an unclosed one runs to the end.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|math|iframe|textarea|select|object|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""")
_ATTRIBUTE = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
PARAGRAPHS = frozenset("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
# A start tag of the key closes an open element of the value, up to the nearest of the elements that may hold both.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
LEFT_OUT = frozenset("nav aside footer form button dialog menu".split())
LEFT_OUT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search toolbar".split())
# Words in a class or id that mark parts beside the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion recommended related replies respond share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
COMMENTS = frozenset("comment comments disqus replies respond".split())
# A page that keeps less than this part of its text is read again with all elements but those of ``LEFT_OUT``.
LITTLE = 0.1


def _left_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names: set[str] = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "role" and value.lower() in LEFT_OUT_ROLES or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
        if name in ("class", "id"):
            names.update(part.lower() for part in _NAME_PARTS.findall(value))
    if tag in ("main", "article"):
        return bool(names & COMMENTS)
    return bool(names & LEFT_OUT_NAMES) or "header" in names and not in_article


class _Page:
    """The elements of a page and the text blocks directly inside them."""

    def __init__(self, html: str, wrappers: frozenset[int] = frozenset()):
        """``wrappers`` are elements, by their number, that stay whatever their tag and names."""
        self._wrappers = wrappers
        self.left_out: dict[int, bool] = {}  # elements left out, and whether they are reader comments
        self.sizes = [0]  # characters outside links directly in each element, left out or not
        self.tags, self.parents, self.blocks = ["#page"], [-1], []  # blocks: (element, text, characters in links)
        self._open, self._hidden, self._links, self._articles = [0], 0, 0, 0
        self._left: list[bool] = [False]
        self._owners = [0]  # the innermost block element at each open element
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        html, at = _HIDDEN.sub(" ", html), 0
        for tag in _TAG.finditer(html):
            self._text(html[at : tag.start()])
            at = tag.end()
            if name := (tag[2] or "").lower():
                self._end(name) if tag[1] else self._start(name, tag[3])
        self._text(html[at:])
        self._flush()

    def _text(self, raw: str) -> None:
        if not self._links:
            self.sizes[self._open[-1]] += len(raw.strip())
        if raw and not self._hidden:
            text = unescape(raw)
            self._pieces.append(text)
            if self._links:
                self._linked += len(text.strip())

    def _flush(self) -> None:
        """End the current block; it belongs to the innermost open block element."""
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append((self._owners[-1], text, min(self._linked, len(text))))
            self._pieces, self._linked = [], 0

    def _pop(self) -> None:
        tag = self.tags[self._open.pop()]
        self._owners.pop()
        self._open_tags[tag] -= 1
        self._hidden -= self._left.pop()
        self._links -= tag == "a"
        self._articles -= tag in ("article", "main")

    def _close(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        if not any(self._open_tags[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                while len(self._open) > depth:
                    self._pop()
                return
            if tag in within:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._flush()
            self._close({"p"}, BLOCKS - {"p"})
        elif tag == "br":
            self._text(" ")
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in VOID:
            return
        number = len(self.tags)
        left = number not in self._wrappers and _left_out(tag, attributes, self._articles > 0)
        if left:
            self.left_out[number] = bool(COMMENTS & {part.lower() for part in _NAME_PARTS.findall(attributes)})
        self.sizes.append(0)
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self._open.append(number)
        self._owners.append(number if tag in BLOCKS else self._owners[-1])
        self._open_tags[tag] += 1
        self._left.append(left)
        self._hidden += left
        self._links += tag == "a"
        self._articles += tag in ("article", "main")

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._flush()
            self._close({tag}, {"article", "main", "body"} - {tag})
        else:
            self._close({tag}, BLOCKS)

    def wrappers(self) -> frozenset[int]:
        """Elements that were left out but hold the only article, or most of the text, of the page."""
        if not self.left_out:
            return frozenset()
        sizes, articles = self.sizes.copy(), [t in ("article", "main") for t in self.tags]
        hidden = [False] * len(sizes)
        for i in range(1, len(sizes)):  # parents come before their children
            hidden[i] = i in self.left_out or hidden[self.parents[i]]
        seen = sum(n for n, h in zip(sizes, hidden) if not h)
        only = not any(a and not h for a, h in zip(articles, hidden))
        articles = [a and i not in self.left_out for i, a in enumerate(articles)]
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
            articles[self.parents[i]] |= articles[i]
        little = seen < LITTLE * sizes[0]
        return frozenset(
            i
            for i, comments in self.left_out.items()
            if only and articles[i] or 2 * sizes[i] > sizes[0] and (little or not comments) or little and self.tags[i] not in LEFT_OUT
        )


def main_text(html: str | None, sibling_share: float = 0.2) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    page = _Page(html or "")
    if wrappers := page.wrappers():
        page = _Page(html, wrappers)
    tags, parents, blocks = page.tags, page.parents, page.blocks
    if not blocks:
        return ""
    points = [0.0] * len(tags)
    for owner, text, linked in blocks:
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        points[parents[owner] if tags[owner] in PARAGRAPHS else owner] += worth
    for i in range(len(tags) - 1, 0, -1):  # children come after their parents
        points[parents[i]] += points[i] / 2
    best = max(range(len(tags)), key=lambda i: (points[i], i))
    around = best
    while around > 0 and tags[around] not in ("article", "main"):
        around = parents[around]
    if around > 0:
        kept = {around}
    else:
        same = [i for i, parent in enumerate(parents) if parent == parents[best]]
        kept = {i for i in same if i == best or points[i] >= sibling_share * points[best]}
        kept |= {owner for owner, text, linked in blocks if parents[owner] == parents[best] and len(text) > 80 and 4 * linked < len(text)}
        blocks = [b for b in blocks if tags[b[0]] in PARAGRAPHS or 2 * b[2] <= len(b[1])]  # bare links are a menu
    inside = [i in kept for i in range(len(tags))]
    for i in range(1, len(tags)):  # parents come before their children
        inside[i] = inside[i] or inside[parents[i]]
    return "\n\n".join(text for owner, text, _ in blocks if inside[owner])


def extract(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Replace column ``html`` by ``output``, the main text of each page.

    Null, empty and textless pages give an empty string; repeated rows are all
    kept; an empty table gives an empty result; other columns pass unchanged,
    but for one called ``output``, which is replaced.
    """
    others = [c for c in pages.columns if c not in (html, output)]
    rows = pages.select(*[F.col(f"`{c}`") for c in others], F.col(html).alias(output))
    return map_batches(
        rows,
        lambda b: [*b.columns[:-1], [main_text(h) for h in b.columns[-1].to_pylist()]],
        rows.schema,
        rows=100,
    )
