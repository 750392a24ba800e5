"""Main text of web pages: the contiguous region with the highest score.

A page is a line of tags and runs of text. Words score positive and tags negative, and one
linear scan finds the region with the largest sum. The weights are learned from pages that
label their own content with an ``article`` or ``main`` element; the two tags themselves are
not features. On such a page, words outside the label score negative. Menus, footers, adverts,
forms and the like count neither for nor against the region around them, and their text is left
out; besides common names of such elements, those are known that labelled pages use only
outside their content. Tags cost nothing within labelled content and little on a page without
any, so that short list items stay in their article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2_000
TAGS_A_WORD = 3  # on a page without labelled content: a one-word item stays, a menu of one-word links does not

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^>]*(?:>|$)",
    re.IGNORECASE | re.DOTALL,
)
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Names in a class, id or role that mark an element as something other than the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies footer menu nav navbar navigation newsletter notice notices popup promo promotion related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: What such a name may be combined with, as in ``site-footer`` or ``comment-list``.
_PLACES = frozenset(
    "area bar block body bottom box buttons container global inner item items left links list main page posts right section signup site slot top unit wrap wrapper".split()
)
_COMMENTS = frozenset("comment comments".split())
NAME_PAGES = 5  # a name is learned from at least so many labelled pages
_ASIDES = frozenset("nav footer aside form button dialog menu".split())
_CONTENT = frozenset(("article", "main"))
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SCOPE = ("table", "td", "th", "caption", "button", "object")  # what lies in one of these ends nothing outside it
_IN_TABLE = frozenset("caption colgroup td th tr tbody thead tfoot".split())
#: For each start tag, the open elements it ends, and the elements beyond which it ends none.
_ENDS: dict[str, list[tuple[tuple[str, ...], tuple[str, ...]]]] = {
    name: [(("p",), _SCOPE)]
    for name in (
        "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
        "header hgroup hr li main menu nav ol p pre search section summary table ul"
    ).split()
}
_ENDS["li"].insert(0, (("li",), ("ul", "ol", "menu", *_SCOPE)))
for _name in ("dt", "dd"):
    _ENDS[_name].insert(0, (("dt", "dd"), ("dl", *_SCOPE)))
for _name in ("td", "th"):
    _ENDS[_name] = [(("td", "th", "caption"), ("tr", "table"))]
_ENDS["tr"] = [(("tr", "caption", "colgroup"), ("table",))]
for _name in ("tbody", "thead", "tfoot"):
    _ENDS[_name] = [(("tbody", "thead", "tfoot", "tr", "caption", "colgroup"), ("table",))]


def _names(rest: str) -> list[str]:
    """The class names, ids and roles in a tag's attributes."""
    return [name for m in _ROLE.finditer(rest) for name in (m[1] or m[2] or m[3] or "").lower().split()] if "=" in rest else []


def _marks_aside(name: str, learned: Container[str]) -> bool:
    parts = [p for p in re.split(r"[^a-z]+", name) if p]
    return f".{name}" in learned or (any(p in _ASIDE_WORDS for p in parts) and all(p in _ASIDE_WORDS or p in _PLACES for p in parts))


def _aside(name: str, names: list[str], content: int, learned: Container[str]) -> bool:
    if name in _ASIDES or (name == "header" and not content):
        return True
    return name not in ("html", "body", "main") and any(_marks_aside(x, learned) for x in names)


class _Open:
    """The open elements of a page, outermost first, and where the outermost aside among them begins."""

    def __init__(self):
        self.names: list[str] = []
        self.at: defaultdict[str, list[int]] = defaultdict(list)  # places by name, those of all blocks under ""
        self.aside: int | None = None
        self.comments = False  # whether that aside holds reader comments, which may be articles themselves

    def _last(self, names: Iterable[str]) -> int:
        return max((self.at[n][-1] for n in names if self.at[n]), default=-1)

    def _cut(self, place: int) -> None:
        while len(self.names) > place:
            name = self.names.pop()
            self.at[name].pop()
            if name not in _INLINE:
                self.at[""].pop()
        if self.aside is not None and self.aside >= place:
            self.aside = None

    def make_room(self, name: str) -> None:
        """End the elements that a start tag ends where their own end tag is left out.

        A block in an advert within a paragraph, such as a link, does not end the advert.
        """
        for ended, scope in _ENDS.get(name, ()):
            edge = self._last(scope)
            inner = [self.at[n][-1] for n in ended if self.at[n] and self.at[n][-1] > edge]
            if inner and not (ended == ("p",) and self.aside is not None and self.aside > inner[0]):
                self._cut(min(inner))

    def start(self, name: str, aside: bool) -> None:
        if aside and self.aside is None:
            self.aside = len(self.names)
        self.at[name].append(len(self.names))
        if name not in _INLINE:
            self.at[""].append(len(self.names))
        self.names.append(name)

    def end(self, name: str) -> None:
        """End the innermost element of this name and all within it; an inline end tag leaves blocks open."""
        place = self._last((name,))
        if place < 0 or place < self._last(("table",) if name in _IN_TABLE else () if name == "table" else _SCOPE):
            return
        if name not in _INLINE or place > self._last(("",)):
            self._cut(place)
        elif self.aside == place:
            self.aside = None


def _parse(page: str, shown: Container[int], learned: Container[str]) -> tuple[list[tuple[str, str, bool, bool]], list[tuple[int, int, bool]]]:
    """The pieces of a page, and (offset, words, inside) of each aside that may be the page itself; those at ``shown`` are no asides.

    These are forms, and elements with the name of an aside around a main headline.
    """
    found, around, last, words, wrapper = [], [], 0, 0, None
    content, labels = 0, []  # open content elements; for each open article or main, whether it is one
    opened = _Open()
    for m in chain(_MARKUP.finditer(page), (None,)):
        begin = m.start() if m else len(page)
        if begin > last:
            text = page[last:begin]
            words += len(text.split())
            found.append(("word", text, content > 0, opened.aside is not None))
        if m:
            last = m.end()
            name = (m["name"] or "").lower()
            if not name:
                continue
            names = [] if m["close"] else _names(m["rest"] or "")
            hidden = opened.aside is not None
            if m["close"]:
                opened.end(name)
            else:
                opened.make_room(name)
                hidden = opened.aside is not None
        labelled = bool(m) and name in _CONTENT
        if labelled and not m["close"]:
            # A forgotten end tag never hides an article, but reader comments can be articles too.
            labels.append(not (hidden and opened.comments) and (begin in shown or not _aside(name, names, 1, learned)))
            labelled = labels[-1]
            content += labelled
        elif labelled:
            labelled = labels.pop() if labels else False
            content -= labelled
        if wrapper and (not m or labelled or opened.aside is None):
            if wrapper[3]:
                around.append((wrapper[0], words - wrapper[1], wrapper[2]))
            wrapper = None
        if not m:
            break
        if labelled:
            opened.aside, hidden = None, False
        if not m["close"] and name not in _EMPTY:
            aside = not labelled and begin not in shown and _aside(name, names, content, learned)
            if aside and not hidden:
                opened.comments = any(part in _COMMENTS for x in names for part in re.split(r"[^a-z]+", x))
                if name == "form" or name not in _ASIDES:
                    wrapper = [begin, words, content > 0, name == "form"]
            elif wrapper and name == "h1":
                wrapper[3] = True
            opened.start(name, aside)
            hidden = opened.aside is not None
        found.append(("<|" if name in _CONTENT else f"<{name}", "", content > 0, hidden))
    return found, around


def pieces(page: str, learned: Container[str] = ()) -> list[tuple[str, str, bool, bool]]:
    """(kind, text, inside, aside): tags as ``<name`` and text runs as ``word``.

    ``inside`` tells whether the piece lies in an article or main element, ``aside`` whether it
    belongs to a menu, an advert or the like; ``learned`` holds further names of these, each
    after a dot. A form, or an element around a main headline, with most words of a page is no
    aside, unless the page labels other content.
    """
    found, around = _parse(page, (), learned)
    if around:
        half, labelled = sum(len(x[1].split()) for x in found) / 2, any(x[2] for x in found)
        shown = {at for at, words, inside in around if words > half and (inside or not labelled)}
        if shown:
            return _parse(page, shown, learned)[0]
    return found


def _outside_names(page: str) -> tuple[set[str], set[str]]:
    """Names on elements apart from the labelled content of a page, and on those in or around it."""
    apart, near, opened, content = set(), set(), [], 0
    for m in _MARKUP.finditer(page):
        name = (m["name"] or "").lower()
        if m["close"]:
            at = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == name), None)
            if at is not None:
                content -= sum(x[0] in _CONTENT for x in opened[at:])
                del opened[at:]
        elif name and name not in _EMPTY:
            names = _names(m["rest"] or "")
            (near if content or name in _CONTENT else apart).update(names)
            opened.append((name, names))
            if name in _CONTENT:
                content += 1
                near.update(x for _, own in opened for x in own)
    return apart - near, near


def learn_weights(pages: Iterable[str]) -> dict[str, float]:
    """Log odds of each kind to lie inside the labelled content; words above zero, tags below.

    Names that at least ``NAME_PAGES`` pages use, and only apart from their content, are in it after a dot.
    """
    inside, outside, apart, near = Counter(), Counter(), Counter(), set()
    for page in pages:
        found = pieces(page)
        if any(x[2] for x in found):
            own, other = _outside_names(page)
            apart.update(own)
            near |= other
            for kind, text, within, aside in found:
                if kind[0] == "<":
                    (inside if within else outside)[kind] += 1
                elif not aside:
                    (inside if within else outside)[kind] += len(text.split())
    total_in, total_out = sum(inside.values()) + 1, sum(outside.values()) + 1
    odds = {k: math.log((inside[k] + 1) / total_in) - math.log((outside[k] + 1) / total_out) for k in {*inside, *outside}}
    weights = {k: min(-0.1, w) for k, w in odds.items()}
    names = {f".{x}": -1.0 for x, count in apart.items() if count >= NAME_PAGES and x not in near}
    return weights | names | {"word": max(0.5, odds.get("word", 1.0)), "<|": 0.0}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best region, blocks joined by one space; empty if nothing scores above zero."""
    found = pieces(page or "", weights)
    labelled = any(x[2] for x in found)
    least = -math.inf if labelled else -weights["word"] / TAGS_A_WORD
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, text, inside, aside) in enumerate(found):
        if total <= 0:
            total, start = 0.0, i
        if kind == "word" and not aside:
            total += weights["word"] * len(text.split()) * (-1 if labelled and not inside else 1)
        elif kind != "word" and not aside and not inside:
            total += max(least, weights.get(kind, -0.5))
        if total > best:
            best, span = total, (start, i + 1)
    blocks = [""]
    for kind, text, _, aside in found[span[0] : span[1]]:
        if kind == "word":
            blocks[-1] += "" if aside else text
        elif kind[1:] not in _INLINE and blocks[-1]:
            blocks.append("")
    return " ".join(" ".join(html.unescape(b) for b in blocks).split())


def extract_articles(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """All rows of ``pages`` with ``text`` and ``n_chars`` in place of the html column.

    Weights are learned from up to ``sample_pages`` pages, chosen by a hash of their content. A
    null or empty page, or one without text, gives an empty text. Other columns pass through,
    but for those named like a result.
    """
    page = F.col(html_col)
    chosen = pages.where(page.isNotNull()).select(F.xxhash64(page).alias("_key")).distinct().orderBy("_key").limit(sample_pages)

    sample = pages.select(page.alias("page")).where("page IS NOT NULL").withColumn("_key", F.xxhash64("page")).join(F.broadcast(chosen), "_key")
    weights = learn_weights(row.page for row in sample.dropDuplicates(["_key"]).select("page").toLocalIterator())
    kept = pages.drop(html_col, "text", "n_chars")
    source = "_" * (1 + max(map(len, pages.columns)))  # a name that no column has
    rows = pages.select(*[F.col(f"`{c}`") for c in kept.columns], page.alias(source))
    schema = type(kept.schema)(list(kept.schema.fields)).add("text", "string").add("n_chars", "long")

    def extract(batches):
        for batch in batches:
            *own, source = batch.columns
            texts = [main_text(x.as_py(), weights) for x in source]
            yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*batch.schema.names[:-1], "text", "n_chars"])

    return rows.mapInArrow(extract, schema)
