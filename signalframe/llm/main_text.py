"""The main text of web pages by tree scoring.

Each page is read once into a small tree of its elements. Every paragraph earns
points for its length and its commas and passes them to the elements around it,
less to farther ones. An element's points are then cut by the share of its text
that is links. The element with most points is the article's container; it is
kept together with those beside it that score well too. Menus, adverts, forms,
notices, comments and the like inside it are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from signalframe.operators.parallel import spread
from signalframe.sources.tables import read_table

# Elements of the HTML standard, by what they mean for the text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template noscript iframe noframes textarea title svg math object canvas".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small
 span strike strong sub sup time tt u var wbr img label picture""".split())
PARAGRAPHS = frozenset("p pre blockquote li dd dt td th h1 h2 h3 h4 h5 h6 figcaption caption summary address".split())
HEADINGS = frozenset(("h1", "h2"))
#: Never part of an article.
UNWANTED = frozenset("nav footer aside form menu dialog button select fieldset".split())
#: An element of these kinds ends an open one of the same kind.
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
               "th": ("td", "th"), "option": ("option",), "a": ("a",)}
#: Where the search for an element to end stops.
SCOPES = {"li": frozenset(("ul", "ol", "menu")), "dt": frozenset(("dl",)), "dd": frozenset(("dl",)),
          "tr": frozenset(("table",)), "td": frozenset(("table",)), "th": frozenset(("table",))}

# Words in class names and ids of what surrounds an article.
ASIDES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar nav navbar
 navigation menu breadcrumb breadcrumbs header masthead footer cookie cookies consent gdpr notice alert popup modal
 overlay newsletter subscribe signup login share sharing social related recommended pagination pager widget toolbar""".split())
COMMENTS = frozenset("comment comments disqus respond replies".split())
#: Class names with one of these words tell of the page's layout and state, not of what the element is.
LAYOUT = frozenset("has with without no is open closed enabled disabled wrap wrapper layout category tag".split())

_TOKEN = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*>)""", re.S)
_NAMED = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMA = re.compile("[,،、，]")

#: A container's own points, before any paragraph's.
START = {"article": 25.0, "main": 15.0, "section": 2.0, "div": 5.0}
#: A container is dropped as a list of links if this share of its text is links, and it has this many.
LINK_SHARE, LINKS = 0.8, 3
#: Share of the best container's points from which one beside it is kept too.
BESIDE = 0.2


class _Page:
    """The elements of one page: parallel lists by element, parents before children."""

    def __init__(self, html: str):
        self.tag, self.parent, self.drop = ["html"], [-1], [""]
        self.texts: list[tuple[int, str, bool]] = []
        self._read(html)

    def _read(self, html: str) -> None:
        stack, opened = [0], Counter(html=1)
        block = [0]  # the innermost block element of each element on the stack
        at, last = 0, html.rfind(">") + 1  # no markup ends beyond ``last``

        def close_to(depth: int) -> None:
            while len(stack) > depth:
                opened[self.tag[stack.pop()]] -= 1
                block.pop()

        def end(tags: tuple[str, ...], scope: frozenset[str] = frozenset()) -> None:
            if any(opened[t] for t in tags):
                for depth in range(len(stack) - 1, 0, -1):
                    tag = self.tag[stack[depth]]
                    if tag in tags:
                        return close_to(depth)
                    if tag in scope:
                        return

        def text(start: int, stop: int) -> None:
            if stop > start:
                self.texts.append((block[-1], unescape(html[start:stop]), opened["a"] > 0))

        while found := _TOKEN.search(html, at, last):
            text(at, found.start())
            at = found.end()
            if not found[2]:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    at = len(html)
                continue
            tag = found[2].lower()
            if found[1]:
                if tag not in ("html", "body"):
                    end((tag,))
                if tag not in INLINE:
                    self.texts.append((block[-1], " ", False))
            elif tag in RAW:
                if not found[3].endswith("/>") or tag not in ("svg", "math"):
                    closing = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                    at = closing.end() if closing else len(html)
            elif tag in VOID:
                self.texts.append((block[-1], " " if tag in ("br", "hr") else "", False))
            elif tag not in ("html", "head"):
                if tag not in INLINE:
                    end(("p",))
                    self.texts.append((block[-1], " ", False))
                if tag in ENDS_ITSELF:
                    end(ENDS_ITSELF[tag], SCOPES.get(tag, frozenset()))
                self.tag.append(tag)
                self.parent.append(stack[-1])
                self.drop.append(_unwanted(tag, found[3]))
                stack.append(len(self.tag) - 1)
                opened[tag] += 1
                block.append(block[-1] if tag in INLINE else stack[-1])
        rest = html.find("<!--", at)
        text(at, len(html) if rest < 0 else rest)

    def main_text(self) -> str:
        n = len(self.tag)
        tag, parent = self.tag, self.parent
        whole = [False] * n  # holds an article or a main element
        for i in range(n):
            if tag[i] in ("article", "main") and self.drop[i] != "comments":
                up = parent[i]
                while up >= 0 and not whole[up]:
                    whole[up], up = True, parent[up]
        out, within = [False] * n, [False] * n
        for i in range(1, n):
            within[i] = within[parent[i]] or tag[i] in ("article", "main")
            headline = tag[i] == "header" and within[i]
            by_name = self.drop[i] == "comments" or (self.drop[i] == "aside" and not whole[i] and not headline)
            out[i] = out[parent[i]] or by_name
        own, linked, commas, links = [0] * n, [0] * n, [0] * n, [0] * n
        for i, text, link in self.texts:
            if not out[i] and (size := len(text.strip())):
                own[i] += size
                commas[i] += len(_COMMA.findall(text))
                if link:
                    linked[i] += size
                    links[i] += 1
        points = [START.get(t, 0.0) for t in tag]
        for i in range(n):
            if own[i]:
                earned = (own[i] >= 25) + commas[i] + min(own[i] / 100, 3.0)
                earned *= 1 - linked[i] / own[i]
                up, share = (parent[i] if tag[i] in PARAGRAPHS else i), 1.0
                for distance in range(1, 6):
                    if up < 0:
                        break
                    points[up] += earned * share
                    up, share = parent[up], 1 / (distance + 1)
        chars, link_chars = own[:], linked[:]
        for i in range(n - 1, 0, -1):
            chars[parent[i]] += chars[i]
            link_chars[parent[i]] += link_chars[i]
            links[parent[i]] += links[i]
        share = [b / a if a else 0.0 for a, b in zip(chars, link_chars)]
        score = [p * (1 - s) if c and not o and t not in PARAGRAPHS and t not in INLINE else -1.0
                 for p, s, c, o, t in zip(points, share, chars, out, tag)]
        best = max(range(n), key=lambda i: (score[i], -i))
        if score[best] < 0:
            return ""
        for outer in ("article", "main"):
            best = self._inside(best, (outer,)) or best
        keep = [False] * n
        for i in range(n):
            beside = parent[i] == parent[best] and (
                score[i] >= max(10.0, BESIDE * score[best]) or tag[i] in HEADINGS
                or (tag[i] == "p" and chars[i] >= 80 and share[i] < 0.25))
            menu = share[i] > LINK_SHARE and links[i] >= LINKS and tag[i] not in PARAGRAPHS and i != best
            keep[i] = (i == best or beside or (i > 0 and keep[parent[i]])) and not out[i] and not menu
        return " ".join("".join(text if keep[i] else " " for i, text, _ in self.texts).split())

    def _inside(self, i: int, tags: tuple[str, ...]) -> int:
        """The outermost of ``tags`` that holds element ``i``, or 0."""
        found = 0
        while i > 0:
            if self.tag[i] in tags and not self.drop[i]:
                found = i
            i = self.parent[i]
        return found


def _unwanted(tag: str, attributes: str) -> str:
    """``aside`` or ``comments`` if an element is no part of an article by its kind or names, else nothing."""
    if tag == "body":
        return ""
    names = [set(map(str.lower, _WORDS.findall(name)))
             for groups in _NAMED.findall(attributes) for name in "".join(groups).split()] if "=" in attributes else []
    names = [words for words in names if not words & LAYOUT]
    if any(words & COMMENTS for words in names):
        return "comments"
    return "aside" if tag in UNWANTED or tag == "header" or any(words & ASIDES for words in names) else ""


def page_text(html: str | None) -> str:
    """The main text of one page: blocks in page order, white space as single spaces; empty if there is none."""
    return _Page(html).main_text() if html else ""


@F.pandas_udf(StringType())
def _page_texts(html: pd.Series) -> pd.Series:
    return html.map(page_text, na_action=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in characters.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    One row comes back for each row given, repeated ones too. A null or empty
    page, or one without text outside menus and the like, has an empty text.
    Whole pages are read however long they are; broken markup is read the way
    a browser would, as far as the text is concerned.
    """
    return (spread(pages.select("page_id", "url", "html"))
            .select("page_id", "url", _page_texts("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, tables, "pages"))
