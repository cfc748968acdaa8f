"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of a page is one line. Lines in menus,
headers, footers, forms and the like are left out and, where a page marks its main
text, all unmarked ones. The lengths of text outside links are summed over a sliding
window of lines. Main text surges in these sums; from the first surge back and from
the last one on it reaches to where the sums dive to nothing. All lines between are
kept, short and linked ones too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>?|[^<]+|<""", re.S)
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template xmp iframe".split())
#: Elements and roles beside the main text, and words that say so in a class or id.
BESIDE = frozenset("head nav header footer aside form script style noscript template iframe svg button select dialog menu object canvas".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
LABELS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that end when one of the same kind starts.
CLOSES = frozenset("p li dt dd tr td th option".split())
#: First parts of class names that describe an element's layout, not its content.
LAYOUT = frozenset("has no not with without is hide show".split())
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Lines in a window, and characters in it that make a surge.
WINDOW, SURGE = 3, 80


#: How firmly an element stands beside the main text: main text may start inside a
#: labelled wrapper or a form, but not inside a menu or footer.
WRAPPED, BESIDE_ALL = 1, 2


def _labelled(names: set[str]) -> bool:
    """Whether a class or id says, as a whole or in its last part, that an element is beside the main text."""
    parts = [re.split("[-_]+", n) for n in names]
    return not LABELS.isdisjoint(names) or any(p[-1] in LABELS and p[0] not in LAYOUT for p in parts)


def _beside(tag: str, attributes: str, forms: bool) -> int:
    if tag in BESIDE and tag != "form":
        return BESIDE_ALL
    found = WRAPPED if tag == "form" and not forms else 0
    if tag not in ("body", "html"):
        for name, value in ATTRIBUTE.findall(attributes):
            names = set(value.strip("\"'").lower().split())
            if name.lower() != "role":
                found = max(found, WRAPPED * _labelled(names))
            elif not (ROLES - {"form"}).isdisjoint(names):
                found = BESIDE_ALL
            elif "form" in names and not forms:
                found = max(found, WRAPPED)
    return found


def page_lines(page: str, forms: bool = False) -> list[tuple[str, int, bool]]:
    """One entry per block that is not beside the main text: its text, the characters
    of it in links (none in headings), and whether the page marks it as main text.
    ``forms`` says that forms are not beside the main text."""
    lines: list[tuple[str, int, bool]] = []
    words: list[str] = []
    linked, at = 0, 0
    open_tags: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, beside, main

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            lines.append((text, linked, open_tags[-1][2]))
        words.clear()
        linked = 0

    while found := TOKEN.match(page, at):
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            if found[0][:2] not in ("<!", "<?") and not open_tags[-1][1]:
                words.append(found[0])
                near = {t[0] for t in open_tags[-4:]}
                linked += len(found[0]) * ("a" in near and HEADINGS.isdisjoint(near))
        elif found[1] or found[4]:
            if any(t[0] == tag for t in open_tags):
                if tag not in INLINE:
                    end_line()
                while open_tags[-1][0] != tag:
                    open_tags.pop()
                open_tags.pop()
        else:
            if tag == "br":
                words.append(" ")
            elif tag not in INLINE:
                end_line()
            if tag in CLOSES:
                for k in range(len(open_tags) - 1, 0, -1):
                    if open_tags[k][0] == tag:
                        del open_tags[k:]
                        break
                    if open_tags[k][0] not in INLINE and open_tags[k][0] not in CLOSES:
                        break
            if tag in RAW:
                stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
                at = stop.end() if stop else len(page)
            elif tag not in VOID:
                attributes = found[3] or found[6] or ""
                _, around, main = open_tags[-1]
                beside = _beside(tag, attributes, forms)
                if tag not in ("article", "main"):
                    beside = max(beside, around)
                elif around == BESIDE_ALL or around and (main or beside):  # such as a comment
                    beside = around
                elif beside == WRAPPED:
                    beside = 0
                open_tags.append((tag, beside, main or tag in ("article", "main") and not beside))
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block."""
    lines = page_lines(page or "")
    if re.search(r"<form|role\s*=\s*.?form", page or "", re.I):
        whole = page_lines(page, forms=True)
        if 2 * sum(len(t) for t, _, _ in lines) < sum(len(t) for t, _, _ in whole):  # the form is around the page
            lines = whole
    lines = [line for line in lines if line[2]] or lines
    sizes = np.array([max(len(text) - linked, 0) for text, linked, _ in lines], int)
    if not sizes.any():
        return ""
    sums = np.convolve(sizes, np.ones(WINDOW, int))  # sums[i] ends at line i
    surges, dives = np.flatnonzero(sums >= min(SURGE, sums.max())), np.flatnonzero(sums == 0)
    start = max(dives[dives < surges[0]], default=-1) + 1
    end = min(dives[dives > surges[-1]], default=len(sums)) - WINDOW
    return "\n".join(text for text, _, _ in lines[start : end + 1])


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page's whole HTML, to ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order. The text is empty
    for null, empty and text-free pages. Repeated rows are kept; a column ``text``
    in the input is replaced.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn("text", extract(F.col(html_col)))
