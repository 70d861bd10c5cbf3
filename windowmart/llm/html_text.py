"""Extract the main text of web pages as a maximum-scoring subsequence.

A page is read as a row of words and tags. Words score above zero and tags
below, by weights learned from pages whose article is marked up, and one
linear scan finds the contiguous region with the best sum. Elements that
never hold article text (menus, comments, notices and the like) are left out
before, unless they wrap the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import map_batches, texts

# Attributes of a tag. Quoted values may hold anything; outside them "<" ends
# the attempt, so that a page full of unclosed tags is still read in one pass.
_REST = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*"""
# A comment, a raw-text element, a tag, or text. "<" that opens no tag is text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title|noscript|template|svg|iframe|select)\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^<>]*>"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>{_REST})>"
    r"|(?P<text><?[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# Elements without article text, by tag and by the parts of their names in
# class, id and role: "comment-list" and "siteFooter" count like "comment" and
# "footer". The first group never holds an article; the second may wrap one.
NEVER, PERHAPS = 2, 1
ASIDE_TAGS = {**dict.fromkeys("nav footer button dialog menu".split(), NEVER), **dict.fromkeys("aside form".split(), PERHAPS)}
ASIDE_NAMES = {
    **dict.fromkeys(
        "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments commentlist consent contentinfo cookie "
        "cookies disqus footer nav navbar navigation newsletter pager pagination related replies share sharing sponsor "
        "sponsored subscribe".split(),
        NEVER,
    ),
    **dict.fromkeys("banner complementary masthead menu modal notice popup promo sidebar social toolbar".split(), PERHAPS),
}
# Too common inside other names to count as a part.
WHOLE_NAMES = {"widget": PERHAPS, "header": PERHAPS, "site-header": PERHAPS}
# Names with these parts tell how a page is laid out, not what an element holds.
LAYOUT = frozenset("has no not with without is hide show open opened closed enabled disabled layout".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

Item = tuple[str, str]  # A tag with its name, or ("", text).


@lru_cache(10_000)
def aside_names(names: str) -> int:
    """Whether names in class, id and role mark an element without article text."""
    found = 0
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
        parts = re.split("[^a-z]+", name)
        if LAYOUT.isdisjoint(parts):
            found = max(found, WHOLE_NAMES.get(name, 0), *(ASIDE_NAMES.get(part, 0) for part in parts))
    return found


def tokens_of(page: str) -> list[tuple[str, str, int]]:
    """Tags and texts of a page in order, and which elements are likely without article text."""
    tokens = []
    # Behind the last ">" no tag can end.
    last = page.rfind(">") + 1
    for m in TOKEN.finditer(page, 0, last):
        if m["text"]:
            tokens.append(("", m["text"], 0))
        elif m["tag"]:
            name, aside = m["tag"].lower(), 0
            if "=" in m["rest"]:
                names = " ".join(v.strip("\"'") for v in NAMES.findall(m["rest"]))
                if name in ("article", "main", "body", "html"):
                    # Their many class names tell about the whole page, but a comment is one.
                    aside = NEVER * (name == "article" and not {"comment", "related", "sponsored"}.isdisjoint(names.lower().split()))
                else:
                    aside = aside_names(names)
            tokens.append((m["end"] + name, "", max(aside, ASIDE_TAGS.get(name, 0))))
    if last < len(page):
        tokens.append(("", page[last:], 0))
    return tokens


def items_of(page: str) -> list[Item]:
    """The page's tags and texts in order, without the elements that never hold article text.

    An element that may wrap the article stays if it holds the page's first
    ``article`` or ``main`` element, or its title and most of its words, or if
    nothing is left without it.
    """
    tokens = tokens_of(page)
    # Where each element ends; one that is never closed has no inside.
    close: dict[int, int] = {}
    open_at: dict[str, list[int]] = {}
    for k, (name, _, _) in enumerate(tokens):
        if name[:1] == "/":
            if waiting := open_at.get(name[1:]):
                close[waiting.pop()] = k
        elif name and name not in VOID:
            open_at.setdefault(name, []).append(k)
    # Words and titles before each token.
    words = [0, *accumulate(len(text.split()) for _, text, _ in tokens)]
    titles = [0, *accumulate(name == "h1" for name, _, _ in tokens)]

    def most(k: int) -> bool:
        return 2 * (words[close[k]] - words[k]) > words[-1]

    def without_asides(keep_most: bool) -> tuple[list[Item], int]:
        items, k, article, left = [], 0, 0, 0
        while k < len(tokens):
            name, text, aside = tokens[k]
            # A header counts as the page's own unless it stands in an article.
            aside = max(aside, PERHAPS * (name == "header" and not article))
            if aside and k in close:
                holds = k < story < close[k] or name != "header" and most(k) and (keep_most or titles[close[k]] > titles[k])
                if aside == NEVER or not holds:
                    items.append(("aside", ""))
                    k = close[k] + 1
                    continue
            article += (name in ("article", "main")) - (name in ("/article", "/main"))
            left += words[k + 1] - words[k]
            items.append((name, text))
            k += 1
        return items, left

    # The first article that is in no element of the first group.
    story, k = -1, 0
    while k < len(tokens) and story < 0:
        name, _, aside = tokens[k]
        if aside == NEVER and k in close:
            k = close[k]
        elif name in ("article", "main"):
            story = k
        k += 1
    items, left = without_asides(False)
    return items if left else without_asides(True)[0]


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weights of tags, and of a word under ``""``, from pages with one ``article`` element.

    Each is the logarithm of how much more often it occurs inside, kept above
    zero for words and below for tags.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        items = items_of(page)
        names = [n for n, _ in items]
        if names.count("article") != 1 or "/article" not in names:
            continue
        a, b = names.index("article"), names.index("/article")
        for k, (name, text) in enumerate(items):
            (inside if a < k < b else outside)[name] += 1 if name else len(text.split())
    if not inside:
        return {"": 1.0}
    n, m = inside.total(), outside.total()
    size = len(inside | outside)
    odds = {x: math.log((inside[x] + 1) / (n + size)) - math.log((outside[x] + 1) / (m + size)) for x in inside | outside}
    return {x: min(max(w, 0.1), 2.0) if x == "" else min(w, -0.01) for x, w in odds.items()}


def best_region(items: list[Item], weights: dict[str, float], unknown: float = -1.0) -> tuple[int, int]:
    """The contiguous region with the largest sum of weights; the first such, and empty if none is above zero."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    word = weights.get("", 1.0)
    for k, (name, text) in enumerate(items):
        if total <= 0:
            total, start = 0.0, k
        total += weights.get(name, -0.01 if name.lstrip("/") in INLINE else unknown) if name else word * len(text.split())
        if total > best:
            best, region = total, (start, k + 1)
    return region


def text_of(items: list[Item]) -> str:
    """Blocks of text, white space in each made single, joined by empty lines."""
    blocks: list[list[str]] = [[]]
    for name, text in items:
        if not name:
            blocks[-1].append(html.unescape(text))
        elif name.lstrip("/") not in INLINE:
            blocks.append([])
        elif name == "br":
            blocks[-1].append(" ")
    joined = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(b for b in joined if b)


def main_text(page: str, weights: dict[str, float]) -> str:
    items = items_of(page)
    a, b = best_region(items, weights)
    return text_of(items[a:b])


def extract_text(pages: DataFrame, sample: int = 400) -> DataFrame:
    """The main text of each page of ``pages`` (``page_id, url, html``).

    Weights come from at most ``sample`` pages with an ``article`` element, the
    first in a random order that is the same in every run; every page is
    extracted. Returns ``page_id, url, text, n_chars`` for each input row. A null
    or empty page, and one without words, gives an empty text. Repeated rows
    are extracted each, and other columns are ignored.
    """
    marked = pages.where(F.lower("html").contains("<article")).select("html", F.xxhash64("html").alias("order"))
    # The last place of the sample first, so that only its pages reach the driver.
    last = marked.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    labelled = marked.where(F.col("order") <= F.lit(last)).dropDuplicates(["order"]).collect()
    weights = learn_weights([r["html"] for r in labelled])

    def transform(batch: pa.RecordBatch):
        found = [main_text(p, weights) for p in texts(batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )

    name = pages.schema["page_id"].dataType.simpleString()
    return map_batches(
        pages.select("page_id", "url", "html"), transform, f"page_id {name}, url string, text string, n_chars bigint"
    )
