"""Main text of web pages, found by the template that the pages of a host share."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.DOTALL)
LABELS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements inside a line of text; they neither end a block nor count as structure.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind closes.
SIBLINGS = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for tag in group}
#: Elements and words in class, id or role that mark something other than the main text.
OTHER_ELEMENTS = frozenset("nav footer aside form button select dialog menu head".split())
OTHER_LABELS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav navbar navigation "
    "newsletter notice pager pagination popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that say how something is laid out, not what it is.
LAYOUT_LABELS = frozenset("area articles bar block box buttons col column container content group icons inner item items left links list main outer panel posts right row section slot stories top unit wrap wrapper".split())
MAIN_ELEMENTS = frozenset(("article", "main"))
#: Share of a host's pages that must have an element before it counts as part of a template; a host
#: with several layouts has several templates.
SUPPORT = 0.01
#: Share of an element's pages on which a text must stand before it counts as part of the template.
FIXED = 0.5


def read_blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """Blocks of a page in order: the structural elements around each, and its text.

    An element is written as its name and labels, with digits taken out, as ``div.post``.  Where it
    begins, it is reported without a text; blocks have one that is not empty.
    """
    if not html:
        return
    path: list[tuple[str, str]] = []
    text: list[str] = []
    at, end = 0, len(html)
    while at < end:
        tag = MARKUP.search(html, at)
        text.append(unescape(html[at:tag.start() if tag else end]))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        if block := " ".join("".join(text).split()):
            yield tuple(step for _, step in path), block
        text = []
        if tag[1]:
            names = [own for own, _ in path]
            if name in names:
                del path[len(names) - 1 - names[::-1].index(name):]
        elif name in RAW:
            close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
        elif name not in VOID and not tag[3].endswith("/"):
            if path and path[-1][0] in SIBLINGS.get(name, ()):
                path.pop()
            labels = " ".join(a or b or c for a, b, c in LABELS.findall(tag[3])).lower()
            path.append((name, ".".join([name, *re.sub(r"\d+", "", labels).split()])))
            yield tuple(step for _, step in path), None
    if block := " ".join("".join(text).split()):
        yield tuple(step for _, step in path), block


def _is_other(step: str, inside_main: bool) -> bool:
    """Whether an element is marked as something other than main text.  A label counts by its last
    word, or if it says nothing else, so ``reader-comments`` does and ``social-history`` does not."""
    name, *labels = step.split(".")
    if name in OTHER_ELEMENTS or name == "header" and not inside_main:
        return True
    for label in labels:
        words = [w for w in re.split(r"[-_]+", label) if w and w not in LAYOUT_LABELS]
        if words and (words[-1] in OTHER_LABELS or OTHER_LABELS.issuperset(words)):
            return True
    return False


def _is_main(step: str) -> bool:
    return step.split(".")[0] in MAIN_ELEMENTS


def _tokens(pages: DataFrame) -> DataFrame:
    """``(host, element, text, page, n)``: how often each page has each element, and each text in it
    by its hash (null for the element itself)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, html in zip(batch["host"], batch["page_id"], batch["html"]):
                seen: Counter[tuple[str, int | None]] = Counter()
                for path, text in read_blocks(html):
                    if path:
                        seen["/".join(path), xxhash.xxh64_intdigest(text) >> 1 if text else None] += 1
                rows += ((host, element, text, page, n) for (element, text), n in seen.items())
            frame = pd.DataFrame(rows, columns=["host", "element", "text", "page", "n"], dtype=object)
            yield frame.astype({"text": "Int64"})

    return pages.mapInPandas(count, "host string, element string, text long, page long, n int")


def host_templates(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """``(host, slots, fixed)``: what the pages of each host have in common.

    A token is an element, or a text in one; its occurrence vector says how often each page of the
    host has it.  Vectors are compared by an order-free sum of hashes, so no host is gathered in one
    task.  Tokens with equal vectors are one equivalence class, which is valid if it stands at most
    once on a page and enough pages have it.  Its elements are slots of a template; which classes a
    page has says which layout it follows.  ``fixed`` are texts that belong to the template and not to
    what fills it.  Both lists are bounded by the shares of pages that they must be on.
    """
    counted = scratch.save(_tokens(pages), "tokens")
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(38,0)"))
    tokens = counted.groupBy("host", "element", "text").agg(vector.alias("vector"), F.count("*").alias("support"), F.max("n").alias("most"))
    tokens = scratch.save(tokens.join(sizes, "host").where(F.col("support") >= F.greatest(F.lit(2), SUPPORT * F.col("pages"))), "frequent")
    classes = tokens.where("text is null and most = 1").groupBy("host", "vector").agg(F.collect_list("element").alias("elements"))
    slots = classes.groupBy("host").agg(F.flatten(F.collect_list("elements")).alias("slots"))
    elements = tokens.where("text is null").select("host", "element", F.col("support").alias("having"))
    fixed = tokens.where("text is not null").join(elements, ["host", "element"]).where(F.col("support") > FIXED * F.col("having"))
    return slots.join(fixed.groupBy("host").agg(F.collect_set("text").alias("fixed")), "host", "left")


def main_text(html: str | None, slots: Container[str], fixed: Container[int]) -> str:
    """The blocks in the innermost slot that holds all text which fills the page's template.

    An article or main element that stands once and holds most of that text is taken as the whole.
    Where several articles follow a text that is in none, they are comments on it.  A page without a
    template is read by its own elements alone.
    """
    blocks, counts = [], Counter()
    for path, text in read_blocks(html):
        if text is None:
            counts[path] += 1
            continue
        first = next((i for i, step in enumerate(path) if _is_main(step)), len(path))
        if not any(_is_other(step, i > first) for i, step in enumerate(path)):
            blocks.append((path, text))
    articles = {path for path, n in counts.items() if path and n > 1 and path[-1].split(".")[0] == "article"}
    if articles:
        own = [(path, text) for path, text in blocks if not any(path[:i] in articles for i in range(1, len(path) + 1))]
        # Headings alone over a list of articles are no text that they could comment on.
        blocks = own if any(not re.match(r"h\d", path[-1]) for path, _ in own if path) else blocks
    filling = [(path, len(text)) for path, text in blocks if xxhash.xxh64_intdigest(text) >> 1 not in fixed] or [(path, len(text)) for path, text in blocks]
    slot: tuple[str, ...] = ()
    while True:
        held: Counter[tuple[str, ...]] = Counter()
        for path, n in filling:
            if len(path) > len(slot):
                held[path[:len(slot) + 1]] += n
        inner, n = max(held.items(), key=lambda item: item[1], default=(None, 0))
        total = sum(n for _, n in filling)
        whole = inner and (n == total or _is_main(inner[-1]) and 2 * n > total) and counts[inner] == 1
        if not whole or slots and "/".join(inner) not in slots and not _is_main(inner[-1]):
            break
        slot = inner
        filling = [(path, n) for path, n in filling if path[:len(slot)] == slot]
        if _is_main(slot[-1]):
            break
    return " ".join(text for path, text in blocks if path[:len(slot)] == slot)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row: the article without what surrounds it.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space in the order of the page.  Markup that is cut off or not closed is read as
    far as it goes.  A null or empty page has an empty text.  Pages without a url form one host.
    Repeated rows each get their own; other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "page-text")
    pages = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    templates = scratch.save(host_templates(pages.select("host", "page_id", "html"), scratch), "templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[frozenset, frozenset]] = {}
        for batch in batches:
            text = []
            for host, html, slots, fixed in zip(batch["host"], batch["html"], batch["slots"], batch["fixed"]):
                if host not in known:
                    known.clear()
                    known[host] = tuple(frozenset(() if part is None else part.tolist()) for part in (slots, fixed))
                text.append(main_text(html, *known[host]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text, "n_chars": [len(t) for t in text]})

    return pages.join(templates, "host", "left").mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
