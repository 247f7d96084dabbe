"""Main text of web pages: what a host repeats on many pages goes, and what is unique to a page stays.

Every page is cut into blocks of tokens. The long blocks of a host are read as one text with a suffix array
limited to ``RUN`` tokens: suffixes are grouped by their first ``RUN`` tokens, and a group with suffixes of two
distinct pages is a repeated string. Blocks mostly covered by such strings are boilerplate. Sentences of
different texts often share some words, so a shorter block is boilerplate only if another page has all of it.

Markup settles what repeats can't. An ``article`` or ``main`` element is kept even if another page has the
same text, since copies of an article are not boilerplate; its own header is part of it. Menus, adverts,
comments and the like are dropped even if they occur once. Text beside the article that no other page
has is kept if there is more of it than of the article, which then was a teaser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_by_id, short_batches, sieved, with_texts
from tidemark.llm.url_filter import host_of
from tidemark.session import materialize

#: Tokens in a string that counts as repeated within a block. Shorter blocks are compared as a whole.
RUN = 30
#: Blocks of fewer tokens, such as headings and the items of a menu, are compared together with their neighbours.
LEAST = 5

#: Pages handed to a task's Python process at once.
BATCH_PAGES = 100

#: Elements that show no text of the page.
HIDDEN = "script|style|title|noscript|template|textarea|select|iframe|object|svg|annotation|annotation-xml"
#: Elements that hold other blocks, so that their ends are looked for.
CONTAINERS = frozenset("article main nav header footer aside form div section ul ol dl table menu dialog button figure details".split())
FURNITURE = frozenset("nav footer aside menu dialog button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that stay within their block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr math mfrac mi mn mo mover mrow mspace msqrt msub msubsup msup mtext munder semantics".split())
#: Words in the class, id or role of an element that is no part of the text.
NAMES = frozenset("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related search "
                  "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those that say so within an article too. There, a section can be named after its heading, such as "related".
SURE_NAMES = frozenset("ad ads adv advert adverts advertisement advertising breadcrumb breadcrumbs comment comments cookie cookies disqus "
                       "footer nav navbar navigation newsletter notice sharing sidebar sponsor sponsored".split())
#: A name with one of these words says what lies around or behind an element, not what it is.
OUTER_WORDS = frozenset("category has is no tag tagged type with without".split())

PARTS = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>|"
                   r"<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>|([^<]++|<)", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Kind(IntEnum):
    """What an element's place on the page says about its text."""

    TEXT = 0
    FORM = 1       # some pages are one large form, so only text outside of articles counts as part of it
    FURNITURE = 2


class Block(NamedTuple):
    text: str
    main: bool
    kind: Kind
    heading: bool = False


def kind_of(tag: str, attributes: str, in_main: bool) -> Kind:
    """What an element is by itself. Within an article, only whole names count."""
    if tag in FURNITURE or tag == "header" and not in_main:
        return Kind.FURNITURE
    names = [name for found in NAMED.findall(attributes) for name in "".join(found).lower().split()]
    parts = [{name} if in_main else set(re.split(r"[^a-z]+", name)) for name in names]
    if any(p & (SURE_NAMES if in_main else NAMES) and not p & OUTER_WORDS for p in parts):
        return Kind.FURNITURE
    return Kind.FORM if tag == "form" else Kind.TEXT


def blocks(html: str) -> list[Block]:
    """The blocks of a page with a visible character, in order, with white space turned into single spaces.

    Unclosed elements are fine: the end of an outer one ends them too. A line break is white space.
    """
    out: list[Block] = []
    held: list[str] = []
    stack: list[tuple[str, bool, Kind]] = []
    main, kind, heading = False, Kind.TEXT, False
    for hidden, end, tag, attributes, text in PARTS.findall(html):
        if text:
            held.append(text)
            continue
        tag = tag.lower()
        if not tag or tag in INLINE:
            if tag == "br":
                held.append(" ")
            continue
        if words := unescape("".join(held)).split():
            out.append(Block(" ".join(words), main, kind, heading))
        held = []
        heading = tag in HEADINGS and not end
        if tag not in CONTAINERS:
            continue
        if not end:
            stack.append((tag, main, kind))
            if tag in ("article", "main") and not main:
                main, kind = True, Kind.TEXT if kind == Kind.FORM else kind
            else:
                kind = max(kind, kind_of(tag, attributes, main))
        elif any(tag == s[0] for s in stack):
            while True:
                was, main, kind = stack.pop()
                if was == tag:
                    break
    if words := unescape("".join(held)).split():
        out.append(Block(" ".join(words), main, kind, heading))
    return out


def loose(found: list[Block]) -> dict[int, list[str]]:
    """The tokens of every block that an article element doesn't settle, by its place."""
    return {k: b.text.split(" ") for k, b in enumerate(found) if not b.main}


def strings(found: list[Block], tokens: dict[int, list[str]]) -> list[tuple[list[int], int | None]]:
    """What other pages may repeat: the places of some blocks, and the start of a run within a long one.

    Without a start, the string is made of whole blocks. A heading goes with what follows it.
    """
    places = list(tokens)
    out: list[tuple[list[int], int | None]] = []
    for k, place in enumerate(places):
        size = len(tokens[place])
        if size >= RUN:
            out += [([place], at) for at in range(size - RUN + 1)]
            continue
        first, end = k, k + 1
        while size < LEAST and end < len(places) and not found[places[end]].heading:
            size += len(tokens[places[end]])
            end += 1
        while size < LEAST and first > 0 and not found[places[first]].heading:
            first -= 1
            size += len(tokens[places[first]])
        if size >= LEAST:
            out.append((places[first:end], None))
    return out


def find_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of the pages, hashed together with the host."""
    for batch in batches:
        rows: list[tuple] = []
        for page, total, host, html in zip(batch.id, batch["sum"], batch.host, batch.text):
            found = blocks(html)
            tokens = loose(found)
            for i, (places, at) in enumerate(strings(found, tokens)):
                parts = [tokens[k] if at is None else tokens[k][at:at + RUN] for k in places]
                rows.append((page, total, i, xxhash.xxh64_intdigest("\n".join([host, *map(" ".join, parts)]).encode())))
        out = pd.DataFrame(rows, columns=["id", "sum", "at", "head"])
        yield out.assign(head=out["head"].to_numpy(np.uint64).view(np.int64))


def main_text(html: str, repeated: list[int]) -> tuple[str, int]:
    """The text of a page, and how many of its blocks its host repeats.

    ``repeated`` has the places of repeated strings among those of the page. A page without an article
    element of which nothing is unique is a copy, and keeps what its markup allows.
    """
    found = blocks(html)
    tokens = loose(found)
    covered = {k: np.zeros(len(t), bool) for k, t in tokens.items()}
    known = strings(found, tokens) if len(repeated) else []
    for places, at in (known[i] for i in repeated):
        for k in places:
            covered[k][slice(None) if at is None else slice(at, at + RUN)] = True
    boilerplate = np.array([k in covered and 2 * covered[k].sum() > len(covered[k]) for k in range(len(found))], bool)
    # A page without any other text is its form.
    text = [b for b in zip(found, boilerplate) if b[0].kind == Kind.TEXT] or [
        b for b in zip(found, boilerplate) if b[0].kind == Kind.FORM]
    main = [b.text for b, _ in text if b.main]
    beside = [b.text for b, again in text if not b.main and not again]
    if sum(map(len, beside)) > sum(map(len, main)):
        main = [b.text for b, again in text if b.main or not again]
    return "\n".join(main or [b.text for b, _ in text]), int(boilerplate.sum())


def extract_text(pages: DataFrame, work: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(id, url, text, n_repeated)`` of every page.

    A null page is empty and has an empty text. A null address counts as one host. Rows that repeat both key
    and page are one page to the search for repeats, and each of them is returned.
    """
    short_batches(pages, BATCH_PAGES)
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("text"))
    rows = rows.withColumn("sum", F.xxhash64("text"))
    heads = map_by_id(rows.select("id", "sum", host_of(F.col("url")).alias("host"), "text"), find_strings,
                      "sum long, at int, head long")
    heads = materialize(heads, f"{work}/strings")
    again = heads.groupBy("head").agg(F.min("sum").alias("a"), F.max("sum").alias("b")).where("a <> b").select("head")
    covered = materialize(heads.join(again, "head").groupBy("id", "sum").agg(F.collect_set("at").alias("at")), f"{work}/repeats")

    @F.pandas_udf("text string, n_repeated int")
    def extract(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([main_text(t, [] if r is None else r) for t, r in zip(texts, repeated)], columns=["text", "n_repeated"])

    # The repeats grow with the pages, so the join is the same sort-merge join at every size.
    none = F.lit(None).cast("array<int>").alias("at")
    with_repeats = sieved(rows, covered, ["id", "sum"], "left_anti").select("id", "url", "text", none)
    with_repeats = with_repeats.union(with_texts(rows, covered.hint("merge"), "left").select("id", "url", "text", "at"))
    return with_repeats.select("id", "url", extract("text", "at").alias("x")).select("id", "url", "x.*")
