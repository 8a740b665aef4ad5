"""Extracts the main text of web pages.

Markup decides where it can: the text of an article element is main text but for
the parts marked as menus, adverts, forms, comments and the like.  Pages without an
article are judged by what other pages of their host say.  The words outside
articles form one stream per host, whose suffixes are sorted; runs that
several pages share are boilerplate, and the page keeps its unique runs.  Article text
is exempt, since whole articles are republished on one host.

Suffix arrays are built for one batch of pages at a time and only as deep as the
shortest run that counts.  The page counts of equal runs are then added up over all
batches, so a host with a third of all pages is never gathered in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from marklake.llm.words import window_hashes
from marklake.session import materialize

RUN = 8
LEAST_PAGES = 3

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|template|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s\"'=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Elements that are never main text, and inline ones that do not end a word.
ASIDE = {"nav", "aside", "footer", "form", "dialog", "menu", "header"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in class, id or role that mark an element as something else than main text.
MARKED = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "menu", "modal", "nav", "navbar",
          "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related", "search", "share", "sharing",
          "sidebar", "social", "sponsor", "sponsored", "subscribe"}
#: Words that say where or how such an element stands, as in "ad-slot" or "related_posts".
NEUTRAL = {"area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "inner", "item", "left",
           "links", "list", "main", "module", "posts", "right", "section", "slot", "text", "top", "unit", "widget", "wrap", "wrapper"}


def _set_apart(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    given = {name.lower(): (a or b or c).lower() for name, a, b, c in ATTRIBUTE.findall(attributes)}
    return "hidden" in given or any(_marks(name) for key in ("class", "id", "role") for name in given.get(key, "").split())


def _marks(name: str) -> bool:
    """Whether all of a name marks an element: "ad-slot" and "comments" do, "share-price" does not."""
    words = set(re.findall("[a-z]+", name))
    return not MARKED.isdisjoint(words) and words <= MARKED | NEUTRAL


def page_parts(html: str) -> tuple[str, str]:
    """Text inside the page's article (or main) element, and all other text that markup does not set apart.

    Headings in the header of an article belong to it.  White space is one space.
    """
    parts: dict[str, list[str]] = {"article": [], "main": [], "": []}
    inside = {"article": 0, "main": 0}
    skip, depth, heading, at = "", 0, False, 0
    for m in MARKUP.finditer(html):
        if not skip or heading:
            zone = "article" if inside["article"] else "main" if inside["main"] else ""
            if m.start() > at:
                parts[zone].append(unescape(html[at:m.start()]))
        at = m.end()
        tag, end = (m["tag"] or "").lower(), bool(m["end"])
        if tag not in INLINE:
            parts["article" if inside["article"] else "main" if inside["main"] else ""].append(" ")
        if skip:
            if skip == "header" and inside["article"] and tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
                heading = not end
            if tag == skip:
                depth += -1 if end else 1
            if not depth or tag in inside and not end and not inside["article"] and skip != tag:
                skip, heading = "", False
            if skip or end:
                continue
        if tag in inside and not _set_apart(tag, m["rest"]):
            inside[tag] = max(0, inside[tag] + (-1 if end else 1))
        elif tag and not end and tag not in VOID and _set_apart(tag, m["rest"]):
            skip, depth = tag, 1
    if not skip:
        parts["article" if inside["article"] else "main" if inside["main"] else ""].append(unescape(html[at:]))
    article, main, rest = (" ".join("".join(parts[z]).split()) for z in ("article", "main", ""))
    return article or main, rest


def shared_runs(streams: list[np.ndarray], run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``run`` words in the streams, with the number of streams that hold each.

    Sorts the suffixes of the joined streams by their first ``run`` words, doubling
    the sorted depth in each round; suffixes of one rank then start with the same run.
    """
    words = np.concatenate([np.zeros(0, np.uint64), *streams])
    owner = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    n = len(words)
    if n < run:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rank, depth = np.unique(words, return_inverse=True)[1], 1
    while depth < run:
        step = min(depth, run - depth)
        following = np.r_[rank[step:], np.full(step, -1)]
        rank = np.unique(rank * np.int64(n + 2) + following + 1, return_inverse=True)[1]
        depth += step
    whole = np.flatnonzero(owner[:n - run + 1] == owner[run - 1:])
    pairs = np.unique(np.stack([rank[whole], owner[whole]]), axis=1)
    first = np.unique(rank[whole], return_index=True)[1]
    return window_hashes(words, run)[whole[first]], np.unique(pairs[0], return_counts=True)[1]


def _hashes(text: str) -> np.ndarray:
    return np.array([xxh64_intdigest(w) for w in text.split()], np.uint64)


def _parse(n_kept: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts, others = zip(*(page_parts(h or "") for h in part.column(n_kept).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[:n_kept], pa.array(texts, pa.string()), pa.array(others, pa.string())],
                                                 names=[*part.schema.names[:n_kept], "text", "__other"])
    return run


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts: dict[str, list[str]] = {}
        for host, other in zip(*(c.to_pylist() for c in batch.columns)):
            hosts.setdefault(host, []).append(other)
        for host, texts in hosts.items():
            runs, pages = shared_runs([_hashes(t) for t in texts])
            yield pa.RecordBatch.from_arrays([pa.array([host] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(pages)],
                                             names=["host", "run", "pages"])


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, host, other in zip(*(c.to_pylist() for c in batch.columns)):
            runs = window_hashes(_hashes(other), RUN).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(runs), pa.int64()), pa.array([host] * len(runs), pa.string()),
                                              pa.array(runs), pa.array(np.arange(len(runs)))], names=["key", "host", "run", "at"])


def _unique_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the shared runs out of each text; one that has nothing else is a copy and stays whole."""
    for batch in batches:
        texts = []
        for other, shared in zip(*(c.to_pylist() for c in batch.columns[-2:])):
            words = np.array(other.split(), object)
            stay = np.ones(len(words), bool)
            for at in shared or ():
                stay[at:at + RUN] = False
            texts.append(" ".join(words[stay]) if stay.any() else other)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())],
                                         names=[*batch.schema.names[:-2], "text"])


def main_text(pages: DataFrame, keep: list[str], *, url: str = "url", html: str = "html",
              least_pages: int = LEAST_PAGES) -> DataFrame:
    """Adds ``text``, the main text of each page, to the columns ``keep``.

    Null and empty pages have an empty text.  Pages without a host in their
    address share one stream.  Repeated rows stay, each with the same text, and how
    the rows are partitioned changes nothing.  A page is read whole, however long.  A
    column in ``keep`` named ``text`` is replaced; no other name clashes.
    """
    keep = [c for c in keep if c != "text"]
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    source = pages.select(*keep, F.xxhash64(F.col(url), F.col(html)).alias("__key"), host.alias("__host"), F.col(html).alias("__html"))
    parts = materialize(source.mapInArrow(_parse(len(keep) + 2), T.StructType([
        *source.schema.fields[:-1], T.StructField("text", T.StringType()), T.StructField("__other", T.StringType())])), "page-parts")
    found = parts.where("text != '' or __other = ''").select(*keep, "text")
    open_pages = parts.where("text = '' and __other != ''")
    # Equal texts count as one page: a page that is stored twice makes nothing boilerplate.
    shared = (parts.where("__other != ''").select("__host", "__other").distinct().mapInArrow(_count_runs, "host string, run long, pages long")
              .groupBy("host", "run").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= least_pages))
    shared = materialize(shared.select("host", "run"), "shared-runs")
    cuts = (open_pages.select("__key", "__host", "__other").distinct().mapInArrow(_runs_of, "key long, host string, run long, at long")
            .join(shared, ["host", "run"]).groupBy("key").agg(F.collect_list("at").alias("shared")))
    judged = open_pages.join(cuts, F.col("__key") == F.col("key"), "left").select(*keep, "__other", F.col("shared").alias("__shared"))
    return found.unionByName(judged.mapInArrow(_unique_text, found.schema))
