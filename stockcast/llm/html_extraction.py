"""Main text of web pages, with a style tree per site.

The pages of one host are merged into a style tree: its nodes are the paths of
elements (tag and class) under which text stands, and each keeps how often
which content occurs there. Two importances decide about a branch. The
presentation importance comes from the elements themselves: navigation,
footers or forms have none, an article has all, and names such as "sidebar"
lower it. For every branch that is left, inside articles too, it is multiplied
by the content importance: the entropy of the branch's contents over the
different pages that have it, against the most it could be. That is near 0 for
text that each page repeats and near 1 for text of its own. Low branches are
removed. Headings, paragraphs, lists and tables are no branches of their own but
belong to the element around them: what an article says under "Summary" is its
own, even if all articles have that heading.

Contents are counted in two steps with partial sums, so a host with a third of
all pages is no hot spot. The table of branches for which a site's contents turn
the decision is written out; Spark then knows its size and joins it without
moving the pages where it is small.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.session import scratch_path

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|$)|</?[a-zA-Z][^<>]*(?:>|$)", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul caption".split())
SPACED = {"br", "td", "th", "img", "option"}
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
MAIN = {"article", "main"}
START = (0.5, 1.0)  # outside articles, not lowered by a name
NOWHERE = (0.0, 0.0)
UNKNOWN = 0.5  # content importance of a branch that too few pages have
REMOVED = {"nav", "footer", "aside", "form", "button", "select", "head", "menu", "dialog", "svg", "canvas", "object", "video", "audio"} | RAW
OWN_TEXT = re.compile(r"(?:/(?:p|h0|ul|ol|li|dl|dt|dd|blockquote|pre|table|thead|tbody|tfoot|tr|td|th|caption|figure|figcaption)(?:\.[^/]*)?)+$")  # in paths, numbers are 0
LOWERED_NAMES = set("ad ads advert advertisement adverts sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs sidebar widget footer header masthead cookie cookies consent notice notification alert popup modal overlay newsletter subscribe signup login search share sharing social comment comments respond disqus related recommended copyright complementary contentinfo".split())


@lru_cache(10_000)
def read_names(tag: str, attributes: str) -> tuple[str, float]:
    """The element's name in paths, with numbers as 0, and its presentation importance.

    That is 0.5 where a class, id or role is made of lowered names, and 0.7
    where it only has one in it, as in "related-work".
    """
    names = [name for found in NAMES.findall(attributes) for name in "".join(found).lower().split()]
    importance = 1.0
    for name in names:
        lowered = [word in LOWERED_NAMES for word in re.split(r"[^a-z0-9]+", name) if word]
        if any(lowered):
            importance = min(importance, 0.5 if all(lowered) else 0.7)
    return re.sub(r"\d+", "0", ".".join([tag, *names])), importance


def text_blocks(page: str) -> Iterator[tuple[str, float, float, str]]:
    """Blocks of text in page order: path of elements, place, presentation importance and text.

    The place is 1 in an article, 0.5 outside and 0 in removed elements.
    """
    stack: list[tuple[str, str, tuple[float, float]]] = []  # tag, path, place and importance
    parts: list[str] = []
    at, here = 0, ("", START)

    def block() -> Iterator[tuple[str, float, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield here[0], *here[1], text

    while True:
        match = MARKUP.search(page, at)
        parts.append(page[at:match.start() if match else len(page)])
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            yield from block()
        elif tag in SPACED:
            parts.append(" ")
        if match[1]:
            depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
            if depth is not None:
                if any(state != stack[depth][2] for _, _, state in stack[depth:]) or (stack[depth - 1][2] if depth else START) != stack[-1][2]:
                    yield from block()
                del stack[depth:]
        elif tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else len(page)
            stack.append((tag, "", NOWHERE))
            here = ("", NOWHERE)
            continue
        elif tag not in EMPTY:
            if tag in CLOSED_BY_NEXT:
                depth = next((i for i in reversed(range(len(stack))) if stack[i][0] in BLOCKS or stack[i][0] == tag), None)
                if depth is not None and stack[depth][0] == tag:
                    del stack[depth:]
            _, path, above = stack[-1] if stack else ("", "", START)
            name, importance = read_names(tag, match[3])
            state = above
            if tag in REMOVED or tag == "header" and above[0] < 1:
                state = NOWHERE
            elif above[0] and tag in MAIN:
                state = (1.0, above[1] if above[0] == 1 else 1.0)
            elif above[0] and tag not in {"html", "body"}:
                state = (above[0], min(above[1], importance))
            if state != above:
                yield from block()
            stack.append((tag, f"{path}/{name}", state))
        here = (stack[-1][1], stack[-1][2]) if stack else ("", START)
    yield from block()


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def branch_importance(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Importances of every branch of every site: ``host``, ``path``, ``n_pages``, ``presentation``, ``importance`` (of its content).

    Pages with equal main text count once, whatever stands around it, so an
    article at several addresses is no repetition. A branch of one page has
    importance 1.
    """
    def contents(batches):
        for batch in batches:
            seen = set()
            for host, body in zip(batch["host"], batch["page"]):
                branches, blocks = {}, list(text_blocks(body))
                for path, _, presentation, text in blocks:
                    branches.setdefault((OWN_TEXT.sub("", path), presentation), []).append(text)
                best = max((place for _, place, _, _ in blocks), default=0)
                whole = hash_text("\n".join(text for _, place, _, text in blocks if place == best))
                seen.update((host, *branch, hash_text("\n".join(texts)), whole) for branch, texts in branches.items() if branch[1])
            yield pd.DataFrame(list(seen), columns=["host", "path", "presentation", "content", "whole"])

    rows = pages.select(_host(F.col(url)).alias("host"), F.col(page).alias("page")).where("host <> '' AND page IS NOT NULL")
    found = rows.mapInPandas(contents, "host string, path string, presentation double, content long, whole long").distinct()
    counts = found.groupBy("host", "path", "presentation", "content").agg(F.count("*").alias("n"))
    entropy = F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")
    nodes = counts.groupBy("host", "path", "presentation").agg(F.sum("n").alias("n_pages"), entropy.alias("entropy"))
    return nodes.select("host", "path", "n_pages", "presentation", F.when(F.col("n_pages") > 1, F.col("entropy") / F.log2("n_pages")).otherwise(1.0).alias("importance"))


def hash_text(text: str) -> int:
    """A 64-bit checksum that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", least: float = 0.3, min_pages: int = 5, into: str = "text") -> DataFrame:
    """Add the main text of every page, as lines of one block each.

    Text under an element of no presentation importance is left out. Where a
    page has an article, only text inside it counts. Branches are left out whose
    presentation importance times content importance is below ``least``; the
    latter is known on sites with at least ``min_pages`` different pages that
    have the branch, else it counts as one half; it never empties a page. Character references are decoded
    and white space inside a block becomes one blank. A NULL or empty page gives
    an empty text; a page without a host is judged by its elements alone.
    A column named like ``into`` is replaced.
    """
    staged = scratch_path(pages.sparkSession, "branches")
    known = branch_importance(pages, url, page).where(F.col("n_pages") >= min_pages)
    turned = known.where((F.col("presentation") * F.col("importance") < least) != (F.col("presentation") * UNKNOWN < least))
    turned.groupBy(F.col("host").alias("_host")).agg(F.collect_set("path").alias("_turned")).write.parquet(staged)
    turned = pages.sparkSession.read.parquet(staged)

    @F.pandas_udf("string")
    def main_text(bodies: pd.Series, turned: pd.Series) -> pd.Series:
        out = []
        for body, paths in zip(bodies, turned):
            blocks = [b for b in text_blocks(body or "") if b[1] > 0]
            best = max((b[1] for b in blocks), default=0)
            paths = set(paths) if paths is not None else ()
            main = [(text, presentation * UNKNOWN < least, OWN_TEXT.sub("", path) in paths) for path, place, presentation, text in blocks if place == best]
            kept = [text for text, low, turned_here in main if low == turned_here]
            out.append("\n".join(kept or [text for text, low, _ in main if not low]))
        return pd.Series(out, dtype=object)

    kept = [c for c in pages.columns if c != into or c in (url, page)]
    return (pages.select(*kept, _host(F.col(url)).alias("_host")).join(turned, "_host", "left")
            .select(*[c for c in kept if c != into], main_text(F.col(page), F.col("_turned")).alias(into)))
