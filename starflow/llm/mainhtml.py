"""Main text of web pages, found by agreement between the pages of a host.

A page is read as a list of text blocks, each inside a chain of containers. A
container's path is generalised to tags and first class names with the digits
removed, so that pages made from one template share their paths. Each page
votes for the container that holds the most text that is neither a link nor in
a menu, header, footer, sidebar, notice, advert, form or reader comment;
containers marked up as an article weigh more. Votes are counted per host, and
every page is read again with its host's winning path. A page that lacks the
winning container uses its own.

Blocks are joined by an empty line, in page order. White space inside a block,
line breaks included, becomes one space. Null and empty pages have an empty
text. A page whose url is null shares a host with the other such pages. Of
equally voted paths the longer one wins, then the first in order.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starflow.llm.storage import stored

BROADCAST_HOSTS = 200_000

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|textarea|select|button|object|canvas"
#: Elements that surround the main text.
SURROUNDING = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Elements that begin a block of their own.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that close an open paragraph or item of the same kind.
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
#: Elements that can hold the main text.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "blockquote"}
#: Elements that no class, id or role makes surroundings.
MAIN = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Whole names in a class, id or role that mark surroundings; has-sidebar or comments-open say something of the page instead.
MARKED = re.compile(
    r"(?<!\S)(?:(?:site|page|main|global|top|bottom|primary|secondary|cookie|social)[_-])?"
    r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav\w*|menu|breadcrumbs?"
    r"|sidebar|side|footer|masthead|site-header|page-header|comments?|disqus|replies|reader-comments|share|social|related|newsletter"
    r"|subscribe|signup|login|search|widget|pagination|pager|toolbar|complementary|contentinfo|navigation|comment)"
    r"(?:[_-](?:bar|box|list|menu|links|buttons|banner|form|widget|section|area|posts?|articles?|left|right|top|bottom|container|wrapper|wrap"
    r"|block|inner|slot|unit|signup|icons|items?|panel|thread|\d+))*(?!\S)", re.IGNORECASE)
INSIDE = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
#: A head; where its end tag is left out, it ends before the first element that cannot stand in it.
IN_HEAD = "|".join(rf"<{name}\b{INSIDE}>.*?</{name}\s*>" for name in ("title", "style", "script", "noscript", "template"))
HEAD = (rf"<head\b{INSIDE}>(?:\s+|<!--.*?-->|{IN_HEAD}|<(?:meta|link|base)\b{INSIDE}>)*+"
        r"(?:(?:(?!<body\b).)*?</head\s*>)?")
TAG = re.compile(
    rf"{HEAD}|<!--.*?(?:-->|$)|<({HIDDEN})\b{INSIDE}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({INSIDE})>|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
DIGITS = re.compile(r"\d+")
WEIGHTS = {"article": 4.0, "main": 3.0}


def read_blocks(html: str) -> list[tuple[str, str, int]]:
    """(container path, text, letters outside links) of every block outside the page's surroundings."""
    blocks, parts = [], []
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, whether it is surroundings
    at, plain, in_link = 0, 0, False
    muted, deep = "", 0  # the marked part of a line, and how many of its kind are open in it

    def finish() -> None:
        nonlocal parts, plain, muted
        text = " ".join("".join(parts).split())
        if text and not stack[-1][2]:
            blocks.append((stack[-1][1], text, plain))
        parts, plain, muted = [], 0, ""

    for tag in TAG.finditer(html):
        if tag.start() > at and not muted:
            piece = unescape(html[at:tag.start()])
            parts.append(piece)
            plain += 0 if in_link else len(piece)
        at = tag.end()
        closing, name, attributes = tag[2], (tag[3] or "").lower(), tag[4]
        if name == "br":
            parts.append(" ")
        if name == "a":
            in_link = not closing
        if not name or name in VOID - {"hr"}:
            continue
        marks = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes and not closing else {}
        marked = name not in MAIN and any(MARKED.search(v) for v in marks.values())
        if name not in BLOCKS:
            # A marked part of a line, such as an advert in a span, is left out of its block.
            if not muted and marked:
                muted, deep = name, 0
            if name == muted:
                deep += -1 if closing else 1
                muted = muted if deep else ""
            continue
        finish()
        if closing:
            depth = max((i for i, s in enumerate(stack) if s[0] == name), default=0)
            if depth:
                del stack[depth:]
            continue
        if name == "hr":
            continue
        while stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or (name == "li" == stack[-1][0]):
            stack.pop()
        _, path, around = stack[-1]
        inside_article = "article" in path or "main" in path
        around = around or marked or name in SURROUNDING or (name == "header" and not inside_article)
        if name in CONTAINERS:
            first = DIGITS.sub("", (marks.get("class") or "").split(" ")[0])
            path += f"/{name}.{first}" if first else f"/{name}"
        stack.append((name, path, around))
    if at < len(html) and not muted:
        parts.append(unescape(html[at:]))
        plain += 0 if in_link else len(parts[-1])
    finish()
    return blocks


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/") or not container


def best_container(blocks: list[tuple[str, str, int]]) -> str:
    """Path of the container with the most weighted text; the deepest of equals."""
    scores: dict[str, float] = {"": 0.0}
    for path, _, plain in blocks:
        steps = path.split("/")
        for n in range(1, len(steps) + 1):
            inner = "/".join(steps[:n])
            weight = WEIGHTS.get(steps[n - 1].partition(".")[0], 1.0)
            scores[inner] = scores.get(inner, 0.0) + plain * weight
    return max(scores, key=lambda p: (scores[p], p.count("/"), p))


def main_text(html: str | None, container: str | None = None) -> str:
    """Text of the given container, or of the page's own best one where that is missing."""
    blocks = read_blocks(html or "")
    if container is None or not any(_within(path, container) for path, _, _ in blocks):
        container = best_container(blocks)
    return "\n\n".join(text for path, text, _ in blocks if _within(path, container))


@F.pandas_udf(StringType())
def _vote(html: pd.Series) -> pd.Series:
    found = (read_blocks(h or "") for h in html)
    return pd.Series([best_container(blocks) if blocks else None for blocks in found], dtype=object)


@F.pandas_udf(StringType())
def _extract(html: pd.Series, container: pd.Series) -> pd.Series:
    return pd.Series([main_text(h, c) for h, c in zip(html, container, strict=True)], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to every row of ``pages`` (url, html)."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    votes = pages.select(host.alias("_host"), _vote("html").alias("path")).where("path is not null")
    counted = votes.groupBy("_host", "path").count()
    winners = stored(counted.groupBy("_host").agg(
        F.max_by("path", F.struct("count", F.length("path"), "path")).alias("_container")), "containers")
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    return (pages.withColumn("_host", host).join(winners, "_host", "left")
            .withColumn("text", _extract("html", "_container")).drop("_host", "_container"))


def page_texts(spark, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
