"""Main text of web pages, with the help of a style tree for each site.

The pages of a host are merged into one tree of elements, in which a node is a
path of tags and classes. A node whose layout and content hardly change from
page to page, measured by their entropy, is part of the site's frame, and the
pages lose that branch. What markup itself declares to be a menu, an advert, a
form and so on goes in any case, since its text may well change with each page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm.storage import stored

#: A branch is judged on hosts with at least this many different pages that have it.
LEAST_PAGES = 8
#: Branches of lower importance, from 0 (always the same) to 1 (never the same), are removed.
IMPORTANCE = 0.2
#: How much of the importance is that of the content; the rest is that of the layout.
CONTENT_SHARE = 0.9

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that hold a page's frame.
_FRAME = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu", "header"}
#: Words that say the same in any name of a class or role, or of a container's id.
_FRAME_WORDS = {
    "ad", "ads", "adsbygoogle", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "contentinfo", "disqus",
    "footer", "nav", "navbar", "newsletter", "pagination", "sidebar", "sponsored",
}
#: Words that say so only if the rest of the name is about layout: "search-box", but not "search-results".
_FRAME_TOPICS = {
    "banner", "comment", "comments", "consent", "cookie", "cookies", "login", "menu", "modal", "navigation", "notice", "popup",
    "promo", "related", "search", "share", "social", "sponsor", "subscribe", "toolbar", "widget",
}
_LAYOUT_WORDS = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form",
    "global", "group", "header", "icons", "inner", "item", "items", "left", "link", "links", "list", "main", "open", "overlay",
    "page", "panel", "post", "posts", "right", "section", "site", "stories", "thread", "title", "top", "wrap", "wrapper",
}
#: Ids of reader comments. Other ids inside an article are anchors of its own sections.
_COMMENT_IDS = {"comments", "disqus_thread", "respond"}
_EMPTY = {"area", "br", "embed", "img", "input", "link", "meta", "source", "track", "wbr"}
_ARTICLE = {"article", "main"}
_CONTAINERS = {"body", "div", "section", "ul", "ol", "dl", "table", "blockquote", "figure", "details", "center"} | _ARTICLE
_BLOCKS = _CONTAINERS | _FRAME | {
    "address", "dd", "dt", "fieldset", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "p", "pre",
    "summary", "td", "th", "tr", "caption", "html",
}


def _names(attributes: str) -> dict[str, list[str]]:
    """The names in `class`, `id` and `role`; of a repeated attribute, the first counts."""
    names: dict[str, list[str]] = {}
    for key, *values in _NAMED.findall(attributes):
        names.setdefault(key.lower(), "".join(values).split())
    return names


def _names_frame(tag: str, names: dict[str, list[str]], in_article: bool) -> bool:
    """Whether an element's names say that it belongs to a page's frame."""
    said = [*names.get("class", []), *names.get("role", [])]
    if tag in _CONTAINERS:
        said += [x for x in names.get("id", []) if not in_article or x.lower() in _COMMENT_IDS]
    for name in said:
        words = {x for x in re.split(r"[^a-z]+", name.lower()) if x}
        topics = words & _FRAME_TOPICS
        if words & _FRAME_WORDS or name.lower() in _COMMENT_IDS or topics and words <= _FRAME_TOPICS | _LAYOUT_WORDS:
            return True
    return False


def page_branches(page: str) -> list[tuple[str, str, bool, str]]:
    """Path, layout, whether it is an article, and text of each branch with text, in page order.

    Blocks of a text are joined by two line breaks. An open element ends with
    the container around it, and an element without an end goes on to the
    page's.
    """
    stack: list[tuple[str, str, bool, int]] = []  # tag, its name in the path, whether it is frame, number
    branches: list[list] = []
    pieces: list[str] = []
    block = "text"
    elements = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not (stack and stack[-1][2]):
            article = next((x for x in stack if x[0] in _ARTICLE), None)
            holder = article or (stack[-1] if stack else ("", "", False, 0))
            if not branches or branches[-1][0] != holder[3]:
                upto = stack.index(holder) + 1 if holder in stack else 0
                branches.append([holder[3], "/".join(x[1] for x in stack[:upto]), article is not None, [], []])
            branches[-1][3].append(block)
            branches[-1][4].append(text)

    at = 0
    for match in _TAG.finditer(page):
        pieces.append(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            pieces.append(" " if match[1] else "")
            continue
        if tag == "br":
            pieces.append(" ")
        closing, inline = bool(match[2]), tag not in _BLOCKS
        if inline and (tag in _EMPTY or not any(x[0] == tag for x in stack) if closing else tag in _EMPTY or "=" not in match[4]):
            continue
        names = {} if closing else _names(match[4])
        in_article = any(x[0] in _ARTICLE for x in stack)
        within = bool(stack) and stack[-1][2]
        frame = tag in _FRAME and not (tag == "header" and in_article)
        frame = frame or tag not in ("body", "html") and _names_frame(tag, names, in_article)
        if inline and not frame and not closing:
            if within:
                stack.append((tag, tag, True, stack[-1][3]))  # so that its end does not close the frame
            continue
        end_block()
        block = "text" if closing else tag
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag in _CONTAINERS or frame:
            elements += 1
            name = ".".join([tag, *sorted(names.get("class", []))])
            if tag == "body":
                stack.clear()  # an unfinished head ends here
                within = False
            stack.append((tag, name, within or frame, elements))
    pieces.append(page[at:])
    end_block()
    return [(path, " ".join(tags), article, "\n\n".join(texts)) for _, path, article, tags, texts in branches]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    branch = pa.struct([("path", pa.string()), ("layout", pa.string()), ("article", pa.bool_()), ("text", pa.string())])
    names = ["page_id", "url", "branches"]
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            rows = [
                [dict(zip(("path", "layout", "article", "text"), x, strict=True)) for x in page_branches(page or "")]
                for page in part.column(2).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, pa.list_(branch))], names)


def frame_branches(pages: DataFrame, least_pages: int = LEAST_PAGES, importance: float = IMPORTANCE) -> DataFrame:
    """`host` and `path` of the branches that hardly change over the pages of a host.

    `pages` has `host` and `branches`. The entropy of a branch's versions, in
    units of its pages' number, is 0 if all are equal and 1 if all differ.
    Copies of a page count once, or their content would look like a frame.
    """
    hashed = lambda b: F.struct(b["path"].alias("path"), F.xxhash64(b["layout"]).alias("layout"), F.xxhash64(b["text"]).alias("text"))
    different = pages.where("host <> ''").select("host", F.transform("branches", hashed).alias("branches")).distinct()
    each = different.select("host", F.explode("branches").alias("b"))
    paths = F.array_distinct(F.transform("branches", lambda b: b["path"]))
    judged = different.select("host", F.explode(paths).alias("path")).groupBy("host", "path").count().where(F.col("count") >= least_pages)
    versions = lambda column: (
        each.groupBy("host", "b.path", F.col(column).alias("version")).agg(F.count("*").alias("n"))
        .groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"))
        .where(F.col("pages") >= least_pages)
        .select("host", "path", (1 - F.col("same") / (F.col("pages") * F.log("pages"))).alias("entropy"))
    )
    content, layout = versions("b.text"), versions("b.layout").withColumnRenamed("entropy", "layout_entropy")
    whole = CONTENT_SHARE * F.col("entropy") + (1 - CONTENT_SHARE) * F.col("layout_entropy")
    common = content.join(layout, ["host", "path"]).where(whole < importance)
    return common.join(judged, ["host", "path"], "left_semi").select("host", "path")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: `page_id`, `url` and `text`.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by two line breaks. An article element is
    content even where copies make it look like part of a site's frame. A null
    page gives an empty text; a page without a host is not compared with
    others. Rows that repeat an id are kept each.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    parsed = stored(
        rows.mapInArrow(
            _parsed,
            "page_id long, url string, "
            "branches array<struct<path: string, layout: string, article: boolean, text: string>>",
        )
        .withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][^:/]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit("")))
        .withColumn("open", F.exists("branches", lambda b: ~b["article"])),
        "branches",
    )
    frame = frame_branches(parsed).groupBy("host").agg(F.collect_list("path").alias("frame"))
    joined = lambda kept: F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    sure = parsed.where("NOT open").select("page_id", "url", joined("branches").alias("text"))
    kept = F.filter("branches", lambda b: b["article"] | F.col("frame").isNull() | ~F.array_contains("frame", b["path"]))
    judged = parsed.where("open").join(frame, "host", "left").select("page_id", "url", joined(kept).alias("text"))
    return sure.union(judged)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of the table `pages`, with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
