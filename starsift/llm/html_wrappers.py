"""Main text of web pages by wrappers inferred for each host.

A page is read as a tree of containers with text slots.  Neighbours that look alike fold
into one repeated group.  The trees of a host are then aligned one after the other: what
both have is merged, and what only one has becomes optional.  The result is a wrapper, a
regular expression without alternatives that all pages of the host match.

The wrapper's containers are judged over all pages of the host.  One whose whole text is the
same on all pages that have it is template, not a slot, and is left out; headings don't count,
so a container that has text of its own below a heading that all pages share stays whole.
Menus, headers, footers, sidebars, notices, adverts, forms and comments are known by their tags
and names; but names don't count against a container that holds most of a page's unlinked
text.  If a page marks its articles, only those count.  On other pages, slots made mostly of
links are menus.  A page of which nothing would remain keeps all its main text.

Distinct trees, not pages, are what a host's wrapper is made from, and they are first merged
in up to ``SHARES`` parallel parts; so a host with very many pages needs no large task.

Defined results: null html gives an empty text.  Pages without a host share one wrapper.
White space in a block becomes one blank; blocks without text leave no line.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.llm.batches import replace_column
from starsift.llm.tables import stored
from starsift.sources.tables import read_table

# Elements that group text; all others only style it or break it into blocks.
CONTAINERS = {"body", "article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl",
              "table", "figure", "details", "dialog"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = CONTAINERS | HEADINGS | {"p", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote",
                       "hr", "figcaption", "caption", "summary", "address", "head", "title"}
UNREAD = {"title", "script", "style", "noscript", "template", "svg", "head", "textarea", "select", "button", "iframe"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "dialog"}
NEVER_BOILERPLATE = {"body", "article", "main"}  # whatever their names say
BOILERPLATE_NAMES = re.compile(
    r"(^|[^a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|footer|side-?bar|cookies?"
    r"|consent|notice|popup|modal|newsletter|subscribe|comments?|replies|disqus|share|social|related|login|search)"
    r"($|[^a-z])", re.I)
ARTICLE = re.compile(r"(^|/)(article|main)(\.|/|$)")
DEEPEST = 60  # containers inside each other; deeper ones count as part of the last
SHARES = 32

# A comment, the start of a tag, another mark, or text.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[!?/][^>]*>|([^<]+|<)", re.S)
# The rest of a tag, in which a quoted ">" doesn't end it.
_TAG_END = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_NEXT_END = re.compile("([^>]*+)>")
_NAME = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Ids made of other words may be those of a single page.
LAYOUT_WORDS = {"article", "body", "bottom", "center", "col", "column", "container", "content", "entry", "inner", "layout",
                "left", "main", "middle", "outer", "page", "post", "posts", "primary", "right", "secondary", "section",
                "site", "story", "text", "top", "widget", "wrap", "wrapper"}
TOPIC = re.compile(r"(tag|category|author|term|topic|series)-.")  # classes that say what a page is about
SEVERAL = 3  # pages with the same text; two may be copies of each other

Tree = list  # [name, repeated, optional, children]; text slots are named "#"


class Block(NamedTuple):
    """A block of text with the path of its containers and its number of characters in links."""

    path: str
    text: str
    linked: int
    heading: bool


def container_name(tag: str, attributes: str) -> str:
    """The tag with its classes, id and role, without what differs from page to page."""
    names = []
    for kind, *values in _NAME.findall(attributes):
        for name in "".join(values).lower().split():
            name = re.sub(r"[_-]*\d[\d_-]*", "-", name).strip("-_")
            words = re.findall(r"[^\W_]+", name)
            if kind.lower() == "id" and not all(w in LAYOUT_WORDS or BOILERPLATE_NAMES.search(w) for w in words):
                continue
            if name and not TOPIC.match(name):
                names.append(name)
    return ".".join([tag, *dict.fromkeys(names)]).replace("/", "_")


def read_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order."""
    html, at, out = html or "", 0, []
    path: list[str] = []
    parts: list[str] = []
    linked, in_link, in_heading = 0, False, False
    opened: Counter = Counter()  # containers in the path, by tag
    unclosed: set[str] = set()  # unread elements without a closing tag in the rest of the page
    tag_end = _TAG_END

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Block("/".join(path[:DEEPEST]), text, linked, in_heading))
        parts.clear()
        linked = 0

    # Behind the last ">" there are no tags, so every search for the end of one succeeds.
    tagged = html.rfind(">") + 1
    while at < len(html):
        match = _TOKEN.match(html, at, tagged) if at < tagged else None
        closing, tag, text = match.groups() if match else (None, None, html[at:])
        at = match.end() if match else len(html)
        if text is not None:
            parts.append(text)
            linked += len(text) * in_link
            continue
        if tag is None:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                break
            continue
        end = tag_end.match(html, at)
        if not end:
            # A quote that is never closed would take in the rest of the page, so quotes no longer count.
            tag_end = _NEXT_END
            end = tag_end.match(html, at)
        attributes, at, tag = end[1], end.end(), tag.lower()
        if tag in UNREAD and not closing:
            end = None if tag in unclosed else re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                break
            else:
                unclosed.add(tag)
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        in_heading = tag in HEADINGS and not closing
        if tag in CONTAINERS:
            if not closing:
                path.append(container_name(tag, attributes))
                opened[tag] += 1
            elif opened[tag]:
                last = None
                while last != tag:
                    last = path.pop().split(".")[0]
                    opened[last] -= 1
    end_block()
    return out


def _align(a: list[Tree], b: list[Tree]) -> list[Tree]:
    """Merge two lists of trees: common names pair up, the others become optional."""
    out = []
    for same, i, j, k, m in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], False).get_opcodes():
        if same == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2], _align(x[3], y[3])] for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [[x[0], x[1], True, x[3]] for x in a[i:j] + b[k:m]]
    return _fold(out)


def _fold(trees: list[Tree]) -> list[Tree]:
    """Merge neighbours of one name into a repeated group."""
    out: list[Tree] = []
    for x in trees:
        if out and out[-1][0] == x[0]:
            last = out.pop()
            x = [x[0], True, last[2] and x[2], _align(last[3], x[3])]
        out.append(x)
    return out


def shape(paths: list[str]) -> list[Tree]:
    """The folded tree of a page, from the paths of its text blocks."""
    top: list[Tree] = []
    for path in paths:
        here = top
        for name in [*filter(None, path.split("/")), "#"]:
            if not here or here[-1][0] != name:
                here.append([name, False, False, []])
            elif name == "#":
                here[-1][1] = True
            here = here[-1][3]
    return _fold(top)


def merge_shapes(shapes: list[str]) -> str:
    """The wrapper that all given trees match."""
    first, *rest = sorted(shapes, key=lambda s: (-len(s), s))
    wrapper = json.loads(first)
    for other in rest:
        wrapper = _align(wrapper, json.loads(other))
    return json.dumps(wrapper)


def containers(path: str) -> Iterator[str]:
    """The paths of all containers around a block, from the outermost in."""
    return accumulate(path.split("/"), "{}/{}".format)


def slots(wrapper: list[Tree], above: str = "") -> set[str]:
    """The paths of a wrapper's text slots."""
    out = set()
    for name, _, _, inside in wrapper:
        out |= {above} if name == "#" else slots(inside, f"{above}/{name}" if above else name)
    return out


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of a page outside its menus, headers and the like; of its articles only, if it marks any."""
    unlinked: Counter = Counter()
    for block in blocks:
        unlinked[block.path] += max(len(block.text) - block.linked, 0)
    held: Counter = Counter()
    for path, chars in unlinked.items():
        for above in containers(path):
            held[above] += chars
    most = sum(unlinked.values()) / 2

    def is_boilerplate(path: str) -> bool:
        for above in containers(path):
            tag, _, names = above.rpartition("/")[2].partition(".")
            if tag in BOILERPLATE_TAGS:
                return True
            if tag not in NEVER_BOILERPLATE and held[above] <= most and BOILERPLATE_NAMES.search(names):
                return True
        return False

    kept = {path for path in unlinked if not is_boilerplate(path)}
    kept = {path for path in kept if ARTICLE.search(path)} or kept
    return [block for block in blocks if block.path in kept]


def content_slots(wrapper: str, seen: pd.DataFrame) -> list[str]:
    """The slots that hold main text; ``seen`` has the containers of all pages' main blocks."""
    template = set(seen["path"][(seen["lowest"] == seen["highest"]) & (seen["pages"] >= SEVERAL)])
    seen = seen[seen["path"].isin(slots(json.loads(wrapper)))]
    seen = seen[seen["path"].map(lambda p: template.isdisjoint(containers(p))).astype(bool)]
    marked = seen["path"].map(lambda p: bool(ARTICLE.search(p))).astype(bool)
    return sorted(seen["path"][marked | (2 * seen["linked"] < seen["chars"])])


def host_of(url: Column) -> Column:
    """The host in a URL, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


PAGE = [T.StructField("shape", T.StringType()),
        T.StructField("seen", T.ArrayType(T.StructType([
            T.StructField("path", T.StringType()), T.StructField("chars", T.LongType()),
            T.StructField("linked", T.LongType()), T.StructField("text", T.LongType())])))]


def _describe(pages: list[str | None]) -> list[pa.Array]:
    """Each page's tree, and what its containers hold: characters of their own, and a digest of all text inside."""
    shapes, seen = [], []
    for html in pages:
        blocks, held = read_blocks(html), {}
        for path, text, linked, heading in main_blocks(blocks):
            data = f"{text}\n".encode("utf-8", "replace")
            for above in containers(path):
                inside = held.setdefault(above, [0, 0, None])
                if not heading:
                    inside[2] = inside[2] or xxhash.xxh64()
                    inside[2].update(data)
            held[path][0] += len(text)
            held[path][1] += linked
        shapes.append(json.dumps(shape([b.path for b in blocks])))
        seen.append([{"path": p, "chars": c, "linked": n, "text": h and h.intdigest() >> 1} for p, (c, n, h) in held.items()])
    kind = pa.list_(pa.struct([("path", pa.string()), ("chars", pa.int64()), ("linked", pa.int64()), ("text", pa.int64())]))
    return [pa.array(shapes, pa.string()), pa.array(seen, kind)]


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, wrapper, content`` from all pages: the wrapper, and its slots that hold main text."""
    read = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    described = stored(replace_column(read, "html", PAGE, _describe), "page-shapes")
    parts = (described.select("host", "shape").distinct()
             .groupBy("host", F.pmod(F.xxhash64("shape"), F.lit(SHARES)).alias("share"))
             .applyInPandas(lambda key, x: pd.DataFrame({"host": [key[0]], "shape": [merge_shapes(list(x["shape"]))]}),
                            "host string, shape string"))
    # Copies of a page count once, so that their text isn't taken for the host's.
    held = described.select("host", "seen").distinct().select("host", F.explode("seen").alias("s"))
    seen = (held.groupBy("host", "s.path")
            .agg(F.count("*").alias("pages"), F.sum("s.chars").alias("chars"), F.sum("s.linked").alias("linked"),
                 F.min("s.text").alias("lowest"), F.max("s.text").alias("highest")))

    def wrap(key: tuple, shapes: pd.DataFrame, slots_seen: pd.DataFrame) -> pd.DataFrame:
        wrapper = merge_shapes(list(shapes["shape"]))
        return pd.DataFrame({"host": [key[0]], "wrapper": [wrapper], "content": [content_slots(wrapper, slots_seen)]})

    wrappers = (parts.groupBy("host").cogroup(seen.groupBy("host"))
                .applyInPandas(wrap, "host string, wrapper string, content array<string>"))
    return stored(wrappers, "page-wrappers")


def main_text(html: str | None, content: list[str]) -> str:
    """The text in the slots ``content``, or all main text if none is there."""
    found, wanted = main_blocks(read_blocks(html)), set(content)
    return "\n".join(b.text for b in [b for b in found if b.path in wanted] or found)


def extract_text(pages: DataFrame, wrappers: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` in place of the html."""
    def convert(found: list[dict]) -> list[pa.Array]:
        return [pa.array([main_text(x["html"], x["content"]) for x in found], pa.string())]

    joined = pages.withColumn("_host", host_of(F.col(url_col))).join(
        wrappers.select(F.col("host").alias("_host"), F.col("content").alias("_content")), "_host", "left")
    packed = joined.withColumn("_page", F.struct(F.col(html_col).alias("html"), F.coalesce(
        "_content", F.array().cast("array<string>")).alias("content"))).drop("_host", "_content", html_col)
    return replace_column(packed, "_page", [T.StructField("text", T.StringType())], convert)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    pages = pages.select("page_id", "url", "html")
    return extract_text(pages, infer_wrappers(pages)).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return main_texts(read_table(spark, data_dir, "pages"))
