"""Main text of web pages with a site style tree.

The pages of one host are merged into a style tree: its nodes are element paths (tag and
class names), and each node gathers, over all pages, how its children are laid out and
which texts it holds. What differs from page to page is content; what is the same
everywhere is part of the site's frame. The measure is entropy: with a feature found in n
of the m pages that have the node,

    importance = 1 - sum(n * ln n) / (sum(n) * ln m)

summed over the features of the node and everything below it: 0 if all pages agree, 1 if no
two do. A branch is removed if it and everything below it are far less important than the
page's best node.

Menus and adverts that differ from page to page look like content to the tree. There, tag and
class names help: a branch named like a part of the frame goes too, unless the branches so
named hold most of the page's important text, links aside. Layouts often name an article's wrapper after
the sidebar or widget in it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from leadlake.llm.storage import store

#: A branch goes if nothing in it reaches this share of the importance of the page's best node.
LEAST_SHARE = 0.5
#: With fewer pages that have a node, agreement between them says nothing.
LEAST_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that run within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that speak for a part of the frame. A header inside an article holds its title and does not.
FRAME_TAGS = frozenset("aside button dialog footer form head header menu nav select".split())
#: Words in class, id or role that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promotion related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split())
LANDMARKS = frozenset(["article", "main"])
_LANDMARK = re.compile(r"/(?:article|main)(?=[./]|\Z)")
#: What an opening tag closes, besides an open paragraph: the previous sibling of its kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """A text, its element's path, how much of it is not links, and the frame words around it, numbered from the outside in."""

    path: str
    text: str
    letters: int
    frames: frozenset[tuple[str, int]]


class _Element(NamedTuple):
    tag: str
    path: str
    frames: frozenset[tuple[str, int]]
    landmark: bool


def _names(attributes: str) -> list[str]:
    return [name.lower() for found in _NAMES.findall(attributes) for name in "".join(found).split()] if "=" in attributes else []


def _frame_words(names: list[str]) -> set[str]:
    """The frame words in names, as in ``site-footer``; ``has-sidebar`` only tells of another element."""
    parts = [re.split(r"[^a-z]+", name) for name in names]
    return {word for words in parts if words[0] not in ("has", "with", "no", "without") for word in words if word in FRAME_NAMES}


def parse(html: str) -> tuple[list[Block], dict[str, list[str]]]:
    """The text blocks of a page in order, and the child elements met under each element path."""
    blocks: list[Block] = []
    layout: dict[str, list[str]] = defaultdict(list)
    stack = [_Element("", "", frozenset(), False)]
    pending: list[str] = []
    in_link, linked = False, 0

    def close_block() -> None:
        nonlocal in_link, linked
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append(Block(stack[-1].path, text, max(len(text) - linked, 0), stack[-1].frames))
        in_link, linked = False, 0

    position = 0
    for token in _TOKEN.finditer(html):
        pending.append(html[position:token.start()])
        linked += in_link * len(pending[-1])
        position = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        names = _names(token["attributes"]) if not token["end"] else []
        if tag in INLINE and not (tag == "span" and _frame_words(names)) and not (token["end"] and stack[-1].tag == tag):
            if tag == "br":
                pending.append(" ")
            elif tag == "a":
                in_link = not token["end"] and "href" in token["attributes"].lower()
            continue
        close_block()
        if token["end"]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag), None)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            if stack[-1].tag == "p" or stack[-1].tag in SIBLINGS.get(tag, ()):
                stack.pop()
            above = stack[-1]
            label = ".".join([tag, *sorted({re.sub(r"\d+", "", n) for n in names} - {""})])
            layout[above.path].append(label)
            landmark = above.landmark or tag in LANDMARKS
            words = set() if tag in LANDMARKS or tag in ("html", "body") else _frame_words(names) | ({f"<{tag}>"} if tag in FRAME_TAGS else set())
            if above.landmark:
                words -= {"header", "<header>"}
            frames = above.frames
            if words:
                depths = dict(sorted(frames))
                frames = frames | {(word, depths.get(word, 0) + 1) for word in words}
            stack.append(_Element(tag, f"{above.path}/{label}", frames, landmark))
    pending.append(html[position:])
    close_block()
    return blocks, layout


def _branches(path: str) -> list[str]:
    """The path's elements from the top down."""
    labels = path.split("/")
    return ["/".join(labels[:depth]) for depth in range(1, len(labels) + 1)]


def _whole(branches: list[str]) -> str:
    """The branch that stays or goes with a block: the article or main element around it, or else its own element."""
    return next((b for b in branches if b.rpartition("/")[2].partition(".")[0] in LANDMARKS), branches[-1])


def _is_title(block: Block, importance: dict[str, float], least: float) -> bool:
    """Whether it is a main heading that differs from page to page: the page's own title, also in a header."""
    return block.path.rpartition("/")[2].partition(".")[0] == "h1" and importance.get(block.path, 0.0) >= max(least, LEAST_SHARE)


def main_text(html: str | None, importance: dict[str, float]) -> str:
    """The page's kept blocks, joined by an empty line; ``importance`` holds its site's nodes.

    A node that is missing there stays, and sets no standard for the others.
    """
    blocks = [(block, _branches(block.path)) for block in parse(html or "")[0]]
    # The most important node at or below each branch: menus in the same body must not take an article with them.
    most: dict[str, float] = {}
    for branches in {block.path: branches for block, branches in blocks}.values():
        below = 0.0
        for branch in reversed(branches):
            below = max(below, importance.get(branch, 1.0))
            most[branch] = max(most.get(branch, 0.0), below)
    least = LEAST_SHARE * max((importance.get(branch, 0.0) for branch in most), default=0.0)
    kept = [block for block, branches in blocks if most[_whole(branches)] >= least]
    total, letters = sum(block.letters for block in kept), Counter()
    for block in kept:
        letters.update(dict.fromkeys(block.frames, block.letters))
    # Elements of one word and depth count together, as an article may be spread over many widgets.
    # Beside an article of its own, a page's footer or menu element is never the article, however short that is.
    marked = any(not block.frames and _LANDMARK.search(block.path) for block in kept)
    frames = {(word, depth) for (word, depth), n in letters.items() if 2 * n <= total or marked and word.startswith("<")}
    return "\n\n".join(block.text for block in kept if frames.isdisjoint(block.frames) or _is_title(block, importance, least))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many pages of a batch have each feature: a node's children (``laid_out``) or one of its texts."""
    for batch in batches:
        pages: Counter = Counter()
        for site, html in zip(batch["site"], batch["html"]):
            blocks, layout = parse(html or "")
            found = {(b.path, False, xxhash.xxh3_64_intdigest(b.text)) for b in blocks}
            found |= {(path, True, xxhash.xxh3_64_intdigest("/".join(children))) for path, children in layout.items()}
            # Nodes without children have a layout too, so that every page counts once.
            found |= {(path, True, 0) for path in {b.path for b in blocks} - layout.keys()}
            pages.update((site, *feature) for feature in found)
        if pages:
            rows = pd.DataFrame(list(pages), columns=["site", "path", "laid_out", "feature"])
            rows["feature"] = rows["feature"].to_numpy(dtype="uint64").view("int64")
            rows["pages"] = list(pages.values())
            yield rows


def site_style_tree(pages: DataFrame) -> DataFrame:
    """The nodes of each site's style tree: a row per ``site`` with ``nodes``, a map from path to importance.

    ``pages`` has ``site`` and ``html``. Nodes that fewer than five pages have are left out.
    """
    features = (pages.select("site", "html").mapInPandas(_features, "site string, path string, laid_out boolean, feature bigint, pages bigint")
                .groupBy("site", "path", "laid_out", "feature").agg(F.sum("pages").alias("n")))
    own = features.groupBy("site", "path").agg(F.sum(F.col("n") * F.log("n")).alias("agreed"), F.sum("n").alias("total"),
                                               F.sum(F.when(F.col("laid_out"), F.col("n"))).alias("pages"))
    labels = F.split("path", "/")
    depth = F.explode(F.sequence(F.lit(1), F.size(labels))).alias("depth")
    branches = (own.select("site", "path", "agreed", "total", "pages", depth)
                .withColumn("branch", F.array_join(F.slice(labels, F.lit(1), F.col("depth")), "/"))
                .groupBy("site", "branch").agg(F.sum("agreed").alias("agreed"), F.sum("total").alias("total"),
                                               F.max(F.when(F.col("branch") == F.col("path"), F.col("pages"))).alias("pages"))
                .where(F.col("pages") >= LEAST_PAGES))
    importance = 1 - F.col("agreed") / (F.col("total") * F.log("pages"))
    return (branches.groupBy("site").agg(F.collect_list(F.struct("branch", importance.alias("importance"))).alias("nodes"))
            .select("site", F.map_from_entries("nodes").alias("nodes")))


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series, nodes: pd.Series) -> pd.Series:
    return pd.Series([main_text(h, n or {}) for h, n in zip(html, nodes)], dtype=object)


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages``' columns in a struct ``page``, with the page's main ``text``.

    Pages of one host (lower case) are one site, as are all pages whose url has none or is
    null. A null or empty html gives an empty text. Every page is read on its own whole
    html; repeated rows stay; an empty table gives an empty result.
    """
    site = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.struct("*").alias("page"), site.alias("site"), F.col(html_column).alias("html"))
    # Read back from files, so that the planner broadcasts the trees only if they are small.
    trees = store(site_style_tree(rows), "style-trees")
    return rows.join(trees, "site", "left").select("page", _main_texts("html", "nodes").alias("text"))
