"""Main text of web pages by composite text density.

Every node of a page has a density: characters per tag, lowered by the share of its
text that stands in links.  Running text is dense and sits in sibling nodes, so the
node whose children's densities have the largest sum is the main text.  Denser
neighbours on its path to the body belong to it too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plinth.sources.tables import read_table

# Elements that never hold main text.
SKIPPED = set("""aside audio base button canvas datalist dialog fieldset footer form iframe input label map menu meta nav
    noscript object optgroup option select style script svg template textarea title video""".split())
# Whole names in class, id or role that mark a part of the page that is not its article.
CHROME = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist cookie
    cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo
    related responses share sharing sidebar sitemap social sponsor sponsored subscribe toolbar widget widgets
    ad-banner ad-container ad-slot comment-body comment-form comment-list comment-respond comments-area comments-section cookie-banner
    cookie-consent cookie-notice footer-nav left-sidebar main-menu main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup
    page-footer post-navigation primary-menu related-articles related-posts right-sidebar share-buttons sidebar-left sidebar-right
    site-footer site-nav site-navigation social-links social-share top-nav widget-area""".split())
BLOCKS = set("""address article aside blockquote body br center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another of the same group, or an enclosing list or table, begins or ends.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "div", "section"}
# A block in which links hold this share of the text, in at least so many links, is a menu.
MENU_SHARE, MENU_LINKS = 0.7, 3

# Comments, elements whose content is no markup, declarations, and tags: slash, name, attributes, end.
_OTHER = (r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"
          r"|<(/?)([a-zA-Z][^\s/>]*+)")
_MARKUP = re.compile(_OTHER + r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>?)", re.S | re.I)
_UNQUOTED = re.compile(_OTHER + r"([^>]*+)(>?)", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
_SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None = None
    parts: list[Node | str] = field(default_factory=list)
    depth: int = 0
    inside_article: bool = False
    # Open elements around this one, itself included, that may end without an end tag, by name.
    open_ended: dict[str, Node] = field(default_factory=dict)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    is_block: bool = True  # or holds blocks; others are part of a line
    density: float = 0.0
    total: float = 0.0


def _is_chrome(attributes: str) -> bool:
    """Whether a class, id or role is known not to be the article; numbers at its end don't count."""
    return any(name.rstrip("-_0123456789") in CHROME for found in _MARKS.findall(attributes) for name in "".join(found).lower().split())


def _markup(html: str) -> Iterator[re.Match]:
    """All markup in page order, in one pass.

    Where a quoted value runs to the end of the page, quotes are not trusted from
    there on and a tag ends at the next >.  What follows the last > is text.
    """
    at = 0
    for pattern in (_MARKUP, _UNQUOTED):
        for m in pattern.finditer(html, at):
            if m[5] == "":
                at = m.start()
                break
            yield m
        else:
            return


def _article_holders(markup: list[re.Match]) -> set[int]:
    """Where the elements begin that hold a main element or an article.

    Articles inside another one, or marked as comments and the like, don't count.
    """
    holders: set[int] = set()
    passed: set[int] = set()
    around: list[tuple[str, int]] = []
    depth: Counter[str] = Counter()
    for m in markup:
        tag = (m[3] or "").lower()
        if m[2]:
            while depth[tag]:
                closed = around.pop()[0]
                depth[closed] -= 1
                if closed == tag:
                    break
        elif tag and tag not in VOID and not m[4].endswith("/"):
            if tag == "main" or (tag == "article" and not depth[tag] and not _is_chrome(m[4])):
                for name, start in reversed(around):
                    if start in passed:
                        break
                    passed.add(start)
                    if name != "p":  # it ended where the article began
                        holders.add(start)
            around.append((tag, m.start()))
            depth[tag] += 1
    return holders


def _open(tag: str, parent: Node) -> Node:
    """A new element at the end of ``parent``."""
    child = Node(tag, parent, depth=parent.depth + 1, inside_article=parent.inside_article or tag in ("article", "main"))
    if tag == "p" or tag in SELF_CLOSING:
        child.open_ended = {**parent.open_ended, tag: child}
    elif tag not in SCOPES:
        child.open_ended = parent.open_ended
    parent.parts.append(child)
    return child


def parse(html: str) -> Node:
    """The page as a tree, without the parts that never hold main text.

    The time grows with the length of the page, however its elements are nested.
    """
    root = node = Node("body")
    depth: Counter[str] = Counter()  # open elements by name

    def leave(last: Node) -> Node:
        """End all open elements up to and with ``last``; returns the one around it."""
        above = node
        while above is not last.parent:
            depth[above.tag] -= 1
            above = above.parent
        return above

    skipped: list[str] = []
    at = 0
    markup = list(_markup(html))
    holders = _article_holders(markup) if _ARTICLE.search(html) else set()
    for m in markup:
        if m.start() > at and not skipped:
            node.parts.append(unescape(html[at:m.start()]))
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if skipped in (["p"], ["li"]) and tag in BLOCKS - {"br"} and (m[2] or tag == skipped[0] or skipped == ["p"]):
            skipped.clear()  # their end tags may be missing
            if m[2] and tag in ("p", "li"):
                continue
        if skipped:
            if tag == skipped[-1] and m[2]:
                skipped.pop()
            elif tag == skipped[-1] and not m[4].endswith("/"):
                skipped.append(tag)
            continue
        if m[2]:
            if depth[tag]:
                last = node
                while last.tag != tag:
                    last = last.parent
                node = leave(last)
            continue
        if tag in ("html", "head", "body"):  # their tags may be missing, and what shows in a head is body text
            continue
        chrome = tag in SKIPPED or (tag not in ("article", "main") and _is_chrome(m[4])) or (tag == "header" and not node.inside_article)
        if chrome and (tag in SKIPPED - {"form"} or m.start() not in holders):
            if tag not in VOID and not m[4].endswith("/"):
                skipped.append(tag)
            continue
        if tag in BLOCKS and tag != "br" and "p" in node.open_ended:  # a paragraph ends where a block begins
            node = leave(node.open_ended["p"])
        ended = [node.open_ended[x] for x in SELF_CLOSING.get(tag, ()) if x in node.open_ended]
        if ended:
            node = leave(max(ended, key=lambda x: x.depth))
        child = _open(tag, node)
        if tag not in VOID:
            node = child
            depth[tag] += 1
    if at < len(html) and not skipped:
        node.parts.append(unescape(html[at:]))
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes, each before its children."""
    out, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        out.append(node)
        open_nodes.extend(x for x in reversed(node.parts) if isinstance(x, Node))
    return out


def measure(root: Node) -> list[Node]:
    """Set densities and their sums on all nodes; menus are emptied first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.is_block = node.tag in BLOCKS - {"br"} or any(isinstance(x, Node) and x.is_block for x in node.parts)
        for x in node.parts:
            if isinstance(x, str):
                node.chars += len(_SPACE.sub("", x))
            else:
                node.chars, node.tags = node.chars + x.chars, node.tags + x.tags + 1
                node.link_chars, node.links = node.link_chars + x.link_chars, node.links + x.links
        if node.tag == "a":
            node.link_chars, node.links = node.chars, 1
        elif node.tag in BLOCKS and node.links >= MENU_LINKS and node.link_chars >= MENU_SHARE * node.chars and node is not root:
            node.parts, node.chars, node.tags, node.link_chars, node.links = [], 0, 0, 0, 0
    body_share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            links, plain = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + body_share * node.chars + math.e)
            node.density = node.chars / max(node.tags, 1) * math.log(node.chars / links * max(node.tags, 1) / max(node.links, 1) + 1) / base
        node.total = sum(x.density for x in node.parts if isinstance(x, Node) and x.is_block) or node.density
    return nodes


def main_text(html: str) -> str:
    """The blocks of the main text in page order, one per line; empty if there are none."""
    root = parse(html)
    best = max((x for x in measure(root) if x.is_block), key=lambda x: x.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    # The text of an article element is wanted whole, not only its densest part.
    whole = [i for i, x in enumerate(path) if x.tag in ("article", "main")]
    if whole:
        path = path[whole[-1]:]
        best = path[0]
    threshold = min((x.density for x in path[:-1]), default=0.0)
    kept = {id(best)}
    for node in path[1:]:
        kept.update(id(x) for x in node.parts if isinstance(x, Node) and x.chars and (x.density >= threshold or x.tag in HEADINGS))
    on_path = {id(x) for x in path}
    blocks, line = [], []

    def end_block() -> None:
        blocks.append(_SPACE.sub(" ", "".join(line)).strip())
        line.clear()

    todo: list[tuple[Node | str | None, bool]] = [(root, root is best)]
    while todo:
        part, inside = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if inside:
                line.append(part)
        elif inside or id(part) in kept or id(part) in on_path:
            inside = inside or (id(part) in kept and id(part) not in on_path) or part is best
            if part.tag in BLOCKS:
                end_block()
                todo.append((None, inside))
            todo.extend((x, inside) for x in reversed(part.parts))
    end_block()
    return "\n".join(x for x in blocks if x)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the main text of each page.

    Null and empty pages, and pages without text, give an empty text.  Broken
    markup is read as browsers mostly do: what is not a tag is text, and open
    elements end with their parents.  An existing column ``text`` is replaced.
    """
    names = [c for c in pages.columns if c not in (html, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [main_text(x.as_py() or "") for x in part.column(part.schema.get_field_index(html))]
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(c)) for c in names), pa.array(texts, pa.string())], [*names, "text"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name in names)
    return pages.select(*names, html).mapInArrow(extract, f"{fields}text string")


def html_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.selectExpr("page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars")
