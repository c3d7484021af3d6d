"""The main text of web pages, by wrapper induction over the pages of a host.

A page's block elements form an outline, in which siblings with one label are one node. The
outlines of a host are aligned by simple tree matching into one template tree. For every
template node the host's pages show how many different texts it holds and how much: nodes that
repeat their text belong to the template, nodes whose text varies are slots. The content is the
smallest container with most of the varying text and the title above it. All of its blocks are
kept, also headings that recur on every page; outside it, only varying slots count. Copies of a
page count once, so they don't make its texts look like the template's.
Parts that their element or class names as menus, headers, footers, sidebars, notices,
adverts, forms or comments of readers are never content, however much they vary.

Pages are reduced to counts before rows move, and a host's distinct outlines are merged in groups
first, so a host with very many pages is no burden: one task sees only the groups' templates.

White space inside a block becomes one space, blocks are joined by line feeds in page order.
Null and empty pages have an empty text; pages without a host share one wrapper. Repeated pages
come back as often as they occur. An unclosed script, style or comment runs to the page's end.
"""

from __future__ import annotations

import functools
import html as entities
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.common import stored

#: Elements without text for readers; their content is skipped.
HIDDEN = "script style noscript template iframe object svg annotation head title textarea select option canvas audio video"
#: Elements inside a line of text.
INLINE = (
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output "
    "progress q s samp small span strike strong sub sup time tt u var wbr br "
    "math semantics mfrac mi mn mo mover mroot mrow msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover"
)
#: Elements and class, id or role words of parts that aren't the article.
ASIDE_TAGS = "nav footer aside form button dialog menu"
ASIDE_WORDS = (
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer form gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted promotion recommended related reply replies respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets"
)
#: A header belongs to the article if it stands in it, or in another container with the title.
MAIN_TAGS = "article main"
#: Blocks of an article, never the container of a whole one.
BLOCK_TAGS = "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption details summary address"
TITLE_TAGS = "h1 h2"
#: Elements that hold the whole page.
PAGE_TAGS = ("", "html", "body")
#: From this share of different texts on, a part varies.
VARIES = 0.5
#: Groups in which a host's outlines are merged, before these groups' templates are.
MERGE_GROUPS = 32
#: Words that, at an end of a compound name, tell the state of what holds an aside.
STATE_WORDS = "has no with without hide show is open closed enabled disabled active visible hidden"
#: Words that page builders put into the names of every part.
BUILDER_WORDS = "widget widgets"

_HIDDEN, _INLINE, _ASIDE_TAGS, _ASIDE_WORDS, _MAIN, _BLOCKS, _TITLES, _STATES, _BUILDERS = (
    frozenset(x.split())
    for x in (HIDDEN, INLINE, ASIDE_TAGS, ASIDE_WORDS, MAIN_TAGS, BLOCK_TAGS, TITLE_TAGS, STATE_WORDS, BUILDER_WORDS)
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an element's start closes, if open in the same parent.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: The start of a comment, a declaration, or a tag with its attributes. A quotation mark without its
#: partner ends the match, which can happen once for either kind, so reading takes linear time.
_MARKUP = re.compile(r"""<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)""")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _label(tag: str, attributes: str) -> str:
    """Tag and names, without the digits that tell single items apart."""
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if "=" in attributes else ""
    return " ".join([tag, *re.findall(r"[a-z]+(?:[-_]+[a-z]+)*", names.lower())])


def parse(page: str | None) -> tuple[str, list[tuple[int, str]]]:
    """A page's outline and its text blocks, each with the outline node that holds it.

    The outline has a line for each node: its parent's number and its label.
    """
    page = page or ""
    nodes, numbers = [(-1, "")], {}
    stack, blocks, text, at, n = [("", 0)], [], [], 0, len(page)
    opened: Counter[str] = Counter()

    def end_block() -> None:
        joined = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((stack[-1][1], joined))

    while at < n:
        found = _MARKUP.search(page, at)
        if found is None:
            text.append(page[at:])
            break
        text.append(page[at : found.start()])
        comment = found[0] == "<!--"
        end = page.find("-->" if comment else ">", found.end())
        if end < 0:
            # An open comment hides what follows; an open tag is none.
            text.append("" if comment else page[found.start() :])
            break
        at, tag = end + (3 if comment else 1), (found[2] or "").lower()
        if not tag:
            continue
        attributes = page[found.start(3) : end]
        if tag in _HIDDEN:
            if not found[1] and not attributes.endswith("/"):
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = closing.end() if closing else n
        elif tag in _INLINE:
            if tag == "br":
                text.append(" ")
        else:
            end_block()
            if found[1]:
                if opened[tag]:
                    while (closed := stack.pop()[0]) != tag:
                        opened[closed] -= 1
                    opened[tag] -= 1
            else:
                if stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(tag, ()):
                    opened[stack.pop()[0]] -= 1
                key = (stack[-1][1], _label(tag, attributes))
                if key not in numbers:
                    numbers[key] = len(nodes)
                    nodes.append(key)
                if tag not in _VOID:
                    stack.append((tag, numbers[key]))
                    opened[tag] += 1
    end_block()
    return "\n".join(f"{parent} {label}" for parent, label in nodes[1:]), blocks


class Node:
    """A template node: pages' texts in it, how many differ, and the characters of these."""

    def __init__(self, label: str):
        self.label, self.children = label, []
        self.pages = self.texts = self.chars = 0

    @property
    def tag(self) -> str:
        return self.label.split(" ")[0]

    def varies(self) -> bool:
        return self.texts >= VARIES * self.pages


def walk(root: Node) -> list[Node]:
    """A tree's nodes, each before those in it."""
    found, open_ = [], [root]
    while open_:
        found.append(open_.pop())
        open_ += reversed(found[-1].children)
    return found


def measure(template: Node) -> None:
    """Set for every node what the nodes in it tell.

    `varying`: characters of varying text outside asides. `titled`: whether a title that varies
    stands in it. `container`: whether a whole article may stand in it, because most of its text is
    in blocks of their own; a table is one only if it lays out the page, with further blocks in its cells.
    """
    for node in reversed(walk(template)):
        aside = is_aside(node.label)
        node.varying = node.chars + sum(c.varying for c in node.children if not is_aside(c.label))
        title = node.tag in _TITLES and node.pages > 1 and node.varies()
        node.titled = not aside and (title or any(c.titled for c in node.children))
        holds = not aside and node.tag not in _BLOCKS and 2 * node.chars <= node.varying
        layout = node.tag not in ("table", "thead", "tbody", "tfoot", "tr") or any(c.container for c in node.children)
        node.container = holds and layout


def names_aside(name: str) -> bool:
    """Whether a class, id or role is that of an aside: one of its words, or a compound that starts or ends with one.

    Compounds that tell a state, like has-sidebar or comments-open, name the page around it.
    """
    words = re.split("[-_]+", name)
    if len(words) == 1:
        return name in _ASIDE_WORDS
    ends = {words[0], words[-1]}
    return not ends & _STATES and bool(ends & _ASIDE_WORDS - _BUILDERS)


@functools.lru_cache(maxsize=65536)
def is_aside(label: str) -> bool:
    tag, *names = label.split(" ")
    return tag in _ASIDE_TAGS or tag not in ("html", "body", *_MAIN) and any(map(names_aside, names))


def tree_of(outline: str) -> tuple[Node, list[Node]]:
    """The tree of an outline, and its nodes by number."""
    nodes = [Node("")]
    for line in filter(None, outline.split("\n")):
        parent, label = line.split(" ", 1)
        nodes.append(Node(label))
        nodes[int(parent)].children.append(nodes[-1])
    return nodes[0], nodes


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """The largest order-preserving matching of two trees' nodes, from equal roots down."""
    if a.label != b.label:
        return []
    alike = [(a, b)]
    for x, y in alike:  # grows as it is read
        alike += [(c, d) for c in x.children for d in y.children if c.label == d.label]
    sizes: dict[tuple[int, int], int] = {}
    chosen: dict[tuple[int, int], list[tuple[Node, Node]]] = {}
    for x, y in reversed(alike):
        best = [[0] * (len(y.children) + 1) for _ in range(len(x.children) + 1)]
        for i, c in enumerate(x.children, 1):
            for j, d in enumerate(y.children, 1):
                best[i][j] = max(best[i - 1][j - 1] + sizes.get((id(c), id(d)), 0), best[i - 1][j], best[i][j - 1])
        i, j, pairs = len(x.children), len(y.children), []
        while i and j:
            c, d = x.children[i - 1], y.children[j - 1]
            own = sizes.get((id(c), id(d)), 0)
            if own and best[i][j] == best[i - 1][j - 1] + own:
                pairs.append((c, d))
                i, j = i - 1, j - 1
            elif best[i][j] == best[i - 1][j]:
                i -= 1
            else:
                j -= 1
        sizes[id(x), id(y)], chosen[id(x), id(y)] = best[-1][-1] + 1, pairs
    found = [(a, b)]
    for x, y in found:
        found += chosen[id(x), id(y)]
    return found


def merge(template: Node, tree: Node) -> dict[int, Node]:
    """Align `tree` with the template and add what is new; template nodes by id(tree node)."""
    place = {id(b): a for a, b in match_trees(template, tree)}
    for node in walk(tree):
        for child in node.children:
            if id(child) not in place:
                place[id(child)] = Node(child.label)
                place[id(node)].children.append(place[id(child)])
    return place


def content_nodes(template: Node) -> set[int]:
    """The ids of template nodes whose text is content."""
    measure(template)
    root, most = template, template.varying / 2
    while root.tag != "article" and (inner := [c for c in root.children if c.container and c.varying > most]):
        beside = [c for c in root.children if c is not inner[0] and (c.tag != "header" or root.tag not in PAGE_TAGS)]
        if any(c.titled for c in beside):
            break
        root = inner[0]
    kept, open_ = set(), [(template, False, False)]
    while open_:
        node, within, article = open_.pop()
        own_header = article or within and root.tag not in PAGE_TAGS and node.titled
        if is_aside(node.label) or node.tag == "header" and not own_header:
            continue
        within, article = within or node is root, article or node.tag in _MAIN
        if within or node.varies():
            kept.add(id(node))
        open_ += [(child, within, article) for child in node.children]
    return kept


def merge_outlines(outlines: pd.DataFrame) -> tuple[Node, list[tuple[str, list[Node]]]]:
    """The template of all outlines, and for each outline the template nodes of its nodes.

    `outlines` has a row for each node with text: host, outline, node, pages, texts, chars.
    """
    template, placed = Node(""), []
    for outline, rows in outlines.groupby("outline", sort=True):
        tree, nodes = tree_of(outline)
        place = merge(template, tree)
        for row in rows.itertuples():
            node = place[id(nodes[row.node])]
            node.pages, node.texts, node.chars = node.pages + row.pages, node.texts + row.texts, node.chars + row.chars
        placed.append((outline, [place[id(n)] for n in nodes]))
    return template, placed


def outline_of(template: Node) -> tuple[str, list[Node]]:
    """A tree's outline, and its nodes by number."""
    nodes = walk(template)
    number = {id(node): k for k, node in enumerate(nodes)}
    parents = {id(child): number[id(node)] for node in nodes for child in node.children}
    return "\n".join(f"{parents[id(node)]} {node.label}" for node in nodes[1:]), nodes


def merge_group(outlines: pd.DataFrame) -> pd.DataFrame:
    """For each outline of a group, the template numbers of its nodes (places).

    The first row also has the template's outline and the counts of its nodes with text.
    """
    template, placed = merge_outlines(outlines)
    merged, nodes = outline_of(template)
    number = {id(node): k for k, node in enumerate(nodes)}
    counts = [[k, node.pages, node.texts, node.chars] for k, node in enumerate(nodes) if node.pages]
    rest = [None] * (len(placed) - 1)
    return pd.DataFrame({
        "host": outlines["host"].iloc[0], "part": outlines["part"].iloc[0], "outline": [o for o, _ in placed],
        "places": [[number[id(n)] for n in own] for _, own in placed], "template": [merged, *rest], "counts": [counts, *rest],
    })


def induce_wrapper(outlines: pd.DataFrame) -> pd.DataFrame:
    """For each outline of a host, the numbers of the nodes that hold content."""
    template, placed = merge_outlines(outlines)
    kept = content_nodes(template)
    content = [[k for k, node in enumerate(nodes) if id(node) in kept] for _, nodes in placed]
    return pd.DataFrame({"host": outlines["host"].iloc[0], "outline": [o for o, _ in placed], "content": content})


@functools.lru_cache(maxsize=1024)
def asides(outline: str) -> frozenset[int]:
    """The numbers of an outline's nodes that are, or stand in, parts other than the article."""
    found: set[int] = set()
    for number, line in enumerate(filter(None, outline.split("\n")), 1):
        parent, label = line.split(" ", 1)
        if int(parent) in found or is_aside(label):
            found.add(number)
    return frozenset(found)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, outline, content) for all outlines of all hosts in `pages` (url, html)."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                outline, blocks = parse(page)
                by_node: dict[int, list[str]] = {}
                for node, text in blocks:
                    by_node.setdefault(node, []).append(text)
                joined = {node: "\n".join(own) for node, own in by_node.items() if node not in asides(outline)}
                copy = _hash("\0".join(joined.values()))
                rows += [(host, outline, node, _hash(text), len(text), copy) for node, text in joined.items()]
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.record_batch(arrays, ["host", "outline", "node", "text", "chars", "page"])

    found = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(
        texts, "host string, outline string, node int, text long, chars long, page long"
    )
    node = ["host", "outline", "node"]
    distinct = found.groupBy(*node, "text").agg(F.count_distinct("page").alias("pages"), F.max("chars").alias("chars"))
    counted = distinct.groupBy(*node).agg(F.sum("pages").alias("pages"), F.count("*").alias("texts"), F.sum("chars").alias("chars"))
    parts = counted.withColumn("part", F.pmod(F.xxhash64("outline"), F.lit(MERGE_GROUPS)).cast("int")).groupBy("host", "part")
    merged = parts.applyInPandas(
        merge_group, "host string, part int, outline string, places array<int>, template string, counts array<array<long>>"
    ).checkpoint()
    templates = merged.where("template is not null").select("host", "part", F.col("template").alias("outline"), "counts")
    nodes = templates.select("host", "outline", F.explode("counts").alias("c"))
    nodes = nodes.select("host", "outline", *(F.col("c")[k].alias(c) for k, c in enumerate(("node", "pages", "texts", "chars"))))
    wrappers = nodes.groupBy("host").applyInPandas(induce_wrapper, "host string, outline string, content array<int>")
    kept = templates.join(wrappers, ["host", "outline"]).select("host", "part", "content")
    own = F.filter(F.sequence(F.lit(0), F.size("places") - 1), lambda k: F.array_contains("content", F.get("places", k)))
    return merged.join(kept, ["host", "part"]).select("host", "outline", own.alias("content"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of `pages` (page_id, url, html)."""
    wrappers = stored(learn_wrappers(pages), "wrappers")

    @F.arrow_udf("struct<outline: string, nodes: array<int>, texts: array<string>>")
    def parsed(html: pa.Array) -> pa.Array:
        found = [parse(page) for page in html.to_pylist()]
        nodes, texts = ([[b[k] for b in blocks] for _, blocks in found] for k in (0, 1))
        columns = [pa.array([o for o, _ in found], pa.string()), pa.array(nodes, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["outline", "nodes", "texts"])

    blocks = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), parsed(F.col("html")).alias("p"))
    blocks = blocks.select("page_id", "url", "host", "p.*").join(wrappers, ["host", "outline"], "left")
    kept = F.filter("texts", lambda text, k: F.array_contains("content", F.get("nodes", k)))
    return blocks.select("page_id", "url", F.coalesce(F.array_join(kept, "\n"), F.lit("")).alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
