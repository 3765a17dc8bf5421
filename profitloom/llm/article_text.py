"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Each element's density is its characters per
tag, adjusted for the share of linked text; the element whose children's densities
sum highest is the core of the article.  The article's container around it keeps all its headings and
text, however short.  What stands outside must be as dense as the sparsest element around the core.
"""

from __future__ import annotations

import html
import math
import re

from pyspark.sql import DataFrame, SparkSession

# Elements that never hold article text.
DROPPED = frozenset(
    "head nav header footer aside form script style noscript template iframe object svg canvas button select "
    "textarea dialog menu audio video map".split()
)
# Elements whose content is plain characters up to their end tag.
RAW = "script|style|textarea|title|noscript|iframe|template|xmp"
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that are text of their own even if all of it is linked.
TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# The start of an element ends an open one of the first set, unless one of the second set lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr"}, {"table"})),
    "option": ({"option"}, {"select"}),
}
P_ENDERS = BLOCKS | set("aside dialog footer form header menu nav".split())
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
P_KEEPERS = frozenset("table td th caption button object body html article section div blockquote li".split())
# Names in class, id or role that mark page furniture, advertising, notices and comments, alone or as
# part of a hyphenated name; "has-sidebar" or "entry-header" say something about an article instead.
# They are hints: a page's layout may name its article's wrappers so too.
FURNITURE = re.compile(
    r"(?!(?:has|no|with|without|entry|article|post|content|story)[_-]?(?:header|footer|sidebar|ads?|comments|nav)\b)"
    r"(?P<before>(?:\w+[_-]+)*)(?P<word>ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|comments?|disqus|repl(?:y|ies)|related|recommend\w*|"
    r"share|sharing|social|newsletter|subscribe|subscription|signup|login|search|pagination|pager|widget|toolbar|"
    r"complementary|contentinfo)(?P<after>(?:[_-]+\w+)*)",
    re.I,
)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|[^<]+|<",
    re.S | re.I,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|\b(hidden|aria-hidden\s*=\s*"?true)""", re.I)


# Names of what readers wrote: it may be longer than the article.
REPLIES = re.compile("comment|disqus|repl", re.I)
# Names of what is never an article, even if a page has no other text.
NOTICES = re.compile("cookie|consent|gdpr|(?:ads?|advert[a-z]*)$", re.I)


def furniture_hints(attributes: str) -> frozenset[str] | None:
    """Listed words in an element's names, with a hyphen if part of a longer name; None if the element is hidden."""
    found = set()
    for names, hidden in MARKS.findall(attributes):
        if hidden:
            return None
        for m in filter(None, map(FURNITURE.fullmatch, names.strip("\"'").split())):
            notice = re.search("cookie|consent|gdpr", m[0], re.I)
            found.add(notice[0].lower() if notice else m["word"].lower() + "-" * bool(m["before"] or m["after"]))
    return frozenset(found)


class Element:
    __slots__ = ("tag", "parent", "parts", "dropped", "hints", "chars", "tags", "link_chars", "link_tags", "density", "child_sum")

    def __init__(self, tag, parent, dropped=False, hints=frozenset()):
        self.tag, self.parent, self.parts, self.dropped, self.hints = tag, parent, [], dropped, hints
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.child_sum = 0.0


def parse(page: str) -> tuple[Element, int, int]:
    """Tree of the page's body without furniture, and the characters and linked
    characters of the whole body.  Tolerates unclosed, crossed and stray tags."""
    root = here = Element("body", None)
    all_chars = linked = in_link = 0
    for m in TOKEN.finditer(page):
        tag = m[3]
        if tag is None:
            text = m[0]
            if m[1] or text[0] == "<" and len(text) > 1:
                continue
            n = len(text.strip())
            all_chars += n
            linked += n * (in_link > 0)
            if n and here.tag == "head":
                here = here.parent
            here.parts.append(html.unescape(text) if "&" in text else text)
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = 0 if m[2] else 1
        if m[2]:
            node = here
            while node is not None and node.tag != tag:
                # The end of a phrase does not lead out of a dropped element around it.
                node = None if node.dropped and tag not in P_ENDERS and tag not in DROPPED else node.parent
            if node is not None and node is not root:
                here = node.parent
            continue
        if tag == "body":  # whatever the page's head left open ends here
            node = here
            while node is not None:
                here, node = (node.parent if node.dropped else here), node.parent
        if tag in ("html", "body"):
            continue
        if here.tag == "head" and tag not in HEAD_PARTS:
            here = here.parent
        if tag in EMPTY:
            here.parts.append(None if tag == "hr" else " ")
            continue
        ends, keepers = ENDED_BY.get(tag, ({"p"}, P_KEEPERS) if tag in P_ENDERS else ((), ()))
        node = here
        while ends and node is not root and node.tag not in keepers - ends:
            if node.tag in ends:
                here = node.parent
            elif node.tag in DROPPED:
                break
            node = node.parent
        hints = furniture_hints(m[4]) if m[4] and tag not in DROPPED else frozenset()
        dropped = tag in DROPPED or hints is None
        child = Element(tag, here, dropped or bool(hints), hints)
        if not dropped:
            here.parts.append(child)
        elif tag in BLOCKS or tag in DROPPED:
            here.parts.append(None)
        if not (child.dropped and m[4].endswith("/")):
            here = child
    drop_furniture(root)
    return root, all_chars, linked


def drop_furniture(root: Element) -> None:
    """Take out the elements whose names hint at furniture, unless they are what holds the page's article.

    That is so if elements with the same hint together have more unlinked text than all that is outside
    hinted elements, ten times more if they are named as furniture only or as comments; or if one has the
    page's main element, or its article elements while none is outside.  Beside an article element, amounts
    of text do not count."""
    order = [(root, False, False)]
    for node, in_link, marked in order:
        marked = marked or node.tag in ("article", "main")
        order.extend((x, in_link or x.tag == "a", marked) for x in node.parts if isinstance(x, Element))
    if not any(node.hints for node, *_ in order):
        return
    in_article = {node for node, _, marked in order if marked}
    plain, marks = {}, {}
    for node, in_link, _ in reversed(order):
        inner = [x for x in node.parts if isinstance(x, Element)]
        own = 0 if in_link else sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        plain[node] = own + sum(plain[x] for x in inner)
        marks[node] = {node.tag} & {"article", "main"} if plain[node] else set()
        marks[node] = marks[node].union(*(marks[x] for x in inner))

    outside, outer_marks, hinted = 0, set(), []

    def enter(node):
        """Count what is in ``node`` outside hinted elements, and note the outermost of these."""
        nonlocal outside
        stack = [node]
        while stack:
            x = stack.pop()
            inner = [y for y in x.parts if isinstance(y, Element)]
            outside += plain[x] - sum(plain[y] for y in inner)
            if plain[x]:
                outer_marks.update({x.tag} & {"article", "main"})
            for y in inner:
                (hinted if y.hints else stack).append(y)

    enter(root)
    trusted = set()
    while hinted:
        wanted = "main" if any("main" in marks[x] for x in hinted) else "article"
        free = [x for x in hinted if not outer_marks and wanted in marks[x] and not any(map(REPLIES.match, x.hints))]
        if not free:
            sums = {}
            for x in hinted:
                if outer_marks and x not in in_article:
                    continue
                for hint in x.hints - trusted:
                    if not NOTICES.match(hint):
                        sums[hint] = sums.get(hint, 0) + plain[x]
            best = max(sums, key=sums.get, default=None)
            if best is None or sums[best] <= outside * (1 if best[-1] == "-" and not REPLIES.match(best) else 10):
                break
            trusted.add(best)
            free = [x for x in hinted if x.hints <= trusted and (not outer_marks or x in in_article)]
        if free:  # what these hold is judged anew
            trusted, gone = set(), set(free)
            hinted = [x for x in hinted if x not in gone]
            for x in free:
                enter(x)
    gone = set(hinted)
    for node in {x.parent for x in hinted}:
        node.parts = [(None if x.tag in BLOCKS else "") if isinstance(x, Element) and x in gone else x for x in node.parts]


def weigh(root: Element, all_chars: int, linked: int) -> list[Element]:
    """Set the density and the children's density sum of every element; returns them, parents first."""
    order = [root]
    for node in order:
        order.extend(x for x in node.parts if isinstance(x, Element))
    share = linked / all_chars if all_chars else 0.0
    for node in reversed(order):
        node.chars += sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        if node.tag == "a":
            node.link_chars = node.chars
            node.link_tags += 1
        if node.chars:
            tags, plain = max(node.tags, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            value = node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
            node.density = node.chars / tags * math.log(value + 1) / max(math.log(base), 0.1)
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.child_sum += node.density
    return order


def blocks(node: Element) -> list[str]:
    """Text blocks below ``node`` in page order, white space folded."""
    found, current, stack = [], [], [node]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            current.append(x)
        elif x is None:
            found.append("".join(current))
            current = []
        else:
            edge = [None] if x.tag in BLOCKS else []
            stack.extend([*edge, *reversed(x.parts), *edge])
    found.append("".join(current))
    return [y for x in found if (y := " ".join(x.split()))]


def container(path: list[Element]) -> int:
    """Place of the article's container on the path from the article's core to the body.

    That is the outermost article or main element; without one, the first element that holds
    most of the page's unlinked text and, if any element on the path does, a main heading."""
    marked = [i for i, node in enumerate(path) if node.tag in ("article", "main")]
    if marked:
        return marked[-1]
    most = (path[-1].chars - path[-1].link_chars) / 2
    first = next(i for i, node in enumerate(path) if node.chars - node.link_chars >= most)
    for i, node in enumerate(path):
        stack = [x for x in node.parts if isinstance(x, Element) and (i == 0 or x is not path[i - 1])]
        while stack:
            x = stack.pop()
            if x.tag == "h1" and x.chars:
                return max(first, i)
            stack.extend(y for y in x.parts if isinstance(y, Element))
    return first


def main_text(page: str) -> str:
    """The article of one page, its blocks joined by an empty line; '' if there is none."""
    root, all_chars, linked = parse(page)
    order = weigh(root, all_chars, linked)
    if not root.chars:
        return ""
    best = max(order, key=lambda node: node.child_sum)
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    article = next((i for i, node in enumerate(path) if node.tag == "article"), 0)
    last = container(path)
    bar = min(node.density for node in path)
    for i, (inner, node) in enumerate(zip(path, path[1:]), 1):
        if i <= article:
            continue
        loose = any(isinstance(x, str) and x.strip() for x in node.parts)
        # Around an article element, the container may also hold lists of links.
        node.parts = [
            x for x in node.parts
            if not isinstance(x, Element) or x is inner or x.density >= bar or loose and x.tag not in BLOCKS
            or i <= last and (x.tag in TEXTS or x.link_chars * 2 <= x.chars)
        ]
    return "\n\n".join(blocks(root))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    Null, empty or text-free html gives an empty text; repeated rows give repeated rows;
    columns other than ``page_id``, ``url`` and ``html`` are ignored."""

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            texts = [main_text(x) if x else "" for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet"))
