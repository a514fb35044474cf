"""Main text of web pages, found by scoring the element tree."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag with its name and attributes. Quoted values may hold ">".
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)", re.S)
_NAMES = re.compile(r"\b(?P<kind>class|id|role)\s*=\s*(?:\"(?P<a>[^\"]*)\"|'(?P<b>[^']*)'|(?P<c>[^\s>]+))", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=>/])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

#: Elements whose content is no markup, up to their end tag.
RAW = frozenset("script style textarea title iframe xmp noembed noframes".split())
#: Elements that run on within a line; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of these ends where another of its kind begins.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_CLOSES_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4
    h5 h6 header hr main menu nav ol p pre section table ul""".split())

#: Elements that are never part of an article.
BOILERPLATE = frozenset("""nav footer aside form button select noscript template svg canvas audio video object dialog
    menu""".split())
#: Words that name such parts in a class, id or role.
BOILERPLATE_NAMES = frozenset("""ad ads adbox adslot advert advertisement adverts advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination
    popup promo promotion recommended related reply replies respond search share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar widget""".split())
#: Those of them that also name parts of an article, or what it is about.
DOUBTFUL_NAMES = frozenset("""advertising alert banner consent dialog discussion header menu navigation notice notices
    notification promotion recommended related search share sharing social sponsor subscription""".split())
#: A part with such a name is left out of an article if at least this much of its text is links, or
#: if it is a box without a heading or a paragraph of this many characters.
MOSTLY_LINKS, LONG_PARAGRAPH = 0.5, 250
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_QUALIFIERS = frozenset("has no with without".split())
#: Points that an element starts with.
_START = {"article": 25.0, "main": 20.0, "div": 5.0, "section": 3.0, "td": 3.0, "blockquote": 3.0}
#: How much of a paragraph's points its parent, grandparent and so on get.
_SHARES = (1.0, 0.5, 0.25, 0.125)


@dataclass
class _Node:
    name: str
    parent: _Node | None
    dropped: bool
    points: float = 0.0
    scored: bool = False
    #: The nearest element from here up whose name leaves open whether it belongs to the article.
    doubtful: _Node | None = None
    chars: int = 0
    link_chars: int = 0
    #: Whether it reads like a part of an article: it is or holds a heading or long paragraph, or is a
    #: section or some words of a line.
    chapter: bool = False
    #: An article whose name says that it is a comment, an advert or the like.
    minor: bool = False

    @property
    def gained(self) -> float:
        return self.points - _START.get(self.name, 0.0)


@dataclass
class _Block:
    node: _Node
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    #: Goes on in the line of the block before it.
    runs_on: bool = False


def _is_boilerplate(name: str, rest: str, parent: _Node) -> bool | None:
    """Whether an element is no part of an article; None if its text must tell."""
    if name in BOILERPLATE or _HIDDEN.search(rest):
        return True
    if name in ("html", "body", "article", "main"):
        return False
    inside = parent
    while inside and inside.name not in ("article", "main"):
        inside = inside.parent
    if name == "header":  # an article's own header holds its title
        return inside is None
    return _named_boilerplate(name, rest, inside is not None)


def _named_boilerplate(name: str, rest: str, inside: bool) -> bool | None:
    """As above, by class, id and role alone."""
    doubtful = False
    for match in _NAMES.finditer(rest):
        kind = match["kind"].lower()
        if inside and name in HEADINGS and kind == "id":  # made from the heading's words
            continue
        for label in (match["a"] or match["b"] or match["c"] or "").lower().split():
            words = re.split(r"[^a-z]+", label)
            found = BOILERPLATE_NAMES.intersection((words[0], words[-1]))
            if found and not _QUALIFIERS.intersection(words):
                if not inside or kind == "role" or not found <= DOUBTFUL_NAMES:
                    return True
                doubtful = True
    return None if doubtful else False


def _blocks(page: str) -> list[_Block]:
    """The page's blocks of text in order, each with its element."""
    node = _Node("", None, False)
    block, blocks, link, at = _Block(node), [], False, 0

    def add(text: str) -> None:
        if text and not node.dropped:
            block.pieces.append(text)
            if link:
                block.link_chars += len(text)

    def turn(to: _Node, inline: bool = False) -> None:
        nonlocal node, block
        runs_on = inline and (block.runs_on or bool(block.pieces))
        if block.pieces:
            blocks.append(block)
        node, block = to, _Block(to, runs_on=runs_on)

    while match := _MARKUP.search(page, at):
        add(page[at:match.start()])
        at, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            link = not match["end"]
        if match["end"]:
            found = node
            while found.parent and found.name != name:
                found = found.parent
            if found.parent:
                link = link and name in INLINE
                turn(found.parent, name in INLINE)
            elif name not in INLINE:
                turn(node)
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "br":
            add(" ")
        elif name in VOID:
            if name == "hr":
                turn(node)
        elif name not in INLINE or _is_boilerplate(name, match["rest"], node) is not False:
            parent = node
            if parent.name == name and name in _SELF_CLOSING or parent.name == "p" and name in _CLOSES_PARAGRAPH:
                parent = parent.parent
            boilerplate = _is_boilerplate(name, match["rest"], parent)
            child = _Node(name, parent, parent.dropped or bool(boilerplate), _START.get(name, 0.0))
            child.doubtful = child if boilerplate is None else parent.doubtful
            child.chapter = name in HEADINGS or name in INLINE or name in ("section", "header")
            child.minor = name == "article" and _named_boilerplate(name, match["rest"], False) is True
            turn(child, name in INLINE)
    add(page[at:])
    turn(node)
    return blocks


def extract(page: str | None) -> str:
    """Main text of one page; see ``main_text``."""
    blocks = _blocks(page or "")
    for block in blocks:
        part, line = block.node.doubtful, block.node
        if part:
            while line.name in INLINE:
                line = line.parent
            chars = sum(len(" ".join(piece.split())) for piece in block.pieces)
        while part:
            part.chars += chars
            part.link_chars += block.link_chars
            part.chapter = part.chapter or line.name in HEADINGS or chars >= LONG_PARAGRAPH
            part = part.parent.doubtful

    def belongs(node: _Node) -> bool:
        part = node.doubtful
        while part and part.chapter and part.link_chars < MOSTLY_LINKS * part.chars:
            part = part.parent.doubtful
        return part is None

    texts = []
    for block in blocks:
        text = html.unescape("".join(block.pieces))
        links = min(1.0, block.link_chars / max(1, sum(map(len, block.pieces))))
        texts.append((block, text if belongs(block.node) else "", links))

    candidates: dict[int, _Node] = {}
    for block, text, links in texts:
        node, text = block.node, " ".join(text.split())
        if not text:
            continue
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links)
        holder = node.parent if node.name in _SELF_CLOSING or node.name[:1] == "h" and node.name[1:].isdigit() else node
        for share in _SHARES:
            if holder is None:
                break
            holder.points += points * share
            candidates[id(holder)] = holder
            holder = holder.parent
    if not candidates:
        return ""
    best = max(candidates.values(), key=lambda node: node.points)
    above = best
    while above:  # sections of an article belong together
        if above.name in ("article", "main"):
            best = above
            break
        above = above.parent

    def kept(node: _Node, text: str, links: float) -> bool:
        while node is not best and node.parent is not None and node.parent is not best.parent:
            node = node.parent
        if node is best:
            return True
        if node.parent is not best.parent or best.parent is None or best.name == "main":
            return False
        if node.name == "article":  # a further part of the text, but no teaser of another
            return not node.minor and node.gained >= 0.2 * best.gained
        return links < 0.3 and (node.points >= 0.2 * best.points or len(text) >= 80 or node.name in ("p", "h1", "h2"))

    pieces = []
    for block, text, links in texts:
        pieces += "" if block.runs_on else " ", text if kept(block.node, text.strip(), links) else ""
    return " ".join("".join(pieces).split())


def main_text(page: Column) -> Column:
    """The article of each HTML page as plain text, without menus, notices, adverts and the like.

    Elements that never belong to an article are left out by their name, class, id or role. Inside
    an article or main element, parts whose name may also be that of a chapter or title, such as
    "discussion" or "header", are left out only if most of their text is links, or if they are
    boxes without a heading or long paragraph.
    Each remaining paragraph gives its ancestors points for its length and commas, less the
    more of it is links. The element with most points is kept with those of its siblings that
    read like text; if it is part of an article or main element, all of that counts as one element.
    Nothing beside a main element is kept.
    Character references are decoded, white space within a block becomes one space, and blocks
    are joined in page order by one space. Null, empty and text-free pages give an empty text;
    broken markup is read as far as it goes.
    """
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py()) for page in pages], pa.string())

    return text(page)


def page_texts(spark, tables: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
