"""Main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from eventlens.llm.rows import add_columns

#: Comments, declarations, and tags with quoted or plain attributes. A tag cut off at the end goes.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

#: Elements whose content is code or data and runs to their own end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold article text.
APART = {"nav", "footer", "aside", "form", "head", "menu", "button", "select", "svg", "dialog", "object", "canvas"}
#: Elements that start a new line of text; all others run along inside one.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li",
          "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"} | APART
#: What a start tag closes if it is still open, up to the nearest of the elements named second.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "tbody": ({"tbody", "thead", "tr"}, {"table"}), "tfoot": ({"tbody", "thead", "tr"}, {"table"}),
}

#: Words in a class, id or role that mark page furniture, and words that mark the article itself.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adsense|banner|sponsor(?:ed)?|promo(?:tion)?s?|breadcrumbs?|comments?|"
    r"commentlist|disqus|respond|replies|reviews|cookies?|consent|gdpr|notices?|alert|modal|popup|overlay|newsletter|subscribe|subscription|"
    r"signup|login|nav|navbar|navigation|menu|sidebar|side|aside|complementary|contentinfo|footer|foot|header|masthead|topbar|toolbar|"
    r"related|recommended|recommendations|share|sharing|social|tags|widget|pagination|pager|skip|search|copyright)(?:$|[\s_-]|\d)", re.I)
_ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content|main|body|text)(?:$|[\s_-])", re.I)
#: Ids that mark furniture inside an article too. All others may stem from a heading and name its topic.
_INSERTED = re.compile(r"comments?|comment-?list|disqus(?:_thread)?|respond|replies|cookie-?(?:notice|banner)|ads?|adverts?|advertisement", re.I)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None
    apart: bool = False  # page furniture, or inside it
    named: bool = False  # its class or id speaks of an article
    within: Node | None = None  # the article or main element that it is or stands in
    blocks: list[int] = field(default_factory=list)
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0


@dataclass
class Block:
    owner: Node
    text: str
    links: int


def parse(html: str) -> tuple[list[Node], list[Block]]:
    """All elements that hold lines, outer ones first, and the lines of text in page order.

    A line has the element that holds it and its characters in links.
    """
    here, blocks, parts, links, in_link, at = Node("#root", None), [], [], 0, 0, 0
    nodes, within = [here], Counter()  # the numbers of elements of each kind that are open

    def close() -> None:
        nonlocal links
        if parts and (text := " ".join("".join(parts).split())):
            blocks.append(Block(here, text, min(links, len(text))))
        parts.clear()
        links = 0

    end, size = 0, len(html)
    while at < size:
        m = _MARKUP.search(html, at)
        end = m.start() if m else size
        if end > at:
            said = html[at:end]
            parts.append(unescape(said) if "&" in said else said)
            links += len(parts[-1]) * bool(in_link)
        if not m:
            break
        at = max(m.end(), at + 1)
        closing, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
            at = stop.end() if stop else size
        elif tag == "a":
            in_link = 0 if closing else 1
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        elif closing and tag in BLOCKS:
            close()
            if within[tag]:
                while here.tag != tag:
                    here = _left(here, within)
                here = _left(here, within)
        elif tag in BLOCKS or (not closing and tag not in VOID and attributes and _apart(tag, attributes, here)):
            close()
            here = _open(here, tag, attributes, within)
            if tag != "hr":
                nodes.append(here)
        elif closing and here.tag == tag:
            close()
            here = _left(here, within)
    close()
    return nodes, blocks


def _left(node: Node, within: Counter) -> Node:
    within[node.tag] -= 1
    return node.parent


def _apart(tag: str, attributes: str, parent: Node) -> bool:
    said = {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in said or said.get("aria-hidden") == "true" or _HIDDEN.search(said.get("style", "")):
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    names, id = f"{said.get('class', '')} {said.get('role', '')}", said.get("id", "")
    if parent.within or tag in _HEADINGS:
        return bool(_FURNITURE.search(names) and not _ARTICLE.search(names) or tag not in _HEADINGS and _INSERTED.fullmatch(id))
    return bool(_FURNITURE.search(f"{names} {id}")) and not _ARTICLE.search(f"{names} {id}")


def _open(here: Node, tag: str, attributes: str, within: Counter) -> Node:
    """The node that a start tag makes, after ending what it implies."""
    if here.tag == "p":  # no block stands inside a paragraph
        here = _left(here, within)
    ends, limits = CLOSES.get(tag, ((), ()))
    node = here
    while any(within[e] for e in ends) and node.parent and node.tag not in limits:
        if node.tag in ends:
            while here is not node.parent:
                here = _left(here, within)
            break
        node = node.parent
    if tag == "hr":
        return here
    apart = here.apart or tag in APART or tag == "header" and not here.within or bool(attributes) and _apart(tag, attributes, here)
    made = Node(tag, here, apart, bool(attributes) and bool(_ARTICLE.search(attributes)))
    made.within = made if tag in ("article", "main") else here.within
    within[tag] += 1
    return made


def main_text(html: str) -> str:
    """Lines of the best container and of its siblings that read like it, joined by newlines.

    A paragraph is worth 1 point, 1 for each comma and up to 3 for its length, less its share of link
    text. Its container gets them whole, the next one half of them. A container inside an article
    element stands for the whole article.
    """
    nodes, blocks = parse(html)
    blocks = [b for b in blocks if not b.owner.apart]
    scored: list[Node] = []
    for b in blocks:
        own = b.owner
        holder = own.parent if own.tag in ("p", "pre", "li", "tr", "blockquote", "dd", "dt") and own.parent else own
        worth = (1 + b.text.count(",") + min(3, len(b.text) / 100)) * (1 - b.links / len(b.text))
        if own.tag in _HEADINGS:
            holder, worth = own.parent, worth / 4
        for node, share in ((holder, 1.0), (holder.parent, 0.5)):
            if node:
                scored += [node] * (node.points == 0 and worth > 0)
                node.points += worth * share
        own.chars, own.link_chars = own.chars + len(b.text), own.link_chars + b.links
    for node in reversed(nodes[1:]):  # inner ones first
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
    if not scored:
        return "\n".join(b.text for b in blocks if b.links < len(b.text))
    rated = lambda n: n.points * (1 - n.link_chars / max(1, n.chars)) * (1.25 if n.named else 1)
    best = max(scored, key=rated)
    best = _article(best) or best
    kept, least = {id(best)}, max(5.0, 0.2 * rated(best))
    if best.tag not in ("article", "main"):
        read = {id(b.owner) for b in blocks if b.owner.tag == "p" and b.links < 0.25 * len(b.text)
                and (len(b.text) > 80 or b.text[-1] in ".!?")}
        for node in reversed(nodes):  # a sibling of the best container that holds such a paragraph, however short
            if id(node) in read and node.parent is not best.parent:
                read.add(id(node.parent))
            elif id(node) in read and node.link_chars < 0.25 * node.chars:
                kept.add(id(node))
    kept |= {id(n) for n in scored if n.parent is best.parent and n.parent and rated(n) >= least}
    for node in nodes[1:]:
        if id(node.parent) in kept:
            kept.add(id(node))
    return "\n".join(b.text for b in blocks if id(b.owner) in kept)


def _article(node: Node) -> Node | None:
    """The nearest article element around a node, or else the nearest main element."""
    main = None
    while node := node.within:
        if node.tag == "article":
            return node
        main, node = main or node, node.parent
    return main


def extract(pages: DataFrame, html: str = "html", to: str = "main_text") -> DataFrame:
    """pages with the main text of each whole page; empty for a null or empty page, or one of furniture only."""

    def prepare():
        return lambda values: [pa.array([main_text(x) if x else "" for x in values.to_pylist()], pa.string())]

    return add_columns(pages, html, [StructField(to, StringType())], prepare)
