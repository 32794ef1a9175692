"""Main text of web pages by composite text density.

Every element of a page gets its characters per tag, adjusted for how much of
the text is links.  The element whose children add up to the most density
holds the article; the least density on the way from it up to the body is the
threshold at which neighbouring elements still belong to the article.

Defined results: null or empty html, and pages without text outside menus,
forms and the like, give an empty text.  Cut-off pages are read as far as
they go.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+)|[^=>])*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe xmp".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br acronym del".split())
#: Elements that never hold the article's own text.
ASIDE = frozenset("head nav footer aside button select menu dialog svg object canvas audio video math".split()) | RAW
#: Class, id or role names that mark such elements, unless these hold the article.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter "
                        "notice notices popup promo promotion related replies reply search share sharing sidebar social "
                        "sponsor sponsored subscribe toolbar widget".split())
#: Words that say no more than the place or form of an element, as in "site-footer".
LAYOUT = frozenset("area bar block bottom box container global inner item left links list main outer page primary right secondary "
                   "section site top wrapper".split())
#: Opening one of these ends an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HOLDERS = frozenset("ul ol dl table".split())


class Element:
    __slots__ = ("tag", "parent", "parts", "aside", "chars", "tags", "link_chars", "link_tags")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0


def in_article(inside: list[Element]) -> bool:
    return any(e.tag in ("article", "main") for e in inside)


def is_named_aside(tag: str, attributes: str, inside: list[Element]) -> bool:
    """Whether a whole name says so: "sidebar" and "left-sidebar" do, "with-sidebar" does not."""
    if "=" not in attributes or tag in ("body", "html", "article", "main"):
        return False
    for name in " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name)) - LAYOUT
        if words and (words <= ASIDE_NAMES or words == {"header"} and not in_article(inside)):
            return True
    return False


def drop_named_asides(root: Element) -> None:
    """Removes them and forms, but for those that hold most of the text in article and
    main elements or, on pages without these, most of all text."""
    found = elements(root)
    if not any(e.aside for e in found):
        return
    chars: dict[int, int] = {}
    own: dict[int, int] = {}
    for e in reversed(found):
        chars[id(e)] = sum(len(part.strip()) if isinstance(part, str) else chars[id(part)] for part in e.parts)
        own[id(e)] = chars[id(e)] if e.tag in ("article", "main") else sum(own[id(part)] for part in e.parts if isinstance(part, Element))
    held = own if own[id(root)] else chars
    for e in found:
        e.parts = [part for part in e.parts if isinstance(part, str) or not part.aside or 2 * held[id(part)] > held[id(root)]]


def parse(html: str) -> Element:
    """The tree of elements, without what stands aside from the text."""
    root = Element("html", None)
    stack, at = [root], 0
    while at < len(html):
        found = MARKUP.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text:
            stack[-1].parts.append(unescape(text))
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if closing:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag in ("html", "body") and len(stack) > 1 and tag == "html":
            continue
        ends = SIBLINGS.get(tag, {"p"} if tag not in INLINE else ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in HOLDERS:
                break
            if stack[depth].tag in ends:
                del stack[depth:]
                break
        element = Element(tag, stack[-1], tag == "form" or is_named_aside(tag, attributes, stack))
        if tag not in ASIDE and (tag != "header" or in_article(stack)):
            stack[-1].parts.append(element)
        if tag not in VOID:
            stack.append(element)
    drop_named_asides(root)
    return root


def elements(root: Element) -> list[Element]:
    """All elements, parents before their children."""
    found = [root]
    for element in found:
        found += [part for part in element.parts if isinstance(part, Element)]
    return found


def count(found: list[Element]) -> None:
    for element in reversed(found):
        for part in element.parts:
            if isinstance(part, str):
                element.chars += len(part.strip())
            else:
                element.chars += part.chars
                element.tags += part.tags + 1
                element.link_chars += part.link_chars
                element.link_tags += part.link_tags
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1


def density(element: Element, body: Element) -> float:
    """Characters per tag, the less the more of them are links."""
    chars, tags = element.chars, max(element.tags, 1)
    if not chars:
        return 0.0
    links, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
    plain = max(chars - element.link_chars, 1)
    base = math.log(chars / plain * element.link_chars + body.link_chars / max(body.chars, 1) * chars + math.e)
    return chars / tags * max(math.log(chars / links * tags / link_tags) / math.log(base) if base > 1 else
                              math.log(chars / links * tags / link_tags + math.e), 0.0)


def is_menu(part: Element | str) -> bool:
    """Whether it has several links that make up most of its text."""
    return isinstance(part, Element) and part.link_tags > 1 and 2 * part.link_chars > part.chars


def article(root: Element) -> Element:
    """The element that holds the main text.  An ``article`` around the densest
    text belongs to it as a whole; of what stands beside it, menus do not."""
    found = elements(root)
    count(found)
    body = next((e for e in found if e.tag == "body"), root)
    blocks = [e for e in found if e.tag not in INLINE]
    dense = {id(e): density(e, body) for e in blocks}
    sums = {id(e): sum(dense.get(id(part), 0.0) for part in e.parts if isinstance(part, Element)) for e in blocks}
    best = max(blocks, key=lambda e: sums[id(e)])
    path = [best]
    while path[-1] is not body and path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(dense.get(id(e), math.inf) for e in path)
    whole = next((i for i, e in enumerate(path) if e.tag == "article"), 0)
    top = whole
    for i, (below, above) in enumerate(zip(path, path[1:]), 1):
        if any(isinstance(part, Element) and part is not below and dense.get(id(part), 0.0) >= threshold > 0 for part in above.parts):
            top = max(top, i)
    for below, above in zip(path[whole:top], path[whole + 1:top + 1]):
        parts = [part for part in above.parts if part is below or not is_menu(part)]
        belongs = [i for i, part in enumerate(parts) if part is below or isinstance(part, Element) and (part.tag in HEADINGS or dense.get(id(part), 0.0) >= threshold)]
        # What stands between two parts of the article is of it too; a notice before or after is not.
        above.parts = parts[belongs[0]:belongs[-1] + 1]
    return path[top]


def text_blocks(top: Element) -> list[str]:
    """Texts of the blocks in page order."""
    blocks: list[list[str]] = [[]]
    todo: list[Element | str | None] = [top]
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag in ("br", "wbr", "img"):
            blocks[-1].append(" " if part.tag == "br" else "")
        elif part.tag in INLINE:
            todo += reversed(part.parts)
        else:
            blocks.append([])
            todo += [None, *reversed(part.parts)]
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def extract(html: str) -> str:
    return "\n\n".join(text_blocks(article(parse(html)))) if html else ""


def main_text(html: Column | str) -> Column:
    """The page's article as text, its blocks separated by an empty line."""
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page or "") for page in pages.to_pylist()], pa.string())

    return extracted(html)
