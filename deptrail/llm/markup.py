"""A tolerant reader of HTML that knows which parts of a page stand around its article."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import xxhash

TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^A-Za-z])[^>]*>"""
                 r"""|<(/?)([A-Za-z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
CUT_TAG = re.compile(r"<[A-Za-z/!?]")
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain text up to their end tag.
RAW = set("script style textarea title iframe noembed noframes".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text or one item of a list.
PARAGRAPHS = HEADINGS | set("p pre blockquote address figcaption caption li dt dd td th summary".split())
CONTAINERS = set("""article aside center details dialog dir div dl fieldset figure footer form header hgroup main
    menu nav ol section table ul""".split())
BLOCKS = PARAGRAPHS | CONTAINERS | set("br hr tr tbody thead tfoot option legend".split())

#: Open elements that these start tags end, unless one of the last group is open within them.
IMPLIED = [
    (CONTAINERS | HEADINGS | {"p", "pre", "blockquote", "address", "hr", "li", "dt", "dd"}, "p", "table td th caption button"),
    ({"li"}, "li", "ul ol menu dir table"),
    ({"dt", "dd"}, "dt dd", "dl table"),
    ({"td", "th", "tr", "tbody", "thead", "tfoot"}, "td th", "table"),
    ({"tr", "tbody", "thead", "tfoot"}, "tr", "table"),
    ({"option", "optgroup"}, "option", "select"),
]
ENDS = {start: [(ended.split(), limits.split()) for starts, ended, limits in IMPLIED if start in starts]
        for start in set().union(*(starts for starts, _, _ in IMPLIED))}

#: Elements and roles that are never part of an article.
ASIDE_TAGS = set("""nav footer aside dialog form button select textarea input fieldset label script style noscript
    template title iframe noembed noframes object svg canvas audio video datalist menu""".split())
ASIDE_ROLES = set("""navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar
    toolbar status tablist""".split())
#: Words in class names and ids of texts by others: adverts, reader comments, pointers to other articles.
OTHERS = set("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored sponsors promo promotion
    comment comments disqus reply replies respond related recommended recommendations teaser newsletter""".split())
#: Words in class names and ids of what stands around an article; an article or heading can bear them too.
AROUND = set("""nav navbar navigation menu menus submenu breadcrumb breadcrumbs pagination pager sidebar sidebars aside
    footer masthead banner cookie cookies consent gdpr notice notices notification notifications alert alerts
    disclaimer popup modal overlay share sharing social subscribe subscription signup login search toolbar copyright
    form widget widgets""".split())
#: A class such as content-with-sidebar or no-sidebar names something beside the element.
BESIDE = {"no", "has", "with", "without"}


def names(attributes: str) -> tuple[set[str], set[str]]:
    """The roles of an element and the words of its class names and id."""
    roles, words = set(), set()
    for kind, *values in ATTRIBUTE.findall(attributes):
        for name in "".join(values).split():
            if kind.lower() == "role":
                roles.add(name.lower())
                continue
            before = ""
            for word in map(str.lower, WORD.findall(name)):
                if before not in BESIDE:
                    words.add(word)
                before = word
    return roles, words


class Element:
    """One element of a page.

    `aside` says why its text is not the article's, if so. `level` is 2 inside
    an article, else 1 inside the main part. `size` counts its characters that
    are the article's and no link, `digest` stands for all it holds.
    """
    __slots__ = ("parent", "tag", "aside", "level", "paragraph", "linked", "size", "content", "digest")

    def __init__(self, parent: Element | None, tag: str, attributes: str = ""):
        self.parent, self.tag, self.size = parent, tag, 0
        self.content, self.digest = xxhash.xxh3_64(tag), 0
        self.aside, self.level, self.paragraph, self.linked = (
            (parent.aside, parent.level, parent.paragraph, parent.linked) if parent else ("", 0, False, False))
        roles, words = names(attributes) if "=" in attributes else ((), set())
        root = 2 if tag == "article" or "article" in roles else 1 if tag == "main" or "main" in roles else 0
        if self.aside == ("form" if root else "header" if tag in HEADINGS else None):
            # A form can be wrapped around a whole page; an article's header holds its headings.
            self.aside = ""
        if not self.aside:
            if words & OTHERS or not ASIDE_ROLES.isdisjoint(roles):
                self.aside = "other"
            elif tag == "header" or ("header" in words and not root and tag not in HEADINGS):
                self.aside = "header" if self.level else "other"
            elif tag in ASIDE_TAGS or (words & AROUND and not root and tag not in HEADINGS):
                self.aside = "form" if tag == "form" else "other"
        self.level = max(self.level, root)
        self.paragraph |= tag in PARAGRAPHS
        self.linked |= tag == "a"

    def add(self, text: str) -> None:
        if words := " ".join(text.split()):
            self.content.update(words.encode("utf-8", "replace"))
            if not self.aside and not self.linked:
                self.size += len(words)

    def close(self) -> None:
        self.digest = self.content.intdigest() - (1 << 63)
        self.content = None
        if self.parent:
            self.parent.content.update(self.digest.to_bytes(8, "big", signed=True))
            self.parent.size += self.size


class Page:
    """The elements of a page in order, and its texts, each with the element that it stands in."""

    def __init__(self, html: str):
        top = Element(None, "")
        self.elements, self.texts = [top], []
        self.open = [top]
        #: For each tag, how deep its open elements lie.
        self.depths: dict[str, list[int]] = defaultdict(list)
        for end, tag, attributes, text in tokens(html):
            if text:
                self.open[-1].add(text)
                self.texts.append((self.open[-1], text))
            if tag in BLOCKS:
                self.texts.append((top, " "))
            if end:
                if self.depths[tag]:
                    self._close(self.depths[tag][-1])
            elif tag:
                self._start(tag, attributes)
        self._close(1)
        top.close()

    def _start(self, tag: str, attributes: str) -> None:
        for ended, limits in ENDS.get(tag, ()):
            depth = self._depth(ended)
            if depth > self._depth(limits):
                self._close(depth)
        if tag in VOID or tag in ("html", "head", "body"):
            return
        self.depths[tag].append(len(self.open))
        self.open.append(Element(self.open[-1], tag, attributes))
        self.elements.append(self.open[-1])

    def _depth(self, tags: list[str]) -> int:
        """How deep the innermost open element of these lies; 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            element.close()

    def parts(self) -> Iterator[Element]:
        """The containers of the page: what its site may repeat. Paragraphs go with what holds them."""
        return (e for e in self.elements[1:] if e.tag in CONTAINERS and not e.paragraph)

    def text(self, repeated: set[int] = frozenset()) -> str:
        """The article without the parts whose digest is in `repeated`, blocks joined by one space.

        A part that holds most of the page's text stays: the article itself can be repeated.
        """
        gone = {id(e) for e in self.parts() if e.digest in repeated and 2 * e.size <= self.elements[0].size}
        for element in self.elements[1:] if gone else ():
            if id(element.parent) in gone:
                gone.add(id(element))
        kept = [(e.level, text) for e, text in self.texts if not e.aside and id(e) not in gone]
        level = max((level for level, text in kept if not text.isspace()), default=0)
        return " ".join("".join(text if at == level or text == " " else "" for at, text in kept).split())


def tokens(html: str) -> Iterator[tuple[bool, str, str, str]]:
    """(whether it is an end tag, tag, attributes, the text before it) for each tag; "" as tag at the end."""
    at, last = 0, html.rfind(">") + 1
    waiting = []
    while found := TAG.search(html, at, last):
        waiting.append(html[at:found.start()])
        at = found.end()
        if found[2]:
            tag = found[2].lower()
            yield bool(found[1]), tag, found[3], unescape("".join(waiting))
            waiting = []
            if tag in RAW and not found[1]:
                end = re.compile(rf"</{tag}(?![^\s/>])", re.I).search(html, at)
                yield False, "", "", html[at:end.start() if end else len(html)]
                at = end.start() if end else len(html)
        elif found[0].startswith("<!--") and not found[0].endswith(">"):
            at = len(html)
    rest = html[at:]
    cut = CUT_TAG.search(rest)
    yield False, "", "", unescape("".join(waiting) + (rest[:cut.start()] if cut else rest))
