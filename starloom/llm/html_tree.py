"""A small tolerant HTML reader: block elements as a tree, text blocks in page order."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no markup or no text of the page.
SKIPPED = ["script", "style", "noscript", "template", "iframe", "textarea", "select", "button", "svg", "title", "object"]
#: Of these, the ones that never hold their own kind: a second opening tag shows that the first has no end tag.
UNNESTED = ["noscript", "select", "button"]
#: Elements that begin and end a text block.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements outside the main text, by name or by a class, id or role made of nothing but these words and ``PLACE_WORDS``.
ASIDE_ELEMENTS = ["nav", "aside", "footer", "form", "menu", "dialog", "head"]
ASIDE_WORDS = set("""ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments complementary
contentinfo cookie cookies disqus dialog footer menu modal nav navbar navigation newsletter notice notices popup promo promoted
related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
PLACE_WORDS = set("""area bar block bottom box container global left links list main primary right secondary section site slot top
wrapper""".split())
MAIN_ELEMENTS = ["article", "main"]
DEPTH = 100
#: What an opening tag closes when it stands directly inside it.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass(eq=False)
class Node:
    """A block element; siblings with the same label are one repeated node."""

    label: str
    aside: bool = False
    main: bool = False
    tag: str = ""
    children: dict[str, Node] = field(default_factory=dict)
    texts: set[str] = field(default_factory=set)


def _names_aside(name: set[str]) -> bool:
    return bool(name & ASIDE_WORDS) and name <= ASIDE_WORDS | PLACE_WORDS


def _child(parent: Node, tag: str, attributes: str) -> Node:
    """The child for an opening tag; ``aside`` tells only of the element itself until the page is read."""
    names = [set(re.findall("[a-z]+", name)) for m in _ATTRIBUTE.finditer(attributes)
             for name in (m[2] or m[3] or m[4] or "").lower().split()] if attributes else []
    words = set().union(*names)
    label = ".".join([tag, *sorted(words)])
    if label not in parent.children:
        own = tag in MAIN_ELEMENTS or "main" in words and "role" in attributes
        aside = tag in ASIDE_ELEMENTS or any(map(_names_aside, names)) or tag == "header" and not parent.main
        parent.children[label] = Node(label, aside and not own and tag not in ("html", "body"), parent.main or own,
                                      tag="main" if own and tag != "article" else tag)
    return parent.children[label]


def _holds(node: Node, tags: list[str], outside: bool = False) -> bool:
    """Whether one of ``tags`` stands below the node, or, with ``outside``, below it and in no aside element."""
    return any(not (outside and c.aside) and (c.tag in tags or _holds(c, tags, outside)) for c in node.children.values())


def _settle(root: Node) -> None:
    """Extend ``aside`` to all that such elements hold, except those around the body or the main element.

    Articles within aside elements are teasers or comments if the page has a
    main part elsewhere. Otherwise they stay, and so does the text around them.
    """
    def clear(node: Node, tags: list[str]) -> None:
        node.aside = node.aside and not _holds(node, tags)
        for child in node.children.values():
            clear(child, tags)

    def extend(node: Node, aside: bool, main: bool) -> None:
        node.aside, node.main = node.aside or aside, node.main and main
        for child in node.children.values():
            extend(child, node.aside, main)

    clear(root, ["body", "main"])
    lone = _holds(root, ["article"]) and not _holds(root, MAIN_ELEMENTS, outside=True)
    if lone:
        clear(root, ["article"])
    extend(root, False, not lone)


def _skipped_to(page: str, at: int, tag: str, attributes: str) -> int:
    """Where the page goes on after the opening tag of a skipped element; without an end tag only the tag is skipped.

    Unclosed scripts and styles reach to the end of the page.
    """
    if tag == "svg" and attributes.endswith("/"):
        return at
    end = re.compile(rf"<(/{'?' if tag in UNNESTED else ''}){re.escape(tag)}(?![^\s/>])[^>]*>", re.I).search(page, at)
    if end:
        return end.end() if end[1] else at
    return len(page) if tag in ("script", "style") else at


def read_page(page: str | None) -> tuple[Node, list[tuple[Node, str]]]:
    """Tree of the page and its text blocks in order, character references decoded, white space run together.

    A null page is empty. Elements nested deeper than ``DEPTH`` count as part of
    the one at that depth, so their text is kept.
    """
    page = page or ""
    root = Node("page")
    stack, blocks, parts, at = [("page", root)], [], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            node = stack[-1][1]
            node.texts.add(text)
            blocks.append((node, text))

    while at < len(page):
        token = _TOKEN.search(page, at)
        parts.append(page[at : token.start()] if token else page[at:])
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if tag in SKIPPED and not token[1]:
            at = _skipped_to(page, at, tag, token[3])
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            open_tags = [t for t, _ in stack]
            if token[1]:
                if tag in open_tags:
                    del stack[len(stack) - 1 - open_tags[::-1].index(tag) :]
            elif tag != "hr":
                if open_tags[-1] == "p":
                    stack.pop()
                while stack[-1][0] in _CLOSES.get(tag, ()):
                    stack.pop()
                stack.append((tag, _child(stack[-1][1], tag, token[3]) if len(stack) < DEPTH else stack[-1][1]))
    flush()
    _settle(root)
    return root, blocks
