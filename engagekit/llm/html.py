"""The visible text of HTML pages, laid out roughly as a browser shows it.

A small tree builder closes the elements that HTML lets authors leave open. The renderer
walks the tree, skips what is hidden, and sets blocks apart, list items behind their
marks and table cells in aligned columns. It keeps all visible text, menus included.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import zip_longest

from pyspark.sql import DataFrame

from engagekit.llm.rows import with_results

#: Comments, tags and declarations; what a page's end cuts off counts as finished. Nothing is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/\"'][^\s=/]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']\S*)))?|\"[^\"]*\"|'[^']*'")
UNSHOWN = re.compile(r"(?i)(?:^|;)\s*display\s*:\s*none")
VISIBILITY = re.compile(r"(?i)(?:^|;)\s*visibility\s*:\s*(hidden|collapse|visible)")
#: Tables and lists inside so many others are laid out as plain blocks.
MAX_NESTED = 50
#: Columns are aligned up to this width, so that one long cell doesn't widen every row.
MAX_ALIGNED = 120

#: Elements without content, those whose content is no markup, and those never shown.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist".split())
#: What may stand in a head; anything else ends it, also where its end tag is left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: What may stand in a table outside its cells, and those of them that hold others.
TABLE_GROUPS = frozenset("thead tbody tfoot tr form".split())
TABLE_PARTS = TABLE_GROUPS | frozenset("caption colgroup col td th".split())
#: Blocks start on a new line; spaced ones have an empty line around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside details dialog div dd dt fieldset figcaption footer form header hgroup hr li "
    "main menu nav section summary tr caption thead tbody tfoot".split())
#: Elements within a line that are set apart from the words around them.
APART = frozenset("option optgroup select textarea button".split())
#: Which open elements a start tag closes, and the elements that this search doesn't leave.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"tr", "thead", "tbody", "caption"}, {"table"}), "tfoot": ({"tr", "tbody", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
} | {block: ({"p"}, {"table", "td", "th", "li", "button"}) for block in BLOCKS - {
    "li", "dt", "dd", "tr", "thead", "tbody", "tfoot", "caption", "html", "body"}}


class Node:
    """An element. One that is ``hidden`` isn't shown with all it holds; one that isn't
    ``visible`` has no text of its own, but elements in it may be visible again."""

    __slots__ = ("name", "children", "hidden", "visible", "start")

    def __init__(self, name: str, visible: bool = True):
        self.name, self.hidden, self.visible, self.start = name, name in UNSEEN, visible, 1
        self.children: list[Node | str] = []

    def read(self, attributes: str) -> None:
        """Take over what the attributes say of how the element is shown."""
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or name == "style" and UNSHOWN.search(value):
                self.hidden = True
            elif name == "style" and (said := VISIBILITY.search(value)):
                self.visible = said[1].lower() == "visible"
            elif name == "start" and re.fullmatch(r"-?[0-9]{1,9}", value):
                self.start = int(value)


def parse(page: str) -> Node:
    """The tree of a page; unclosed elements end with their parent, stray end tags are ignored."""
    root = Node("html")
    stack, at = [root], 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            if stack[-1].name == "head" and not text.isspace():
                stack.pop()
            if stack[-1].visible:
                stack[-1].children.append(unescape(text))
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if not name or (name := name.lower()) == "html":
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1].name == "head" and name not in IN_HEAD:
            stack.pop()
        ends, scope = CLOSES.get(name, ((), ()))
        outermost = 0
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in ends:
                outermost = depth
            elif stack[depth].name in scope:
                break
        if outermost:
            del stack[outermost:]
        node = Node(name, stack[-1].visible)
        if attributes:
            node.read(attributes)
        stack[-1].children.append(node)
        if name in RAW:
            end = re.compile(f"(?i)</{re.escape(name)}\\s*>").search(page, at)
            if node.visible:
                content = page[at:end.start() if end else len(page)]
                node.children.append(unescape(content) if name == "textarea" else content)
            at = end.end() if end else len(page)
        elif name not in VOID:
            stack.append(node)
    return root


class Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []

    def end_line(self, spaced: bool = False) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            self.lines.append(text)
        if spaced and self.lines and self.lines[-1]:
            self.lines.append("")

    def add(self, lines: list[str]) -> None:
        self.end_line()
        self.lines += lines


def take_stray(table: Node) -> list[Node | str]:
    """Remove from a table what stands outside its cells; browsers show it before the table."""
    stray, rest = [], [(None, table)]
    while rest:
        parent, node = rest.pop()
        if isinstance(node, str) and not node.isspace() or isinstance(node, Node) and not (
                node is table or node.hidden or node.name in TABLE_PARTS):
            stray.append(node)
            continue
        if parent:
            parent.children.append(node)
        if isinstance(node, Node) and not node.hidden and (node is table or node.name in TABLE_GROUPS):
            children, node.children = node.children, []
            rest += [(node, child) for child in reversed(children)]
    return stray


def rows_of(table: Node, nested: int) -> list[list[list[str]]]:
    """The lines of each cell in a table's rows; a cell outside a row is one."""
    def lines(cell: Node) -> list[str]:
        return [line for line in render(cell, nested) if line]

    rows, rest = [], [table]
    while rest:
        node = rest.pop()
        if node.name in ("td", "th"):
            rows.append([lines(node)])
        elif node.name == "tr":
            rows.append([lines(cell) for cell in node.children if isinstance(cell, Node) and not cell.hidden])
        else:
            rest += [c for c in reversed(node.children) if isinstance(c, Node) and not c.hidden and c.name != "caption"]
    return rows


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """The lines of a table, with its columns one below the other."""
    lines = [line for row in rows for line in zip_longest(*row, fillvalue="")]
    widths = [min(MAX_ALIGNED, max(map(len, column))) for column in zip_longest(*lines, fillvalue="")]
    return ["  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip() for line in lines]


def render(root: Node, nested: int = 0) -> list[str]:
    """The lines of an element in ``nested`` tables and lists.

    A stack in place of recursion bears any depth of other elements.
    """
    page = Page()
    rest: list[tuple] = [(child,) for child in reversed(root.children)]
    while rest:
        node, *after = rest.pop()
        if after:
            page.end_line(node.name in SPACED)
        elif isinstance(node, str):
            page.line.append(node)
        elif node.hidden:
            continue
        elif node.name == "br":
            page.end_line()
        elif node.name == "table" and (stray := take_stray(node)):
            rest += [(child,) for child in reversed([*stray, node])]
        elif nested < MAX_NESTED and node.name == "table" and (rows := rows_of(node, nested + 1)):
            page.end_line(spaced=True)
            for caption in node.children:
                if isinstance(caption, Node) and caption.name == "caption" and not caption.hidden:
                    page.add(render(caption, nested + 1))
            page.add(aligned(rows))
            page.end_line(spaced=True)
        elif nested < MAX_NESTED and node.name in ("ul", "ol", "menu"):
            page.end_line(spaced=node.name != "menu")
            number = node.start - 1
            for item in node.children:
                if isinstance(item, str):
                    page.line.append(item)
                elif not item.hidden:
                    number += item.name == "li"
                    mark = "" if item.name != "li" else f"{number}. " if node.name == "ol" else "- "
                    lines = [line for line in render(item, nested + 1) if line]
                    page.add([(" " * len(mark) if i else mark) + line for i, line in enumerate(lines)])
            page.end_line(spaced=True)
        elif node.name == "pre":
            page.end_line(spaced=True)
            page.add([line.rstrip() for line in flat_text(node).strip("\n").split("\n")])
            page.end_line(spaced=True)
        else:
            if node.name in BLOCKS:
                page.end_line(node.name in SPACED)
                rest.append((node, True))
            elif node.name in APART:
                page.line.append(" ")
                rest.append((" ",))
            rest += [(child,) for child in reversed(node.children)]
    page.end_line()
    return page.lines


def flat_text(node: Node) -> str:
    """Text as written, for preformatted blocks."""
    parts, rest = [], [node]
    while rest:
        node = rest.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.name == "br":
            parts.append("\n")
        elif not node.hidden:
            rest += reversed(node.children)
    return "".join(parts)


def visible_text(page: bytes | None) -> tuple[str]:
    return ("\n".join(render(parse((page or b"").decode()))).strip("\n"),)


def page_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``html`` in ``text``; null and empty pages have none."""
    keep = [c for c in pages.columns if c != html]
    return with_results(pages, html, visible_text, f"`{text}` string", keep)
