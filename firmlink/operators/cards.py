"""Company cards of a stored directory result page.

A per-page helper run inside ``mapInPandas``: it builds a small element tree
with the standard library's ``html.parser`` (tolerant of truncated or
malformed markup) and reads the card fields with class-based lookups.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content, so they never stay open.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CARD_CLASSES = frozenset(("card", "border-bottom-1", "border-bottom-success", "rounded-bottom-0"))


class Node:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: frozenset, parent: "Node | None"):
        self.tag = tag
        self.classes = classes
        self.children: list = []  # Node or str
        self.parent = parent

    def has(self, tag: str, *classes: str) -> bool:
        return self.tag == tag and all(c in self.classes for c in classes)

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                yield node
                stack.extend(reversed(node.children))

    def find(self, tag: str, *classes: str) -> "Node | None":
        for d in self.descendants():
            if d.has(tag, *classes):
                return d
        return None

    def find_all(self, tag: str, *classes: str) -> list["Node"]:
        return [d for d in self.descendants() if d.has(tag, *classes)]

    def text(self) -> str:
        """Text pieces, each stripped, empty ones skipped, joined as is."""
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                s = node.strip()
                if s:
                    parts.append(s)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", frozenset(), None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        cls = ""
        for k, v in attrs:
            if k == "class" and v:
                cls = v
        node = Node(tag, frozenset(cls.split()), self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.cur = self.cur.parent or self.root

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    try:
        builder.feed(html or "")
        builder.close()
    except Exception:  # malformed markup keeps what was parsed so far
        pass
    return builder.root


def _label_key(label: str) -> str:
    return label.replace(":", "").lower().strip()


def extract_cards(html: str) -> list[dict]:
    """Ordered cards of a page: name, legal_form_and_capital, activity,
    address and the labelled fields (later repeats win)."""
    root = parse_html(html)
    cards = []
    for card in root.descendants():
        if card.tag != "div" or not CARD_CLASSES <= card.classes:
            continue
        out: dict = {"fields": {}}
        title = None
        for h3 in card.find_all("h3", "card-title"):
            title = h3.find("a")
            if title is not None:
                break
        out["name"] = title.text() if title is not None else None
        legal = card.find("span", "d-block", "font-size-base")
        out["legal_form_and_capital"] = legal.text() if legal is not None else None
        body = card.find("div", "card-body")
        out["activity"] = body.text() if body is not None else None
        columns = [
            col
            for row in card.find_all("div", "row")
            for col in row.children
            if isinstance(col, Node) and col.has("div", "col-md-6")
        ]
        address = None
        for i, col in enumerate(columns):
            items = [
                li for li in col.find_all("li", "list-group-item")
                if _inside(li, col, "ul", "list-group")
            ]
            for li in items:
                label = li.find("span", "font-weight-semibold")
                value = li.find("div", "ml-auto")
                if label is not None and value is not None:
                    out["fields"][_label_key(label.text())] = value.text()
                if i == 1 and label is None:
                    t = li.text()
                    if t:
                        address = t
        out["address"] = address
        cards.append(out)
    return cards


def _inside(node: Node, stop: Node, tag: str, cls: str) -> bool:
    """True when an ancestor of ``node`` below ``stop`` is tag.cls."""
    p = node.parent
    while p is not None and p is not stop:
        if p.has(tag, cls):
            return True
        p = p.parent
    return False
