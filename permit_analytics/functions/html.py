"""Per-page HTML helpers run inside Arrow maps: a closed-element tree from the standard library's parser, and the
selections each kind of stored page needs.

Only elements whose end tag was seen count (void elements such as ``meta`` are closed by nature), so a page cut
off mid-way yields the records it holds in full and nothing half-read. Text is an element's text content with
entities decoded and surrounding white space removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"})


class Node:
    __slots__ = ("tag", "attrs", "children", "closed")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.closed = False

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def has_classes(self, *names: str) -> bool:
        return set(names) <= self.classes()

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts).strip()

    def find_all(self, match) -> Iterator[Node]:
        """Closed descendants in document order that satisfy ``match``."""
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, Node):
                if item.closed and match(item):
                    yield item
                stack.extend(reversed(item.children))

    def find(self, match) -> Node | None:
        return next(self.find_all(match), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.root.closed = True
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag in VOID_TAGS:
            node.closed = True
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        node.closed = True
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self.stack[i].closed = True
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def tag_class(tag: str | None, *classes: str):
    return lambda n: (tag is None or n.tag == tag) and n.has_classes(*classes)


def tag_attr(tag: str, attr: str, value: str):
    return lambda n: n.tag == tag and n.attrs.get(attr) == value


def _text_or_none(node: Node | None) -> str | None:
    return None if node is None else node.text()


def listing_cards(html: str | None) -> list[dict]:
    """Directory result cards: name, raw score label, project labels and profile link, in page order."""
    cards = []
    for card in parse(html).find_all(tag_class(None, "contractor-details")):
        link = card.find(tag_class(None, "contractor-name-link"))
        cards.append({
            "name": _text_or_none(card.find(tag_attr("div", "itemprop", "name"))),
            "score_label": _text_or_none(card.find(tag_class("div", "bz-score-label"))),
            "project_labels": [n.text() for n in card.find_all(tag_class("div", "project-stat-item-label"))],
            "link": None if link is None else link.attrs.get("href"),
        })
    return cards


def profile_parts(html: str | None) -> dict:
    """Licence-table pairs, badge and rating texts, and activity-bar pairs of a contractor profile page."""
    root = parse(html)
    attributes = []
    for table in root.find_all(tag_class("table", "bz-info-table")):
        for row in table.find_all(lambda n: n.tag == "tr"):
            cells = list(row.find_all(lambda n: n.tag == "td"))
            if len(cells) >= 2:
                attributes.append({"key": cells[0].text(), "value": cells[1].text()})
    badges = list(root.find_all(tag_class(None, "badge-text-value")))
    reviews = root.find(tag_class(None, "contractor-rating-review-count"))
    rating = root.find(tag_attr("meta", "itemprop", "ratingValue"))
    fills = [n.text() for n in root.find_all(tag_class(None, "bar-graph-fill-text"))]
    activity = []
    for table in root.find_all(tag_class("table", "bar-graph-set")):
        for row in table.find_all(lambda n: n.tag == "tr"):
            cells = list(row.find_all(lambda n: n.tag == "td"))
            label = None
            if len(cells) >= 2:
                label = _text_or_none(cells[1].find(tag_class("span", "bar-graph-right-text")))
            position = len(activity)
            activity.append({"label": label, "value": fills[position] if position < len(fills) else None})
    return {
        "attributes": attributes,
        "numb_permits": badges[1].text() if len(badges) >= 2 else None,
        "review_text": _text_or_none(reviews),
        "rating_text": None if rating is None else rating.attrs.get("content"),
        "activity": activity,
    }


def permit_parts(html: str | None) -> dict:
    """Status and inspection history cell texts and the full description of a permit page."""
    root = parse(html)
    tables = list(root.find_all(tag_class("table", "table", "table-details")))

    def body_rows(table: Node) -> list[list[str]]:
        rows = []
        for body in table.find_all(lambda n: n.tag == "tbody"):
            for row in body.find_all(lambda n: n.tag == "tr"):
                rows.append([cell.text() for cell in row.find_all(lambda n: n.tag == "td")])
        return rows

    datalist = root.find(tag_class("dl", "dl-horizontal", "xs-datalist"))
    items = [] if datalist is None else list(datalist.find_all(lambda n: n.tag == "dd"))
    return {
        "table_count": len(tables),
        "status_rows": body_rows(tables[0]) if tables else [],
        "inspection_rows": body_rows(tables[-1]) if tables else [],
        "full_description": items[6].text() if len(items) >= 7 else None,
        "has_description": len(items) >= 7,
    }
