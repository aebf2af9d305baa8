"""The main text of web pages by tree scoring.

Every paragraph gives points for its length and its commas to the elements
around it; an element loses points by the share of its text that is linked. The
best element and those of its siblings that aren't mostly links hold the article.
Elements that serve the page rather than the article, told by their tag, role or
class, count for nothing and are left out wherever they stand. Names can mislead,
and some pages are one large form: what surrounds the article or most of the
page's text stays. So do an article's own header, if it has a heading, and parts
of an article whose name only begins like that of a menu or notice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape

from pyspark.sql import DataFrame

from .textwise import add_columns

#: Elements without article text.
LEFT_OUT = frozenset(
    "nav header footer aside form menu dialog button select option datalist fieldset label input head"
    " svg math canvas iframe object audio video map noscript template noframes".split()
)
#: Elements whose content is not markup.
RAW = "script|style|title|textarea|xmp|noscript|noframes|iframe"
#: Elements that text does not flow across.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " blockquote pre figure figcaption address details summary center hgroup search".split()
) | LEFT_OUT
#: Elements that end an open one of the same group inside the same parent.
ITEMS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
LISTS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table"}
EMPTY = frozenset("input".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())

#: Parts of class names and ids that mark an element as not of the article, and as of it.
PAGE_WORDS = (
    r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|sidebar|sidenav|side|rail|menu|nav|navbar|navigation|breadcrumbs?"
    r"|footer|header|masthead|topbar|toolbar"
    r"|cookies?|gdpr|consent|notices?|notification|alert|popup|modal|overlay|newsletter|subscribe|signup|login"
    r"|shar(?:e|ing)|social|related|recommended|widget|pagination|pager|skip"
)
#: What may follow them in such a name and leaves no doubt.
LAYOUT_WORDS = (
    r"left|right|top|bottom|main|primary|secondary|inner|outer|content|container|wrapper|wrap|box|block|bar|area|section|panel"
    r"|list|items?|links?|buttons?|icons?|text|title|message|unit|slot|image"
)
DISCUSSION_WORDS = r"comments?|commentlist|disqus|respond|repl(?:y|ies)|discussion"
ARTICLE_WORDS = r"article|articlebody|content|entry|main|post|story|text|body|prose"

_token = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{RAW})\b[^>]*>.*?(?:</(?:{RAW})\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^"'<>])*+)>|<[!?/][^>]*>""",
    re.I | re.S,
).finditer
_attribute = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
_whole_page_part = re.compile(
    rf"hidden|(?:(?!has|with|no)[a-z]+[-_])?(?:{PAGE_WORDS})(?:[-_](?:{PAGE_WORDS}|{LAYOUT_WORDS}|\d+))*", re.I
).fullmatch
_page_part = re.compile(rf"hidden|(?:(?!has|with|no)[a-z]+[-_])?(?:{PAGE_WORDS})(?:[-_][a-z0-9_-]*)?", re.I).fullmatch
_discussion_part = re.compile(rf"(?:(?!has|with|no)[a-z]+[-_])?(?:{DISCUSSION_WORDS})(?:[-_][a-z0-9_-]*)?", re.I).fullmatch
_article_part = re.compile(rf"(?:[a-z]+[-_])*(?:{ARTICLE_WORDS})(?:[-_][a-z0-9_-]*)?", re.I).fullmatch

#: Characters from which a paragraph gets a point of its own.
PARAGRAPH = 25
#: Points of elements that name themselves the article.
NAMED = 25
#: Ways to be left out: for certain, or unless the article is inside. Discussions are often longer than their article.
#: Inside an article, doubtful elements go if they are mostly links, and headers if they have no heading.
CERTAIN, PAGE, DISCUSSION, DOUBTFUL, HEADER = 1, 2, 3, 4, 5


class _Element:
    __slots__ = ("tag", "parent", "out", "points", "length", "linked")

    def __init__(self, tag: str, parent: int, out: int, points: float):
        self.tag, self.parent, self.out, self.points = tag, parent, out, points
        self.length = self.linked = 0


def _judge(tag: str, attributes: str, inside: bool) -> tuple[int, float]:
    """Whether and how an element, perhaps inside an article, is left out, and the points that its names give."""
    out, points = 0, NAMED if tag in ("article", "main") else 0
    if tag in LEFT_OUT:
        out = PAGE if tag in ("form", "fieldset") else HEADER if tag == "header" and inside else CERTAIN
    if attributes and out != CERTAIN:
        for name, *values in _attribute.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "role":
                out = out or PAGE * (value.lower() in ROLES)
                points += NAMED * (value.lower() in ("main", "article"))
            elif name == "hidden" or name == "aria-hidden" and value.lower() == "true":
                out = out if value.lower() == "until-found" else CERTAIN
            elif name == "style":
                out = CERTAIN if "display:none" in value.lower().replace(" ", "") else out
            elif name in ("class", "id"):
                words = value.split()
                if tag not in ("html", "body", "main", "article"):
                    sure = PAGE * any(map(_page_part if not inside else _whole_page_part, words))
                    out = out or DISCUSSION * any(map(_discussion_part, words)) or sure or DOUBTFUL * any(map(_page_part, words))
                elif tag == "article" and any(re.match("comment|reply|ad", word, re.I) for word in words):
                    out = out or DISCUSSION
                points += NAMED * any(map(_article_part, words))
            if out == CERTAIN:
                break
    return out, min(points, NAMED)


def _parse(html: str) -> tuple[list[_Element], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its texts with their element; breaks are spaces."""
    elements = [_Element("html", 0, 0, 0)]
    texts: list[tuple[int, str]] = []
    stack, link, at = [0], 0, 0
    opened: Counter[str] = Counter()  # tags of the elements in ``stack``

    def close(depth: int) -> None:
        for number in stack[depth:]:
            opened[elements[number].tag] -= 1
        del stack[depth:]

    def add(text: str) -> None:
        element = elements[stack[-1]]
        if "&" in text:
            text = unescape(text)
        texts.append((stack[-1], text))
        size = len(text.strip())
        element.length += size
        element.linked += size if link else 0

    for match in _token(html):
        if match.start() > at:
            add(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag == "a":
            link = 0 if match[1] else len(stack)
        elif tag in ("br", "hr", "img"):
            texts.append((stack[-1], " "))
        elif tag in BLOCKS and not match[1]:
            if tag in ITEMS:
                same, around = ITEMS[tag].split(), LISTS[tag].split()
                for depth in range(len(stack) - 1, 0, -1) if any(opened[other] > 0 for other in same) else ():
                    if elements[stack[depth]].tag in around:
                        break
                    if elements[stack[depth]].tag in same:
                        close(depth)
                        break
            elif elements[stack[-1]].tag == "p":
                close(-1)
            if link > len(stack):
                link = 0
            texts.append((stack[-1], " "))
            out, points = _judge(tag, match[3], opened["article"] > 0)
            if tag in EMPTY or match[3].endswith("/") and tag not in BLOCKS:
                continue
            elements.append(_Element(tag, stack[-1], out, points))
            stack.append(len(elements) - 1)
            opened[tag] += 1
        elif opened[tag] > 0:
            depth = next(d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag)
            texts.append((stack[-1], " "))
            close(depth)
            if link > len(stack):
                link = 0
            texts.append((stack[-1], " "))
    if at < len(html):
        add(html[at:])
    return elements, texts


def _paragraph_points(element: _Element, commas: int) -> float:
    return (element.length >= PARAGRAPH) + commas + min(element.length / 100, 3) if element.length else 0


def _leave_out(elements: list[_Element], commas: list[int]) -> None:
    """Settle which elements are left out, with all that is in them.

    Those around the largest article stay, and those that hold most of the page's
    text, discussions not counted. A discussion stays if hardly anything else would.
    """
    size, linked, headed = ([getattr(element, name) for element in elements] for name in ("length", "linked", "tag"))
    headed = [tag[0] == "h" and tag[1:].isdigit() for tag in headed]
    for number in range(len(elements) - 1, 0, -1):
        element, parent = elements[number], elements[number].parent
        if element.out == DOUBTFUL:
            element.out = PAGE if 2 * linked[number] > size[number] else 0
        elif element.out == HEADER:
            element.out = 0 if headed[number] else CERTAIN
        size[parent] += size[number]
        linked[parent] += linked[number]
        headed[parent] = headed[parent] or headed[number]
    own = [
        _paragraph_points(element, count) * (1 - element.linked / element.length) if element.length else 0.0
        for element, count in zip(elements, commas)
    ]
    held, kept = own.copy(), 0.0
    sure, stays = [False] * len(elements), [True] * len(elements)
    for number, element in enumerate(elements):
        sure[number] = element.out == CERTAIN or number > 0 and sure[element.parent]
    for number in range(len(elements) - 1, 0, -1):
        if elements[number].out != DISCUSSION:
            held[elements[number].parent] += held[number]
    for tag in ("article", "main"):
        named = [n for n, element in enumerate(elements) if element.tag == tag and not element.out and not sure[n] and held[n]]
        around = max(named, key=held.__getitem__, default=0)
        while around:
            elements[around].out = 0
            around = elements[around].parent
    total = held[0]
    for number, element in enumerate(elements):
        stays[number] = stays[element.parent] and (not element.out or element.out == PAGE and held[number] > total / 2)
        kept += own[number] * stays[number]
    for number, element in enumerate(elements):
        if element.out == DISCUSSION and not elements[element.parent].out and held[number] > 9 * kept:
            element.out = 0
            kept, total = kept + held[number], total + held[number]
        elif element.out == PAGE and held[number] > total / 2:
            element.out = 0
        element.out = element.out or elements[element.parent].out


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, with single spaces."""
    elements, texts = _parse(html or "")
    commas = [0] * len(elements)
    for number, text in texts:
        commas[number] += text.count(",")
    _leave_out(elements, commas)
    total = [0] * len(elements)
    linked = [0] * len(elements)
    for number in range(len(elements) - 1, -1, -1):
        element = elements[number]
        if element.out:
            continue
        if element.length:
            points = _paragraph_points(element, commas[number])
            # a paragraph counts for what is around it, running text also for its own element
            to, share = (element.parent if element.tag != "div" else number), 1.0
            for level in range(5):
                elements[to].points += points * share
                if not to:
                    break
                to, share = elements[to].parent, 1 / 2 if not level else 1 / (3 * level + 3)
        total[number] += element.length
        linked[number] += element.linked
        if number:
            total[element.parent] += total[number]
            linked[element.parent] += linked[number]
    score = [
        0 if element.out or not total[number] else element.points * (1 - linked[number] / total[number])
        for number, element in enumerate(elements)
    ]
    best = max(range(len(elements)), key=lambda number: (score[number], -number))
    if not total[best]:
        best = 0  # nothing scores: all that is not left out
    around = best
    while around:  # an article that surrounds the best element is the article
        around = elements[around].parent
        if elements[around].tag in ("article", "main"):
            best = around
            if elements[around].tag == "article":
                break
    chosen = [False] * len(elements)
    for number, element in enumerate(elements):
        beside = (
            best
            and number != best
            and element.parent == elements[best].parent
            and (elements[best].tag not in ("article", "main") or element.tag == elements[best].tag)
            and 2 * linked[number] <= total[number]
        )
        chosen[number] = not element.out and (number == best or beside or number > 0 and chosen[element.parent])
    return " ".join("".join(text for number, text in texts if chosen[number]).split())


def extract_main_text(pages: DataFrame, *, html: str = "html", drop: Sequence[str] = ("html",)) -> DataFrame:
    """Every row with ``text``, the page's main text, and without its markup.

    Whole pages are read. NULL, empty and textless pages have an empty text;
    repeated rows stay repeated. A column that is already called ``text`` is
    replaced. Nothing is shuffled.
    """
    return add_columns(pages, html, "text string", lambda: lambda pages: [list(map(main_text, pages))], drop=drop)
