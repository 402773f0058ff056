"""A lenient HTML parser that stores the block structure of web pages as flat arrays of nodes.

Block elements are the inner nodes, and the text runs between them are the leaves. Content that a browser does not
render as body text is excluded: scripts, styles, comments, embedded objects, form controls and hidden elements.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np

# HTML block elements, grouped by semantic role.
TAG_KINDS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "inset": "blockquote pre figure figcaption details summary",
    "box": "body div section center hgroup address",
    "article": "article",
    "main": "main",
    "header": "header",
    "footer": "footer",
    "nav": "nav menu",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
}
# Common keywords in class, id and role attributes, grouped by the page section they indicate.
ATTRIBUTE_CUES = {
    "content cue": "article|body|content|entry|main|post|prose|story|text",
    "header cue": "banner|brand(ing)?|hdr|head|header|logo|masthead|top|topbar",
    "footer cue": "bottom|colophon|contentinfo|copyright|foot|footer|ftr|imprint|legal",
    "menu cue": (
        "(bread)?crumbs?|links|[a-z]*menu|menubar|(main|side|sub|top)?nav(bar|igation)?|pager|pagination|skip|toolbar"
    ),
    "sidebar cue": (
        "aside|complementary|popular|rail|recommend[a-z]*|related|side(bar)?|tags|teasers?|trending|widgets?"
    ),
    "notice cue": (
        "alert(dialog)?|consent|cookie[a-z]*|dialog|disclaimer|gdpr|modal|notices?|notification|overlay|popup"
    ),
    "advert cue": "ads?|ad(box|sense|slot|unit)|adsbygoogle|advert[a-z]*|affiliate|promo[a-z]*|sponsor[a-z]*",
    "form cue": "form|login|newsletter|search|signin|signup|subscribe|subscription",
    "comment cue": "cmts?|comment(s|list)?|discussion|disqus|feedback|repl(y|ies)|respond|responses?|thread",
    "social cue": "follow|share|sharing|social",
}
NODE_FLAGS = (*TAG_KINDS, *ATTRIBUTE_CUES)
COLUMNS = (
    "parent",
    "end",
    "marks",
    "signature",
    "chars",
    "link_chars",
    "words",
    "inline_tags",
    "controls",
)
_END, _INLINE_COUNT, _CONTROL_COUNT = map(
    COLUMNS.index, ("end", "inline_tags", "controls")
)

# Void elements, raw text elements, elements whose content is not body text, and form controls.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
_NON_CONTAINER_TAGS = frozenset([*_VOID_TAGS, *_RAW_TEXT_TAGS, "html", "head"])
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Maps a start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_ENDS = {
    "li": ("li",),
    **dict.fromkeys(_HEADINGS, _HEADINGS),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody")),
}
_BLOCK_TAG_FLAGS = {
    tag: 1 << NODE_FLAGS.index(kind)
    for kind, tags in TAG_KINDS.items()
    for tag in tags.split()
}
_CUE_PATTERNS = [
    (re.compile(rf"\b(?:{words})\b"), 1 << NODE_FLAGS.index(cue))
    for cue, words in ATTRIBUTE_CUES.items()
]
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_SCRIPT_MARK = re.compile(r"<!(?=--)|-->|</?script(?=[\s/>])", re.I)
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names that do not indicate an element's role: those generated by build tools and those that describe state.
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*")
_STATE_NAME = re.compile(
    r"^(has|no|with|without|tag|category)[-_]|[-_](closed|disabled|enabled|free|open)$"
)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Forest:
    """DOM nodes for a batch of pages, in document order. Each root is its own parent; subtrees span [node, `end`)."""

    columns: dict[str, np.ndarray]
    texts: list[str]
    roots: np.ndarray

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse full HTML pages. Accepts any string, including markup with misnested or unclosed tags."""
    parser = _PageParser()
    roots = [parser.read(page) for page in pages]
    table = np.array(parser.nodes, np.int64).reshape(-1, len(COLUMNS))
    return Forest(
        dict(zip(COLUMNS, table.T.copy())), parser.texts, np.array(roots, np.int64)
    )


class _OpenElement(NamedTuple):
    """An open element, its nearest block node (itself or an ancestor), and the state its text inherits."""

    tag: str
    node: int
    is_block: bool
    hidden: bool
    linked: bool
    inline_cues: int


class _PageParser:
    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._known_attributes: dict[str, tuple[int, int, bool]] = {}

    def read(self, page: str) -> int:
        root = self._add(len(self.nodes), 0, 0)
        self._stack = [_OpenElement("", root, True, False, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._run, self._link_chars, self._run_cues = [], 0, -1
        position = int(page.startswith("\ufeff"))
        while match := _MARKUP.search(page, position):
            if match.start() > position:
                self._text(page[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag := tag.lower(), attributes)
                if tag in _RAW_TEXT_END and not _is_self_closing(attributes):
                    position = (
                        _find_script_end(page, position)
                        if tag == "script"
                        else position
                    )
                    position = _RAW_TEXT_END[tag].search(page, position).end()
        self._text(page[position:])
        self._close_from(0)
        return root

    def _add(
        self,
        parent: int,
        flags: int,
        signature: int,
        text: str = "",
        link_chars: int = 0,
        words: int = 0,
    ) -> int:
        self.nodes.append(
            [
                parent,
                len(self.nodes) + 1,
                flags,
                signature,
                len(text),
                link_chars,
                words,
                0,
                0,
            ]
        )
        self.texts.append(text)
        return len(self.nodes) - 1

    def _text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.hidden:
            return
        self._run.append(
            unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )
        if text and not text.isspace():
            self._link_chars += parent.linked * len(self._run[-1])
            self._run_cues &= parent.inline_cues

    def _end_run(self) -> None:
        if self._run:
            if words := "".join(self._run).split():
                text = " ".join(words)
                self._add(
                    self._stack[-1].node,
                    self._run_cues,
                    0,
                    text,
                    min(self._link_chars, len(text)),
                    len(words),
                )
            self._run, self._link_chars, self._run_cues = [], 0, -1

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAG_FLAGS or tag == "hr":
            for tag_to_close in ("p", *_IMPLIED_ENDS.get(tag, ())):
                if (depths := self._depths[tag_to_close]) and self._stack[
                    depths[-1]
                ].node == self._stack[-1].node:
                    self._close_from(depths[-1])
        elif tag in ("a", "button") and self._stack[-1].tag == tag:
            self._end_tag(tag)
        if attributes not in self._known_attributes:
            self._known_attributes[attributes] = _parse_attributes(attributes)
        cues, signature, hidden = self._known_attributes[attributes]
        parent = self._stack[-1]
        # Treat a hidden body as visible, since pages only hide it until their scripts have run.
        hidden = (hidden and tag != "body") or parent.hidden or tag in _HIDDEN_TAGS
        if not hidden and (tag in _BLOCK_TAG_FLAGS or tag in ("br", "hr")):
            self._end_run()
        if tag in _BLOCK_TAG_FLAGS:
            node = self._add(
                parent.node,
                _BLOCK_TAG_FLAGS[tag] | cues,
                signature + _BLOCK_TAG_FLAGS[tag],
            )
            element = _OpenElement(
                tag, node, True, hidden, parent.linked, parent.inline_cues
            )
        else:
            self.nodes[parent.node][
                _CONTROL_COUNT if tag in _CONTROL_TAGS else _INLINE_COUNT
            ] += 1
            if tag in _NON_CONTAINER_TAGS or (
                tag != "a" and _is_self_closing(attributes)
            ):
                return
            linked = parent.linked or (tag == "a" and "href" in attributes.lower())
            element = _OpenElement(
                tag, parent.node, False, hidden, linked, parent.inline_cues | cues
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def _end_tag(self, tag: str) -> None:
        if tag in _HEADINGS:
            # Any heading end tag closes the open heading, regardless of level.
            tag = max(_HEADINGS, key=lambda heading: self._depths[heading][-1:])
        depths = self._depths[tag]
        if not depths:
            if tag in ("p", "br"):
                self._end_run()
            return
        element = self._stack[depths[-1]]
        # A misnested end tag of a formatting-only element does not close blocks opened inside it.
        is_formatting = not (
            element.is_block or element.hidden or element.linked or element.inline_cues
        )
        if not is_formatting or element.node == self._stack[-1].node:
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1]
            if element.is_block:
                if not element.hidden:
                    self._end_run()
                self.nodes[element.node][_END] = len(self.nodes)
            self._depths[self._stack.pop().tag].pop()


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted value such as src=/ads/."""
    return attributes.endswith("/") and (
        attributes.endswith(('"/', "'/")) or "=" not in attributes.split()[-1]
    )


def _find_script_end(page: str, position: int) -> int:
    """Return the offset of a script's end tag, skipping nested script tag pairs that appear after `<!--`."""
    in_comment = in_nested_script = False
    for token in _SCRIPT_MARK.finditer(page, position):
        match token[0].lower():
            case "<!":
                in_comment = True
            case "-->":
                in_comment = in_nested_script = False
            case "<script":
                in_nested_script = in_comment
            case _ if in_nested_script:
                in_nested_script = False
            case _:
                return token.start()
    return len(page)


def _parse_attributes(attributes: str) -> tuple[int, int, bool]:
    """Return an element's cue bitmask, a hash of its class attribute, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    semantic_names = _GENERATED_NAME.sub(
        "", " ".join(name for name in names if not _STATE_NAME.search(name))
    )
    tokens = " ".join(_NAME_PART.findall(semantic_names)).lower()
    cues = (
        sum(bit for pattern, bit in _CUE_PATTERNS if pattern.search(tokens))
        if tokens
        else 0
    )
    # hidden="until-found" marks a collapsed section that readers can expand, so treat it as visible.
    hidden = values.get("hidden") not in (None, "until-found") or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return cues, zlib.crc32(values.get("class", "").encode()), hidden
