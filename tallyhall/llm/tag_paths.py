"""Parse an HTML page into text blocks, labelling each text fragment with its root-to-leaf tag path."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Synthetic tag that distinguishes a table cell containing an <h1> from other cells with the same tag path.
HEADED_CELL_TAG = "headed cell"

# Block-level elements, void elements, and elements that are never rendered as text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_IGNORED_TAGS = frozenset(("html", "head", "body"))

# Start tag -> (open elements it implicitly closes, containers that prevent this when they lie in between).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Subheadings that start a comments or related-articles section, in English, French, German and Spanish.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|commentaires|kommentare|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|responses?|replies|reply)|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)


@dataclass(eq=False)
class TagPath:
    """A node in the page's tag path tree, shared by elements whose tags and names match from the root down."""

    parent: "TagPath | None"
    tag: str
    names: frozenset[str] = frozenset()
    unseen: bool = False
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


Block = list[tuple[TagPath, str]]


def get_block_text(block: Block) -> str:
    """Return the text of a block with whitespace collapsed to single spaces."""
    return " ".join("".join(text for _, text in block).split())


def parse_page(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return all tag paths, parents first, and the visible text blocks in document order."""
    parser = _PageParser()
    # Browsers treat a marked section as a comment, but the standard library parser may raise on it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.paths, [
        block for block in parser.blocks if any(text.strip() for _, text in block)
    ]


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.paths = [TagPath(None, "body")]
        self.blocks: list[Block] = [[]]
        self._open = [self.paths[0]]
        self._depths: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._end_implied(("p",), ())
            self._end_block()
        self._end_implied(*_IMPLIED_END_TAGS.get(tag, ((), ())))
        if tag == "h1" and self._open[-1].tag == "td":
            self.handle_starttag(HEADED_CELL_TAG, [])
        if tag == "br":
            self.handle_data(" ")
        elif (
            tag not in _VOID_TAGS
            and tag not in _IGNORED_TAGS
            and not self._is_heading_anchor(tag, attrs)
        ):
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(self._path_below(self._open[-1], tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in HEADING_TAGS:
            self._end_implied((tag,), ())
        elif self._innermost(HEADING_TAGS):
            heading = self.blocks[-1]
            self._end_implied(HEADING_TAGS, ())
            if tag != "h1" and _TRAILING_SECTION_PATTERN.fullmatch(
                get_block_text(heading)
            ):
                # Treat the rest of the enclosing element as if it were marked up as a comments section.
                heading.clear()
                self.handle_starttag("aftermatter", [("class", "comments")])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self.blocks[-1].append((self._open[-1], data))

    def _is_heading_anchor(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Return whether this is a link inside a heading that does not point to another page."""
        return (
            tag == "a"
            and self._innermost(HEADING_TAGS) > 0
            and (dict(attrs).get("href") or "#").startswith("#")
        )

    def _path_below(
        self, parent: TagPath, tag: str, attributes: dict[str, str | None]
    ) -> TagPath:
        labels = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).split()
        words = _NAME_WORD_PATTERN.findall(
            " ".join(
                label for label in labels if not _MODIFIER_CLASS_PATTERN.match(label)
            )
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        key = (
            tag,
            frozenset(map(str.lower, words)),
            bool(parent.unseen or tag in _NON_CONTENT_TAGS or is_hidden),
        )
        if key not in parent.children:
            parent.children[key] = TagPath(parent, *key)
            self.paths.append(parent.children[key])
        return parent.children[key]

    def _end_implied(self, tags, containers) -> None:
        depth = self._innermost(tags)
        if depth > self._innermost(containers):
            while len(self._open) > depth:
                closed = self._open.pop()
                self._depths[closed.tag].pop()
                if closed.tag in BLOCK_TAGS and not self._open[-1].unseen:
                    self._end_block()

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
