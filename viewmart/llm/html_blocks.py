"""Flatten an HTML page into text blocks annotated with their markup context.

No DOM tree is built. A single pass over the tags maintains a stack of open elements, tolerates
unclosed tags and unmatched closing tags, and runs in linear time on any input.
"""

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories.
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr
    """.split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
SIBLING_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_NON_BLOCK_TAGS = INLINE_TAGS | NON_TEXT_TAGS

# Keywords in an element's class, id or role that indicate main content or boilerplate.
MAIN_CONTENT_WORDS = frozenset(
    "article articlebody content entry main post story".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disclaimer foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    search share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Classes such as "has-sidebar" or "tag-cookies" don't describe the element's own role.
_QUALIFIERS = frozenset("category has no tag with without".split())

# Id of the root element, which contains all others.
ROOT_ELEMENT_ID = 0

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*>?
           | (/?)([a-zA-Z][^\s/>]*) ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*) >? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementContext(NamedTuple):
    """Flags that text inherits from its enclosing elements. ``furniture`` marks boilerplate."""

    hidden: bool = False
    link: bool = False
    heading: bool = False
    article: bool = False
    main: bool = False
    furniture: bool = False
    form: bool = False


class Block(NamedTuple):
    """The text between block-level tags, with its link density (the fraction inside links).

    ``parent`` and ``grandparent`` are the ids of its element's two nearest block-level ancestors.
    """

    text: str
    link_density: float
    setting: ElementContext
    parent: int = ROOT_ELEMENT_ID
    grandparent: int = ROOT_ELEMENT_ID

    @property
    def words(self) -> int:
        """The word count, estimated from the byte length for scripts written without spaces."""
        return max(self.text.count(" ") + 1, len(self.text.encode()) // 12)


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    blocks, parts = [], []
    for part in _iter_visible_text(html):
        if part is not None:
            parts.append(part)
        elif parts:
            if text := " ".join("".join(part.text for part in parts).split()):
                sizes = [len(part.text.strip()) for part in parts]
                link_chars = sum(
                    size for size, part in zip(sizes, parts) if part.setting.link
                )
                longest = parts[sizes.index(max(sizes))]
                blocks.append(
                    longest._replace(text=text, link_density=link_chars / sum(sizes))
                )
            parts = []
    return blocks


def _iter_visible_text(html: str) -> Iterator[Block | None]:
    """Yield each visible text fragment between tags, and None at each block boundary."""
    stack, position = _OpenElementStack(), 0
    while position < len(html):
        markup = _MARKUP.search(html, position)
        text = html[position : markup.start() if markup else None]
        if text and not stack.setting.hidden:
            yield stack.holding(_decode_entities(text))
        if not markup:
            break
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS:
            if not closing and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).end()
        elif tag == "br":
            yield stack.holding(" ")
        elif tag:
            was_hidden = stack.setting.hidden
            stack.close(tag) if closing else stack.open(tag, attributes)
            if tag not in _NON_BLOCK_TAGS and not (was_hidden and stack.setting.hidden):
                yield None
    yield None


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python won't parse integers with thousands of digits, and no valid code point is that long.
    return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))


class _OpenElementStack:
    """A stack of open elements, each stored with the context to restore when it closes."""

    def __init__(self):
        self.setting = ElementContext()
        self._innermost = (ROOT_ELEMENT_ID, ROOT_ELEMENT_ID, ROOT_ELEMENT_ID)
        self._numbers = itertools.count(ROOT_ELEMENT_ID + 1)
        self._stack: list[tuple[str, ElementContext, tuple[int, ...]]] = []
        self._counts: Counter[str] = Counter()

    def holding(self, text: str) -> Block:
        """Wrap ``text`` in a block with the current context and ancestor ids."""
        return Block(text, 0.0, self.setting, *self._innermost[1:])

    def open(self, tag: str, attributes: str) -> None:
        """Push an element onto the stack, unless it is void or self-closing."""
        if tag in VOID or attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        current_tag = self._stack[-1][0] if self._stack else None
        if (tag == current_tag and tag in SIBLING_CLOSED_TAGS) or (
            current_tag == "p" and tag not in _NON_BLOCK_TAGS
        ):
            self.close(current_tag)
        self._stack.append((tag, self.setting, self._innermost))
        if tag not in INLINE_TAGS and tag not in ("html", "head", "body"):
            self._innermost = (next(self._numbers), *self._innermost[:2])
        self._counts[tag] += 1
        self.setting = _derive_child_context(self.setting, tag, attributes)

    def close(self, tag: str) -> None:
        """Pop the innermost element with this tag, if any, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._counts[tag]:
            closed_tag, self.setting, self._innermost = self._stack.pop()
            self._counts[closed_tag] -= 1


@lru_cache(maxsize=1024)
def _derive_child_context(
    outer: ElementContext, tag: str, attributes: str
) -> ElementContext:
    if tag in ("html", "body"):
        return outer
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    words = _extract_name_words(
        " ".join(attrs.get(name, "") for name in ("class", "id", "role", "itemprop"))
    )
    boilerplate_signals = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    # An article's own header contains its title, so it isn't boilerplate.
    if outer.article or (outer.main and words & MAIN_CONTENT_WORDS):
        boilerplate_signals -= {"header"}
    is_main_landmark = tag == "main" or attrs.get("role") == "main"
    is_main = tag in ("article", "main") or bool(words & MAIN_CONTENT_WORDS)
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    return ElementContext(
        hidden=outer.hidden or is_hidden or tag in NON_TEXT_TAGS,
        link=outer.link or (tag == "a" and "href" in attrs),
        heading=tag in HEADING_TAGS or (outer.heading and tag in INLINE_TAGS),
        article=outer.article or tag == "article",
        main=outer.main or is_main,
        furniture=bool(boilerplate_signals)
        or (outer.furniture and not is_main_landmark),
        # Some sites wrap a whole page in a form.
        form=tag == "form" or (outer.form and not is_main),
    )


def _extract_name_words(names: str) -> set[str]:
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return {
        word
        for words in tokenized
        if _QUALIFIERS.isdisjoint(words[:-1])
        for word in words
    }
