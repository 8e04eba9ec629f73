"""A small hand-labelled training set for the block classifier.

The layouts are synthetic and modelled on common page types. Each block is encoded as its region,
its word count and, after a slash, its link word count. ``h`` marks a heading and ``+`` main text.
The regions are ``A`` for an article element, ``M`` for another main content container, ``F`` for
marked-up boilerplate such as a menu or a comment, and ``U`` for anything else.
"""

import re
from collections.abc import Iterator

from viewmart.llm.html_blocks import Block, ElementContext

LAYOUTS = {
    "news story": """
        U3/3 F2/2 F1/1 F1/1 F1/1 F2/2 F24/2 +Ah9 +A28 +A54/3 +A41 F7 +A63/5 +A12 +Ah4 +A47 +A35/2
        A6/5 Fh2 F8/8 F9/9 F7/7 F11 F1/1 F2/2
    """,
    "blog post with comments": """
        Fh3/3 F7 F1/1 F1/1 F1/1 +Ah6 +A72/4 +A3 +A95/9 +A44 +A1 +A58 F5/4 Fh2 F4/2 F46 F1/1 F4/2 F18
        F1/1 F2 F1 U9/2
    """,
    "recipe": """
        F1/1 F1/1 F2/2 M5/4 +Mh4 +M38 +Mh1 +M3 +M4 +M2 +M5 +Mh1 +M24 +M31 +M19 +M1 M3/3 F16 F6/6
        U12/3
    """,
    "manual page": """
        U2/2 F1/1 F3/3 F2/2 F2/2 F4/4 +Mh2 +M33/2 +M7 +M26/6 +Mh3 +M49 +M11 +M17/5 +M22 M3/3 M2/2
        U14/4
    """,
    "encyclopedia entry": """
        F2/2 F1/1 F2/2 F1 +Mh2 +M86/19 +M64/15 +Mh1 +M118/21 +M45/14 +Mh2 +M77/11 M2/2 M3/3 M1/1
        U31/6 U2/2 U1/1
    """,
    "short notice": "F1/1 F1/1 F1/1 F9 +Ah7 +A14 +A2 F12",
    "one-line post": "F2/2 F1/1 U5 +Ah1 +A4 U17 F3/3 F8",
    "poem": "U4 F1/1 F2/2 +Ah2 +A7 +A6 +A8 +A5 +A7 +A3 A2/2 U6 F10/2",
    "interview": """
        F1/1 F1/1 F1/1 U36/2 +Ah8 +A57 +A9 +A84 +A6 +A1 +A11 +A132/4 F19/3 +A40 +A10/4 A9/9 Uh3 U7/7
        U25 U8/8 U22 F5
    """,
    "report with a table": """
        F3/3 F1/1 +Ah5 +A61 +A1 +A1 +A2 +A1 +A1 +A2 +A48/3 +A210 +A8/3 F42 F13/13 U6/1
    """,
    "home page of a society": """
        Uh4 U1/1 U2/2 U1/1 U1/1 +Mh3 +M52 +M29/3 +M68 +M20 U3/3 U4/4 U2/2 U8
    """,
    "essay": "U7/6 +Mh6 +M154 +M98/2 +M187 +M15 +M121 +M76 M3/3 U5 U4/4",
    "old table layout": """
        U1/1 U1/1 U2/2 U1/1 U2/2 +Uh5 +U43 +U67/4 +U9 +U51 +U18 U3/3 U8/7 U7
    """,
    "plain letter": "U5/4 +Uh3 +U34 +U80 +U27 +U56/2 +U23 U6/6 U2/2 U9/1",
    "bare text": "+Uh4 +U60 +U35 +U8 +U48",
    "single paragraph": "+U75",
    "two paragraphs": "+U31 +U44",
    "note above a footer": "+U52 +U19 +U66 U4/4 U6",
    "text below a menu": "U1/1 U1/1 U2/2 +U39 +U91 +U28",
    "commented reading list": "F1/1 F2/2 +Ah3 +A26 +A14/7 +A11/6 +A19/8 +A5/3 A4/4 F7",
    "list of links": "F1/1 F1/1 Mh2 M6/6 M3 M8/8 M3 M5/5 M3 M9/9 M3 M4/3 F9",
    "sign-in page": "F2/2 F1/1 Fh2 F2 F1 F3/3 F6/2 U4 U1/1 U1/1",
}

_BLOCK = re.compile(r"(\+?)([AMFU])(h?)(\d+)(?:/(\d+))?")
# Markup quality varies across sites, so augment each layout with less semantic variants.
_MARKUP_LEVELS = ({}, {"A": "M"}, {"A": "U", "M": "U"}, {"A": "U", "M": "U", "F": "U"})


def iter_labelled_pages() -> Iterator[tuple[list[Block], list[bool]]]:
    """Yield the blocks and main-text labels of each layout at each markup level."""
    for layout in LAYOUTS.values():
        entries = _BLOCK.findall(layout)
        for region_map in _MARKUP_LEVELS:
            blocks = [
                _block(region_map.get(region, region), *fields)
                for _, region, *fields in entries
            ]
            yield blocks, [bool(is_main) for is_main, *_ in entries]


def _block(region: str, heading: str, n_words: str, n_link_words: str) -> Block:
    context = ElementContext(
        heading=bool(heading),
        article=region == "A",
        main=region in "AM",
        furniture=region == "F",
    )
    return Block(
        " ".join(["word"] * int(n_words)),
        int(n_link_words or 0) / int(n_words),
        context,
    )
