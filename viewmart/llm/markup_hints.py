"""Derive a main-content hint for each block from the markup of the whole page."""

import re
from collections import Counter
from collections.abc import Sequence

from viewmart.llm.html_blocks import ROOT_ELEMENT_ID, Block

# Hint values, ordered from least to most likely to be main text.
IN_FURNITURE, BESIDE_MAIN, UNMARKED, IN_MAIN, IN_ARTICLE = range(5)

_COMMENTS_TITLE = re.compile(
    r"(?:\d+ |reader |user )?(?:comments|responses|kommentare|commentaires|comentarios)[ :(\d)]*"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Prefer the best candidate's parent if it reaches at least this fraction of the candidate's score.
_COMPETING_CANDIDATE_RATIO = 0.75


def compute_markup_hints(blocks: Sequence[Block]) -> list[int]:
    """Compute block hints from article elements, falling back to main containers, then nesting."""
    is_wrapped_in_form = all(block.setting.form for block in blocks)
    comments_start = _find_comments_start(blocks)
    content = {
        i: block
        for i, block in enumerate(blocks[:comments_start])
        if not block.setting.furniture
        and (is_wrapped_in_form or not block.setting.form)
    }
    prose_contexts = [
        block.setting for block in content.values() if block.link_density < 0.5
    ]
    if any(context.article for context in prose_contexts):
        hints = {i: IN_ARTICLE for i, block in content.items() if block.setting.article}
    elif any(context.main for context in prose_contexts):
        hints = {i: IN_MAIN for i, block in content.items() if block.setting.main}
    else:
        hints = _infer_hints_from_nesting(content)
    return [
        hints.get(i, BESIDE_MAIN) if i in content else IN_FURNITURE
        for i in range(len(blocks))
    ]


def _find_comments_start(blocks: Sequence[Block]) -> int | None:
    """Return the index of the first title like "3 Comments" after prose and outside an article."""
    has_prose = False
    for i, block in enumerate(blocks):
        if (
            has_prose
            and not block.setting.article
            and _COMMENTS_TITLE.fullmatch(block.text)
        ):
            return i
        is_content = not block.setting.furniture and block.link_density < 0.5
        has_prose |= is_content and (block.setting.article or block.words >= 40)
    return None


def _infer_hints_from_nesting(content: dict[int, Block]) -> dict[int, int]:
    """Return hints for the blocks and title of the element with the most paragraph text."""
    scores: Counter[int] = Counter()
    parent_ids = {}
    for block in content.values():
        non_link_words = block.words * (1 - block.link_density)
        scores[block.parent] += non_link_words
        scores[block.grandparent] += non_link_words / 2
        parent_ids[block.parent] = block.grandparent
    heading_parents = {
        block.parent for block in content.values() if block.setting.heading
    }
    best_id = max(
        scores,
        key=lambda element: scores[element] * (1 + (element in heading_parents)),
        default=ROOT_ELEMENT_ID,
    )
    if (
        scores[parent_ids.get(best_id, ROOT_ELEMENT_ID)]
        >= _COMPETING_CANDIDATE_RATIO * scores[best_id]
        and parent_ids.get(best_id) != ROOT_ELEMENT_ID
    ):
        best_id = parent_ids.get(best_id, ROOT_ELEMENT_ID)
    if best_id == ROOT_ELEMENT_ID:
        return dict.fromkeys(content, UNMARKED)

    block_indices = [
        i
        for i, block in content.items()
        if best_id in (block.parent, block.grandparent)
    ]
    title = content.get(block_indices[0] - 1)
    main_range = range(
        block_indices[0] - bool(title and title.setting.heading), block_indices[-1] + 1
    )
    # An element that also contains menus is just a layout wrapper, so leave its blocks unmarked.
    is_wrapper = any(content[i].link_density > 0.5 for i in main_range if i in content)
    return dict.fromkeys(main_range, UNMARKED if is_wrapper else IN_MAIN)
