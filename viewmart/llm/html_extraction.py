"""Extract the main text of web pages.

Each page is flattened into blocks, and a decision tree classifies each block by the word count and
link density of the block and its two neighbours. See Kohlschütter, Fankhauser and Nejdl,
"Boilerplate Detection using Shallow Text Features" (2010). Length alone can't distinguish a
one-word paragraph from an ad, or a long comment from an article, so the tree also uses markup
hints.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from viewmart.llm.decision_tree import Tree, fit_tree, predict
from viewmart.llm.html_blocks import Block, extract_text_blocks
from viewmart.llm.labelled_layouts import iter_labelled_pages
from viewmart.llm.markup_hints import compute_markup_hints
from viewmart.llm.tasks import Batches, map_batches, slice_batches

FEATURES = (
    "markup_hint",
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
    "is_heading",
)

_SLICE_BYTES = 4 << 20


def extract_block_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Return a feature vector for each block of a page, in ``FEATURES`` order."""
    stats = [
        (0.0, 0),
        *((block.link_density, block.words) for block in blocks),
        (0.0, 0),
    ]
    return [
        (hint, *stats[i + 1], *stats[i], *stats[i + 2], blocks[i].setting.heading)
        for i, hint in enumerate(compute_markup_hints(blocks))
    ]


def load_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the built-in training set, with ``FEATURES`` and an ``is_main`` label per block."""
    rows = [
        {**dict(zip(FEATURES, map(float, features), strict=True)), "is_main": is_main}
        for blocks, labels in iter_labelled_pages()
        for features, is_main in zip(
            extract_block_features(blocks), labels, strict=True
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def train_block_classifier(
    labelled_df: DataFrame,
    max_rows: int = 100_000,
    max_depth: int = 4,
    min_leaf: int = 4,
) -> Tree:
    """Fit the decision tree on at most ``max_rows`` labelled rows, sampled by hash."""
    training_df = labelled_df.select(*FEATURES, "is_main").dropna()
    samples = np.array(training_df.orderBy(xxhash64(*FEATURES)).take(max_rows), float)
    if not len(samples):
        raise ValueError("there are no labelled blocks to learn from")
    return fit_tree(samples[:, :-1], samples[:, -1] > 0, max_depth, min_leaf)


def extract_page_text(html: str, tree: Tree) -> str:
    """Return the blocks classified as main text, in page order and separated by blank lines."""
    blocks = extract_text_blocks(html)
    blocks_with_features = zip(blocks, extract_block_features(blocks), strict=True)
    return "\n\n".join(
        block.text
        for block, features in blocks_with_features
        if predict(tree, features)
    )


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, without a shuffle.

    The text is empty if ``html`` is null or empty, or the page has no main text. There is no limit
    on page length or nesting depth. Rows are processed independently, so null and duplicate ids
    and URLs pass through unchanged. An empty input returns no rows, and extra columns are ignored.
    """
    html_df = pages_df.select(
        "page_id", "url", coalesce(col("html").cast("string"), lit("")).alias("text")
    )
    return map_batches(html_df, partial(_extract_text_batches, tree), html_df.schema)


def _extract_text_batches(tree: Tree, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = [extract_page_text(html, tree) for html in batch["text"].to_pylist()]
        yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))
