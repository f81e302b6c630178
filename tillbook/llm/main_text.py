"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A block's log-odds of being content are the sum of a classifier score on its shape features and a
score for its role in the markup. They set the capacity of its source or sink edge. Adjacent blocks
and blocks with the same parent are joined by edges weighted by proximity in the DOM tree, so a
short line in an article is kept and a long line in a menu is dropped. Maximum flow then finds the
minimum-cost split into content and boilerplate.

The classifier needs no manual labels. It is trained on pages with semantic markup and generalises
to pages without it.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.frames import sample_texts, sanitize_text, with_struct_fields
from tillbook.llm.html_blocks import FURNITURE, UNMARKED, Block, Page
from tillbook.llm.logistic import fit_logistic
from tillbook.llm.mincut import find_source_side
from tillbook.llm.tasks import make_text_udf

TRAINING_PAGES = 2000

# Prior weights of the ``SHAPE_FEATURES``, before training.
PRIOR_WEIGHTS = (-4.0, 0.6, -7.0, 0.5, 0.7, 2.0, 4.7)
_PRIOR_STRENGTH = 20.0

# In log-odds: the cap on the shape score, and the markup scores for blocks in boilerplate, outside
# the marked main text, and inside it. Shape can only override markup for link-heavy blocks inside.
_SHAPE_LIMIT = 4.0
_FURNITURE_ODDS = -12.0
_OUTSIDE_ODDS = -5.0
_INSIDE_ODDS = 5.0
_LINK_ODDS = -2.0

# Cut costs for adjacent blocks with the same, related or unrelated parents, and distant siblings.
_SIBLING_TIE = 1.5
_COUSIN_TIE = 0.8
_NEIGHBOUR_TIE = 0.2
_DISTANT_SIBLING_TIE = 0.8

# Scale capacities to integers so that the flow computation is exact.
_CAPACITY_SCALE = 100


def train_block_classifier(
    pages: DataFrame, html_col: str = "html", max_pages: int = TRAINING_PAGES
) -> tuple[float, ...]:
    """Fit the ``SHAPE_FEATURES`` weights on markup-labelled blocks of up to ``max_pages`` pages."""
    examples = sample_texts(pages, html_col, max_pages).mapInArrow(
        _extract_labelled_blocks, "shape array<double>, is_content boolean"
    )
    example_counts = sorted(examples.groupBy("shape", "is_content").count().collect())
    if not example_counts:
        return PRIOR_WEIGHTS
    features, labels, counts = map(np.array, zip(*example_counts, strict=True))
    return tuple(
        fit_logistic(features, labels, counts, PRIOR_WEIGHTS, _PRIOR_STRENGTH).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS, html_col: str = "html"
) -> DataFrame:
    """Add ``text``, ``n_blocks`` and ``n_content_blocks``, replacing columns with the same name.

    The text joins the content blocks in page order, separated by blank lines. Within a block,
    character references are decoded and whitespace is collapsed. Each page is labelled in full and
    independently, without a shuffle, so duplicate rows get the same result. Null, empty and
    all-boilerplate pages produce an empty text. A block is dropped if both labels cost the same.
    """

    def extract(htmls: pa.LargeStringArray) -> dict:
        columns = {"text": [], "n_blocks": [], "n_content_blocks": []}
        for page in map(Page, htmls.to_pylist()):
            is_content = find_source_side(
                _content_gains(page, weights), _pairwise_edges(page.blocks)
            )
            columns["text"].append(
                "\n\n".join(b.text for b in compress(page.blocks, is_content))
            )
            columns["n_blocks"].append(len(is_content))
            columns["n_content_blocks"].append(sum(is_content))
        return columns

    schema = "text string, n_blocks long, n_content_blocks long"
    return with_struct_fields(
        pages, make_text_udf(extract, schema)(sanitize_text(html_col))
    )


def _extract_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield rounded block features and labels from pages that mark both content and boilerplate."""
    for batch in batches:
        features, labels = [], []
        for page in (Page(html.as_py()) for html in batch["text"]):
            roles = np.array([block.box.role for block in page.blocks])
            main_role = page.main_role()
            if main_role != UNMARKED and FURNITURE in roles:
                is_labelled = (roles == FURNITURE) | (roles >= main_role)
                features += np.round(page.shapes(), 1)[is_labelled].tolist()
                labels += (roles[is_labelled] != FURNITURE).tolist()
        if features:
            yield pa.record_batch({"shape": features, "is_content": labels})


def _content_gains(page: Page, weights: Sequence[float]) -> list[int]:
    """Return the cost saved by labelling each block as content instead of boilerplate."""
    if not page.blocks:
        return []
    main_role = page.main_role()
    markup_logits = [_markup_odds(block, main_role) for block in page.blocks]
    shape_logits = (np.array(page.shapes()) @ weights).clip(-_SHAPE_LIMIT, _SHAPE_LIMIT)
    return (
        np.rint(_CAPACITY_SCALE * (shape_logits + markup_logits)).astype(int).tolist()
    )


def _markup_odds(block: Block, main_role: int) -> float:
    if block.box.role == FURNITURE:
        return _FURNITURE_ODDS
    if block.box.role >= main_role > UNMARKED:
        return _INSIDE_ODDS + _LINK_ODDS * block.link_share
    return 0.0 if main_role == UNMARKED or block.box.tag == "h1" else _OUTSIDE_ODDS


def _pairwise_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between adjacent blocks, and from each block to its previous sibling."""
    parents = [block.box.container for block in blocks]
    for index, (left, right) in enumerate(pairwise(parents)):
        related = left.container in (right, right.container) or right.container is left
        cut_cost = (
            _SIBLING_TIE
            if left is right
            else _COUSIN_TIE if related else _NEIGHBOUR_TIE
        )
        yield index, index + 1, round(_CAPACITY_SCALE * cut_cost)
    last_child_index = {}
    for index, parent in enumerate(parents):
        if last_child_index.get(parent, index) < index - 1:
            yield last_child_index[parent], index, round(
                _CAPACITY_SCALE * _DISTANT_SIBLING_TIE
            )
        last_child_index[parent] = index
