"""Main text extraction from web pages, using a minimum cut to remove boilerplate.

A logistic classifier scores each text block on shallow features (Kohlschütter, Fankhauser and Nejdl, "Boilerplate
Detection Using Shallow Text Features", 2010). The log odds become the block's capacity to the content or boilerplate
terminal, and edges connect blocks that are adjacent or close in the DOM tree. As a result, the cut keeps a short line
between paragraphs and drops a sentence surrounded by links.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import Columns, map_slices, with_computed_columns
from kerbline.llm.logistic import SparseMatrix, fit_logistic, predict_log_odds
from kerbline.llm.min_cut import min_cut_source_side
from kerbline.llm.page_layout import FEATURES, PageLayout
from kerbline.llm.page_markup import BOILERPLATE, CONTENT, HINTED, UNMARKED

# Prior weights, as log odds of content: one for each of the FEATURES, then the intercept.
PRIOR_WEIGHTS = (0.35, -1.25, 0.5, 0.5, 4.0, -3.0, 5.0, -4.0, -4.0)
# Adjustment to a block's log odds based on its enclosing markup.
_MARKUP_LOG_ODDS = {BOILERPLATE: -4.0, HINTED: -2.0, UNMARKED: 0.0, CONTENT: 1.0}
_LABELS = {CONTENT, BOILERPLATE}
_PENALTY_PER_BLOCK = 0.05
_CAPACITY_SCALE = 100


def fit_block_classifier(pages: DataFrame, sample_size: int = 2000) -> np.ndarray:
    """Fine-tune ``PRIOR_WEIGHTS`` for a crawl on a hash-based sample of about ``sample_size`` pages.

    Pages that mark up both content and boilerplate (e.g. with ``article`` and ``nav``) provide the training labels, so
    pages without such markup can be classified too. Only the counts of the 4,480 possible feature and label
    combinations are collected to the driver.
    """

    def count_blocks(batch: pa.RecordBatch) -> Columns:
        counts = Counter()
        for page in map(PageLayout, batch["html"].drop_null().to_pylist()):
            if _LABELS <= set(page.markings):
                counts.update(
                    pair
                    for pair in zip(page.features(), page.markings, strict=True)
                    if pair[1] in _LABELS
                )
        return [
            [*map(int, features), int(marking == CONTENT)]
            for features, marking in counts
        ], list(counts.values())

    fraction = sample_size / max(pages.count(), 1)
    sample = pages.filter(F.xxhash64("html") / 2.0**64 + 0.5 < fraction).select("html")
    block_counts = (
        map_slices(sample, "html", count_blocks, "block array<int>, n bigint")
        .groupBy("block")
        .sum("n")
    )
    table = np.array(
        [[*block, n] for block, n in sorted(block_counts.collect())]
    ).reshape(-1, len(FEATURES) + 2)
    # Scale features to a common range, or regularisation would let the widest one drift furthest from its prior.
    scale = np.array([*FEATURES.values(), 1])
    features = SparseMatrix.from_dense(table[:, :-2] / scale[:-1])
    labels = table[:, -2]
    counts = table[:, -1]
    return (
        fit_logistic(
            features,
            labels,
            1 + _PENALTY_PER_BLOCK * counts.sum(),
            scale * PRIOR_WEIGHTS,
            counts,
        )
        / scale
    )


def compute_cut_capacities(
    page: PageLayout, weights: np.ndarray, smoothness: float
) -> tuple[list[int], list[tuple[int, ...]]]:
    """Return each block's terminal capacity (positive favours content) and the edges with their cut costs."""
    log_odds = predict_log_odds(np.array(page.features()), weights) + [
        _MARKUP_LOG_ODDS[marking] for marking in page.markings
    ]
    edges = [
        (a, b, round(strength * smoothness * _CAPACITY_SCALE))
        for a, b, strength in page.ties()
    ]
    return np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist(), edges


def extract_content_blocks(
    html: str, weights: np.ndarray, smoothness: float
) -> list[str]:
    """Return the text of each block on the content side of the cut, in page order."""
    page = PageLayout(html)
    content_mask = (
        min_cut_source_side(*compute_cut_capacities(page, weights, smoothness))
        if page.blocks
        else []
    )
    return [
        block.text
        for block, is_content in zip(page.blocks, content_mask, strict=True)
        if is_content
    ]


def extract_main_text(
    pages: DataFrame,
    weights: np.ndarray | None = None,
    smoothness: float = 1.0,
    separator: str = "\n",
) -> DataFrame:
    """Add a ``text`` column with the article in ``html``, without menus, headers, footers, sidebars, ads or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with ``separator``.
    ``smoothness`` is the penalty, in log odds, for labelling two siblings differently. If ``weights`` is omitted,
    ``fit_block_classifier`` fits them on these pages. Pages are never shuffled.

    Null, empty or boilerplate-only html gives an empty text. Malformed markup is parsed on a best-effort basis, and
    there is no limit on page size or nesting depth. A block is dropped if both labels have the same cost. Duplicate
    rows get identical results, and empty input gives empty output. Other columns pass through; an existing ``text``
    column is overwritten.
    """
    weights = fit_block_classifier(pages) if weights is None else np.asarray(weights)

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        htmls = batch["html"].fill_null("").to_pylist()
        return [
            [
                separator.join(extract_content_blocks(html, weights, smoothness))
                for html in htmls
            ]
        ]

    return with_computed_columns(
        pages, {"html": F.col("html")}, extract_batch, "text string"
    )
