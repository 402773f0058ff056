"""Main text extraction from web pages using gradient-boosted trees over DOM nodes and hierarchical decoding.

The trees estimate the probability that a node contains main text given that its parent does. Decoding multiplies these
probabilities along each path from the root and applies a threshold of 0.5. A node is therefore never kept if one of its
ancestors is dropped: a well-written paragraph in a comment section is dropped with that section. Each page is parsed
and classified within its partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealsift.functions.arrow import to_list_array, to_matrix
from dealsift.llm.arrays import hash_columns
from dealsift.llm.boosted_trees import BoostedTrees, BoostingSettings, fit_trees
from dealsift.llm.dom import Forest, parse_pages
from dealsift.llm.dom_features import NodeStatistics
from dealsift.llm.texts import hash_strings, map_texts, select_as, iter_text_chunks

_CHUNK_BYTES = 1 << 20
# Log probabilities are quantized to this step so that a page's sums do not depend on other pages in the batch.
_RESOLUTION = 2.0**-24


def train_extractor(
    labelled_pages: DataFrame,
    html_col: str = "html",
    main_text_col: str = "main_text",
    max_sample_nodes: int = 60_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train on pages labelled with their main text, one line per block, such as those from `page_layouts`.

    Spark computes features for all pages, and the trees are fitted to a hash-based sample of up to `max_sample_nodes`
    nodes. Nulls in either column are treated as empty strings. Raises `ValueError` if no page contains text.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield _build_training_examples(
                chunk["html"].fill_null(""), chunk["main_text"].fill_null("")
            )

    pages = select_as(
        labelled_pages, main_text=(main_text_col, "string"), html=(html_col, "string")
    )
    nodes = pages.mapInArrow(
        featurize, "lot long, label boolean, weight double, features array<float>"
    )
    sample = nodes.orderBy("lot", "label").limit(max_sample_nodes).toArrow()
    if not len(sample):
        raise ValueError("The labelled pages hold no text")
    features = sample["features"].combine_chunks()
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    return fit_trees(to_matrix(features, len(features[0])).T, labels, weights, settings)


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main text of each row, including duplicates, and return the `keep` columns, `text` and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order; `<br>` ends a block. Pages are parsed in full regardless of length or depth. A page that is null or
    has no main text yields an empty string. Empty input returns an empty DataFrame.
    """

    def extract(chunk: pa.Array) -> list[pa.Array]:
        forest = parse_pages(chunk.to_pylist())
        blocks = np.flatnonzero(
            predict_content_mask(forest, model) & (forest["chars"] > 0)
        )
        lines = [forest.texts[block] for block in blocks.tolist()]
        bounds = [*np.searchsorted(blocks, forest.roots), len(blocks)]
        texts = pa.array(
            ["\n".join(lines[start:end]) for start, end in pairwise(bounds)],
            pa.string(),
        )
        return [texts, pc.utf8_length(texts)]

    return map_texts(
        pages, html_col, keep, extract, "text string, n_chars long", _CHUNK_BYTES
    )


def predict_content_mask(forest: Forest, model: BoostedTrees) -> np.ndarray:
    """Return a mask of the nodes that contain main text (probability >= 0.5). Runs on executors."""
    stats = NodeStatistics(forest)
    neg_log_probs = np.zeros(len(forest.texts))
    neg_log_probs[stats.choices] = np.floor(
        np.logaddexp(0, -model.log_odds(stats.features())) / _RESOLUTION
    )
    meets_threshold = stats.above(neg_log_probs) * _RESOLUTION <= np.log(2)
    return stats.below(meets_threshold & (forest["chars"] > 0)) > 0


def _build_training_examples(pages: pa.Array, main_texts: pa.Array) -> pa.RecordBatch:
    """Build examples from candidate nodes that are roots or whose parent contains main text.

    Nodes with more text blocks in their subtree get a higher weight.
    """
    forest = parse_pages(pages.to_pylist())
    stats = NodeStatistics(forest)
    page_indices = np.repeat(
        np.arange(len(pages)), forest["end"][forest.roots] - forest.roots
    )
    main_lines = [
        {" ".join(line.split()) for line in text.split("\n")} - {""}
        for text in main_texts.to_pylist()
    ]
    has_main_text = (
        stats.below(
            np.array(
                [text in main_lines[i] for text, i in zip(forest.texts, page_indices)]
            )
        )
        > 0
    )
    nodes = stats.choices
    parents = forest["parent"][stats.choices]
    sample_keys = hash_columns(
        [
            hash_strings(pages)[page_indices[nodes]],
            nodes - forest.roots[page_indices[nodes]],
        ]
    )
    examples = {
        "lot": sample_keys.view(np.int64),
        "label": has_main_text[nodes],
        "weight": np.sqrt(stats.below(forest["chars"] > 0)[nodes]),
        "features": to_list_array(stats.features().T),
    }
    return pa.record_batch(examples).filter(has_main_text[parents] | (parents == nodes))
