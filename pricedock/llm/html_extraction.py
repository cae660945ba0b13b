"""Extract the main text of web pages by classifying DOM nodes with boosted trees."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.llm.arrays import flatten_list_array, to_list_array, to_struct_array
from pricedock.llm.boosting import BoostedTrees
from pricedock.llm.frames import map_text_batches, sanitize_text
from pricedock.llm.html_dom import SemanticHint, DomForest
from pricedock.llm.html_features import compute_boilerplate_depth, extract_node_features
from pricedock.llm.html_layouts import ARTICLE_LETTER, SyntheticPageLayout

_EXAMPLE_SCHEMA = "struct<labels array<byte>, features array<float>>"


@dataclass(frozen=True)
class MainTextExtractor:
    """Model that predicts the log odds that each DOM node contains article text."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 300,
        n_layouts: int = 1500,
        max_nodes: int = 100,
    ) -> "MainTextExtractor":
        """Train on unlabeled ``(page_id, html)`` rows and ``n_layouts`` synthetic layouts.

        Up to ``max_pages`` pages are sampled by id hash, and those with exactly one ``article``
        element are weakly labeled from their markup. Each page contributes at most ``max_nodes``
        examples. If there are no pages, only the synthetic layouts are used.
        """

        def build_page_examples(texts: pa.Array) -> pa.Array:
            forest = DomForest(texts.to_pylist())
            is_main = (forest.above(forest.has(SemanticHint.ARTICLE)) > 0) & (
                compute_boilerplate_depth(forest) == 0
            )
            is_main &= forest.chars > 0
            is_usable = (forest.below(forest.has(SemanticHint.ARTICLE)) == 1) & (
                forest.below(is_main) > 0
            )
            return _build_examples(forest, is_main, is_usable[forest.roots], max_nodes)

        def build_synthetic_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                forest = DomForest(
                    SyntheticPageLayout(seed).html() for seed in batch["id"].to_pylist()
                )
                is_main = np.array([ARTICLE_LETTER in text for text in forest.text])
                examples = _build_examples(
                    forest, is_main, np.ones(len(batch), bool), max_nodes
                )
                yield batch.append_column("example", examples)

        page_hash = F.xxhash64("page_id")
        sample_df = (
            pages.where(F.pmod(page_hash, F.lit(max(1, pages.count()))) < 2 * max_pages)
            .select(page_hash.alias("id"), sanitize_text("html").alias("html"))
            .orderBy("id", "html")
            .limit(max_pages)
        )
        examples = (
            pages.sparkSession.range(n_layouts)
            .mapInArrow(build_synthetic_examples, f"id long, example {_EXAMPLE_SCHEMA}")
            .union(
                sample_df.select(
                    "id", map_text_batches("html", build_page_examples, _EXAMPLE_SCHEMA)
                )
            )
            .select("id", "example.*")
            .toArrow()
            .sort_by("id")
        )
        labels = flatten_list_array(examples["labels"])[0]
        features = flatten_list_array(examples["features"])[0]
        return cls(BoostedTrees.fit(features.reshape(len(labels), -1).T.copy(), labels))

    def main_text(self, html: Column | str) -> Column:
        """Return the article's text blocks in document order, separated by blank lines.

        Character references are decoded, and whitespace within a block is collapsed. Pages are
        parsed in full, even if long or malformed. Null pages and pages without an article return
        an empty string. No shuffle is required.
        """
        return map_text_batches(html, self._extract, "string")

    def _extract(self, pages: pa.Array) -> pa.Array:
        forest = DomForest(pages.to_pylist())
        selected = decode_tree(
            forest.parent, self.trees.log_odds(extract_node_features(forest))
        )
        blocks = [
            text if is_selected else ""
            for text, is_selected in zip(forest.text, selected)
        ]
        blocks_by_page = (
            filter(None, blocks[root : forest.end[root]]) for root in forest.roots
        )
        return pa.array(map("\n\n".join, blocks_by_page), pa.string())


def decode_tree(parents: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Return the most likely node mask in which every selected node's parent is also selected.

    Parents must precede their children, and a root is its own parent. A bottom-up pass scores each
    node as its log odds plus its children's positive scores. A top-down pass then selects nodes.
    """
    scores = log_odds.tolist()
    edges = [(n, p) for n, p in enumerate(parents.tolist()) if n != p]
    for node, parent in reversed(edges):
        scores[parent] += max(scores[node], 0)
    selected = [score > 0 for score in scores]
    for node, parent in edges:
        selected[node] &= selected[parent]
    return selected


def _build_examples(
    forest: DomForest, is_main: np.ndarray, page_mask: np.ndarray, max_nodes: int
) -> pa.Array:
    """Return the labels and features of evenly spaced nodes for each page in ``page_mask``."""
    labels = forest.below(is_main) > 0
    root = forest.roots[forest.page]
    stride = -(-(forest.end[root] - root) // max_nodes)
    sampled_nodes = np.flatnonzero(
        page_mask[forest.page] & ((np.arange(len(forest)) - root) % stride == 0)
    )
    counts = np.bincount(forest.page[sampled_nodes], minlength=len(forest.roots))
    features = extract_node_features(forest)[:, sampled_nodes]
    return to_struct_array(
        labels=to_list_array(labels[sampled_nodes].astype(np.int8), counts),
        features=to_list_array(features.T.ravel(), counts * len(features)),
    )
