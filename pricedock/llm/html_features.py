"""Compute DOM node features that distinguish article content from boilerplate."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricedock.llm.arrays import rank_within_runs
from pricedock.llm.html_dom import BOILERPLATE_HINTS, SemanticHint, DomForest, NodeKind


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return an ``(n_features, n_nodes)`` matrix, computed independently for each page."""
    chars = forest.below(forest.chars)
    link_chars = forest.below(forest.link_chars)
    non_link_chars = chars - link_chars
    link_density = link_chars / np.maximum(chars, 1)
    page_share = non_link_chars / np.maximum(
        non_link_chars[forest.roots][forest.page], 1
    )
    headlines = _find_headlines(forest)
    boilerplate_depth = compute_boilerplate_depth(forest)
    features = [
        *(forest.kind == kind for kind in NodeKind),
        forest.kind[forest.parent],
        forest.depth,
        forest.opens_title,
        chars,
        link_density,
        page_share,
        link_density[forest.parent],
        page_share[forest.parent],
        *_compute_density_features(forest, chars),
        *_compute_hint_features(forest),
        boilerplate_depth,
        *_compute_sibling_features(forest, chars, link_density),
        *_compute_position_features(forest, headlines),
        *_compute_position_features(forest, forest.parent[headlines]),
        *_compute_position_features(
            forest, _find_content_roots(forest, boilerplate_depth, headlines)
        ),
    ]
    return np.array(features, np.float32)


def compute_boilerplate_depth(forest: DomForest) -> np.ndarray:
    """Count the boilerplate elements (menus, ads, etc.) among each node and its ancestors.

    Elements containing the headline are excluded, as they are wrappers such as ``with-sidebar``.
    """
    headline = _find_headlines(forest)[forest.page]
    contains_headline = (np.arange(len(forest)) <= headline) & (headline < forest.end)
    return forest.above(forest.has(BOILERPLATE_HINTS) & ~contains_headline)


def _compute_density_features(forest: DomForest, chars: np.ndarray) -> list[np.ndarray]:
    texts = pa.array(forest.text, pa.string())
    n_periods = pc.count_substring(texts, ".").to_numpy()
    n_blocks = np.maximum(forest.below(forest.chars > 0), 1)
    paragraph_chars = forest.below(forest.chars * (forest.kind == NodeKind.PARAGRAPH))
    return [
        chars / forest.below(forest.tags),
        n_blocks,
        chars / n_blocks,
        forest.below(n_periods > 0) / n_blocks,
        paragraph_chars / np.maximum(chars, 1),
    ]


def _compute_hint_features(forest: DomForest) -> list[np.ndarray]:
    masks = [
        forest.has(hint)
        for hint in (
            SemanticHint.ARTICLE,
            SemanticHint.CONTENT,
            SemanticHint.HEADER,
            SemanticHint.COMMENTS,
        )
    ]
    masks.append(forest.has(BOILERPLATE_HINTS))
    return [*masks, *map(forest.above, masks), *map(forest.below, masks[:2])]


def _compute_sibling_features(
    forest: DomForest, chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    sibling_group = np.where(forest.depth > 0, forest.parent, len(forest) + forest.page)
    order = np.argsort(sibling_group, kind="stable")
    n_before = np.empty(len(forest), np.int64)
    n_before[order] = rank_within_runs(sibling_group[order])
    n_after = np.bincount(sibling_group)[sibling_group] - n_before - 1
    prev_sibling, next_sibling = np.empty((2, len(forest)), np.int64)
    prev_sibling[order], next_sibling[order] = np.roll(order, 1), np.roll(order, -1)
    _, style_group = np.unique(sibling_group << 32 | forest.style, return_inverse=True)
    n_same_style = np.bincount(style_group)[style_group]
    parent_chars = np.maximum(chars[forest.parent], 1)
    return [
        n_before,
        n_after,
        n_same_style,
        n_same_style[forest.parent],
        chars / parent_chars,
        np.bincount(style_group, chars)[style_group] / parent_chars,
        *(
            np.where(n_before > 0, values[prev_sibling], -1)
            for values in (chars, link_density)
        ),
        *(
            np.where(n_after > 0, values[next_sibling], -1)
            for values in (chars, link_density)
        ),
    ]


def _compute_position_features(
    forest: DomForest, reference_nodes: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to its page's reference node."""
    node = np.arange(len(forest))
    reference = reference_nodes[forest.page]
    contains_reference = (node <= reference) & (reference < forest.end)
    common_depth = forest.above(contains_reference) - 1
    relative_order = np.where(node < reference, -1, node >= forest.end[reference])
    features = (
        relative_order,
        forest.depth - common_depth,
        forest.depth[reference] - common_depth,
    )
    return [np.where(forest.depth[reference] > 0, values, -2) for values in features]


def _find_headlines(forest: DomForest) -> np.ndarray:
    """Return each page's most likely headline node, falling back to its root."""
    is_h1 = forest.kind == NodeKind.TOP_HEADING
    is_title_prefix = forest.opens_title
    is_heading = is_h1 | (forest.kind == NodeKind.HEADING)
    in_content = forest.above(forest.has(SemanticHint.CONTENT)) > 0
    outside_boilerplate = forest.above(forest.has(BOILERPLATE_HINTS)) == 0
    has_link = forest.link_chars > 0
    scores = (
        3 * is_title_prefix
        + 2 * is_h1
        + 2 * in_content
        + 2 * outside_boilerplate
        - 2 * has_link
    )
    is_candidate = (
        is_h1
        | (is_heading & is_title_prefix)
        | (outside_boilerplate & (is_heading | is_title_prefix))
    )
    return _argmax_per_page(forest, (scores + 2 * is_heading) * is_candidate)


def _find_content_roots(
    forest: DomForest, boilerplate_depth: np.ndarray, headlines: np.ndarray
) -> np.ndarray:
    """Return each page's node with the most non-link child text, boosting the headline's parent."""
    weighted_chars = (forest.chars - forest.link_chars) * np.where(
        boilerplate_depth > 0, 0.01, 1
    )
    weighted_chars *= np.where(forest.above(forest.has(SemanticHint.CONTENT)) > 0, 4, 1)
    scores = np.bincount(forest.parent, weighted_chars, len(forest))
    scores[forest.parent[headlines]] *= 4
    return _argmax_per_page(forest, scores)


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    return np.lexsort((-scores, forest.page))[forest.roots]
