"""Extract the main text of web pages with a conditional random field (CRF) over each DOM tree.

Each node is boilerplate, content, or part of the frame that encloses both. Unary potentials score
these states from the node's features, and a learned pairwise potential links each node to its
parent, so a short line inside an article is kept while a long comment below it is dropped. One
upward and one downward pass of sum-product message passing give the exact marginals.

The model has a few thousand parameters, fitted on a bounded sample of labelled pages. Extraction
is a map over the pages, with message passing vectorized level by level across all trees in a batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from staymart.llm.batches import TextBatch, map_texts, sanitize_text
from staymart.llm.dom import HINT, KIND, Forest
from staymart.llm.fitting import Adam
from staymart.llm.frames import bounded_sample

BOILERPLATE, CONTENT, FRAME = range(3)

# Each feature is one categorical variable or a cross of two, with up to 16 values each.
_VALUES_PER_FEATURE = 16
_PAGES_PER_STEP = 50
_L2_PENALTY = 1e-3
_SENTENCE_ENDS = tuple('.!?"”)。')


@dataclass(frozen=True)
class PageModel:
    """CRF log potentials: unary per (feature value, state), pairwise per (parent, child) state."""

    weights: np.ndarray
    ties: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node state probabilities and expected (parent, child) state pair counts."""
        logits = self.weights.take(features, axis=0).sum(axis=0)
        transitions = np.exp(self.ties)
        beliefs = np.empty_like(logits)
        messages = np.empty_like(logits)
        for level in reversed(forest.levels):
            likelihoods = np.exp(
                logits[level] - logits[level].max(axis=1, keepdims=True)
            )
            beliefs[level] = likelihoods / likelihoods.sum(axis=1, keepdims=True)
            messages[level] = beliefs[level] @ transitions.T
            np.add.at(logits, forest.parent[level], np.log(messages[level]))

        pair_counts = np.zeros_like(transitions)
        for level in forest.levels[1:]:
            parent_messages = beliefs[forest.parent[level]] / messages[level]
            pair_counts += transitions * (parent_messages.T @ beliefs[level])
            beliefs[level] *= parent_messages @ transitions
        return beliefs, pair_counts


def fit_extractor(
    labelled_df: DataFrame, *, max_pages: int = 2000, steps: int = 300, seed: int = 0
) -> PageModel:
    """Fit the model on at most `max_pages` rows of `html` labelled with their main `text`.

    A block is content if it matches one of the blank-line-separated blocks of `text`. Rows with
    a null in either column are skipped. With no training pages, the model extracts no text.
    """
    pages = labelled_df.select("html", "text").dropna()
    sample_df = bounded_sample(pages, max_pages, seed, "html", "text")
    return fit_pages(
        sample_df.select(sanitize_text("html"), sanitize_text("text")).collect(), steps
    )


def fit_pages(examples: Sequence[tuple[str, str]], steps: int) -> PageModel:
    """Fit the model to (html, text) pairs by maximum likelihood, using mini-batches of pages."""
    batches = []
    for start in range(0, len(examples), _PAGES_PER_STEP):
        htmls, texts = zip(*examples[start : start + _PAGES_PER_STEP])
        forest = Forest(htmls)
        batches.append((forest, node_features(forest), _true_states(forest, texts)))

    num_weights = len(node_features(Forest([""]))) * _VALUES_PER_FEATURE**2
    model = PageModel(np.zeros((num_weights, 3)), np.zeros((3, 3)))
    optimizer = Adam([model.weights, model.ties], rate=0.1, steps=steps)
    for step in range(steps if batches else 0):
        forest, features, labels = batches[step % len(batches)]
        beliefs, pair_counts = model.marginals(forest, features)
        errors = np.tile((beliefs - labels).T, len(features))
        unary_grad = np.stack(
            [np.bincount(features.ravel(), error, num_weights) for error in errors], 1
        )
        pairwise_grad = (
            pair_counts
            - labels[forest.parent[forest.depth > 0]].T @ labels[forest.depth > 0]
        )
        num_pages = len(forest.roots)
        optimizer.step(
            [
                unary_grad / num_pages + _L2_PENALTY * model.weights,
                pairwise_grad / num_pages,
            ]
        )
    return model


def extract_text(
    pages: DataFrame,
    model: PageModel,
    *,
    html: str = "html",
    min_probability: float = 0.5
) -> DataFrame:
    """Add or replace `text` with the content blocks that reach `min_probability`, in page order.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line. Null or empty pages, and pages without an article, yield
    an empty string. Each page is parsed independently and in full, regardless of size or depth.
    All other columns are preserved.
    """

    def extract_batch(batch: TextBatch) -> pa.Array:
        forest = Forest(batch.strings.to_pylist())
        beliefs, _ = model.marginals(forest, node_features(forest))
        return pa.array(
            forest.page_texts(beliefs[:, CONTENT] >= min_probability), pa.string()
        )

    return pages.withColumn("text", map_texts(lambda: extract_batch, "string", html))


def auto_label_pages(pages: DataFrame) -> DataFrame:
    """Return `html` and `text` for pages whose markup unambiguously identifies the main text.

    Such a page has exactly one `<article>`, containing one headline and otherwise only plain text.
    """
    plain_kinds = [
        KIND[name] for name in ("text", "paragraph", "headline", "heading", "insert")
    ]

    def label_batch(batch: TextBatch) -> pa.Array:
        forest = Forest(batch.strings.to_pylist())
        is_article = forest.kind == KIND["article"]
        in_article = forest.within(is_article) & ~is_article
        is_ambiguous = in_article & (
            ~np.isin(forest.kind, plain_kinds) | (forest.hint + forest.link_chars > 0)
        )
        num_articles, num_headlines, num_ambiguous = (
            forest.below(mask)[forest.roots]
            for mask in (
                is_article,
                in_article & (forest.kind == KIND["headline"]),
                is_ambiguous,
            )
        )
        is_rejected = (num_articles != 1) | (num_headlines != 1) | (num_ambiguous > 0)
        return pa.array(forest.page_texts(in_article), pa.string(), mask=is_rejected)

    text = map_texts(lambda: label_batch, "string", "html")
    return pages.select("html", text.alias("text")).filter(isnotnull("text"))


def node_features(forest: Forest) -> np.ndarray:
    """Return a (features, nodes) matrix of row indices into the model's weights."""
    kind = forest.kind
    parent = forest.parent
    is_text = forest.kind == KIND["text"]
    node_chars = np.fromiter(map(len, forest.texts), np.int64, len(forest))
    is_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in forest.texts])
    has_copyright = np.array(["©" in text for text in forest.texts])
    in_heading = forest.within((kind == KIND["headline"]) | (kind == KIND["heading"]))
    raw_prose_chars = (node_chars - forest.link_chars) * (
        (is_sentence | (node_chars > 80)) & ~in_heading
    )
    chars, link_chars, num_blocks = map(
        forest.below, (node_chars, forest.link_chars, is_text)
    )

    has_headline = forest.below(kind == KIND["headline"]) > 0
    in_article = forest.within((kind == KIND["article"]) | (kind == KIND["main"]))
    hint = _filter_hints(forest, raw_prose_chars, has_headline)
    in_boilerplate = forest.within(hint > HINT["content"])
    hint_context = np.where(in_boilerplate, 2, forest.within(hint == HINT["content"]))

    prose_chars = raw_prose_chars * ~in_boilerplate
    headline = forest.best(
        (kind == KIND["headline"]) * ~in_boilerplate * (chars - link_chars)
    )
    is_container = (num_blocks > 1) | (hint == HINT["content"])
    densest, article = _find_article_candidates(
        forest, prose_chars, headline, is_container
    )
    densest_pos, article_pos, headline_pos = (
        _relative_position(forest, mask) for mask in (densest, article, headline)
    )
    # Third candidate: the largest element with a content hint that contains the headline, if any.
    covers_headline = (headline_pos == 0) | (forest.below(headline) > 0) & (
        num_blocks > 1
    )
    has_content_hint = (hint == HINT["content"]) & ~in_boilerplate
    hinted_pos = _relative_position(
        forest, forest.best((has_content_hint & covers_headline) * (chars - link_chars))
    )
    # Without a headline the second candidate falls back to the first, and is weaker evidence.
    article_pos += _VALUES_PER_FEATURE // 2 * (headline_pos == 0)
    # Nodes hinted as boilerplate get no credit for being inside the article.
    densest_pos[in_boilerplate] = article_pos[in_boilerplate] = _VALUES_PER_FEATURE - 1

    # Comments and teasers appear as repeated cards: small containers that start with a short line.
    text_nodes = np.append(np.flatnonzero(is_text), 0)
    first_block = text_nodes[np.cumsum(is_text) - is_text]
    has_short_lead = ((raw_prose_chars == 0) & (~in_heading | (forest.link_chars > 0)))[
        first_block
    ]
    is_card = (
        has_short_lead
        & (num_blocks > 1)
        & (num_blocks < 9)
        & (forest.below(raw_prose_chars) > 0)
    )
    is_card &= (kind != KIND["table"]) & (kind != KIND["list"]) & ~has_headline
    num_cards = np.bincount(parent[is_card], minlength=len(forest))
    in_card = forest.within(is_card).astype(int) + forest.within(
        is_card & (num_cards[parent] > 1)
    )

    size_bin = np.digitize(chars, [1, 12, 25, 50, 100, 200, 500, 1500])
    link_density_bin = np.digitize(
        link_chars / np.maximum(chars, 1), [0.001, 0.2, 0.5, 0.8]
    )
    prose_share_bin = np.digitize(
        _share_of_page(forest, prose_chars), [0.001, 0.1, 0.3, 0.6, 0.9]
    )
    feature_crosses = [
        (kind, hint_context),
        (kind, kind[parent]),
        (kind, link_density_bin),
        (kind, article_pos),
        (kind, densest_pos),
        (hint, in_article),
        (hint_context, article_pos),
        (hint_context, hinted_pos),
        (article_pos, densest_pos),
        (headline_pos, densest_pos),
        (headline_pos, article_pos),
        (size_bin, link_density_bin),
        (link_density_bin, link_density_bin[parent]),
        (prose_share_bin, hint_context),
        (prose_share_bin, article_pos),
        (link_density_bin, article_pos),
        (size_bin, is_text * (1 + is_sentence)),
        (in_card, article_pos),
        (num_cards.clip(max=2), article_pos),
        (forest.below(has_copyright) > 0, densest_pos),
    ]
    return np.array(
        [
            (index * _VALUES_PER_FEATURE + a) * _VALUES_PER_FEATURE + b
            for index, (a, b) in enumerate(feature_crosses)
        ]
    )


def _share_of_page(forest: Forest, values: np.ndarray) -> np.ndarray:
    subtree_sums = forest.below(values)
    return subtree_sums / np.maximum(subtree_sums[forest.roots][forest.page], 1)


def _filter_hints(
    forest: Forest, prose_chars: np.ndarray, has_headline: np.ndarray
) -> np.ndarray:
    """Return hints with boilerplate cleared from article wrappers and "header" from titles."""
    is_boilerplate = forest.hint > HINT["content"]
    is_header = forest.hint == HINT["header"]
    content_chars = prose_chars * ~forest.within(is_boilerplate & ~has_headline)
    is_wrapper = has_headline & (_share_of_page(forest, content_chars) > 0.5)
    is_whole_page = _share_of_page(forest, forest.kind == KIND["text"]) > 0.95
    is_wrapper |= is_whole_page & (forest.below(forest.hint > 0) > 1)
    is_heading = forest.kind == KIND["heading"]
    in_content = forest.within(forest.hint == HINT["content"])
    is_title = is_heading | in_content & (has_headline | (forest.below(is_heading) > 0))
    return np.where(
        np.where(is_header, is_title, is_boilerplate & is_wrapper),
        HINT["none"],
        forest.hint,
    )


def _find_article_candidates(
    forest: Forest,
    prose_chars: np.ndarray,
    headline: np.ndarray,
    is_container: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for two article candidates per page.

    The first is the container that directly holds the most prose. The second is the deepest node
    that contains both the headline and prose.
    """
    nearest_container = forest.parent.copy()
    for level in forest.levels:
        parents = forest.parent[level]
        nearest_container[level] = np.where(
            is_container[parents], parents, nearest_container[parents]
        )
    densest = forest.best(np.bincount(nearest_container, prose_chars, len(forest)))
    has_headline_and_prose = (forest.below(headline) > 0) & (
        forest.below(prose_chars) > 0
    )
    return densest, forest.best(
        has_headline_and_prose * (forest.depth + 1) + densest / 2
    )


def _relative_position(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """Encode each node's position relative to the target node that `mask` selects in its page.

    Codes 0 to 5 mean: no target, the target itself, descendant, ancestor, preceding, following.
    """
    target_by_page = np.full(len(forest.roots), -1)
    target_by_page[forest.page[mask]] = np.flatnonzero(mask)
    nodes = np.arange(len(forest))
    target = target_by_page[forest.page]
    conditions = [
        target < 0,
        mask,
        forest.within(mask),
        forest.below(mask) > 0,
        nodes < target,
    ]
    return np.select(conditions, range(len(conditions)), len(conditions))


def _true_states(forest: Forest, texts: tuple[str, ...]) -> np.ndarray:
    """Return one-hot labels. Ancestors of the lowest element containing all content are `FRAME`."""
    content_blocks = [set(text.split("\n\n")) - {""} for text in texts]
    num_matches = forest.below(
        [text in content_blocks[page] for text, page in zip(forest.texts, forest.page)]
    )
    has_all_content = (num_matches > 0) & (
        num_matches == num_matches[forest.roots][forest.page]
    )
    has_all_content &= forest.kind != KIND["text"]
    states = np.select(
        [forest.below(has_all_content) > 1, num_matches > 0],
        [FRAME, CONTENT],
        BOILERPLATE,
    )
    return np.eye(3)[states]
