"""Main text of web pages by inference on the DOM tree.

Every block element is main text or not. Its own features speak for either, and
a potential between parent and child makes neighbours in the tree agree.
Messages passed from the leaves to the root and back give each block's exact
marginal. The weights are learned from pages that mark their article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.dom import Block, parse_blocks

#: Pages that the weights are learned from, chosen by a hash of page_id.
TRAINING_PAGES = 500

#: Words in class, id, role or itemprop of what surrounds an article.
SURROUNDING = re.compile(
    # A wrapper that has or lacks a sidebar is none, and an entry's header holds its title.
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|(?<!\bentry[_-])(?<!\bpost[_-])(?<!\barticle[_-])header|login|masthead|menu|modal|nav\w*|newsletter|notice|"
    r"pagination|paywall|popup|promo\w*|recommended|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|tags|toolbar|widget|complementary|contentinfo|alert|discussion)"
    r"(?=$|[\s_-])"
)
#: Words there that name an article's text.
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|articlebody|content|entry|main|post|story|text|prose)(?=$|[\s_-])")
SURROUNDING_TAGS = frozenset("nav aside footer form menu dialog fieldset".split())
ARTICLE_TAGS = frozenset("article main".split())
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li td dd figcaption".split())

#: What each feature says before any page is seen, in log odds of being main text.
FIRST_WEIGHTS = {
    "always": -0.5,
    "named as surrounding": -4.0,
    "inside a surrounding block": -6.0,
    "named as article": 1.0,
    "inside an article": 3.5,
    "mostly links": -2.0,
    "prose element": 1.5,
    "long text": 1.2,
    "ends a sentence": 0.8,
}
FIRST_COUPLING = 0.5


@dataclass
class TreeModel:
    weights: np.ndarray
    coupling: float


def _is_surrounding(block: Block, inside_article: bool) -> bool:
    if block.tag in SURROUNDING_TAGS or (block.tag == "header" and not inside_article):
        return True
    return block.tag not in ("html", "body", *ARTICLE_TAGS) and bool(SURROUNDING.search(block.names))


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block, in the order of FIRST_WEIGHTS."""
    out = np.zeros((len(blocks), len(FIRST_WEIGHTS)))
    for k, block in enumerate(blocks):
        above = out[block.parent] if k else np.zeros(len(FIRST_WEIGHTS))
        article = block.tag in ARTICLE_TAGS or bool(ARTICLE.search(block.names))
        surrounding = _is_surrounding(block, bool(above[3] or above[4]))
        last = block.runs[-1][1][-1] if block.runs else ""
        out[k] = (
            1,
            surrounding,
            above[1] or above[2],
            article and not surrounding,
            above[3] or above[4],
            block.link_chars > 0.5 * max(block.text_chars, 1),
            block.tag in PROSE_TAGS,
            block.text_chars > 80,
            last in tuple(".!?\"'”»)…"),
        )
    return out


def marginals(parents: list[int], own: np.ndarray, coupling: float) -> np.ndarray:
    """Probability of each node being main text, by sum-product on the tree.

    own holds the log odds of each node alone; parents come before children. In
    log odds, a message over an edge with agreement potential exp(coupling) is
    2 * atanh(tanh(coupling / 2) * tanh(x / 2)).
    """
    strength = np.tanh(coupling / 2)

    def message(x: float) -> float:
        return 2 * np.arctanh(strength * np.tanh(np.clip(x, -30, 30) / 2))

    upward, sent = own.astype(float).copy(), np.zeros(len(own))
    for k in range(len(own) - 1, 0, -1):
        sent[k] = message(upward[k])
        upward[parents[k]] += sent[k]
    belief = upward.copy()
    for k in range(1, len(own)):
        belief[k] += message(belief[parents[k]] - sent[k])
    return 1 / (1 + np.exp(-np.clip(belief, -50, 50)))


def label_by_markup(blocks: list[Block]) -> np.ndarray | None:
    """Which blocks are main text on a page with one article element that holds text; None for other pages."""
    articles = [k for k, b in enumerate(blocks) if b.tag == "article"]
    if len(articles) != 1:
        return None
    main = np.zeros(len(blocks), bool)
    for k, block in enumerate(blocks):
        main[k] = k == articles[0] or (k > 0 and main[block.parent] and not _is_surrounding(block, True))
    return main if any(main[k] and b.runs for k, b in enumerate(blocks)) else None


def fit_tree_model(pages: list[str], rounds: int = 40, rate: float = 0.5, pull: float = 0.05) -> TreeModel:
    """Learn node weights and coupling from pages that mark their article.

    Gradient ascent on the pseudo-likelihood: each block given its features and
    its neighbours in the tree. The weights are pulled to FIRST_WEIGHTS, which
    also stand if no page marks an article.
    """
    rows, agree, labels = [], [], []
    for page in pages:
        blocks = parse_blocks(page)
        main = label_by_markup(blocks)
        if main is None:
            continue
        near = np.zeros(len(blocks))
        for k, block in enumerate(blocks[1:], 1):
            near[k] += 1 if main[block.parent] else -1
            near[block.parent] += 1 if main[k] else -1
        rows.append(features(blocks))
        agree.append(np.clip(near, -3, 3))
        labels.append(main)
    first = np.append(np.array(list(FIRST_WEIGHTS.values())), FIRST_COUPLING)
    if not rows:
        return TreeModel(first[:-1], float(first[-1]))
    x, y = np.column_stack([np.concatenate(rows), np.concatenate(agree)]), np.concatenate(labels)
    w = first.copy()
    for _ in range(rounds):
        w += rate * (x.T @ (y - 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))) / len(y) - pull * (w - first))
    return TreeModel(w[:-1], float(np.clip(w[-1], 0.1, 1.5)))


def main_text(page: str | None, model: TreeModel) -> str:
    """Main text of one page: its blocks in page order, separated by an empty line."""
    blocks = parse_blocks(page or "")
    chance = marginals([b.parent for b in blocks], features(blocks) @ model.weights, model.coupling)
    runs = sorted(run for block, p in zip(blocks, chance, strict=True) if p >= 0.5 for run in block.runs)
    return "\n\n".join(text for _, text in runs)


def extract_main_text(pages: DataFrame, sample: int = TRAINING_PAGES) -> DataFrame:
    """Columns page_id, url, text and n_chars of every page.

    pages needs page_id (long), url and html. The weights are learned from about
    `sample` of the pages; a null or empty page has an empty text.
    """
    count = pages.count()
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < 1_000_000 * sample / max(count, 1))
    model = fit_tree_model([r.html for r in chosen.where("html is not null").select("html").collect()])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), model) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
