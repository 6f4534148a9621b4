"""Extracting a page's main text with a linear-chain conditional random field over its blocks."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.page_blocks import ASIDE, ASIDE_NAMES, LABEL, MAIN_NAMES, Block, page_blocks

#: Pages that training reads at most, in expectation, and their longest HTML.
TRAINING_PAGES = 300
TRAINING_CHARS = 50_000

#: Elements made for such parts.
ASIDE_TAGS = ["nav", "header", "footer", "aside", "form"]


@dataclass(frozen=True)
class BlockTagger:
    """CRF weights: per feature for label 0 (other) and 1 (main text), and between neighbouring labels."""

    weights: dict[str, tuple[float, float]]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most probable label sequence (Viterbi)."""
        (stay0, enter), (leave, stay1) = self.transitions
        best, back = (0.0, 0.0), []
        for i, block in enumerate(blocks):
            known = [self.weights[f] for f in block.features if f in self.weights]
            here0, here1 = sum(w[0] for w in known), sum(w[1] for w in known)
            from0 = (best[0] + stay0, best[1] + leave) if i else (0.0, -1.0)
            from1 = (best[0] + enter, best[1] + stay1) if i else (-1.0, 0.0)
            back.append((int(from0[1] > from0[0]), int(from1[1] > from1[0])))
            best = (max(from0) + here0, max(from1) + here1)
        label, path = int(best[1] > best[0]), []
        for steps in reversed(back):
            path.append(label)
            label = steps[label]
        return path[::-1]

    def extract(self, html: str | None) -> str:
        blocks = page_blocks(html)
        return "\n".join(b.text for b, label in zip(blocks, self.labels(blocks)) if label)


def labelled_pages(pages: list[str], seed: int = 7) -> list[list[Block]]:
    """Training pages whose blocks carry labels.

    A page that marks its article (or main) element labels itself: what stands
    in it is main text. Its texts are then also set in invented layouts that use
    other elements and class names, so the tagger doesn't rely on one site's markup.
    """
    rng = random.Random(seed)
    found = []
    for html in pages:
        blocks = page_blocks(html)
        for block in blocks:
            tags = {f[3:] for f in block.features if f.startswith("in:")}
            block.main = bool(tags & {"article", "main"}) and not tags & set(ASIDE_TAGS) and ASIDE not in block.features
        inside, outside = [b.text for b in blocks if b.main], [b.text for b in blocks if not b.main]
        if inside:
            found += [blocks, page_blocks(_relaid(inside, outside or inside[:1], rng))]
    return found


def _relaid(inside: list[str], outside: list[str], rng: random.Random) -> str:
    """The same texts in another layout, with labels as attributes."""

    def aside() -> str:
        name, texts = rng.choice(ASIDE_NAMES), rng.choices(outside + inside[-2:], k=rng.randint(1, 3))
        tag, item = rng.choice([*ASIDE_TAGS, "div", "div", "div", "section", "ul"]), rng.choice(["p", "li", "div", "span"])
        named = f' class="{name}"' if tag in ("div", "section", "ul") or rng.random() < 0.5 else ""
        return f'<{tag}{named} {LABEL}="0">' + "".join(f"<{item}>{escape(t)}</{item}>" for t in texts) + f"</{tag}>"

    body = [f"<h1>{escape(inside[0])}</h1>"] + [
        f"<{t}>{escape(text)}</{t}>" for text in inside[1:] for t in [rng.choice("p p p p h2 li blockquote".split())]
    ]
    if rng.random() < 0.5:
        items = [rng.choice(inside).split()[: rng.choice([1, 1, 2, 4])] for _ in range(rng.randint(1, 4))]
        body.insert(rng.randint(1, len(body)), "<ul>" + "".join(f"<li>{escape(' '.join(i))}</li>" for i in items) + "</ul>")
    for _ in range(rng.randint(0, 2)):
        body.insert(rng.randint(1, len(body)), aside())
    tag = rng.choice(["div", "div", "section", "article", "main"])
    before, after = [aside() for _ in range(rng.randint(1, 3))], [aside() for _ in range(rng.randint(1, 3))]
    main = f'<{tag} class="{rng.choice(MAIN_NAMES)}" {LABEL}="1">' + "".join(body) + f"</{tag}>"
    return "<body>" + "".join([*before, main, *after]) + "</body>"


def fit_tagger(pages: list[list[Block]], steps: int = 120) -> BlockTagger:
    """Maximise the conditional likelihood of the labels, with forward and backward sums over all pages at once."""
    names = sorted({f for page in pages for b in page for f in b.features})
    if not names:
        return BlockTagger({}, ((0.0, 0.0), (0.0, 0.0)))
    place, longest = {n: i for i, n in enumerate(names)}, max(map(len, pages))
    held = np.zeros((len(pages), longest, len(names)), np.float32)
    gold, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        for j, block in enumerate(page):
            held[i, j, [place[f] for f in block.features]] = 1
            gold[i, j], real[i, j] = block.main, True
    flat, truth = held[real], np.eye(2)[gold]
    pairs = real[:, 1:]
    seen_pairs = np.einsum("sta,stb,st->ab", truth[:, :-1], truth[:, 1:], pairs)
    emit, move = np.zeros((len(names), 2)), np.zeros((2, 2))
    sums = [np.zeros_like(emit), np.zeros_like(move)]
    for _ in range(steps):
        scores = np.zeros((len(pages), longest, 2))
        scores[real] = flat @ emit.astype(np.float32)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            reached = np.logaddexp.reduce(forward[:, t - 1, :, None] + move, axis=1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], reached, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = np.logaddexp.reduce(move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], ahead, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        expected = np.exp(forward + backward - total)[real]
        both = forward[:, :-1, :, None] + move + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[..., None]
        both = np.where(pairs[..., None, None], np.exp(np.where(pairs[..., None, None], both, 0)), 0).sum(axis=(0, 1))
        gradients = [flat.T @ (truth[real] - expected) / len(pages) - 1e-3 * emit, (seen_pairs - both) / len(pages) - 1e-3 * move]
        for weights, gradient, squares in zip((emit, move), gradients, sums):
            squares += gradient**2
            weights += 0.5 * gradient / (np.sqrt(squares) + 1e-8)
    weights = {n: (float(a), float(b)) for n, (a, b) in zip(names, emit)}
    return BlockTagger(weights, tuple(map(tuple, move.tolist())))


def train_on(pages: DataFrame) -> BlockTagger:
    """A tagger trained on a bounded sample of pages, chosen by hash, that mark their main text."""
    usable = pages.where(F.length("html") <= TRAINING_CHARS)
    share = min(1.0, TRAINING_PAGES / max(usable.count(), 1))
    rows = usable.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(1_000_000 * share)).select("html").distinct()
    return fit_tagger(labelled_pages(sorted(r["html"] for r in rows.collect())))


def main_text(html: Column, tagger: BlockTagger) -> Column:
    """The main text of each whole page, one block a line; empty if the page is NULL or has none."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(tagger.extract, na_action=None).astype("object")

    return extract(html)
