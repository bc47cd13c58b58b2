"""Gradient-boosted regression trees with Huber loss (Friedman, 2001) over rows that stay partitioned.

Every feature is cut into at most 32 ranges once. A level of a tree is then one Spark job: each partition adds up the
gradients of its rows by node, feature and range, and only these sums, whose size doesn't depend on the number of rows,
reach the driver, which picks the splits. Gradients count in whole steps of 2^-20, so sums are exact and don't depend on
the order in which they are added.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

HUBER_DELTA = 0.9
RANGES = 32
BLOCK_ROWS = 1 << 14
STEPS = float(1 << 20)


class Tree(NamedTuple):
    """Nodes in level order, the children of ``i`` at ``2i + 1`` and ``2i + 2``: split feature (-1 for a leaf), the largest
    value that goes left, and the mean gradient."""

    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray

    def nodes(self, x: np.ndarray) -> np.ndarray:
        """The last node that each row of ``x`` reaches."""
        node = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))
        for _ in range(len(self.feature).bit_length() - 1):
            feature = self.feature[node]
            right = ~(x[rows, feature] <= self.bound[node])
            node = np.where(feature < 0, node, 2 * node + 1 + right)
        return node


class Rows(NamedTuple):
    """A block of rows: features as range numbers, target, whether it is held out, and the prediction so far."""

    codes: np.ndarray
    target: np.ndarray
    held_out: np.ndarray
    pred: np.ndarray


def _blocks(rows: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    while chunk := list(itertools.islice(rows, BLOCK_ROWS)):
        x, target, held_out = zip(*chunk)
        yield np.array(x, float), np.array(target, float), np.array(held_out, bool)


def range_bounds(blocks: RDD) -> list[np.ndarray]:
    """Ascending upper bounds of each feature's ranges: quantiles of the training rows, merged from those of the blocks."""
    shares = np.linspace(0, 1, 8 * RANGES + 1)

    def summary(block):
        x = block[0][~block[2]]
        return [(len(x), np.quantile(x, shares, axis=0, method="lower"))] if len(x) else []

    found = blocks.flatMap(summary).collect()
    if not found:
        return []
    weights = np.repeat([n for n, _ in found], len(shares))
    bounds = []
    for values in np.concatenate([q for _, q in found]).T:
        order = np.argsort(values, kind="stable")
        reached = np.cumsum(weights[order])
        at = np.searchsorted(reached, reached[-1] * np.arange(RANGES) / RANGES)
        bounds.append(np.unique(values[order][at]))
    return bounds


def _level_sums(state: RDD, tree: Tree, level: int, n_features: int) -> tuple[np.ndarray, float]:
    """Rows and gradient steps by node of ``level``, feature and range, and the mean Huber loss of the held-out rows."""
    first, shape = 2 ** level - 1, (2 ** level, n_features, RANGES + 1)
    size = int(np.prod(shape))

    def add_up(blocks):
        sums, loss = np.zeros((2, size)), np.zeros(2)
        for b in blocks:
            residual = b.target - b.pred
            far = np.abs(residual[b.held_out])
            huber = np.where(far <= HUBER_DELTA, far * far / 2, HUBER_DELTA * (far - HUBER_DELTA / 2))
            loss += len(far), np.rint(huber * STEPS).sum()
            codes = b.codes[~b.held_out]
            steps = np.rint(np.clip(residual[~b.held_out], -HUBER_DELTA, HUBER_DELTA) * STEPS)
            node = tree.nodes(codes) - first
            codes, steps, node = codes[node >= 0], steps[node >= 0], node[node >= 0]
            if not len(node):
                continue
            cell = ((node[:, None] * n_features + np.arange(n_features)) * (RANGES + 1) + codes).ravel()
            sums[0] += np.bincount(cell, minlength=size)
            sums[1] += np.bincount(cell, np.repeat(steps, n_features), minlength=size)
        yield sums, loss

    parts = state.mapPartitions(add_up).collect()
    sums = sum((s for s, _ in parts), np.zeros((2, size)))
    held_out, loss = sum((v for _, v in parts), np.zeros(2))
    return sums.reshape(2, *shape), float(loss / STEPS / held_out) if held_out else 0.0


def _split_level(tree: Tree, level: int, sums: np.ndarray, min_rows: int) -> bool:
    """Split the nodes of ``level`` where that lowers the variance of the gradients most; False if none splits."""
    split = False
    for i, (rows, steps) in enumerate(zip(*sums), 2 ** level - 1):
        if not rows.any():
            continue
        left_n, left_s = rows.cumsum(axis=1), steps.cumsum(axis=1)
        n, s = left_n[0, -1], left_s[0, -1]
        if level == 0:
            tree.value[0] = s / n / STEPS
        right_n, right_s = n - left_n, s - left_s
        allowed = (left_n >= max(min_rows, 1)) & (right_n >= max(min_rows, 1))
        gain = np.where(allowed, left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1), 0.0)
        feature, cut = np.unravel_index(gain.argmax(), gain.shape)
        if not allowed[feature, cut] or gain[feature, cut] <= s * s / n * (1 + 1e-12):
            continue
        tree.feature[i], tree.bound[i] = feature, cut
        tree.value[2 * i + 1] = left_s[feature, cut] / left_n[feature, cut] / STEPS
        tree.value[2 * i + 2] = right_s[feature, cut] / right_n[feature, cut] / STEPS
        split = True
    return split


def boost(data: DataFrame, n_rows: int, base: float, learning_rate: float, patience: int, max_depth: int, min_rows: int,
          checkpoint_every: int) -> tuple[list[Tree], list[float]]:
    """Trees of every round and the held-out loss before the first and after each, for ``n_rows`` rows of features (an
    array), target and whether the row is held out.

    Each tree fits the residuals clipped at the Huber threshold. Rounds end after ``patience`` of them without a lower loss.
    """
    cores = data.sparkSession.sparkContext.defaultParallelism
    blocks = data.repartition(min(cores, 1 + n_rows // BLOCK_ROWS)).rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    bounds = range_bounds(blocks)

    def coded(block):
        x, target, held_out = block
        codes = np.zeros(x.shape, np.uint8)
        for f, b in enumerate(bounds):
            codes[:, f] = np.searchsorted(b, x[:, f])
        return Rows(codes, target, held_out, np.full(len(x), base))

    before, state = blocks, blocks.map(coded).persist(StorageLevel.MEMORY_AND_DISK)
    size = 2 ** (max_depth + 1) - 1
    trees, history, best_round = [], [], 0
    while True:
        tree = Tree(np.full(size, -1), np.zeros(size), np.zeros(size))
        sums, loss = _level_sums(state, tree, 0, len(bounds))
        before.unpersist()
        history.append(loss)
        if loss < history[best_round] - 1e-12:
            best_round = len(trees)
        elif len(trees) - best_round >= patience:
            break
        for level in range(max_depth):
            if level:
                sums, _ = _level_sums(state, tree, level, len(bounds))
            if not _split_level(tree, level, sums, min_rows):
                break
        trees.append(tree)
        before = state
        state = before.map(lambda b, t=tree: b._replace(pred=b.pred + learning_rate * t.value[t.nodes(b.codes)]))
        state.persist(StorageLevel.MEMORY_AND_DISK)
        # Each round reads the kept predictions of the one before. A reliable checkpoint every few rounds bounds what a lost
        # executor replays.
        if len(trees) % checkpoint_every == 0:
            state.checkpoint()
    state.unpersist()
    return [_with_values(t, bounds) for t in trees], history


def _with_values(tree: Tree, bounds: list[np.ndarray]) -> Tree:
    """The same tree with splits by feature value instead of range number."""
    values = [bounds[f][int(cut)] if f >= 0 else 0.0 for f, cut in zip(tree.feature, tree.bound)]
    return tree._replace(bound=np.array(values))
