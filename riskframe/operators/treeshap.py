"""Exact path-dependent tree SHAP for boosted trees.

The values are Shapley values in which a node's training cover stands in for
absent features (Lundberg, Erion and Lee 2018). The contribution a leaf makes
depends only on which of its path's features the row "follows" (takes every
split on that feature towards the leaf), so for every leaf the contributions
of all 2^p follow-patterns of its p distinct path features are computed once
on the driver (p <= tree depth). Scoring a batch of rows is then vectorised:
evaluate the path conditions, form each row's pattern, and gather.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from riskframe.operators.boosting import Trees


@dataclass
class Tree:
    """Flat arrays of one binary tree; ``left[j] < 0`` marks a leaf."""
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @property
    def root(self) -> int:
        return 0


def single_trees(trees: Trees) -> list[Tree]:
    """Boosted trees one by one, with the children of each node spelled out."""
    inner = trees.feature >= 0
    left = np.where(inner, 2 * np.arange(inner.shape[1]) + 1, -1)
    parts = (left, np.where(inner, left + 1, -1), trees.feature, trees.cut, trees.value, trees.cover)
    return [Tree(*tree) for tree in zip(*parts)]


def contribution_table(unknown: np.ndarray, value: float) -> np.ndarray:
    """A leaf's contribution to each of its p path features, for all 2^p follow-patterns.

    With some features known, the leaf's share of the output is ``value`` times one
    factor per feature: 1 or 0 (followed or not) when known, its cover share
    ``unknown`` otherwise. A Shapley value averages the effect of learning a feature
    over all orders, which equals the integral, over the chance t that each other
    feature is known already, of the product of their mean factors. That product is a
    polynomial in t of degree p - 1, so p // 2 + 1 Gauss-Legendre points give it exactly.
    """
    p = len(unknown)
    follows = np.array(list(itertools.product([0.0, 1.0], repeat=p))).reshape(2 ** p, p)
    points, weights = np.polynomial.legendre.leggauss(p // 2 + 1)
    known = (points + 1) / 2
    gain = follows - unknown
    factors = unknown[None, :, None] + gain[:, :, None] * known
    others = [np.delete(factors, i, axis=1).prod(axis=1) @ (weights / 2) for i in range(p)]
    return value * gain * np.array(others).T.reshape(2 ** p, p)


@dataclass
class LeafTable:
    """Per leaf: conditions on each distinct path feature and pattern table."""
    features: np.ndarray              # distinct path features, shape (p,)
    conditions: list                  # per feature: list of (threshold, goes_left)
    table: np.ndarray                 # (2^p, p) contributions by follow-pattern


def _leaves(tree: Tree):
    """Yield (leaf, [(feature, threshold, goes_left, cover ratio)]) paths."""
    stack = [(tree.root, [])]
    while stack:
        j, path = stack.pop()
        if tree.left[j] < 0:
            yield j, path
            continue
        f, t, c = tree.feature[j], tree.threshold[j], tree.cover[j]
        stack.append((tree.left[j], path + [(f, t, True, tree.cover[tree.left[j]] / c)]))
        stack.append((tree.right[j], path + [(f, t, False, tree.cover[tree.right[j]] / c)]))


def compile_tree(tree: Tree, weight: float) -> tuple[list[LeafTable], float]:
    """Pattern tables of every leaf, and the tree's weighted expected value."""
    leaves = []
    expected = 0.0
    root_cover = tree.cover[tree.root]
    for leaf, path in _leaves(tree):
        expected += tree.cover[leaf] / root_cover * tree.value[leaf]
        feats, zeros, conds = [], [], []
        for f, t, goes_left, ratio in path:
            if f in feats:
                k = feats.index(f)
                zeros[k] *= ratio
                conds[k].append((t, goes_left))
            else:
                feats.append(f)
                zeros.append(ratio)
                conds.append([(t, goes_left)])
        table = contribution_table(np.array(zeros), weight * tree.value[leaf])
        leaves.append(LeafTable(np.array(feats, dtype=int), conds, table))
    return leaves, weight * expected


class EnsembleExplainer:
    """Additive tree SHAP of sum_t weight_t * tree_t(x)."""

    def __init__(self, trees: list[Tree], weights: list[float], n_features: int):
        self.n_features = n_features
        self.leaves: list[LeafTable] = []
        self.base_value = 0.0
        for tree, w in zip(trees, weights):
            leaves, expected = compile_tree(tree, w)
            self.leaves.extend(leaves)
            self.base_value += expected
        self.trees = trees
        self.weights = weights

    def shap_values(self, x: np.ndarray) -> np.ndarray:
        """Contributions, shape (rows, n_features)."""
        # One feature's values lie side by side, as all steps go feature by feature.
        columns = np.ascontiguousarray(x.T)
        phi = np.zeros((self.n_features, x.shape[0]))
        for leaf in self.leaves:
            code = np.zeros(x.shape[0], dtype=np.int64)
            for feature, conditions in zip(leaf.features, leaf.conditions):
                v = columns[feature]
                follows = np.ones(x.shape[0], dtype=bool)
                for t, goes_left in conditions:
                    follows &= (v <= t) if goes_left else (v > t)
                code *= 2
                code += follows
            for feature, part in zip(leaf.features, leaf.table.T):
                phi[feature] += part[code]
        return phi.T

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The explained output, sum_t weight_t * tree_t(x)."""
        out = np.zeros(x.shape[0])
        for tree, w in zip(self.trees, self.weights):
            node = np.zeros(x.shape[0], dtype=int)
            for _ in range(64):
                internal = tree.left[node] >= 0
                if not internal.any():
                    break
                f = tree.feature[node]
                go_left = x[np.arange(len(node)), np.maximum(f, 0)] <= tree.threshold[node]
                nxt = np.where(go_left, tree.left[node], tree.right[node])
                node = np.where(internal, nxt, node)
            out += w * tree.value[node]
        return out
