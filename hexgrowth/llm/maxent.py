"""Numerical routines for a hashed maximum-entropy language model, operating on sparse NumPy batches.

The model uses a hierarchical softmax: a word's probability is that of its class times that of the word within the
class, and classes are nested so that each choice has at most ``FANOUT`` outcomes. The logits of a choice are the
unigram log prior plus one row of weights per context feature, looked up by hashing the feature with the class.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from hexgrowth.llm.arrays import sizes_to_offsets, concat_ranges, mix64

SMOOTHING = 0.5

_FANOUT_BITS = 4
FANOUT = 2**_FANOUT_BITS

# Upper bound on the summed weights of a choice, which keeps the softmax from overflowing float32.
_MAX_LOGIT = 24.0

_ROW_DTYPE = f"V{4 * FANOUT}"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ClassTree(NamedTuple):
    """A hierarchical softmax tree.

    The path of word ``w`` is ``paths[offsets[w]:offsets[w + 1]]``, with each choice encoded as
    ``class * FANOUT + member``.
    """

    offsets: np.ndarray
    paths: np.ndarray
    log_prior: np.ndarray


def build_huffman_tree(counts: np.ndarray) -> ClassTree:
    """Build a Huffman tree that groups words of similar frequency, so that common words have short paths."""
    heap = [(count, word) for word, count in enumerate(counts.tolist())]
    heapq.heapify(heap)
    choice_by_node, priors = [-1] * len(heap), []
    while len(heap) > 1:
        children = [
            heapq.heappop(heap) for _ in range((len(heap) - 2) % (FANOUT - 1) + 2)
        ]
        total = sum(count for count, _ in children)
        for position, (_, child) in enumerate(children):
            choice_by_node[child] = len(priors) * FANOUT + position
        priors.append(
            [count / total for count, _ in children] + [0.0] * (FANOUT - len(children))
        )
        heapq.heappush(heap, (total, len(choice_by_node)))
        choice_by_node.append(-1)
    choice_by_node = np.array(choice_by_node)
    steps = [choice_by_node[: len(counts)]]
    while (steps[-1] >= 0).any():
        steps.append(
            np.where(
                steps[-1] >= 0, choice_by_node[len(counts) + steps[-1] // FANOUT], -1
            )
        )
    paths = np.column_stack(steps)
    with np.errstate(divide="ignore"):
        log_prior = np.log(priors).astype(np.float32).reshape(-1, FANOUT)
    return ClassTree(
        sizes_to_offsets((paths >= 0).sum(axis=1)), paths[paths >= 0], log_prior
    )


def build_balanced_tree(counts: np.ndarray) -> ClassTree:
    """Build a fixed-depth tree that groups consecutive words, which suits words of roughly equal frequency."""
    node_ids = np.arange(len(counts))
    paths = np.empty((len(counts), 0), np.int64)
    priors = np.empty((0, FANOUT))
    while len(counts) > 1:
        child_counts = np.pad(counts, (0, -len(counts) % FANOUT)).reshape(-1, FANOUT)
        paths = np.column_stack([paths, priors.size + node_ids])
        counts = child_counts.sum(axis=1)
        node_ids = node_ids // FANOUT
        priors = np.vstack([priors, child_counts / counts[:, None]])
    with np.errstate(divide="ignore"):
        return ClassTree(
            np.arange(len(paths) + 1) * paths.shape[1],
            paths.ravel(),
            np.log(priors).astype(np.float32),
        )


def attach_subtree(tree: ClassTree, subtree: ClassTree) -> ClassTree:
    """Attach ``subtree`` under the last word of ``tree``. Its words are numbered after those of ``tree``."""
    prefix = tree.paths[tree.offsets[-2] :]
    starts = subtree.offsets[:-1]
    paths = np.insert(
        subtree.paths + tree.log_prior.size,
        np.repeat(starts, len(prefix)),
        np.tile(prefix, len(starts)),
    )
    depths = np.append(np.diff(tree.offsets), np.diff(subtree.offsets) + len(prefix))
    return ClassTree(
        sizes_to_offsets(depths),
        np.append(tree.paths, paths),
        np.vstack([tree.log_prior, subtree.log_prior]),
    )


def iter_minibatches(
    words: np.ndarray, contexts: np.ndarray, batch_size: int
) -> Iterator[tuple]:
    for start in range(0, len(words), batch_size):
        yield words[start : start + batch_size], contexts[:, start : start + batch_size]


def context_hashes(
    hashes: np.ndarray, offsets: np.ndarray, features: tuple[tuple[int, ...], ...]
) -> np.ndarray:
    """For each feature and token, hash the preceding tokens at the feature's distances within the same document."""
    starts, lengths = offsets[:-1], np.diff(offsets)

    def lag(
        values: np.ndarray, distance: int, fill_value: np.ndarray | int
    ) -> np.ndarray:
        shifted = np.roll(values, distance)
        shifted[concat_ranges(starts, np.minimum(lengths, distance))] = fill_value
        return shifted

    contexts = np.ones((len(features), len(hashes)), np.uint64)
    # Every feature hashes its first token the same way, so compute that once.
    first_hashes = mix64(hashes + 1)
    padding_hash = mix64(np.ones(1, np.uint64))
    for context, distances in zip(contexts, features):
        for i, distance in enumerate(distances):
            context[:] = (
                mix64(context + lag(hashes, distance, 0))
                if i
                else lag(first_hashes, distance, padding_hash)
            )
    return contexts


class HashedModel:
    """Model weights of shape (feature, hashed row, outcome), with accumulated squared gradients for AdaGrad."""

    def __init__(self, classes: ClassTree, weights: np.ndarray, copy: bool = True):
        self.classes = classes._replace(log_prior=_aligned_copy(classes.log_prior))
        self.weights = _aligned_copy(weights) if copy else weights
        self._squared_gradients = np.ones(weights.shape[:2], np.float32)

    def gains(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each token's in-context probability to its unigram probability."""
        token_indices, choices, rows = self._choices(words, contexts)
        odds = self._odds(choices, map(_gather_rows, self.weights, rows))
        target_probs = odds.take(_flat_choice_indices(choices)) / np.einsum(
            "ij->i", odds
        )
        return np.bincount(
            token_indices,
            np.log(target_probs) - self.classes.log_prior.take(choices),
            len(words),
        )

    def batched_gains(
        self, words: np.ndarray, contexts: np.ndarray, batch_size: int
    ) -> np.ndarray:
        """Compute ``gains`` for any number of tokens in minibatches of ``batch_size``."""
        return np.concatenate(
            [
                [],
                *(
                    self.gains(*minibatch)
                    for minibatch in iter_minibatches(words, contexts, batch_size)
                ),
            ]
        )

    def learn(
        self, words: np.ndarray, contexts: np.ndarray, learning_rate: float
    ) -> None:
        """Take one AdaGrad ascent step on the batch's log-likelihood, updating only the rows the batch uses."""
        _, choices, rows = self._choices(words, contexts)
        # The weight table is far larger than the CPU cache, so gather the rows once and reuse them.
        gathered_weights = list(map(_gather_rows, self.weights, rows))
        gradients = self._odds(choices, gathered_weights)
        gradients *= (-1 / np.einsum("ij->i", gradients))[:, None]
        gradients.ravel()[_flat_choice_indices(choices)] += 1
        max_weight = _MAX_LOGIT / len(self.weights)
        for weights, squared_gradients, feature_rows, old_weights in zip(
            self.weights, self._squared_gradients, rows, gathered_weights
        ):
            unique_rows, step, old_weights = sum_gradients_by_row(
                feature_rows, gradients, len(weights), old_weights
            )
            squared_gradients[unique_rows] = accumulator = _gather_rows(
                squared_gradients, unique_rows
            ) + np.einsum("ij,ij->i", step, step)
            step *= (learning_rate / np.sqrt(accumulator))[:, None]
            step += old_weights
            weights.view(_ROW_DTYPE).put(
                unique_rows,
                step.clip(-max_weight, max_weight, out=step).view(_ROW_DTYPE),
            )

    def _choices(self, words: np.ndarray, contexts: np.ndarray) -> tuple:
        """Return the token index, encoded choice and per-feature weight row for each choice on the tokens' paths."""
        starts = self.classes.offsets.take(words)
        depths = self.classes.offsets.take(words + 1) - starts
        token_indices = np.repeat(np.arange(len(words)), depths)
        choices = self.classes.paths.take(
            np.arange(len(token_indices))
            + (starts - sizes_to_offsets(depths)[:-1]).take(token_indices)
        )
        rows = (contexts * _HASH_MULTIPLIER).take(token_indices, axis=1, mode="clip")
        rows += (choices >> _FANOUT_BITS).view(np.uint64) * _HASH_MULTIPLIER
        rows >>= 32
        rows *= self.weights.shape[1]
        rows >>= 32
        return token_indices, choices, rows.view(np.int64)

    def _odds(
        self, choices: np.ndarray, gathered_weights: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Return the unnormalized probabilities of each choice's outcomes, given its weights for every feature."""
        logits = _gather_rows(self.classes.log_prior, choices >> _FANOUT_BITS)
        for weights in gathered_weights:
            logits += weights
        return np.exp(logits, out=logits)


def sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray, n_rows: int, *extra_arrays: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one feature's unique rows, the summed gradients per row, and the matching entries of ``extra_arrays``.

    Most rows occur once, and a gather is cheaper than a scatter. So one representative occurrence of each row is
    gathered, and only the duplicates are scatter-added to it.
    """
    indices = np.arange(len(rows), dtype=np.min_scalar_type(len(rows)))
    index_by_row = np.empty(n_rows, indices.dtype)
    index_by_row[rows] = indices
    representatives = _gather_rows(index_by_row, rows)
    unique_indices = np.flatnonzero(representatives == indices)
    duplicate_indices = np.flatnonzero(representatives != indices)
    unique_rows = rows.take(unique_indices)
    sums = _gather_rows(gradients, unique_indices)
    output_indices = np.empty(len(rows), np.intp)
    output_indices[unique_indices] = np.arange(len(unique_rows))
    scatter_indices = output_indices.take(representatives.take(duplicate_indices))
    # NumPy's scatter-add is only fast along one axis. A complex64 view processes two outcomes at a time.
    for sum_column, updates in zip(
        sums.view(np.complex64).T,
        _gather_rows(gradients, duplicate_indices).view(np.complex64).T,
    ):
        np.add.at(sum_column, scatter_indices, updates)
    return (
        unique_rows,
        sums,
        *(_gather_rows(values, unique_indices) for values in extra_arrays),
    )


def _gather_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather rows by index. Indices must be in bounds; ``clip`` is used only because it is NumPy's fastest mode."""
    return table.take(rows, axis=0, mode="clip")


def _flat_choice_indices(choices: np.ndarray) -> np.ndarray:
    """Return the indices of the chosen outcomes in a flattened table with one row per choice."""
    return np.arange(0, len(choices) * FANOUT, FANOUT) + (choices & (FANOUT - 1))


def aligned_zeros(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate a zeroed array aligned so that each row fills exactly one cache line, for much faster gathers."""
    buffer = np.zeros(math.prod(shape) + FANOUT, np.float32)
    return buffer[-buffer.ctypes.data // buffer.itemsize % FANOUT :][
        : math.prod(shape)
    ].reshape(shape)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = aligned_zeros(values.shape)
    copy[:] = values
    return copy
