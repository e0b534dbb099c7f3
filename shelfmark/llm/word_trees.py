"""Hierarchical softmax trees with one leaf per vocabulary token."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from shelfmark.llm.arrays import lengths_to_offsets


class PathDecisions(NamedTuple):
    """Decisions on the paths to a batch of leaves: each has an input index, softmax node, target and row of priors."""

    owners: np.ndarray
    softmax: np.ndarray
    outcomes: np.ndarray
    prior_rows: np.ndarray
    priors: np.ndarray


class SlotTree:
    """Tree in which softmax 0 selects one of ``width`` classes and softmax ``1 + s // width`` selects slot ``s``.

    The first ``width * width`` slots belong to the classes. Each subsequent block of ``width`` slots
    holds the children of the corresponding slot in ``parent_slots``.
    """

    def __init__(
        self, width: int, slot_mass: np.ndarray, parent_slots: np.ndarray | tuple = ()
    ):
        child_mass = slot_mass.reshape(-1, width)
        self._width = width
        self._prior = _normalize_masses(
            np.vstack([child_mass[:width].sum(axis=1), child_mass])
        )
        # The incoming edge of each softmax node, encoded as ``parent_softmax * width + outcome``.
        self._entry = np.concatenate(
            [[-1], np.arange(width), np.asarray(parent_slots, np.int64) + width]
        )

    def choices(self, slots: np.ndarray) -> PathDecisions:
        rows = np.arange(len(slots))
        edges = slots + self._width
        levels = []
        while len(rows):
            nodes = edges // self._width
            levels.append((rows, nodes, edges))
            (non_root,) = (nodes > 0).nonzero()
            rows = rows[non_root]
            edges = self._entry[nodes[non_root]]
        rows, nodes, edges = map(np.concatenate, zip(*levels, strict=True))
        return PathDecisions(
            rows, nodes, edges - nodes * self._width, nodes, self._prior
        )


class RangeTree:
    """Implicit tree that locates a leaf by recursively splitting its slot's leaf range into ``width`` subranges.

    Leaves are numbered by slot, in runs of equal-mass leaves. Only the ``slots``, ``sizes`` and per-leaf
    ``masses`` of the runs are stored, so the tree stays small regardless of the number of leaves.
    """

    def __init__(
        self, width: int, slots: np.ndarray, sizes: np.ndarray, masses: np.ndarray
    ):
        bounds = lengths_to_offsets(sizes)
        self._width = width
        self._bounds = bounds.astype(np.float64)
        self._mass_before = np.append(0, np.cumsum(sizes * masses))
        self.first_leaves = bounds[np.searchsorted(slots, np.arange(slots[-1] + 2))]

    def choices(self, leaves: np.ndarray) -> PathDecisions:
        next_slots = np.searchsorted(self.first_leaves, leaves, "right")
        rows = np.arange(len(leaves))
        starts = self.first_leaves[next_slots - 1]
        ends = self.first_leaves[next_slots]
        levels, priors = [], []
        while len(rows):
            stride = (ends - starts - 1) // self._width + 1
            _, unique_idx, inverse_idx = np.unique(
                starts, return_index=True, return_inverse=True
            )
            bounds = np.minimum(
                starts[unique_idx, None]
                + stride[unique_idx, None] * np.arange(self._width + 1),
                ends[unique_idx, None],
            )
            outcomes = (leaves[rows] - starts) // stride
            levels.append(
                (
                    rows,
                    (starts << 32) + ends,
                    outcomes,
                    inverse_idx + sum(map(len, priors)),
                )
            )
            priors.append(
                _normalize_masses(
                    np.diff(np.interp(bounds, self._bounds, self._mass_before))
                )
            )
            starts = starts + outcomes * stride
            ends = np.minimum(starts + stride, ends)
            is_internal = ends - starts > 1
            rows = rows[is_internal]
            starts = starts[is_internal]
            ends = ends[is_internal]
        return PathDecisions(
            *map(np.concatenate, zip(*levels, strict=True)), np.vstack(priors)
        )


def divide_slots(
    width: int, slots: np.ndarray, masses: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item a unique slot, using a Huffman tree per shared slot so high-mass items get short paths.

    Returns the assigned slots, and the ``slot_mass`` and ``parent_slots`` arguments for their `SlotTree`.
    """
    slot_mass = np.bincount(slots, masses, width**2).tolist()
    # The slot of each item, followed by the slot of each added softmax node.
    node_slots = slots.tolist()
    for slot, items in enumerate(
        np.split(np.argsort(slots), np.cumsum(np.bincount(slots)))
    ):
        heap = sorted(zip(masses[items].tolist(), items.tolist(), strict=True))
        while len(heap) > 1:
            children = [
                heapq.heappop(heap) for _ in range((len(heap) - 2) % (width - 1) + 2)
            ]
            for mass, node in children:
                node_slots[node] = len(slot_mass)
                slot_mass.append(mass)
            slot_mass += [0.0] * (width - len(children))
            heapq.heappush(heap, (sum(slot_mass[-width:]), len(node_slots)))
            node_slots.append(slot)
    return (
        np.array(node_slots[: len(slots)], np.int64),
        np.array(slot_mass),
        np.array(node_slots[len(slots) :], np.int64),
    )


def _normalize_masses(masses: np.ndarray) -> np.ndarray:
    return (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
