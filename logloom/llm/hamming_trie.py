"""Self-join 64-bit fingerprints within a Hamming distance by traversing a binary trie.

The join visits pairs of nodes at the same depth. Each pair tracks the bits in which its two paths
differ and is pruned once their count exceeds the maximum distance. Spark traverses the top of the
trie, with one group of rows per node pair, until a pair fits in a single task. That task traverses
the rest. Dense clusters of similar fingerprints are therefore split further at deeper levels.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.joins import skew_join
from logloom.sources.scratch import write_scratch

_FINGERPRINT_BITS = 64
_LEVELS_PER_STEP = 4
_PAIRS_PER_BATCH = 1 << 15
_PAIR_KEY_COLUMNS = ["prefix", "differing"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_rows_per_task: int
) -> DataFrame:
    """Return (source, target) edges connecting distinct fingerprints within ``max_distance``.

    Reads the ``fingerprint`` column. Each task returns a spanning forest of its matches, which
    preserves the connected components with at most one edge per fingerprint. No task holds more
    than ``max_rows_per_task`` fingerprints at once.
    """
    root = F.lit(0).cast("long")
    members = fingerprints.select("fingerprint", root.alias("differing"))
    task_inputs = None
    for depth in count(_LEVELS_PER_STEP, _LEVELS_PER_STEP):
        members = _expand_node_pairs(members, depth, max_distance)
        path = F.shiftright("fingerprint", _FINGERPRINT_BITS - depth)
        has_both_nodes = (F.col("differing") == 0) | (F.min(path) != F.max(path))
        pairs = members.groupBy(*_PAIR_KEY_COLUMNS)
        pair_sizes = pairs.agg(
            F.count("*").alias("size"), has_both_nodes.alias("has_both_nodes")
        )
        oversized, metrics = write_scratch(
            pair_sizes.filter(F.col("size") > max(max_rows_per_task, 2))
        )
        within_limit = skew_join(members, oversized, _PAIR_KEY_COLUMNS, "anti")
        task_inputs = (
            within_limit
            if task_inputs is None
            else task_inputs.unionByName(within_limit)
        )
        if not metrics["rows"]:
            break
        members_to_split = skew_join(
            members, oversized.filter("has_both_nodes"), _PAIR_KEY_COLUMNS, "semi"
        )
        members, _ = write_scratch(members_to_split)

    def find_local_edges(pair: pa.Table) -> pa.Table:
        return _traverse_node_pair(pair, max_distance)

    return task_inputs.groupBy("depth", *_PAIR_KEY_COLUMNS).applyInArrow(
        find_local_edges, "source long, target long"
    )


def _expand_node_pairs(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Assign each fingerprint to its descendant node pairs at ``depth`` within ``max_distance``.

    A pair is keyed by the XOR of its two paths and the path of its left node.
    """
    shift = _FINGERPRINT_BITS - depth
    xor_masks = [
        mask for mask in range(2**_LEVELS_PER_STEP) if mask.bit_count() <= max_distance
    ]
    expanded = members.withColumn(
        "turn", F.explode(F.lit(xor_masks).cast("array<long>"))
    )
    diff_mask = F.col("differing").bitwiseOR(F.shiftleft("turn", shift))
    path = F.shiftleft(F.shiftright("fingerprint", shift), shift)
    other_path = path.bitwiseXOR(diff_mask)
    return expanded.filter(F.bit_count(diff_mask) <= max_distance).select(
        "fingerprint",
        F.lit(depth).alias("depth"),
        F.least(path, other_path).alias("prefix"),
        diff_mask.alias("differing"),
    )


def _traverse_node_pair(pair: pa.Table, max_distance: int) -> pa.Table:
    """Traverse the two subtries of a node pair. Each node is a range of the sorted leaves."""
    leaves = np.sort(pair["fingerprint"].to_numpy().view(np.uint64))
    depth = pair["depth"][0].as_py()
    diff_mask = pair["differing"][0].as_py() % 2**_FINGERPRINT_BITS
    paths = leaves >> np.uint64(_FINGERPRINT_BITS - depth)
    split_index = int(paths.searchsorted(paths[0], "right"))
    size = len(leaves)
    node_bounds = (
        [0, split_index, split_index, size] if diff_mask else [0, size, 0, size]
    )

    union_find = _UnionFind(size)
    zero_prefix_counts = {}
    stack = [(depth, np.array([[*node_bounds, diff_mask.bit_count()]], np.int32).T)]
    while stack:
        depth, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs
        leaf_pair_counts = (left_end - left).astype(np.int64) * (right_end - right)
        left = left[leaf_pair_counts == 1]
        right = right[leaf_pair_counts == 1]
        is_match = np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        union_find.link(left[is_match], right[is_match])

        pairs = pairs.compress(leaf_pair_counts > 1, axis=1)
        if not pairs.size:
            continue
        if depth not in zero_prefix_counts:
            is_zero = (leaves >> np.uint64(_FINGERPRINT_BITS - 1 - depth)) & np.uint64(
                1
            ) == 0
            zero_prefix_counts[depth] = np.append(0, is_zero.cumsum()).astype(np.int32)
        pairs = _child_pairs(pairs, zero_prefix_counts[depth], max_distance)
        for offset in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            stack.append((depth + 1, pairs[:, offset : offset + _PAIRS_PER_BATCH]))

    roots = union_find.roots(np.arange(size))
    is_non_root = roots != np.arange(size)
    signed_leaves = leaves.view(np.int64)
    return pa.table(
        {
            "source": signed_leaves[is_non_root],
            "target": signed_leaves[roots[is_non_root]],
        }
    )


def _child_pairs(
    pairs: np.ndarray, zero_prefix_counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the node pairs at the next trie level.

    Mismatched branches add one to the distance, so only pairs below ``max_distance`` take them.
    """
    left, left_end, right, right_end, distance = pairs
    left_split = left + zero_prefix_counts[left_end] - zero_prefix_counts[left]
    right_split = right + zero_prefix_counts[right_end] - zero_prefix_counts[right]
    can_mismatch = distance < max_distance
    zero_one = np.stack([left, left_split, right_split, right_end, distance + 1])
    one_zero = np.stack([left_split, left_end, right, right_split, distance + 1])
    return np.hstack(
        [
            np.stack([left, left_split, right, right_split, distance]),
            np.stack([left_split, left_end, right_split, right_end, distance]),
            zero_one.compress(can_mismatch, axis=1),
            one_zero.compress(can_mismatch & (left != right), axis=1),
        ]
    )


class _UnionFind:
    """Vectorized union-find over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        parents = self._parents[nodes]
        while ((grandparents := self._parents[parents]) != parents).any():
            self._parents[nodes] = parents = grandparents
        return parents

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
