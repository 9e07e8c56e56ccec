"""Graph kernels that process one partition inside a task. The caller must bound the partition size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def roots(links: pa.Table) -> pa.Table:
    """Map each ``node`` to the ``root`` of its connected component, given links between ``a`` and ``b``.

    The result does not depend on input order, so a retried task picks the same roots.
    """
    links = links.sort_by([("a", "ascending"), ("b", "ascending")])
    nodes = pa.concat_arrays(links["a"].chunks + links["b"].chunks).dictionary_encode()
    a, b = np.split(nodes.indices.to_numpy(), 2)
    parent = np.arange(len(nodes.dictionary))
    while np.any(parent[a] != parent[b]):
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while np.any(parent != parent[parent]):
            parent = parent[parent]
    return pa.table({"node": nodes.dictionary, "root": nodes.dictionary.take(parent)})


def solve_block(equations: pa.Table) -> pa.Table:
    """Solve one block's linear system by preconditioned conjugate gradients, holding sites outside the block fixed.

    For each site, ``diagonal`` times its value, minus the sum of ``weight`` times value over every ``member_of`` its
    ``reached`` groups, must equal its ``residual``. Returns the solution as ``correction`` for the ``is_home`` sites.
    """
    site, weight, diagonal, rhs, is_home = (
        equations[name].to_numpy()
        for name in ("site", "weight", "diagonal", "residual", "is_home")
    )
    group_lists = [
        equations[name].combine_chunks() for name in ("reached", "member_of")
    ]
    source_idx, member_idx = (
        groups.value_parent_indices().to_numpy() for groups in group_lists
    )
    groups, group_idx = np.unique(
        np.concatenate([groups.flatten() for groups in group_lists]),
        return_inverse=True,
    )
    reached, member_of = np.split(group_idx, [len(source_idx)])

    def matvec(values: np.ndarray) -> np.ndarray:
        totals = np.bincount(member_of, (weight * values)[member_idx], len(groups))
        return diagonal * values - np.bincount(source_idx, totals[reached], len(site))

    # The system is symmetric under the weighted inner product.
    correction = np.zeros(len(site))
    residual = rhs
    preconditioner = diagonal - weight
    direction = residual / preconditioner
    norm_sq = initial_norm_sq = np.sum(weight * residual * direction)
    for _ in range(10 * len(site)):
        if norm_sq <= 1e-32 * initial_norm_sq:
            break
        product = matvec(direction)
        step = norm_sq / np.sum(weight * direction * product)
        correction = correction + step * direction
        residual = residual - step * product
        norm_sq, prev_norm_sq = (
            np.sum(weight * residual * residual / preconditioner),
            norm_sq,
        )
        direction = residual / preconditioner + norm_sq / prev_norm_sq * direction
    return pa.table({"site": site[is_home], "correction": correction[is_home]})
