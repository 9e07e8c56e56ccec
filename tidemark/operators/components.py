"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hashed node among itself and its neighbours, shrinking the graph by a
constant factor. Even a long chain therefore needs only a logarithmic number of iterations. Every step is a partially
aggregated group-by or a join, so neither a giant component nor a high-degree node is concentrated in one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from tidemark.kernels.graphs import roots
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.runtime import materialize, materialize_as_table

# Once the contracted graph has at most this many edges, it is resolved in a single task.
MAX_LINKS_IN_TASK = 500_000


def with_component(
    nodes: DataFrame, key: str, links: DataFrame, name: str = "component"
) -> DataFrame:
    """Label each row with its component's root node. ``links`` is an undirected edge list with two key columns."""
    labelled_df = nodes.join(component_roots(links).toDF(key, "_root"), key, "left")
    return labelled_df.selectExpr(*nodes.columns, f"coalesce(_root, {key}) AS {name}")


def with_component_totals(
    nodes: DataFrame, key: str, links: DataFrame, **measures: str
) -> DataFrame:
    """Aggregate ``measures`` per connected component and join the results back to each row."""
    labelled_df = materialize(with_component(nodes, key, links))
    return lookup_join(
        labelled_df, aggregate(labelled_df, ["component"], **measures), ["component"]
    ).drop("component")


def component_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to a ``root``, the representative node of its connected component."""
    links = materialize(links.toDF("a", "b").where("a <> b"))
    node_type = links.schema["a"].dataType.simpleString()
    root_mappings = []
    for seed in count():
        endpoints_df = links.selectExpr(
            "explode(array(a, b)) AS node", "a", "b"
        ).selectExpr(
            "node", f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS choice"
        )
        mapping_df = materialize(
            aggregate(
                endpoints_df, ["node"], root=f"min_by(choice, xxhash64(choice, {seed}))"
            )
        )
        root_mappings.append(mapping_df)
        mapped_df = links.join(mapping_df.toDF("a", "new_a"), "a").join(
            mapping_df.toDF("b", "new_b"), "b"
        )
        contracted_df = mapped_df.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        ).where("a <> b")
        links = (materialize_as_table if seed % 2 else materialize)(
            contracted_df.distinct()
        )
        n_links = links.count()
        if n_links <= MAX_LINKS_IN_TASK:
            break

    if n_links:
        root_mappings.append(
            links.groupBy().applyInArrow(roots, f"node {node_type}, root {node_type}")
        )
    labels_df = root_mappings.pop()
    for previous_df in reversed(root_mappings):
        composed_df = previous_df.join(labels_df.toDF("root", "_later"), "root", "left")
        labels_df = composed_df.selectExpr("node", "coalesce(_later, root) AS root")
    return labels_df
