"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration labels every node with the minimum-hash node among itself and its neighbours, then
contracts the graph to those labels. An iteration removes a constant fraction of the nodes on
average, so chains of any length converge in O(log n) iterations over a shrinking graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.frames import explode_records
from lodgemart.operators.lookups import join_lookup
from lodgemart.operators.skew import skew_join
from lodgemart.sources.scratch import materialize


def _choose_node_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    hashed_nodes = [
        F.struct(F.xxhash64(F.lit(seed), node), node.alias("id")) for node in (a, b)
    ]
    return (
        edges_df.select(
            F.least(*hashed_nodes).alias("best"),
            explode_records({"node": a}, {"node": b}),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("label"))
    )


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    relabelled_df = edges_df
    for endpoint in ("a", "b"):
        relabelled_df = join_lookup(
            relabelled_df, endpoint, labels_df, endpoint, keys_like=edges_df.select
        )
    return (
        relabelled_df.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node id) and component ``size``."""
    edges_df = materialize(edges_df.toDF("a", "b"))
    label_mappings = []
    while not label_mappings or not edges_df.isEmpty():
        label_mappings.append(_choose_node_labels(edges_df, seed=len(label_mappings)))
        edges_df = materialize(_contract_edges(edges_df, label_mappings[-1]))

    labels_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        labels_df = join_lookup(
            mapping_df, "label", labels_df, "label", F.col("label")
        ).select("node", "label")
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels_df, components_df, ["label"], "inner").select(
        "node", "component", "size"
    )
