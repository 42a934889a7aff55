"""Graph operators on browsing data: identity components and co-view centrality.

Both are iterative DataFrame plans (join + aggregate per step). The state
carried between steps is one row per node; lineage is cut every step or few steps
with a reliable ``checkpoint()`` into the session's checkpoint folder, so a
lost executor recomputes at most a few steps and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest value reachable from each value in links (a, b): columns node and root.

    Labels form trees. In each round every node, and the root it points to,
    take the smallest label next to the node, and every node also its label's
    own label. So whole trees join and their depth halves: even a long chain
    settles in a logarithmic number of rounds. They go on until no label changes.
    """
    edges = materialize(links.union(links.select("b", "a")).toDF("node", "other"))
    label = materialize(edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")))
    while True:
        near = edges.join(label.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        hop = label.select(F.col("node").alias("root"), F.col("root").alias("up"))
        seen = label.join(near, "node").join(hop, "root").select("node", "root", F.least("near", "up").alias("least"))
        takers = F.explode(F.array("node", "root")).alias("node")
        step = seen.select(takers, F.least("root", "least").alias("next")).groupBy("node").agg(F.min("next").alias("next"))
        step = materialize(label.join(step, "node").select("node", "root", "next"))
        if step.where("next < root").isEmpty():
            return label
        label = step.select("node", F.col("next").alias("root"))


def identity_components(views: DataFrame) -> DataFrame:
    """Connect sessions and customers that share views; one person per component.

    Output: node_type, node_id, person_id (smallest customer_id in the
    component) and customers (customers in the component). Sessions whose
    component holds no customer give no row.
    """
    known = views.where(F.col("session_id").isNotNull() & F.col("customer_id").isNotNull())
    # Marked by kind, customers sort before sessions, so the smallest node of a component is a customer.
    links = known.select(F.concat(F.lit("s"), "session_id").alias("a"), F.concat(F.lit("c"), "customer_id").alias("b")).distinct()
    found = components(links)
    is_customer = F.col("node").startswith("c")
    sizes = found.where(is_customer).groupBy("root").agg(F.count(F.lit(1)).alias("customers"))
    return found.join(sizes, "root").select(
        F.when(is_customer, "customer").otherwise("session").alias("node_type"),
        F.expr("substring(node, 2)").alias("node_id"),
        F.expr("substring(root, 2)").alias("person_id"),
        "customers",
    )


def coview_rank(
    pairs: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_steps: int = 500, check_every: int = 8
) -> DataFrame:
    """Weighted PageRank over the undirected co-view graph.

    ``pairs`` has product_a, product_b and sessions (the edge weight). Ranks
    solve r(v) = (1 - d)/N + d * sum_u r(u) w(u,v) / W(u) and sum to 1; the
    power iteration stops when no rank moves by more than ``tol``.
    """
    edges = pairs.select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst"), F.col("sessions").cast("double").alias("w")
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("src"), F.col("product_a").alias("dst"), F.col("sessions").cast("double").alias("w")
        )
    )
    out = edges.groupBy("src").agg(F.sum("w").alias("w_total"), F.count(F.lit(1)).alias("degree"))
    links = edges.join(out.select("src", "w_total"), "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p"))
    links = materialize(links)
    nodes = materialize(out.select(F.col("src").alias("node"), "degree", "w_total"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("product_name"), F.lit(0.0).alias("rank"), "degree")
    # Start from the walk's stationary distribution without teleports, which on an
    # undirected graph is proportional to weighted degree: much closer to the
    # answer than a uniform start, so fewer steps reach the tolerance.
    weight = nodes.agg(F.sum("w_total")).first()[0]
    rank = nodes.select("node", (F.col("w_total") / F.lit(weight)).alias("rank"))
    settled = rank
    for step in range(1, max_steps + 1):
        vector = rank.withColumnRenamed("node", "src")
        contrib = (
            links.join(vector, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        # Every node has an edge into it (the graph is undirected), so every
        # node appears in ``contrib``.
        new = contrib.select("node", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("c")).alias("rank"))
        rank = new
        if step % check_every == 0:
            # Compare with the previous checkpoint, not the previous step, so the
            # check reads two stored vectors instead of recomputing steps.
            rank = materialize(new)
            moved = rank.join(settled.withColumnRenamed("rank", "old"), "node").agg(
                F.max(F.abs(F.col("rank") - F.col("old")))
            ).first()[0]
            settled = rank
            if moved is not None and moved <= tol:
                break
    else:
        raise RuntimeError(f"ranks still moved by more than {tol} after {max_steps} steps")
    return rank.join(nodes.select("node", "degree"), "node").select(F.col("node").alias("product_name"), "rank", "degree")
