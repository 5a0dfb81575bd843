"""Graph algorithms over DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixpoint.  Each round is
checkpointed to the session's shared checkpoint folder, so lineage stays
short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.config import checkpoint_dir, stored


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Link every member of a group to the group's smallest member.

    ``memberships`` holds (group, member) rows.  A group of k members yields
    k edges (a star), never the k * (k - 1) / 2 pairs, yet members of one
    group still end up in one component.
    """
    pairs = memberships.select(F.col(group).alias("g"), F.col(member).alias("m")).distinct()
    hubs = pairs.groupBy("g").agg(F.min("m").alias("hub"))
    return pairs.join(hubs, "g").select(F.col("m").alias("src"), F.col("hub").alias("dst"))


#: Rows that look up the same node are dealt out to this many groups.
SPREAD = 256


def look_up(rows: DataFrame, key: str, by: str, labels: DataFrame, out: str) -> DataFrame:
    """``rows`` with the label of the node that ``key`` names as ``out``.

    A third of all rows may name the same node.  So rows are dealt into groups by a hash
    of ``by``, each group asks once for each node, and the answer is joined within it.
    """
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(by), F.lit(SPREAD)))
    asked = grouped.select(F.col(key).alias("_node"), F.col("_group").alias("_of")).distinct()
    answers = asked.join(labels.select(F.col("node").alias("_node"), F.col("label").alias(out)), "_node")
    same = (F.col(key) == F.col("_node")) & (F.col("_group") == F.col("_of"))
    return grouped.join(answers, same).select(*rows.columns, out)


def connected_components(
    edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 200
) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``edges`` holds (src, dst); ``nodes`` (column ``node``) adds isolated
    nodes.  Each round propagates the smallest label one hop and then jumps
    pointers (label := label of label), which shortens long chains
    geometrically.  Returns (node, component).
    """
    checkpoint_dir(edges.sparkSession)
    und = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct()
    all_nodes = und.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    all_nodes = all_nodes.distinct()
    und = und.checkpoint()
    labels = (
        all_nodes.join(und.groupBy("src").agg(F.min("dst").alias("m")), F.col("node") == F.col("src"), "left")
        .select("node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("label"))
        .checkpoint()
    )
    for _ in range(max_rounds):
        hop = look_up(und, "src", "dst", labels, "near").groupBy("dst").agg(F.min("near").alias("nl"))
        stepped = labels.join(hop, labels.node == hop.dst, "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        # Every label is a node, so each has a label itself, and never a higher one.
        jumped = look_up(stepped, "label", "node", stepped, "further").select(
            "node", F.col("further").alias("label")
        ).checkpoint()
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, weight).

    A node without outgoing edges spreads its rank evenly over all nodes, so
    the ranks always sum to 1.  Each round is written once and read back, so plans
    stay one round deep.  The ranks never pass through the driver: only the dangling
    mass does, as a scalar computed together with the round's change.  Iterates until
    the L1 change of a round is below ``tol``.  Returns (node, rank).
    """
    edges = stored(edges, "rank-edges")
    nodes = stored(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct(),
        "rank-nodes",
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w")).hint("shuffle_hash")
    shares = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    links = stored(shares, "rank-links")
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")).hint("shuffle_hash")
    first = nodes.join(has_out, "node", "left").select(
        "node",
        F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("rank"),
    )
    ranks = stored(first, "rank-start")
    base = (1.0 - damping) / n
    dangling_mass = F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))
    dangling = ranks.agg(dangling_mass).first()[0]
    for _ in range(max_rounds):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank").hint("shuffle_hash"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("c"))
        )
        new = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))
        stepped = ranks.join(contrib.hint("shuffle_hash"), ranks.node == contrib.dst, "left").select(
            "node", "has_out", new.alias("rank"), F.col("rank").alias("old")
        )
        nxt = stored(stepped, "ranks")
        # One pass gives both the change of this round and the next dangling mass.
        delta, dangling = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("old"))), dangling_mass).first()
        ranks = nxt.drop("old")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
