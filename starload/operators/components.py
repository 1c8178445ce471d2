"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Links always point from
a node to a smaller ``parent``. The link count never grows, and each iteration halves the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.scratch import materialize


def group_by_shared_tokens(
    tokens: DataFrame, member_col: str, token_col: str
) -> DataFrame:
    """Assign each member a ``group_id``: the smallest member it is transitively connected to by shared tokens.

    Members that share a token are linked only to the smallest of them, so a high-frequency token
    adds one link per member instead of one per pair. Null tokens create no links.
    """
    member_tokens = tokens.select(member_col, token_col).filter(
        F.col(token_col).isNotNull()
    )
    token_stats = member_tokens.groupBy(token_col).agg(
        F.min(member_col).alias("least_holder"), F.count("*").alias("holders")
    )
    shared_tokens = token_stats.filter("holders > 1").drop("holders")
    roots = find_component_roots(
        lookup(member_tokens, shared_tokens, [token_col], "inner"),
        member_col,
        "least_holder",
    )
    members = (
        tokens.select(member_col)
        .distinct()
        .join(roots.withColumnRenamed("node", member_col), member_col, "left")
    )
    return members.select(member_col, F.coalesce("root", member_col).alias("group_id"))


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component."""
    directed_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    links = materialize(directed_edges.distinct())
    use_small_star = False
    while True:
        non_star_nodes = materialize(_find_non_star_nodes(links))
        state = non_star_nodes.agg(
            F.bool_or("forked").alias("forked"), F.bool_or("inner").alias("inner")
        ).first()
        if not (state["forked"] or state["inner"]):
            return links.withColumnRenamed("parent", "root")
        use_small_star = state["forked"] and not (use_small_star and state["inner"])
        step = _small_star if use_small_star else _large_star
        links = materialize(step(links, non_star_nodes).distinct())


def _find_non_star_nodes(links: DataFrame) -> DataFrame:
    """Find nodes that violate the star shape: ``forked`` (multiple parents) or ``inner`` (a parent and a child)."""
    endpoints = links.unionByName(
        links.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    parent_count = F.count("parent")
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("least_parent"),
        (parent_count > 1).alias("forked"),
        ((parent_count > 0) & (parent_count < F.count("*"))).alias("inner"),
    )
    return nodes.filter(F.col("forked") | F.col("inner"))


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Large-star: link every node to its parent's smallest parent."""
    grandparents = nodes.filter(F.col("inner")).select(
        F.col("node").alias("parent"), "least_parent"
    )
    return lookup(links, grandparents, ["parent"]).select(
        "node", F.coalesce("least_parent", "parent").alias("parent")
    )


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Small-star: keep only a node's smallest parent, and link its other parents to that one."""
    with_min_parent = lookup(
        links, nodes.filter(F.col("forked")).select("node", "least_parent"), ["node"]
    )
    needs_relink = F.col("parent") != F.col("least_parent")
    return with_min_parent.select(
        F.when(needs_relink, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.coalesce("least_parent", "parent").alias("parent"),
    )
