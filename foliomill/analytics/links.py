"""Entity resolution for issuers and similarity search across indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from foliomill.analytics.portfolios import get_period_end_rows
from foliomill.functions.columns import is_blank
from foliomill.operators.components import find_connected_components
from foliomill.operators.groups import join_lookup, broadcast_if_small
from foliomill.operators.set_similarity import find_similar_sets
from foliomill.workspace import checkpoint_dataframe


def resolve_issuers(raw: DataFrame) -> DataFrame:
    """Map each code to its issuer, the connected component of codes linked by shared company names.

    Each name is represented by its smallest code (``anchor``), which avoids comparing its codes pairwise. The
    graph only links anchors that share a code. Each issuer is identified by its smallest code.
    """
    company_name = when(~is_blank(col("asset")), col("asset")).alias("asset")
    code_name_pairs = checkpoint_dataframe(
        raw.filter(~is_blank(col("cod"))).select("cod", company_name).distinct()
    )
    anchors = broadcast_if_small(
        code_name_pairs.dropna().groupBy("asset").agg(F.min("cod").alias("anchor"))
    )
    with_anchor = join_lookup(code_name_pairs, anchors, ["asset"], "left")
    code_nodes = broadcast_if_small(
        with_anchor.groupBy("cod").agg(
            coalesce(F.min("anchor"), "cod").alias("node"),
            count_if(col("anchor") == col("cod")).alias("names_anchored"),
        )
    )
    components = find_connected_components(
        join_lookup(with_anchor, code_nodes, ["cod"]).select("anchor", "node")
    )
    with_issuer = join_lookup(code_nodes, components, ["node"], "left").withColumn(
        "issuer_cod", coalesce("root", "node")
    )
    issuer_counts = with_issuer.groupBy("issuer_cod").agg(
        count("*").alias("code_count"), F.sum("names_anchored").alias("name_count")
    )
    return join_lookup(
        with_issuer.select("cod", "issuer_cod"),
        broadcast_if_small(issuer_counts),
        ["issuer_cod"],
        "left",
    )


def find_similar_index_pairs(raw: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all index pairs whose latest portfolios have a Jaccard similarity of at least ``threshold``."""
    latest_members = (
        get_period_end_rows(raw)
        .filter(isnotnull("cod"))
        .select("index_code", "cod")
        .distinct()
    )
    pairs = find_similar_sets(latest_members, threshold)
    return pairs.toDF(
        "index_a", "index_b", "members_a", "members_b", "shared_members", "similarity"
    )
