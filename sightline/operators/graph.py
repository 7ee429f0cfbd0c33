"""Coordinated bot farms as connected components of sessions.

Sessions are linked through shared attributes: a client address, or the
tuple (channel, ASN, JA4, minute of the session's first request).  The graph
is kept bipartite (session -> attribute edges), never expanded into session
pairs, and attributes held by more than ``max_degree`` sessions (a carrier
NAT, a popular fingerprint) are dropped so that they link nobody.
Components are found by star contraction in rounds of a few aggregations;
lineage is cut with reliable checkpoints in the cluster's shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.session import shared_dir


def session_attributes(cdn: DataFrame) -> DataFrame:
    """Distinct (session_id, attr) edges: each address used, plus the start tuple."""
    valid = cdn.where(C.valid_request())
    # Blank and '-' are log placeholders for a missing address, not an address.
    is_address = F.col("client_ip").isNotNull() & ~F.trim("client_ip").isin("", "-")
    ips = valid.where(is_address).select(
        "session_id", F.concat(F.lit("ip:"), F.col("client_ip")).alias("attr")
    )
    first = valid.groupBy("session_id").agg(
        F.min_by(F.struct("channel_id", "asn", "ja4", "ts"), F.struct("ts", "request_id")).alias("f")
    )
    tuples = first.select(
        "session_id",
        F.concat_ws(
            "|",
            F.lit("start"),
            F.col("f.channel_id"),
            F.coalesce(F.col("f.asn").cast("string"), F.lit("")),
            F.coalesce(F.col("f.ja4"), F.lit("")),
            F.date_format(F.date_trunc("minute", "f.ts"), "yyyy-MM-dd HH:mm"),
        ).alias("attr"),
    )
    return ips.unionByName(tuples).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component (its smallest node) of every node of a graph given by its first two columns.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Chains halve
    in length each time, so the rounds grow with the logarithm of the longest
    chain.  Every node ends up linked to the smallest of its component.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    a, b = (F.col(c) for c in edges.columns[:2])
    # Links are kept once, larger node first.  Each round is a reliable
    # checkpoint: a lost executor costs one round, not the whole history.
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    links, seen = links.checkpoint(eager=True), None
    while True:
        both = links.union(links.select("other", "node"))
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.join(smallest, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        smallest = larger.groupBy("node").agg(F.min("other").alias("least"))
        links = (
            larger.join(smallest, "node")
            .where(F.col("other") != F.col("least"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(smallest)
            .distinct()
            .checkpoint(eager=True)
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.withColumn("component", F.col("node")))


def session_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest session id) of every session in a session-attribute graph."""
    # Prefixes keep a session and an attribute of the same text apart.
    session = F.concat(F.lit("s:"), F.col("session_id"))
    found = connected_components(edges.select(session.alias("a"), F.concat(F.lit("a:"), F.col("attr")).alias("b")))
    sessions = found.where(F.col("node").startswith("s:")).select(F.expr("substring(node, 3)").alias("session_id"), "component")
    smallest = sessions.groupBy("component").agg(F.min("session_id").alias("label"))
    return sessions.join(smallest, "component").select("session_id", "label")


def bot_farm_clusters(
    cdn: DataFrame, dec: DataFrame, min_size: int = 5, max_degree: int | None = 1000, with_members: bool = False
):
    """Clusters of at least ``min_size`` sessions with their address count and mean score.

    ``max_degree`` None lets every shared attribute link.  With
    ``with_members`` the session-to-cluster membership is returned too.
    """
    edges = session_attributes(cdn)
    if max_degree is not None:
        degree = edges.groupBy("attr").agg(F.count(F.lit(1)).alias("deg"))
        edges = edges.join(degree.where(F.col("deg") <= max_degree), "attr", "left_semi")
    # Sessions with no linking attribute are singletons (they join no cluster).
    labels = session_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("sessions"))
    members = labels.join(sizes.where(F.col("sessions") >= min_size), "label").select(
        F.col("label").alias("cluster_id"), "session_id"
    )
    addresses = (
        cdn.where(C.valid_request() & F.col("client_ip").isNotNull() & ~F.trim("client_ip").isin("", "-"))
        .select("session_id", "client_ip")
        .distinct()
        .join(members, "session_id")
        .groupBy("cluster_id")
        .agg(F.count_distinct("client_ip").alias("addresses"))
    )
    scores = dec.select("session_id", "score").join(members, "session_id").groupBy("cluster_id").agg(
        F.avg("score").alias("mean_score")
    )
    clusters = (
        members.groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .join(addresses, "cluster_id", "left")
        .join(scores, "cluster_id", "left")
        .select("cluster_id", "sessions", F.coalesce("addresses", F.lit(0)).alias("addresses"), "mean_score")
    )
    if with_members:
        return clusters, members
    return clusters


def run_bot_farm_clusters(cdn: DataFrame, dec: DataFrame, out_dir: str, min_size: int = 5, max_degree: int | None = 1000) -> None:
    """Write the clusters and the session-to-cluster membership."""
    clusters, members = bot_farm_clusters(cdn, dec, min_size, max_degree, with_members=True)
    base = out_dir.rstrip("/")
    members.write.mode("errorifexists").parquet(f"{base}/members")
    clusters.write.mode("errorifexists").parquet(f"{base}/clusters")
