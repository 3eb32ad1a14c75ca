"""The route network flown by completed legs: connected parts and where delays flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components, weighted_pagerank
from tessera.plans.flights import COMPLETED_LEGS_SQL as _LEGS
from tessera.plans.flights import legs


def _airport_ids(l: DataFrame) -> DataFrame:
    return (
        l.select(F.col("ORIGIN_AIRPORT_ID").alias("id"))
        .unionByName(l.select(F.col("DEST_AIRPORT_ID").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def airport_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport with the smallest airport id of its connected part of the network
    (links ignore direction) and that part's size."""
    l = legs(spark, folder)
    routes = (
        l.select(F.col("ORIGIN_AIRPORT_ID").alias("u"), F.col("DEST_AIRPORT_ID").alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull())
        .distinct()
    )
    labels = connected_components(_airport_ids(l), routes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="component").select(F.col("id").alias("airport_id"), "component", "component_size")


def delay_influence_rank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """A PageRank-style score over the network weighted by late departures: an airport
    scores high when much late-departing traffic flows into it from high-scoring airports."""
    l = legs(spark, folder)
    late = (
        l.where(F.col("DEP_DEL_15"))
        .groupBy(F.col("ORIGIN_AIRPORT_ID").alias("src"), F.col("DEST_AIRPORT_ID").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    scores = weighted_pagerank(_airport_ids(l), late, damping=damping)
    return scores.select(F.col("id").alias("airport_id"), "score")


# Reference SQL (DuckDB) over the view flight_legs: reachability by a recursive query.

AIRPORT_NETWORK_COMPONENTS_SQL = (
    "WITH RECURSIVE l AS (" + _LEGS + "),\n"
    """e AS (SELECT ORIGIN_AIRPORT_ID AS a, DEST_AIRPORT_ID AS b FROM l
        UNION SELECT DEST_AIRPORT_ID, ORIGIN_AIRPORT_ID FROM l),
n AS (SELECT DISTINCT a AS id FROM e),
r(id, comp) AS (SELECT id, id FROM n UNION SELECT e.b, r.comp FROM r JOIN e ON r.id = e.a),
c AS (SELECT id, min(comp) AS component FROM r GROUP BY id)
SELECT id AS airport_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size FROM c
"""
)
