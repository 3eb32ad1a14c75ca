"""Graph iterations expressed as DataFrame joins and aggregates.

* ``connected_components`` uses the alternating large-star / small-star rounds of
  Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014), which
  finish in O(log^2 n) rounds; each round is one aggregate and one join, and the edge
  table is checkpointed between rounds so lineage stays short.
* ``weighted_pagerank`` runs power iterations with teleport 0.15 and uniform
  redistribution of dangling mass; the per-node scores are joined onto the edges, each
  iterate is checkpointed, and the loop stops once no score moves by more than a relative
  tolerance.

Both take node ids as longs. Checkpoints go to the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark, "graph"))


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _symmetric(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(low, on="u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    both = _symmetric(edges)
    smaller = both.where(F.col("v") <= F.col("u"))
    low = smaller.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    members = smaller.select("u", "v").unionByName(smaller.select("u", F.col("u").alias("v")))
    return (
        members.join(low, on="u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _edge_summary(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a long column ``id``; ``edges`` has long columns ``u`` and ``v``
    (direction ignored). Returns (id, component).
    """
    spark = nodes.sparkSession
    _ensure_checkpoint_dir(spark)
    e = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()
    e = e.checkpoint()
    summary = _edge_summary(e)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        nxt_summary = _edge_summary(nxt)
        # A count and an order-free hash sum (one small aggregate) detect nearly every
        # change; an exact comparison confirms convergence before stopping.
        same = nxt_summary == summary and nxt.exceptAll(e).unionByName(e.exceptAll(nxt)).limit(1).count() == 0
        e, summary = nxt, nxt_summary
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At the fixed point every component is a star around its smallest id.
    labels = e.select(F.greatest("u", "v").alias("id"), F.least("u", "v").alias("component"))
    labels = labels.groupBy("id").agg(F.min("component").alias("component"))
    return (
        nodes.select("id")
        .distinct()
        .join(labels, on="id", how="left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-9,
    max_rounds: int = 500,
) -> DataFrame:
    """Scores with score(B) = (1 - d)/N + d * (sum_A score(A) w(A,B) / W(A) + dangling/N).

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` and a positive weight ``w``. A node
    without out-weight ("dangling") spreads its score evenly; their total mass is one scalar
    per round. Each round is one join and aggregate over the checkpointed previous scores,
    and stops once no score moves by more than ``rel_tol`` relative to itself (the
    remaining error is then of the same order, as each round shrinks it by ``damping``).
    """
    spark = nodes.sparkSession
    _ensure_checkpoint_dir(spark)
    ids = nodes.select("id").distinct().checkpoint()
    n = ids.count()
    if n == 0:
        return ids.withColumn("score", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    trans = edges.join(out_w, on="src").select("src", "dst", (F.col("w") / F.col("_W")).alias("_p")).checkpoint()
    dangling = ids.join(out_w.select(F.col("src").alias("id")), on="id", how="left_anti").checkpoint()
    base = (1.0 - damping) / n
    score = ids.withColumn("score", F.lit(1.0 / n)).checkpoint()
    prev = None
    for _ in range(max_rounds):
        flagged = score.join(dangling.withColumn("_dangling", F.lit(True)), on="id", how="left")
        if prev is not None:
            flagged = flagged.join(prev.withColumnRenamed("score", "_old"), on="id")
            moved = F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score"))
        else:
            moved = F.lit(None).cast("double")
        row = flagged.agg(
            F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("score"))), F.lit(0.0)).alias("dm"), moved.alias("moved")
        ).first()
        if prev is not None and row["moved"] is not None and row["moved"] < rel_tol:
            break
        flow = (
            trans.join(score.select(F.col("id").alias("src"), "score"), on="src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("score") * F.col("_p")).alias("_in"))
        )
        prev, score = score, ids.join(flow, on="id", how="left").select(
            "id", (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(row["dm"] / n))).alias("score")
        ).checkpoint()
    else:
        raise RuntimeError("scores did not converge")
    return score
