"""Streaming jobs over monthly flight extracts arriving in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.flags import safe_ratio
from tessera.plans.flights import clean_legs
from tessera.schemas import FLIGHT_CLEAN_COLUMNS, FLIGHT_RAW
from tessera.streaming.common import change_sink, current_view, file_stream, run


def legs_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Completed, cleaned legs of the arriving extracts (the batch cleaning rules)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return clean_legs(file_stream(spark, landing, FLIGHT_RAW, fmt, max_files_per_trigger))


def ingest_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, **src) -> DataFrame:
    """Append completed legs to the ``output`` Parquet table; the file sink and the
    checkpoint make every arriving row land exactly once across restarts."""
    query = (
        legs_stream(spark, landing, **src).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output)
    )
    run(query)
    return spark.read.parquet(output).select(*FLIGHT_CLEAN_COLUMNS)


def airport_delay_rates(spark: SparkSession, landing: str, output: str, checkpoint: str, **src) -> DataFrame:
    """Running departures and late departures per origin airport: a built-in streaming
    aggregation (partial counts per micro-batch, totals in the state store) whose updated
    rows are upserted into the result by ``foreachBatch``."""
    counts = legs_stream(spark, landing, **src).groupBy(F.col("ORIGIN_AIRPORT_ID").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("departures"), F.count_if("DEP_DEL_15").alias("late_departures")
    )
    query = (
        counts.writeStream.foreachBatch(change_sink(output)).option("checkpointLocation", checkpoint)
        .outputMode("update").trigger(availableNow=True).start()
    )
    run(query)
    view = current_view(spark, output, ["airport_id"])
    return view.select("airport_id", "departures", "late_departures", safe_ratio("late_departures", "departures").alias("dep_rate"))
