"""Serving tables of the search box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics.functions.expressions import normalized_text
from reelmetrics.sources.sinks import materialize
from reelmetrics.sources.tables import read_plain


def continuations(queries: DataFrame) -> DataFrame:
    """``(typed, suggestion, searches)``: each query with every longer one that begins with its characters.

    ``queries`` holds distinct texts ``query_key`` with ``searches``. Prefixes meet the typed
    texts as hashes with a row number, so long texts are not copied once per prefix;
    the texts themselves join only where a prefix was typed, and decide.
    """
    keys = materialize(queries.select("query_key", "searches", F.monotonically_increasing_id().alias("row")))
    hashes = F.transform(F.sequence(F.lit(1), F.length("query_key") - 1), lambda n: F.xxhash64(F.substring("query_key", F.lit(1), n)))
    prefixes = keys.where(F.length("query_key") > 1).select("row", F.explode(F.array_distinct(hashes)).alias("prefix"))
    typed = keys.select(F.col("query_key").alias("typed"), F.xxhash64("query_key").alias("prefix"))
    longer = keys.select("row", F.col("query_key").alias("suggestion"), "searches")
    met = prefixes.join(typed, "prefix").join(longer, "row")
    return met.where(F.startswith("suggestion", "typed") & (F.length("suggestion") > F.length("typed"))).select("typed", "suggestion", "searches")


def search_suggestions(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For every text that was searched, the ``k`` most searched queries that continue it.

    Case and white space do not matter. Copies of a search count once; equal counts are ranked by text.
    """
    searches = read_plain(spark, source_dir, "search_logs").select("search_id", normalized_text("search_query").alias("query_key"))
    counted = searches.where("query_key != ''").dropDuplicates(["search_id"]).groupBy("query_key").agg(F.count("*").alias("searches"))
    best = Window.partitionBy("typed").orderBy(F.desc("searches"), "suggestion")
    ranked = continuations(counted).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("typed", "rank", "suggestion", "searches")
