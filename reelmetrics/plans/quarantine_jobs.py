"""Validation of the fact tables against their contracts, with faulty rows set apart."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.contracts import CONTRACTS, DEFAULT_AS_OF, RAW_REQUIRED, REFERENCES
from reelmetrics.functions.expressions import as_timestamp_ntz
from reelmetrics.operators.clean import require_columns
from reelmetrics.sources import sinks
from reelmetrics.sources.tables import read_plain

FACTS = ("watch_history", "reviews", "search_logs", "recommendation_logs")


def _reason(column: str, kind: str, is_date: bool, parent: Column | None) -> Column:
    """Why a value is faulty, the first reason that applies; null if it is fine."""
    value = F.col(column)
    missing = value.isNull() | F.isnan(value) if kind in ("double", "float") else value.isNull()
    reason = F.when(missing, "missing")
    if is_date:
        reason = reason.when(as_timestamp_ntz(column, kind).isNull(), "invalid")
    return reason if parent is None else reason.when(parent.isNull(), "orphan")


def tag_faults(facts: DataFrame, source: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``facts`` with ``faults``: an array of (column_name, reason) for the required columns, empty for clean rows.

    ``parents`` holds the tables that keys refer to; any row with the key is a parent.
    """
    required = RAW_REQUIRED[source]
    kinds = dict(require_columns(facts, source, required).dtypes)
    found = {}
    for table, column, parent, key in REFERENCES:
        if table == source and column in required:
            found[column] = F.col(f"_{column}_parent")
            keys = parents[parent].select(F.col(key).alias(f"_{column}_parent")).distinct()
            facts = facts.join(keys, F.col(column) == found[column], "left")
    checks = [F.struct(F.lit(c).alias("column_name"), _reason(c, kinds[c], c in CONTRACTS[source].dates, found.get(c)).alias("reason")) for c in required]
    return facts.withColumn("faults", F.filter(F.array(*checks), lambda x: x["reason"].isNotNull())).drop(*(f"_{c}_parent" for c in found))


def fact_quarantine(spark: SparkSession, source_dir: str, root: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Part the rows of all fact tables into clean and faulty ones, and list the faults.

    One pass over each table writes ``quarantine/run_id=.../<table>`` with a folder for
    either kind. Every row, copies included, lands in exactly one of them, unchanged but for its ``faults``. Returns
    (source, row_id, column_name, reason), once for copies of a row.
    """
    base = f"{sinks.lake_root(spark, root)}/quarantine/run_id={sinks.run_id(as_of)}"
    parents = {name: read_plain(spark, source_dir, name) for name in ("users", "movies")}
    listed = []
    for source in FACTS:
        facts = read_plain(spark, source_dir, source)
        tagged = tag_faults(facts, source, parents).withColumn("kind", F.when(F.size("faults") > 0, "faulty").otherwise("clean"))
        tagged.write.mode("overwrite").partitionBy("kind").parquet(f"{base}/{source}")
        faulty = spark.read.schema(tagged.schema).parquet(f"{base}/{source}").where("kind = 'faulty'")
        rows = faulty.select(F.lit(source).alias("source"), F.col(facts.columns[0]).alias("row_id"), F.explode("faults").alias("fault"))
        listed.append(rows.select("source", "row_id", "fault.*").distinct())
    found = listed[0]
    for more in listed[1:]:
        found = found.union(more)
    return found
