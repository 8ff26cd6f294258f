"""Distribution and ranking operators: exact ranks and quantiles, equal-width
histograms, box statistics and top-k.

Exact quantiles never gather a group into one task. Equal values are counted
before anything is sorted; distinct values are then sorted with a
range-partitioned global sort (a hot group spreads over many partitions), and
running counts with per-partition offsets give each its positions in the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.sources.sinks import materialize


def _join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other (a null group is a group).

    The right side's keys are renamed first, so the join is unambiguous even
    when both sides derive from the same DataFrame.
    """
    if not cols:
        raise ValueError("join needs at least one key")
    renamed = right.withColumnsRenamed({c: f"_r_{c}" for c in cols})
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def _tagged_sort(df: DataFrame, groups: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Sorted rows tagged with (partition, sequence), and per (partition, group) offsets.

    The sorted, tagged rows are checkpointed, so the range partitioning and
    the sequence numbers are fixed once and every later read sees the same
    positions. The offsets table has one row per (partition, group).
    """
    sorted_ = df.orderBy(*groups, *order)
    tagged = materialize(
        sorted_.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq"))
    )
    keys = ["_part", *groups]
    per_part = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_seq").alias("_seq0"))
    w = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    offsets = per_part.select(
        *keys,
        "_c",
        "_seq0",
        F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*groups) if groups else Window.partitionBy()).alias("_group_n"),
    )
    return tagged, offsets


def ranked_within(df: DataFrame, groups: list[str], order: list[str], rank_col: str = "_rank") -> DataFrame:
    """Add the 0-based position of each row in ``order`` within its group.

    A global sort by (groups, order) range-partitions the data (a hot group
    spreads over many partitions), each row takes a sequence number inside
    its partition, and per (partition, group) offsets turn it into the rank
    inside the group. Ties keep an arbitrary but fixed order.
    """
    tagged, offsets = _tagged_sort(df, groups, order)
    joined = _join_on(tagged, offsets.drop("_c"), ["_part", *groups])
    return joined.withColumn(rank_col, F.col("_off") + F.col("_seq") - F.col("_seq0")).drop(
        "_part", "_seq", "_seq0", "_off"
    )


def _counted(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``(groups, _x, _c)``: the distinct values that are neither null nor NaN, as double, and their counts."""
    vals = df.select(*groups, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    return vals.groupBy(*groups, "_x").agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` (non-null values) and each named quantile by linear interpolation.

    Position (n - 1) q between order statistics, as numpy's default and
    ``percentile`` do. Values are counted first, so a value that a third of all
    rows share is one row from then on. The distinct values are sorted over all tasks, and
    running counts tell which of them holds a position.
    """
    tagged = materialize(_counted(df, groups, value).orderBy(*groups, "_x").select("*", F.spark_partition_id().alias("_part")))
    keys = ["_part", *groups]
    by_group = Window.partitionBy(*groups)
    per_part = tagged.groupBy(*keys).agg(F.sum("_c").alias("_in_part"))
    offsets = per_part.select(
        *keys,
        (F.sum("_in_part").over(by_group.orderBy("_part")) - F.col("_in_part")).alias("_off"),
        F.sum("_in_part").over(by_group).alias("_n"),
    )
    running = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_x"))
    placed = _join_on(tagged.withColumn("_running", running), offsets, keys).withColumn("_end", F.col("_off") + F.col("_running"))
    aggs = [F.max("_n").alias("n")]
    for name, q in probs.items():
        place = (F.col("_n") - 1) * F.lit(q)
        low, high = (F.max(F.when((at >= F.col("_end") - F.col("_c")) & (at < F.col("_end")), F.col("_x"))) for at in (F.floor(place), F.ceil(place)))
        aggs.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    return placed.groupBy(*groups).agg(*aggs) if groups else placed.agg(*aggs)


def first_row(df: DataFrame):
    """The single row of a one-row aggregate, brought to the driver (a handful of scalars)."""
    return df.first()


def equal_width_histogram(df: DataFrame, value: str, bins: int, count_name: str = "count") -> DataFrame:
    """Equal-width bins from min to max of the non-null values.

    Bin i covers [lo + i w, lo + (i + 1) w); the last bin also holds the
    maximum, empty bins are kept, and when min = max every value is in bin 0.
    """
    x = F.col(value).cast("double")
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    bounds = first_row(vals.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")))
    spark = df.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], f"bin int, bin_start double, bin_end double, {count_name} bigint")
    lo, hi = F.lit(float(bounds["lo"])), F.lit(float(bounds["hi"]))
    width = (hi - lo) / F.lit(bins)
    # The division may round an edge value into the neighbouring bin, so the edges decide.
    near = F.floor((F.col("_x") - lo) / width)
    exact = near + (F.col("_x") >= lo + (near + 1) * width).cast("int") - (F.col("_x") < lo + near * width).cast("int")
    idx = F.when(width > 0, F.least(exact, F.lit(bins - 1))).otherwise(F.lit(0))
    counts = vals.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("bin_start"),
        (lo + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
    )
    return out


def box_stats(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Per group: n, quartiles, whiskers at the furthest values within k IQR, and the count beyond."""
    q = exact_quantiles(df, [group], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    withq = _join_on(_counted(df, [group], value), q, [group])
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - F.lit(k) * iqr, F.col("q3") + F.lit(k) * iqr
    out = withq.groupBy(group).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_x") >= lo_f, F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= hi_f, F.col("_x"))).alias("whisker_high"),
        F.sum(F.when((F.col("_x") < lo_f) | (F.col("_x") > hi_f), F.col("_c")).otherwise(0)).alias("outliers"),
    )
    return out.select(
        group, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint"),
    )


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1-based rank; planned as a take-ordered limit."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def frequency_share(df: DataFrame, col: str, count_name: str = "count", share_name: str = "share") -> DataFrame:
    """Frequency of each non-null value and its share of all non-null rows."""
    counts = value_counts(df, col).withColumnRenamed("count", count_name)
    total = first_row(df.agg(F.count(col).alias("n")))["n"]
    return counts.withColumn(share_name, F.col(count_name) / F.lit(total))
