"""Benchmark decontamination by winnowing, in DataFrame expressions only.

Documents and benchmark items are cut into words. Of every ``GRAM`` consecutive
words a hash is taken, and in every run of hashes that covers ``WINDOW`` words
the smallest one is kept as a fingerprint. A passage of ``WINDOW`` words that
two texts share holds the same fingerprint in both, so joining fingerprints
finds every such passage. A hit gives the alignment of item and document, along
which whole windows are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.tables import documents, unused, written
from reelmetrics.sources.tables import read_plain

#: Words in a window, the shortest passage that counts, and in a hashed gram.
WINDOW = 13
GRAM = 6
#: A document is contaminated when hits make up at least one word in so many.
HIT_SHARE = 20

#: Grams in a window, from which the smallest is kept.
SPAN = WINDOW - GRAM + 1

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A gram's hash and its place share one number: the hash above, the place below.
_PLACE_BITS = 31
_PLACE = (1 << _PLACE_BITS) - 1


def _words(text: Column) -> Column:
    """Words with A-Z folded to lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _BETWEEN_WORDS), "")


def _fingerprints(texts: DataFrame, key: str) -> DataFrame:
    """``(key, at, hash)`` of the smallest gram hash in every window; texts of fewer words have none.

    Each row made on the way holds ``SPAN`` windows that start side by side, as
    plain columns, which Spark compiles; lambdas over arrays take ten times as long.
    """
    blocks = F.expr(f"IF(size(words) < {WINDOW}, array(), sequence(0, size(words) - {WINDOW}, {SPAN}))")
    starts = texts.select(key, "words", (F.size("words") - WINDOW).alias("last"), F.explode(blocks).alias("start"))
    hashed = starts.select(key, "last", "start", *(F.expr(f"xxhash64(get(words, start + {i}))").alias(f"w{i}") for i in range(SPAN + WINDOW - 1)))
    grams = hashed.select(
        key,
        "last",
        "start",
        *(
            F.expr(f"xxhash64({', '.join(f'w{i + j}' for j in range(GRAM))}) & ~{_PLACE}L | (start + {i})").alias(f"g{i}")
            for i in range(2 * SPAN - 1)
        ),
    )
    least = grams.select(
        key,
        F.explode(
            F.array_distinct(
                F.array(*(F.when(F.col("start") + i <= F.col("last"), F.least(*(f"g{i + j}" for j in range(SPAN)))) for i in range(SPAN)))
            )
        ).alias("least"),
    )
    return least.where("least IS NOT NULL").select(
        key, F.col("least").bitwiseAND(_PLACE).cast("int").alias("at"), F.shiftright("least", _PLACE_BITS).alias("hash")
    )


def _grams(length: int) -> Column:
    """Hash of every ``length`` consecutive ``words``, by start."""
    return F.expr(f"transform(sequence(0, size(words) - {length}), i -> xxhash64(slice(words, i + 1, {length})))")


def _aligned(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, shift)`` wherever document and item share a fingerprint; ``shift`` is the item's start in the document."""
    hits = _fingerprints(docs, "doc_id").join(
        _fingerprints(items, "item_id").select("item_id", F.col("at").alias("item_at"), "hash"), "hash"
    )
    aligned = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    # An item shorter than a window has no fingerprint of its own; its first words are looked up at every place.
    short = items.where(F.size("words").between(1, WINDOW - 1)).withColumn("length", F.least(F.size("words"), F.lit(GRAM)))
    for (length,) in short.select("length").distinct().collect():
        places = docs.where(F.size("words") >= length).select("doc_id", F.posexplode(_grams(length)).alias("shift", "hash"))
        starts = short.where(F.col("length") == length).select("item_id", _grams(length)[0].alias("hash"))
        aligned = aligned.union(places.join(starts, "hash").select("doc_id", "item_id", "shift"))
    return aligned.distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Every row of ``docs`` with what it shares with ``benchmark``.

    Adds ``n_words``, ``n_hit`` (words inside any shared window), ``item_ids``
    (array of strings, sorted) and ``contaminated``; columns of ``docs`` with
    these names are replaced. A window is ``WINDOW`` consecutive words of an
    item, or all words of a shorter item. Null and empty texts have no words
    and are never contaminated; items without id or words match nothing. Rows
    that share an id are each judged on their own text; those without id are
    kept and count as clean.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string").alias("item_id"), _words(F.col("text")).alias("words"))
    aligned = written(_aligned(texts.select("doc_id", _words(F.col("text")).alias("words")), items))

    # Only texts with an alignment move, and only their ids meet all others.
    hit = written(aligned.select("doc_id").distinct())
    alignments = aligned.join(items, "item_id").groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "shift", F.col("words").alias("item_words"))).alias("aligned"))
    spans = F.expr(
        f"""flatten(transform(aligned, a -> transform(
            filter(sequence(0, size(a.item_words) - 1), j ->
                a.shift + j >= 0
                AND j <= size(a.item_words) - least({WINDOW}, size(a.item_words))
                AND slice(words, greatest(a.shift + j, 0) + 1, least({WINDOW}, size(a.item_words)))
                    = slice(a.item_words, j + 1, least({WINDOW}, size(a.item_words)))),
            j -> struct(a.item_id AS item_id, a.shift + j AS first, a.shift + j + least({WINDOW}, size(a.item_words)) - 1 AS last))))"""
    )
    found = written(
        texts.join(hit, "doc_id", "left_semi")
        .select("doc_id", F.xxhash64("text").alias("mark"), _words(F.col("text")).alias("words"))
        .dropDuplicates(["doc_id", "mark"])
        .join(alignments, "doc_id")
        .select("doc_id", "mark", spans.alias("spans"))
        .where(F.size("spans") > 0)
        .select(
            "doc_id",
            "mark",
            F.size(F.expr("array_distinct(flatten(transform(spans, s -> sequence(s.first, s.last))))")).cast("bigint").alias("n_hit"),
            F.expr("array_sort(array_distinct(transform(spans, s -> s.item_id)))").alias("item_ids"),
        )
    )
    judged = ("n_words", "n_hit", "item_ids", "contaminated")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in judged]
    same_id, same_text, size, hits, sharing = unused(docs, "id", "mark", "size", "hits", "sharing")
    counted = docs.select(*kept, F.xxhash64(text).alias(same_text), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD)).cast("bigint").alias(size))
    found = found.select(F.col("doc_id").alias(same_id), F.col("mark").alias(f"{same_text}_"), F.col("n_hit").alias(hits), F.col("item_ids").alias(sharing))
    return counted.join(found, (F.col(f"`{doc_id}`") == F.col(same_id)) & (F.col(same_text) == F.col(f"{same_text}_")), "left").select(
        *kept,
        F.col(size).alias("n_words"),
        F.coalesce(hits, F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(sharing, F.expr("array()")).alias("item_ids"),
        F.coalesce(F.col(hits) * HIT_SHARE >= F.col(size), F.lit(False)).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each row of ``documents`` shares with the ``benchmark`` table."""
    found = contamination(documents(spark, source_dir).select("doc_id", "text"), read_plain(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
