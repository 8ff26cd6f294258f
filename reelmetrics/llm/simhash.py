"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint holds the majority bit of all shingle hashes. Cut into
``max_distance + 2`` blocks, two close fingerprints agree on at least two whole
blocks, so they meet when fingerprints are joined on every pair of blocks; the
Hamming distance is then verified.

A block pair that many different fingerprints share would give a pair for every
two of them. Its members meet at a common neighbour instead: fingerprints that
differ in at most ``max_distance`` bits have a value in between, half as many
bits from either. Few fingerprints lie that close to one value, so these groups
stay small, and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.components import components
from reelmetrics.llm.tables import documents, written
from reelmetrics.llm.words import spaced_words

BITS = 64
HASH_SEED = 42
#: Block pairs shared by more fingerprints than this are resolved by common neighbours.
MAX_PAIRED = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a whole text; zero for a text without words."""
    words = spaced_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).cast("bigint").alias("id"), of(text_col).alias("bits"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _block_masks(max_distance: int) -> list[int]:
    """A mask for every two of the ``max_distance + 2`` blocks."""
    edges = [BITS * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _around(bits: Column, radius: int) -> Column:
    """All values at most ``radius`` bits from ``bits``."""
    flips = [_signed(sum(1 << i for i in at)) for n in range(radius + 1) for at in combinations(range(BITS), n)]
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: bits.bitwiseXOR(flip))


def close_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between ids whose distinct fingerprints are at most ``max_distance`` bits apart.

    ``prints`` holds ``id`` and ``bits``, each fingerprint once. Every two
    close fingerprints are linked directly or through a third that is close to
    both. ``max_distance`` must be even.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    keys = F.array(*(F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(m).alias("value")) for i, m in enumerate(_block_masks(max_distance))))
    blocks = prints.select("id", "bits", F.explode(keys).alias("block"))
    sizes = written(blocks.groupBy("block").agg(F.count("*").alias("size")).where("size > 1"))
    shared = written(blocks.join(sizes, "block"))

    few = shared.where(F.col("size") <= MAX_PAIRED)
    other = few.select("block", F.col("id").alias("other"), F.col("bits").alias("other_bits"))
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    paired = few.join(other, "block").where((F.col("id") < F.col("other")) & (distance <= max_distance)).select("id", "other")

    many = shared.where(F.col("size") > MAX_PAIRED).select("id", "bits").distinct()
    met = (
        many.select("id", F.explode(_around(F.col("bits"), max_distance // 2)).alias("middle"))
        .groupBy("middle")
        .agg(F.collect_set("id").alias("ids"))
        .where(F.size("ids") > 1)
        .select(F.explode("ids").alias("id"), F.array_min("ids").alias("other"))
    )
    return paired.union(met.where("id <> other")).toDF("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits, the document's own included. Texts that
    are null, empty or without words have fingerprint zero and link like any
    other; repeated ids give one row each; a null id keeps its row and never
    names a component. Other columns are ignored.
    """
    prints = written(_fingerprints(docs, shingle_words, id_col, text_col))
    first = written(prints.groupBy("bits").agg(F.min("id").alias("id")))
    found = components(close_fingerprints(first.where("id IS NOT NULL"), max_distance))
    classes = written(
        first.join(found, first["id"] == found["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    )
    return prints.join(classes, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, two bits."""
    return near_duplicates(documents(spark, source_dir))
