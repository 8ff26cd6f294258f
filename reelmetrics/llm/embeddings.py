"""Near-duplicate embeddings within each label, by small-world graphs.

Equal vectors are first merged into one. The rest is dealt into shards of
bounded size, each with a graph of its own, and every vector is searched in
every shard of its label. A beam is widened while all it finds are links, and
while an audit against exact search misses links. Cosines are verified in double
precision, and linked vectors are joined into components.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.components import components
from reelmetrics.llm.graph import Graph
from reelmetrics.llm.tables import written
from reelmetrics.sources.tables import read_plain

MIN_COSINE = 0.98
#: Expected number of vectors in a shard.
SHARD_SIZE = 2000
FIRST_BEAM = 32
#: Vectors whose links are also searched exactly, and the share that a beam must find.
AUDITED = 64
MIN_RECALL = 0.99
#: Vectors searched at once.
BLOCK = 500


def find_links(graph: Graph, queries: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and graph vector with at least this cosine."""
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = (queries[audited] @ graph.vectors.T >= min_cosine).sum()
    width = FIRST_BEAM
    while True:
        near = graph.search(queries[audited], width)[1]
        if width >= len(graph.vectors) or (near >= min_cosine).sum() >= MIN_RECALL * truth:
            break
        width *= 2
    rows, found = [], []
    for at in range(0, len(queries), BLOCK):
        open_rows, beam = np.arange(at, min(at + BLOCK, len(queries))), width
        while len(open_rows):
            ids, near = graph.search(queries[open_rows], beam)
            full = (near >= min_cosine).all(1) & (beam < len(graph.vectors))
            row, column = np.nonzero((near >= min_cosine) & ~full[:, None])
            rows.append(open_rows[row])
            found.append(ids[row, column])
            open_rows, beam = open_rows[full], 2 * beam
    return np.concatenate(rows), np.concatenate(found)


def _smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place in ``ids`` the smallest id that the links ``a``-``b`` lead to."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            return least


_SHARD = "label int, dims int, shard int, shards int, ids binary, copies binary, graph binary"


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    x = np.array(shard["embedding"].tolist(), dtype=np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    first = shard.iloc[0]
    return pd.DataFrame(
        {
            **{c: [first[c]] for c in ("label", "dims", "shard", "shards")},
            "ids": [shard["id"].to_numpy(np.int64).tobytes()],
            "copies": [shard["copies"].to_numpy(np.int64).tobytes()],
            "graph": [pickle.dumps(Graph(x))],
        }
    )


def _link_shards(pairs: Iterator[pd.DataFrame], min_cosine: float) -> Iterator[pd.DataFrame]:
    for batch in pairs:
        for p in batch.itertuples(index=False):
            one, other = pickle.loads(p.graph), pickle.loads(p.other_graph)
            ids, copies = np.frombuffer(p.ids, np.int64), np.frombuffer(p.copies, np.int64)
            a, b = find_links(other, one.vectors, min_cosine)
            if p.shard == p.other_shard:
                a, b = np.minimum(a, b), np.maximum(a, b)
                a, b = a[a != b], b[a != b]
                links = np.unique(a * len(ids) + b)
                a, b = links // len(ids), links % len(ids)
            else:
                back_b, back_a = find_links(one, other.vectors, min_cosine)
                links = np.unique(np.concatenate([a, back_a]) * len(other.vectors) + np.concatenate([b, back_b]))
                a, b = links // len(other.vectors), links % len(other.vectors) + len(ids)
                ids = np.concatenate([ids, np.frombuffer(p.other_ids, np.int64)])
                copies = np.concatenate([copies, np.frombuffer(p.other_copies, np.int64)])
            n_links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            out = pd.DataFrame({"id": ids, "n_links": n_links.astype(np.int64), "least": _smallest_linked(ids, a, b)})
            yield out[out["n_links"] > 0]


def near_embeddings(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the same label and size found with
    at least ``min_cosine``; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the vector that bears it. A null label, and a
    vector that is null, empty, zero or holds null or non-finite numbers, link
    with nothing. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(embedding).cast("array<double>").alias("embedding"), F.col(label).cast("int").alias("label"))
    sound = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)")
    usable = F.coalesce(F.col("label").isNotNull() & F.col("id").isNotNull() & sound, F.lit(False))
    keyed = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    merged = written(keyed.where("embedding IS NOT NULL").groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    dealt = merged.withColumn("dims", F.size("embedding"))
    shards = dealt.groupBy("label", "dims").agg(F.ceil(F.count("*") / SHARD_SIZE).cast("int").alias("shards"))
    index = written(
        dealt.join(shards, ["label", "dims"])
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
        .groupBy("label", "dims", "shard")
        .applyInPandas(_build, _SHARD)
    )
    one = index.withColumn("other_shard", F.explode(F.sequence("shard", F.col("shards") - 1)))
    other = index.select("label", "dims", *(F.col(c).alias(f"other_{c}") for c in ("shard", "ids", "copies", "graph")))
    found = written(
        one.join(other, ["label", "dims", "other_shard"])
        .repartition("label", "dims", "shard", "other_shard")
        .mapInPandas(lambda pairs: _link_shards(pairs, min_cosine), "id bigint, n_links bigint, least bigint")
    )

    classes = written(
        merged.join(found.groupBy("id").agg(F.sum("n_links").alias("links")), "id", "left")
        .join(components(found.select("id", "least")).withColumnRenamed("node", "id"), "id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        keyed.join(classes, ["label", "embedding"], "left")
        .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
    )


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_embeddings(read_plain(spark, source_dir, "embeddings"))
