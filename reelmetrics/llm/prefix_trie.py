"""The trie of conversations that begin alike, built by van Emde Boas recursion.

Sequences of turns are cut at half their depth. The part before a cut gets a
name, which is the same for all conversations that begin alike; it is a leaf of
the trie above and the root of one below. Both halves are cut again in the same
way, all tries of one height in one Spark job, so a conversation of a million
turns takes twenty steps. Totals then go the other way: those of the lower
tries are grafted onto the leaves of the tries above them, at ever larger height.

Work is dealt out by conversation and place, or by name, and added up before
it is dealt out. No task gathers a conversation or the members of a node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.tables import written
from reelmetrics.operators.analytics import ranked_within


def _name(*parts: Column) -> Column:
    """128 bits that stand for what the parts stand for."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def _half(column: Column | str, odd: int) -> Column:
    return F.max(F.when(F.col("at") % 2 == odd, F.col(column)))


def prefixes(turns: DataFrame) -> tuple[DataFrame, int]:
    """``(conv, depth, prefix, bytes)`` for every turn, and the height at which the recursion starts.

    ``turns`` holds ``(conv, at, turn, bytes)``: the place from 0, the name of the
    turn and the size of its text. ``prefix`` names all turns up to this one.
    """
    # Names of runs of 1, 2, 4 ... turns. A run that is not full has none.
    runs = [turns.withColumnRenamed("turn", "run")]
    longest = turns.agg(F.max("at")).first()[0]
    while longest is not None and 1 << len(runs) <= longest + 1:
        halves = runs[-1].groupBy("conv", F.shiftright("at", 1).alias("pair"))
        both = halves.agg(_half("run", 0).alias("left"), _half("run", 1).alias("right"), _half("bytes", 1).alias("bytes")).where("right IS NOT NULL")
        runs.append(written(both.select("conv", F.col("pair").alias("at"), _name(F.col("left"), F.col("right")).alias("run"), "bytes")))

    # A cut at half height lies behind a named prefix and the run that follows it.
    cuts = None
    for level in reversed(range(len(runs))):
        run = runs[level].where("at % 2 = 0").select("conv", F.shiftleft("at", level).alias("depth"), "run", "bytes")
        size = F.lit(1 << level)
        first = run.where("depth = 0").select("conv", size.cast("long").alias("depth"), _name(F.lit(b""), F.col("run")).alias("prefix"), "bytes")
        if cuts is None:
            cuts = first
            continue
        later = cuts.select("conv", "depth", "prefix").join(run, ["conv", "depth"]).select("conv", (F.col("depth") + size).alias("depth"), _name(F.col("prefix"), F.col("run")).alias("prefix"), "bytes")
        cuts = written(cuts.unionByName(first).unionByName(later))
    return cuts, len(runs)


def _grafted(nodes: DataFrame, paths: DataFrame, height: int, totals: list[str]) -> DataFrame:
    """``nodes`` with each of ``totals`` summed over the subtree of every node."""
    for level in range(height):
        # Tries whose roots lie at odd multiples of their height hang below tries of the same height.
        lower = nodes.where(F.shiftright("depth", level) % 2 == 1).where(F.col("depth") % (1 << level) == 0)
        grafts = (
            lower.select("conv", (F.shiftright("depth", level) - 1).alias("trie"), *totals)
            .join(paths.select("conv", "prefix", F.shiftright("depth", level).alias("trie")), ["conv", "trie"])
            .groupBy("prefix")
            .agg(*(F.sum(t).alias(t) for t in totals))
        )
        others = [c for c in nodes.columns if c not in ("prefix", *totals)]
        both = nodes.unionByName(grafts, allowMissingColumns=True)
        nodes = written(both.groupBy("prefix").agg(*(F.max(c).alias(c) for c in others), *(F.sum(t).alias(t) for t in totals)))
    return nodes


def joined_ids(ends: DataFrame) -> DataFrame:
    """``(prefix, ends_sha256)``: digest of each prefix's ``conv`` numbers, ascending and joined by commas.

    Many conversations may end alike. Ids are sorted over all tasks and joined
    in pieces; only pieces meet in one task, where the digest takes one after the other.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grouped = batch.assign(ids=batch["conv"].astype(str)).groupby("prefix", sort=False)
            yield pd.DataFrame({"first": grouped["conv"].min(), "ids": grouped["ids"].agg(",".join)}).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, sha256()
        for batch in batches:
            done = []
            for prefix, ids in zip(batch["prefix"], batch["ids"]):
                if prefix == name:
                    state.update(b",")
                elif name is not None:
                    done.append((name, state.hexdigest()))
                if prefix != name:
                    name, state = prefix, sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["prefix", "ends_sha256"])
        if name is not None:
            yield pd.DataFrame([(name, state.hexdigest())], columns=["prefix", "ends_sha256"])

    pieces = ends.repartitionByRange("prefix", "conv").sortWithinPartitions("prefix", "conv").mapInPandas(join, "prefix binary, first long, ids string")
    return pieces.repartition("prefix").sortWithinPartitions("prefix", "first").mapInPandas(digest, "prefix binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per node: a distinct beginning, of any number of turns, of the conversations in ``turns``.

    A node is named by ``conv_id``, its smallest conversation, and ``depth``, its
    number of turns; ``parent_conv_id`` is the smallest conversation of the node
    above. ``n_convs`` conversations begin so, and ``ends_sha256`` is the digest
    of the ids of those that end there. ``n_leaves`` and ``saved_bytes`` are
    totals of the subtree: nodes without children, and bytes of text that
    need not be processed again when beginnings are shared.

    ``conversations`` may name ids that have no turns; they belong to the root
    alone. Turns follow ``turn`` (null first), ties a hash of role and text;
    repeated rows are turns of their own. A null role or text is empty. Rows
    with a null id are left out, and other columns ignored. Without any
    conversation there is no root.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    named = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"),
        F.col(turn).alias("order"),
        _name(F.octet_length(said[0]).cast("string"), F.lit(":"), *said).alias("turn"),
        F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    placed = written(ranked_within(named, ["conv"], ["order", "turn"], "at").select("conv", F.col("at").cast("long").alias("at"), "turn", "bytes"))
    found, height = prefixes(placed)

    everyone = placed.select("conv")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col(conversation).cast("long")).where(F.col(conversation).isNotNull()))
    roots = everyone.distinct().select("conv", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("prefix"), F.lit(0).cast("long").alias("bytes"))
    begun = written(roots.unionByName(found))

    alike = begun.groupBy("prefix").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"))
    above = begun.select("conv", (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    nodes = written(alike.join(above, ["conv", "depth"], "left"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    weighed = nodes.join(children, "prefix", "left").select(
        "prefix", "conv", "depth", "parent", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
    )
    # Conversations that are the smallest of no node are copies; their paths add nothing.
    paths = written(begun.select("conv", "depth", "prefix").join(nodes.select("conv").distinct(), "conv", "left_semi"))
    totals = _grafted(written(weighed), paths, height, ["n_leaves", "saved_bytes"])

    ends = written(begun.groupBy("conv").agg(F.max_by("prefix", "depth").alias("prefix")))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (
        totals.join(parents, "parent", "left")
        .join(joined_ids(ends), "prefix", "left")
        .select(
            F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
