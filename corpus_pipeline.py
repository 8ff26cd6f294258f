"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the packed pieces.
``run`` writes every stage's result to the shared folder and reads it back, so a
lost executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm import decontaminate, language, lines, packing, simhash
from reelmetrics.llm.tables import documents, written
from reelmetrics.sources.tables import read_plain


def _told(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``judge`` returns, with the columns of ``docs`` out of its way: column i is called ``_i``, but for id, text and language."""
    own = ("doc_id", "text", "lang")
    return judge(docs.toDF(*(c if c in own else f"_{i}" for i, c in enumerate(docs.columns))))


def _restored(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` back under their names."""
    return judged.select(*(F.col(c if c in judged.columns and c in ("doc_id", "text", "lang") else f"_{i}").alias(c) for i, c in enumerate(docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language; name the language where it is missing.

    Null texts and texts without letters go. Where no row has a language to
    learn from, all others stay as they are. Repeated rows and rows without id are judged
    like any other.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = _told(docs, lambda d: language.identify(d, model)).where(F.col("lang_pred") != language.UNDETERMINED)
    return _restored(named.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand in an earlier document; documents of which nothing is left go.

    Short lines stay: headings and list marks recur for good reasons. So do null
    texts and the lines of documents without id. Copies of a row keep the same lines.
    """
    repeated = lines.repeated_lines(docs).where(F.col("n_chars") >= lines.MIN_CHARS)
    return lines.drop_lines(docs, repeated).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows that repeat its id stay with it, and so do rows without id. All texts
    without words, null ones included, form one group.
    """
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    first = docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return first.select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a notable part stands in benchmark items.

    Null texts and rows without id stay; rows that share an id are judged one by one.
    """
    benchmark = read_plain(spark, sf_dir, "benchmark")
    return _restored(_told(docs, lambda d: decontaminate.contamination(d, benchmark)).where("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens; a null text is an end token alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
