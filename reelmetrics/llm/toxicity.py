"""Toxicity categories predicted by a chain of linear classifiers.

The first category is predicted from the words of a text and their beginnings. Each later one also
sees the probabilities of the categories before it. In training these come from
models that did not see the document (out-of-fold), so a later model learns how
far it can trust them.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.linear import Rows, fit_logistic, sigmoid
from reelmetrics.llm.tables import documents
from reelmetrics.llm.words import plain_words
from reelmetrics.sources.tables import read_plain

#: Expected number of labelled documents that a chain is fitted on.
SAMPLE_DOCUMENTS = 6000
#: A word enters the vocabulary when so many sampled documents hold it.
MIN_DOCUMENTS = 5
#: Standard errors by which a word's share must differ between documents in and out of a category.
MIN_ERRORS = 4
FOLDS = 5
#: Bytes that count as the beginning of a longer word, so that insults are known in all their forms.
STEM = 4


def word_features(text: str | None) -> set[bytes]:
    """Distinct words, and the beginnings of longer ones marked with a star."""
    words = set(plain_words(text))
    return words | {w[:STEM] + b"*" for w in words if len(w) > STEM}



def _ratios(x: Rows, positive: np.ndarray, n_words: int) -> np.ndarray:
    """How much likelier each word is in documents of the category, as a logarithm; 1 for other columns.

    Words whose ratio may be chance, by its standard error, get 0: they would
    only help to learn single documents by heart.
    """
    there, elsewhere = (x.dot_transposed(side.astype(float)) + 1 for side in (positive, ~positive))
    ratio = np.log(there / (positive.sum() + 2)) - np.log(elsewhere / ((~positive).sum() + 2))
    ratio[np.abs(ratio) < MIN_ERRORS * np.sqrt(1 / there + 1 / elsewhere)] = 0
    ratio[n_words:] = 1
    return ratio


class ToxicityChain:
    """Weights per category over the vocabulary, a constant, and the categories before."""

    def __init__(self, texts: list[set[bytes]], labels: np.ndarray):
        """``texts``: word features per document; ``labels``: a boolean column per category, in order."""
        seen = Counter(w for words in texts for w in words)
        self.vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= MIN_DOCUMENTS))}
        present = [(i, self.vocabulary[w]) for i, words in enumerate(texts) for w in words if w in self.vocabulary]
        row, col = np.array(present, dtype=np.int64).reshape(-1, 2).T
        fold = np.arange(len(texts)) % FOLDS
        earlier = np.ones((len(texts), 1))
        self.weights = []
        for positive in labels.T:
            x = self._rows(row, col, earlier)
            self.weights.append(self._fit(x, positive))
            unseen = np.zeros(len(texts))
            for f in range(FOLDS):
                unseen[fold == f] = sigmoid(x.take(fold == f).dot(self._fit(x.take(fold != f), positive[fold != f])))
            earlier = np.column_stack([earlier, unseen])
        telling = np.any([w[: len(self.vocabulary)] != 0 for w in self.weights], axis=0)
        self.weights = [np.concatenate([w[: len(telling)][telling], w[len(telling) :]]) for w in self.weights]
        self.vocabulary = {w: i for i, w in enumerate(w for w, i in self.vocabulary.items() if telling[i])}

    def _rows(self, row: np.ndarray, col: np.ndarray, extra: np.ndarray) -> Rows:
        """Word presence, followed by the columns of ``extra``."""
        n, k = extra.shape
        places = len(self.vocabulary) + np.arange(k)
        return Rows(
            np.concatenate([row, np.repeat(np.arange(n), k)]),
            np.concatenate([col, np.tile(places, n)]),
            np.concatenate([np.ones(len(row)), extra.ravel()]),
            (n, len(self.vocabulary) + k),
        )

    def _fit(self, x: Rows, positive: np.ndarray) -> np.ndarray:
        ratio = _ratios(x, positive, len(self.vocabulary))
        used = ratio[x.col] != 0
        row, col = x.row[used], x.col[used]
        return ratio * fit_logistic(Rows(row, col, x.value[used] * ratio[col], x.shape), positive)

    def predict(self, text: str | None) -> list[float]:
        """A probability for each category, in the order of the chain."""
        known = [self.vocabulary[w] for w in word_features(text) if w in self.vocabulary]
        earlier = [1.0]
        for weights in self.weights:
            margin = weights[known].sum() + np.dot(earlier, weights[len(self.vocabulary) :])
            earlier.append(float(sigmoid(margin)))
        return earlier[1:]


def fit_chain(
    labelled: DataFrame, categories: list[str], text: str = "text", order_by: str = "doc_id", size: int = SAMPLE_DOCUMENTS
) -> ToxicityChain:
    """Fit on about ``size`` rows of ``labelled``, or all if there are fewer.

    ``categories`` names boolean columns in the order of the chain. Rows with a
    null category are left out; a null text has no words. The sample follows a
    hash of ``order_by``, so a rerun draws the same rows.
    """
    rows = labelled.select(F.col(text).alias("text"), *categories, F.pmod(F.xxhash64(F.lit("toxicity"), order_by), F.lit(1_000_000)).alias("draw")).dropna(
        subset=categories
    )
    drawn = rows.where(F.col("draw") < 1_000_000 * size / max(1, rows.count()))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([b" ".join(sorted(word_features(t))) for t in texts], dtype=object)

    sample = drawn.select(features("text").alias("words"), F.array(*categories).alias("labels")).collect()
    labels = np.array([r["labels"] for r in sample], dtype=bool).reshape(-1, len(categories))
    return ToxicityChain([set(bytes(r["words"]).split()) for r in sample], labels)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, categories: list[str], text: str = "text") -> DataFrame:
    """``docs`` with a probability column ``p_<category>`` for each category; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in categories]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=names)

    return docs.drop(*names).withColumn("_scores", predict(F.col(text))).select("*", "_scores.*").drop("_scores")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of ``documents`` with its probability of low quality and of toxicity, learned from ``labels``."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    labels = read_plain(spark, source_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic")
    )
    categories = ["low_quality", "toxic"]
    chain = fit_chain(docs.join(labels, "doc_id"), categories)
    return score_toxicity(docs, chain, categories).drop("text").withColumn("toxic", F.col("p_toxic") >= 0.5)
