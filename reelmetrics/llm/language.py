"""Language identification in two levels: language family, then languages within it.

Texts become frequencies of hashed letter trigrams. One-versus-one linear
support vector machines choose the family, whose languages look most unlike
those of others, and a second set, trained on that family alone, separates the
close relatives within it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.linear import Rows, fit_svm, sigmoid
from reelmetrics.llm.tables import documents

#: Language families by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "gu", "pa", "ne", "si"),
    "dravidian": ("ta", "te", "kn", "ml"),
    "semitic": ("ar", "he", "mt", "am"),
    "austronesian": ("id", "ms", "tl", "jv", "mg"),
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
UNDETERMINED = "und"
FEATURES = 4096
#: Trigrams hashed at once; their arrays take about forty bytes each, and texts may be very long.
BLOCK = 1 << 18
#: Expected number of labelled documents per language that a model is fitted on.
SAMPLE_PER_LANGUAGE = 500

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letter_trigrams(text: str | None) -> np.ndarray | None:
    """Square roots of trigram shares, a vector of length one; null for a text without letters.

    Trigrams are taken over the UTF-8 bytes of the lower-cased text, with all
    that is no letter read as one space.
    """
    if not text or not any(map(str.isalpha, text)):
        return None
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", np.uint8)
    letter = data != 0x20
    data = data[letter | np.append(True, letter[:-1])]  # one space between words
    n = len(data) - 2
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, n, BLOCK):
        b = data[start : start + BLOCK + 2].astype(np.uint32)
        hashed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B) ^ b[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
        counts += np.bincount(hashed >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / n)


def _one_versus_one(x: np.ndarray, label: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    models = {}
    for a, b in combinations(sorted(set(label)), 2):
        at = (label == a) | (label == b)
        row, col = np.nonzero(x[at])
        models[a, b] = fit_svm(Rows(row, col, x[at][row, col].astype(float), x[at].shape), label[at] == a)
    return models


def _vote(models: dict[tuple[str, str], np.ndarray], names: list[str], x: np.ndarray) -> tuple[str, float]:
    """The class with most wins, ties by total margin, and how surely it beats its closest rival."""
    wins, total, closest = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0), dict.fromkeys(names, np.inf)
    for (a, b), weights in models.items():
        margin = float(x @ weights)
        wins[a if margin > 0 else b] += 1
        for name, own in ((a, margin), (b, -margin)):
            total[name] += own
            closest[name] = min(closest[name], own)
    best = max(names, key=lambda n: (wins[n], total[n]))
    return best, float(sigmoid(np.array(4 * closest[best])))


class LanguageModel:
    """Fitted on rows of ``letter_trigrams`` and their language codes."""

    def __init__(self, x: np.ndarray, lang: np.ndarray):
        family = np.array([FAMILY.get(code, code) for code in lang], dtype=object)
        self.languages = {f: sorted(set(lang[family == f])) for f in sorted(set(family))}
        self.between = _one_versus_one(x, family)
        self.within = {f: _one_versus_one(x[family == f], lang[family == f]) for f in self.languages}

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence (0 to 1); undetermined and 0 without letters."""
        x = letter_trigrams(text)
        if x is None or not self.languages:
            return UNDETERMINED, 0.0
        family, sure = _vote(self.between, list(self.languages), x)
        lang, surely = _vote(self.within[family], self.languages[family], x)
        return lang, sure * surely


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", order_by: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, or all if there are fewer.

    The sample follows a hash of ``order_by``, so a rerun draws the same rows.
    Rows without language or letters teach nothing.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.pmod(F.xxhash64(F.lit("language"), order_by), F.lit(1_000_000)).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    drawn = F.lit(False)
    for code, size in sizes.items():
        drawn |= (F.col("lang") == code) & (F.col("draw") < 1_000_000 * per_language / size)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([None if (x := letter_trigrams(t)) is None else x.astype(np.float32).tobytes() for t in texts], dtype=object)

    sample = [r for r in rows.where(drawn).select("lang", features("text").alias("x")).collect() if r["x"] is not None]
    x = np.array([np.frombuffer(r["x"], np.float32) for r in sample]).reshape(-1, FEATURES)
    return LanguageModel(x, np.array([r["lang"] for r in sample], dtype=object))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; null texts and texts without letters are ``und`` with score 0."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    # Called non-deterministic, so that a filter on the prediction reads its result instead of predicting again.
    return (
        docs.drop("lang_pred", "score")
        .withColumn("_language", predict.asNondeterministic()(F.col(text)))
        .select("*", F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score"))
        .drop("_language")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from training: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from three quarters of them."""
    docs = documents(spark, source_dir)
    model = fit_languages(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
