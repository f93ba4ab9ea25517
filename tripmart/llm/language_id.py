"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts per language and n-gram bucket are gathered with Spark from labelled texts. The matrix of log-probabilities is
broadcast, and each task scores its texts in batches: it looks up the rows of the buckets that occur and adds them up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import in_small_batches
from tripmart.tables import read_table

BUCKETS = 1 << 15
MAX_GRAM = 3
SMOOTHING = 0.5

# Labelled texts of each language the model is fitted on, about this many at most, chosen by a hash of doc_id.
TRAIN_ROWS = 20_000

_HASH_BITS = 48

# Texts without a letter have no language.
UNDETERMINED = "und"

# A document whose best language is less likely than this is rejected.
MIN_SCORE = 0.5

_STRETCH = 1 << 18  # characters scored at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams of 1 to 3 characters; every character that is no letter counts as a space."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le"), "<u4")]
    grams, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(min(MAX_GRAM, len(codes))):
        mixed = mixed[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n)
        grams.append(mixed * np.uint32(0x9E3779B1) >> np.uint32(17))
    return np.concatenate(grams) if grams else np.zeros(0, np.uint32)


def _stretches(text: str) -> Iterator[str]:
    return (text[at:at + _STRETCH] for at in range(0, len(text), _STRETCH))


@dataclass
class LanguageModel:
    """Languages with log-probabilities per bucket (one column each) and log-priors."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def score(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability."""
        out = []
        for text in texts:
            if not self.languages or not text or not any(map(str.isalpha, text)):
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.priors + sum(self.weights[gram_buckets(part)].sum(axis=0, dtype=np.float64) for part in _stretches(text))
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            out.append((self.languages[best], float(odds[best] / odds.sum())))
        return out


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
            held = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for part in _stretches(text):
                held += np.bincount(gram_buckets(part), minlength=BUCKETS)
    for lang, held in counts.items():
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "bucket": found, "n": held[found]})


def train(labelled: DataFrame, rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit a model on ``labelled (doc_id, text, lang)``; rows without text or language are left out.

    Of each language about ``rows`` texts at most are read, so a rare one is learned however large the table is. How
    likely a language is beforehand comes from its share of all labelled rows. Without any labelled row the model knows no language.
    """
    in_small_batches(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    below = labelled.sparkSession.createDataFrame(
        [(lang, int(min(1, rows / n) * (1 << _HASH_BITS))) for lang, n in sizes.items()], "lang string, below bigint")
    sample = labelled.join(F.broadcast(below), "lang").filter(
        F.expr(f"shiftrightunsigned(xxhash64(doc_id), {64 - _HASH_BITS}) < below")).select("text", "lang")
    counts = sample.mapInArrow(_count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts.lang.unique())
    grams = np.full((BUCKETS, len(languages)), SMOOTHING)
    grams[counts.bucket, np.searchsorted(languages, counts.lang)] += counts.n
    texts = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(texts / texts.sum()))


def detect(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """Struct ``(lang_pred, score)`` for a text column. Null and texts without a letter give ``und`` and 0."""
    in_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = shared.value.score(text.as_py() for text in batch)
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                ["lang_pred", "score"])

    return run(text)


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without documents in no recognisable language; trained on the documents that have a ``lang``.

    If none has one, no language can be recognised, and only null texts and those without a letter are left out.
    """
    model = train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = detect(F.col("text"), docs.sparkSession, model)
    return docs.filter((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))


def held_out(doc_id: Column) -> Column:
    """Whether a document serves for evaluation only: one in four, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages_query(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every whole document, from a model that never saw the held-out ones."""
    docs = read_table(spark, tables, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), detect(F.col("text"), spark, model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
