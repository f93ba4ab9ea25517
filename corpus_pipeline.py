"""The corpus pipeline: from raw documents to deduplicated, mixed and tokenized training text.

Every stage reads what its predecessor kept, and its result is written as Parquet before the next one starts, so a
lost executor never repeats an earlier stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.exact_dedup import drop_exact_duplicates
from tripmart.llm.frames import stored, with_stored_place
from tripmart.llm.language_id import keep_identified
from tripmart.llm.merge_dropout import encode_documents
from tripmart.llm.mixing import mix_sources
from tripmart.llm.pieces import model_bytes
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return keep_identified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints nearly agree."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents in an order that interleaves their sources by target weight."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document; the ids decode to exactly its text. ``position`` keeps the order in which they were stored."""
    return encode_documents(with_stored_place(docs), model_bytes(spark), "position")


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized corpus made from the ``documents`` table of a folder; ``position`` gives its mixed order."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
