"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import language, mixing, packing, passages, simhash
from loglens.llm.common import stored
from loglens.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without any letter.

    ``lang`` becomes the predicted language where it was NULL; all other columns stay, whatever their names.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    found = language.identify(rows, language.learn(docs), text_col="doc.text").where(F.col("lang_pred") != language.UNKNOWN)
    doc = F.col("doc")
    return found.select(*[F.coalesce(doc[c], "lang_pred").alias(c) if c == "lang" else doc[c].alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group with close SimHash fingerprints.

    Every row is a document of its own, whatever its id: ids may be NULL or
    occur in several sources.  NULL comes after all ids, and of rows that share
    the smallest id one is kept.
    """
    # The row numbers are written down, so that all steps see the same ones.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    texts = rows.select(key.alias("key"), F.col("doc.text").alias("text"))
    groups = simhash.near_duplicates(texts, id_col="key", shingle_words=4, max_bits=4)
    kept = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row").select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once."""
    left = passages.remove_repeated(docs, window=35)
    return left.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source until it has its share of words; some are taken repeatedly, some not at all."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and give every piece a place in a sequence of 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.cut(docs, tokenizer_file, max_tokens=4096, end_id=1), ["doc_id", "piece"], capacity=4096)


STAGES = [
    ("language", identified_language),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
