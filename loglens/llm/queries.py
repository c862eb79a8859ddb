"""The operators of this package over a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import divergence, forest, language, mixing, packing, passages, quality, search, simhash, tokens, toxicity, urls
from loglens.llm.common import stored
from loglens.session import fresh_dir
from loglens.sources.tables import read_table


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each one's ids."""
    path = fresh_dir(spark, "token-files")
    tokens.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer_file(), end_id=1)
    return tokens.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    words = r"[^\x20\x09-\x0D]+"
    left = passages.remove_repeated(read_table(spark, data_dir, "documents"), window=35)
    # Texts that lost nothing still have their own white space.
    joined = F.array_join(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(words), F.lit(0)), " ")
    kept = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(joined)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4096 tokens."""
    pieces = packing.cut(read_table(spark, data_dir, "documents"), _tokenizer_file(), max_tokens=4096, end_id=1)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "piece"], capacity=4096)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are in the mix of sources, counted in the mix itself."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.planned(docs)
    mix = stored(mixing.mixed(docs, plan=plan), "mix")
    # Documents of one source that share an id are taken equally often.
    copies = (
        mix.select("doc_id", "source", F.lit(1).alias("drawn"), F.lit(0).alias("given"))
        .union(docs.select("doc_id", "source", F.lit(0), F.lit(1)))
        .groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of"))
        .agg(F.expr("sum(drawn) div sum(given)").alias("times"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of"))
    return mixing.taken(docs, plan=plan).join(copies, same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints at most 4 bits apart."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of equal label linked by a cosine of 0.93 or more."""
    return forest.near_duplicates(read_table(spark, data_dir, "embeddings"), least=0.93)


URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the five with the highest inner products."""
    return search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good text."""
    return quality.classify(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels of two thirds of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    grammar = toxicity.learn(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs.select("doc_id", "text"), grammar).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return divergence.audit(read_table(spark, data_dir, "documents"), least_docs=10, top_terms=10)
