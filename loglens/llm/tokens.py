"""Token ids of documents, and a compact file format for them.

Files hold ids as ranks by frequency in the corpus, the most frequent id
being 0, so most take one byte.  A rank takes one to four bytes; separate
control bytes hold the lengths of four ranks each, two bits a rank.  A reader
looks the lengths up in a table and gathers the bytes of all ranks at once.

A folder of token files has two Parquet tables: ``blocks``, whose rows hold
consecutive documents in ascending id order, and ``ranks``, the id of every rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import small_batches, stored, utf8

_MEMO_WORDS = 400_000
_BLOCK_IDS = 1 << 18
_CLOSING = b",.;:!?%$#&*)"


class WordEncoder:
    """Encodes texts with one tokenizer file, each distinct word once.

    If the tokenizer splits texts at white space, which it drops, and between
    letters and punctuation, a text has the ids of its words, one after the
    other.  Other tokenizers get whole texts.  The memory for words is bounded:
    when it is full, further words are encoded anew each time.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        split = self._tokenizer.pre_tokenizer
        pieces = [p for p, _ in split.pre_tokenize_str(" ab,% cd.\n\tx ")] if split else []
        self._by_word = pieces == ["ab", ",%", "cd", ".", "x"]
        normal = self._tokenizer.normalizer
        folds_case = normal is not None and normal.normalize_str("Ab") == "ab"
        # Lower-case letters reach the model unchanged, so it can be asked directly, which takes half the time.
        added = self._tokenizer.get_added_tokens_decoder().values()
        direct = folds_case and not any(t.content.isalpha() for t in added)
        model = self._tokenizer.model
        # What the splitter makes of the accented letters of Latin-1, for the same purpose.
        letters = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
        accented = {ord(c): split.pre_tokenize_str(c)[0][0] for c in letters} if self._by_word else {}
        encoder = self

        class Memo(dict):
            def __missing__(self, word: bytes) -> bytes:
                # Words that differ in closing marks or case share an entry.
                stem = word.rstrip(_CLOSING)
                if len(stem) < len(word) and stem[-1:].isalpha():
                    return self[stem] + self[word[len(stem) :]]
                if folds_case and word.isalpha() and not word.islower():
                    return self[word.lower()]
                text = word.decode()
                if direct and text.isalpha() and max(text) <= "\xff" and not {"\xaa", "\xb5", "\xba"} & set(text):
                    found = [t.id for t in model.tokenize(text.lower().translate(accented))]
                else:
                    found = encoder._ids(text)
                ids = np.array(found, encoder.dtype).tobytes()
                if len(self) < _MEMO_WORDS:
                    self[word] = ids
                return ids

        self._memo = Memo()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: bytes) -> np.ndarray:
        if not self._by_word:
            return np.array(self._ids(text.decode()), self.dtype)
        return np.frombuffer(b"".join(map(self._memo.__getitem__, text.split())), self.dtype)


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    return WordEncoder(tokenizer_file)


def encode(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, ids``: every document's ids with ``end_id`` appended, as little-endian 16-bit numbers.

    For vocabularies over 65,536 the numbers have 32 bits.  NULL texts are
    empty and get the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                ids = [words.encode(t).tobytes() + end for t in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    small_batches(docs)
    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, ids binary")


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ranks below 2**32."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = extra
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


#: For every control byte, how many bytes its four ranks take.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The inverse of ``pack_ranks``."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, **columns: str) -> None:
    """Encode all documents and write them to a new folder in ascending id order.

    Documents with equal ids stay next to each other in any order; a NULL id
    comes first.  Texts are tokenized once, and the ids stored for the two
    uses: counting them, then writing them by rank.
    """
    ids = stored(encode(docs, tokenizer_file, end_id, **columns), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(tokenizer_file).dtype
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                joined = b"".join(batch.column(0).slice(part, 1000).to_pylist())
                own = np.bincount(np.frombuffer(joined, dtype), minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    # One row for each id of the vocabulary at most.
    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values(["n", "id"], ascending=[False, True])
    by_rank = counts["id"].to_numpy(np.int64)
    spark = docs.sparkSession
    spark.createDataFrame([(bytearray(by_rank.astype("<u4").tobytes()),)], "ids binary").coalesce(1).write.parquet(
        f"{path}/ranks"
    )
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(rank_of)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype, ranks = encoder(tokenizer_file).dtype, shared.value
        shard, before = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(held), dtype)
            control, data = pack_ranks(ranks[joined])
            lengths = [len(x) // dtype.itemsize for x in held]
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([before]), pa.array([len(joined)]), pa.array([doc_ids], pa.list_(id_type)),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                ["shard", "start", "n_ids", "doc_ids", "lengths", "control", "data"],
            )

        for batch in batches:
            id_type = batch.schema.field(0).type
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                for doc_id, own in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    doc_ids.append(doc_id)
                    held.append(own)
                    size += len(own) // dtype.itemsize
                    if size >= _BLOCK_IDS:
                        yield block()
                        before += size
                        doc_ids, held, size = [], [], 0
        if held:
            yield block()

    kind = ids.schema["doc_id"].dataType.simpleString()
    ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        blocks,
        f"shard long, start long, n_ids long, doc_ids array<{kind}>, lengths array<long>, control binary, data binary",
    ).write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: the documents of a folder of token files.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    from pyspark.sql import Window

    blocks = spark.read.parquet(f"{path}/blocks")
    by_rank = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], "<u4")
    shared = spark.sparkContext.broadcast(by_rank)
    # One row for each task that wrote a shard, so it is small enough to send to all tasks.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("shard_start"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_rank = shared.value
        for batch in batches:
            for k in range(batch.num_rows):
                start, doc_ids, lengths, control, data = (c[k] for c in batch.columns)
                lengths = np.array(lengths.as_py(), np.int64)
                ids = ids_by_rank[unpack_ranks(control.as_py(), data.as_py(), int(lengths.sum()))]
                ends = np.cumsum(lengths)
                octets = ids.astype("<u4").tobytes()
                own = [octets[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(own, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        blocks.join(F.broadcast(shards), "shard")
        .select((F.col("start") + F.col("shard_start")).alias("start"), "doc_ids", "lengths", "control", "data")
        .mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")
    )
