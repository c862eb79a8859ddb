"""Language identification by prediction by partial matching (PPM).

For every language a context tree over bytes counts which byte followed the
last three, two, one and no bytes in sample texts.  The counts are then
frozen.  A text's code length under a language is the sum over its bytes of
-log2 of their probability: that of the longest known context, or else that
context's escape probability times the probability in the next shorter one.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import small_batches, utf8

_ORDER = 3  # bytes of context
_PIECE = 1 << 16  # bytes scored together
UNKNOWN = "und"


def _grams(buffer: bytes) -> np.ndarray:
    """For every byte after the first three: it and the three before it, as one number."""
    b = np.frombuffer(buffer, np.uint8).astype(np.uint32)
    return (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``codes`` in a sorted table, and whether they are there."""
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


@dataclass
class ContextTrees:
    """Frozen code lengths in bits; row i of a cost table belongs to entry i of its codes, columns to languages."""

    languages: list[str]
    grams: list[np.ndarray]  # by order: known context and byte
    costs: list[np.ndarray]
    contexts: list[np.ndarray]  # by order: known contexts
    escapes: list[np.ndarray]

    @classmethod
    def from_counts(cls, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> ContextTrees:
        """``language`` indexes ``languages``; ``gram`` is a number made by ``_grams``, seen ``count`` times."""
        trees = cls(languages, [], [], [], [])
        for order in range(_ORDER + 1):
            known, at = np.unique(gram & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(known), len(languages)))
            np.add.at(seen, (at, language), count)
            contexts, of = np.unique(known >> 8, return_inverse=True)
            total = np.zeros((len(contexts), len(languages)))
            kinds = np.zeros_like(total)
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                direct = np.log2((total + kinds)[of] / seen)
            shorter = trees.bits(known, order - 1)
            trees.grams.append(known)
            trees.costs.append(np.where(seen > 0, direct, escape[of] + shorter).astype(np.float32))
            trees.contexts.append(contexts)
            trees.escapes.append(escape.astype(np.float32))
        return trees

    def bits(self, codes: np.ndarray, order: int = _ORDER) -> np.ndarray:
        """Code length of the last byte of each code, for every language."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8, np.float32)  # any byte
        codes = codes & np.uint32((1 << 8 * (order + 1)) - 1)
        at, known = _find(self.grams[order], codes)
        out = self.costs[order][at]
        new = np.flatnonzero(~known)
        if len(new):
            at, known = _find(self.contexts[order], codes[new] >> 8)
            out[new] = self.escapes[order][at] * known[:, None] + self.bits(codes[new], order - 1)
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits every text takes under every language; texts of any length, in bounded memory."""
        out = np.zeros((len(texts), len(self.languages)))
        parts: list[bytes] = []
        owner: list[int] = []
        starts: list[int] = []
        size = 0

        def flush() -> None:
            nonlocal size
            if parts:
                bits = self.bits(_grams(b"".join(parts)))
                edges = np.array([(s, s + len(p) - 3) for s, p in zip(starts, parts)]).ravel()
                sums = np.add.reduceat(np.vstack([bits, np.zeros((1, bits.shape[1]), bits.dtype)]), edges, axis=0, dtype=np.float64)
                np.add.at(out, owner, sums[::2])
            parts.clear(), owner.clear(), starts.clear()
            size = 0

        for i, text in enumerate(texts):
            padded = b"   " + text.lower()
            for k in range(3, len(padded), _PIECE):
                part = padded[k - 3 : k + _PIECE]
                parts.append(part)
                owner.append(i)
                starts.append(size)
                size += len(part)
                if size >= _PIECE:
                    flush()
        flush()
        return out


def learn(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_docs_per_language: int = 2_000,
) -> ContextTrees | None:
    """Context trees from labelled documents; None if there are none.

    Fitting reads a sample: about ``max_docs_per_language`` documents of each
    language, chosen by a hash of their id and text, whole texts each, so
    documents whose ids are missing or shared are sampled like others.
    """
    small_batches(docs)
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), utf8(text_col).alias("text")
    ).where("lang IS NOT NULL AND length(text) > 0")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_docs_per_language / sizes[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([languages.index(x) for x in batch.column(0).to_pylist()])
            texts = batch.column(1).to_pylist()
            for k in np.unique(lang):
                own = [_grams(b"   " + texts[i].lower()) for i in np.flatnonzero(lang == k)]
                gram, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(gram), k, np.int32)), pa.array(gram.astype(np.int64)), pa.array(n)],
                    ["language", "gram", "n"],
                )

    counts = (
        sample.select("lang", "text")
        .mapInArrow(count, "language int, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if counts.empty:
        return None
    return ContextTrees.from_counts(
        languages, counts["language"].to_numpy(), counts["gram"].to_numpy().astype(np.uint32), counts["n"].to_numpy()
    )


def identify(docs: DataFrame, trees: ContextTrees | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred, score, bits_per_byte``, from each whole text alone.

    ``score`` is the winner's share of the probabilities that the languages
    give the text; ties go to the first language by name.  A text that is NULL
    or has no letter is ``und`` with score 0 and no bits, and so is every text
    if nothing was learnt.  Existing columns with the new names are replaced.
    """
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def judge(column: pa.Array) -> pa.Array:
        trees = shared.value
        lang, score, density = [UNKNOWN] * len(column), np.zeros(len(column)), np.full(len(column), np.nan)
        lettered = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False)) if trees else []
        for part in range(0, len(lettered), 500):
            rows = lettered[part : part + 500]
            texts = column.take(pa.array(rows)).to_pylist()
            bits = trees.code_lengths(texts)
            least = bits.min(1)
            score[rows] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
            density[rows] = least / [len(t) for t in texts]
            for i, k in zip(rows, bits.argmin(1)):
                lang[i] = trees.languages[k]
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(density, from_pandas=True)],
            ["lang_pred", "score", "bits_per_byte"],
        )

    lettered_text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary"))
    names = ("lang_pred", "score", "bits_per_byte")
    kept = [c for c in docs.columns if c not in names]
    judged = docs.select(*kept, judge(lettered_text).alias("lang_pred"))
    return judged.select(*kept, *[F.col("lang_pred")[n].alias(n) for n in names])
