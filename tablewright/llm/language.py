"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import read, text_batches

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
#: Labelled documents from which the model is learnt.
TRAIN_ROWS = 30_000
#: Characters scored together; bounds the memory of the intermediate arrays.
CHUNK = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def _batches(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 3
        if size >= CHUNK:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams that end in a letter, the text each is from, and which texts have letters."""
    lowered = [x.lower() for x in texts]
    codes = np.frombuffer("\0\0\0".join(["", *lowered]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    owner = np.repeat(np.arange(len(texts)), [len(x) + 3 for x in lowered])
    at = np.flatnonzero(letters)
    found, value = [], np.zeros(len(at), np.uint32)
    for back in range(max(ORDERS)):
        value = (value ^ letters[at - back]) * np.uint32(0x9E3779B1) + np.uint32(back)
        if back + 1 in ORDERS:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA77)
            found.append(mixed >> np.uint32(16))
    return np.concatenate(found), np.tile(owner[at], len(found)), np.bincount(owner[at], minlength=len(texts)) > 0


def train(labelled: DataFrame, most_rows: int = TRAIN_ROWS) -> tuple[list[str], np.ndarray]:
    """Learn languages and their n-gram log-probabilities from ``text`` and ``lang``.

    Beyond ``most_rows`` labelled rows a fixed random sample of about that many
    is used.  Null texts and labels are left out.  Only sums per language and
    bucket leave the executors.
    """
    labelled = text_batches(labelled).select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    share = most_rows / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text", F.lit("train")), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, part in _batches(list(texts)):
                    total += np.bincount(ngrams(part)[0], minlength=BUCKETS)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": [lang], "counts": [total]})

    parts = labelled.mapInPandas(count, "lang string, counts array<long>")
    summed = parts.select("lang", F.posexplode("counts").alias("bucket", "n")).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).where("n > 0").toPandas()
    langs = sorted(summed["lang"].unique())
    matrix = np.full((BUCKETS, max(1, len(langs))), 0.5)
    for i, lang in enumerate(langs):
        own = summed[summed["lang"] == lang]
        matrix[own["bucket"].to_numpy(), i] += own["n"].to_numpy()
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to every document.

    Whole texts are scored.  Null texts and texts without a letter are ``und``
    with score 0, as is everything if the model knows no language.  Ties go to
    the first language by name.  Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        langs, matrix = shared.value
        columns = [np.ascontiguousarray(matrix[:, i]) for i in range(len(langs))]
        for texts in batches:
            texts = texts.fillna("").tolist()
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            for start, part in _batches(texts):
                buckets, owner, known = ngrams(part)
                sums = np.stack([np.bincount(owner, x[buckets], len(part)) for x in columns], 1) if langs else np.zeros((len(part), 0))
                for i in np.flatnonzero(known) if langs else ():
                    best = int(sums[i].argmax())
                    names[start + i], scores[start + i] = langs[best], 1 / np.exp(sums[i] - sums[i, best]).sum()
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    docs = text_batches(docs).drop("lang_pred", "score")
    found = docs.select(F.struct(*docs.columns).alias("doc"), predict("text").alias("found"))
    return found.select("doc.*", "found.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a third of the rows is held out of training."""
    held_out = (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1).alias("held_out")
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", held_out)
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
