"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

import collections
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import read, saved, text_batches

#: Labelled rows that serve as examples; one in ``CALIBRATION`` of them only fits the scores.
EXAMPLES = 20_000
CALIBRATION = 5
NEAREST = 15
BLOCK = 64
#: Share of toxic texts that is assumed before any example is seen.
ASSUMED = 0.1
_WORD = re.compile(r"[^\W\d_]+")

Vector = tuple[np.ndarray, np.ndarray]


class Vocabulary:
    """Weighted TF-IDF vectors of texts: sorted term numbers and their weights."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.terms = {x: i for i, x in enumerate(sorted(weights))}
        self.weights = np.array([weights[x] for x in self.terms])

    def __call__(self, words: Mapping[str, int]) -> Vector:
        found = sorted((self.terms[x], n) for x, n in words.items() if x in self.terms)
        terms = np.array([x[0] for x in found], dtype=np.int64)
        return terms, self.weights[terms] * (1 + np.log([x[1] for x in found]))


def word_counts(text: str) -> dict[str, int]:
    """How often each word, in lower case, occurs in the whole text."""
    return collections.Counter(_WORD.findall(text.lower()))


class ExampleIndex:
    """Inverted index from terms to blocks of examples, with the term's greatest weight in each block.

    A query first adds up what every block could reach at most, scores the most promising
    blocks, and then only those that can still hold a nearer example.  The nearest examples are exact.
    """

    def __init__(self, examples: list[tuple[Vector, int, str]]) -> None:
        # Examples with the same strongest term lie together, so that few blocks hold a term's great weights.
        told = sorted((x for x in examples if len(x[0][0])), key=lambda x: (x[0][0][np.argmax(x[0][1])], x[2]))
        self.toxic = np.array([x[1] for x in told], dtype=np.float64)
        self.ids = [x[2] for x in told]
        silent = [x[1] for x in examples if not len(x[0][0])]
        self.prior = (sum(x[1] for x in examples) + ASSUMED) / (len(examples) + 1)
        #: Share of toxic examples among those without any term.
        self.silent = (sum(silent) + self.prior) / (len(silent) + 1)
        self.blocks = -(-len(told) // BLOCK)
        self.postings: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        if told:
            #: Terms and weights of all examples in a row, and where each example's begin.
            self.terms = np.concatenate([x[0][0] for x in told])
            self.weights = np.concatenate([x[0][1] / np.linalg.norm(x[0][1]) for x in told])
            self.size = int(self.terms.max()) + 1
            self.starts = np.cumsum([0, *(len(x[0][0]) for x in told)])
            block = np.repeat(np.arange(len(told)) // BLOCK, np.diff(self.starts))
            order = np.lexsort((block, self.terms))
            pairs, first = np.unique(self.terms[order] * self.blocks + block[order], return_index=True)
            peaks = np.maximum.reduceat(self.weights[order], first)
            found, starts = np.unique(pairs // self.blocks, return_index=True)
            blocks = np.split(pairs % self.blocks, starts[1:])
            self.postings = dict(zip(found.tolist(), zip(blocks, np.split(peaks, starts[1:]), strict=True), strict=True))

    def _cosines(self, query: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Cosines of the examples in the chosen blocks; 0 elsewhere."""
        scores = np.zeros(self.blocks * BLOCK)
        edges = np.flatnonzero(np.diff(chosen, prepend=False, append=False)) * BLOCK
        for start, end in edges.reshape(-1, 2):
            starts = self.starts[start : end + 1] if end < len(self.ids) else self.starts[start:]
            own = slice(starts[0], starts[-1])
            scores[start : start + len(starts) - 1] = np.add.reduceat(query[self.terms[own]] * self.weights[own], starts[:-1] - starts[0])
        return scores

    def nearest(self, vector: Vector, count: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples that share a term, nearest first."""
        known = [(t, w) for t, w in zip(vector[0].tolist(), vector[1] / np.linalg.norm(vector[1]), strict=True) if t in self.postings]
        if not known:
            return np.zeros(0, np.int64), np.zeros(0)
        query, most = np.zeros(self.size), np.zeros(self.blocks)
        for term, weight in known:
            block, peak = self.postings[term]
            query[term] = weight
            most[block] += weight * peak
        # The most promising blocks set the mark; only blocks that can reach it are scored.
        promising = np.zeros(self.blocks, dtype=bool)
        promising[np.argsort(-most)[:4]] = True
        mark = np.sort(self._cosines(query, promising))[-count]
        scores = self._cosines(query, most >= mark - 1e-9)
        best = np.flatnonzero(scores >= max(mark - 1e-9, 1e-12))
        best = best[np.lexsort((best, -scores[best]))[:count]]
        return best, scores[best]

    def vote(self, vector: Vector) -> tuple[float, list[str]]:
        """Share of toxic votes, weighted with squared cosine, and the ids of the three nearest examples."""
        best, cosine = self.nearest(vector)
        if not len(best):
            return self.silent, []
        votes = cosine**2
        return float((votes @ self.toxic[best] + self.prior) / (votes.sum() + 1)), [self.ids[i] for i in best[:3]]


def calibrate(votes: Sequence[float], toxic: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve from votes to the observed share of toxic texts, as points to interpolate.

    Neighbouring votes whose shares fall are pooled (isotonic regression).  One
    made-up clean text at vote 0 and one toxic at vote 1 keep the curve defined without any rows.
    """
    points, place = np.unique([0.0, *votes, 1.0], return_inverse=True)
    rows, bad = np.bincount(place), np.bincount(place, [0, *toxic, 1])
    pools: list[np.ndarray] = []
    for pool in np.stack((bad, rows, points * rows), axis=1):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    share, count, total = np.array(pools).T
    return total / count, share / count


@dataclass
class Model:
    """Word weights, indexed examples and the curve from votes to chances."""

    vocabulary: Vocabulary
    index: ExampleIndex
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, text: str) -> tuple[float, list[str]]:
        """Chance that the text is toxic, and the ids of its nearest examples."""
        vote, evidence = self.index.vote(self.vocabulary(word_counts(text)))
        return float(np.interp(vote, *self.curve)), evidence


def word_weights(rows: DataFrame, total: int, toxic: int) -> dict[str, float]:
    """IDF of every word in ``rows`` (``words``, ``toxic``), times how surely it leans towards toxic texts.

    The lean is the number of standard deviations, beyond the second, by which
    a word's toxic examples exceed their expected number.  Words that don't lean that way weigh
    nothing: in plain TF-IDF they drown the few that tell.
    """
    rate = toxic / total
    counts = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"))
    lean = (F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)) + 1) - 2
    weighed = counts.select("word", (F.log(1 + total / F.col("n")) * lean).alias("weight")).where("weight > 0")
    return {r["word"]: r["weight"] for r in weighed.toLocalIterator()}


def learn(labelled: DataFrame, most_rows: int = EXAMPLES) -> Model:
    """Weigh the words of the examples in ``labelled`` (``doc_id``, ``text``, ``toxic``), index them and fit the scores.

    Beyond ``most_rows`` a fixed random sample of about that many rows is used.
    A fifth of the examples is neither weighed nor indexed: their votes and
    labels fit the curve that turns votes into chances.  Rows with null text
    or label are left out.  Without toxic examples every text scores low.
    """
    rows = text_batches(labelled).where("text is not null and toxic is not null")
    rows = rows.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic"))
    share = most_rows / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_counts(x) for x in batch.pop("text")]
            yield batch.assign(words=[list(x) for x in words], counts=[list(x.values()) for x in words])

    rows = rows.mapInPandas(count, "doc_id string, toxic int, words array<string>, counts array<int>")
    rows = saved(rows.withColumn("fits", F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(CALIBRATION)) == 0), "examples")
    total, toxic = rows.where("not fits").agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    vocabulary = Vocabulary(word_weights(rows.where("not fits"), total, toxic) if toxic else {})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [vocabulary(dict(zip(w, n, strict=True))) for w, n in zip(batch.pop("words"), batch.pop("counts"), strict=True)]
            yield batch.assign(terms=[x[0] for x in found], weights=[x[1] for x in found])

    placed = rows.mapInPandas(place, "doc_id string, toxic int, fits boolean, terms array<long>, weights array<double>").toPandas()
    placed["vector"] = [(np.array(t, dtype=np.int64), np.array(w)) for t, w in zip(placed.pop("terms"), placed.pop("weights"), strict=True)]
    fits = placed["fits"].astype(bool)
    index = ExampleIndex(list(placed.loc[~fits, ["vector", "toxic", "doc_id"]].itertuples(index=False, name=None)))
    return Model(vocabulary, index, calibrate([index.vote(x)[0] for x in placed.loc[fits, "vector"]], placed.loc[fits, "toxic"].tolist()))


def rate(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the chance that the text is toxic, and ``evidence``, the ids of its nearest examples.

    Whole texts are scored.  Texts without any telling word, null and empty ones
    included, get the chance of examples without one and no evidence.
    Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.score(x) for x in texts.fillna("")], columns=["score", "evidence"])

    docs = text_batches(docs).drop("score", "evidence")
    rated = docs.select(F.struct(*docs.columns).alias("doc"), score("text").alias("found"))
    return rated.select("doc.*", "found.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a quarter of the rows is held out of the examples."""
    held_out = (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2).alias("held_out")
    docs = read(spark, root, "documents").select("doc_id", "text", held_out)
    labels = read(spark, root, "labels").select("doc_id", "toxic")
    model = learn(docs.where(~F.col("held_out")).join(labels, "doc_id").select("doc_id", "text", "toxic"))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return rate(docs, model).select("doc_id", "held_out", "score", predicted, "evidence")
