"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Byte offsets at which tokens of both end are shared cuts.  The smallest groups
between them say which tokens stand for each other.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import read, saved, text_batches
from tablewright.operators.relational import bounded_broadcast

#: Words whose alignment a worker keeps, and the characters of the longest one.
KEPT_WORDS = 250_000
KEPT_LENGTH = 60

#: Pairs of ids that may be sent to all executors: 16 bytes each.
BROADCAST_PAIRS = 4_000_000

ALIGNED = "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, pair_links array<long>"

#: Both tokenizers end a token after a word of letters before a space, line feed, comma or full stop,
#: around a line feed between other characters, and before white space in general ...
_LETTERS = r" ?[^\W\d_²]+(?=[ \n,.]|$)"
_PARTS = re.compile(rf"{_LETTERS}|\n(?=[^\W\d_²])|[ \n]*[^ \n]+|[ \n]+")
#: ... unless it is of another kind.
_OTHER_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that would cross such places.
_CROSSING = re.compile(r"[^\W\d_²][,.]|[^▁]▁|.\n|\n.")


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indexes in ``a`` of the ends that ``b`` holds too; both ascend and end alike.

    Divide and conquer, all stretches of a depth at once: bisection finds the
    first shared end from the middle of a stretch on, then what lies before the
    middle and after that end is divided in turn.  A stretch without one is done.
    """
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low):
        middle = (low + high) // 2
        at, open_ = middle.copy(), np.arange(len(low))
        while len(open_):
            ends = a[at[open_]]
            other = b[np.searchsorted(b, ends)]
            open_, other = open_[other != ends], other[other != ends]
            at[open_] = np.searchsorted(a, other)
            open_ = open_[at[open_] < high[open_]]
        cut = at < high
        found.append(at[cut])
        low, high = np.concatenate((low, at[cut] + 1)), np.concatenate((middle, high[cut]))
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


class Aligner:
    """Alignment of words, kept because words repeat.

    The first tokenizer is byte-level BPE, the second a sentence-piece model with
    byte fallback that puts a space before the text.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.b = SentencePieceProcessor(model_proto=model)
        # Byte-level tokens spell printable bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [x for x in range(256) if x not in plain]
        byte = {chr(x): x for x in plain} | {chr(0x100 + i): x for i, x in enumerate(others)}
        model = json.loads(definition)["model"]
        special = {x["id"] for x in json.loads(definition)["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, x)): i for x, i in model["vocab"].items() if i not in special}
        merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids must follow the order of its merges")
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.whole_only = any(map(_CROSSING.search, pieces))
        # Between words stands a mark of one byte, which is the last id of both.
        self.a_sizes, self.b_sizes = (np.array([*map(len, x), 1]) for x in (self.a_bytes, self.b_bytes))
        spelled = [f"{i}{x}" for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for i in [*range(n), ""] for x in ends]
        mark_a, mark_b = 2 * len(self.a_bytes), len(spelled) - 2
        spelled[mark_a : mark_a + 2], spelled[mark_b:] = ["", ""], ["\n", "\n"]
        self.spelled = spelled
        #: By word: its groups as text, its links as 64-bit numbers, and its tokens (of A, and of B times 2**32).
        self.groups: dict[str, str] = {}
        self.links: dict[str, bytes] = {}
        self.tokens: dict[str, int] = {}

    def ids(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text that stands after a line feed; None if a tokenizer changes it."""
        a = self.a.encode_ordinary(text)
        b = self.b.encode("\n" + text, num_threads=1)[2:]
        same = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == text.encode()
        return (a, b) if same else None

    def learn(self, texts: Iterable[str]) -> None:
        """Align texts, each beginning with the white space before it, and keep the results."""
        words = [x for x in texts if x.removeprefix(" ").isalpha()]
        rest = [x for x in texts if not x.removeprefix(" ").isalpha()]
        # Words are encoded together, with a line feed, a token of its own in both, before each.
        together = self.ids("".join(f"\n{x}" for x in words))
        if together is None:
            words, rest, together = [], words + rest, ([], [])
        feed_a, feed_b = self.ids("\n")
        a, b = (np.array(x, np.int64) for x in together)
        a[a == feed_a[0]], b[b == feed_b[0]] = len(self.a_bytes), len(self.b_bytes)
        a, b = [a], [b]
        for text in rest:
            found = self.ids(text)
            if found is not None:
                words.append(text)
                a.append(np.array([len(self.a_bytes), *found[0]]))
                b.append(np.array([len(self.b_bytes), *found[1]]))
        if words:
            self.align(words, np.concatenate(a), np.concatenate(b))

    def align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Keep the alignment of ``words`` with the ids ``a`` and ``b``, in which a mark stands before every word."""
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        last_a = shared_cuts(ends_a, ends_b)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        # A group is spelled as its tokens of A, then those of B, each with what follows it.
        codes = np.empty(len(a) + len(b), np.int64)
        close_a, close_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        close_a[last_a] = close_b[last_b] = 1
        before_b, upto_a = np.concatenate(([0], last_b[:-1] + 1)), last_a + 1
        codes[np.arange(len(a)) + np.repeat(before_b, np.diff(last_a, prepend=-1))] = 2 * a + close_a
        codes[np.arange(len(b)) + np.repeat(upto_a, np.diff(last_b, prepend=-1))] = 2 * (b + len(self.a_sizes)) + close_b
        spelled = "".join(map(self.spelled.__getitem__, codes.tolist())).split("\n")[1:]
        # Between neighbouring ends of any kind lies what one token of A and one of B share.
        ends = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)]
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = ((a[in_a] << 32) | b[in_b]).tobytes()
        starts = ends_a[a == len(self.a_bytes)]
        n_a, n_b = (np.diff(np.searchsorted(x, starts), append=len(x)) - 1 for x in (ends_a, ends_b))
        places = 8 * np.append(np.searchsorted(ends, starts), len(ends))
        self.groups.update(zip(words, [x[:-1] for x in spelled]))
        self.links.update(zip(words, map(lambda x, y: links[x:y], (places[:-1] + 8).tolist(), places[1:].tolist())))
        self.tokens.update(zip(words, (n_a + (n_b << 32)).tolist()))

    def documents(self, texts: Iterable[str | None]) -> Iterator[tuple]:
        """Columns of ``ALIGNED`` after the id for each text."""
        parts = []
        for text in texts:
            whole = f" {text}" if text else ""
            parts.append([whole] * bool(whole) if self.whole_only or _OTHER_SPACE.search(whole) else _PARTS.findall(whole))
        numbers = defaultdict(count().__next__)
        numbered = np.fromiter(map(numbers.__getitem__, chain.from_iterable(parts)), np.int64)
        words = list(numbers)
        self.learn(numbers.keys() - self.groups.keys())
        spelled, links = ([x.get(w) for w in words] for x in (self.groups, self.links))
        tokens = np.array([self.tokens.get(w, -1) for w in words], np.int64)
        sizes = np.array([len(x or b"") // 8 for x in links], np.int64)
        first = np.cumsum(sizes) - sizes
        links = np.frombuffer(b"".join(filter(None, links)), np.int64)
        end = 0
        for part in parts:
            own, end = numbered[end : end + len(part)], end + len(part)
            counts = tokens[own]
            if not part or counts.min() < 0:  # a tokenizer changes the text
                yield 0, 0, 0, 0, "", [], []
                continue
            n_b, n_a = divmod(int(counts.sum()), 1 << 32)
            groups = ";".join(map(spelled.__getitem__, own.tolist()))
            size = sizes[own]
            n_links = int(size.sum())
            places = np.repeat(first[own] - np.cumsum(size) + size, size) + np.arange(n_links)
            pairs, times = np.unique(links[places], return_counts=True)
            yield n_a, n_b, groups.count(";") + 1, n_links, groups, pairs, times
        many = len(self.groups) > KEPT_WORDS
        for word in list(self.groups) if many else [x for x in words if len(x) > KEPT_LENGTH and x in self.groups]:
            del self.groups[word], self.links[word], self.tokens[word]


_ALIGNERS: dict[int, Aligner] = {}


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a sentence-piece model (B) on every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Returns per row
    the number of tokens, groups and links, ``groups`` (ids as ``a1,a2|b1;a3|b2``), and
    ``pairs`` of ids (``a << 32 | b``) with ``pair_links``, how often they overlap.
    Texts that are null, empty or changed by a tokenizer have no tokens.  Special
    tokens in a text are plain text.  Repeated rows each get their result.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    names = [x.split()[0] for x in ALIGNED.split(", ")]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = hash(models.value)
        aligner = _ALIGNERS.get(own) or _ALIGNERS.setdefault(own, Aligner(*models.value))
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first : first + 200]
                rows = zip(part["doc_id"], aligner.documents(part["text"]))
                yield pd.DataFrame([(key, *found) for key, found in rows], columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_batches(docs).select("doc_id", "text").mapInPandas(align, ALIGNED.format(id=kind))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to each text how usual its links are among all texts: ``n_best`` and ``count_sum``.

    ``aligned`` is a stored table with ``row``, a number of its own for each row.  A pair's
    count is the number of links that hold it anywhere.  ``n_best`` counts the links whose
    pair is the most usual of its B token, ties included; ``count_sum`` adds up the counts.
    """
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_links").alias("n"))))
    counts = saved(links.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    rated = counts.withColumn("b", b).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    (rated,) = bounded_broadcast([rated], BROADCAST_PAIRS, 24 * BROADCAST_PAIRS)
    sums = links.join(rated, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return aligned.drop("pairs", "pair_links").join(sums, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token groups of ``documents`` between a byte-level and a sentence-piece tokenizer, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(read(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = found.withColumn("groups_sha256", digest).withColumn("row", F.monotonically_increasing_id()).drop("groups")
    return rate_links(saved(found, "alignment")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
