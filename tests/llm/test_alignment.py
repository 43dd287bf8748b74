"""Token groups and links against comparisons of every pair of tokens."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.alignment import Aligner, align_tokenizers, rate_links, shared_cuts
from tablewright.llm.storage import saved

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

BITS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "a", "word", "'s", "don't", "123", "é", "é", "漢字", "😀", "▁", "　", "<|endoftext|>",
        "</s>", "<0x41>", ";", "\x00", "ﬁ", "½", "²", "...", ",", ". ", " the", "Straße"]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(A_PATH)
    a.encode_special_tokens = True
    with open(A_PATH, encoding="utf-8") as f, open(B_PATH, "rb") as g:
        return a, SentencePieceProcessor(model_file=B_PATH), Aligner(f.read(), g.read())


def plain_alignment(text, a, b, tables):
    """(tokens of A and B, groups, links as pairs of ids) of a text encoded whole."""
    if not text:
        return 0, 0, "", []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    tokens = [tables.a_bytes[x] for x in ids_a], [tables.b_bytes[x] for x in ids_b]
    if any(b"".join(x) != (" " + text).encode() for x in tokens):
        return 0, 0, "", []
    ends_a, ends_b = (list(accumulate(map(len, x))) for x in tokens)
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        p, q = ends_a.index(cut) + 1, ends_b.index(cut) + 1
        groups.append(",".join(map(str, ids_a[i:p])) + "|" + ",".join(map(str, ids_b[j:q])))
        i, j = p, q
    links = [(x, y) for i, x in enumerate(ids_a) for j, y in enumerate(ids_b)
             if max(ends_a[i] - len(tokens[0][i]), ends_b[j] - len(tokens[1][j])) < min(ends_a[i], ends_b[j])]
    return len(ids_a), len(ids_b), ";".join(groups), links


def test_alignment_equals_a_plain_one(spark, tokenizers):
    rng = random.Random(7)
    texts = [None, "", "One word, another word. And\nmore words", *("".join(rng.choice(BITS) for _ in range(rng.randint(1, 14))) for _ in range(1500))]
    rows = [(i, x, 1, "other") for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, pairs string").repartition(4)
    found = align_tokenizers(docs, A_PATH, B_PATH).withColumn("row", F.monotonically_increasing_id())
    found = saved(found, "tests-alignment")
    got = {r.doc_id: r for r in found.collect()}
    want = {i: plain_alignment(x, *tokenizers) for i, x in enumerate(texts)}
    counts = Counter(pair for x in want.values() for pair in x[3])
    most = Counter()
    for (x, y), n in counts.items():
        most[y] = max(most[y], n)
    rated = {r.doc_id: r for r in rate_links(found).collect()}
    assert len(got) == len(rated) == len(texts)
    for i, (n_a, n_b, groups, links) in want.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), texts[i]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert Counter(dict(zip(r.pairs, r.pair_links))) == Counter(x << 32 | y for x, y in links)
        assert rated[i].count_sum == sum(counts[x] for x in links)
        assert rated[i].n_best == sum(counts[x] == most[x[1]] for x in links)


def test_shared_cuts_of_any_lists():
    rng = np.random.default_rng(3)
    for _ in range(300):
        end = int(rng.integers(1, 60))
        a, b = (np.unique(np.append(rng.integers(1, end + 1, rng.integers(0, 40)), end)) for _ in range(2))
        assert a[shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert align_tokenizers(empty, A_PATH, B_PATH).collect() == []
