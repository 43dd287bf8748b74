"""Runs of repeating words against a search over every period and place."""

import random

from tablewright.llm.repeats import collapse_runs, find_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        k = 0
        while k < len(words) - period:
            start = k
            while k < len(words) - period and words[k] == words[k + period]:
                k += 1
            length = k + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            k += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_text(rng: random.Random) -> list[str]:
    n = rng.choice([0, 1, 5, 6, 7, 8, 30, 90])
    words = [rng.choice("abcde"[: rng.choice([1, 2, 3, 5])]) for _ in range(n)]
    if n and rng.random() < 0.6:
        first, period = rng.randrange(n), 1 + rng.randrange(max(1, n // 4))
        words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
    return words


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [repeating_text(rng) for _ in range(400)]
    rows = [(i, " \n".join(x), "other", i) for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(5)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(texts):
        want = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in got[i].runs] == want
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_a_long_text_of_one_word_is_one_run(spark):
    docs = spark.createDataFrame([(1, "no " * 50_000), (1, "no " * 50_000), (None, None), (2, "")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert got == [(0, [], ""), (1, [(0, 50_000, 1)], "no"), (1, [(0, 50_000, 1)], "no"), (2, [], "")]


def test_no_texts(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_nested_runs_are_all_found():
    import numpy as np

    # Five times "a a a a a a b": the whole has period 7, and each row of "a" is a run of its own.
    words = np.array([99, *([1] * 6 + [2]) * 5, 98])
    assert find_runs(words, np.array([35])).tolist() == [
        [1, 7, 1], [1, 36, 7], [8, 14, 1], [15, 21, 1], [22, 28, 1], [29, 35, 1]]
