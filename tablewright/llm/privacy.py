"""Finding personal data and secrets in texts.

Well-formed e-mail addresses, IP addresses, card and phone numbers are found by
rule.  Secrets such as keys and passwords have no one form: several weak rules
vote on every candidate, expectation-maximisation estimates how reliable each
rule is, and a classifier trained on the resulting odds decides.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import read, text_batches

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

#: A run of key characters with a digit that may be a secret.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}+")
#: Forms of keys that services issue, and plain hexadecimal keys.
_FORMAT = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[a-z]_[A-Za-z0-9]{36}|[0-9a-f]{16,}|eyJ[A-Za-z0-9_-]+")
#: First letters of issued keys.
PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk_", "sk-", "xox", "eyJ", "AIza")
#: Names that secrets are assigned to.
NAMES = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api_?key|access_?key|credential)s?\W{1,5}\Z")
#: Any value assigned to such a name, however short: in quotes, or up to a space or the next part of a query.
_NAMED = re.compile(
    r"(?i)(?:password|passwd|pwd|secret|token|api_?key|access_?key|credential)s?[\"']?\s{0,2}[=:]\s{0,2}"
    r"(?:\"(?P<double>[^\"\n]+)\"|'(?P<single>[^'\n]+)'|(?P<plain>(?:(?!&\w+=)[^\s\"'<>])*(?!&\w+=)[^\s\"'<>.,;:)]))")
#: One of these stands in every such name.
_NAME_PARTS = ("passw", "pwd", "secret", "token", "key", "credential")
_ASSIGNED = re.compile(r"[=:]\s?[\"']?\Z")
_CHANGE = re.compile(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")
RULES = 5


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each ``@`` is looked at once, however long the runs around it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))


def well_formed(text: str) -> list[Span]:
    """Spans (start, kind, end) of addresses and numbers, by start, then kind."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = "".join(_DIGITS.findall(m.group()))
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def candidates(text: str, spans: list[Span]) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """Possible secrets outside ``spans``: start, end, votes of the rules and features.

    A vote is 1 for, 0 against and 2 for no opinion.  Features are numbers of
    classes: length, changes between letters and digits, letter case, share of
    digits, and whether it is assigned to something, or to a secret's name.
    """
    lower = text.lower()
    named = [m.span(m.lastgroup) for m in _NAMED.finditer(text)] if any(x in lower for x in _NAME_PARTS) else []
    runs = [m.span() for m in _CANDIDATE.finditer(text) if not m.group().isdecimal()]
    if named:
        runs = [(a, b) for a, b in runs if not any(c < b and a < d for c, d in named)]
    for start, end in sorted([*named, *runs]):
        word = text[start:end]
        if any(a < end and start < b for a, _, b in spans):
            continue
        before = text[max(0, start - 24) : start]
        changes, digits = len(_CHANGE.findall(word)) / len(word), sum(x.isdecimal() for x in word) / len(word)
        assigned = bool(_ASSIGNED.search(before))
        votes = (
            1 if _FORMAT.fullmatch(word) else 2,
            1 if word.startswith(PREFIXES) or NAMES.search(before) else 2,
            1 if assigned else 2,
            1 if changes >= 0.2 else 0,
            0 if re.search("[a-z]{7}|[A-Z]{9}|^[0-9-]+$", word) else 2,
        )
        case = word.islower() + 2 * word.isupper()
        yield start, end, votes, (min(len(word) // 8, 5), min(int(changes * 10), 5), case, int(digits * 4), 2 if (start, end) in named else int(assigned))


def reliabilities(votes: np.ndarray, counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Chance that each row of votes marks a secret, by expectation-maximisation over rules taken as independent."""
    for_it, against = (votes == 1).sum(axis=1), (votes == 0).sum(axis=1)
    odds = (for_it + 0.5) / (for_it + against + 1)
    for _ in range(turns):
        share = np.stack((1 - odds, odds)) * counts
        log = np.log(share.sum(axis=1) + 1)[:, None] + np.zeros(len(votes))
        for rule in range(votes.shape[1]):
            # Each answer starts with a pseudo-count that trusts the rule a little.
            seen = np.array([[2.0, 1.0, 2.0], [1.0, 2.0, 2.0]])
            for answer in range(3):
                seen[:, answer] += share[:, votes[:, rule] == answer].sum(axis=1)
            log += np.log(seen / seen.sum(axis=1, keepdims=True))[:, votes[:, rule]]
        odds = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return odds


def _columns(features: np.ndarray) -> np.ndarray:
    """Indicator columns of the feature classes, and a constant."""
    classes = [(features[:, i, None] == np.arange(6)).astype(float) for i in range(features.shape[1])]
    return np.concatenate([*classes, np.ones((len(features), 1))], axis=1)


def fit_classifier(features: np.ndarray, odds: np.ndarray, counts: np.ndarray, turns: int = 500) -> np.ndarray:
    """Logistic regression on the estimated odds, by gradient descent with a small penalty."""
    columns, weights = _columns(features), np.zeros(6 * features.shape[1] + 1)
    share = counts / counts.sum()
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-columns @ weights))
        weights -= 2.0 * (columns.T @ (share * (guess - odds)) + 1e-4 * weights)
    return weights


def learn_secrets(docs: DataFrame) -> np.ndarray | None:
    """Train the classifier of secrets on all candidates in ``docs``; None if there are none.

    Only counts per combination of votes and feature classes leave the executors.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[*v, *f] for text in batch["text"].dropna() for _, _, v, f in candidates(text, well_formed(text))]
            if found:
                yield pd.DataFrame({"seen": found})

    seen = text_batches(docs).select("text").mapInPandas(count, "seen array<int>").groupBy("seen").count().orderBy("seen").collect()
    if not seen:
        return None
    rows, counts = np.array([r["seen"] for r in seen]), np.array([r["count"] for r in seen], dtype=float)
    return fit_classifier(rows[:, RULES:], reliabilities(rows[:, :RULES], counts), counts)


def all_spans(text: str, weights: np.ndarray | None) -> list[Span]:
    """Well-formed spans and the candidates that the classifier takes for secrets."""
    spans = well_formed(text)
    if weights is not None:
        found = [(a, b, f) for a, b, _, f in candidates(text, spans)]
        if found:
            chosen = _columns(np.array([x[2] for x in found])) @ weights > 0
            spans = sorted([*spans, *((a, 4, b) for (a, b, _), yes in zip(found, chosen, strict=True) if yes)])
    return spans


def find_private(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Add ``private``: the spans of personal data in the text, by start, then kind.

    A span has ``kind``, ``start`` and ``end`` in characters, the end exclusive.
    Whole texts are read; null and empty ones have no spans.  A column of that
    name is replaced.
    """

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(x or "", weights)] for x in texts], dtype=object)

    return text_batches(docs).withColumn("private", find("text"))


def redact(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets, like ``<email>``.

    Overlapping spans are replaced together, by the first one's kind.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, end = [], 0
            for start, kind, stop in all_spans(text, weights) if text else ():
                if start >= end:
                    parts += [text[end:start], f"<{KINDS[kind]}>"]
                end = max(end, stop)
            out.append("".join([*parts, text[end:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return text_batches(docs).withColumn("text", clean("text"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts of the well-formed kinds, a digest of them, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = find_private(docs, learn_secrets(docs)).select("doc_id", "private")

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("private", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base, counts = F.filter("private", lambda x: x["kind"] != "secret"), map(count, KINDS[:4])
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("private")).alias("spans"))
