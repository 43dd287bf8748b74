"""Training-data operators against brute-force versions, on small rows and on the sample tables.

All texts, addresses, numbers and keys here are made up for the tests.
"""

import collections
import itertools
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from tablewright.llm import embeddings, language, licenses, mixing, packing, privacy, quality, sharding, shingle_join, toxicity
from tablewright.llm.components import components
from tablewright.llm.storage import read, saved

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, size int, row string, score double"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdeilnorst"), draw.integers(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, repeated, null, empty and long texts; some columns clash with names that operators add."""
    rows = [(i, prose(i, 40 + i), "en", f"s{i % 3}") for i in range(30)]
    rows += [(30, None, None, None), (31, "", "en", "s0"), (32, "  \n ", None, "s1"), (33, prose(1, 41), "en", None)]
    rows += [(34, prose(34, 9000), "en", "s2"), (5, prose(5, 45), "en", "s2")]
    return spark.createDataFrame([(*r, 7, "x", 0.5) for r in rows], DOCS).cache()


def test_sequences_are_full_gapless_and_hold_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    packed = packing.pack_documents(docs, TOKENIZER, 256).toPandas()
    texts = collections.Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, packing.END_ID]
        for start in range(0, len(ids), 256):
            texts[row["doc_id"], start, np.array(ids[start : start + 256], "<u4").tobytes()] += 1
    assert collections.Counter(zip(packed["doc_id"], packed["start"], map(bytes, packed["tokens"]), strict=True)) == texts
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()][:-1] and own["length"].sum() <= 256
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 256 * 1.05 + 1


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_takes_the_tightest_open_sequence(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 300)
    sequence, offset = packing.best_fit(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [r for r in room if r >= lengths[i]]
        if fitting:
            assert 100 - offset[i] == min(fitting)
            room.remove(min(fitting))
        else:
            assert offset[i] == 0
        room.append(100 - offset[i] - lengths[i])
    assert len(set(sequence)) == len(room)


@pytest.mark.parametrize("text", [
    "Àé, ½ x_. 中文, 日本., ñandú. Straße, don't he's", "İx I'm", "éa H̱", "a\x1cb\x85c\xa0d", "ΑΣ. ΣΑΣ", "A<|endoftext|>b <|X", "x,, y., z .", "",
])
def test_word_by_word_ids_equal_those_of_whole_texts(text):
    encoder = packing.WordEncoder(open(TOKENIZER, encoding="utf-8").read())
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == np.array(whole, "<u4").tobytes() == encoder.encode(text)


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert mixing.share_targets([100, 10, 100], [1, 2, 3], 3) == pytest.approx([45, 30, 135])
    assert mixing.share_targets([0, 5], [1, 1], 3) == pytest.approx([0, 5])
    assert mixing.share_targets([], [], 3) == []


def test_mixed_documents_are_counted_in_the_stored_mix(spark, docs, tmp_path, monkeypatch):
    docs.select("doc_id", "text", "source").union(docs.select("doc_id", "text", "source").limit(2)).write.parquet(f"{tmp_path}/documents.parquet")
    stored = {}
    monkeypatch.setattr(mixing, "saved", lambda df, name: stored.setdefault(name, saved(df, name)))
    got = mixing.mixed_documents(spark, str(tmp_path)).toPandas()
    planned = mixing.plan_mix(read(spark, str(tmp_path), "documents")).toPandas()
    assert sorted(got["taken"]) == sorted(planned["size"] * planned["copies"]) and len(got) == docs.count() + 2
    mix, place = stored["mix"].toPandas(), {}
    for row in planned.itertuples():
        place.setdefault(row.text, set()).update(row.positions)
    assert len(mix) == planned["copies"].sum()
    assert mix["text"].dropna().map(lambda x: len(WORD.findall(x))).sum() == got["taken"].sum()
    first = mix.drop_duplicates("text")["text"].map(lambda x: min(place[x]))
    assert first.is_monotonic_increasing


def test_mix_meets_targets_and_orders_by_position(docs):
    planned = mixing.plan_mix(docs)
    rows = planned.toPandas()
    assert rows.equals(mixing.plan_mix(docs).toPandas())
    sizes = [len(WORD.findall(x or "")) for x in rows["text"]]
    assert rows["size"].tolist() == sizes and rows["copies"].between(0, 3).all() and set(docs.columns) <= set(rows.columns)
    assert (rows["positions"].map(len) == rows["copies"]).all()
    places = np.concatenate(rows["positions"].tolist())
    assert ((places >= 0) & (places <= 1)).all()
    for _, own in rows.fillna({"source": "?"}).groupby("source"):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]) <= own["size"].max() / 2 + 1
    ordered = mixing.training_order(planned).toPandas()
    assert len(ordered) == rows["copies"].sum()
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_weights_that_change_shift_documents_in_time(spark):
    docs = spark.createDataFrame([(i, "one two three", s) for i in range(600) for s in "abc"], "doc_id long, text string, source string")
    planned = mixing.plan_mix(docs).toPandas()
    mean = {s: np.concatenate(own["positions"].tolist()).mean() for s, own in planned.groupby("source")}
    assert mean["c"] < mean["a"] < mean["b"] and mean["a"] == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("copies", [0, 900])
def test_shards_have_equal_bytes_and_gapless_slots(spark, docs, copies):
    many = spark.createDataFrame([(1000 + i, "same text" if i < copies else prose(i, 12), "en", "s") for i in range(1500)], "doc_id long, text string, lang string, source string")
    rows = sharding.shard_documents(many, 7).toPandas()
    share = rows.groupby("shard")["size"].sum()
    assert len(share) == 7 and share.max() < 1.08 * share.mean() and share.min() > 0.92 * share.mean()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    odd = sharding.shard_documents(docs, 3)
    assert odd.count() == docs.count() and odd.select("size").distinct().count() > 1
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0 and {r["shard"] for r in sharding.shard_documents(docs, 1).collect()} == {0}


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_counts_equal_plain_ones(spark, docs):
    part = prose(7, 12)
    texts = [f"{part} x {part}", f"{part}\n{part}\n\n \n{part}", "a " * 30, "a b c d e f g h", "#a *b\x0b<c>\r\n#a *b\x0b<c>\r\n", None, ""]
    rows = docs.select("doc_id", "text", "source").union(spark.createDataFrame([(100 + i, x, "h") for i, x in enumerate(texts)], "doc_id long, text string, source string"))
    got = collections.Counter(tuple(r)[:6] for r in quality.judge(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    assert got == collections.Counter((r["doc_id"], *counted(r["text"])) for r in rows.collect())


def test_documents_made_of_common_lines_go_and_copies_count_once(spark):
    common = prose(1, 25)
    rows = [(i, f"{common}\n{prose(100 + i, 3)}", "host") for i in range(8)] + [(20, f"{common}\n{prose(50, 90)}", "host")]
    rows += [(30 + i, prose(60, 30), "host") for i in range(9)] + [(40, common, None), (41, common, "other")]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), line_limit=5).collect()}
    assert {i for i, k in kept.items() if not k} == set(range(8))


@pytest.mark.parametrize("broadcast", [True, False])
def test_common_lines_leave_the_texts(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(quality, "bounded_broadcast", list)
    common = ["Share this PAGE now!", "Copyright 2019 by us", "=== 1 ==="]
    texts = [f"{common[0]}\n{prose(i, 30)}\n\n{common[1].replace('2019', str(2000 + i))}\n {prose(90 + i, 5)}\n{common[2]}\n{common[0]}" for i in range(12)]
    rows = [(i, x, "a") for i, x in enumerate(texts)] + [(50 + i, x, None) for i, x in enumerate(texts[:7])] + [(70, texts[0], "b"), (71, None, "a"), (72, "", "a")]

    def norm(line: str) -> str:
        return re.sub(r"[\W\d_]+", " ", line.lower()) if re.search(r"[^\W\d_]", line) else line

    seen = collections.defaultdict(set)
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            seen[host, norm(line)].add(text)
    want = {i: "\n".join(x for x in (text or "").split("\n") if not WORD.search(x) or len(seen[host, norm(x)]) <= 6) for i, text, host in rows}
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), line_limit=6).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want and want[0] != texts[0] and want[50] != texts[0] and want[70] == texts[0]
    assert all(r["n_removed_words"] == r["n_words"] - len(WORD.findall(r["text"])) for r in got)


def test_only_hashes_of_lines_are_stored_to_judge_texts(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 7, f"Share this page\n{prose(i, 30)}", f"h{i % 2}") for i in range(20)], "doc_id long, text string, source string")
    stored = []
    monkeypatch.setattr(quality, "saved", lambda df, name: stored.append(set(df.columns)) or saved(df, name))
    few = collections.Counter(map(tuple, quality.judge(rows, line_limit=5).collect()))
    assert stored and not any("text" in columns for columns in stored)
    monkeypatch.setattr(quality, "BROADCAST_MAX_ROWS", 0)
    assert collections.Counter(map(tuple, quality.judge(rows, line_limit=5).collect())) == few
    assert all(x[8] == 3 for x in few)


def test_different_rows_of_numbers_are_no_common_line(spark):
    rows = [(i, "\n".join(f"{i} {j} {i * j + 7}" for j in range(12)), "host") for i in range(9)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), line_limit=5).collect()
    assert all(r["kept"] and r["n_removed_words"] == 0 for r in judged)


def test_languages_are_told_on_held_out_rows(spark, root):
    rows = language.document_languages(spark, root).join(read(spark, root, "documents").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.97 and rows["score"].between(0, 1).all()


def test_texts_without_letters_have_no_language(spark, docs):
    model = language.train(docs)
    told = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(told[i]["lang_pred"] == "und" and told[i]["score"] == 0 for i in (30, 31, 32)) and told[34]["lang_pred"] == "en"
    assert told[0]["size"] == 7
    assert {r["lang_pred"] for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(3)

    def vector(size: int) -> tuple[np.ndarray, np.ndarray]:
        return np.sort(draw.choice(40, size, replace=False)), draw.uniform(0.5, 3, size)

    examples = [(vector(draw.integers(0, 7)), int(draw.integers(2)), str(i)) for i in range(900)]
    index = toxicity.ExampleIndex(examples)
    plain = np.zeros((900, 40))
    for i, ((terms, weights), _, _) in enumerate(examples):
        plain[i, terms] = weights
    plain /= np.maximum(np.linalg.norm(plain, axis=1), 1e-9)[:, None]
    for size in (1, 1, 2, 4, 6, 12):
        terms, weights = vector(size)
        best = np.sort(plain[:, terms] @ weights / np.linalg.norm(weights))[::-1][: toxicity.NEAREST]
        assert index.nearest((terms, weights))[1] == pytest.approx(best)
    assert len(index.nearest((np.zeros(0, np.int64), np.zeros(0)))[0]) == 0


def test_votes_become_observed_shares():
    votes, toxic = [0.1] * 50 + [0.4] * 20 + [0.6] * 20, [0] * 45 + [1] * 5 + [0] * 10 + [1] * 10 + [0] * 12 + [1] * 8
    points, shares = toxicity.calibrate(votes, toxic)
    assert np.interp([0.1, 0.5], points, shares) == pytest.approx([5 / 51, 18 / 40], abs=0.005) and (np.diff(shares) >= 0).all() and (np.diff(points) > 0).all()
    assert np.interp([0, 0.3, 1], *toxicity.calibrate([], [])) == pytest.approx([0, 0.3, 1])


def test_toxic_texts_score_high(spark):
    rows = [(i, prose(i, 60) + (" vilewordy nastiness" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(1, "such Nastiness!", 1.0), (2, prose(999, 50), 2.0), (3, None, 3.0), (4, "", 4.0)], "doc_id long, text string, score double")
    got = {r["doc_id"]: r for r in toxicity.rate(odd, toxicity.learn(labelled)).collect()}
    assert got[1]["score"] > 0.6 and len(got[1]["evidence"]) == 3 and max(got[i]["score"] for i in (2, 3, 4)) < 0.3
    assert all(r["score"] < 0.3 for r in toxicity.rate(odd, toxicity.learn(labelled.limit(0))).collect())


def test_short_and_rare_words_tell_and_are_weighed_by_count(spark):
    rows = [(i, prose(i, 60) + (" ugh" if i % 10 == 0 else ""), int(i % 10 == 0)) for i in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.score("well ugh")[0] > 0.6 > 0.3 > model.score("well well")[0]
    terms, weights = model.vocabulary({"ugh": 8})
    assert len(terms) == 1 and weights[0] == pytest.approx(model.vocabulary({"ugh": 1})[1][0] * (1 + np.log(8)))


def test_components_join_chains_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(200, 201), (201, 202), (202, 200), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).toPandas()
    groups = {frozenset(own) for _, own in found.groupby("component")["node"]}
    assert groups == {frozenset(range(61)), frozenset(range(100, 150)), frozenset({200, 201, 202})}


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.05 * draw.standard_normal(16)).tolist(), i % 2) for i in range(500)]
    rows += [(500, rows[3][1], 1), (501, rows[3][1], None), (502, None, 1), (503, [0.0] * 16, 1), (504, [float("nan")] * 16, 1), (505, [1.0, None], 1), (506, [], 0), (507, rows[4][1][:5], 0)]
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id")
    good = [r for r in rows if r[0] < 501]
    unit = np.array([r[1] for r in good]) / np.linalg.norm([r[1] for r in good], axis=1)[:, None]
    label = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert got["n_links"].loc[[r[0] for r in good]].tolist() == (near.sum(axis=1) - 1).tolist()
    assert got["component_id"].loc[:500].tolist() == [int(np.flatnonzero(x)[0]) for x in near]
    assert got.loc[501:, "n_links"].eq(0).all() and got.loc[501:, "kept"].all()


def test_near_copies_form_groups_and_others_stay(spark, docs):
    base = prose(77, 200).split()
    rows = [(1000 + i, " ".join([*base[: 3 * i], "changed", *base[3 * i + 1 :]])) for i in range(60)]
    rows += [(2000, " ".join(base)), (2001, " ".join(base)), (3000, "two words"), (3001, "two words"), (3002, "two  wordz")]
    all_rows = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = shingle_join.similar_texts(all_rows).toPandas()
    group = dict(zip(got["doc_id"], got["group_id"], strict=True))
    assert len(got) == all_rows.count() and {group[i] for i, _ in rows[:62]} == {1000}
    assert group[3001] == 3000 and group[3002] == 3002 and group[33] == 1
    assert all(group[i] == i for i in range(33)) and got.set_index("doc_id")["n_links"].loc[[30, 31, 32]].eq(0).all()
    assert shingle_join.similar_texts(docs.limit(0)).count() == 0


def similar_pairs(texts: list[str]) -> np.ndarray:
    runs = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    return np.array([[a is not b and len(a & b) / len(a | b) >= 0.8 for b in runs] for a in runs])


def edited(base: list[str], seed: int, edits: int) -> str:
    """The text with some words replaced."""
    draw, words = np.random.default_rng(seed), list(base)
    for i in draw.choice(len(words), edits, replace=False):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("block", [512, 20])
def test_links_of_near_copies_are_counted_in_full(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    texts = [edited(prose(500, 300).split(), i, 1 + i % 5) for i in range(70)]
    near = similar_pairs(texts)
    rows = [*enumerate(texts), (100, texts[0])]
    got = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")
    assert 0 < near.sum() < 70 * 69
    assert got["n_links"].loc[:69].tolist() == (near.sum(axis=1) + near[:, 0] + (np.arange(70) == 0)).tolist()


def test_groups_near_the_threshold_hold_together(spark):
    texts = []
    for i in range(400):
        base = prose(3000 + i, 300).split()
        texts.append([edited(base, 3 * i + j, 3 + (j > 0)) for j in range(3)])
    rows = [(3 * i + j, x) for i, own in enumerate(texts) for j, x in enumerate(own)]
    got = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")["group_id"]
    split = 0
    for i, own in enumerate(texts):
        a, b = np.nonzero(similar_pairs(own))
        split += sum(got[3 * i + x] != got[3 * i + y] for x, y in zip(a, b, strict=True)) > 0
    # A pair right at the threshold may be missed once in a hundred times.
    assert split <= len(texts) / 100


def test_a_long_run_is_joined_whole():
    size, draw = 5000, np.random.default_rng(4)
    rows = pd.DataFrame({"tree": 3, "path": [b"p" * 12 + i.to_bytes(4, "big") for i in range(size)], "node": np.arange(size)})
    # Only the first and the last text are alike; the others share no more than the prefix.
    drawn = draw.integers(0, 256, (size, 128), dtype=np.uint8)
    drawn[-1] = drawn[0]
    rows["bytes"] = [x.tobytes() for x in drawn]
    for cuts in ([0, size], [0, 700, 1900, 4999, size]):
        frames = [rows.iloc[a:b].reset_index(drop=True) for a, b in itertools.pairwise(cuts)]
        found = pd.concat([*shingle_join._walk(6, 0.68)(iter(frames[:2])), *shingle_join._walk(6, 0.68)(iter(frames[2:]))])
        linked = collections.defaultdict(set)
        for a, *ends in found.itertuples(index=False):
            for b in filter(lambda x: x is not None, ends):
                linked[a].add(b)
                linked[b].add(a)
        seen, ahead = {0}, [0]
        while ahead:
            new = linked[ahead.pop()] - seen
            seen |= new
            ahead.extend(new)
        assert size - 1 in seen


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


@pytest.mark.parametrize("text", [
    "a@b.c@d.ef x@y z.w@v-u.example.com, @q.r", "a@b@c.de @@x@y.z", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.0004", "4539 1488 0343 6467 and 4539-1488-0343-6468",
    "+1 (212) 555-0100 +12 +1-- 2 +123456789012345678", "٣٤.1.2.3.4", "", "1" * 3000 + "@x.y",
])
def test_well_formed_data_is_what_the_patterns_match(text):
    def passes(kind: int, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0
        return [True, all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in match.split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15][kind]

    want = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if passes(k, m.group()))
    assert privacy.well_formed(text) == want


def test_secrets_are_learnt_and_removed(spark, docs):
    draw = np.random.default_rng(1)
    def key(size: int) -> str:
        return "".join(draw.choice(list("0123456789abcdef"), size))

    texts = [f"see password={key(18)}1a for" for _ in range(20)] + [f'token = "{key(38)}1a" x' for _ in range(20)]
    texts += [f"on chapter-{i}-continued and version-number-{i}" for i in range(40)] + ["mail me@home.example.com or +1 (212) 555-0100"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, x) for i, x in enumerate(texts)], "doc_id long, text string"))
    clean = {r["doc_id"]: r["text"] for r in privacy.redact(rows, privacy.learn_secrets(rows)).collect()}
    assert clean[100] == "see password=<secret> for" and clean[120] == 'token = "<secret>" x'
    assert clean[150] == texts[50] and clean[180] == "mail <email> or <phone>" and clean[30] is None and clean[0] == prose(0, 40)
    assert privacy.learn_secrets(docs) is None and privacy.find_private(docs, None).count() == docs.count()


def test_short_passwords_are_found_by_their_names():
    # Made up for the test.
    texts = {"my password: hunter2 ok": "hunter2", "pwd=S3cret!x": "S3cret!x", 'password = "correct horse"': "correct horse", "see ?token=ab12&page=3": "ab12", "no password here": None}
    seen = collections.Counter((*v, *f) for x in texts for _, _, v, f in privacy.candidates(x, []))
    rows, counts = np.array(list(seen)), np.array(list(seen.values()), dtype=float)
    weights = privacy.fit_classifier(rows[:, privacy.RULES :], privacy.reliabilities(rows[:, : privacy.RULES], counts), counts)
    assert {x: next((x[a:b] for a, _, b in privacy.all_spans(x, weights)), None) for x in texts} == texts


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [
        ("r/LICENSE", "Released under the MIT License."), ("r/a/x.py", "print()"), ("r/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        ("r/b/c/d.py", None), ("r/b/e.py", "This work is licensed under the GNU General Public License, version 3.\ncode"), ("s/x", "a driver's licence"), (None, None), ("top", ""),
    ]
    got = {r["path"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "r/LICENSE": ("MIT", "own"), "r/a/x.py": ("MIT", "folder"), "r/b/COPYING.txt": ("Apache-2.0", "own"), "r/b/c/d.py": ("Apache-2.0", "folder"),
        "r/b/e.py": ("GPL-3.0", "own"), "s/x": (None, None), None: (None, None), "top": (None, None),
    }


@pytest.mark.parametrize(("text", "name"), [
    ('<p>Licensed under <a href="https://creativecommons.org/licenses/by/4.0/">CC BY 4.0</a></p>', "CC-BY-4.0"),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("# Licensed under the Apache\n# License, Version 2.0\nimport os", "Apache-2.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "LGPL-3.0"), ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991", "GPL-2.0"),
    ("All photographs here are licensed under CC&nbsp;BY-NC&nbsp;4.0 unless their captions say otherwise", "CC-BY-NC-4.0"),
    ("Drivers need a licence for heavy goods vehicles", None),
])
def test_statements_name_their_licence(text, name):
    assert licenses.stated_license(text, licenses.Templates(licenses.TEMPLATES), 0.5)[1] == name
