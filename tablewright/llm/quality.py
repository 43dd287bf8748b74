"""Quality rules on documents, with line frequencies counted across a host's documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import read, saved
from tablewright.operators.relational import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, bounded_broadcast

SPACE = r"\x20\x09-\x0D"
#: Words of the window that counts as a repeat within a text.
WINDOW = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words lying in a run of ``WINDOW`` words that occurs at least twice in the text."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def places(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        return _with(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["run"] == x["run"]) | (F.get(s, i + 1)["run"] == x["run"])),
            lambda x: x["at"],
        )))

    def counted(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(_with(places(runs), covered))

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    found = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _with(runs(h), counted))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0)).cast("long")


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case without digits and punctuation.

    Lines without letters are hashed as they are, so rows of numbers differ.
    """
    return F.xxhash64(F.when(line.rlike(r"\p{L}"), F.regexp_replace(F.lower(line), r"[\P{L}]+", " ")).otherwise(line))


def whole_texts(docs: DataFrame) -> DataFrame:
    """Every document with its host, its text, null being empty, and a hash of that text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.col("source").alias("host"), text.alias("text"), F.xxhash64(text).alias("content"))


def lines_with_words() -> Column:
    return F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))


def measure(texts: DataFrame) -> DataFrame:
    """Word, symbol, line and repeat counts of every text."""
    words = F.regexp_extract_all("text", F.lit(f"[^{SPACE}]+"), F.lit(0))
    return texts.withColumns({"words": words, "lines": lines_with_words()}).select(
        *texts.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def _fits(removed: DataFrame) -> bool:
    """Whether the lines taken out of texts are few enough to be sent to every task."""
    rows, lines = removed.select(F.count(F.lit(1)), F.coalesce(F.sum(F.size("removed")), F.lit(0))).first()
    return rows <= BROADCAST_MAX_ROWS and 8 * lines + 64 * rows <= BROADCAST_MAX_BYTES


def judge(docs: DataFrame, line_limit: int = 100, kept_share: float = 0.3, least_words: int = 20, repeat_percent: int = 30) -> DataFrame:
    """Take lines found all over a host out of its texts, and reject documents that repeat themselves or lose most of their words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, the host; null is a host
    of its own.  A line found in more than ``line_limit`` different texts of a
    host is removed from all of them; copies of one text count once.  A document is kept
    if it has at least ``least_words`` words, at most ``repeat_percent`` percent
    of them in repeated runs, and more than ``kept_share`` of its words are left
    after the removal.

    Returns one row per input row: ``doc_id``, the counts, which describe the
    whole text, ``base_failed``, ``kept``, ``n_removed_words`` and ``text``, what is left of the text.
    Null texts become empty and, like empty ones, fail for want of words; an empty table gives no rows.
    """
    texts = whole_texts(docs)
    # Texts are long: only hashes of their lines are stored and shuffled.
    hashes = F.array_distinct(F.transform(lines_with_words(), line_hash))
    lines = saved(texts.select("host", "content", F.explode(hashes).alias("line")).distinct(), "lines")
    common = lines.groupBy("host", "line").count().where(F.col("count") > line_limit)
    common = saved(common.select(F.col("host").alias("h"), F.col("line").alias("l")), "common-lines")
    # Common lines are hot keys: a small table of them goes to the rows instead of the rows to the keys.
    [common] = bounded_broadcast([common])
    met = lines.join(common, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("l")))
    removed = met.groupBy(F.col("host").alias("h"), F.col("content").alias("c")).agg(F.collect_list("line").alias("removed"))
    removed = saved(removed, "removed-lines")
    if _fits(removed):
        removed = F.broadcast(removed)

    stays = F.filter(F.split("text", "\n"), lambda x: ~(x.rlike(f"[^{SPACE}]") & F.array_contains("removed", line_hash(x))))
    left = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    words_left = F.when(F.col("removed").isNull(), F.col("n_words")).otherwise(F.regexp_count("left", F.lit(f"[^{SPACE}]+")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    facts = measure(texts).join(removed, F.col("host").eqNullSafe(F.col("h")) & (F.col("content") == F.col("c")), "left")
    rest = facts.withColumn("left", left).withColumn("words_left", words_left.cast("long"))
    return rest.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("words_left") > kept_share * F.col("n_words"))).alias("kept"),
        (F.col("n_words") - F.col("words_left")).alias("n_removed_words"), F.col("left").alias("text"),
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, verdict and text without common lines for every row of ``documents``."""
    return judge(read(spark, root, "documents"))
