"""From raw documents to packed training sequences.

``run`` sends the ``documents`` table through the stages in ``STAGES``.  Every
stage reads the whole result of the one before it, stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.language import UNKNOWN, identify, train
from tablewright.llm.mixing import plan_mix, training_order
from tablewright.llm.packing import pack_documents
from tablewright.llm.privacy import learn_secrets, redact
from tablewright.llm.shingle_join import similar_texts
from tablewright.llm.storage import read, saved
from tablewright.operators.relational import bounded_broadcast


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language; null texts and texts without letters go.

    ``lang`` becomes the predicted language.  If no document says its language,
    none can be told and all with a text stay as they are.
    """
    model = train(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = identify(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return told.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest ``doc_id``."""
    groups = saved(similar_texts(docs), "groups")
    # Rows that repeat a kept document's id are equal copies or other texts; one per text stays.
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    gone = groups.where("not kept").select("doc_id").distinct()
    repeated, gone = bounded_broadcast([repeated, gone])
    rest = docs.join(gone, "doc_id", "left_anti")
    if repeated.isEmpty():
        return rest.select(*docs.columns)
    single = rest.join(repeated, "doc_id", "left_anti")
    return single.unionByName(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kinds."""
    clean = redact(docs, learn_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in order of training."""
    return training_order(plan_mix(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("private data removal", without_private_data),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences made from all of ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
