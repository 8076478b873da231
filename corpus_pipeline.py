"""Turn a table of documents into packed training sequences.

``run`` applies the stages in order.  Each works on all that the stage before
kept, as written to Parquet in the session's shared folder.  All but the last
return documents with their original columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.decontamination import without_contaminated
from kopek.llm.packing import pack_documents
from kopek.llm.secret_scan import redact_secrets
from kopek.llm.simhash import without_near_duplicates
from kopek.operators.storage import new_folder
from kopek.llm.toxicity import learn_toxicity, with_toxicity
from kopek.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more; the lexicon is learned from the labelled ones."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.3").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group."""
    return without_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask and bring ``n_chars`` up to date; no document goes."""
    masked = redact_secrets(docs.withColumn("_before", F.col("text")))
    changed = F.col("text") != F.col("_before")
    n_chars = F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents in the tables of ``sf_dir`` that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
