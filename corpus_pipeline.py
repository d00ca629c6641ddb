"""From raw documents to token ids: quality rules, deduplication, source mix and encoding.

Each stage takes (spark, docs, tables_dir) and returns the documents for the next one, which
reads them from Parquet. All but the last return the columns of the documents table.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossload.llm import bpe, compression, jaccard, mixing, repeats
from crossload.sources.checkpoints import shared_folder

#: Bytes of a passage that counts as repeated; about 50 short words.
PASSAGE_BYTES = 200


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short, repetitive or incompressible."""
    return compression.compression_rules(docs, carry=docs.columns).filter("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class."""
    return jaccard.keep_one_per_class(docs, jaccard.near_duplicates(docs)).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages that stand in several places out of the texts; emptied documents go."""
    left = repeats.cut_repeats(docs, PASSAGE_BYTES)
    return left.withColumn("n_chars", F.length("text").cast("long")).filter("n_chars > 0").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws documents so that the sources' shares of words meet their weights; some come twice or more."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    weighed = mixing.quality_weights(docs, labels)
    size = mixing.word_count(F.col("text"))
    mixed = mixing.mix_sources(weighed, size, F.col("quality_weight"), ["doc_id"], seed=29)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixed.filter("copies > 0").withColumn("copy", copies).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids, with which a model is trained, in place of the text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_texts(docs, ranks, carry=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over the documents table; each stage's result is written under the checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
