"""From raw documents to an encoded training corpus, in five stages.

Documents of poor quality go first; of near-duplicate documents one stays; long strings that
appeared before are cut; sources are mixed to their target weights; the result is encoded.
Each stage takes (spark, docs, folder), works on all that the stage before it left, and all but the
last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import mixing, quality, simhash, suffixes, tokens
from spendlens.llm.common import documents, packed, saved

#: Files that each core writes of a stage's documents before neighbouring partitions share one.
FILES_PER_CORE = 10


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.good_documents(docs, quality.fit_quality(docs, quality.labels(spark, folder)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed(simhash.without_near_duplicates(docs), FILES_PER_CORE)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return suffixes.cut_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed(mixing.mixed_documents(docs), FILES_PER_CORE).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return tokens.encoded(docs, tokens.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus: doc_id, n_tokens, ids, intact; a document appears once per epoch taken."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
