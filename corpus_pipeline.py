"""Turn raw documents into a training corpus, one written stage after another.

Each stage is a function of the session, the documents its predecessor kept, and the folder
of the other tables; it returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_outliers.llm.decontamination import remove_contaminated
from spark_outliers.llm.jaccard import drop_near_copies
from spark_outliers.llm.mixing import mix_documents
from spark_outliers.llm.pii import mask_personal_data
from spark_outliers.llm.quality import keep_good
from spark_outliers.llm.words import read
from spark_outliers.operators.io import Workspace


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good(docs, read(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mix_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near_copies", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("personal_data", masked_documents),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each written and read again."""
    docs, work = read(spark, data_dir, "documents"), Workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name)
    return docs
