"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
corpus tables. Its result is stored as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm import jobs
from trendlake.llm.decontaminate import drop_contaminated
from trendlake.llm.shared_files import work_folder
from trendlake.llm.simhash import keep_one_of_each_group
from trendlake.llm.source_mix import mix_documents
from trendlake.llm.token_files import read_token_files, write_token_files
from trendlake.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    return drop_toxic(docs, jobs.read_table(spark, corpus_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return drop_contaminated(docs, jobs.read_table(spark, corpus_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Sources in their target shares; documents taken twice are two rows."""
    return mix_documents(docs, jobs.MIX_BUDGET, jobs.MIX_WEIGHTS)


def encoded(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The corpus as token files, and where each document lies in them."""
    return read_token_files(write_token_files(docs, jobs.tokenizer_path(), jobs.END_ID))


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source mix", mixed),
    ("token files", encoded),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table."""
    folder = work_folder(spark, "pipeline")
    docs = jobs.read_table(spark, corpus_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, corpus_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
