"""The corpus jobs: each applies one operator to a whole table and returns its digest.

Every job takes the session and the folder that holds the corpus tables.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import chat_format, decontaminate, language_id, repeated_text, simhash, source_mix, token_files, toxicity, url_rules, vector_codes, vector_search, whitening
from trendlake.llm.repeated_lines import LineIndex
from trendlake.llm.shared_files import work_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
BATCH_BYTES = "8m"
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5

#: verdict, host, start of the path
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Scan one corpus table, and let the session's Python workers import this package.

    Texts differ widely in length, so the session's Arrow batches are bounded by size, not by rows alone.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    home = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (paths, home)))
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, from which no model learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def encode_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as token files and read it back: position, length and checksum of each document."""
    docs = read_table(spark, corpus_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path(), END_ID))


def score_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, corpus_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.fit_toxicity(docs, labels).score(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, corpus_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what is read back from the result."""
    made = chat_format.format_trees(chat_format.as_reply_trees(turns))
    read = made.select(
        F.col("tree").alias("conv_id"),
        F.length("text").cast("long").alias("formatted_chars"),
        chat_format.read_turns(F.col("text")).alias("turns"),
        chat_format.read_loss(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def identify_corpus_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Name every document's language with models that never saw the held-out fifth."""
    docs = read_table(spark, corpus_dir, "documents")
    model = language_id.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def mix_corpus_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What a mix of 150% of the corpus takes of each document, sources weighted 3, 1, 2 in turn."""
    docs = read_table(spark, corpus_dir, "documents")
    taken = source_mix.mix_sizes(docs, MIX_BUDGET, MIX_WEIGHTS)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def find_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(docs, read_table(spark, corpus_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def judge_page_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(read_table(spark, corpus_dir, "pages").select("page_id", "url"), rules).drop("url")


def search_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth embedding."""
    return vector_search.top_k(read_table(spark, corpus_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def cut_repeated_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and the checksum of what is left."""
    left = repeated_text.remove_repeats(read_table(spark, corpus_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many lines of each document other documents repeat, and the checksum of what is left."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark)
    index.add(docs)
    left = index.drop_repeated_lines(docs)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def compress_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every embedding's code, its error and that of all embeddings with its label, and the codebooks' checksum."""
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(vectors)
    path = work_folder(spark, "codes")
    vector_codes.encode_vectors(vectors, books).write.parquet(path)
    coded = spark.read.parquet(path)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whiten_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding, with the quality of the fit."""
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", "embedding")
    fit = whitening.fit_whitening(vectors)
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    return whitening.whiten(vectors, fit).select(
        "vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
