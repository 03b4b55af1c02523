"""Corpus jobs with their production parameters.

Each job takes a session and the folder of the corpus tables, reads its whole table and returns its report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import byte_tokens, fill_in_middle, line_rules, mixing, near_duplicates, packing, personal_data, quality, toxicity, url_filter, vector_search
from mercato.llm.tables import held_out, read_table

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]

CAPACITY = 4096


def tokenizer_file() -> str:
    """Tokenizer of the packed sequences, in the folder that TOKENIZER_DIR names on every worker."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_ranks_file() -> str:
    """Ranks of the byte-level vocabulary, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _scored(scored: DataFrame, score: str, cut: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), F.col(score).alias("score"), (F.col(score) >= cut).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, read_table(spark, folder, "labels"))
    return _scored(toxicity.score_toxicity(documents, model), "toxicity", 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text."""
    documents = read_table(spark, folder, "documents")
    model = quality.fit_quality(documents, read_table(spark, folder, "labels"))
    return _scored(quality.score_quality(documents, model), "quality_score", 0.3)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the url filter lets through."""
    pages = read_table(spark, folder, "pages")
    labelled = url_filter.pages_like_documents(pages, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    judged = url_filter.filter_urls(pages.select("page_id", "url"), URL_RULES, url_filter.mine_rules(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(documents: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """The training mix: half English, the rest by language, equal sources within a language.

    The top level is the family of a source, its name without the number at the end.
    """
    families = {"domain": F.regexp_replace("source", "[0-9]+$", ""), "lang": F.col("lang"), "source": F.col("source")}
    weights = {("src", "en"): 5.0, ("src", "de"): 2.0, ("src", "fr"): 2.0, ("src", "es"): 1.0}
    return mixing.mix_sources(documents, families, weights, share=share, max_epochs=max_epochs, seed=17)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen for a mix of four fifths of the corpus' words, with the number of times each is read."""
    return mixed_sources(read_table(spark, folder, "documents"), 0.8, 2).select("doc_id", "lang", "source", "epochs")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector_search.integer_vector().alias("vector"))
    return vector_search.top_products(vectors, F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)), 10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), CAPACITY)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Facts about each document's form and whether it stays."""
    return line_rules.judge_documents(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data and secrets stand in each document."""
    return personal_data.span_report(personal_data.find_personal_data(read_table(spark, folder, "documents")))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document is cut for a fill-in-the-middle example, with digests of the example and of the text read back from it."""
    return fill_in_middle.middle_digests(read_table(spark, folder, "documents"), seed=7)


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level tokens, and a digest of the text that they decode to."""
    return byte_tokens.token_digests(read_table(spark, folder, "documents"), byte_ranks_file())
