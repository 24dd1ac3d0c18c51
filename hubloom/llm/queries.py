"""Queries that run each corpus operator with its production settings on a data directory.

The directory contains the tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubloom.llm.decontamination import find_contamination
from hubloom.llm.exact_dedup import find_exact_duplicates
from hubloom.llm.expressions import single_spaced
from hubloom.llm.html_extraction import extract_main_text
from hubloom.llm.language_id import fit_classifier, identify_languages
from hubloom.llm.lattice import Vocabulary
from hubloom.llm.line_dedup import dedup_lines
from hubloom.llm.lm_scoring import SubwordModel, score_documents
from hubloom.llm.mixing import MixConfig, plan_mix
from hubloom.llm.simhash import find_near_duplicates
from hubloom.llm.substring_dedup import remove_repeated_passages
from hubloom.llm.token_counts import TokenCountCache, count_tokens
from hubloom.llm.tokenizer_files import TokenizerFile
from hubloom.runtime import new_scratch_path
from hubloom.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)


def is_held_out(folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the fold that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(1)


def build_standard_mix(docs: DataFrame) -> MixConfig:
    """Build a mix with a budget of 1.5 times the corpus and at most two epochs per source.

    Weights are assigned round-robin to the sources in name order.
    """
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([*SOURCE_WEIGHTS])[source_index % len(SOURCE_WEIGHTS)]
    weights_df = docs.select("source").distinct().withColumn("weight", weight)
    return MixConfig(weights_df, budget=1.5, max_epochs=2)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines, boilerplate and runs of lines, keeping the first occurrence."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir, "documents"), benchmark_df)


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window.

    Without a ``cache_dir``, the cache starts empty and lasts for the lifetime of the application.
    """
    cache_path = cache_dir or new_scratch_path(spark, "token-cache")
    cache = TokenCountCache(spark, cache_path, TokenizerFile.read(TOKENIZER))
    return count_tokens(read_table(spark, data_dir, "documents"), cache).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length in characters."""
    articles_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, build_standard_mix(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages repeated from earlier ones, and hash the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced(F.col("text")), 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=3)
    predictions_df = identify_languages(docs, fit_classifier(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=5)
    vocabulary = Vocabulary.from_scores(TokenizerFile.read(TOKENIZER).scored_pieces())
    model = SubwordModel.fit(docs.filter(~held_out), vocabulary)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the last one with identical text, the group size and text hash."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, F.sha2("text", 256).alias("text_sha256"))
