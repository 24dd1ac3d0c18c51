"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. It
returns rows of its input with all columns unchanged, regardless of their names. Every stage
accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hubloom.llm.decontamination import drop_contaminated
from hubloom.llm.exact_dedup import drop_exact_duplicates
from hubloom.llm.language_id import fit_classifier, filter_by_language
from hubloom.llm.mixing import mix_sources
from hubloom.llm.queries import build_standard_mix
from hubloom.llm.simhash import drop_near_duplicates
from hubloom.runtime import build_session, materialize
from hubloom.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a language classifier fitted on the labelled rows.

    Drops rows whose text is null or has no letters, and rows whose top language has a probability
    below 0.5. A null label, id or source does not cause a row to be dropped.
    """
    return filter_by_language(docs, fit_classifier(docs), min_score=0.5)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id, even among identical rows."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per connected component.

    Rows are connected when their three-word-shingle SimHashes are within Hamming distance 2.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, treating null as a separate source."""
    return mix_sources(docs, build_standard_mix(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument("tables", help="folder of the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
