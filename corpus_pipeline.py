"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.llm.corpus import read_table
from ticketmill.llm.mixing import sample_mix
from ticketmill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from ticketmill.llm.queries import build_packing_plan, fit_toxicity_tagger
from ticketmill.llm.secret_scan import redact_secrets
from ticketmill.llm.toxicity import drop_toxic
from ticketmill.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_tagger(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, similarity=0.8))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the source, language and topic distributions."""
    return sample_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
