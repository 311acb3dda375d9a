"""Queries that run each operator with its production settings on a full table in a data folder.

The folder contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Texts and
token ids are reported as digests, so that two runs over a large corpus are easy to compare.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ticketmill.llm.corpus import read_table
from ticketmill.llm.examples import assign_fold
from ticketmill.llm.line_quality import score_quality, train_quality_model
from ticketmill.llm.mixing import plan_mix
from ticketmill.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from ticketmill.llm.packing import split_into_pieces, pack_pieces
from ticketmill.llm.quality_rules import evaluate_documents
from ticketmill.llm.repeated_passages import remove_repeated_passages
from ticketmill.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, find_secrets
from ticketmill.llm.similar_vectors import find_similar_vector_groups
from ticketmill.llm.token_store import TokenStore
from ticketmill.llm.tokenizing import Encoder, get_tokenizer_path
from ticketmill.llm.toxicity import (
    ToxicityTagger,
    score_toxicity,
    train_toxicity_tagger,
)
from ticketmill.storage import create_scratch_folder

SEQUENCE_TOKENS = 1024


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    config = SimilarityConfig(shingle_words=3, similarity=0.85)
    return find_near_duplicate_groups(read_table(spark, folder, "documents"), config)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality signals and rule results, allowing at most 5% false rejections per language."""
    docs = read_table(spark, folder, "documents")
    return evaluate_documents(docs, _read_labels(spark, folder, "quality")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return secrets as ``kind:start:end``, with counts and a digest of the generic ones.

    A generic secret spans its whole match, so an assignment starts at its keyword.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *[replace(rule, whole_match=True) for rule in GENERIC_RULES],
        *FORMAT_RULES,
    ]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        fields = ("kind", "start", "end")
        spans = transform(
            secrets, lambda secret: concat_ws(":", *[secret[f] for f in fields])
        )
        return array_join(spans, ",")

    return find_secrets(read_table(spark, folder, "documents"), rules).select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_secrets(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxic_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return toxicity scores and span offsets. Labels of ``held_out`` documents are not used."""
    docs = read_table(spark, folder, "documents")
    offsets = transform(
        "spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, fit_toxicity_tagger(docs, folder)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
        array_join(offsets, ",").alias("spans"),
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score quality from line labels. Labels of ``held_out`` documents are not used."""
    docs = read_table(spark, folder, "documents")
    is_holdout = assign_fold(5) == 0
    model = train_quality_model(
        docs, _read_labels(spark, folder, "quality").filter(~is_holdout)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        col("good").cast("int").alias("predicted"),
        "good_share",
        size("bad_lines").alias("n_bad_lines"),
    )


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, and read each back through its index."""
    encoder = Encoder(get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    stored = store.write(read_table(spark, folder, "documents"), encoder).read()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return sampling probabilities and selection flags for a rebalanced mix of half the tokens."""
    mix_plan = plan_mix(read_table(spark, folder, "documents"))
    return mix_plan.select("doc_id", "margins.*", "n_tokens", "probability", "selected")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return find_similar_vector_groups(
        read_table(spark, folder, "embeddings"), cosine=0.95
    )


def fit_toxicity_tagger(docs: DataFrame, folder: str) -> ToxicityTagger:
    """Fit a tagger on three quarters of the folder's labels, holding out the rest for evaluation."""
    labels = _read_labels(docs.sparkSession, folder, "toxic")
    return train_toxicity_tagger(docs, labels.filter(~_is_toxicity_holdout()))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece of ``docs`` with its token id checksum and position in a training sequence."""
    encoder = Encoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    pieces = split_into_pieces(docs, encoder, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold(4) == 2


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
