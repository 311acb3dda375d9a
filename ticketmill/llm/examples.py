"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, min_by, octet_length, xxhash64

from ticketmill.llm.corpus import sanitize_text
from ticketmill.storage import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and bytes of text to sample for each of the two labels."""

    documents: int = 5000
    text_bytes: int = 3 << 20


def assign_fold(n_folds: int) -> Column:
    """Assign each document a fold using the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def get_consistent_labels(
    labels: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping invalid and conflicting labels."""
    return (
        labels.select("doc_id", col("label").try_cast("int"), *extra_cols)
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("label").alias("low"),
            *[F.max(name).alias(name) for name in ("label", *extra_cols)],
        )
        .filter("low = label")
        .drop("low")
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit,
    extra_cols: Sequence[str] = (),
) -> pa.Table:
    """Collect a sample with the full ``text``, ``label`` and the ``extra_cols`` of ``labels``.

    Documents are deduplicated by text, then selected up to ``limit`` and returned in a deterministic
    pseudorandom order. Sizes are checked first, so the text sent to the driver stays within the limit.
    """
    texts_df = docs.select("doc_id", sanitize_text()).withColumn(
        "draw", xxhash64("text")
    )
    sizes_df = texts_df.select("doc_id", "draw", octet_length("text").alias("size"))
    candidates_df = materialize(
        sizes_df.filter(col("size") <= limit.text_bytes)
        .join(get_consistent_labels(labels, extra_cols), "doc_id")
        .groupBy("draw", "label")
        .agg(
            *[
                min_by(name, "doc_id").alias(name)
                for name in ("doc_id", "size", *extra_cols)
            ]
        )
    )
    selected_tables = []
    for label in (0, 1):
        label_sample = (
            candidates_df.filter(col("label") == label)
            .orderBy("draw")
            .limit(limit.documents)
        )
        label_sample = label_sample.toArrow()
        remaining_bytes = limit.text_bytes
        fits_budget = []
        for size in label_sample["size"].to_pylist():
            fits_budget.append(size <= remaining_bytes)
            remaining_bytes -= size * fits_budget[-1]
        selected_tables.append(label_sample.filter(pa.array(fits_budget, pa.bool_())))
    selected_df = docs.sparkSession.createDataFrame(
        pa.concat_tables(selected_tables).combine_chunks()
    )
    sample_df = texts_df.join(broadcast(selected_df), ["doc_id", "draw"]).distinct()
    return sample_df.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
