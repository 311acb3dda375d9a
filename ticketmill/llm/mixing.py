"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are summed per cell (a combination of those values), :func:`rake` computes a sampling rate
for each cell, and every document is sampled at its cell's rate. The random value depends only on
the document id and the seed, so reruns and task retries select the same documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from ticketmill.functions.columns import aliased_columns, quoted
from ticketmill.llm.corpus import (
    Columns,
    filter_documents,
    map_texts,
    deduplicate_by_key,
)
from ticketmill.llm.raking import rake
from ticketmill.llm.topics import assign_topics
from ticketmill.llm.words import TokenizedWords
from ticketmill.operators.joins import join_dimension
from ticketmill.storage import materialize

TOPIC_COLUMN = "topic"


@dataclass(frozen=True)
class PowerScaledShares:
    """Shares proportional to ``tokens ** exponent``: 1 keeps the distribution, 0 makes it uniform."""

    exponent: float


# Relative weights by value (unlisted values get zero weight), or a rule that derives them.
Target = Mapping[str | None, float] | PowerScaledShares


def _default_targets() -> dict[str, Target]:
    return {
        "source": PowerScaledShares(0.5),
        "lang": PowerScaledShares(0.7),
        TOPIC_COLUMN: PowerScaledShares(0.8),
    }


@dataclass(frozen=True)
class MixConfig:
    """Data mix settings: ``targets`` by column and the ``share`` of total tokens to sample.

    Token counts come from ``token_column`` if set, and from word counts otherwise. If ``topic`` has
    a target but no column, topics are derived from the texts by :func:`assign_topics`.
    """

    targets: Mapping[str, Target] = field(default_factory=_default_targets)
    share: float = 0.5
    token_column: str | None = None
    seed: int = 0

    def __post_init__(self):
        if not self.targets or not 0 < self.share <= 1:
            raise ValueError(
                "a recipe needs a target, and a share above 0 and at most 1"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``margins``, ``n_tokens``, ``probability`` and ``selected`` per document.

    Sampling is without replacement, so a category with too few tokens for its target is included in
    full. Null is its own category. Null or empty texts have no tokens and are sampled at their
    cell's rate; categories with no tokens are never sampled. Long texts are not truncated. Rows with
    a null id are dropped and the rest are deduplicated by id (see :func:`deduplicate_by_key`).
    Empty input returns no rows.
    """
    return _plan_deduplicated_mix(deduplicate_by_key(docs), config)


def sample_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the documents selected by :func:`plan_mix`, with all their columns."""
    docs = deduplicate_by_key(docs)
    return filter_documents(
        docs, _plan_deduplicated_mix(docs, config).filter("selected")
    )


def _plan_deduplicated_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute :func:`plan_mix` for documents already deduplicated by id."""
    margins = {f"margin_{index}": column for index, column in enumerate(config.targets)}
    stats_df = materialize(_compute_document_stats(docs, config, margins))
    cells_df = materialize(
        stats_df.groupBy("cell", *margins).agg(*aliased_columns(tokens="sum(n_tokens)"))
    )
    (total_tokens,) = cells_df.agg(F.sum("tokens")).first()
    budget = config.share * (total_tokens or 0)
    targets = {
        margin: _compute_token_targets(cells_df, margin, config.targets[column], budget)
        for margin, column in margins.items()
    }
    rates_df = rake(
        cells_df.withColumns({margin: _key(margin) for margin in margins}), targets
    )

    random_value = shiftrightunsigned(xxhash64("doc_id", lit(config.seed)), 11) / float(
        1 << 53
    )
    return join_dimension(stats_df, rates_df, "cell").select(
        "doc_id",
        struct(*[col(margin).alias(name) for margin, name in margins.items()]).alias(
            "margins"
        ),
        "n_tokens",
        "probability",
        (random_value < col("probability")).alias("selected"),
    )


def _compute_document_stats(
    docs: DataFrame, config: MixConfig, margins: Mapping[str, str]
) -> DataFrame:
    """Return each document's margin values as strings, its cell key and its token count."""
    input_margins = {
        margin: column
        for margin, column in margins.items()
        if column != TOPIC_COLUMN or TOPIC_COLUMN in docs.columns
    }
    passthrough_cols = [
        col(quoted(column)).cast("string").alias(margin)
        for margin, column in input_margins.items()
    ]
    if config.token_column:
        token_count = col(quoted(config.token_column)).cast("long")
        passthrough_cols.append(greatest(token_count, lit(0)).alias("n_tokens"))

    if config.token_column and input_margins == margins:
        df = docs.select("doc_id", *passthrough_cols)
    else:
        df = map_texts(
            docs,
            _extract_text_features,
            "n_words long, topic string",
            ["doc_id", *passthrough_cols],
        )
    margin_cols = [
        col(margin if margin in input_margins else TOPIC_COLUMN).alias(margin)
        for margin in margins
    ]
    return df.select(
        "doc_id",
        *margin_cols,
        _key(*margin_cols).alias("cell"),
        col("n_tokens" if config.token_column else "n_words").alias("n_tokens"),
    )


def _key(*cols: Column | str) -> Column:
    """Serialize the columns into a single null-safe join key."""
    return to_json(array(*cols))


def _extract_text_features(texts: pa.Array) -> Columns:
    words = TokenizedWords(texts)
    return {"n_words": words.counts, TOPIC_COLUMN: assign_topics(words)}


def _compute_token_targets(
    cells_df: DataFrame, margin: str, target: Target, budget: float
) -> DataFrame:
    """Allocate the token ``budget`` across a margin's values according to ``target``."""
    values_df = cells_df.groupBy(margin).agg(*aliased_columns(tokens="sum(tokens)"))
    if isinstance(target, PowerScaledShares):
        weight = F.pow("tokens", float(target.exponent))
    else:
        names = pa.array(
            [name if name is None else str(name) for name in target], pa.string()
        )
        target_weights = pa.table(
            {"name": names, "listed": pa.array(target.values(), pa.float64())}
        )
        target_weights = cells_df.sparkSession.createDataFrame(target_weights)
        values_df = values_df.join(
            target_weights, col(margin).eqNullSafe(col("name")), "left"
        )
        weight = col("listed")
    weight = greatest(when(col("tokens") > 0, weight), lit(0.0))
    values_df = materialize(values_df.select(margin, weight.alias("weight")))
    (total_weight,) = values_df.agg(F.sum("weight")).first()
    return values_df.select(
        _key(margin), (col("weight") * budget / (total_weight or 1)).alias("target")
    )
