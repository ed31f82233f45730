"""Sample a corpus to match target token proportions by source, language and topic."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stationcast.functions.columns import (
    quote_identifier,
    quote_identifiers,
    with_sql_columns,
)
from stationcast.llm.corpus import join_to_documents, settle
from stationcast.llm.raking import RakingSettings, Targets, calibrate
from stationcast.llm.tokens import token_count
from stationcast.llm.topics import fit_topics, word_sketch
from stationcast.operators.ordering import uniform_hash_sql
from stationcast.sources.files import scratch_scope


@dataclass(frozen=True)
class MixingSettings:
    # Relative token weights by margin ("source", "lang" or "topic") and value. Other margins are smoothed.
    targets: Targets = field(default_factory=dict)
    raking: RakingSettings = RakingSettings()
    # Column containing topic labels. If unset, ``topics`` clusters are fitted on all texts.
    topic_column: str | None = None
    topics: int = 8
    topic_passes: int = 4
    tokenizer_path: str | None = None
    seed: int = 42

    @property
    def row_key(self) -> str:
        """SQL expression for the key that is hashed to decide whether a row is sampled."""
        label_columns = quote_identifiers(
            filter(None, ["source", "lang", self.topic_column])
        )
        return f"named_struct('doc_id', doc_id, 'hash', xxhash64(text, to_json(struct({label_columns}))))"


def _sample_documents(docs: DataFrame, settings: MixingSettings) -> DataFrame:
    # Count the end-of-document token so that empty texts have a non-zero weight.
    n_tokens = token_count(docs.sparkSession, settings.tokenizer_path) + 1
    topic_input = (
        col(quote_identifier(settings.topic_column))
        if settings.topic_column
        else word_sketch()
    )
    key = expr(settings.row_key).alias("key")
    df = settle(
        docs.select(
            key,
            "source",
            "lang",
            topic_input.alias("topic"),
            n_tokens.alias("n_tokens"),
        )
    )
    if not settings.topic_column:
        topic = fit_topics(
            df,
            col("topic"),
            col("lang"),
            settings.topics,
            settings.topic_passes,
            settings.seed,
        )
        df = settle(df.withColumn("topic", topic), df)
    calibrated_df = calibrate(
        df, ("source", "lang", "topic"), settings.targets, settings.raking
    )
    return with_sql_columns(
        calibrated_df,
        {"kept": f"{uniform_hash_sql(settings.seed, 'key')} < probability"},
    )


def plan_mixture(
    docs: DataFrame, settings: MixingSettings = MixingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability`` and ``kept`` for each input row.

    Probabilities are calibrated by raking over all documents. Sampling uses a hash of the row, so it is deterministic
    and duplicate rows are kept or dropped together. A null or empty text counts as one token, and a null source,
    language or topic is a separate category. Empty input returns an empty DataFrame.
    """
    return _sample_documents(docs, settings).selectExpr("key.doc_id", "* EXCEPT (key)")


def sample_mixture(
    docs: DataFrame, settings: MixingSettings = MixingSettings()
) -> DataFrame:
    """Return the input rows that ``plan_mixture`` marks as kept, with all their columns."""
    with scratch_scope() as keep:
        sampled_keys_df = keep(
            settle(_sample_documents(docs, settings).filter("kept").select("key"))
        )
    return join_to_documents(docs, sampled_keys_df, settings.row_key, "semi")
