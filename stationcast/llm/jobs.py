"""Jobs that run the corpus operators with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.llm import (
    line_chunks,
    mixing,
    packing,
    pii,
    quality_model,
    quality_rules,
    repeats,
    simhash,
    top_k,
)
from stationcast.llm.corpus import TEXT_SQL
from stationcast.llm.crf import LinearChainCRF
from stationcast.operators.tasks import repartition_small_scan
from stationcast.sources.tables import read_table

# Hold out a third of the documents from training so the quality model can be evaluated on them.
IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 3 = 1, false)"
QUALITY_THRESHOLD = 0.5
# PII types with a fixed format, as opposed to those detected from context.
BASE_PII_TYPES = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def trained_quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train the quality model on the ``documents`` whose ``labels`` are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return quality_model.fit_quality_model(
        read_table(spark, data_dir, "documents"), labels
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens and return the position of each piece."""
    return packing.explode_pieces(
        packing.pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, and whether it passes the rules and is typical of its language and source."""
    return quality_rules.apply_quality_rules(read_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a hash of the remaining text."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"bigint(octet_length({TEXT_SQL})) AS n_bytes",
        f"bigint(octet_length({TEXT_SQL}) - octet_length(kept)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for each embedding whose id is divisible by 100."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.search_top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a hash of those spans, and all PII spans."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_PII_TYPES
    ]
    base_sql = format_spans_sql(f"filter(spans, span -> span.kind IN {BASE_PII_TYPES})")
    pii_df = pii.detect_pii(read_documents(spark, data_dir))
    return pii_df.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({base_sql}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    scored_df = quality_model.score_quality(
        read_documents(spark, data_dir), trained_quality_model(spark, data_dir)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}) AS predicted",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it is kept.

    The sample targets half the tokens and rebalances sources, languages and topics.
    """
    return mixing.plan_mixture(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, keeping the first occurrence in the corpus."""
    deduplicated_df = line_chunks.remove_repeated_chunks(
        read_documents(spark, data_dir)
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
        "bigint(size(removed_chunks)) AS n_removed_chunks",
    )
