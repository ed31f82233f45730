"""From raw documents to training sequences: filter, de-duplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output folder>

Each stage takes the Spark session, the previous stage's output, and the directory of input tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.columns import quote_identifier, with_sql_columns
from stationcast.llm import jobs, line_chunks, mixing, packing, quality_model, simhash
from stationcast.llm.corpus import WHITESPACE_CHARS, eager_shuffle_cleanup, settle
from stationcast.session import start_session
from stationcast.sources.files import scratch_scope
from stationcast.sources.provenance import data_version, digest
from stationcast.sources.store import VersionedTable
from stationcast.sources.tables import read_table


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that score below the quality threshold, including those with null or blank text."""
    model = jobs.trained_quality_model(spark, input_dir)
    scored = quality_model.score_quality(
        docs.selectExpr("text", "struct(* EXCEPT (text)) AS rest"), model
    )
    return _restore_document_columns(
        docs, scored.filter(f"score >= {jobs.QUALITY_THRESHOLD}")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, drop documents that become blank as a result, and recompute ``n_chars``."""
    deduped = line_chunks.remove_repeated_chunks(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")
    )
    filtered = _restore_document_columns(
        docs,
        deduped.filter(f"n_removed_lines = 0 OR text RLIKE r'[^{WHITESPACE_CHARS}]'"),
    )
    return with_sql_columns(
        filtered,
        (
            {"n_chars": "coalesce(length(text), n_chars)"}
            if "n_chars" in docs.columns
            else {}
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Sample half of the tokens, downweighting large sources, languages and topics in favor of small ones."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its sequence position and token ids."""
    return packing.explode_pieces(packing.pack_documents(docs))


def _restore_document_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    """Restore the input columns, which were nested in ``rest`` to avoid name collisions with operator columns."""
    return df.select("text", "rest.*").select(*map(quote_identifier, docs.columns))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = jobs.read_documents(spark, input_dir)
    for _, stage in STAGES:
        with scratch_scope() as retain:
            docs = retain(settle(stage(spark, docs, input_dir), docs))
    return docs


def run_with_checkpoints(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, VersionedTable]:
    """Like ``run``, but checkpoint each stage under ``output_dir`` and return the tables keyed by stage name.

    A rerun resumes after the last completed stage. If the input files change, output goes to a new subdirectory.
    """
    version = digest(
        *(
            data_version(read_table(spark, input_dir, name))
            for name in ("documents", "labels")
        )
    )
    docs = jobs.read_documents(spark, input_dir)
    tables = {}
    for name, stage in STAGES:
        table = tables[name] = VersionedTable(spark, f"{output_dir}/{version}/{name}")
        if not table.exists():
            with scratch_scope():
                result = stage(spark, docs, input_dir)
                with eager_shuffle_cleanup(spark):
                    table.replace(result)
        docs = table.read()
    return tables


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' results; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    for name, table in run_with_checkpoints(
        start_session("corpus-pipeline"), arguments.tables, arguments.output
    ).items():
        print(f"{name}: {table.read().count():,} rows in {table.folders()[0]}")
