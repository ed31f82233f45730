import shutil
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stationcast.sources import files
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)


def test_each_stage_consumes_previous_stage_output(spark, sample_tables, tmp_path):
    passage = generate_text(1, 600, 40)
    single_line = generate_text(2, 400, 400)
    # The last text is intentionally corrupted.
    injected_texts = [
        passage,
        passage,
        f"{generate_text(3, 200, 40)}\n{passage}",
        single_line,
        f" {single_line}",
    ]
    injected_texts.append(passage.replace(" ", "$$$ "))
    data_dir = write_documents(
        tmp_path,
        read_sample_rows(sample_tables)
        + edge_case_rows()
        + list(enumerate(injected_texts, 9100)),
    )
    shutil.copyfile(f"{sample_tables}/labels.parquet", tmp_path / "labels.parquet")

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    invalid_row_condition = (
        "n_chars != length(text) OR score != 'extra' OR n_lines != 'extra'"
    )
    assert all(df.filter(invalid_row_condition).isEmpty() for df in stage_dfs[:-1])

    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stage_dfs
    ]
    assert (
        all(current < previous for previous, current in pairwise(ids_by_stage[:-1]))
        and ids_by_stage[-1] == ids_by_stage[-2]
    )
    retained_ids = [
        sorted(stage_ids & set(range(9100, 9106))) for stage_ids in ids_by_stage[1:4]
    ]
    assert retained_ids == [
        [9100, 9101, 9102, 9103, 9104],
        [9100, 9102, 9103, 9104],
        [9100, 9102, 9103],
    ]
    assert stage_dfs[2].filter("doc_id = 9102").first().n_chars < len(passage)

    scratch_dir = files.materialize(spark.range(1)).inputFiles()[0].rsplit("/", 2)[0]
    num_scratch_tables = len(files.list_directory(spark, scratch_dir))
    assert corpus_pipeline.run(spark, data_dir).exceptAll(stage_dfs[-1]).isEmpty()
    assert len(files.list_directory(spark, scratch_dir)) == num_scratch_tables + 1


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, small_tables, tmp_path, out_dir, monkeypatch
):
    shutil.copyfile(f"{small_tables}/labels.parquet", tmp_path / "labels.parquet")
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            return docs.filter(
                "raise_error('stopped') IS NULL"
                if len(calls) == 2
                else f"doc_id != {doc_id}"
            )

        return stage

    def run_and_collect_ids() -> list[int]:
        final_checkpoint = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), out_dir
        )["second"]
        return sorted(row.doc_id for row in final_checkpoint.read().collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    write_documents(tmp_path, [(i, generate_text(i, 5)) for i in range(4)])
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [0, 3] and calls == [
        1,
        2,
        2,
    ]
    write_documents(tmp_path, [(i, generate_text(i, 5)) for i in range(5)])
    assert run_and_collect_ids() == [0, 3, 4]


def test_empty_corpus_returns_no_rows(spark, small_tables, tmp_path):
    pq.write_table(
        pq.read_table(f"{small_tables}/labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
