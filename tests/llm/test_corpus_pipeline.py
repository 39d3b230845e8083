"""The stages in order over real, odd and empty tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everything = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert 0.5 * everything < kept.count() <= docs.count(), name
    pieces = corpus_pipeline.run(spark, tables)
    assert pieces.select("doc_id").distinct().count() > 0.5 * everything


def test_odd_and_empty_tables_pass_all_stages(spark, data_dir, workdir):
    odd = str(data_dir / "odd")
    assert corpus_pipeline.run(spark, odd).count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(workdir / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(workdir)).count() == 0
