"""The corpus pipeline as a whole, against what its stages promise."""

from __future__ import annotations

import corpus_pipeline
from farebox.llm import near_duplicates, quality


def test_documents_kept_are_good_distinct_and_packed_without_gaps(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf001).select("doc_id", "piece", "length", "sequence_id", "offset").toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 4096
    assert not rows.duplicated(["doc_id", "piece"]).any()

    kept = set(rows["doc_id"])
    good = quality.keep_good_documents(docs)
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(good).collect()}
    assert kept and kept <= set(groups)
    assert all(groups[x] == x for x in kept)
