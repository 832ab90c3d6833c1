"""The stages from documents to training sequences on rows whose ids are null or repeated."""

from collections import Counter

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages_keep_rows_with_null_and_repeated_ids(spark):
    twice, other, unnamed = prose(11, 150), prose(12, 150), prose(13, 150)
    rows = [(7, twice, "a"), (7, twice, "a"), (7, other, "a"), (None, unnamed, "a"), (None, unnamed, "a"), (3, unnamed, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "cast(length(text) AS long) AS n_chars").repartition(3)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "").cache()
        assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == sorted([(7, twice), (7, other), (3, unnamed)])


def test_mix_takes_every_row_by_itself(spark):
    rows = [(1, prose(1, 50), "a"), (1, prose(2, 50), "a"), (None, prose(3, 50), "a"), (None, prose(4, 50), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r["text"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert set(taken) == {text for _, text, _ in rows} and max(taken.values()) <= 2


def test_extra_columns_and_empty_tables_pass_every_stage(spark):
    names = ["row", "raw", "rate", "seed", "target", "source_size", "measured", "row_key", "copies", "copy", "removed", "kept", "size", "id", "n_chars"]
    rows = [(i, prose(40 + i, 200), "a", *[f"{name}{i}" for name in names[:-1]], None) for i in range(6)] + [(7, None, None, *names[:-1], 5), (8, "", "a", *names[:-1], 5)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names[:-1]) + ", n_chars long"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        empty = docs.isEmpty()
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "")
            if name == "packing":
                assert {r["doc_id"] for r in out.collect()} == {r["doc_id"] for r in docs.collect()}
                break
            assert out.columns == docs.columns
            docs = out.cache()
            assert all(r[n] == f"{n}{r['doc_id']}" for r in docs.collect() for n in names[:-1])
        assert docs.isEmpty() == empty
