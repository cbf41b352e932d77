"""Stages of the corpus pipeline on documents with null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_null_and_repeated_ids_keep_one_row_of_each_text(spark, monkeypatch):
    # Made-up texts of random words; two are repeated under the same, another or no id.
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(9999)) for _ in range(80)) for _ in range(40)]
    rows = [(None if i % 3 == 0 else i, t) for i, t in enumerate(texts)]
    rows += [(1, texts[1]), (1, texts[1]), (None, texts[2]), (0, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    got = kept.collect()
    assert sorted(r["text"] for r in got) == sorted(texts)
    ids = {r["text"]: r["doc_id"] for r in got}
    assert [ids[t] for t in texts[:5]] == [None, 1, 0, None, 4]

    # Half of the rows are wanted: rows without an id are drawn one by one.
    unnamed = spark.createDataFrame([(None, t, "en") for t in texts], "doc_id long, text string, lang string")
    mixing = corpus_pipeline.mixing
    monkeypatch.setattr(mixing, "fit", lambda spark, docs, *_: mixing.Mixture(
        ["en", "fr"], mixing.fit_classifier(docs.selectExpr("text", "if(hash(text) % 2 = 0, 'en', 'fr') lang"), ["en", "fr"], "text", "lang")[0],
        [0.0, 0.0], 2.0))
    assert 5 < corpus_pipeline.mix_languages(spark, unnamed, "").count() < 35


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr("*", "doc_id * 2 as quality", "lang as toxicity", "source as mix")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_quality, corpus_pipeline.mix_languages):
        kept = stage(spark, docs, small)
        assert set(docs.columns) <= set(kept.columns) and 0 < kept.count() <= docs.count()
        assert kept.select(docs.columns).exceptAll(docs).count() == 0
        assert stage(spark, docs.limit(0), small).count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, small)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_toxic_documents_go_and_clean_ones_stay(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    kept = corpus_pipeline.drop_toxic(spark, docs, medium).join(labels, "doc_id").groupBy("toxic").count().collect()
    left = {r["toxic"]: r["count"] for r in kept}
    given = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    assert left.get(1, 0) <= 0.3 * given[1] and left[0] >= 0.98 * given[0]


def test_the_whole_pipeline_ends_in_packed_pieces(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    per_document = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert per_document and all(r[1] == r[2] for r in per_document)
