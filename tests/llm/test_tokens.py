"""Packing, token files and sharding: exact round trips against direct encoding."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlake.llm import packing, sharding, token_files
from loanlake.llm.tokens import encoder, vocabulary


def direct(path: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_tokenizer", "byte_tokenizer"])
def test_pieces_encode_like_whole_texts(name, request):
    path = request.getfixturevalue(name)
    coder = encoder(vocabulary(path)[0])
    coder.most = 60  # forget pieces often
    part = st.sampled_from([".", "a.", ", ", "a", "Bc", " ", "  ", "\n", "\t", "\x00", "\x1c", " ", "'s", "12", "!", "́", "ß", "<|endoftext|>"])

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.lists(part, max_size=12).map("".join), min_size=1, max_size=4))
    def check(texts):
        ids, counts = coder.encode(pa.array(texts, pa.string()), 2)
        assert ids.tolist() == [i for t in texts for i in direct(path, t)]
        assert counts.sum() == len(ids)

    check()


def test_pieces_cover_every_token_once(spark, docs, word_tokenizer):
    repeated = docs.union(docs.withColumn("doc_id", docs.doc_id + 100))
    pieces = packing.pack(spark, repeated, word_tokenizer).toPandas()
    texts = {r["doc_id"]: r["text"] for r in repeated.collect()}
    assert set(pieces["doc_id"]) == set(texts)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = direct(word_tokenizer, texts[doc_id])
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert [checksum(ids[a:a + n]) for a, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        size = own["length"].sum()
        assert size == 4096 or size < 4096 and size & (size - 1) == 0


@pytest.mark.parametrize("totals,weights", [
    ([900_000, 80_000, 20_001], None), ([500_000, 500_000], [0.9, 0.1]), ([10], None), ([0, 70_000, 3], [0.5, 0.2, 0.3])])
def test_every_sequence_has_the_target_shares(totals, weights):
    schedule = packing.Schedule(totals, weights)
    w = np.arange(schedule.n)
    taken = np.stack([schedule.taken(q, w) for q in range(len(totals))], 1)
    assert (np.diff(taken, axis=0) >= 0).all()
    sizes = np.diff(taken.sum(1), append=sum(totals))
    assert (sizes[sizes != 4096] < 4096).all() and sizes.sum() == sum(totals)
    if min(totals) > 10_000:
        share = np.array(weights or totals, float)
        assert abs(np.diff(taken, axis=0)[0] - 4096 * share / share.sum()).max() <= 2


@pytest.mark.parametrize("weighted", [False, True])
def test_small_sources_share_every_sequence(spark, word_tokenizer, weighted):
    # Made-up documents: one source with half of the text and 2,500 small ones with one document each.
    small = spark.range(2500).selectExpr("id as doc_id", "repeat('the cat sat ', 10) as text", "concat('s', id) as source")
    docs = small.union(spark.range(2500, 5000).selectExpr("id", "repeat('the cat sat ', 10)", "'hot'"))
    weights = {"hot": 2500.0, **{f"s{i}": 1.0 for i in range(2500)}} if weighted else None
    pieces = packing.pack(spark, docs, word_tokenizer, weights).toPandas()
    assert pieces["length"].sum() == pieces.drop_duplicates("doc_id")["doc_tokens"].sum()
    full = pieces[pieces.groupby("sequence_id")["length"].transform("sum") == 4096]
    tail = full[full["doc_id"] < 2500].groupby("sequence_id")
    assert len(tail) == full["sequence_id"].nunique() > 10
    assert tail["length"].sum().between(1900, 2200).iloc[:-2].all() and (tail["doc_id"].nunique() > 20).iloc[:-2].all()


def test_small_sources_take_turns(spark, word_tokenizer):
    # Made-up documents: 2,100 equal sources with four documents each, in the order of their sources.
    docs = spark.range(8400).selectExpr("id as doc_id", "repeat('the cat sat ', 10) as text", "concat('s', id div 4) as source")
    pieces = packing.pack(spark, docs, word_tokenizer).toPandas().sort_values(["sequence_id", "offset"])
    first = pieces.iloc[:len(pieces) // 4]["doc_id"] // 4
    assert first.nunique() > 2000


def test_token_files_round_trip(spark, docs, byte_tokenizer):
    got = token_files.round_trip(spark, docs, byte_tokenizer).orderBy("start").collect()
    start = 0
    for row, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = direct(byte_tokenizer, doc["text"])
        assert tuple(row) == (doc["doc_id"], start, len(ids), checksum(ids))
        start += len(ids)
    assert token_files.round_trip(spark, docs.limit(0), byte_tokenizer).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=900))
def test_boundaries_are_selected_one_by_one(sizes):
    ends = np.cumsum(sizes)
    code = token_files.EliasFano(token_files.EliasFano.encode(ends))
    assert code.all().tolist() == ends.tolist() == [code.select(i) for i in range(len(ends))]


@settings(max_examples=50, deadline=None)
@given(st.integers(1, 3000), st.integers(0, 5))
def test_permutation_hits_every_place(n, seed):
    assert sorted(sharding.permute(np.arange(n), n, seed)) == list(range(n))


def test_shards_are_even_and_reproducible(spark):
    rows = spark.range(1003).selectExpr("if(id % 7 = 0, null, id) as id", "'old' as shard")
    got = [tuple(r) for r in sharding.shard(spark, rows, ["id"], 10).select("shard", "slot").collect()]
    assert len(set(got)) == 1003
    assert all(slot < -(-1003 // 10) for _, slot in got)
    again = sharding.shard(spark, rows.repartition(5), ["id"], 10)
    first = {r["id"]: (r["shard"], r["slot"]) for r in sharding.shard(spark, rows, ["id"], 10).where("id is not null").collect()}
    assert first == {r["id"]: (r["shard"], r["slot"]) for r in again.where("id is not null").collect()}
    assert sharding.shard(spark, rows.limit(0), ["id"], 10).count() == 0
