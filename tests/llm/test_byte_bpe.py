"""Byte-level BPE: the same ids as the tiktoken library, and an exact way back."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlake.llm import byte_bpe


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def direct(ranks) -> tiktoken.Encoding:
    tokens = byte_bpe.read_ranks(ranks)
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_ids_are_those_of_tiktoken(ranks, direct):
    codec = byte_bpe.Codec(byte_bpe.read_ranks(ranks))
    part = st.one_of(st.sampled_from(["the", "The.", " ", "  ", "\n", "\t", "'s", "12", ",", "!!", "ß", "日本", "́", "\x1c", "\x00", "▁", "🙂", "<|endoftext|>"]),
                     st.characters(exclude_categories=["Cs"]))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(part, max_size=15).map("".join), min_size=1, max_size=4))
    def check(texts):
        ids, counts = codec.encode(pa.array(texts, pa.string()))
        wanted = [direct.encode_ordinary(t) for t in texts]
        assert counts.tolist() == [len(w) for w in wanted]
        assert ids.tolist() == [i for w in wanted for i in w]
        assert codec.decode(ids) == "".join(texts).encode()

    check()


def test_columns_round_trip(spark, docs, ranks, direct):
    coded = docs.select("doc_id", "text", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    rows = coded.withColumn("back", byte_bpe.decode(spark, F.col("ids"), ranks)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == direct.encode_ordinary(r["text"] or "")
        assert r["back"] == (r["text"] or "").encode()
    assert coded.limit(0).count() == 0
    assert docs.select(byte_bpe.decode(spark, F.lit(None).cast("binary"), ranks).alias("x")).where("x is null").count() == len(rows)


def test_vocabularies_must_be_complete(tmp_path):
    with pytest.raises(ValueError, match="single bytes"):
        byte_bpe.model((b"a", b"b"))
    (tmp_path / "gaps").write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="ranks"):
        byte_bpe.read_ranks(str(tmp_path / "gaps"))
