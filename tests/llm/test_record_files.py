"""Tests for storing token ids in binary record files. The corrupt records are synthetic."""

from __future__ import annotations

import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from checklake.llm import queries, tokenizing
from checklake.llm.batches import TextBuffer
from checklake.llm.crc32c import crc32c
from checklake.llm.record_files import read_token_records, write_token_records
from checklake.llm.tokenizing import Encoder, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows

VOCABULARY = read_vocabulary(queries.RECORD_TOKENIZER)
TOKENIZER = Tokenizer.from_buffer(VOCABULARY)
ENCODERS = [Encoder(VOCABULARY), Encoder(read_vocabulary(queries.PACKING_TOKENIZER))]
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"ab Z'sé×Σ1.,<|\n\t\xa0\u2029\u0301東", "<|endoftext|>"])
)


def whole(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def bitwise_crc32c(data: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    crc = bitwise_crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def encode_texts(encoder: Encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(TextBuffer.of(pa.array(texts, pa.string())), 7)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def test_crc32c_matches_bitwise_reference():
    payloads = [
        b"123456789",
        *(np.random.default_rng(n).bytes(n) for n in (0, 59, 60, 61, 5000)),
    ]
    assert crc32c(payloads).tolist() == [0xE3069283, *map(bitwise_crc32c, payloads[1:])]


@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_FRAGMENTS.map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    for encoder in ENCODERS:
        assert encoder.by_word
        assert encode_texts(encoder, texts) == [
            [*whole(encoder.tokenizer, t), 7] for t in texts
        ]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 3)
    for text in EDGE_CASE_TEXTS:
        assert encode_texts(ENCODERS[1], [text]) == [
            [*whole(ENCODERS[1].tokenizer, text), 7]
        ]


def test_falls_back_to_full_text_when_tokenizer_does_not_split_on_punctuation():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "end.": 1, "end": 2}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert encode_texts(Encoder(tokenizer.to_str().encode()), ["end. end"]) == [
        [1, 2, 7]
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("token records")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_records(
            documents(spark, edge_case_rows()), VOCABULARY, str(path), 2
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_records_round_trip_in_id_order_with_start_offsets(spark, folder):
    records = read_token_records(spark, str(folder)).collect()
    expected = [
        (doc_id, [*whole(TOKENIZER, text), 2]) for doc_id, text in edge_case_rows()
    ]
    assert sorted(((r.doc_id, r.ids) for r in records), key=str) == sorted(
        expected, key=str
    )
    doc_ids = [record.doc_id for record in records]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert [r.start for r in records] == [
        0,
        *np.cumsum([r.n_tokens for r in records])[:-1],
    ]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in records)

    shuffled = read_token_records(spark, str(folder), seed=1).collect()
    assert shuffled != records and sorted(shuffled, key=lambda r: r.start) == records


def test_shards_are_readable_without_index(folder):
    shards = sorted((folder / "records").glob("*.tfrecord"))
    data = b"".join(shard.read_bytes() for shard in shards)
    n_records = 0
    while data:
        length, length_crc = struct.unpack_from("<QI", data)
        payload, (payload_crc,) = data[12 : 12 + length], struct.unpack_from(
            "<I", data, 12 + length
        )
        assert (length_crc, payload_crc, payload[-2:]) == (
            masked_crc(data[:8]),
            masked_crc(payload),
            b"\x02\x00",
        )
        data = data[16 + length :]
        n_records = n_records + 1
    assert len(shards) > 1 and n_records == len(edge_case_rows())


def test_handles_large_token_ids_orphaned_shards_and_corruption(spark, tmp_path):
    write_token_records(
        documents(spark, [(1, "hello")]), VOCABULARY, str(tmp_path), 70_000
    )
    (shard,) = (tmp_path / "records").glob("*.tfrecord")
    (tmp_path / "records" / "part-000000-lost.tfrecord").write_bytes(
        shard.read_bytes()[:9]
    )
    (record,) = read_token_records(spark, str(tmp_path)).collect()
    assert record.ids == [*whole(TOKENIZER, "hello"), 70_000]
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, []), VOCABULARY, str(tmp_path), 2)
    shard.write_bytes(shard.read_bytes()[:13] + b"\xff" + shard.read_bytes()[14:])
    with pytest.raises(Exception, match="CorruptRecord"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_token_records(documents(spark, []), VOCABULARY, str(tmp_path), 2)
    assert read_token_records(spark, str(tmp_path)).collect() == []
