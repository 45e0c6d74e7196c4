"""The registered forms of the operators over a folder of odd, made-up documents: columns, folds and sizes against plain code."""

import re
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from pagetally.llm import queries
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture()
def folder(odd_docs, tmp):
    odd_docs.write.parquet(f"{tmp}/documents.parquet")
    odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality", "0 toxic").write.parquet(f"{tmp}/labels.parquet")
    odd_docs.selectExpr("doc_id item_id", "text").limit(3).write.parquet(f"{tmp}/benchmark.parquet")
    return tmp


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert set(rows) == set(range(len(ODD_TEXTS)))
    return rows


def test_quality_folds_and_threshold(spark, folder):
    for i, r in by_id(queries.quality_scores(spark, folder)).items():
        assert r.held_out == (crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_sizes_of_mix_and_shards(spark, folder):
    mix, shards = by_id(queries.source_mix(spark, folder)), by_id(queries.byte_shards(spark, folder))
    for i, text in enumerate(ODD_TEXTS):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert mix[i].size == words and 0 <= mix[i].taken <= 3 * words
        data = (text or "").encode()
        assert (shards[i].size, shards[i].text_crc32, shards[i].law) == (len(data) + 16, crc32(data), "bytes")
    assert shards[5].shard == shards[6].shard  # equal texts


def test_token_files_hold_all_ids(spark, folder, tokenizer_path):
    tokenizer, start = Tokenizer.from_file(tokenizer_path), 0
    for i, r in sorted(by_id(queries.token_files(spark, folder)).items()):
        ids = tokenizer.encode(ODD_TEXTS[i] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
