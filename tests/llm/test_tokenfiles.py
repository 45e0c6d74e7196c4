import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from pagetally.llm.tokenfiles import read_document, read_token_files, write_token_files
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("prefix", ["", "file://", "file:"])
def test_documents_come_back_from_the_files(spark, odd_docs, tokenizer_path, tmp, prefix):
    path = f"{prefix}{tmp}/tokens"
    manifest = write_token_files(odd_docs.repartition(3), path, tokenizer_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == list(range(len(ODD_TEXTS)))
    start = 0
    for r in rows:
        ids = tokenizer.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids == read_document(path, r.doc_id).tolist()
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    assert read_document(path, 10**9) is None
    assert sum(s["tokens"] for s in manifest["shards"]) == start


def test_null_and_repeated_ids_and_no_documents(spark, tokenizer_path, tmp):
    rows = [(None, "first"), (3, "b"), (3, "a"), (-2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_files(docs, f"{tmp}/some", tokenizer_path)
    assert [r.doc_id for r in sorted(read_token_files(spark, f"{tmp}/some").collect(), key=lambda r: r.start)] == [None, -2, 3, 3]
    write_token_files(docs.where("false"), f"{tmp}/none", tokenizer_path)
    assert read_token_files(spark, f"{tmp}/none").collect() == []


def test_another_dictionary_is_refused(spark, odd_docs, tokenizer_path, tmp):
    write_token_files(odd_docs, tmp, tokenizer_path)
    with open(os.path.join(tmp, "dictionary.zdict"), "ab") as file:
        file.write(b"x")
    with pytest.raises(ValueError):
        read_document(tmp, 1)
