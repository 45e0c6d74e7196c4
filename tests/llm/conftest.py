import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Made-up texts that are odd in some way: null, empty, blank, repeated, very long, other scripts, a token's own name.
ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "Tab\tand\nline ends\r\n", "same text", "same text", "word " * 30_000,
    "naïve café 日本語 text", "<|endoftext|>", "it's 3.5, isn't it?", "\0 zero", "x",
]


@pytest.fixture()
def odd_docs(spark):
    """Documents with odd texts, null ids' neighbours and extra columns whose names the operators use themselves."""
    rows = [(i, text, "en", None if i % 3 else "a", 0, f"kept {i}") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, length string")
