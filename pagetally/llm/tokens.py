"""Token ids of whole texts, encoded inside Spark tasks."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

#: Text pieces whose ids a worker remembers, about 80 MB at most.
REMEMBERED_PIECES = 350_000
#: Marks a piece that no space precedes.
START = "\0"
#: A space next to other white space.
BESIDE_SPACE = re.compile(r" [^\S ]|[^\S ] ")
#: Byte-level vocabularies write visible Latin-1 bytes as themselves and the other bytes, in order, from U+0100 on.
BYTE_CHARACTERS = {
    byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
#: How they write a space.
SPACE = chr(BYTE_CHARACTERS[0x20])
#: Rows encoded and handed on together.
ROWS_AT_ONCE = 1000


def plain_name(token: dict) -> bool:
    """Whether an added token is found alike in a whole text and in its pieces: a name in angle brackets, without spaces."""
    return bool(re.fullmatch(r"<\S*>", token["content"])) and not any(token.get(x) for x in ("single_word", "lstrip", "rstrip"))


class TextEncoder:
    """Encodes whole texts with one tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    A byte-level tokenizer that splits at word boundaries always starts a new
    piece at a single space between two visible characters.  Texts are cut
    there, and the ids of each piece are remembered, which is many times faster
    than encoding every text anew and gives the same ids.  Other tokenizers
    encode each text in one go.  A special token's name in a text, such as
    ``<|endoftext|>``, becomes that token's single id, as is the tokenizer's default.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        splitter = described.get("pre_tokenizer") or {}
        self.by_piece = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space", True)
            and not described.get("normalizer")
            and not described["model"].get("ignore_merges")
            and all(map(plain_name, described.get("added_tokens") or []))
        )
        self.known: dict[str, bytes] = {}

    def _word_ids(self, word: str) -> bytes:
        """Ids of one word of letters, with or without a space before it, straight from the merge model."""
        if word.isascii():
            visible = SPACE + word[1:] if word[0] == " " else word
        else:
            visible = word.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)
        found = self.tokenizer.model.tokenize(visible)
        return pack(f"<{len(found)}I", *[x.id for x in found])

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if not self.by_piece:
            return self._ids(texts)
        cut = [pieces(text) for text in texts]
        found = [list(map(self.known.get, text)) for text in cut]
        gaps = [[i for i, ids in enumerate(text) if ids is None] if None in text else () for text in found]
        new = list({text[i] for text, at in zip(cut, gaps) for i in at})
        learnt = dict(zip(new, self._piece_ids(new)))
        for text, ids, at in zip(cut, found, gaps):
            for i in at:
                ids[i] = learnt[text[i]]
        room = REMEMBERED_PIECES - len(self.known)
        self.known.update(learnt if room >= len(learnt) else islice(learnt.items(), max(0, room)))
        return [b"".join(ids) for ids in found]

    def _piece_ids(self, new: list[str]) -> list[bytes]:
        """Ids of unseen pieces.  Most are a word; full stops and commas after it are a token of their own."""
        ids, mixed = [], []
        for piece in new:
            stem = piece.rstrip(".,")
            if (stem[1:] if stem[:1] == START else stem).isalpha():
                found = self.known.get(stem) or self._word_ids(_text(stem))
                ids.append(found + self._mark_ids(piece[len(stem):]) if len(stem) < len(piece) else found)
            else:
                mixed.append(len(ids))
                ids.append(piece)
        for at, found in zip(mixed, self._ids([_text(ids[at]) for at in mixed])):
            ids[at] = found
        return ids

    def _mark_ids(self, marks: str) -> bytes:
        """Ids of full stops and commas."""
        found = self.known.get(START + marks)
        if found is None:
            found = self._ids([marks])[0]
            if len(marks) < 4:
                self.known[START + marks] = found
        return found


def _text(piece: str) -> str:
    return piece[1:] if piece[:1] == START else " " + piece


def pieces(text: str) -> list[str]:
    """The text cut at each single space that stands between two visible characters.

    A piece stands for a space and the characters after it; one that begins with
    `START` stands for just the characters after that mark.
    """
    cut = text.split(" ")
    cut[0] = START + cut[0]
    if "" not in cut and START not in text and not BESIDE_SPACE.search(text):
        return cut
    joined = [cut[0]]
    for piece in cut[1:]:
        # A space beside other white space belongs to the run around it.
        if not piece or piece[0].isspace() or piece[0] == START or joined[-1][-1].isspace() or joined[-1] == START:
            joined[-1] = START + _text(joined[-1]) + " " + piece
        else:
            joined.append(piece)
    return joined


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder of a tokenizer file."""
    return TextEncoder(path)


def encoded_rows(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int | None
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The ids and the tokens of some documents at a time, from batches of ``doc_id`` and ``text``.

    Steps that use tokens take them from here, inside their own tasks: handing them
    to a second Python step would hold them, and the encoder, twice.
    """
    with_ids = encoder(tokenizer_path)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part.column(0), [ids + end for ids in with_ids.encode(part.column(1).to_pylist())]


def filled_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, a null text as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int | None = 0) -> DataFrame:
    """``doc_id`` and ``tokens``: the ids of each whole text, then the end id if one is given.

    Tokens are bytes, four per id, little-endian.  A null text counts as empty.
    Other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens in encoded_rows(batches, tokenizer_path, end_id):
            yield pa.record_batch([ids, pa.array(tokens, pa.binary())], names=["doc_id", "tokens"])

    rows = filled_texts(docs)
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens binary")
