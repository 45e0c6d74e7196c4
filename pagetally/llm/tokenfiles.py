"""Token files: each document's ids compressed by themselves, with a shared dictionary and an index.

A folder holds

* ``dictionary.zdict``, the zstandard dictionary that all files share,
* ``shard-*.tok``, documents in ascending ``doc_id`` order, and
* ``manifest.json``: the dictionary's hash, the width of an id in bytes, and each
  shard's name, documents, tokens and first and last ``doc_id``.

A shard is a sequence of zstandard frames, one for each document, then its index
(little-endian 64-bit integers: doc_id, end of the frame and number of tokens of
every document, and whether the id is null) and the number of documents.  The
sixteen bytes at the end are that number and the start of the dictionary's hash,
so a short document is read with three small reads.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from pagetally.llm.tokens import encode_documents, encoded_rows, filled_texts

#: Documents of at most so many characters, and how many of them, the dictionary is trained on.
SAMPLE_CHARACTERS, SAMPLE_DOCUMENTS = 20_000, 600
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
INDEX_COLUMNS = 4
#: Compressed bytes read and decoded at once.
READ_BYTES = 4 << 20


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.rstrip("/"))


def _read(path: str) -> bytes:
    files, name = _at(path)
    with files.open_input_stream(name) as file:
        return file.read()


def _write(path: str, data: bytes) -> None:
    files, name = _at(path)
    with files.open_output_stream(name) as file:
        file.write(data)


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for id arrays like ``samples``; the samples themselves if they are too few to train on."""
    if not samples:
        return b""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _zstd_options(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = 0) -> dict:
    """Encodes every whole text and writes token files into the new folder ``path``; returns the manifest.

    A null text counts as empty.  Rows with equal ids stay next to each other,
    ordered by text; a null id comes first.  Texts are dealt by ranges of ids, so
    every shard is written by one task as its rows arrive.  A task that runs
    twice writes two files, of which the manifest names one.

    The dictionary is trained on the ids of the `SAMPLE_DOCUMENTS` documents with
    the smallest hashed ids, of those with at most `SAMPLE_CHARACTERS` characters.
    """
    files, folder = _at(path)
    files.create_dir(folder)
    short = docs.where(F.length("text").between(1, SAMPLE_CHARACTERS)).select("doc_id", "text")
    sample = short.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_DOCUMENTS)
    ids = [np.frombuffer(r.tokens, "<u4") for r in encode_documents(sample, tokenizer_path, end_id).select("tokens").collect()]
    with open(tokenizer_path, encoding="utf-8") as file:
        described = json.load(file)
    most = max([end_id or 0, *described["model"]["vocab"].values(), *(t["id"] for t in described["added_tokens"])])
    width = 2 if most < 1 << 16 else 4
    dictionary = train_dictionary([x.astype(f"<u{width}").tobytes() for x in ids])
    digest = hashlib.sha256(dictionary).hexdigest()
    _write(f"{path}/dictionary.zdict", dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, **_zstd_options(dictionary))
        name, end, index = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.tok", 0, []
        files, folder = _at(path)
        with files.open_output_stream(f"{folder}/{name}") as file:
            for ids, found in encoded_rows(batches, tokenizer_path, end_id):
                for doc_id, tokens in zip(ids.to_pylist(), found):
                    tokens = np.frombuffer(tokens, "<u4")
                    frame = packer.compress(tokens.astype(f"<u{width}").tobytes())
                    file.write(frame)
                    end += len(frame)
                    index.append((doc_id or 0, end, len(tokens), doc_id is None))
            file.write(np.array(index, "<i8").reshape(-1, INDEX_COLUMNS).T.tobytes())
            file.write(struct.pack("<q", len(index)) + bytes.fromhex(digest[:16]))
        if index:
            yield pa.RecordBatch.from_pylist([{
                "name": name, "documents": len(index), "tokens": sum(x[2] for x in index), "first": index[0][0], "last": index[-1][0],
            }])

    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = filled_texts(ranged).mapInArrow(
        write, "name string, documents long, tokens long, first long, last long")
    manifest = {"dictionary_sha256": digest, "id_bytes": width, "shards": sorted((r.asDict() for r in shards.collect()), key=lambda s: s["name"])}
    _write(f"{path}/manifest.json", json.dumps(manifest).encode())
    return manifest


class Shard:
    """One open token file."""

    def __init__(self, path: str, manifest: dict, name: str, dictionary: bytes):
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"{path}/dictionary.zdict is not the dictionary that the files were written with")
        files, folder = _at(path)
        self.file = files.open_input_file(f"{folder}/{name}")
        size = self.file.size()
        count, digest = struct.unpack("<q8s", self.file.read_at(16, size - 16))
        if digest.hex() != manifest["dictionary_sha256"][:16]:
            raise ValueError(f"{name} was written with another dictionary")
        width = 8 * INDEX_COLUMNS * count
        self.ids, self.ends, self.lengths, self.null = np.frombuffer(self.file.read_at(width, size - 16 - width), "<i8").reshape(INDEX_COLUMNS, count)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.id_type = f"<u{manifest['id_bytes']}"
        self.unpacker = zstandard.ZstdDecompressor(**_zstd_options(dictionary))

    def read(self, first: int, last: int) -> list[bytes]:
        """Ids of the documents at places ``first`` to ``last - 1``, as little-endian unsigned 32-bit bytes."""
        start = int(self.starts[first])
        data = memoryview(self.file.read_at(int(self.ends[last - 1]) - start, start))
        frames = (data[a - start : b - start] for a, b in zip(self.starts[first:last].tolist(), self.ends[first:last].tolist()))
        return [np.frombuffer(self.unpacker.decompress(frame), self.id_type).astype("<u4").tobytes() for frame in frames]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files in ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` is the number of ids of all documents before it, over all files;
    ``tokens`` are little-endian unsigned 32-bit ids.  Each shard is read by one
    task, some megabytes at a time.
    """
    manifest, dictionary = json.loads(_read(f"{path}/manifest.json")), _read(f"{path}/dictionary.zdict")
    before = np.cumsum([0, *(s["tokens"] for s in manifest["shards"])]).tolist()
    shards = [(s["name"], start) for s, start in zip(manifest["shards"], before)]
    described = {k: v for k, v in manifest.items() if k != "shards"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(path, described, row["name"], dictionary)
                starts = row["start"] + np.cumsum(shard.lengths) - shard.lengths
                first = 0
                while first < len(shard.ids):
                    last = max(first + 1, int(np.searchsorted(shard.ends, shard.starts[first] + READ_BYTES, "right")))
                    at = slice(first, last)
                    yield pa.record_batch(
                        [pa.array(shard.ids[at], mask=shard.null[at].astype(bool)), pa.array(starts[at]), pa.array(shard.lengths[at]),
                         pa.array(shard.read(first, last), pa.binary())],
                        names=["doc_id", "start", "n_tokens", "tokens"],
                    )
                    first = last

    named = spark.createDataFrame(shards, "name string, start long").repartition(max(1, len(shards)), "name")
    return named.mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")


def read_document(path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, read without the rest of its file; None if there is no such id."""
    manifest = json.loads(_read(f"{path}/manifest.json"))
    for described in manifest["shards"]:
        if described["first"] <= doc_id <= described["last"]:
            shard = Shard(path, manifest, described["name"], _read(f"{path}/dictionary.zdict"))
            if len(at := np.flatnonzero((shard.ids == doc_id) & (shard.null == 0))):
                return np.frombuffer(shard.read(int(at[0]), int(at[0]) + 1)[0], "<u4")
    return None
