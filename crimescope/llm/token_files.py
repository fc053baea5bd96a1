"""Token ids on disk, each document compressed by itself.

Short documents compress badly alone, so all share one zstandard dictionary,
trained on the id arrays of a bounded sample. A written folder holds

* ``dictionary``: one row with the dictionary and its SHA-256;
* ``packs``: documents in ascending order of id, about a megabyte of frames to
  a row. A pack names its dictionary and keeps an index: ids, numbers of
  tokens and the place of each document's frame. One document is read by
  finding its pack through the file statistics and unpacking its frame alone.

A frame holds a document's ids as little-endian unsigned 32-bit integers. Both
tables are Parquet, so files are committed whole, tasks can be repeated, and
any file system that Spark reads will do.
"""

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.token_counts import PIECE_START, _can_splice, _load

END_ID = 0
DICTIONARY_BYTES = 1 << 16
# The dictionary is trained on about this many documents of at most this many bytes.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 1 << 14
PACK_BYTES = 1 << 20
BLOCK_CHARS = 1 << 20
# Pieces of text whose ids a task remembers.
HELD_PIECES = 1 << 19

PACK_SCHEMA = (
    "shard int, before long, tokens long, first_id long, last_id long, dictionary string, "
    "doc_ids array<long>, n_tokens array<long>, ends array<long>, frames binary"
)


def _blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """``text`` in blocks of about ``size``, cut where tokens never join."""
    at = 0
    while at < len(text):
        cut = PIECE_START.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class Encoder:
    """Encodes texts to packed ids, each distinct piece of text once."""

    def __init__(self, name: str, definition: bytes):
        self.tokenizer = _load(name, definition)
        self.pieces = _can_splice(self.tokenizer)
        self.held: dict[str, bytes] = {}
        if self.pieces:
            # A character of a byte-level token stands for one byte of text.
            self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
            for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
                self.sizes[number] = len(token)
            for number, token in self.tokenizer.get_added_tokens_decoder().items():
                self.sizes[number] = len(token.content.encode())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        """Encodes pieces that begin with a space in one go, since each splits
        off from what is before it, and cuts the ids where pieces end."""
        text = "".join(pieces)
        ids = self._ids(text)
        ends = np.cumsum(list(map(len, pieces if text.isascii() else map(str.encode, pieces))))
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
        packed = ids.tobytes()
        self.held.update(zip(pieces, [packed[a:b] for a, b in zip([0, *cuts], cuts, strict=False)], strict=True))

    def encode(self, text: str) -> bytes:
        if not self.pieces:
            return self._ids(text).tobytes()
        parts = []
        for block in _blocks(text):
            first, *pieces = PIECE_START.split(block)
            new = set(pieces).difference(self.held)
            if len(self.held) + len(new) > HELD_PIECES:
                self.held, new = {}, set(pieces)
            if new:
                self._learn(list(new))
            if first not in self.held:
                self.held[first] = self._ids(first).tobytes()
            parts.append(self.held[first])
            parts += map(self.held.__getitem__, pieces)
        return b"".join(parts)


@lru_cache(maxsize=1)
def _encoder(name: str, definition: bytes) -> Encoder:
    """One per worker process, so that tasks profit from what earlier ones encoded."""
    return Encoder(name, definition)


def _train(samples: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; of too few samples, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))


def train_dictionary(texts: DataFrame, task_encoder, size: int = DICTIONARY_BYTES, documents: int = SAMPLE_DOCUMENTS) -> bytes:
    """Trains on the ids of about ``documents`` short texts, chosen by a hash of their id."""
    share = min(1.0, documents / max(texts.count(), 1))
    chosen = texts.where((F.pmod(F.xxhash64("id", F.lit(41)), F.lit(1 << 30)) < share * (1 << 30)) & (F.octet_length("text") <= SAMPLE_BYTES))

    def ids(batches):
        encode = task_encoder()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(encode, batch.column(1).to_pylist()), pa.binary())], names=["id", "ids"])

    rows = chosen.mapInArrow(ids, "id long, ids binary").collect()
    return _train(sorted(bytes(r.ids) for r in rows), size)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, pack_bytes: int = PACK_BYTES,
) -> None:
    """Encodes every whole text and writes the ids to the new folder ``path``.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library, read once
    on the driver. No special tokens are added; their strings inside a text are
    treated as the library does by default. ``end_id`` ends each document, so a
    null or empty text has this id alone. Ids of documents are whole numbers;
    rows without one come first, rows with equal ids in the order of a hash of
    their text. Other columns are left out. An empty table gives empty files.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    name, end = os.path.basename(tokenizer_file), array("I", [end_id]).tobytes()

    def task_encoder():
        encode = _encoder(name, definition).encode
        return lambda text: encode(text) + end

    texts = _texts(documents, id_col, text_col)
    dictionary = train_dictionary(texts, task_encoder)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark = documents.sparkSession
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def packs(batches):
        encode, shared = task_encoder(), zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=shared, write_content_size=True)
        shard, before = TaskContext.get().partitionId(), 0
        ids, tokens, frames, size = [], [], [], 0

        def pack():
            known = [x for x in ids if x is not None]
            row = {
                "shard": shard, "before": before, "tokens": sum(tokens), "first_id": min(known, default=None), "last_id": max(known, default=None),
                "dictionary": digest, "doc_ids": ids, "n_tokens": tokens, "ends": np.cumsum([len(x) for x in frames]).tolist(), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_PACKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packed = encode(text.as_py())
                ids.append(doc_id)
                tokens.append(len(packed) // 4)
                frames.append(compressor.compress(packed))
                size += len(frames[-1]) + 16
                if size >= pack_bytes:
                    yield pack()
                    before += sum(tokens)
                    ids, tokens, frames, size = [], [], [], 0
        if ids:
            yield pack()

    order = ["id", F.xxhash64("text")]
    placed = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.mapInArrow(packs, PACK_SCHEMA).write.parquet(f"{path}/packs")


_LONGS = pa.list_(pa.int64())
_PACKS = pa.schema([
    ("shard", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("dictionary", pa.string()), ("doc_ids", _LONGS), ("n_tokens", _LONGS), ("ends", _LONGS), ("frames", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents written to ``path``: doc_id, start (ids of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit integers).

    With ``doc_ids``, only packs that may hold these are read, and only their
    frames are unpacked."""
    found = spark.read.parquet(f"{path}/dictionary").first()
    digest, dictionary = found.sha256, bytes(found.dictionary)
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary in {path} is damaged")
    packs = spark.read.schema(PACK_SCHEMA).parquet(f"{path}/packs")
    # One row per file written, so small enough to be summed in one place.
    shards = packs.groupBy("shard").agg(F.sum("tokens").alias("all")).collect()
    starts, total = {}, 0
    for row in sorted(shards, key=lambda r: r.shard):
        starts[row.shard] = total
        total += row["all"]
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        near = [F.col("first_id").between(None, None)] if not wanted else [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in sorted(wanted)]
        held = near[0]
        for more in near[1:]:
            held |= more
        packs = packs.where(held)

    def unpack(batches):
        shared = zstandard.ZstdCompressionDict(dictionary)
        decompressor = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError(f"a pack in {path} was written with another dictionary")
                start, begin, rows = starts[row["shard"]] + row["before"], 0, []
                for doc_id, n, end in zip(row["doc_ids"], row["n_tokens"], row["ends"], strict=True):
                    if wanted is None or doc_id in wanted:
                        rows.append((doc_id, start, n, decompressor.decompress(row["frames"][begin:end])))
                    start, begin = start + n, end
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    return packs.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
