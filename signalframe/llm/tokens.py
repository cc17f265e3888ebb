"""Token-id output: documents as compressed id arrays with random access.

A corpus is written as a table of blocks. A block packs the documents of a
stretch of ids: each document's ids are serialized (two bytes an id, four for
vocabularies over 65,536) and compressed on their own with one zstandard
dictionary that all documents share. Short documents therefore compress well
and any one of them can be read without its neighbours: the block's offset
index says where its frame lies. The dictionary is stored beside the blocks, so
the folder is all that a later reader needs.

Blocks are ordered: documents ascend by id over shards, and over the blocks of
a shard, so the position of every token in the whole corpus is a prefix sum
over block totals.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.session import new_job_dir
from signalframe.sources.tables import read_table

#: Pieces that a worker remembers before it starts afresh; bounds its memory.
MAX_REMEMBERED_PIECES = 2_000_000

#: A run of spaces and line feeds with the text up to the next. Byte-level tokenizers never join
#: text across these borders, so a document's ids are those of its pieces, one after the other.
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")

#: White space that may join with a neighbouring space or line feed; texts holding any are encoded whole.
_OTHER_SPACE = re.compile(r"[^\S \n]")

#: White space of more than one character, which a tokenizer may take as a whole.
_LONG_SPACE = re.compile(r"[ \n]{2}")

#: The usual piece: a word and the punctuation behind it. A byte-level tokenizer splits it into just
#: these two parts, so the model can be asked for each directly.
_WORD_PIECE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

BLOCK_SCHEMA = ("shard int, block int, dictionary string, id_bytes int, tokens long, payload binary, "
                "doc_ids array<long>, offsets array<long>, counts array<long>")


def _byte_letters() -> dict[int, int]:
    """The printable letter by which byte-level vocabularies spell each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the letters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + others.index(b) for b in others}


BYTE_LETTERS = _byte_letters()


class Encoder(dict):
    """Text to serialized token ids, remembering the ids of pieces already seen.

    Maps what follows a space, without it, or starts with a line feed, to the ids of both.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model = self.tokenizer.model
        self.splits = _splits_at_spaces(tokenizer_json)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.id_bytes == 2 else 'I'}", *ids)

    def ids(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_REMEMBERED_PIECES:
            self.clear()
        word, marks = usual.groups() if (usual := _WORD_PIECE.fullmatch(piece)) else ("", "")
        if not word:
            out = self.ids(piece if piece.startswith("\n") else f" {piece}")
        elif marks:
            out = self[word] + self.ids(marks)
        else:
            spelled = f" {piece}".encode().decode("latin-1").translate(BYTE_LETTERS)
            out = self._packed([t.id for t in self.model.tokenize(spelled)])
        self[piece] = out
        return out

    def encode(self, text: str) -> bytes:
        if not self.splits or _OTHER_SPACE.search(text):
            return self.ids(text)
        if _LONG_SPACE.search(text):
            return b"".join(self.ids(p) if p[0] not in " \n" or p[1:2] in ("", " ", "\n") else self[p.removeprefix(" ")]
                            for p in _PIECE.findall(text))
        first, *others = text.replace("\n", " \n").split(" ")
        return b"".join([self.ids(first) if first else b"", *map(self.__getitem__, others)])


def _splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether the tokenizer is byte-level with the usual split pattern, no text normalisation and no prefix space."""
    import json

    found = json.loads(tokenizer_json)
    pre = found.get("pre_tokenizer") or {}
    return (found.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space", True)
            and not any(t.get("lstrip") or t.get("rstrip") or re.search(r"\s", t["content"])
                        for t in found.get("added_tokens", [])))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def _dictionary(docs: DataFrame, tokenizer_json: str, sample_docs: int, max_chars: int, size: int) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded, fixed sample of short documents.

    The sample holds the ``sample_docs`` documents whose ids hash lowest, less those over ``max_chars``
    characters: long documents gain nothing from a dictionary. Too few to train on: no dictionary.
    """
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    rows = (docs.join(F.broadcast(ids), "doc_id", "left_semi").where(F.length("text") <= max_chars)
            .select("doc_id", "text").limit(2 * sample_docs).collect())
    encoder = Encoder(tokenizer_json)
    samples = [encoder.encode(r["text"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()[:16]


def _codec_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, block_bytes: int = 1 << 20,
                 block_docs: int = 4096, sample_docs: int = 1000, sample_max_chars: int = 20_000,
                 dictionary_bytes: int = 1 << 16) -> str:
    """Write ``docs`` (``doc_id``, ``text``; other columns are ignored) as token blocks in the new folder ``path``; returns it.

    Every text is encoded whole and followed by ``end_id``; a null text counts
    as empty. Repeated ids keep all their rows, ordered by text. An empty table
    writes no blocks. The tokenizer file is read once, here, and sent to the tasks.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    dictionary = _dictionary(docs, tokenizer_json, sample_docs, sample_max_chars, dictionary_bytes)
    shared, name = spark.sparkContext.broadcast(tokenizer_json), dictionary_hash(dictionary)
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = _encoder(shared.value), TaskContext.get().partitionId(), 0
        codec = zstandard.ZstdCompressor(level=3, dict_data=_codec_dictionary(dictionary))
        end = np.array([end_id], f"<u{encoder.id_bytes}").tobytes()
        frames: list[bytes] = []
        ids: list[int] = []
        counts: list[int] = []
        held = 0

        def packed() -> pa.RecordBatch:
            offsets = np.cumsum([0] + [len(f) for f in frames])[:-1].tolist()
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([name]),
                 pa.array([encoder.id_bytes], pa.int32()), pa.array([sum(counts)], pa.int64()),
                 pa.array([b"".join(frames)], pa.binary()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([offsets], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64()))],
                ["shard", "block", "dictionary", "id_bytes", "tokens", "payload", "doc_ids", "offsets", "counts"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = encoder.encode(text.as_py()) + end
                frames.append(codec.compress(raw))
                ids.append(doc_id)
                counts.append(len(raw) // encoder.id_bytes)
                held += len(frames[-1])
                if held >= block_bytes or len(ids) >= block_docs:
                    yield packed()
                    frames, ids, counts, held, block = [], [], [], 0, block + 1
        if ids:
            yield packed()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))
    return path


def stored_dictionary(spark: SparkSession, path: str) -> bytes:
    """The dictionary that the blocks under ``path`` were written with."""
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])


def _frames(block: dict) -> Iterator[tuple[int, int, bytes]]:
    """Each document of a block: its id, its token count and its compressed frame."""
    ends = [*block["offsets"][1:], len(block["payload"])]
    for doc_id, count, start, end in zip(block["doc_ids"], block["counts"], block["offsets"], ends):
        yield doc_id, count, block["payload"][start:end]


def _reader(dictionary: bytes, name: str) -> zstandard.ZstdDecompressor:
    if name != dictionary_hash(dictionary):
        raise ValueError(f"the blocks were written with dictionary {name}")
    return zstandard.ZstdDecompressor(dict_data=_codec_dictionary(dictionary))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The token ids of one document written under ``path``, reading only its block and decompressing only its frame."""
    row = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).first()
    if row is None:
        return None
    frame = next(f for i, _, f in _frames(row.asDict()) if i == doc_id)
    raw = _reader(stored_dictionary(spark, path), row["dictionary"]).decompress(frame)
    return np.frombuffer(raw, f"<u{row['id_bytes']}").tolist()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents written under ``path``: id, position of the first token in the corpus, token count and checksum of the ids.

    ``ids_crc32`` is the unsigned crc32 of the ids as little-endian unsigned 32-bit integers.
    """
    dictionary = stored_dictionary(spark, path)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                reader, before, rows = _reader(dictionary, block["dictionary"]), 0, []
                for doc_id, count, frame in _frames(block):
                    ids = np.frombuffer(reader.decompress(frame), f"<u{block['id_bytes']}").astype("<u4")
                    if len(ids) != count:
                        raise ValueError(f"document {doc_id} holds {len(ids)} ids, its index says {count}")
                    rows.append((block["shard"], block["block"], doc_id, before, count, zlib.crc32(ids)))
                    before += count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] * 2 + [pa.int64()] * 4)],
                    ["shard", "block", "doc_id", "before", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    totals = blocks.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("tokens").over(earlier.orderBy("shard")), F.lit(0)).alias("s"))
    starts = (blocks.select("shard", "block", F.coalesce(
        F.sum("tokens").over(earlier.partitionBy("shard").orderBy("block")), F.lit(0)).alias("b"))
        .join(shards, "shard"))
    docs = blocks.mapInArrow(unpack, "shard int, block int, doc_id long, before long, n_tokens long, ids_crc32 long")
    return (docs.join(starts, ["shard", "block"])
            .select("doc_id", (F.col("s") + F.col("b") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def tokenize(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token blocks in a new shared folder and list what the files hold, a row a document.

    The column ``path`` names the folder, from which ``read_document`` and ``read_tokens`` read at any time.
    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = write_tokens(docs, new_job_dir(spark, "tokens"), tokenizer_file)
    return read_tokens(spark, path).withColumn("path", F.lit(path))


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token output of the whole ``documents`` table."""
    return tokenize(read_table(spark, tables, "documents"))
