"""Write token ids to compact binary files and read them back.

A file holds the ids of consecutive documents in blocks of ``BLOCK_IDS``. A block
is coded by patched frame of reference: the block's least id is subtracted, the
differences are packed with the width that fits most of them, and the few larger
ones are stored apart as exceptions. Layout, little-endian:

    magic "PFOR0001"
    blocks: least id u32, ids u32, width u8, exceptions u32,
            packed low bits, places u32[exceptions], high parts u32[exceptions]
    index: start of each block u64[blocks], doc_id i64[docs], ids u32[docs]
    footer: blocks u64, docs u64

Ids are in the order of ``doc_id``, within a file and from file to file.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerowatch.llm.files import list_files, locate, new_file

MAGIC = b"PFOR0001"
BLOCK_IDS = 1 << 16
# Share of the differences that the packed width must hold.
PERCENTILE = 99
# Text bytes per file.
FILE_BYTES = 32 << 20
# Words whose ids a worker remembers; when full, the memory starts anew.
KNOWN_WORDS = 1 << 20
HEAD = struct.Struct("<IIBI")
FOOTER = struct.Struct("<QQ")

LOWER = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))
# A full stop or comma that ends a word, which is a token of its own.
STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \n]|$)")
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def pack_block(ids: np.ndarray) -> bytes:
    """One coded block; ``ids`` is a non-empty array of u32."""
    least = ids.min()
    rest = ids - least
    width = int(np.percentile(rest, PERCENTILE, method="higher")).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    high = (rest[places] >> np.uint32(width)).astype("<u4")
    return (HEAD.pack(int(least), len(ids), width, len(places)) + np.packbits(bits, bitorder="little").tobytes()
            + places.astype("<u4").tobytes() + high.tobytes())


def unpack_block(data: memoryview) -> np.ndarray:
    least, n, width, exceptions = HEAD.unpack_from(data)
    at = HEAD.size + (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data[HEAD.size:at], np.uint8), count=n * width, bitorder="little")
    ids = bits.reshape(n, width) @ (np.uint32(1) << np.arange(width, dtype=np.uint32)) if width else np.zeros(n, np.uint32)
    places = np.frombuffer(data, "<u4", exceptions, at)
    ids[places] += np.frombuffer(data, "<u4", exceptions, at + 4 * exceptions) << np.uint32(width)
    return ids + np.uint32(least)


class FileWriter:
    """Writes documents to one open file, holding no more than a block and the index."""

    def __init__(self, out) -> None:
        self.out, self.at, self.starts, self.docs = out, len(MAGIC), [], []
        self.pending: list[np.ndarray] = []
        self.waiting = 0
        out.write(MAGIC)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids)))
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate(self.pending) if self.pending else np.empty(0, np.uint32)
        while len(ids) >= least and len(ids):
            block = pack_block(ids[:BLOCK_IDS])
            self.starts.append(self.at)
            self.at += self.out.write(block) or len(block)
            ids = ids[BLOCK_IDS:]
        self.pending, self.waiting = [ids], len(ids)

    def close(self) -> None:
        self._flush(1)
        self.out.write(np.array(self.starts, "<u8").tobytes())
        self.out.write(np.array([d for d, _ in self.docs], "<i8").tobytes())
        self.out.write(np.array([n for _, n in self.docs], "<u4").tobytes())
        self.out.write(FOOTER.pack(len(self.starts), len(self.docs)))


def read_documents(data: memoryview) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of a file in their order."""
    blocks, docs = FOOTER.unpack_from(data, len(data) - FOOTER.size)
    at = len(data) - FOOTER.size - 12 * docs - 8 * blocks
    starts = np.frombuffer(data, "<u8", blocks, at)
    doc_ids = np.frombuffer(data, "<i8", docs, at + 8 * blocks)
    lengths = np.frombuffer(data, "<u4", docs, at + 8 * (blocks + docs))
    held, rest = iter(starts), np.empty(0, np.uint32)
    for doc_id, n in zip(doc_ids.tolist(), lengths.tolist()):
        parts = [rest]
        have = len(rest)
        while have < n:
            parts.append(unpack_block(data[int(next(held)):]))
            have += len(parts[-1])
        rest = np.concatenate(parts)
        yield doc_id, rest[:n]
        rest = rest[n:]


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins across white space.

    Most words of a corpus come again and again, so their ids are remembered.
    Texts that hold a special token, in any case, are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode().translate(LOWER) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words, whole = [], {}
        for k, text in enumerate(texts):
            data = text.encode().translate(LOWER)
            if any(s in data for s in self.special):
                whole[k] = self.tokenizer.encode(text, add_special_tokens=False).ids
                data = b""
            words.append(STOP.sub(rb" \1", data).split())
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set().union(*words).difference(self.known))
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            self.known.update(zip(some, self._encode_words([w.decode() for w in some])))
        known = self.known.__getitem__
        return [np.array(whole[k], np.uint32) if k in whole else
                np.frombuffer(b"".join(map(known, w)), np.uint32) for k, w in enumerate(words)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode the words as one text and cut its ids at the white space."""
        coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(coded.ids, np.uint32)
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = np.searchsorted(np.array(coded.offsets, np.int64).reshape(-1, 2)[:, 0], ends)
        return [ids[a:b].tobytes() for a, b in zip([0, *cuts], cuts)]


@cache
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker, which outlives its tasks."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[int]:
    """Write the ids of every text, each followed by ``end_id``; returns the ids in each file.

    ``tokenizer`` is the path of a definition that splits at white space.
    ``docs`` needs ``doc_id`` and ``text``. A null text is empty, so it has the
    end id alone. Rows without a ``doc_id`` are left out, and rows that repeat
    one are neighbours. An empty table leaves no file.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    with open(tokenizer) as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, ids_written = word_encoder(definition), TaskContext.get().partitionId(), 0
        first = next(batches, None)
        if first is None:
            return
        with new_file(folder, f"part-{part:08}.ids") as out:
            writer = FileWriter(out)
            for batch in chain([first], batches):
                for at in range(0, len(batch), 1000):
                    some = batch.slice(at, 1000)
                    texts = [t or "" for t in some.column("text").to_pylist()]
                    for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(texts)):
                        writer.add(doc_id, np.append(ids, np.uint32(end_id)))
                        ids_written += len(ids) + 1
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "ids": [ids_written]})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = (docs.repartitionByRange(1 + size // FILE_BYTES, "doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(write, "part bigint, ids bigint").collect())
    return [r["ids"] for r in sorted(counts)]


def read_token_files(spark: SparkSession, folder: str, counts: list[int]) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (u32 bytes) of every document.

    ``counts`` has the ids in each file, in the order of the files' names.
    """
    system_paths = list_files(folder, ".ids") if counts else []
    starts = np.cumsum([0, *counts]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = locate(folder)
        for number in (n for b in batches for n in b.column("id").to_pylist()):
            with system.open_input_file(system_paths[number]) as file:
                data = memoryview(file.read_buffer())
            at, rows, waiting = starts[number], [], 0
            for doc_id, ids in read_documents(data):
                rows.append((doc_id, at, ids.astype("<u4").tobytes()))
                at, waiting = at + len(ids), waiting + len(ids)
                if waiting >= 1 << 20:
                    yield _batch(rows)
                    rows, waiting = [], 0
            if rows:
                yield _batch(rows)

    files = len(system_paths)
    return spark.range(0, files, 1, max(1, files)).mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), DOCUMENTS)], schema=DOCUMENTS)
