"""Token-id files: byte planes of id blocks, each compressed on its own, with an index of chunks and documents.

Ids are 32-bit numbers of which the high bytes say little. A block of ids is therefore transposed: first the lowest byte
of every id, then the next, and so on. Each of these planes is compressed with zstandard; a plane of zeros takes no
bytes. The layout of a file:

- the planes of block 0, of block 1, ...
- an Arrow stream with a row for each block: ``at`` (where it starts), ``n_ids``, ``sizes`` (compressed, by plane)
- an Arrow stream with a row for each document: ``key``, ``n_tokens``
- the lengths of these two streams (two little-endian 64-bit numbers) and the mark ``IDPLANE1``

A training job reads single blocks by the index. Files hold documents in ascending order of their key.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.files import create, open_file
from millrace.llm.tokens import encoder, tokenizer_json
from millrace.llm.words import slices
from millrace.session import scratch_path, ship_package, stored, table

BLOCK_IDS = 1 << 18
MARK = b"IDPLANE1"
END_ID = 1


def pack(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The four compressed byte planes of a block, the lowest bytes first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.compress(p.tobytes(), level) if p.any() else b"" for p in planes]


def unpack(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block from its planes."""
    out = np.zeros((n_ids, 4), np.uint8)
    for i, plane in enumerate(planes):
        if plane:
            out[:, i] = np.frombuffer(zstandard.decompress(plane, n_ids), np.uint8)
    return out.view("<u4").reshape(-1)


class IdFile:
    """Reads a file by its index."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        size = self.file.size()
        blocks, documents, mark = struct.unpack("<QQ8s", self.file.read_at(24, size - 24))
        if mark != MARK:
            raise ValueError(f"{uri} is no token-id file")
        tail = self.file.read_at(blocks + documents, size - 24 - blocks - documents)
        self.blocks = pa.ipc.open_stream(tail[:blocks]).read_all()
        self.documents = pa.ipc.open_stream(tail[blocks:]).read_all()

    def block(self, number: int) -> np.ndarray:
        row = self.blocks.slice(number, 1).to_pylist()[0]
        data, planes = self.file.read_at(sum(row["sizes"]), row["at"]), []
        for size in row["sizes"]:
            planes.append(data[:size])
            data = data[size:]
        return unpack(planes, row["n_ids"])

    def texts(self) -> Iterator[tuple[object, np.ndarray]]:
        """Each document's key and ids, holding little more than one document at a time."""
        held, number = np.zeros(0, np.uint32), 0
        for batch in self.documents.to_batches(max_chunksize=10_000):
            for key, n in zip(batch["key"].to_pylist(), batch["n_tokens"].to_pylist()):
                more = [held]
                while sum(map(len, more)) < n:
                    more.append(self.block(number))
                    number += 1
                held = np.concatenate(more) if len(more) > 1 else held
                yield key, held[:n]
                held = held[n:]


def write_ids(docs: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id", text: str = "text",
              end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode every text, append ``end_id`` to each and write the ids under ``folder`` in ascending order of ``key``.

    Null texts have the end id alone; null keys come first; rows with the same key are ordered by their texts. Returns
    the table of files, ``(part, file, n_documents, n_ids)``, stored in the shared folder. Only files named there count.
    """
    ship_package(docs.sparkSession)
    definition = tokenizer_json(tokenizer_path)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, held, n_held, at = None, None, [], 0, 0
        blocks, documents = [], []
        own = encoder(definition)

        def write(ids: np.ndarray) -> None:
            nonlocal at
            planes = pack(ids)
            out.write(b"".join(planes))
            blocks.append({"at": at, "n_ids": len(ids), "sizes": [len(p) for p in planes]})
            at += sum(map(len, planes))

        for batch in slices(batches):
            if out is None:
                uri, out = create(folder, ".ids")
            ids, counts = own.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            documents.append(pa.record_batch([batch["key"], pa.array(counts + 1)], ["key", "n_tokens"]))
            held.append(ids)
            n_held += len(ids)
            if n_held >= block_ids:
                ids = np.concatenate(held)
                whole = n_held // block_ids * block_ids
                for start in range(0, whole, block_ids):
                    write(ids[start:start + block_ids])
                held, n_held = [ids[whole:]], n_held - whole
        if out is None:
            return
        if n_held:
            write(np.concatenate(held))
        schema = pa.schema({"at": pa.int64(), "n_ids": pa.int64(), "sizes": pa.list_(pa.int64())})
        index = [stream(pa.Table.from_pylist(blocks, schema)), stream(pa.Table.from_batches(documents))]
        with out:
            out.write(b"".join(index) + struct.pack("<QQ8s", *map(len, index), MARK))
        yield pa.record_batch({"part": [TaskContext.get().partitionId()], "file": [uri],
                               "n_documents": [sum(d.num_rows for d in documents)],
                               "n_ids": [sum(b["n_ids"] for b in blocks)]})

    return stored(rows.mapInArrow(task, "part long, file string, n_documents long, n_ids long"), "id-files")


def stream(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def read_ids(files: DataFrame, key_type: str = "long", with_ids: bool = True) -> DataFrame:
    """One row for each document in the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked, ``ids``.

    ``start`` is the number of ids before the document over all files. ``ids_crc32`` covers its ids as little-endian
    32-bit numbers.
    """
    ship_package(files.sparkSession)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, start in (r.values() for b in batches for r in b.to_pylist()):
            rows, size = [], 0
            for key, ids in IdFile(uri).texts():
                rows.append((key, start, len(ids), zlib.crc32(ids.tobytes()), *[ids.astype(np.int32)] * with_ids))
                start += len(ids)
                size += len(ids)
                if len(rows) == 10_000 or with_ids and size > 4_000_000:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    schema = f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*rows)], [c.split()[0] for c in schema.split(", ")])

    return placed.repartition(files.count() or 1, "file").mapInArrow(task, schema)


def encoded_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the ids of ``docs`` to a new folder of the shared storage and describe every document from the files."""
    spark = docs.sparkSession
    files = write_ids(docs, scratch_path(spark, "ids"), tokenizer_path)
    return read_ids(files, docs.schema["doc_id"].dataType.simpleString(), with_ids=False)


def document_token_ids(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the files written for them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoded_documents(table(spark, base, "documents"), f"{folder}/word_bpe_49k.json")
