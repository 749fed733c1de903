"""Token files: the ids of a corpus in document order, stored as bit planes.

A file holds fixed-size blocks of ids. A block is transposed into planes (the
first bytes of all its ids, then the second bytes, ...; or single bits), and
each plane is compressed with zstandard: high planes of small ids shrink to
almost nothing. The footer keeps the block index and the documents, so a
reader can fetch any block alone.

    magic | planes of block 0, planes of block 1, ... | documents (Arrow) | footer (JSON) | two lengths | magic

Every task writes files of its own name, and Spark commits the list of files
(the manifest) in one step. Files of lost or repeated tasks are in no manifest.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodspark.llm.byte_tokens import encoder

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
MANIFEST = "position long, path string, n_docs long, n_ids long"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The byte planes (4) or bit planes (32) of unsigned 32-bit ids."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [np.packbits(column).tobytes() for column in table.T]
    return [column.tobytes() for column in table.T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` split."""
    if len(planes) == 32:
        rows = [np.unpackbits(np.frombuffer(p, np.uint8), count=n_ids) for p in planes]
        table = np.packbits(np.stack(rows, axis=1), axis=1, bitorder="little")
    else:
        table = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    return np.ascontiguousarray(table).view("<u4").ravel()


class _Writer:
    def __init__(self, path: str, bits: bool, block_ids: int):
        system, inner = pafs.FileSystem.from_uri(path)
        self.out, self.bits, self.size = system.open_output_stream(inner), bits, 4 * block_ids
        self.out.write(MAGIC)
        self.at, self.waiting, self.blocks = len(MAGIC), bytearray(), []
        self.pack = zstandard.ZstdCompressor(level=3).compress

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        while len(self.waiting) >= self.size:
            self._block(bytes(self.waiting[:self.size]))
            del self.waiting[:self.size]

    def _block(self, ids: bytes) -> None:
        planes = [self.pack(p) for p in to_planes(np.frombuffer(ids, "<u4"), self.bits)]
        self.blocks.append({"at": self.at, "n_ids": len(ids) // 4, "planes": [len(p) for p in planes]})
        self.out.write(b"".join(planes))
        self.at += sum(map(len, planes))

    def close(self, documents: pa.Table) -> None:
        if self.waiting:
            self._block(bytes(self.waiting))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        listed, footer = sink.getvalue().to_pybytes(), json.dumps({"blocks": self.blocks}).encode()
        self.out.write(listed + footer + struct.pack("<QQ", len(listed), len(footer)) + MAGIC)
        self.out.close()


def read_file(path: str) -> tuple[pa.Table, Iterator[np.ndarray]]:
    """The documents of a file (id and number of token ids) and its blocks of ids in order."""
    system, inner = pafs.FileSystem.from_uri(path)
    source = system.open_input_file(inner)
    end = source.size() - len(MAGIC) - 16
    tail = source.read_at(16 + len(MAGIC), end)
    if tail[16:] != MAGIC:
        raise ValueError(f"{path} is not a complete token file")
    n_listed, n_footer = struct.unpack("<QQ", tail[:16])
    footer = json.loads(source.read_at(n_footer, end - n_footer))
    documents = pa.ipc.open_stream(source.read_at(n_listed, end - n_footer - n_listed)).read_all()

    def blocks() -> Iterator[np.ndarray]:
        unpack = zstandard.ZstdDecompressor().decompress
        for block in footer["blocks"]:
            data, at, planes = source.read_at(sum(block["planes"]), block["at"]), 0, []
            for size in block["planes"]:
                planes.append(unpack(data[at:at + size]))
                at += size
            yield from_planes(planes, block["n_ids"])

    return documents, blocks()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, *, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, bits: bool = False,
                      block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending document order.

    ``folder`` must be new and readable by all executors. Returns the manifest: files in
    order, with their numbers of documents and ids. A NULL text counts as empty; NULL ids
    come first; rows that share an id are all written. No documents give an empty manifest.
    """
    end = struct.pack("<I", end_id)

    def write(batches):
        writer, ids, sizes = None, [], []
        for batch in batches:
            if writer is None:
                path = f"{folder}/ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
                writer = _Writer(path, bits, block_ids)
            found = encoder(tokenizer_path).encode(batch.column(1).to_pylist())
            for text_ids in found:
                writer.add(text_ids + end)
            ids.append(batch.column(0))
            sizes.extend(len(x) // 4 + 1 for x in found)
        if writer is not None:
            writer.close(pa.table({"id": pa.chunked_array(ids), "n_ids": pa.array(sizes, pa.int64())}))
            yield pa.RecordBatch.from_pydict({
                "position": [TaskContext.get().partitionId()], "path": [path],
                "n_docs": [len(sizes)], "n_ids": [sum(sizes)]})

    system, inner = pafs.FileSystem.from_uri(folder)
    system.create_dir(inner)
    (docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")))
     .repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def read(batches):
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                documents, blocks = read_file(path)
                waiting = bytearray()
                for part in documents.to_batches(max_chunksize=500):
                    starts, texts = [], []
                    for n_ids in part.column(1).to_pylist():
                        while len(waiting) < 4 * n_ids:
                            waiting += next(blocks).tobytes()
                        texts.append(bytes(waiting[:4 * n_ids]))
                        del waiting[:4 * n_ids]
                        starts.append(start)
                        start += n_ids
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(starts, pa.int64()), pa.array(texts, pa.binary())],
                        names=["doc_id", "start", "ids"])

    # One task for each file; the list itself has one row a file.
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(read, f"doc_id {id_type}, start long, ids binary"))
