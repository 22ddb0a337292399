"""Token ids as Arrow files of equal-length sequences.

The corpus is one stream of ids in document order, cut into sequences of a
fixed length. Each file holds record batches of two fixed-size-list columns,
``ids`` and ``mask``; a reader maps the file into memory and reaches sequence
n, or any span of tokens, by arithmetic and without copying or decoding. The
last sequence of a file is filled up with zeros whose mask is false.

``index`` beside the files is a Parquet table of the documents: file, place in
the file and number of ids. Only files that the index names belong to the
store; a task that was run again leaves its first file unnamed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.llm.batches import map_batches
from lendflow.llm.encode import chunk_encoder, utf8, vocabulary_path
from lendflow.sources.parquet import new_workspace, read_raw

SEQUENCE_TOKENS = 1024
BATCH_SEQUENCES = 256

INDEX = "part int, file string, doc_id bigint, place bigint, n_tokens bigint"


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.kind, self.waiting, self.size, self.written = length, id_type, [], 0, 0
        fields = [pa.field("ids", pa.list_(id_type, length)), pa.field("mask", pa.list_(pa.bool_(), length))]
        self.schema = pa.schema(fields)
        self.writer = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> int:
        """Appends ids; returns where they start in this file."""
        place = self.written + self.size
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.length * BATCH_SEQUENCES:
            self._flush(self.size // (self.length * BATCH_SEQUENCES) * BATCH_SEQUENCES)
        return place

    def _flush(self, sequences: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0)
        full = np.zeros(sequences * self.length, self.kind.to_pandas_dtype())
        used = min(len(ids), len(full))
        full[:used] = ids[:used]
        for at in range(0, sequences, BATCH_SEQUENCES):
            part = slice(at * self.length, min(at + BATCH_SEQUENCES, sequences) * self.length)
            mask = np.arange(part.start, part.stop) < used
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (full[part], mask)]
            self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.waiting, self.size, self.written = [ids[used:]], len(ids) - used, self.written + used

    def close(self) -> None:
        self._flush(-(-self.size // self.length))
        self.writer.close()


class SequenceReader:
    """Random access to the sequences of one file."""

    def __init__(self, uri: str):
        store, path = pyarrow.fs.FileSystem.from_uri(uri)
        local = isinstance(store, pyarrow.fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size
        self.batch = cache(lambda i: self.file.get_batch(i).column("ids").flatten().to_numpy())

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch = self.file.get_batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        mask = batch.column("mask")[row].values.to_numpy(zero_copy_only=False)
        return batch.column("ids")[row].values.to_numpy(), mask

    def span(self, place: int, n_tokens: int) -> np.ndarray:
        """``n_tokens`` ids from ``place`` on, across sequences."""
        size, parts = self.length * BATCH_SEQUENCES, []
        while n_tokens:
            part = self.batch(place // size)[place % size :][:n_tokens]
            parts.append(part)
            place, n_tokens = place + len(part), n_tokens - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, "<u4")])


def write_sequences(
    docs: DataFrame, path: str, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS, end_id: int = 1
) -> DataFrame:
    """Writes all documents in ascending ``doc_id`` order to ``path``, a new folder; returns the index.

    ``end_id`` closes each document; a null or empty text is that id alone.
    Null ids come first, and repeated ids are ordered by their texts.
    """
    vocabulary = vocabulary_path(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = chunk_encoder(vocabulary), TaskContext.get().partitionId()
        kind = pa.uint16() if max(encoder.tokenizer.get_vocab_size(), end_id) < 2**16 else pa.uint32()
        store, folder = pyarrow.fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
        with store.open_output_stream(f"{folder}/{name}") as sink:
            writer = SequenceWriter(sink, length, kind)
            for batch in batches:
                places, sizes = [], []
                for text in utf8(batch.column(1)):
                    ids = np.append(np.frombuffer(encoder.text(text), "<u4"), end_id).astype(kind.to_pandas_dtype())
                    places.append(writer.add(ids))
                    sizes.append(len(ids))
                n = len(places)
                columns = [pa.array([part] * n, pa.int32()), pa.array([f"{path}/{name}"] * n, pa.string())]
                columns += [batch.column(0), pa.array(places, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "file", "doc_id", "place", "n_tokens"])
            writer.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, write, INDEX).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def read_documents(index: DataFrame) -> DataFrame:
    """Each document as its file holds it: ``start`` in the whole stream, number of ids, and their CRC-32."""
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))

    def read(table: pa.Table) -> pa.Table:
        reader = SequenceReader(table.column("file")[0].as_py())
        places, sizes = table.column("place").to_pylist(), table.column("n_tokens").to_pylist()
        sums = [crc32(reader.span(p, n).astype("<u4").tobytes()) for p, n in zip(places, sizes, strict=True)]
        start = pa.compute.add(table.column("part_start"), table.column("place"))
        columns = [table.column("doc_id"), start, table.column("n_tokens"), pa.array(sums, pa.int64())]
        return pa.table(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = index.join(starts, "part")
    return placed.groupBy("file").applyInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def run_sequence_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as sequence files and read back."""
    return read_documents(write_sequences(read_raw(spark, root, "documents"), new_workspace(spark, "sequences")))
