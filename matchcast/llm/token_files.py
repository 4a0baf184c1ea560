"""Token ids in files that training reads at random without copying.

Each file is an Arrow stream. Its batches hold sequences of equal length as
fixed-size lists, with a mask that is false where a file's last sequence is
filled up, so any sequence is a view into the mapped file. Documents follow one
another in the order of their keys and run on from sequence to sequence; a
third column tells which of them end in each sequence, and where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from matchcast.llm.tokens import load_tokenizer

#: Bytes of text that go into one file, about.
FILE_BYTES = 1 << 25
#: Ids of a batch, about.
BATCH_IDS = 1 << 19
#: Every message of an Arrow stream opens with these bytes.
MARKER = b"\xff\xff\xff\xff"


def file_schema(length: int, kind: np.dtype, key: pa.DataType, part: int) -> pa.Schema:
    ended = pa.struct([("key", key), ("end", pa.int32())])
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(ended))], metadata={"part": str(part)})


class Cutter:
    """Cuts the ids of documents laid end to end into batches of sequences."""

    def __init__(self, schema: pa.Schema, kind: np.dtype):
        self.schema, self.kind = schema, kind
        self.length = schema.field("ids").type.list_size
        self.rows = max(1, BATCH_IDS // self.length)
        self.ids: list[np.ndarray] = []
        self.waiting = self.total = self.written = 0
        self.keys: list = []
        self.ends: list[int] = []

    def add(self, key, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.ids.append(ids.astype(self.kind))
        self.waiting += len(ids)
        self.total += len(ids)
        self.keys.append(key)
        self.ends.append(self.total)
        if self.waiting >= self.rows * self.length:
            yield from self._batches(self.waiting // (self.rows * self.length) * self.rows)

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.waiting:
            yield from self._batches(-(-self.waiting // self.length))

    def _batches(self, sequences: int) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate(self.ids)
        mask = np.arange(sequences * self.length) < len(ids)
        rest = ids[len(mask):]
        ids = np.concatenate((ids, np.zeros(max(0, len(mask) - len(ids)), self.kind)))
        ends = np.array(self.ends) - self.written * self.length
        done = int(np.searchsorted(ends, len(mask), "right"))
        ended = pa.StructArray.from_arrays([
            pa.array(self.keys[:done], self.schema.field("documents").type.value_type.field("key").type),
            pa.array((ends[:done] - 1) % self.length + 1, pa.int32())], names=["key", "end"])
        for row in range(0, sequences, self.rows):
            until = min(row + self.rows, sequences)
            cuts = np.searchsorted(ends[:done], np.arange(row, until + 1) * self.length, "right")
            part = slice(row * self.length, until * self.length)
            yield pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(ids[part]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[part]), self.length),
                pa.ListArray.from_arrays(pa.array(cuts - cuts[0], pa.int32()), ended[int(cuts[0]):int(cuts[-1])])],
                schema=self.schema)
        self.ids, self.waiting = [rest], len(rest)
        self.keys, self.ends = self.keys[done:], self.ends[done:]
        self.written += sequences


def write_token_files(df: DataFrame, path: str, vocabulary: str, length: int = 2048, end_id: int = 1, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write all documents' ids to the new folder `path`, in ascending order of the key.

    A document's ids are its tokens and then `end_id`, so a null or empty text
    is one id. Null keys come first; equal keys follow in the order of their
    texts. Ids take two bytes each where the vocabulary allows it. An empty
    table gives files without sequences. Other columns are left out.
    """
    tokenizer = load_tokenizer(df.sparkSession, vocabulary)
    kind = np.dtype("<u2" if max(tokenizer.value.largest_id(), end_id) < 1 << 16 else "<u4")
    key_type = to_arrow_schema(T.StructType([df.schema[key]])).field(0).type
    documents = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def message(content: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["value"])

        # The text writer closes every row with a marker, which opens the next message.
        schema = file_schema(length, kind, key_type, TaskContext.get().partitionId())
        cutter = Cutter(schema, kind)
        yield message(schema.serialize().to_pybytes())
        for batch in batches:
            for number, value in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(np.frombuffer(tokenizer.value.encode(value), "<u4"), np.uint32(end_id))
                for made in cutter.add(number, ids):
                    yield message(made.serialize().to_pybytes()[len(MARKER):])
        for made in cutter.close():
            yield message(made.serialize().to_pybytes()[len(MARKER):])
        yield message(bytes(4))  # no further message; readers stop here

    size = documents.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    (documents.repartitionByRange(max(1, -(-size // FILE_BYTES)), "key").sortWithinPartitions("key", "text")
     .mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", MARKER.decode("latin-1")).text(path))


class TokenFile:
    """The sequences of one file, by number: views of its ids and its mask.

    Takes a path, which is mapped and not read, or the file's content.
    """

    def __init__(self, source: str | bytes | pa.Buffer):
        stream = pa.ipc.open_stream(pa.memory_map(source) if isinstance(source, str) else pa.BufferReader(source))
        self.part = int(stream.schema.metadata[b"part"])
        self.length = stream.schema.field("ids").type.list_size
        self.batches = list(stream)

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch, row = divmod(number, len(self.batches[0]))
        ids, mask = (self.batches[batch].column(c).values.slice(row * self.length, self.length) for c in (0, 1))
        return ids.to_numpy(), mask

    def documents(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """Key, place of the first id in the file, and ids of every document."""
        before, waiting, start = 0, [], 0
        for batch in self.batches:
            ids, ended = batch.column(0).values.to_numpy(), batch.column(2)
            rows = np.repeat(np.arange(len(batch)), ended.value_lengths().to_numpy())
            ended = ended.flatten()
            at = 0
            for key, end in zip(ended.field("key").to_pylist(), (rows * self.length + ended.field("end").to_numpy()).tolist()):
                yield key, start, np.concatenate([*waiting, ids[at:end]]) if waiting else ids[at:end]
                at, waiting, start = end, [], before + end
            waiting.append(ids[at:])
            before += len(ids)


def read_token_files(spark: SparkSession, path: str, key_type: str = "bigint") -> DataFrame:
    """One row per document of the files in a folder: `part`, the number of its
    file in the order of keys, `first`, the ids before it in this file, `key`,
    `n_tokens` and `ids`, as little-endian unsigned 32-bit integers."""
    fields = f"part int, first bigint, key {key_type}, n_tokens bigint, ids binary"
    schema = to_arrow_schema(T._parse_datatype_string(fields))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file, rows, size = TokenFile(content.as_buffer()), [], 0
                for key, first, ids in file.documents():
                    rows.append((file.part, first, key, len(ids), ids.astype("<u4").tobytes()))
                    size += len(ids)
                    if size >= BATCH_IDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, fields)


def with_starts(documents: DataFrame) -> DataFrame:
    """Add `start`, the ids of all documents before each, to rows of `read_token_files`.

    Reads the rows twice, so store them first without their ids.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    files = (documents.groupBy("part").agg(F.sum("n_tokens").alias("_ids"))
             .select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before")))
    return documents.join(files, "part").withColumn("start", F.col("_before") + F.col("first")).drop("_before")
