"""Token ids in flat binary files with 64-bit document offsets.

A token table is a folder of parts. Each part has three flat little-endian files: ``.ids``
(all its documents' token ids, unsigned 16-bit where the vocabulary allows, else 32-bit),
``.offsets`` (64-bit, one more than documents: where each document starts among the ids)
and ``.docs`` (64-bit document ids). The Parquet table ``parts`` lists the parts in
order, with the number of ids and documents before each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.encoding import RUN_BYTES, encoder, read_vocabulary, runs, vocabulary_size
from creditlens.llm.workspace import one_task_each, shared_file, written

NO_ID = np.iinfo(np.int64).min  # stands in ``.docs`` for a document without an id


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, end: int | None = None) -> None:
    """Write the token ids of all documents (doc_id, text) to the new ``folder``, in ascending doc_id order.

    A null text counts as empty; ``end`` is put after each document. Rows without a doc_id
    come first. Every part is a range of doc_ids written by one task under a name of its own;
    only parts of tasks that succeeded are listed, so a repeated task leaves no trace.
    """
    spark = docs.sparkSession
    bytes_ = read_vocabulary(vocabulary_path)
    kind = "<u2" if max(vocabulary_size(encoder(bytes_).tokenizer), end or 0) <= 1 << 16 else "<u4"
    vocabulary = spark.sparkContext.broadcast(bytes_)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid4().hex}"
        system, path = shared_file(f"{folder}/{name}")
        encode = encoder(vocabulary.value).encode
        found, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        with system.open_output_stream(f"{path}.ids") as out:
            for batch in batches:
                found.append(batch.column(0).fill_null(NO_ID).to_numpy())
                for texts in runs(batch.column(1)):
                    ids, lengths = encode(texts)
                    if end is not None:
                        ids, lengths = np.insert(ids, np.cumsum(lengths), end), lengths + 1
                    out.write(ids.astype(kind).tobytes())
                    sizes.append(lengths)
        offsets, docs = np.cumsum(np.concatenate(sizes)), np.concatenate(found)
        for suffix, values in (("offsets", offsets), ("docs", docs)):
            with system.open_output_stream(f"{path}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "kind": kind, "docs": len(docs), "ids": int(offsets[-1])}])

    order = ("doc_id", F.xxhash64("text"))  # rows without a doc_id spread over parts as well
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    parts = written(ordered.mapInArrow(write, "part long, name string, kind string, docs long, ids long"), "parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts.select("*", *(F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_before") for x in ("docs", "ids"))).write.parquet(f"{folder}/parts")


def _values(path: str, kind: str) -> Callable[[int, int], np.ndarray]:
    """Reads a flat file from one place up to another: mapped into memory if local, else only these bytes are fetched."""
    system, inner = shared_file(path)
    width = np.dtype(kind).itemsize
    if isinstance(system, LocalFileSystem):
        mapped = np.memmap(inner, kind, "r") if system.get_file_info(inner).size else np.zeros(0, kind)
        return lambda start, stop: mapped[start:stop]
    file = system.open_input_file(inner)
    return lambda start, stop: np.frombuffer(file.read_at((stop - start) * width, start * width), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a token table: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in batch.to_pylist()):
            ids, *files = (_values(f"{folder}/{part['name']}.{x}", kind) for x, kind in (("ids", part["kind"]), ("offsets", "<i8"), ("docs", "<i8")))
            offsets, docs = (x(0, part["docs"] + extra) for x, extra in zip(files, (1, 0)))
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES // 4, "right")) - 1)
                bounds = offsets[first : last + 1]
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), last - first, [None, pa.py_buffer(4 * (bounds - bounds[0])), pa.py_buffer(ids(bounds[0], bounds[-1]).astype("<u4"))]
                )
                own = docs[first:last]
                columns = [pa.array(own, mask=own == NO_ID), pa.array(part["ids_before"] + bounds[:-1]), pa.array(np.diff(bounds)), data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])
                first = last

    return one_task_each(spark.read.parquet(f"{folder}/parts")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
