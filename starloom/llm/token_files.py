"""Token ids of documents in compact binary files, in ascending order of their keys.

A file is a row of sections. A section holds some documents:

- a header of five 64-bit numbers: documents, ids, and the words of the keys,
  of the lengths and of the block table;
- the gaps between the keys, the number of ids of each document, and a table
  with the words of each block, all in Simple-8b coding;
- the blocks: ``BLOCK_IDS`` ids each in Simple-8b coding. The table tells where
  each block starts, so any of them can be decoded alone.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm import simple8b
from starloom.llm.shared_files import open_folder
from starloom.llm.tokens import encoder, vocabulary_path
from starloom.session import cut_lineage, run_dir

END_ID = 0
BLOCK_IDS = 1 << 16
SECTION_DOCUMENTS = 1000
_HEADER = 5


def encode_section(keys: np.ndarray, ids: list[np.ndarray]) -> bytes:
    """One section; ``keys`` ascend, and ``ids`` has the ids of each document."""
    joined = np.concatenate(ids).astype(np.uint64) if ids else np.zeros(0, np.uint64)
    blocks = [simple8b.pack(joined[i : i + BLOCK_IDS]) for i in range(0, len(joined), BLOCK_IDS)]
    gaps = np.diff(keys.view(np.uint64), prepend=np.uint64(0))  # wraps around, so negative keys work too
    heads = [simple8b.pack(x) for x in (gaps, np.array([len(i) for i in ids], np.uint64), np.array([len(b) for b in blocks], np.uint64))]
    header = np.array([len(keys), len(joined), *map(len, heads)], "<u8")
    return b"".join(x.astype("<u8").tobytes() for x in (header, *heads, *blocks))


def decode_section(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, ids of each document, all ids in a row) of one section."""
    words = np.frombuffer(data, "<u8")
    documents, n_ids, *sizes = map(int, words[:_HEADER])
    ends = _HEADER + np.cumsum([0, *sizes])
    counts = (documents, documents, -(-n_ids // BLOCK_IDS))
    gaps, lengths, table = (simple8b.unpack(words[a:b], n) for a, b, n in zip(ends, ends[1:], counts))
    starts = ends[-1] + np.r_[0, np.cumsum(table.astype(np.int64))]
    blocks = [simple8b.unpack(words[a:b], min(BLOCK_IDS, n_ids - i * BLOCK_IDS)) for i, (a, b) in enumerate(zip(starts, starts[1:]))]
    return np.cumsum(gaps, dtype=np.uint64).view(np.int64), lengths.astype(np.int64), np.concatenate([np.zeros(0, np.uint64), *blocks])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """Encode all texts into files below ``folder`` and return their sections.

    One row a section: (part, file, offset, size, ids). Parts and offsets follow
    the order of the keys. Null texts count as empty; every document ends with
    ``END_ID``. Rows without a key are left out; repeated keys are all kept. A
    task that runs again writes a new file, and only files of finished tasks are
    listed.
    """

    def write(batches):
        part, target = TaskContext.get().partitionId(), open_folder(folder)
        name, offset = f"part-{part:06d}-{uuid.uuid4().hex}.s8b", 0
        rows = []
        with target.open_output_stream(name) as out:
            for batch in batches:
                for start in range(0, len(batch), SECTION_DOCUMENTS):
                    some = batch.iloc[start : start + SECTION_DOCUMENTS]
                    ids = [np.frombuffer(b + END_ID.to_bytes(4, "little"), "<u4") for b in encoder(vocabulary).encode(list(some["text"]))]
                    data = encode_section(some["doc"].to_numpy(np.int64), ids)
                    out.write(data)
                    rows.append((part, name, offset, len(data), sum(map(len, ids))))
                    offset += len(data)
        yield pd.DataFrame(rows, columns=["part", "file", "offset", "size", "ids"])

    ordered = (docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), "text")
               .repartitionByRange("doc").sortWithinPartitions("doc", "text"))
    return cut_lineage(ordered.mapInPandas(write, "part int, file string, offset long, size long, ids long"))


def read_token_files(sections: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` counts the ids of all documents before it. The checksum covers the
    ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches):
        source = open_folder(folder)
        for batch in batches:
            for s in batch.itertuples(index=False):
                with source.open_input_file(s.file) as file:
                    keys, lengths, ids = decode_section(file.read_at(s.size, s.offset))
                ends = np.cumsum(lengths)
                data = memoryview(ids.astype("<u4").tobytes())
                yield pd.DataFrame({key: keys, "start": s.start + ends - lengths, "n_tokens": lengths,
                                    "ids_crc32": [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends, lengths)]})

    before = Window.orderBy("part", "offset").rowsBetween(Window.unboundedPreceding, -1)  # one row a thousand documents
    placed = sections.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    tasks = max(1, min(sections.count(), 4 * sections.sparkSession.sparkContext.defaultParallelism))
    return placed.repartition(tasks).mapInPandas(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from freshly written files."""
    folder = run_dir(spark, "token_files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, folder, vocabulary_path()), folder)
