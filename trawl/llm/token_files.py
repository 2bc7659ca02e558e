"""Token ids on disk: each document compressed alone, with a shared dictionary.

A short document alone compresses badly, and with its neighbours it can't be
read alone. So a zstandard dictionary is trained on the serialised ids of a
sample, and every document becomes a frame of its own. Frames lie in
containers in ascending order of the documents' ids:

    b"TOK1"  sha256 of the dictionary (32 bytes)  bytes an id (u1)  documents (u4)
    ids of documents (i8 each)  known (u1 each)  numbers of tokens (u4 each)
    offsets of frames (u4 each, and the end)  frames

Spark writes and reads the containers as binary values of a Parquet table, so
the files can lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import encoded

HEAD = "<4s32sBI"
CONTAINER = 1 << 20  # bytes of frames in a container
SAMPLE, SAMPLE_BYTES, DICTIONARY = 2000, 16_384, 65_536  # documents, their longest text, bytes of the dictionary

TABLE = "part int, first_id long, last_id long, tokens_before long, n_tokens long, container binary"


def trained(sample: list[bytes]) -> bytes:
    """A dictionary for texts like the sample; too small a sample serves as it is."""
    try:
        return zstandard.train_dictionary(DICTIONARY, sample).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[:DICTIONARY]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the ids of every row's text, ``end`` appended, to ``folder``
    (new), with the tables ``dictionary`` and ``containers``.

    The dictionary is trained on the SAMPLE documents with the least hash
    among those of SAMPLE_BYTES at most. Null and empty texts are ``end``
    alone; rows without id come first; rows of one id lie in order of their
    text's hash.
    """
    spark = docs.sparkSession
    with open(tokenizer_file) as f:
        data = f.read()
    kind = "<u2" if max(end, _largest_id(data)) < 1 << 16 else "<u4"
    rows = docs.select(F.col(id_col).cast("long").alias("__id"), F.col(text_col).alias("__text"), F.xxhash64(text_col).alias("tie"))

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids in encoded(batch.column("__text"), data, end):
                yield pa.record_batch([pa.array([x.astype(kind).tobytes() for x in ids], pa.binary())], names=["ids"])

    few = rows.where(F.octet_length("__text") <= SAMPLE_BYTES).orderBy(F.xxhash64("tie", "__id")).limit(SAMPLE)
    words = trained([r.ids for r in few.mapInArrow(plain, "ids binary").collect()])
    sha = hashlib.sha256(words).digest()
    spark.createDataFrame([(sha, words, kind)], "sha256 binary, dictionary binary, kind string").coalesce(1).write.parquet(f"{folder}/dictionary")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("__id", [i / parts for i in range(1, parts)] or [0.5], 10_000).alias("q")).first().q
    cuts = np.array(sorted(set(cuts or [])), np.int64)[: parts - 1]

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words), write_content_size=True)
        for batch in batches:
            ids = batch.column("__id")
            part = np.where(ids.is_valid().to_numpy(zero_copy_only=False), np.searchsorted(cuts, ids.fill_null(0).to_numpy(), "left"), 0)
            for a, rows in encoded(batch.column("__text"), data, end):
                yield pa.record_batch([pa.array(part[a: a + len(rows)], pa.int32()), ids.slice(a, len(rows)), batch.column("tie").slice(a, len(rows)),
                                       pa.array([len(x) for x in rows], pa.int64()), pa.array([pack.compress(x.astype(kind).tobytes()) for x in rows], pa.binary())],
                                      names=["part", "id", "tie", "n", "frame"])

    def containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, have, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal before, size
            ids, n, own = zip(*have)
            payload = struct.pack(HEAD, b"TOK1", sha, np.dtype(kind).itemsize, len(own)) + b"".join([
                np.array([i or 0 for i in ids], "<i8").tobytes(), np.array([i is not None for i in ids], "u1").tobytes(),
                np.array(n, "<u4").tobytes(), np.cumsum([0, *map(len, own)]).astype("<u4").tobytes(), *own])
            out = pa.record_batch([[part], pa.array([ids[0]], pa.int64()), pa.array([ids[-1]], pa.int64()), [before], [sum(n)], [payload]],
                                  names=["part", "first_id", "last_id", "tokens_before", "n_tokens", "container"])
            before, size = before + sum(n), 0
            have.clear()
            return out.cast(pa.schema([("part", pa.int32()), *[(c, pa.int64()) for c in out.schema.names[1:5]], ("container", pa.binary())]))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "frame"))):
                have.append(row)
                size += len(row[2])
                if size >= CONTAINER:
                    yield flush()
        if have:
            yield flush()

    (rows.mapInArrow(frames, "part int, id long, tie long, n long, frame binary")
     .repartitionById(parts, "part").sortWithinPartitions(F.col("id").asc_nulls_first(), "tie")
     .mapInArrow(containers, TABLE).write.option("compression", "none").option("maxRecordsPerFile", 32).parquet(f"{folder}/containers"))


def _largest_id(data: str) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(data).get_vocab().values(), default=0)


def opened(container: bytes, sha: bytes) -> tuple[np.ndarray, ...]:
    """(ids of documents, known, numbers of tokens, offsets of frames) of a container."""
    magic, own, _, n = struct.unpack_from(HEAD, container)
    if magic != b"TOK1" or own != sha:
        raise ValueError("not a token container, or written with another dictionary")
    at, out = struct.calcsize(HEAD), []
    for kind, k in (("<i8", n), ("u1", n), ("<u4", n), ("<u4", n + 1)):
        out.append(np.frombuffer(container, kind, k, at))
        at += k * np.dtype(kind).itemsize
    out[-1] = out[-1].astype(np.int64) + at
    return tuple(out)


def read_token_files(spark: SparkSession, folder: str, only: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the files: ids as little-endian
    unsigned 32-bit integers, start the ids of all documents before it.

    With ``only``, a short list of document ids, containers that can't hold
    one are skipped by the reader, and only the documents' own frames are
    decompressed.
    """
    words = spark.read.parquet(f"{folder}/dictionary").first()
    sha, dictionary, kind = bytes(words.sha256), bytes(words.dictionary), words.kind
    table = spark.read.schema(TABLE).parquet(f"{folder}/containers")
    sums = {r.part: r.n for r in table.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}  # a row a partition
    first, total = {}, 0
    for p in sorted(sums):
        first[p], total = total, total + sums[p]
    if only is not None:
        table = table.where(" or ".join(f"(coalesce(first_id, {i}) <= {int(i)} and last_id >= {int(i)})" for i in only) or "false")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for part, before, container in zip(*(batch.column(c) for c in ("part", "tokens_before", "container"))):
                data = container.as_buffer()
                doc, known, n, at = opened(data, sha)
                start = first[part.as_py()] + before.as_py() + np.append(0, np.cumsum(n, dtype=np.int64))[:-1]
                rows = np.arange(len(doc)) if only is None else np.flatnonzero(np.isin(doc, only) & (known > 0))
                for a in range(0, len(rows), 512):
                    own = rows[a: a + 512]
                    ids = [np.frombuffer(unpack.decompress(data[at[i]: at[i + 1]]), kind).astype("<u4").tobytes() for i in own]
                    yield pa.record_batch([pa.array(doc[own], mask=known[own] == 0), pa.array(start[own]), pa.array(n[own].astype(np.int64)), pa.array(ids, pa.binary())],
                                          names=["doc_id", "start", "n_tokens", "ids"])

    return table.select("part", "tokens_before", "container").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
