"""Removal of byte strings that an earlier document already has.

Suffixes are sorted as far as a match needs by bucket-pointer refinement. The
bucket of a suffix starts as its first eight bytes; a bucket is refined by the
bucket identifiers at later offsets, and each refinement uses the identifiers
that the one before it has made: 8, 16, then 20 bytes, and up to the whole
match length for suffixes whose bucket still holds several documents. An
identifier is a hash of the bytes it stands for, so that every task names a
bucket alike and Spark's shuffle brings its members together. Only one suffix
a window, the one in its least bucket, travels (see repeats.py).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import BYTE_VALUE, U64, Prefix, flat, mix, pieces
from .repeats import covered, keyed, repeated_windows, result

SLICE = 1 << 21  # bytes of a long text worked on at once
TOGETHER = 1 << 16  # bytes of short texts worked on at once: their arrays stay in the processor's cache
SEED = 20  # bytes that the bucket of a travelling suffix stands for


def refined(text: np.ndarray, depth: int) -> np.ndarray:
    """Identifier of the bucket, ``depth`` bytes deep, of the suffix at each place."""
    have = min(8, depth)
    if len(text) < depth:
        return np.zeros(0, np.uint64)
    bucket = text[: len(text) - have + 1].astype(np.uint64)
    for i in range(1, have):
        bucket = (bucket << U64(8)) | text[i: len(text) - have + 1 + i]
    bucket = mix(bucket)
    while have < depth:
        step = min(have, depth - have)
        bucket = mix(bucket[:-step] * U64(0x9E3779B97F4A7C15) + bucket[step:])
        have += step
    return bucket


def byte_units(size: int):
    def units(batch: pa.RecordBatch) -> Iterator[tuple]:
        text, offsets = flat(batch.column("__text"))
        for a, b in pieces(offsets, TOGETHER):
            own = text[offsets[a]: offsets[b]]
            if len(own) <= SLICE:
                yield a, 0, own, offsets[a: b + 1] - offsets[a]
                continue
            for skipped in range(0, len(own), SLICE):
                v = own[skipped: skipped + SLICE + size - 1]
                yield a, skipped, v, np.array([0, len(v)])
    return units


def least_buckets(text: np.ndarray, prefix: Prefix) -> tuple[np.ndarray, np.ndarray]:
    bucket = refined(text, SEED)
    return bucket, bucket


def cut_bytes(size: int):
    def cut(batch: pa.RecordBatch) -> Iterator[tuple]:
        text, offsets = flat(batch.column("__text"))
        found = batch.column("__found").to_pylist()
        for a, b in pieces(offsets, 4 * SLICE):
            own = offsets[a: b + 1] - offsets[a]
            gone = covered(found[a:b], own, size)
            total, keep = np.append(0, np.cumsum(gone)), ~gone
            new = gone.copy()
            new[1:] &= keep[:-1]
            heads = own[:-1][np.diff(own) > 0]
            new[heads] = gone[heads]
            runs = np.append(0, np.cumsum(new))
            out, to = text[offsets[a]: offsets[b]][keep], own - total[own]
            kept = [out[x:y].tobytes() for x, y in zip(to[:-1], to[1:])]
            yield a, b, (np.diff(own), np.diff(total[own]), np.diff(runs[own]), kept)
    return cut


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """``docs`` without the bytes that a string of ``size`` bytes covers which
    also starts in a document with a smaller id (size: 20 at least).

    Adds n_units (bytes of the UTF-8 text), n_removed, n_spans (removed runs)
    and kept (the remaining bytes; a cut may split a character). Matches stay
    within one document and are judged on the input. Nulls, repeated rows and
    long texts: see repeats.py. Columns of ``docs`` with those names are replaced.
    """
    rows = keyed(docs, id_col, text_col)
    found = repeated_windows(rows, byte_units(size), size, 0, SEED, least_buckets, "u1",
                             lambda text: refined(text, size))
    return result(docs, found, cut_bytes(size))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", size: int = 50) -> DataFrame:
    """``docs`` with the text that :func:`remove_repeated_bytes` leaves, less
    the halves of cut characters, and its length. Null texts stay null."""
    private = {c: f"__{i}" for i, c in enumerate(docs.columns)}  # so that no column clashes with those added
    cut = remove_repeated_bytes(docs.toDF(*private.values()), private[id_col], private[text_col], size)
    whole = F.col(private[text_col])
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")).otherwise(whole)
    new = {text_col: text, length_col: F.length(text).cast("long")}
    return cut.select(*[(new[c] if c in new else F.col(own)).alias(c) for c, own in private.items()])
