"""Which word windows of a block of documents also occur in other blocks.

Counting every window of a corpus needs one exchange of the windows' hashes.
Documents are grouped into blocks; a block sends each of its distinct hashes
once, as sorted arrays cut by hash range, and gets back those that other blocks
hold too. A window that a third of all documents share is therefore sent once
per block, never once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

BLOCK_BYTES = 5 << 20
BUCKET_KEYS = 1 << 20


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def bucket_bits(docs: DataFrame, total_bytes: int) -> int:
    """How many leading bits of a hash name its bucket: several buckets for each shuffle partition, and
    more once a bucket would pass BUCKET_KEYS hashes."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(3 * parts, total_bytes // (5 * BUCKET_KEYS)).bit_length()


def block_count(docs: DataFrame, total_bytes: int) -> int:
    """Blocks of about BLOCK_BYTES of text, and at least one for each shuffle partition unless the table is tiny."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(parts if total_bytes > parts << 16 else 4, total_bytes // BLOCK_BYTES + 1)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def repeated(keys: np.ndarray) -> np.ndarray:
    """The values that occur more than once, in order."""
    keys = np.sort(keys)
    return distinct(keys[1:][keys[1:] == keys[:-1]])


def cut_by_bucket(block: int, hashes: np.ndarray, bits: int, **columns: np.ndarray) -> pa.Table:
    """Sorted hashes as one row for each of ``2 ** bits`` equal hash ranges; ``columns`` holds arrays to cut alike."""
    at = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    ends = np.append(at[1:], len(hashes))
    full = np.flatnonzero(ends > at)
    data = {"bucket": pa.array(full, pa.int64()), "block": pa.array(np.full(len(full), block), pa.int64())}
    for name, values in (columns or {"keys": hashes}).items():
        data[name] = pa.array([values[at[k]:ends[k]].tobytes() for k in full], pa.binary())
    return pa.table(data)


def places(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``keys``, index into sorted ``known``) of every key that ``known`` holds."""
    if not len(known) or not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks = np.zeros(1 << 22, bool)  # a coarse mark per value keeps most keys out of the search
    marks[known >> np.uint64(42)] = True
    likely = np.flatnonzero(marks[keys >> np.uint64(42)])
    at = np.minimum(np.searchsorted(known, keys[likely]), len(known) - 1)
    same = known[at] == keys[likely]
    return likely[same], at[same]


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All arrays of a binary column, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def with_answers(docs: DataFrame, send: Callable[[int, pa.Table], pa.Table], sent_schema: str,
                 answer: Callable[[pa.Table], pa.Table], answer_schema: str,
                 finish: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Send rows from blocks of documents to buckets, answer per bucket, and finish each block with its answers.

    ``docs`` has a long column ``block``. ``send`` returns rows with ``bucket`` and
    ``block``; ``answer`` sees all rows of one bucket and returns rows with ``block``.
    The documents are exchanged once; both passes read the same exchange.
    """
    def sending(key, table):
        return send(key[0].as_py(), table)

    def answering(table):
        return answer(table)

    def finishing(key, table, answers):
        return finish(key[0].as_py(), table, answers)

    answers = (docs.groupBy("block").applyInArrow(sending, sent_schema)
               .groupBy("bucket").applyInArrow(answering, answer_schema))
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finishing, schema)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most half of BLOCK_BYTES of text, or of single rows that are longer."""
    for batch in batches:
        at, size = 0, 0
        for k, s in enumerate(pc.binary_length(batch.column("text")).fill_null(0).to_pylist()):
            if k > at and size + s > BLOCK_BYTES // 2:
                yield batch.slice(at, k - at)
                at, size = k, 0
            size += s
        if at < batch.num_rows:
            yield batch.slice(at)


def by_batch(batches: Iterator[pa.RecordBatch], work: Callable[[pa.RecordBatch], pa.Table]) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to small batches."""
    for batch in slices(batches):
        yield from work(batch).to_batches()
