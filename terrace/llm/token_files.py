"""Token ids as binary files: Simple-8b words in blocks of whole documents.

A 64-bit word holds a selector in its top four bits and a varying number
of ids in the other sixty: as many as fit at the width that the widest of
them needs. An id of 30 bits or more escapes into a word of its own.

A block is a row of little-endian words: document count, id count, file
number, ids before the block in its file, two words with each document's
id, one with each document's length, then the packed ids. The lengths
give the offset of every document, so a block decodes with a few array
operations. Blocks end in eight bytes 0xFF. No selector has those top
bits, so the mark cannot occur inside a block at any alignment, and files
can be split and read in parallel. Spark's text source writes and reads
the files: output is committed once per task and lost tasks are redone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.byte_level import worker_cache
from terrace.llm.tables import new_workspace, read, stored, tokenizer_file

#: Ids per word and bits per id; the selector is the position in this list.
PACKINGS = [(2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1)]
ESCAPE = len(PACKINGS)
_SELECTOR_SHIFT = np.uint64(60)
_BLOCK_MARK = {"lineSep": "ÿ" * 8, "encoding": "ISO-8859-1"}
_BLOCK_IDS = 1 << 16
_LOW = np.uint64(0xFFFFFFFF)
_NULL_ID = np.uint64(1 << 32)


def pack(values: np.ndarray) -> np.ndarray:
    """Simple-8b words of non-negative integers below 2**60."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64)
    if int(values.max()) >> 60:
        raise ValueError("ids of 60 bits or more cannot be packed")
    padded = np.concatenate([values, np.zeros(60, values.dtype)])
    fitting = np.zeros(n, np.int8)  # packings that fit from each id on; what fits a narrow one fits all wider ones
    at, widest, reach = slice(0, n), padded[:n], 1
    for count, bits in PACKINGS:
        for step in range(reach, count):
            widest = np.maximum(widest, padded[step : step + n] if isinstance(at, slice) else padded[at + step])
        fits = widest < 1 << bits
        fitting[at] += fits
        if not isinstance(at, slice):
            at, widest = at[fits], widest[fits]
        elif 2 * np.count_nonzero(fits) < n:
            at = np.flatnonzero(fits)
            widest = widest[at]
        if not len(widest):
            break
        reach = count
    steps = np.array([1] + [count for count, _ in PACKINGS])[fitting].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    begins = np.array(starts)
    fitting = fitting[begins]
    words = np.zeros(len(begins), np.uint64)
    for found in np.unique(fitting).tolist():
        selector, (count, bits) = (found - 1, PACKINGS[found - 1]) if found else (ESCAPE, (1, 60))
        rows = np.flatnonzero(fitting == found)
        first = begins[rows]
        word = padded[first].astype(np.uint64) | np.uint64(selector << 60)
        for k in range(1, count):
            word |= padded[first + k].astype(np.uint64) << np.uint64(k * bits)
        words[rows] = word
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first n integers that ``pack`` put into the words."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.int64)
    counts = np.array([count for count, _ in PACKINGS] + [1])[selectors]
    offsets = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors).tolist():
        count, bits = (1, 60) if selector == ESCAPE else PACKINGS[selector]
        rows = np.flatnonzero(selectors == selector)
        for k in range(count):
            out[offsets[rows] + k] = (words[rows] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return out[:n]


def encode_block(doc_ids: list[int | None], ids: list[bytes], file: int, before: int) -> bytes:
    """One block; ``ids`` has each document's ids as unsigned 32-bit integers."""
    lengths = np.array([len(x) // 4 for x in ids], np.uint64)
    keys = np.array([0 if x is None else x for x in doc_ids], np.int64).view(np.uint64)
    high = np.where([x is None for x in doc_ids], _NULL_ID, keys >> np.uint64(32))
    head = np.array([len(ids), lengths.sum(), file, before], np.uint64)
    packed = pack(np.frombuffer(b"".join(ids), "<u4"))
    return np.concatenate([head, high, keys & _LOW, lengths, packed]).astype("<u8").tobytes()


def decode_block(block: bytes) -> tuple[int, int, list[int | None], np.ndarray, np.ndarray]:
    """File number, ids before the block, document ids, document lengths, and all ids in turn."""
    words = np.frombuffer(block, "<u8")
    n, total, file, before = (int(x) for x in words[:4])
    high, low, lengths = words[4 : 4 + 3 * n].reshape(3, n)
    keys = ((high << np.uint64(32)) | low).view(np.int64).tolist()
    doc_ids = [None if is_null else key for is_null, key in zip(high == _NULL_ID, keys, strict=True)]
    return file, before, doc_ids, lengths.astype(np.int64), unpack(words[4 + 3 * n :], total).astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode texts and write their ids, in ascending order of document id over the files' names.

    Null text is empty text, a null document id comes first, repeated rows
    are written each. Other columns are not read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_cache(tokenizer, np.ndarray.tobytes)
        skip = len(words.line_break)
        file, before = TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                ids.append(b"".join(words.values(text or ""))[skip:] + end)
                held += len(ids[-1]) // 4
                if held >= _BLOCK_IDS:
                    yield pa.RecordBatch.from_pydict({"block": [encode_block(doc_ids, ids, file, before)]})
                    doc_ids, ids, held, before = [], [], 0, before + held
        if ids:
            yield pa.RecordBatch.from_pydict({"block": [encode_block(doc_ids, ids, file, before)]})

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    packed = ordered.mapInArrow(blocks, "block binary")
    packed.select(F.col("block").cast("string")).write.options(**_BLOCK_MARK).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per document of the files: file, ids before it in the file, length and checksum of its ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                file, before, doc_ids, lengths, ids = decode_block(block.as_buffer())
                ends = np.cumsum(lengths)
                begins = ends - lengths
                sums = [zlib.crc32(ids[b:e]) for b, e in zip(begins.tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(doc_ids, pa.int64()), [file] * len(sums), before + begins, lengths, sums]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "file", "before", "n_tokens", "ids_crc32"])

    blocks = spark.read.options(**_BLOCK_MARK).text(path).select(F.col("value").cast("binary").alias("block"))
    return blocks.mapInArrow(documents, "doc_id long, file long, before long, n_tokens long, ids_crc32 long")


def packed_token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document to token files and list, from the files, where each document lies."""
    path = new_workspace(spark, "token-files")
    write_token_files(read(spark, base_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    found = stored(read_token_files(spark, path), "token-file-index")
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row per file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return found.join(bases, "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
