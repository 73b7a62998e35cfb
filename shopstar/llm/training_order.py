"""Token ids of a corpus as binary shards in a shuffled training order.

All documents, each followed by an end token, make one stream that is cut into sequences of equal length. A keyed Feistel
permutation gives every sequence its slot in the training order, without a sort key or a table of positions, and shards
hold consecutive slots as records of equal size: the record of any slot is found by arithmetic, so a reader can stop
anywhere and go on there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import new_folder, read_table, running_total, saved, settled, shuffles_removed, small
from shopstar.llm.tokens import default_vocabulary, tokenizer
from shopstar.llm.words import mix, slices

ROUNDS = 6
#: Ends every record: two line feeds, as wide as a token id.
RECORD_END = "\n\n"


def slots(sequences: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of some of n sequences: a permutation of 0 to n - 1 chosen by `key`.

    A Feistel network permutes the next even power of two; a value beyond n is permuted again until it falls below.
    """
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = sequences.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        x = out[walking]
        left, right = x >> half, x & low
        for r in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) & low)
        out[walking] = (left << half) | right
        walking = out >= n
    return out.astype(np.int64)


def _encoded(vocabulary: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer(vocabulary)
        for batch in slices(batches):
            ids = [np.append(tokens.encode(t), np.uint16(tokens.end)).astype("<u2").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])
    return encode


def _cut(length: int, n: int, key: int, shard_records: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids are packed on their way to their records: they are most of what is shuffled.
        pack = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
        for batch in batches:
            sequence, offset, doc, parts = [], [], [], []
            for doc_id, ids, position in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), batch.column("position").to_pylist(), strict=True):
                at = 0
                while at < len(ids):
                    s, o = divmod(position + at // 2, length)
                    to = min(len(ids), at + 2 * (length - o))
                    sequence.append(s)
                    offset.append(o)
                    doc.append(doc_id)
                    parts.append(pack(ids[at:to]))
                    at = to
            slot = slots(np.array(sequence, np.int64), n, key)
            yield pa.RecordBatch.from_arrays([pa.array((slot // shard_records).astype(np.int32)), pa.array(slot), pa.array(offset, pa.int32()), pa.array(doc, pa.int64()), pa.array(parts, pa.binary())], ["shard", "slot", "offset", "doc_id", "ids"])
    return cut


def _records(length: int, end: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def record(shard: int, slot: int, docs: list[int], parts: list[bytes]) -> dict:
            ids = b"".join(parts)
            return {"shard": shard, "slot": slot, "doc_ids": docs, "n_tokens": len(ids) // 2, "ids": ids + np.full(length - len(ids) // 2, end, "<u2").tobytes()}

        kind = pa.schema([("shard", pa.int32()), ("slot", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.int32()), ("ids", pa.binary())])
        now, docs, parts = None, [], []
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            done = []
            for shard, slot, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "slot", "doc_id", "ids")), strict=True):
                if (shard, slot) != now and parts:
                    done.append(record(*now, docs, parts))
                    docs, parts = [], []
                now = shard, slot
                docs.append(doc_id)
                parts.append(unpack(ids))
            yield pa.RecordBatch.from_pylist(done, kind)
        if parts:
            yield pa.RecordBatch.from_pylist([record(*now, docs, parts)], kind)
    return join


def _encoded_at(docs: DataFrame, vocabulary: str) -> tuple[DataFrame, DataFrame, int]:
    """The saved token ids of all texts, the position of each document in the stream, and the number of tokens."""
    ids = docs.select("doc_id", "text").mapInArrow(_encoded(vocabulary), "doc_id long, n_tokens long, ids binary")
    encoded = saved(ids.withColumn("row", F.monotonically_increasing_id()), "token-ids", compression="zstd")
    lengths = saved(encoded.groupBy("doc_id").agg(F.min("row").alias("row"), F.first("n_tokens").alias("each"), F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("copies"))
                    .withColumn("turn", F.xxhash64("doc_id")), "lengths")
    starts = saved(running_total(lengths, [], "turn", "doc_id", "n_tokens", "position"), "starts")
    return encoded, starts, lengths.agg(F.sum("n_tokens")).first()[0] or 0


def _every_copy() -> Column:
    """The positions of a document's copies, one row each."""
    return F.explode(F.transform(F.sequence(F.lit(1).cast("long"), "copies"), lambda i: F.col("position") + (i - 1) * F.col("each"))).alias("position")


def _in_order(encoded: DataFrame, starts: DataFrame, n: int, vocabulary: str, length: int, shard_records: int, key: int) -> DataFrame:
    # One row stands for all copies of a document.
    placed = encoded.select("row", "doc_id", "ids").join(small(starts.select("row", "each", "copies", "position"), 40), "row").select("doc_id", "ids", _every_copy())
    parts = placed.mapInArrow(_cut(length, n, key, shard_records), "shard int, slot long, offset int, doc_id long, ids binary")
    return (parts.repartitionById(max(1, -(-n // shard_records)), F.col("shard")).sortWithinPartitions("slot", "offset")
            .mapInArrow(_records(length, tokenizer(vocabulary).end), "shard int, slot long, doc_ids array<long>, n_tokens int, ids binary"))


def training_order(docs: DataFrame, vocabulary: str | None = None, length: int = 2048, shard_records: int = 8192, key: int = 1) -> DataFrame:
    """The token ids of all texts as records in training order.

    Returns shard, slot (gapless from 0), doc_ids (in the order of their tokens), n_tokens and ids: `length` little-endian
    16-bit ids. Shard k holds slots k * shard_records onwards and is one partition, sorted by slot. Every document ends with
    the first id that the vocabulary leaves free; the last sequence is filled up with it. A null or empty text is that id
    alone. Rows that repeat a doc_id must repeat its text; each is kept. An empty table gives no records. Other columns are
    ignored. The same documents, key and lengths give the same records.
    """
    vocabulary = vocabulary or default_vocabulary()
    encoded, starts, tokens = _encoded_at(docs, vocabulary)
    return _in_order(encoded, starts, -(-tokens // length), vocabulary, length, shard_records, key)


def write_shards(records: DataFrame, folder: str) -> None:
    """Write the records of `training_order` to `folder`, which must not exist, as files of equal strides.

    Shard k is the file whose name begins with part-k; a record is its ids and two line feeds, so the record of a slot
    begins at (slot - k * shard_records) * (2 * length + 2).
    """
    with shuffles_removed(records.sparkSession):
        records.select(F.col("ids").cast("string")).write.option("lineSep", RECORD_END).text(folder)


def read_shards(spark: SparkSession, folder: str, length: int = 2048, shard_records: int = 8192, first_slot: int = 0, packed: bool = False) -> DataFrame:
    """Rows (slot, ids) from `first_slot` on; shards before it are not opened. Each shard's rows come in the order of slots.

    ids are numbers, or with `packed` the bytes that `training_order` returns.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                records = np.frombuffer(content.as_buffer(), "<u2").reshape(-1, length + 1)[:, :-1]
                slot = shard * shard_records + np.arange(len(records))
                for at in range(max(0, first_slot - shard * shard_records), len(records), 1024):
                    ids = records[at:at + 1024]
                    lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * length, ids.ravel().astype(np.int32))
                    yield pa.RecordBatch.from_arrays([pa.array(slot[at:at + 1024]), lists], ["slot", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    shard = F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("long")
    wanted = files.where(shard >= first_slot // shard_records).select(shard.alias("shard"), "content")
    if not packed:
        return wanted.mapInArrow(decode, "slot long, ids array<int>")
    stride = 2 * length + 2
    record = F.explode(F.sequence(F.lit(0), (F.octet_length("content") / stride).cast("int") - 1)).alias("record")
    return (wanted.where(F.octet_length("content") > 0).select("shard", "content", record)
            .select((F.col("shard") * shard_records + F.col("record")).alias("slot"), F.substring("content", F.col("record") * stride + 1, F.lit(2 * length)).alias("ids")).where(F.col("slot") >= first_slot))


def _slotted(n: int, key: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = slots(batch.column("sequence").to_numpy(), n, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), *(batch.column(c) for c in ("sequence", "position", "doc_id"))], ["slot", "sequence", "position", "doc_id"])
    return place


def stored_training_order(docs: DataFrame, folder: str, vocabulary: str | None = None, length: int = 2048, shard_records: int = 8192, key: int = 1) -> DataFrame:
    """Write the shards of `training_order` to `folder`, which must not exist, and return its records as read from them.

    The shards hold token ids only; doc_ids and n_tokens follow from the positions of the documents.
    """
    vocabulary = vocabulary or default_vocabulary()

    def written() -> DataFrame:
        encoded, starts, tokens = _encoded_at(docs, vocabulary)
        write_shards(_in_order(encoded, starts, -(-tokens // length), vocabulary, length, shard_records, key), folder)
        return starts

    starts = settled(docs.sparkSession, written, "starts")
    tokens = starts.agg(F.sum("n_tokens")).first()[0] or 0
    n = -(-tokens // length)
    covered = F.explode(F.sequence(F.floor(F.col("position") / length), F.floor((F.col("position") + F.col("each") - 1) / length))).alias("sequence")
    held = starts.select("doc_id", "each", _every_copy()).select(covered, "position", "doc_id").mapInArrow(_slotted(n, key), "slot long, sequence long, position long, doc_id long")
    contents = saved(held.groupBy("slot").agg(F.sort_array(F.collect_list(F.struct("position", "doc_id"))).getField("doc_id").alias("doc_ids"),
                                              F.least(F.lit(length), tokens - F.first("sequence") * length).cast("int").alias("n_tokens")), "contents")
    return (read_shards(docs.sparkSession, folder, length, shard_records, packed=True).join(small(contents, 100), "slot")
            .select(F.floor(F.col("slot") / shard_records).cast("int").alias("shard"), "slot", "doc_ids", "n_tokens", "ids"))


def corpus_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token-id records in training order, stored as binary shards and read from them."""
    return stored_training_order(read_table(spark, data_dir, "documents"), new_folder(spark, "shards"))
