"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Every batch of inserted, deleted and recounted documents is reduced to signed sums and committed once under its own id;
the totals are the sum of all committed batches. A batch that is sent again changes nothing, and no batch reads the
documents of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import new_folder, read_table, saved
from shopstar.llm.tokens import default_vocabulary, tokenizer
from shopstar.llm.words import slices
from shopstar.sources.store import moved_into_place

KEYS = ["source", "lang", "tokenizer"]


def token_counts(docs: DataFrame, version: str, vocabulary: str | None = None) -> DataFrame:
    """Rows (doc_id, source, lang, tokenizer, n_tokens) for every document; a null or empty text has 0 tokens."""
    vocabulary = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            encode = tokenizer(vocabulary).encode
            n = pa.array([len(encode(t)) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")), n], ["doc_id", "source", "lang", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text").mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


class TokenTotals:
    """Totals in a folder on shared storage, one partition a committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)

    def commit(self, batch_id: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Add a batch of counts (source, lang, tokenizer, n_tokens); false if a batch of this id was committed before.

        A revised count is deleted with its old value and inserted with its new one in the same batch. A null count is 0.
        The batch appears whole or not at all: it is written aside and then renamed.
        """
        name = f"{self.folder}/batch_id={batch_id}"
        target = self._path(name)
        fs = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(target):
            return False
        changes = [df.select(*KEYS, F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n"), F.lit(sign).alias("sign")) for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
        signed = changes[0] if len(changes) == 1 else changes[0].union(changes[1])
        aside = new_folder(self.spark, "_batch")
        signed.groupBy(*KEYS).agg(F.sum(F.col("sign").cast("long")).alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens")).write.parquet(aside)
        fs.mkdirs(target.getParent())
        return moved_into_place(self.spark, aside, name)

    def totals(self) -> DataFrame:
        """Rows (source, lang, tokenizer, documents, tokens); groups whose documents are all gone are left out."""
        batches = self.spark.read.schema("source string, lang string, tokenizer string, documents long, tokens long, batch_id string").parquet(self.folder)
        return batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents in the corpus.

    A tenth of the documents are booked before their tokens are counted; a revision then replaces those entries.
    """
    counts = saved(token_counts(read_table(spark, data_dir, "documents"), "byte_bpe_50k"), "counts")
    late = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    booked = counts.withColumn("n_tokens", F.when(~late, F.col("n_tokens")))
    book = TokenTotals(spark, new_folder(spark, "token-totals"))
    book.commit("load", inserted=booked)
    book.commit("revision", inserted=counts.where(late), deleted=booked.where(late))
    return book.totals()
