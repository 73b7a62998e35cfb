"""From raw documents to token ids in training order: the stages, each written to shared storage and read by the next.

Null and empty texts pass every filter, as do all rows that repeat a doc_id which is not dropped. An empty table stays empty.
Other columns are carried along until the last stage, which returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.decontaminate import benchmark_overlap
from shopstar.llm.minhash import near_duplicates
from shopstar.llm.mixing import mixed
from shopstar.llm.tables import new_folder, read_table, saved, settled
from shopstar.llm.toxicity import held_out, toxicity_scores, train_toxicity
from shopstar.llm.training_order import stored_training_order


def _without(docs: DataFrame, dropped: Callable[[], DataFrame]) -> DataFrame:
    """The documents whose doc_id is not among `dropped`; documents without a doc_id stay."""
    return docs.join(settled(docs.sparkSession, dropped, "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7, by a model trained on the labelled ones."""
    def toxic() -> DataFrame:
        model = train_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
        return toxicity_scores(docs, model).where("score >= 0.7").select("doc_id")
    return _without(docs, toxic)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group, and all without one."""
    return _without(docs, lambda: near_duplicates(docs).where(~F.col("kept")).select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return _without(docs, lambda: benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-id records of all documents in training order, stored as binary shards and read from them."""
    return stored_training_order(docs, new_folder(spark, "shards"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; the last one's result is read from the shards that it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
