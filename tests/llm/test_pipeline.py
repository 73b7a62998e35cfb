"""All pipeline stages, one after another, on odd documents and on an empty table."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.conftest import prose


@pytest.fixture()
def folder(scratch_dir):
    """Labels and benchmark items as delivered; each test adds its documents."""
    for table in ("labels", "benchmark"):
        source = os.path.join(data_root(), "odd", f"{table}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, f"{scratch_dir}/{table}.parquet")
    return scratch_dir


def test_stages_on_odd_documents(spark, docs, rows, folder):
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").collect()), key=lambda t: len(t.split()))
    leak, clean = (10_001, f"{prose(np.random.default_rng(5), 40)} {item}"), (10_002, prose(np.random.default_rng(6), 60))
    more = spark.createDataFrame([(i, t, "en", "s1", 0, 1, "x") for i, t in (leak, clean)], docs.schema)
    docs.unionByName(more).write.parquet(f"{folder}/documents.parquet")
    left = {}
    now = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, path = now, f"{folder}/{name.replace(' ', '-')}"
        stage(spark, now, folder).write.parquet(path)
        now = spark.read.parquet(path)
        assert now.columns == before.columns
        left[name] = [r.doc_id for r in now.select("doc_id").collect()]
    texts = {i: t for i, t, *_ in rows}
    once = left["near duplicates"]
    # Null, empty and white texts are no copies of one another; equal texts are.
    assert {i for i, t in texts.items() if not (t or "").strip()} <= {*once} and sum(texts.get(i) == "one" for i in once) == 1
    assert leak[0] in once and leak[0] not in left["benchmark decontamination"] and clean[0] in left["benchmark decontamination"]
    assert {*left["source mix"]} <= {*left["benchmark decontamination"]} and len(left["source mix"]) > 0
    assert corpus_pipeline.STAGES[-1][1](spark, now, folder).count() > 0


def test_an_empty_table_gives_no_rows(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
