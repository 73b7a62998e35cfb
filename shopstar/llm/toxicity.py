"""Toxicity scores from weak supervision.

Words (a lexicon) and word beginnings (patterns) that mark toxic labels in a training sample become voters. A generative
label model estimates from their votes alone how reliable each voter is and how far voters repeat one another, and gives
every sample document a probability. A linear classifier learns from those probabilities, so that it also picks up terms
that only appear next to known ones, and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, saved
from shopstar.llm.words import LETTERS_DIGITS, Texts, mix, slices

#: A term is the first so many bytes of a word, or a whole word of at most that length.
BEGINNINGS = (4, 5, 6, 7)
MOST_VOTERS, MOST_FEATURES = 64, 300
#: A term must beat chance by this G statistic: at a few in a million, hardly any of a corpus's terms does without cause.
LEAST_G = 22.0
LEAST_SHARE = 0.95


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of all words, and the text that each is in; terms repeat."""
    starts, ends, first = texts.words(LETTERS_DIGITS)
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    length = ends - starts
    short = length <= max(BEGINNINGS)
    found, where = [mix(texts.hashes(starts[short], ends[short]) + np.uint64(1))], [of[short]]
    for n in BEGINNINGS:
        long = length > n
        found.append(texts.hashes(starts[long], starts[long] + n))
        where.append(of[long])
    return np.concatenate(found), np.concatenate(where)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each term and the sum of their weights, added up over the partition."""
    keys, sums = np.zeros(0, np.uint64), np.zeros((0, 2))
    for batch in slices(batches):
        found, of = terms(Texts(batch.column("text")))
        weight = batch.column("weight").to_numpy(zero_copy_only=False)
        once = [np.unique(found[of == d]) for d in range(len(batch))] if len(batch) < 8 else np.split(*_by_document(found, of, len(batch)))
        n = np.array([len(x) for x in once])
        keys, at = np.unique(np.concatenate([keys, *once]), return_inverse=True)
        rows = np.concatenate([sums, np.column_stack([np.ones(n.sum()), np.repeat(weight, n)])])
        sums = np.column_stack([np.bincount(at, rows[:, k], len(keys)) for k in (0, 1)])
    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["term", "n", "toxic"])


def _by_document(found: np.ndarray, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text, text by text, and where the next text begins."""
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.searchsorted(of[new], np.arange(1, n))


def telling_terms(sample: DataFrame, weight: str, most: int) -> np.ndarray:
    """The hashed terms that mark weighted documents best: LEAST_SHARE of their documents' weight at least, beyond chance."""
    total, toxic = sample.agg(F.count("*"), F.sum(weight)).first()
    base = float(toxic or 0) / max(total, 1)
    if not 0 < base < 1:
        return np.zeros(0, np.uint64)
    counts = sample.select("text", F.col(weight).cast("double").alias("weight")).mapInArrow(_term_counts, "term long, n double, toxic double").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    rate = F.least(F.col("toxic") / F.col("n"), F.lit(1 - 1e-9))
    g = 2 * F.col("n") * (rate * F.log(rate / base) + (1 - rate) * F.log((1 - rate) / (1 - base)))
    best = counts.where((F.col("toxic") > 0) & (rate >= LEAST_SHARE) & (rate > base)).select("term", g.alias("g")).where(F.col("g") >= LEAST_G).orderBy(F.desc("g"), "term").limit(most)
    return np.sort(np.array([r.term for r in best.collect()], np.int64).view(np.uint64))


class Present:
    """Finds given terms in texts."""

    def __init__(self, chosen: np.ndarray):
        self.chosen = chosen
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[chosen >> np.uint64(48)] = True

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs (text, index of the term)."""
        found, of = terms(Texts(column))
        keep = self.maybe[found >> np.uint64(48)]
        found, of = found[keep], of[keep]
        at = np.minimum(np.searchsorted(self.chosen, found), max(len(self.chosen) - 1, 0))
        same = self.chosen[at] == found if len(self.chosen) else np.zeros(0, bool)
        pairs = np.unique(of[same] * max(len(self.chosen), 1) + at[same])
        return np.divmod(pairs, max(len(self.chosen), 1))


def _patterns(chosen: np.ndarray):
    present = Present(chosen)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.zeros((len(batch), len(chosen)), bool)
            found[present(batch.column("text"))] = True
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x.tobytes() for x in np.packbits(found, axis=1)], pa.binary())], ["doc_id", "pattern"])
    return match


def _matrix(patterns: list[bytes], n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(patterns), np.uint8).reshape(len(patterns), -1), axis=1, count=n).astype(float)


@dataclass
class LabelModel:
    toxic: np.ndarray
    """The probability of each vote pattern to come from a toxic document."""
    voter: np.ndarray
    """The merged voter that each given one belongs to."""
    caught: np.ndarray
    """The share of toxic documents that each merged voter fires on."""
    false: np.ndarray
    """The same for clean documents."""


def alike(votes: np.ndarray, counts: np.ndarray, least: float = 0.8) -> np.ndarray:
    """Groups of voters that nearly always agree, such as the beginnings of one word: chains of correlations of `least` or more."""
    off = (votes - counts @ votes / counts.sum()) * np.sqrt(counts)[:, None]
    spread = np.linalg.norm(off, axis=0) + 1e-12
    near = off.T @ off / np.outer(spread, spread) >= least
    np.fill_diagonal(near, True)
    group = np.arange(len(near))
    while True:
        lower = np.where(near, group, len(near)).min(axis=1)
        if (lower == group).all():
            return np.unique(group, return_inverse=True)[1]
        group = lower


def label_model(votes: np.ndarray, counts: np.ndarray, balance: float, precision: float = 0.0, kinds: int = 4, steps: int = 200) -> LabelModel:
    """Fit the voters' accuracies and correlations to their votes alone, by expectation maximisation.

    `votes` holds distinct patterns of zeros and ones, `counts` how many documents show each. Voters that nearly always
    agree count as one. The rest are correlated because toxic documents come in several `kinds` (languages, or few and
    many insults), each with its own rates of firing; within a kind, and among clean documents, voters are independent.
    `balance` is the share of toxic documents. Of a voter's documents, at least the share `precision` is known to be toxic.
    """
    voter = alike(votes, counts)
    votes = np.column_stack([votes[:, voter == v].max(axis=1) for v in range(voter.max() + 1)])
    most_false = (1 - precision) * (counts @ votes) / counts.sum() / (1 - balance)
    fired = votes.sum(axis=1)
    toxic = np.where(fired > 0, 1 - 0.5 ** (fired + 1), 0.02)
    # Column 0 is for clean documents. The kinds begin with random shares, always the same.
    belongs = np.column_stack([1 - toxic, toxic[:, None] * np.random.default_rng(5).dirichlet(np.ones(kinds), len(toxic))])
    for _ in range(steps):
        weight = counts[:, None] * belongs
        size = weight.sum(axis=0)
        rate = weight.T @ votes
        # Each kind is drawn to the mean of all by the weight of two documents.
        rate[1:] += 2 * rate[1:].sum(axis=0) / max(size[1:].sum(), 1e-9)
        rate = rate / (size + 2)[:, None]
        rate[0] = np.minimum(rate[0], most_false)
        rate = np.clip(rate, 1e-9, 1 - 1e-6)
        share = np.append(1 - balance, balance * (size[1:] + 1) / (size[1:] + 1).sum())
        score = np.log(share) + votes @ np.log(rate).T + (1 - votes) @ np.log(1 - rate).T
        now = np.exp(score - score.max(axis=1, keepdims=True))
        now /= now.sum(axis=1, keepdims=True)
        moved, belongs = np.abs(now - belongs).max(), now
        if moved < 1e-5:
            break
    return LabelModel(1 - belongs[:, 0], voter, share[1:] @ rate[1:] / balance, rate[0])


def logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, keep = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (counts * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(keep), x.T @ (counts * (y - p)) - keep * w)
        w = w + step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    terms: np.ndarray
    weights: np.ndarray


def train_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000) -> ToxicityModel:
    """Learn from the documents that `labels` (doc_id, toxic 0 or 1) covers.

    At most `most_documents` of them are used, chosen by a hash of doc_id: that bounds what training takes; all else covers all
    rows. Rows with a null label are ignored. Without toxic examples, or without terms that tell them apart, the model scores every
    text with the share of toxic labels, and 0 without any label.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents), "training-labels")
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(8), "training-documents")
    total, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    prior = min(max((toxic or 0) / max(total, 1), 1e-6), 1 - 1e-6)
    flat = ToxicityModel(np.zeros(0, np.uint64), np.array([np.log(prior / (1 - prior))]))

    voters = telling_terms(sample, "toxic", MOST_VOTERS)
    if not len(voters):
        return flat
    votes = saved(sample.select("doc_id", "text").mapInArrow(_patterns(voters), "doc_id long, pattern binary"), "votes")
    seen = votes.groupBy("pattern").agg(F.count("*").alias("n")).orderBy("pattern").toPandas()
    seen["weight"] = label_model(_matrix(seen["pattern"].map(bytes).tolist(), len(voters)), seen["n"].to_numpy(float), prior, LEAST_SHARE).toxic
    believed = docs.sparkSession.createDataFrame(seen[["pattern", "weight"]], "pattern binary, weight double")
    believed = saved(votes.join(F.broadcast(believed), "pattern").select("doc_id", "weight").dropDuplicates(["doc_id"]), "posteriors")

    features = telling_terms(sample.join(F.broadcast(believed), "doc_id").select("text", "weight"), "weight", MOST_FEATURES)
    rows = (sample.select("doc_id", "text").mapInArrow(_patterns(features), "doc_id long, pattern binary").join(F.broadcast(believed), "doc_id")
            .groupBy("pattern").agg(F.avg("weight").alias("y"), F.count("*").alias("n")).toPandas())
    return ToxicityModel(features, logistic(_matrix(rows["pattern"].map(bytes).tolist(), len(features)), rows["y"].to_numpy(float), rows["n"].to_numpy(float)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, score), the score from 0 to 1, for every document; a null or empty text scores as one without any term."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = Present(model.terms)
        for batch in slices(batches):
            text, term = present(batch.column("text"))
            z = np.bincount(text, model.weights[term], len(batch)) + model.weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out():
    """A third of the documents, by doc_id, whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no label of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
