"""Mixing, training order, token totals, sharding, neighbours, toxicity and surrogates on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm.mixing import mixed, mixing_plan, targets
from shopstar.llm.names import GIVEN_NAMES, SURROGATE_NAMES
from shopstar.llm.neighbours import nearest_neighbours
from shopstar.llm.rollups import TokenTotals, corpus_token_totals, token_counts
from shopstar.llm.surrogates import pseudonymised
from shopstar.llm.tables import new_folder
from shopstar.llm.tokens import Tokenizer, default_vocabulary, tokenizer
from shopstar.llm.toxicity import label_model, toxicity_scores, train_toxicity
from shopstar.llm.training_order import corpus_training_order, read_shards, slots, stored_training_order, training_order, write_shards


def filled(sizes: list[int], weights: list[float], budget: float, most: int) -> list[float]:
    """Shares by weight, with the excess over `most` times a size dealt again."""
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = budget * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            target[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(target[i] for i in full)
        open_ -= full or set(open_)
    return target


def test_mix_meets_its_targets(docs, rows, no_docs):
    plan = mixing_plan(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(plan) == len(rows)
    by = defaultdict(list)
    for r in plan:
        by[r.source].append(r)
    order = sorted((s for s in by if s is not None)) + [None]
    wanted = filled([sum(r.size for r in by[s]) for s in order], [(3, 1, 2)[i % 3] for i in range(len(order))], 1.5, 2)
    for source, target in zip(order, wanted, strict=True):
        taken = sum(r.size * r.copies for r in by[source])
        assert by[source][0].target == pytest.approx(target) and abs(taken - target) <= max(r.size for r in by[source]) / 2
    again = Counter(r.doc_id for r in mixed(docs).collect())
    assert again == Counter({r.doc_id: r.copies for r in plan if r.copies})
    assert mixed(docs).columns == docs.columns and mixed(no_docs).isEmpty()


def test_sources_of_equal_size_spend_the_whole_budget(spark):
    sizes = spark.createDataFrame([(f"s{i}", 100) for i in range(6)], "source string, size long")
    found = {r.source: r.target for r in targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    assert [found[s] for s in sorted(found)] == pytest.approx(filled([100] * 6, [3, 1, 2] * 2, 1.5, 2)) and sum(found.values()) == pytest.approx(900)


@pytest.mark.parametrize("n", [1, 2, 3, 5, 1000, 65537])
def test_slots_are_a_permutation(n):
    assert sorted(slots(np.arange(n), n, 3)) == list(range(n))


def test_token_ids_survive_the_round_trip(spark, docs, rows, no_docs):
    tokens = tokenizer(default_vocabulary())
    repeated = docs.union(docs.where("doc_id = 36"))
    records = training_order(repeated, length=64, shard_records=50).cache()
    at = {r.slot: r for r in records.collect()}
    assert sorted(at) == list(range(len(at))) and all(r.shard == r.slot // 50 for r in at.values())
    stream = b"".join(bytes(at[s].ids) for s in slots(np.arange(len(at)), len(at), 1).tolist())
    ids = np.frombuffer(stream, "<u2")
    texts = Counter(tuple(x) for x in np.split(ids, np.flatnonzero(ids == tokens.end)))
    wanted = Counter((tokens.end, *tokens.encode(r[1])) for r in [*rows, *(r for r in rows if r[0] == 36)])
    # The first text has no end token before it, and the last sequence is filled up.
    assert sum((wanted - texts).values()) <= 1
    folder = new_folder(spark, "shards")
    write_shards(records, folder)
    read = {r.slot: np.array(r.ids, "<u2").tobytes() for r in read_shards(spark, folder, 64, 50, first_slot=60).collect()}
    assert read == {s: bytes(r.ids) for s, r in at.items() if s >= 60}
    assert training_order(no_docs).isEmpty()


def test_stored_records_equal_those_in_memory(spark, docs, no_docs, scratch_dir):
    repeated = docs.union(docs.where("doc_id = 36"))
    plain = lambda df: sorted((r.shard, r.slot, r.doc_ids, r.n_tokens, bytes(r.ids)) for r in df.collect())
    stored = stored_training_order(repeated, new_folder(spark, "shards"), length=64, shard_records=50)
    assert plain(stored) == plain(training_order(repeated, length=64, shard_records=50))
    assert stored_training_order(no_docs, new_folder(spark, "shards")).isEmpty()
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    corpus = corpus_training_order(spark, scratch_dir)
    folder = {f.rsplit("/", 1)[0] for f in corpus.inputFiles() if "/shards-" in f}
    assert len(folder) == 1 and read_shards(spark, *folder).count() == corpus.count() > 0


def test_corpus_totals_count_every_document(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    key = ["source", "lang", "tokenizer"]
    wanted = token_counts(docs, "byte_bpe_50k").groupBy(*key).agg(F.count("*"), F.sum("n_tokens")).collect()
    assert sorted(map(str, map(tuple, corpus_token_totals(spark, scratch_dir).collect()))) == sorted(map(str, map(tuple, wanted)))


def test_totals_follow_signed_batches(spark, docs):
    counts = token_counts(docs, "v1").cache()
    book = TokenTotals(spark, new_folder(spark, "totals"))
    assert book.commit("a", inserted=counts) and not book.commit("a", inserted=counts)
    longer = counts.where("doc_id % 2 = 0").withColumn("n_tokens", F.col("n_tokens") + 1)
    book.commit("b", inserted=longer, deleted=counts.where("doc_id % 2 = 0"))
    book.commit("c", deleted=counts.where("doc_id % 2 = 1"))
    key = ["source", "lang", "tokenizer"]
    wanted = longer.groupBy(*key).agg(F.count("*"), F.sum("n_tokens")).collect()
    assert sorted(map(str, map(tuple, book.totals().collect()))) == sorted(map(str, map(tuple, wanted)))


def test_neighbours_reach_most_of_the_nearest(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2500, 24)).astype(np.float32)
    x[100:160] = x[0]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    # Deliberately broken vectors take no part.
    rows += [(9000, None), (9100, []), (9200, [0.0] * 24), (9300, [float("nan")] * 24), (9400, [None] * 24), (9500, [float("inf")] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 2500, 100))
    hits = 0
    for q, got in found.items():
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        d[q] = np.inf
        hits += len({v for v, _ in got} & set(np.lexsort((np.arange(len(d)), d))[:10].tolist()))
        assert len(got) == 10 and all(d[v] == pytest.approx(s, abs=1e-12) for v, s in got)
    assert hits >= 0.9 * 10 * len(found)
    assert [v for v, _ in found[0]] == list(range(100, 110))
    few = vectors.where("vec_id < 4")
    assert nearest_neighbours(few, few).groupBy("query_id").count().where("count = 3").count() == 4


def test_toxicity_on_documents_that_training_has_not_seen(spark, no_docs):
    # Invented stems stand for insults.
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(900):
        words = [f"word{x}" for x in rng.integers(400, size=40)]
        toxic = i % 5 == 0
        if toxic:
            for at in rng.integers(40, size=3):
                words[at] = ["grumblig", "snarkous", "vexolat"][rng.integers(3)] + "abcdefgh"[rng.integers(8)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity(docs, known.where("doc_id < 600"))
    score = {r.doc_id: r.score for r in toxicity_scores(docs, model).collect()}
    assert all((score[i] >= 0.7) == bool(t) for i, t in labels if i >= 600)
    assert len(score) == 902 and score[1000] == score[1001] < 0.7
    flat = train_toxicity(docs, known.where("doc_id < 0"))
    assert toxicity_scores(docs, flat).where("score > 0.01").isEmpty() and toxicity_scores(no_docs, model).isEmpty()


@pytest.mark.parametrize("balance", [0.1, 0.3])
def test_label_model_recovers_accuracies_from_votes_alone(balance):
    rng = np.random.default_rng(1)
    toxic = rng.random(20_000) < balance
    caught, false = rng.uniform(0.2, 0.8, 24), rng.uniform(0.005, 0.15, 24)
    votes = rng.random((20_000, 24)) < np.where(toxic[:, None], caught, false)
    votes = np.column_stack([votes, votes[:, :1], votes[:, :1], votes[:, :1]])  # one voter that repeats itself
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    fitted = label_model(patterns.astype(float), counts.astype(float), balance)
    assert fitted.voter.tolist() == [*range(24), 0, 0, 0]
    assert np.abs(fitted.caught - caught).max() < 0.03 and np.abs(fitted.false - false).max() < 0.01
    assert ((fitted.toxic[of.ravel()] > 0.5) == toxic).mean() > 0.995


def test_label_model_with_voters_for_different_languages():
    # Half of the toxic documents fire the first four voters, half the others, some of them only one.
    rng = np.random.default_rng(2)
    toxic, second = rng.random(5000) < 0.1, rng.random(5000) < 0.5
    own = np.where(second[:, None], np.arange(8) >= 4, np.arange(8) < 4)
    votes = toxic[:, None] & own & (rng.random((5000, 8)) < 0.5)
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    believed = label_model(patterns.astype(float), counts.astype(float), 0.1, 0.95).toxic[of.ravel()]
    assert (believed[votes.any(axis=1)] > 0.7).all() and (believed[~votes.any(axis=1)] < 0.1).all()


def test_surrogates_keep_kind_format_and_identity(spark, docs, no_docs):
    # All personal data here is made up.
    texts = ["Write to jo.doe7@shop.example or call +1 (555) 010-4477.", "JO.DOE7@shop.example again; call +1 555 010 4477, card 4111 1111 1111 1111.", "Card 4111111111111111, host 192.0.2.17, password=abcdef0123456789",
             "Jennifer Miller met Wolfgang. Later Jennifer left; Mrs Miller too.", "Светлана пишет", "Version 1.2.3 of 2024, 17 items", None, ""]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: (r.text, r.n_replaced) for r in pseudonymised(given, "k").collect()}
    assert [new[i][1] for i in range(8)] == [2, 3, 3, 5, 1, 0, 0, 0] and new[5][0] == texts[5] and new[6][0] is None and new[7][0] == ""
    mail = re.search(r"[\w.]+@[\w.]+\w", new[0][0])[0]
    assert mail in new[1][0] and "doe7" not in new[0][0].lower()
    digits = lambda t: re.sub(r"\D", "", t)
    phone = re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", new[0][0])[0]
    assert digits(phone) in digits(new[1][0]) and digits(phone) != "15550104477"
    card = re.search(r"\d{16}", new[2][0])[0]
    assert card in digits(new[1][0]) and card != "4111111111111111"
    assert sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(card)) % 10 == 0
    assert re.search(r"password=[0-9a-f]{16}$", new[2][0]) and "abcdef0123456789" not in new[2][0]
    first, last = re.match(r"(\w+) (\w+) met", new[3][0]).groups()
    assert first != "Jennifer" and f"Later {first} left; Mrs {last} too" in new[3][0] and re.match(r"[А-Я][а-я]+ пишет", new[4][0])
    assert pseudonymised(docs, "k").drop("n_replaced").columns == docs.columns and pseudonymised(no_docs, "k").isEmpty()


def test_entities_are_found_behind_any_mark(spark):
    # All personal data here is made up.
    entities = ["jo.doe7@shop.example", "+1 555 010 4477", "4111 1111 1111 1111", "123-45-6789", "192.0.2.17"]
    marks = ["“", "«", "—", "\u00a0", "中", "_", "-", "("]
    texts = [f"see {mark}{entity} now" for mark in marks for entity in entities]
    secrets = ["DB_PASSWORD=abcdef0123456789", "client_secret=abcdef0123456789", "access_token: abcdef0123456789"]
    new = pseudonymised(spark.createDataFrame(list(enumerate([*texts, *secrets])), "doc_id long, text string"), "k").collect()
    assert [r.text for r in new if r.n_replaced != 1] == []
    assert all(r.text.startswith(secrets[r.doc_id - len(texts)][:12]) and "abcdef0123456789" not in r.text for r in new if r.doc_id >= len(texts))


def test_whole_names_are_replaced(spark):
    # Invented persons.
    texts = ["Then John Smith left", "Ask Mary Jones", "so Anna said", "Mr John Smith wrote", "Dr. Xander Quill Moore spoke", "by Mark O'Neil", "Charlotte Smith-Jones came", "Mark this. Will it rain? Annabel"]
    gone = ["John Smith", "Mary Jones", "Anna", "John Smith", "Xander Quill Moore", "Mark O'Neil", "Charlotte Smith-Jones", ""]
    new = {r.doc_id: (r.text, r.n_replaced) for r in pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    assert [new[i][1] for i in range(8)] == [2, 2, 1, 2, 3, 2, 2, 0] and new[7][0] == texts[7]
    assert not any(part in new[i][0].replace("-", " ").split() for i, name in enumerate(gone) for part in name.replace("-", " ").split())
    assert all(len(SURROGATE_NAMES[group]) >= len(names) and not {*SURROGATE_NAMES[group]} & {*names} for group, names in GIVEN_NAMES.items())


def test_account_numbers_stay_valid_and_other_columns_stay(spark):
    # Example numbers; the last one's check digits are wrong.
    numbers = ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89370400440532013000", "DE88370400440532013000"]
    rest = lambda t: int("".join(str(int(c, 36)) for c in t[4:] + t[:4])) % 97
    given = spark.createDataFrame([(i, f"to {t}, please", "x", "y", 9) for i, t in enumerate(numbers)], "doc_id long, text string, surrogates string, changed string, n_replaced int")
    rows = pseudonymised(given, "k").orderBy("doc_id").collect()
    new = [r.text[3:-8] for r in rows]
    assert all((r.surrogates, r.changed, r.n_replaced) == ("x", "y", 1) for r in rows)
    assert all(re.sub(r"\w", "x", a) == re.sub(r"\w", "x", b) and a[:2] == b[:2] and a != b for a, b in zip(new, numbers))
    assert new[0].replace(" ", "") == new[1] and [rest(t.replace(" ", "")) for t in new] == [1, 1, 1, rest(numbers[3])]


def test_one_known_name_does_not_tell_the_others(spark):
    group, names = next(iter(GIVEN_NAMES.items()))
    given = spark.createDataFrame([(i, f"{n} Smith") for i, n in enumerate(names[:60])], "doc_id long, text string")
    places = []
    for key in ("a", "b"):
        new = [r.text.split()[0] for r in pseudonymised(given, key).orderBy("doc_id").collect()]
        assert len({*new}) == len(new)
        places.append([SURROGATE_NAMES[group].index(n) for n in new])
    steps = {(b - a) % len(SURROGATE_NAMES[group]) for a, b in zip(*places)}
    assert len(steps) > 30


def test_many_entities_stay_distinct(spark):
    given = spark.range(3000).selectExpr("id as doc_id", "concat('10.0.', id div 250, '.', id % 250) as text")
    new = pseudonymised(given, "k")
    assert new.select("text").distinct().count() == 3000 and new.join(given, "text").isEmpty()


def test_mix_is_the_queue_up_to_the_budget(spark, docs, rows):
    plan = {r.doc_id: r for r in mixing_plan(docs, weights=(3, 1, 2), budget=1.5, passes=2).collect()}
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    source, size = {r[0]: r[3] for r in rows}, {d: r.size for d, r in plan.items()}
    queue = []
    for s in sources:
        sent = 0
        # The order within a source is the plan's own; all else follows from it.
        own = sorted((d for d in plan if source[d] == s), key=lambda d: (plan[d].finish, size[d] > 0))
        for _ in range(2):
            for d in own:
                sent += size[d]
                queue.append((sent / weight[s], d))
    left, taken = 1.5 * sum(size.values()), dict.fromkeys(plan, 0)
    for _, d in sorted(queue):
        if size[d] / 2 >= left:
            break
        left -= size[d]
        taken[d] += 1
    assert {d: r.copies for d, r in plan.items() if r.size} == {d: n for d, n in taken.items() if size[d]}


def test_long_white_space_has_the_ids_of_its_pattern(spark):
    tokens = Tokenizer(default_vocabulary())
    for text in (" " * 20_000 + "b", "a" + " \n" * 10_000, "a" + "\t" * 12_000 + "b c"):
        assert tokens.encode(text).tolist() == tokens._encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, " " * 1_000_000, "s", "en"), (2, "a" + " " * 1_000_000 + "b", "s", "en")], "doc_id long, text string, source string, lang string")
    assert sum(r.n_tokens for r in training_order(docs, length=4096).collect()) == sum(r.n_tokens for r in token_counts(docs, "v").collect()) + 2
