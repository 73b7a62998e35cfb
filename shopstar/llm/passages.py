"""Passages that documents repeat, found by a hash-compared suffix sort.

A passage is looked for only around anchors: every stretch of `least` bytes has one, the place of its smallest short hash, and
equal stretches have it in the same place. Anchors with equal short strings meet in one task. There the texts behind the anchors
are sorted as suffixes and the texts before them as reversed suffixes, by a merge sort that compares two suffixes with a
binary search over polynomial hashes for the length they share. Two stretches are equal where both lengths cover them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, saved, small, text_bytes
from shopstar.llm.words import BYTE_VALUES, SLICE_BYTES, Texts, mix, powers, slices

#: Bytes of the short strings whose smallest hash makes an anchor.
ANCHOR = 64
#: Contexts sorted at once in a task. Anchors in more surroundings than that are compared by counting hashes of whole stretches instead.
SORTED_AT_ONCE = 5_000
#: Anchors in equal surroundings that occur more often than this are matched where they lie, not gathered in one task.
SPREAD = 20_000


def anchors(texts: Texts, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all stretches of `least` bytes: position, first and last start of the stretches that it serves, and its text's index."""
    n, window = len(texts.data), least - ANCHOR + 1
    none = np.zeros(0, np.int64)
    if n < least:
        return none, none, none, none
    at = np.arange(n - ANCHOR + 1)
    short = texts.hashes(at, at + ANCHOR)
    # The position in the low bits lets the leftmost of equal hashes win and can be read off the minimum.
    bits = np.uint64(max(1, n.bit_length()))
    order = (short >> bits << bits) | at.astype(np.uint64)
    pad = np.full(-len(order) % window, np.iinfo(np.uint64).max, np.uint64)
    blocks = np.concatenate([order, pad]).reshape(-1, window)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - least + 1
    best = (np.minimum(right[:count], left[window - 1:window - 1 + count]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    of = np.searchsorted(texts.offsets, np.arange(count), "right") - 1
    whole = np.flatnonzero(np.arange(count) + least <= texts.offsets[of + 1])
    if not len(whole):
        return none, none, none, none
    new = np.flatnonzero((np.diff(best[whole]) != 0) | (np.diff(of[whole]) != 0)) + 1
    first, last = whole[np.concatenate([[0], new])], whole[np.concatenate([new, [len(whole)]]) - 1]
    return best[first], first, last, of[first]


def _anchors(least: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"), lower=False)
            at, first, last, of = anchors(texts, least)
            start = texts.offsets[of]
            ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(of))
            yield pa.RecordBatch.from_arrays([ids, pa.array(texts.hashes(at, at + ANCHOR).view(np.int64)), pa.array(texts.hashes(first, last + least).view(np.int64)), *(pa.array((x - start).astype(np.int32)) for x in (at, first, last))],
                                             ["doc_id", "anchor", "context", "at", "first", "last"])
    return find


def _contexts(least: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                data = text.encode()
                out += [p | {"bytes": data[p["first"]:p["last"] + least]} for p in places]
            yield pa.RecordBatch.from_pylist([{"anchor": p["anchor"], "context": p["context"], "before": p["at"] - p["first"], "span": p["last"] - p["first"], "bytes": p["bytes"]} for p in out],
                                             pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("before", pa.int32()), ("span", pa.int32()), ("bytes", pa.binary())]))
    return cut


def _stretches(least: int):
    """For anchors in very many surroundings: a hash for each stretch of `least` bytes around them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"), lower=False)
            for begin, places in zip(texts.offsets.tolist(), batch.column("places").to_pylist(), strict=False):
                for p in places:
                    start = np.arange(p["last"] - p["first"] + 1)
                    at = begin + p["first"] + start
                    same = np.full(len(start), 1)
                    yield pa.RecordBatch.from_arrays([pa.array(same * p["anchor"]), pa.array(same * p["context"]), pa.array(start.astype(np.int32)), pa.array(texts.hashes(at, at + least).view(np.int64))], ["anchor", "context", "start", "stretch"])
    return cut


class Suffixes:
    """Suffixes of several byte strings in one array, compared by hashes of their prefixes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.length = data, starts, ends - starts
        self.base = np.random.default_rng(5).integers(1 << 62, dtype=np.int64).item() * 2 + 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(self.base, len(data)), out=self.sums[1:])
        self.power = powers(self.base, len(data) + 1)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes a and b by equal hashes, found by binary search."""
        x, y = self.starts[a], self.starts[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.length[a], self.length[b])
        shift = np.abs(x - y)
        while (low < high).any():
            middle = (low + high + 1) // 2
            p, q = self.sums[x + middle] - self.sums[x], self.sums[y + middle] - self.sums[y]
            same = np.where(x < y, p * self.power[shift] == q, p == q * self.power[shift])
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def verified(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """`shared`, with the bytes themselves compared, so that equal hashes of different strings do no harm."""
        n, view = self.shared(a, b), self.data.tobytes()
        for i, (x, y, k) in enumerate(zip(self.starts[a].tolist(), self.starts[b].tolist(), n.tolist(), strict=True)):
            if view[x:x + k] != view[y:y + k]:
                n[i] = np.argmax(self.data[x:x + k] != self.data[y:y + k])
        return n

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n, last = self.shared(a, b), len(self.data) - 1
        ends_a, ends_b = n == self.length[a], n == self.length[b]
        smaller = self.data[np.minimum(self.starts[a] + n, last)] < self.data[np.minimum(self.starts[b] + n, last)]
        return np.where(ends_a | ends_b, ends_a & ~ends_b, smaller)

    def sorted(self, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes by group and then by bytes: a merge sort that merges all pairs of runs at once.

        Each suffix finds its place in the neighbouring run by binary search among its own group; equal ones keep their order.
        """
        n, order, width = len(self.starts), np.argsort(group, kind="stable"), 1
        begins, ends = (np.searchsorted(group[order], group[order], side) for side in ("left", "right"))
        place = np.arange(n)
        while width < n:
            run = place // width
            even = run % 2 == 0
            other = np.minimum(np.where(even, run + 1, run - 1) * width, n)
            stop = np.minimum(other + width, n)
            low = np.clip(begins, other, stop)
            high = np.clip(ends, low, stop)
            while len(searching := np.flatnonzero(low < high)):
                middle = (low[searching] + high[searching]) // 2
                mine, theirs = order[searching], order[middle]
                left = even[searching]
                # Of equal suffixes, those of the left run come first.
                sooner = self.less(np.where(left, theirs, mine), np.where(left, mine, theirs)) == left
                low[searching] = np.where(sooner, middle + 1, low[searching])
                high[searching] = np.where(sooner, high[searching], middle)
            merged = np.empty(n, order.dtype)
            merged[np.where(even, place, place - width) + low - other] = order
            order, width = merged, width * 2
        return order


def repeated_starts(data: list[bytes], group: np.ndarray, before: np.ndarray, span: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context the first and last of its starts (0 to span) whose stretch of `least` bytes another context of its group holds, or -1.

    The anchor of context i lies `before[i]` bytes behind its beginning. Starts with a match may have others without between them,
    but as all their stretches hold the anchor they cover one run of bytes.
    """
    n = len(data)
    size = np.array([len(d) for d in data])
    ends = np.cumsum(size)
    begins = ends - size
    whole = np.frombuffer(b"".join(data), np.uint8)
    rank, common = [], []
    for flip in (False, True):
        text = whole[::-1] if flip else whole
        starts = len(whole) - (begins + before) if flip else begins + before
        stops = len(whole) - begins if flip else ends
        suffixes = Suffixes(text, starts, stops)
        order = suffixes.sorted(group)
        length = np.zeros(n, np.int64)
        length[1:] = suffixes.verified(order[1:], order[:-1])
        length[np.flatnonzero(np.diff(group[order])) + 1] = -1
        length[:1] = -1
        rank.append(order)
        common.append(length)
    low, high = np.full(n, -1), np.full(n, -1)
    classes = np.empty((2, n), np.int64)
    for back in range(int(before.max(initial=-1)) + 1):
        # Stretches that begin `back` bytes before the anchor: equal if the bytes before it and those behind it are.
        for k, need in ((0, least - back), (1, back)):
            classes[k, rank[k]] = np.cumsum(common[k] < need)
        here = np.flatnonzero((before >= back) & (before - back <= span))
        key = classes[0, here] * (n + 1) + classes[1, here]
        _, of, times = np.unique(key, return_inverse=True, return_counts=True)
        found = here[times[of] > 1]
        start = before[found] - back
        high[found] = np.maximum(high[found], start)
        low[found] = start
    return low, high


def _match(least: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Contexts sorted by anchor; whole groups are gathered up to SORTED_AT_ONCE contexts."""
        def results(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            anchor = table.column("anchor").to_numpy()
            low, high = repeated_starts(table.column("bytes").to_pylist(), anchor, table.column("before").to_numpy().astype(np.int64), table.column("span").to_numpy().astype(np.int64), least)
            keep = low >= 0
            return pa.RecordBatch.from_arrays([pa.array(anchor[keep]), pa.array(table.column("context").to_numpy()[keep]), pa.array(low[keep].astype(np.int32)), pa.array(high[keep].astype(np.int32))], ["anchor", "context", "low", "high"])

        held, n = [], 0
        for batch in batches:
            if n + len(batch) > SORTED_AT_ONCE and n:
                key = batch.column("anchor").to_numpy()
                last = held[-1].column("anchor")[-1].as_py()
                cut = int(np.argmax(key != last)) if (key != last).any() else len(key)
                if cut:
                    held.append(batch.slice(0, cut))
                if cut < len(key):
                    yield results(held)
                    held, n, batch = [], 0, batch.slice(cut)
                else:
                    n += cut
                    continue
            if len(batch):
                held.append(batch)
                n += len(batch)
        if held:
            yield results(held)
    return match


def repeated_passages(docs: DataFrame, least: int = 400, sorted_at_once: int = SORTED_AT_ONCE) -> DataFrame:
    """Rows (doc_id, spans) for documents with bytes in any string of `least` bytes that also starts elsewhere, in the same document or another.

    Texts count as UTF-8 and `doc_id` must be distinct. Spans (start, end) are sorted, apart from each other and not empty. Null, empty and
    shorter texts have none; other columns are ignored.

    Stretches around equal anchors in equal surroundings are repeats without a closer look, so that copies cost a count; only surroundings
    that differ are sorted.
    """
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= least)
    found = saved(texts.mapInArrow(_anchors(least), "doc_id long, anchor long, context long, at int, first int, last int"), "anchors")
    kinds = found.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "first")).alias("sample"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("times").alias("all")).where("all > 1")
    shared = saved(kinds.join(several, "anchor").select("anchor", "context", "times", "sample", "kinds"), "shared-anchors")

    sampled = shared.where("kinds > 1").select("anchor", "context", F.col("sample.doc_id").alias("doc_id"), F.col("sample.first").alias("first"), (F.col("kinds") > sorted_at_once).alias("many"))
    places = saved(found.join(sampled, ["anchor", "context", "doc_id", "first"])
                   .groupBy("many", "doc_id").agg(F.collect_list(F.struct("anchor", "context", "at", "first", "last")).alias("places")), "places")

    def around(many: bool) -> DataFrame:
        return texts.join(small(places.where(F.col("many") == many), 400), "doc_id").select("text", "places")

    contexts = around(False).mapInArrow(_contexts(least), "anchor long, context long, before int, span int, bytes binary")
    matched = contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match(least), "anchor long, context long, low int, high int")
    stretches = saved(around(True).mapInArrow(_stretches(least), "anchor long, context long, start int, stretch long"), "stretches")
    again = stretches.groupBy("anchor", "stretch").count().where("count > 1")
    counted = stretches.join(again, ["anchor", "stretch"]).groupBy("anchor", "context").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    matched = saved(matched.union(counted), "matches")

    decided = (shared.join(matched, ["anchor", "context"], "left")
               .select("anchor", "context", F.when(F.col("times") > 1, 0).otherwise(F.col("low")).alias("low"), F.when(F.col("times") > 1, None).otherwise(F.col("high")).alias("high"), "times")
               .where("times > 1 or low is not null"))
    # One in SPREAD anchors at most is held by so many stretches, so those few can be sent to all of them.
    decided = saved(decided, "decided")
    key, often = ["anchor", "context"], F.broadcast(decided.where(F.col("times") > SPREAD))
    placed = found.join(often, key).unionByName(found.join(often, key, "left_anti").join(decided.where(F.col("times") <= SPREAD), key))
    covered = placed.select("doc_id", (F.col("first") + F.col("low")).alias("start"), (F.coalesce(F.col("first") + F.col("high"), "last") + least).alias("end"))
    joined = F.aggregate(F.sort_array(F.collect_list(F.struct("start", "end"))), F.array().cast("array<struct<start:int,end:int>>"),
                         lambda a, s: F.when((F.size(a) > 0) & (s.start <= F.element_at(a, -1).end),
                                             F.concat(F.slice(a, 1, F.size(a) - 1), F.array(F.struct(F.element_at(a, -1).start.alias("start"), F.greatest(F.element_at(a, -1).end, s.end).alias("end"))))).otherwise(F.concat(a, F.array(s))))
    return covered.groupBy("doc_id").agg(joined.alias("spans"))


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows of `docs` with `kept`, the bytes of the text outside the document's spans, and `spans` (null for none); columns of these names are replaced."""
    def keep(start, end):
        return F.substring(F.col("text").cast("binary"), start + 1, end - start)

    starts = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s.end))
    ends = F.concat(F.transform("spans", lambda s: s.start), F.array(F.octet_length("text")))
    parts = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: F.hex(keep(p.a, p.b)))
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.drop("kept", "spans").join(small(saved(spans, "spans"), 100), "doc_id", "left").withColumn("kept", F.when(F.col("spans").isNull(), whole).otherwise(F.unhex(F.array_join(parts, ""))))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes that strings of 400 bytes repeat, a digest of the rest, and the rest as text, with � for characters cut in two."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate(F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")), F.lit(0).cast("long"), lambda a, s: a + s.end - s.start)
    return without_spans(docs, repeated_passages(docs)).select("doc_id", text_bytes("text").alias("n_bytes"), removed.alias("n_removed"), F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
