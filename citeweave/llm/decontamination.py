"""Find benchmark passages in documents, also edited ones, by edit distance over words.

The CGK random walk copies a word sequence while a random bit, drawn for each step and word,
decides whether to move on; sequences at a small edit distance stay mostly in step, so their
walks differ in few places.  A few sampled places of each walk make a bucket, and enough walks
reach the target recall.  Walks drift apart with length, so long items are looked up by
consecutive pieces: at least one piece has no more than the item's share of edits.  Windows of a
document as long as a piece are looked up in those buckets, and for every hit the whole item is
checked by the exact edit distance to the text around it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.llm.shingles import words
from citeweave.operators.frames import RoundStore

MAX_EDITS = 0.2         # edits allowed, as a share of the item's words
WALKS, PLACES = 40, 3   # hash tables, and sampled places in each
PIECE = 40              # words of a piece, on average; items under 1.5 pieces stay whole
BLOCK_ITEMS = 5_000     # benchmark items searched in one pass over the documents
_FOUND = "doc_id long, text_id long, item_id long, start int, end int, edits int"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def walk_buckets(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The buckets (walks x windows) of the windows tokens[start: start + length].

    Past its end a window reads as zeros.  The places are sampled from the first ``length``
    steps, in which a walk covers about half of the window.
    """
    rng = np.random.default_rng(length)
    places = np.stack([rng.choice(length, min(PLACES, length), replace=False) for _ in range(WALKS)])
    walks = np.arange(1, WALKS + 1, dtype=np.uint64)[:, None]
    at = np.zeros((WALKS, len(starts)), np.int64)
    buckets = np.broadcast_to(_hash(walks), at.shape).copy()
    for step in range(int(places.max()) + 1):
        word = tokens[np.minimum(starts + at, len(tokens) - 1)].astype(np.uint64)
        word[at >= length] = 0
        sampled = (places == step).any(axis=1)
        buckets[sampled] = _hash(buckets[sampled] + word[sampled] * np.uint64(0xD6E8FEB86659FD93))
        at += (_hash(word + walks * np.uint64(1_000_003) + np.uint64(step << 40)) >> np.uint64(40)).astype(np.int64) & 1
    return buckets


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and that part's bounds."""
    columns = np.arange(len(text) + 1)
    cost, origin = np.zeros(len(text) + 1, np.int64), columns.copy()
    for row, word in enumerate(item, 1):
        options = np.stack([np.concatenate([[row], cost[:-1] + (text != word)]), cost + 1])
        pick = options.argmin(axis=0)
        best = options[pick, columns]
        source = np.where(pick == 0, np.concatenate([[0], origin[:-1]]), origin)
        level = best - columns                              # an insertion extends the cell to the left
        low = np.minimum.accumulate(level)
        first = np.maximum.accumulate(np.where(np.concatenate([[True], level[1:] < low[:-1]]), columns, 0))
        cost, origin = low + columns, source[first]
    end = int(cost.argmin())
    return int(cost[end]), int(origin[end]), end


def shared_words(tokens: np.ndarray, known: np.ndarray, earlier: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, how many of them some item could match.

    ``earlier`` is where a word last had as many further occurrences as an item can hold; a window
    that reaches back to there gains nothing from the word, so a word repeated on and on counts
    only as often as in an item.
    """
    at = np.flatnonzero(known[tokens])
    first = np.maximum(np.maximum(earlier[at], at - length) + 1, 0)
    change = np.bincount(first, minlength=len(tokens) + 1) - np.bincount(at + 1, minlength=len(tokens) + 1)
    return np.cumsum(change)[: len(tokens) - length + 1]


class PassageIndex:
    """Buckets of the benchmark items' pieces by their length in words."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS):
        split = [(item_id, found) for item_id, text in items if (found := words(text))]
        self.vocabulary = {word: k for k, word in enumerate(sorted({w for _, found in split for w in found}), 1)}
        self.ids = [item_id for item_id, _ in split]
        self.items = [np.array([self.vocabulary[w] for w in found], np.int64) for _, found in split]
        self.most = np.ones(len(self.vocabulary) + 1, np.int64)      # most occurrences of a word in one item
        for item in self.items:
            np.maximum.at(self.most, *np.unique(item, return_counts=True))
        self.max_edits = max_edits
        self.lengths: dict[int, tuple[np.ndarray, dict[int, list[tuple[int, int]]]]] = {}   # item and place in it
        for k, item in enumerate(self.items):
            place = 0
            for piece in np.array_split(item, max(1, round(len(item) / PIECE))):
                known, table = self.lengths.setdefault(len(piece), (np.zeros(len(self.vocabulary) + 1, bool), {}))
                known[piece] = True
                for bucket in walk_buckets(piece, np.array([0]), len(piece))[:, 0].tolist():
                    table.setdefault(bucket, []).append((k, place))
                place += len(piece)
        self.gap = int(max_edits * max(self.lengths, default=0)) + 1

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """(position of the text, item_id, first word, end word, edits) at each item's best place.

        The texts are searched as one sequence.  The gaps of unknown words between them are
        wider than the edits allowed, so no window reaches from one text into the next.
        """
        if not self.items:
            return []
        parts, offsets, total, gap = [], [], 0, np.zeros(self.gap, np.int64)
        for text in texts:
            found = words(text)
            parts += [np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found)), gap]
            offsets.append(total)
            total += len(found) + self.gap
        tokens = np.concatenate([*parts, np.zeros(max(self.lengths), np.int64)])
        begins = np.array(offsets)
        order = np.argsort(tokens, kind="stable")
        back = np.arange(len(tokens)) - self.most[tokens[order]]
        earlier = np.empty(len(tokens), np.int64)
        earlier[order] = np.where((back >= 0) & (tokens[order[back]] == tokens[order]), order[back], -1)
        hits = set()                                    # item, text and about where the item starts
        for length, (known, table) in self.lengths.items():
            limit = int(self.max_edits * length)
            # a window that lacks more words of these pieces than edits are allowed can't match
            starts = np.flatnonzero(shared_words(tokens, known, earlier, length) >= length - limit)
            inside = np.searchsorted(begins, starts + limit, side="right") - 1
            keys = np.array(list(table), np.uint64)
            for at in range(0, len(starts), 2000):
                buckets = walk_buckets(tokens, starts[at: at + 2000], length)
                for walk, k in zip(*np.nonzero(np.isin(buckets, keys))):
                    start, text = int(starts[at + k]), int(inside[at + k])
                    hits.update((item, text, start - place) for item, place in table[int(buckets[walk, k])])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        searched: dict[tuple[int, int], int] = {}
        for item, text, start in sorted(hits):
            if start <= searched.get((item, text), start - 1):
                continue
            length = len(self.items[item])
            limit = int(self.max_edits * length)
            searched[item, text] = start + 2 * limit
            low = max(start - limit, offsets[text])
            high = min(start + length + 3 * limit, offsets[text + 1] if text + 1 < len(offsets) else total)
            edits, first, end = edit_distance(self.items[item], tokens[low: high])
            place = (edits, low - offsets[text] + first, low - offsets[text] + end)
            if edits <= limit and place < best.get((text, item), (limit + 1,)):
                best[text, item] = place
        return [(text, self.ids[item], first, end, edits) for (text, item), (edits, first, end) in sorted(best.items())]


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                            max_edits: float = MAX_EDITS) -> DataFrame:
    """Benchmark items that occur in documents with edits to at most ``max_edits`` of their words.

    Words are compared with A-Z lower-cased.  Returns one row per document and item: doc_id,
    text_id (a hash of the text), item_id, start and end (word positions of the passage) and edits.  Null and empty texts and
    items match nothing; repeated rows give repeated results.  The benchmark is read in blocks of
    BLOCK_ITEMS items, each of which goes to all tasks and meets all documents.
    """
    store = RoundStore(spark, "decontamination")
    items = store.put(benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct(), pin=True)
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    results = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        listed = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in part])

        def search(batches, listed=listed):
            index = PassageIndex(listed.value, max_edits)
            for batch in batches:
                ids, found = list(zip(batch["doc_id"].astype("Int64"), batch["text_id"])), []
                for at in range(0, len(batch), 500):
                    part = batch["text"].iloc[at: at + 500].tolist()
                    found += [(*ids[at + k], *hit) for k, *hit in index.search(part)]
                out = pd.DataFrame(found, columns=["doc_id", "text_id", "item_id", "start", "end", "edits"])
                yield out.astype({"doc_id": "Int64", "text_id": "int64", "item_id": "Int64"})

        results.append(store.put(rows.mapInPandas(search, _FOUND), pin=True))
    every = results[0]
    for part in results[1:]:
        every = every.unionByName(part)
    return store.finish(every)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of the benchmark table."""
    return find_benchmark_passages(spark, spark.read.parquet(f"{tables}/documents.parquet"),
                                   spark.read.parquet(f"{tables}/benchmark.parquet"))
