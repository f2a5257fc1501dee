"""Near-duplicate documents by MinHash, banding and exact confirmation.

1. Every text becomes its set of word shingles, a MinHash signature and one bucket per band.
   Documents with equal sets form a class; from here on only classes are compared.
2. In every bucket each class proposes its most similar partner by signature.  The pairs are
   confirmed on the full shingle sets, and the confirmed links are joined into components by
   alternating large-star and small-star steps.
3. Buckets that still hold several components are searched exhaustively: every pair across
   components that the signatures don't rule out is confirmed on the full sets.  Links inside a
   component can't change it, so a large group of copies is never compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from citeweave.operators.components import connected_components
from citeweave.llm.frames import join_few, row_identity, sorted_runs
from citeweave.llm.shingles import MinHasher, shingle_set
from citeweave.operators.frames import RoundStore

# 28 bands of 5 minima: a pair at similarity 0.8 shares no bucket with a chance of 1.5e-5.
BANDS, ROWS = 28, 5
# Signature agreement below this rules a pair out: 4.5 standard errors under 0.8.
MIN_AGREEMENT = 0.648
# Members of one bucket that are compared in one task; larger buckets are split into blocks.
BLOCK = 500

_SIGNED = "doc_id long, text_id long, n_shingles long, set_id long, buckets array<long>, signature binary"
_MEMBER = ("block long, band int, set_id long, component long, minor boolean, n_shingles long, signature binary, "
           "buckets array<long>")


def _rank() -> Column:
    """Orders rows by doc_id, then by text; rows without a doc_id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")


def sign_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a 64-bit id of its set, its buckets and one byte per minimum."""

    def sign(batches):
        hasher = MinHasher(BANDS * ROWS)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, width)
                if not len(found):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                minima = hasher.signature(found)
                bands = minima.reshape(BANDS, ROWS)
                buckets = [xxhash.xxh3_64_intdigest(band.tobytes(), k) for k, band in enumerate(bands)]
                rows.append((doc_id, len(found), xxhash.xxh3_64_intdigest(found.tobytes()),
                             np.array(buckets, np.uint64).view(np.int64), (minima & 255).astype(np.uint8).tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "buckets", "signature"])
            out.insert(1, "text_id", batch["text_id"].to_numpy())
            out["doc_id"] = batch["doc_id"].astype("Int64")
            out["set_id"] = pd.array([None if x is None else x - 2**64 if x >= 2**63 else x
                                      for x in (r[2] for r in rows)], "Int64")
            yield out

    return _texts(docs).mapInPandas(sign, _SIGNED)


def _close(group: pd.DataFrame, threshold: float):
    """Yield each member's position with its possible partners in other components, and their
    signature agreements; pairs of members of the main component are left out."""
    comps, sizes, minor = (group[c].to_numpy() for c in ("component", "n_shingles", "minor"))
    signs = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
    for i in np.flatnonzero(minor):
        fits = (comps != comps[i]) & (np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i]) - 1e-6)
        others = np.flatnonzero(fits)
        near = (signs[others] == signs[i]).mean(axis=1)
        close = near >= MIN_AGREEMENT
        if close.any():
            yield i, others[close], near[close]


def _best_partners(threshold: float):
    """Each member's most similar partner in its block."""

    def run(batches):
        for groups in _batched(sorted_runs(batches, "block")):
            found = []
            for group in groups:
                ids = group["set_id"].to_numpy()
                for i, others, near in _close(group, threshold):
                    best = ids[others[np.lexsort((ids[others], -near))[0]]]
                    found.append((min(ids[i], best), max(ids[i], best)))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _batched(groups, size: int = 2000):
    """Lists of groups of two or more rows, so that results leave in batches."""
    held = []
    for group in groups:
        if len(group) > 1:
            held.append(group)
        if len(held) >= size:
            yield held
            held = []
    yield held


def _first_common_band(buckets: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    return (buckets[others] == buckets[i]).argmax(axis=1)


def _open_members(threshold: float):
    """The members that have a possible partner in another component, each pair being left to
    the first bucket that both share."""

    def run(batches):
        for groups in _batched(sorted_runs(batches, "block")):
            kept = [group.iloc[:0] for group in groups[:1]]
            for group in groups:
                band, buckets, open_ = group["band"].iloc[0], np.stack(group["buckets"].to_numpy()), set()
                for i, others, _ in _close(group, threshold):
                    own = others[_first_common_band(buckets, i, others) == band]
                    if len(own):
                        open_.update(own.tolist(), (int(i),))
                if open_:
                    kept.append(group.iloc[sorted(open_)])
            if kept:
                yield pd.concat(kept)

    return run


def _confirmed_links(width: int, threshold: float):
    """One confirmed link for every pair of a member and another component that has one."""
    percent = round(threshold * 100)

    def run(batches):
        for group in sorted_runs(batches, "block"):
            band, ids, comps = group["band"].iloc[0], group["set_id"].to_numpy(), group["component"].to_numpy()
            buckets, sets, found = np.stack(group["buckets"].to_numpy()), {}, []
            for i, others, near in _close(group, threshold):
                linked = set()
                own = _first_common_band(buckets, i, others) == band
                for j in others[own][np.argsort(-near[own], kind="stable")]:
                    if comps[j] in linked:
                        continue
                    for k in (i, j):
                        if k not in sets:
                            sets[k] = shingle_set(group["text"].iloc[k], width)
                    if _similar(sets[i], sets[j], percent):
                        linked.add(comps[j])
                        found.append((ids[i], ids[j]))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)


def _hashed_blocks(members: DataFrame, store: RoundStore) -> DataFrame:
    """Each bucket's members dealt into blocks by hash; every class is its own component.

    The sizes are a written table, so that Spark can split the join at a very large bucket.
    """
    sizes = store.put(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), pin=True)
    part = F.pmod(F.xxhash64("set_id", "bucket"), F.ceil(F.col("n") / BLOCK))
    return (members.join(sizes, "bucket").withColumn("block", F.xxhash64("bucket", part))
            .withColumn("component", F.col("set_id")).withColumn("minor", F.lit(True)))


def _crossing_blocks(members: DataFrame, store: RoundStore) -> DataFrame:
    """Blocks that together hold every pair of members of different components of a bucket.

    Members of a bucket's largest component (``minor`` false) needn't meet each other, so the
    rows repeat only for each block of the other members.  The plan of the buckets is a written
    table, so that Spark can split the join at a very large one.
    """
    per = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    top = (per.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all"))
           .where("top.n < all")
           .select("bucket", F.col("top.component").alias("main"),
                   F.ceil(F.col("top.n") / BLOCK).alias("mains"),
                   F.ceil((F.col("all") - F.col("top.n")) / BLOCK).alias("minors")))
    dealt = members.join(store.put(top, pin=True), "bucket").withColumn("minor", F.col("component") != F.col("main"))
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("minor"), F.col("minors")).otherwise(F.col("mains")))
    one = F.lit(1).cast("long")
    small = (F.col("minors") == 1) & (F.col("mains") == 1)
    minors, mains = (F.sequence(one - 1, F.col(c) - 1) for c in ("minors", "mains"))
    among = F.transform(minors, lambda k: F.xxhash64("bucket", F.least(k, own), F.greatest(k, own), F.lit("minor")))
    to_main = F.transform(mains, lambda k: F.xxhash64("bucket", own, k, F.lit("main")))
    to_minor = F.transform(minors, lambda k: F.xxhash64("bucket", k, own, F.lit("main")))
    return dealt.withColumn("block", F.explode(
        F.when(small, F.array("bucket")).when(F.col("minor"), F.concat(among, to_main)).otherwise(to_minor)))


def _by_block(rows: DataFrame, *more: str) -> DataFrame:
    return (rows.select("block", "band", "set_id", "component", "minor", "n_shingles", "signature", *more)
            .repartition("block").sortWithinPartitions("block"))


def _texts_of(ids: DataFrame, classes: DataFrame, docs: DataFrame, store: RoundStore) -> DataFrame:
    """set_id and one of its texts for the given set ids."""
    rows = store.put(ids.distinct().join(classes.select("set_id", "row"), "set_id"))
    return (join_few(_texts(docs).select(row_identity().alias("row"), "text"), rows, "row", "inner")
            .groupBy("set_id").agg(F.first("text").alias("text")))  # repeated rows give one text


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs (a, b of set ids) whose full shingle sets reach the threshold."""
    percent = round(threshold * 100)

    def check(batches):
        last, left = None, None
        for batch in batches:
            keep = []
            for a, x, y in zip(batch["a"], batch["x"], batch["y"]):
                if a != last:
                    last, left = a, shingle_set(x, width)
                keep.append(_similar(left, shingle_set(y, width), percent))
            yield batch.loc[keep, ["a", "b"]]

    return (pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("y")), "b")
            .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("x")), "a")
            .select("a", "b", "x", "y").mapInPandas(check, "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of at least
    ``threshold``, directly or through others.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id of
    the group), kept (the document is the one that stays: the smallest by doc_id and text_id, those
    without a doc_id last) and text_id (a hash of the text).  Null, empty and blank texts have an
    empty set and stay alone.  Repeated rows get equal answers.  Rows without a doc_id take
    part; their group takes its smallest other doc_id, or null if it has none.  Columns other
    than doc_id and text are ignored.
    """
    store = RoundStore(spark, "near-duplicates", keep=3)
    signed = store.put(sign_documents(docs, width), pin=True)
    # one row stands for each class
    classes = store.put(
        signed.where("set_id is not null").groupBy("set_id")
        .agg(F.min(_rank()).alias("first"), F.min(row_identity()).alias("row"), F.min("n_shingles").alias("n_shingles"),
             F.min("signature").alias("signature"), F.min("buckets").alias("buckets")), pin=True)
    all_members = classes.select("set_id", F.posexplode("buckets").alias("band", "bucket"))
    shared = store.put(all_members.groupBy("bucket").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
                       .where("a <> b").select("bucket"), pin=True)
    members = store.put(all_members.join(shared, "bucket")
                        .join(classes.select("set_id", "n_shingles", "signature", "buckets"), "set_id"), pin=True)

    pairs = store.put(_by_block(_hashed_blocks(members, store)).mapInPandas(_best_partners(threshold), "a long, b long")
                      .distinct(), pin=True)
    texts = _texts_of(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")), classes, docs, store)
    links = store.put(_confirm(pairs, texts, width, threshold), pin=True)
    labels = connected_components(links, store).withColumnRenamed("node", "set_id")

    labelled = members.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    still_open = store.put(_by_block(_crossing_blocks(labelled, store), "buckets")
                           .mapInPandas(_open_members(threshold), _MEMBER), pin=True)
    texts = _texts_of(still_open.select("set_id"), classes, docs, store)
    more = store.put(_by_block(still_open.join(texts, "set_id"), "buckets", "text")
                     .mapInPandas(_confirmed_links(width, threshold), "a long, b long"), pin=True)
    labels = connected_components(links.unionByName(more), store).withColumnRenamed("node", "set_id")

    of_class = store.put(classes.select("set_id", "first").join(labels, "set_id", "left")
                         .withColumn("component", F.coalesce("component", "set_id")), pin=True)
    survivors = store.put(of_class.groupBy("component").agg(F.min("first").alias("survivor")), pin=True)
    named = of_class.join(survivors, "component").select("set_id", "survivor")
    alone = F.col("set_id").isNull()
    survives = (F.col("doc_id").eqNullSafe(F.col("survivor.doc_id")) & (F.col("text_id") == F.col("survivor.text_id")))
    return store.finish(signed.join(named, "set_id", "left")
                        .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("survivor.doc_id")).alias("component_id"),
                                (alone | survives).alias("kept"), "text_id"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate ``documents`` on 2-word shingles."""
    return near_duplicates(spark, spark.read.parquet(f"{tables}/documents.parquet"), width=2)
