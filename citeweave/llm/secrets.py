"""Secret scan that tells owner-specific credentials from widely copied examples.

Each text is scanned once for named assignments, access keys, hexadecimal keys and bare
high-entropy strings.  Their hashes are then counted over the whole corpus by distinct
repositories and owners: a value that many owners hold is a copied example, one that few hold
looks live.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from citeweave.llm.frames import join_few, row_identity, unused_name
from citeweave.operators.frames import RoundStore

KINDS = ("assign", "access", "hex", "bare")        # order of spans that start together
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BARE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# A value held by this many owners or more is an example, not a live credential.
EXAMPLE_OWNERS = 5
MIN_ENTROPY = 3.5                                   # bits per character of a bare string

_SPAN = "kind int, start int, end int, value long"
_JUDGED = "array<struct<start:int,kind:int,end:int,live:boolean,owners:bigint,repositories:bigint>>"
_FOUND = (f"doc_id long, text_id long, owner string, repository string, n_assign long, n_access long, n_hex long,"
          f" base_sha256 string, spans array<struct<{_SPAN}>>")


def _entropy(value: str) -> float:
    _, counts = np.unique(np.frombuffer(value.encode(), np.uint8), return_counts=True)
    share = counts / counts.sum()
    return float(-(share * np.log2(share)).sum())


def find_spans(text: str | None) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, hash of the value) in code points, ordered by start and kind."""
    if not text:
        return []
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(0, *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    for m in _BARE.finditer(text):
        value = m[0]
        if (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
                and not any(start < m.end() and m.start() < end for start, end in taken)
                and _entropy(value) >= MIN_ENTROPY):
            found.append((3, *m.span(), value))
    found.sort(key=lambda x: (x[1], x[0]))
    return [(kind, start, end, np.uint64(xxhash.xxh3_64_intdigest(value.encode())).astype(np.int64).item())
            for kind, start, end, value in found]


def _scan(batches):
    for batch in batches:
        rows = []
        for text in batch["text"]:
            spans = find_spans(text)
            base = [s for s in spans if s[0] < 3]
            listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end, _ in base)
            rows.append((*(sum(s[0] == k for s in base) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest(),
                         [dict(zip(("kind", "start", "end", "value"), s)) for s in spans]))
        found = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"], index=batch.index)
        yield pd.concat([batch[["doc_id", "text_id", "owner", "repository"]].astype({"doc_id": "Int64"}), found], axis=1)


def scan_secrets(spark: SparkSession, docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Find the secrets of every whole text and judge their values over the whole corpus.

    Returns one row per input row: doc_id, text_id (a hash of the text, which tells rows apart
    that share an id), n_assign, n_access, n_hex, base_sha256 (of the assign, access and hex
    spans), and spans: an array of kind, start, end (code points), live, and the distinct owners
    and repositories that hold the value.  ``live`` is false for values of ``example_owners``
    owners or more; bare strings are listed only if live.  Null and empty texts have no spans.  Null owners and repositories count as one each.
    """
    store = RoundStore(spark, "secrets")
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text",
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"))
    found = store.put(rows.mapInPandas(_scan, _FOUND), pin=True)
    each = found.where(F.size("spans") > 0).select("doc_id", "text_id", "owner", "repository", F.inline("spans"))
    # distinct (value, repository, owner) first, so that a value everyone holds stays spread out; the
    # counts are a written table, so that Spark can split the join at such a value
    held = store.put(each.select("value", "owner", "repository").distinct()
                     .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
                     .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")), pin=True)
    judged = (each.join(held, "value").withColumn("live", F.col("owners") < example_owners)
              .where(F.col("live") | (F.col("kind") < KINDS.index("bare"))))
    spans = (judged.select("doc_id", "text_id", F.struct("start", "kind", "end", "live", "owners", "repositories").alias("span")).distinct()
             .groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list("span")).alias("judged")))
    name = F.array(*map(F.lit, KINDS))
    return store.finish(
        found.drop("spans").withColumn("row", row_identity())
        .join(spans.select(row_identity().alias("row"), "judged"), "row", "left")
        .select("doc_id", "text_id", "n_assign", "n_access", "n_hex", "base_sha256",
                F.transform(F.coalesce("judged", F.array().cast(_JUDGED)),
                            lambda s: F.struct(F.get(name, s["kind"]).alias("kind"), s["start"].alias("start"),
                                               s["end"].alias("end"), s["live"].alias("live"),
                                               s["owners"].alias("owners"), s["repositories"].alias("repositories"))).alias("spans")))


def redact_secrets(spark: SparkSession, docs: DataFrame, mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``mark``; copied examples stay."""
    row, spans = unused_name(docs, "_row"), unused_name(docs, "_spans")
    live = scan_secrets(spark, docs, **options).select(row_identity().alias(row), F.filter("spans", lambda s: s["live"]).alias(spans))
    live = live.where(F.size(spans) > 0).distinct()
    keyed = docs.withColumn(row, row_identity(text_id=F.xxhash64("text")))
    return join_few(keyed, live, row, "left").withColumn("text", _cut("text", spans, mark)).select(*docs.columns)


def _cut(text: str, spans: str, mark: str) -> Column:
    """The text with its spans replaced; a span that starts inside an earlier one extends it."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    merged = F.aggregate(
        spans, start,
        lambda acc, s: F.struct(
            F.when(s["start"] < acc["at"], acc["out"])
            .otherwise(F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))).alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at")),
        lambda acc: F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, F.length(text))))
    return F.when(F.col(spans).isNull(), F.col(text)).otherwise(merged)


def secret_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document; a source counts as an owner and a document as a repository."""
    found = scan_secrets(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", listed.alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
