"""Token counts that merge only what must be merged.

A byte-pair tokenizer first cuts a text into words and signs and then merges each of them alone.
Many of these are themselves in the vocabulary, but that doesn't prove that the merges reach them
as one token.  So every vocabulary string is merged once beforehand; those that come out whole are
counted as one token wherever they occur, and only the rest is merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

KNOWN_WORDS = 500_000     # words whose counts a task remembers
LONG_WORD = 100           # characters; longer words are seldom repeated and not remembered
_WORD = re.compile(r"[^ \t\n\r\f\v]+")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings, as the merges see them, that are merged into exactly one token."""
    end = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = {s.removesuffix(end) for s in tokenizer.get_vocab(with_added_tokens=False)}
    return frozenset(s for s in strings if s and len(tokenizer.model.tokenize(s)) == 1)


class TokenCounter:
    """Counts tokens of whole texts as the tokenizer would list them."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.known: dict[str, int] = {}
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added)) if added else None
        parts = [[piece for piece, _ in self._pieces(text)] for text in ("one's two", "one's", "two")]
        self.by_word = parts[0] == parts[1] + parts[2]

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)

    def _merged(self, text: str) -> int:
        return sum(1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece)) for piece, _ in self._pieces(text))

    def _word(self, word: str) -> int:
        n = self._merged(word)
        if len(word) <= LONG_WORD:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.added and self.added.search(text):      # the tokenizer's own rules for marks inside texts
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if not self.by_word:                            # white space belongs to the words of this tokenizer
            return self._merged(text)
        total, known = 0, self.known.get
        for found in _WORD.finditer(text):
            word = found.group()
            n = known(word)
            total += self._word(word) if n is None else n
        return total


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenCounter(tokenizer, whole)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer_file`` is a definition of the tokenizers library with a pre-tokenizer and byte-pair
    merges; only the driver reads it.  No tokens are added at the ends, nothing is cut or padded, and
    marks such as ``<|endoftext|>`` inside a text count as the tokenizer treats them by default.
    Returns one row per input row: doc_id, n_bytes (UTF-8), n_tokens and over_limit.  Null and empty
    texts have 0 tokens; an empty table gives an empty result; other input columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    whole = whole_tokens(Tokenizer.from_str(definition))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(definition, whole)
        for batch in batches:
            yield pd.Series([counter.count(text) for text in batch], dtype="int64")

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of the documents table; ``tokenizer_file`` defaults to the word tokenizer in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path)
