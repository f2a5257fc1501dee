"""Token counts against the tokenizers library itself."""

import os
import random

import pytest

# Made-up texts: marks, odd white space, letters of many scripts, contractions, joined accents.
ODD_TEXTS = [None, "", " \n\t", "The quick brown fox", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext", "I'S it'll'S DON'T", "é é Å İstanbul ſ ΣΑΣ",
             "a\x1cb\x85c\xa0d e​f\x00g", "漢字かな交じり文 한국어 हिन्दी", "½ ² ① 12345 ...!!!", "🙂👩‍👩‍👧", "x" * 50_000, "漢" * 5_000,
             "word " * 30_000, " ́leading accent", "\U0001e030ՠᲉ"]


def _files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")]


@pytest.mark.parametrize("which", [0, 1])
def test_counts_equal_the_library(spark, odd_dir, which):
    from tokenizers import Tokenizer
    from citeweave.llm.token_counts import count_tokens
    rng, path = random.Random(6), _files()[which]
    noise = ["".join(chr(rng.choice((32, 65, 97, 192, 913, 1040, 0x4E00, 0x1F600)) + rng.randrange(40)) for _ in range(300)) for _ in range(100)]
    table = spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").limit(300).collect()
    texts = ODD_TEXTS + noise + [r["text"] for r in table]
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(path)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs, path).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert found[i] == (len((text or "").encode()), n, n > 2048), repr((text or "")[:80])
    assert count_tokens(docs.limit(0), path).count() == 0


def test_vocabulary_strings_that_merges_do_not_reach_are_left_out():
    from tokenizers import Tokenizer
    from citeweave.llm.token_counts import whole_tokens
    tokenizer = Tokenizer.from_file(_files()[0])
    whole = whole_tokens(tokenizer)
    strings = {s.removesuffix("</w>") for s in tokenizer.get_vocab(with_added_tokens=False)}
    assert "the" in whole and whole < strings
    assert all(len(tokenizer.model.tokenize(s)) > 1 for s in sorted(strings - whole)[:200] if s)
