"""Corpus operators against brute force, on small texts and values made up for these tests."""

import hashlib
import json
import random

import numpy as np
import pytest

DOC = "doc_id long, text string, lang string, source string, component string, size int"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, lang, source, "x", 1) for i, text, lang, source in rows], DOC)


def _prose(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()) + str(rng.randrange(40))
                    for _ in range(n))


ODD = [(None, None, None, None), (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t", None, "b"), (3, " \n\t", None, "b"),
       (4, "word", "en", None), (5, "Word", "en", "a"), (None, "word", "en", "a"), (6, "123 456", "en", "a"), (7, "long " * 30_000, "en", "a")]


def test_near_duplicates_equal_all_pairs(spark):
    from citeweave.llm.near_duplicates import near_duplicates
    from citeweave.llm.shingles import shingle_set
    rng, rows = random.Random(3), []
    for group in range(12):
        words = _prose(rng, 60).split()
        for _ in range(8):
            for _ in range(rng.randrange(3)):
                words[rng.randrange(60)] = f"new{rng.randrange(999)}"
            rows.append((len(rows), " ".join(words), "en", "a"))
    found = near_duplicates(spark, _docs(spark, rows), width=2).collect()
    sets, root = [shingle_set(r[1], 2) for r in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))


def test_near_duplicates_of_odd_rows(spark):
    from citeweave.llm.near_duplicates import near_duplicates
    found = near_duplicates(spark, _docs(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"]} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert near_duplicates(spark, _docs(spark, [])).count() == 0


def test_a_pair_is_left_only_to_a_bucket_that_both_share():
    import pandas as pd
    from citeweave.llm.near_duplicates import BANDS, ROWS, _confirmed_links, _open_members
    # the signatures agree everywhere, also in band 0, whose buckets differ; band 1 is the first common one
    buckets = [np.arange(BANDS), np.array([99, *range(1, BANDS)])]
    rows = pd.DataFrame({"block": 7, "band": 1, "set_id": [1, 2], "component": [1, 2], "minor": True, "n_shingles": 4,
                         "signature": [bytes(BANDS * ROWS)] * 2, "buckets": buckets, "text": "one two three four five"})
    assert [i for part in _open_members(0.8)([rows]) for i in part["set_id"]] == [1, 2]
    assert {tuple(x) for part in _confirmed_links(2, 0.8)([rows]) for x in part.to_numpy().tolist()} == {(1, 2), (2, 1)}


def test_one_near_copy_stays_without_or_with_shared_ids(spark):
    import corpus_pipeline
    from citeweave.llm.near_duplicates import near_duplicates
    rng, rows = random.Random(8), []
    for ids in ((None, None, None), (5, 5, 5), (None, 9, 9)):
        text = _prose(rng, 100)
        rows += [(i, f"{text} end{k}", "en", "a") for k, i in enumerate(ids)]
    docs = _docs(spark, rows)
    found = near_duplicates(spark, docs).collect()
    assert sorted((str(r["component_id"]), r["kept"]) for r in found) == sorted((c, k) for c in ("None", "5", "9") for k in (True, False, False))
    assert sorted(str(r["doc_id"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == ["5", "9", "None"]


def test_a_missing_id_is_no_id_of_another_document(spark):
    import corpus_pipeline
    text = f"{_prose(random.Random(5), 40)} {KEY}"
    docs = _docs(spark, [(-1, text, "en", "a"), (None, text, "en", "a")]).selectExpr("*", "7 AS _row", "'x' AS _spans", "'y' AS _text")
    one = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert [(r["doc_id"], r["_row"], r["_spans"], r["_text"]) for r in one] == [(-1, 7, "x", "y")]
    hidden = corpus_pipeline.hide_secrets(spark, docs, "").collect()
    assert [(r["text"].endswith(" [SECRET]"), r["_row"], r["_spans"]) for r in hidden] == [(True, 7, "x")] * 2


def test_mix_meets_targets_and_repeats(spark):
    from citeweave.llm.mixing import mix_sources
    rng = random.Random(1)
    rows = [(i, _prose(rng, rng.randrange(1, 60)), "en", rng.choice("aaaabcd")) for i in range(600)] + ODD[:-1]
    first = mix_sources(spark, _docs(spark, rows)).collect()
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(spark, _docs(spark, rows).repartition(5)).collect()))
    assert len(first) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in first)
    for source in {r["source"] for r in first}:
        part = [r for r in first if r["source"] == source]
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= max(r["size"] for r in part)
    targets = {r["source"]: r["target"] for r in first}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in first))
    assert mix_sources(spark, _docs(spark, [])).count() == 0


# made-up credentials
KEY = "AKIA" + "ABCD1234EFGH5678"


def test_secrets_and_owners(spark):
    from citeweave.llm.secrets import redact_secrets, scan_secrets
    rows = [(k, f"é token = \"shared{'0' * 4}\" end", "en", f"s{k}") for k in range(6)]
    rows += [(10, f"PASSWORD:abc token: abcdef {KEY} x {'ab' * 12}", "en", "s1")] + ODD
    docs = _docs(spark, rows)
    found = {r["doc_id"]: r for r in scan_secrets(spark, docs).collect()}
    one = found[10]
    assert (one["n_assign"], one["n_access"], one["n_hex"]) == (1, 1, 1)
    assert one["base_sha256"] == hashlib.sha256(b"assign:13:26,access:27:47,hex:50:74").hexdigest()
    assert all(s["live"] for s in one["spans"]) and not found[0]["spans"][0]["live"]
    texts = {r["doc_id"]: r["text"] for r in redact_secrets(spark, docs).collect()}
    assert texts[10] == "PASSWORD:abc [SECRET] [SECRET] x [SECRET]" and texts[0] == rows[0][1]
    assert scan_secrets(spark, _docs(spark, [])).count() == 0


def test_edited_passages_are_found(spark):
    from citeweave.llm.decontamination import find_benchmark_passages
    rng = random.Random(5)
    items = [(k, _prose(rng, rng.randrange(15, 50))) for k in range(40)]
    rows = []
    for k, text in items:
        words = text.split()
        for _ in range(len(words) // 5):
            words[rng.randrange(len(words))] = "edited"
        rows.append((k, f"{_prose(rng, 80)} {' '.join(words)} {_prose(rng, 80)}", "en", "a"))
    clean = [(100 + k, _prose(rng, 200), "en", "a") for k in range(40)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(spark, _docs(spark, rows + clean + ODD), benchmark).collect()}
    assert len(found & {(k, k) for k in range(40)}) >= 38 and all(doc == item for doc, item in found)
    assert find_benchmark_passages(spark, _docs(spark, rows), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("length", [60, 150, 400])
def test_long_passages_are_found_at_the_edit_limit(length):
    from citeweave.llm.decontamination import PassageIndex
    rng = random.Random(length)
    items = [(k, _prose(rng, length)) for k in range(30)]
    texts = []
    for k, text in items:
        words = text.split()
        for at in sorted(rng.sample(range(length), length // 5), reverse=True):
            words[at: at + 1] = [] if k % 2 else [words[at], "inserted"]
        texts.append(f"{_prose(rng, 30 * (k % 3))} {' '.join(words)} {_prose(rng, 80)}")
    found = PassageIndex(items).search(texts)
    assert len(found) >= 29 and all(text == item and edits <= length // 5 for text, item, _, _, edits in found)


def test_embedding_links_equal_all_pairs(spark):
    from citeweave.llm.embedding_duplicates import link_embeddings
    rng, dims = np.random.default_rng(2), 40
    centres = rng.normal(size=(10, dims))
    x = [(centres[k % 10] + rng.normal(size=dims) * rng.uniform(0, 0.4)).tolist() for k in range(200)]
    rows = [(k, v, k % 2) for k, v in enumerate(x)] + [(300, x[0], 0), (301, None, 0), (302, [0.0] * dims, 0), (303, [None] * dims, 0),
                                                       (304, [float("nan")] * dims, 0), (305, x[0], None), (306, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS node", "'y' AS copies")
    found = {r["vec_id"]: r for r in link_embeddings(spark, vectors).collect()}
    sound = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and i <= 300]
    linked = {i: {j for j, b, m in sound if m == k and j != i and a @ b >= 0.93} for i, a, k in sound} | {i: set() for i in range(301, 307)}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(others) for i, others in linked.items()}

    def smallest_reachable(start):
        reached, ahead = {start}, [start]
        while ahead:
            new = linked[ahead.pop()] - reached
            reached |= new
            ahead += new
        return min(reached)

    assert {i: (r["component_id"], r["kept"]) for i, r in found.items()} == {i: (smallest_reachable(i), smallest_reachable(i) == i) for i in linked}
    assert link_embeddings(spark, vectors.limit(0)).count() == 0


def test_connecting_links_keep_every_group_and_stay_few():
    from citeweave.llm.embedding_duplicates import _spanning
    draws = np.random.default_rng(4)
    for density in (0, 0.02, 0.1, 1):
        linked = draws.random((40, 30)) < density
        i, j = _spanning(linked)
        assert linked[i, j].all() and len(i) <= max(0, linked.any(axis=1).sum() + linked.any(axis=0).sum() - 1)

        def groups(pairs):
            of = list(range(70))
            for a, b in pairs:
                of = [of[a] if x == of[b + 40] else x for x in of]
            return {frozenset(k for k in range(70) if of[k] == x) for x in of}

        assert groups(zip(i, j)) == groups(zip(*np.nonzero(linked)))


def test_languages_on_held_out_documents(spark, sf001):
    from citeweave.llm.language_id import identify_languages
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    signs = identify_languages(_docs(spark, [(1, "½ ² ① Ⅷ 12_3", None, "a")])).first()
    assert (signs["lang_pred"], signs["has_letter"]) == ("und", False)
    odd = identify_languages(_docs(spark, ODD)).collect()
    assert len(odd) == len(ODD) and {r["lang_pred"] for r in odd if r["doc_id"] in (1, 2, 3, 6)} == {"und"}


def test_quality_on_held_out_documents(spark, sf001):
    from citeweave.llm.quality import score_quality
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = score_quality(spark, docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert score_quality(spark, _docs(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_url_rules_and_model(spark):
    from citeweave.llm.url_filter import judge_urls, labelled_urls
    cases = {"https://A.example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://x.com?a/b": ("x.com", "", None, "allow"), "http://b.net/fr/1#t": ("b.net", "/fr/1", "net/fr/", "block"),
             "http://casino-bets.example.org/9": ("casino-bets.example.org", "/9", None, "block"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    urls = spark.createDataFrame([(u, "x") for u in cases], "url string, verdict string")
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(urls, labelled_urls(spark)).collect()} == cases


def test_urls_are_judged_in_a_session_that_observed_a_metric(spark):
    from pyspark.sql import Observation, functions as F
    from citeweave.llm.url_filter import judge_urls, labelled_urls
    seen = Observation("urls")
    urls = spark.createDataFrame([("https://casino-bets.example.org/9",)], "url string").observe(seen, F.count(F.lit(1)).alias("n"))
    assert [r["verdict"] for r in judge_urls(urls, labelled_urls(spark)).collect()] == ["block"] and seen.get["n"] >= 1


def test_words_in_the_path_decide_on_neutral_hosts(spark):
    from citeweave.llm.url_filter import judge_urls, labelled_urls
    # made-up urls
    cases = {"https://news.example.org/online-casino/free-bets": "block", "https://files.example.org/cheap-pills/3": "block",
             "https://news.example.org/science/physics": "allow", "https://files.example.org/library/3": "allow",
             "https://files.example.org/en/12": "allow"}
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r["url"]: r["verdict"] for r in judge_urls(urls, labelled_urls(spark)).collect()} == cases


def test_licence_notices(spark):
    from citeweave.llm.licenses import find_licenses
    rows = ODD + [(20, "First line.\nReleased under the MIT License.\nHis driving license expired.", "en", "a"),
                  (21, "Licensed under the Apache License, Version 2.0.", "en", "a"),
                  (22, "A photo album.\nCC BY 4.0\nThe cc by the door.\n(CC BY-SA 4.0)", "en", "a")]
    found = {(r["doc_id"], r["position"], r["family"]) for r in find_licenses(spark, _docs(spark, rows)).collect()}
    assert found == {(20, 1, "MIT"), (21, 0, "Apache"), (22, 1, "Creative Commons"), (22, 3, "Creative Commons")}


def test_licence_notices_are_found_wrapped_and_by_name(spark):
    import textwrap

    from pyspark.sql import Observation, functions as F
    from citeweave.llm.licenses import NAMES, find_licenses
    # standard notices of each family, in wording that the training notices only partly share
    notices = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
               "(the \"Software\"), to deal in the Software without restriction.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
               "provided that the above copyright notice and this permission notice appear in all copies.",
        "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
               "as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                "as published by the Free Software Foundation.",
        "AGPL": "You should have received a copy of the GNU Affero General Public License along with this program.",
        "Apache": "Licensed under the Apache License, Version 2.0 (the \"License\").",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that they keep this notice.",
        "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Eclipse": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Creative Commons": "This work is licensed under a Creative Commons Attribution 4.0 International License."}
    assert set(notices) == set(NAMES)
    rows, expected = list(ODD), set()
    for n, (family, notice) in enumerate(notices.items()):
        forms = (notice, "\n".join(textwrap.wrap(notice, 45)), "\r\n".join(" * " + line for line in textwrap.wrap(notice, 60)),
                 f"The garden was closed. {notice} The walk led home.", f"SPDX-License-Identifier: {NAMES[family][1]}", f"Released under the {NAMES[family][0]}")
        for k, text in enumerate(forms):
            rows.append((1000 + 10 * n + k, f"An ordinary first line.\n\n{text}\n\nMore text.", "en", "a"))
            expected.add((1000 + 10 * n + k, 2, family))
    # licences of no listed family, and prose
    rows += [(2000 + k, text, "en", "a") for k, text in enumerate((
        "SPDX-License-Identifier: Zlib", "This project is licensed under the Zlib License.", "Her license was released under the terms of the contract."))]
    seen = Observation("documents")
    docs = _docs(spark, rows)
    docs.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    found = find_licenses(spark, docs).collect()
    assert {(r["doc_id"], r["position"], r["family"]) for r in found} == expected
    assert find_licenses(spark, docs.limit(0)).count() == 0


def test_tool_calls_are_linked_and_ordered(spark):
    from citeweave.llm.tool_calls import link_tool_calls
    # made-up calls: b needs a, c and d need each other
    calls = spark.createDataFrame(
        [(1, 3, "b", "f", '{"y": 1, "x": "é"}', ["a"]), (1, 5, "a", "f", '{"x": 2}', None), (1, 5, "a", "f", '{"x": 2}', None),
         (1, 6, "c", "g", "{", ["d"]), (1, 7, "d", "g", "{}", ["c"]), (1, 8, None, "f", "{}", None)],
        "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "a", 6, "done")], "conv_id long, call_id string, turn long, text string")
    schemas = spark.createDataFrame([("f", json.dumps({"type": "object", "properties": {"x": {"type": "string"}}}))], "name string, schema string")
    found = {r["call_id"]: r for r in link_tool_calls(spark, calls, results, schemas).collect()}
    assert {k: (r["depth"], r["linked"], r["error"]) for k, r in found.items()} == {
        "a": (0, True, "$.x: not of type string"), "b": (1, False, None), "c": (None, False, "$: not JSON"), "d": (None, False, "unknown tool")}
    assert found["b"]["json"] == '{"arguments":{"x":"é","y":1},"id":"b","name":"f","result":null}'


def test_any_argument_text_gives_json_and_the_fault(spark):
    from citeweave.llm.tool_calls import link_tool_calls
    # made-up arguments and schemas
    cases = {"half": ('{"x": "\\ud83d"}', "any", "$: half a character"), "deep": ("[" * 100_000, "any", "$: nested too deeply"),
             "nan": ('{"x": NaN}', "any", "$: not JSON"), "huge": ('{"x": 1e999}', "any", "$: not JSON"), "null": ("null", "any", None),
             "none": (None, "any", "$: not JSON"), "never": ("1", "never", "$: not expected"), "broken": ("1", "broken", "unusable schema"),
             "odd": ("1", "odd", "unusable schema"), "list": ("1", "list", "unusable schema"), "long": (json.dumps("x" * 300_000), "any", None)}
    calls = spark.createDataFrame([(1, 1, k, tool, text, None, "x") for k, (text, tool, _) in cases.items()],
                                  "conv_id long, turn long, call_id string, name string, arguments string, after array<string>, json string")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, text string")
    schemas = spark.createDataFrame([("any", "true"), ("never", "false"), ("broken", "{"), ("odd", '{"type": "date"}'), ("list", "[1]")],
                                    "name string, schema string")
    found = {r["call_id"]: r for r in link_tool_calls(spark, calls, results, schemas).collect()}
    assert {k: r["error"] for k, r in found.items()} == {k: error for k, (_, _, error) in cases.items()}
    assert json.loads(found["null"]["json"])["arguments"] is None and json.loads(found["deep"]["json"])["arguments"] == "[" * 100_000
    assert link_tool_calls(spark, calls.limit(0), results, schemas).count() == 0


def test_language_stage_uses_the_prediction_and_needs_no_labels(spark, sf001):
    import corpus_pipeline
    from pyspark.sql import functions as F
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # made-up noise: letters of many scripts in random order
    rng = random.Random(4)
    noise = [(-k, "".join(chr(rng.choice((0x61, 0x3B1, 0x430, 0x5D0, 0x4E00)) + rng.randrange(22)) for _ in range(900)), None) for k in range(2, 42)]
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(noise, docs.schema)), "")
    clean = docs.where(F.col("text").rlike(r"\p{L}")).count()
    n_clean, n_noise = kept.where("doc_id >= 0").count(), kept.where("doc_id < 0").count()
    assert n_clean >= 0.99 * clean and n_noise < 20, (n_clean, clean, n_noise)
    bare = _docs(spark, [(1, "plain words", None, "a"), (2, "12 34", None, "a"), (3, None, None, "a")])
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, bare, "").collect()] == [1]


def test_pipeline_on_odd_documents(spark, odd_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_dir).columns == docs.columns
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_ordinary_text_does_not_sway_licence_probabilities(spark):
    from citeweave.llm.licenses import find_licenses
    notice = [(1, "Released under the MIT License.")]
    prose = [(k, f"Chapter {k} tells of released birds under grey skies.") for k in range(2, 60)]       # made up for the test
    few, many = (find_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "family", "probability").collect()
                 for rows in (notice, notice + prose))
    assert few == many and few[0]["family"] == "MIT"
