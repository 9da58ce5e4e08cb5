"""Text operators against plain Python versions on small rows made up for the tests."""

import hashlib
import os
import random
import textwrap
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridworks.llm import components, language, licences, packing, passages, queries, simhash, tokens, urls

SCHEMA = "doc_id bigint, text string, id string, fp string"


def docs_of(spark, texts, first=0):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts, first)], SCHEMA).repartition(3)


def prose(seed, words):
    """Made-up prose of invented words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ta", "ri", "mo", "len", "sku"]) for _ in range(r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def definition():
    return queries.tokenizer_definition()


def test_url_rules_match_a_plain_scan(spark):
    found = ["https://a.Example.ORG/es/1?x", "http://example.org/en/17", "http://example.org/en/2", "x://org", "http://fr.com/fr/a",
             "http://com/de/", "http://notorg/", "no scheme", "", None, "http://example.org:80/es/", "http://", "a://b.org/x#y://z", "http://example.org/es"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(found)] * 2, "page_id bigint, url string, host string")
    rows = urls.filter_urls(pages, queries.URL_RULES).collect()
    assert len(rows) == 2 * len(found)
    for r in rows:
        rest = (found[r["page_id"]] or "").partition("://")[2]
        cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
        fits = [(len(rule), rule, verdict) for rule, verdict in queries.URL_RULES
                if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(r) == (r["page_id"], host, path, rule, verdict)
    assert urls.filter_urls(pages.limit(0), queries.URL_RULES).count() == 0
    assert urls.match(urls.build_trie([("a.b/x", "allow"), ("a.b/x", "block"), ("b/", "allow")]), "a.b", "/xy") == ("a.b/x", "block")


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
    shingles = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, edges):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_simhash_groups_match_all_pairs(spark):
    texts = [None, "", " \t", "One", "one", "É a", "a b", prose(1, 4000)] + [prose(2, 300) + f" tail{i}" * (i % 3) for i in range(40)]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(spark, texts, 5)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 5)}
    least = plain_components(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(docs_of(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_crowded_signatures_lose_no_link(spark, bits):
    r = random.Random(7)
    prints = {r.getrandbits(64) for _ in range(30)} | {0, (1 << 64) - 1}
    centre = r.getrandbits(64)
    prints |= {centre ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for _ in range(400)}
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    edges = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint"), bits).collect()
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits
    assert all(near(a, b) for a, b in edges)
    assert plain_components(signed, edges) == plain_components(signed, [(a, b) for a in signed for b in signed if near(a, b)])


def test_components(spark):
    r = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(r.randrange(100, 200), r.randrange(100, 200)) for _ in range(70)] + [(5, 5), (0, 1)]
    found = {x["node"]: x["component"] for x in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert found == {n: c for n, c in plain_components({n for e in edges for n in e}, edges).items() if n in linked}


def test_repeated_passages_match_a_plain_count(spark):
    shared, other = prose(1, 60), prose(2, 49)
    texts = [None, "", "a b", f"{prose(3, 30)} {shared} {prose(4, 90)}", f"{shared}\n{prose(5, 5)}", shared.replace(" ", "\t\n"), other, other,
             "again " * 200, "x " + "again " * 70, f"{prose(6, 10)} {shared[:-1]}", " ".join([shared] * 3), prose(7, 20000), prose(7, 20000)[500:]]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(i, texts[i], "x", "y") for i in order] + [(None, shared, "x", "y")], SCHEMA).repartition(4)
    first, words = {}, {i: (t or "").encode().split() for i, t in enumerate(texts)}
    for i, w in words.items():
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at: at + 50]), i)
    for r in passages.remove_repeats(docs).collect():
        if r["doc_id"] is None:
            assert r["n_removed"] == 0
            continue
        w = words[r["doc_id"]]
        gone = {at + j for at in range(len(w) - 49) if first[tuple(w[at: at + 50])] < r["doc_id"] for j in range(50)}
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone)), r["doc_id"]
        assert r["kept"].encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_buckets_that_go_on_over_many_batches(spark):
    shared = prose(11, 55)
    docs = spark.createDataFrame([(i, f"{shared} tail{i}", "x", "y") for i in range(60)], SCHEMA).repartition(30)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        removed = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeats(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert removed == {i: 55 if i else 0 for i in range(60)}


def test_windows_of_many_texts_take_little_memory():
    """A task's memory does not grow with the number of its texts."""
    words = prose(12, 5000).split()
    texts = (" ".join(random.Random(i).choices(words, k=3000)) for i in range(350))
    batches = (pa.RecordBatch.from_pydict({"id": [i], "text": [text]}) for i, text in enumerate(texts))
    tracemalloc.start()
    try:
        windows = sum(pc.sum(b["length"]).as_py() for b in passages._cut(batches, 50) if len(b) and b["windows"].null_count == 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert windows == 350 * (3000 - 49)
    assert peak < 80e6


ODD_TEXTS = [None, "", " \n", "a\x1cb don't 's'sa I'LL x<|endoftext|>y <|startoftext|>", "É é é ́a ΣΑΣ İx ǅ ẛ̣ 가 日本 👍🏽", "12 3a4b5 !!?a_b_ a b",
             "\x00\x01 a\x7fb ﬁ ½ ² <|endoftext İ'S K'Ll ,̸x", "b" * 30000, "word " * 9000]


def test_tokens_equal_the_library(spark, definition):
    library = Tokenizer.from_str(definition)
    r = random.Random(5)
    texts = ODD_TEXTS + ["".join(r.choice("abcXYZ'sdtlrevm 0129!,.<|>_-\t\ńéΣß ") for _ in range(r.randint(0, 60))) for _ in range(500)]
    coded = tokens.encode(docs_of(spark, texts), definition)
    for row in tokens.decode(coded, definition).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_packing_is_whole_and_tight(spark, definition):
    texts = ODD_TEXTS + [prose(i, i * 7 % 500) for i in range(300)] + [""] * 50
    library, by_doc, by_sequence = Tokenizer.from_str(definition), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs_of(spark, texts), definition, size=1024).collect():
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            piece = np.array(ids[at: at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(piece), len(ids))
            at += r["length"]
        assert at == len(ids)
    filled = 0
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
        filled += at
    assert filled > 0.98 * 1024 * (len(by_sequence) - 1)
    assert packing.pack(docs_of(spark, ["a"]).limit(0), definition).count() == 0


def test_pack_plan_covers_every_rank():
    histogram = {1: 100_000, 3: 17, 900: 41, 2048: 5, 2049: 3, 4096: 9}
    plan, sequences = packing.plan_packs(histogram, 4096)
    placed = Counter()
    for length, first, items, offset, sequence, count in plan:
        assert first == placed[length] and offset + items * length <= 4096 and sequence + count <= sequences
        placed[length] += items * count
    assert placed == histogram


def test_language_on_held_out_documents(spark, data_dir):
    rows = [r for r in queries.languages(spark, os.path.join(data_dir, "sf0.01")).collect() if r["held_out"]]
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    lang = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in rows) > 0.97 * len(rows) > 0
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([(0, None, "en"), (1, "12 !", "en"), (2, "the cat", "en"), (3, "der Hund", "de"), (4, "x", None)] * 2,
                                 "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, language.learn(docs)).collect()}
    assert found[0] == found[1] == "und" and (found[2], found[3]) == ("en", "de") and found[4] in ("en", "de")
    assert {r["lang_pred"] for r in language.identify(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_licences(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [("a/LICENSE", f"x\n{mit}"), ("a/b/c/one.py", prose(1, 50)), ("a/b/two.py", f"# {gpl}\n{prose(2, 500)}"), ("a/b/c/COPYING", gpl),
             ("z/three.py", None), ("top.py", ""), (None, mit), ("a/b/four.py", "The license of the public."), ("a/b/c/d/e.py", "x"), ("a/LICENSE", f"x\n{mit}")]
    tree = spark.createDataFrame([(p, t, "s") for p, t in files], "path string, text string, score string")
    found = {r["path"]: (r["licence"], r["basis"], r["licence_path"]) for r in licences.resolve(tree).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "own", "a/LICENSE"), "a/b/c/one.py": ("GPL-3.0", "inherited", "a/b/c/COPYING"), "a/b/two.py": ("GPL-3.0", "own", "a/b/two.py"),
        "a/b/c/COPYING": ("GPL-3.0", "own", "a/b/c/COPYING"), "z/three.py": (None, "none", None), "top.py": (None, "none", None), None: (None, "none", None),
        "a/b/four.py": ("MIT", "inherited", "a/LICENSE"), "a/b/c/d/e.py": ("GPL-3.0", "inherited", "a/b/c/COPYING")}
    assert licences.resolve(tree).count() == len(files)
    assert licences.resolve(tree.limit(0)).count() == 0


def test_licence_notices_wrapped_over_lines(spark):
    mit = ("/* Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and associated\r\n"
           " * documentation files (the \"Software\") */\n")
    gpl = "            GNU GENERAL PUBLIC LICENSE\n             Version 3, 29 June 2007\n\n"
    files = [("a.c", f"{prose(3, 40)}\n{mit}{prose(4, 40)}"), ("COPYING", gpl + prose(5, 300)), ("b.c", f"Our rights\n{prose(6, 9)}\n\n\nreserved.")]
    found = licences.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {"a.c": "MIT", "COPYING": "GPL-3.0"}


def test_licence_headers_spdx_lines_and_notices_within_long_lines(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
           "the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the "
           "hope that it will be useful, but WITHOUT ANY WARRANTY")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
           "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish")
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may "
              "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
           "met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. "
           "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution. ")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
             "software without specific prior written permission. ")
    as_is = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
             "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
    wrapped = lambda text: "\n".join(f" * {line}" for line in textwrap.wrap(text, 60))
    inside = f"{prose(7, 1020)} Released under the MIT License. {prose(8, 50)}"
    # Made-up files around real notices.
    files = {"gpl": (gpl, "GPL-3.0"), "gpl wrapped": (wrapped(gpl), "GPL-3.0"), "gpl 2": (wrapped(gpl.replace("version 3", "version 2")), "GPL-2.0"),
             "lgpl": (gpl.replace("GNU General", "GNU Lesser General"), "LGPL-3.0"), "mit": (mit, "MIT"), "mit wrapped": (wrapped(mit), "MIT"),
             "apache": (apache, "Apache-2.0"), "apache wrapped": (wrapped(apache), "Apache-2.0"), "inside": (inside, "MIT"),
             "bsd 2": (wrapped(bsd + as_is), "BSD-2-Clause"), "bsd 3": (wrapped(bsd + third + as_is), "BSD-3-Clause"),
             "spdx": ("# SPDX-License-Identifier: MIT\nx = 1", "MIT"), "spdx choice": ("/* SPDX-License-Identifier: GPL-2.0-or-later OR ISC */", "GPL-2.0 OR ISC"),
             "other": ("Released under the BSD License.", None), "no spdx": ("SPDX-License-Identifier: NOASSERTION", None)}
    found = licences.scan(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {p: licence for p, (_, licence) in files.items() if licence}


def test_nearest_licence_file_decides_even_if_unknown(spark):
    mit = "Released under the MIT License."
    files = [("a/LICENSE", mit), ("a/x.py", "x"), ("a/vendor/LICENSE.txt", "Use it as you like."), ("a/vendor/lib/y.py", "y"), ("a/vendor/own.py", mit),
             ("a/b/NOTICE", "Written by many."), ("a/b/license_tools.py", "z"), ("a/b/z.py", "z")]
    found = {r["path"]: (r["licence"], r["basis"], r["licence_path"]) for r in licences.resolve(spark.createDataFrame(files, "path string, text string")).collect()}
    above, unknown = ("MIT", "inherited", "a/LICENSE"), (None, "none", "a/vendor/LICENSE.txt")
    assert found == {"a/LICENSE": ("MIT", "own", "a/LICENSE"), "a/x.py": above, "a/vendor/LICENSE.txt": unknown, "a/vendor/lib/y.py": unknown,
                     "a/vendor/own.py": ("MIT", "own", "a/vendor/own.py"), "a/b/NOTICE": above, "a/b/license_tools.py": above, "a/b/z.py": above}


def test_digest_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    library = Tokenizer.from_str(queries.tokenizer_definition())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in queries.token_round_trip(spark, root).collect():
        ids = library.encode(text[r["doc_id"]] or "", add_special_tokens=False).ids
        assert tuple(r) == (r["doc_id"], len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_links_of_fingerprints_are_not_gathered_in_the_driver(spark):
    edges = simhash.similar_fingerprints(spark.range(200).select(F.xxhash64("id").alias("fp")))
    for found in (edges, components.connected_components(edges)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_signatures_of_fingerprints_read_in_one_task_are_made_in_several(spark):
    made = simhash._signatures(spark.range(400).coalesce(1).select(F.xxhash64("id").alias("fp")))
    by_task = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 400 * 64 and len(by_task) == 4 and max(by_task) < 200 * 64


def test_words_are_encoded_once_in_either_case(definition):
    encoder, library = tokens.Encoder(definition), Tokenizer.from_str(definition)
    encoder.encode("Harbour harbour HARBOUR")
    assert set(encoder) == {b"harbour"}
    # Made up for the test: accents that join small letters only, and names of added tokens in capitals.
    for text in ("T\u0308 J\u030c H\u0331a T\u0344", "Ab<|ENDOFTEXT|>Cd", "Ab<|endoftext|>Cd", "\u212aELVIN \u0130A A\u030a \u039f\u03a3A", "IT'S O'Re 3RD"):
        assert encoder.encode(text) == tokens.pack_ids(library.encode(text, add_special_tokens=False).ids), text
