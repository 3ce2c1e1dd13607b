"""Text corpus operators against brute force, round trips and held-out rows, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardy.llm import (byte_pairs, language, language_model, licences, lines, near_copies, packing,
                       personal_data, quality_rules, vector_search)

# Columns whose names operators also use, and a null or odd value in each column.
SCHEMA = "doc_id long, text string, lang string, row string, kept string, n_chars long"
WORDS = {"en": "the of and house river stone walking bright".split(),
         "fr": "le des maison rivière pierre marchant château forêt".split()}


def made_texts(n: int, seed: int = 1) -> list[tuple]:
    dice = random.Random(seed)
    rows = []
    for i in range(n):
        lang = dice.choice(["en", "fr"])
        text = " ".join(dice.choice(WORDS[lang]) for _ in range(dice.randint(5, 60)))
        rows.append((i, text, lang, "x", None, len(text)))
    return rows


ODD = [(1000, None, None, None, None, None), (1001, "", "en", "", "", 0),
       (None, "no id here", "en", None, None, None), (1002, " \n\t", "en", None, None, 3),
       (1003, "#42 !?", "fr", None, None, 6), (5, "the same id again", "en", "r", "k", 17),
       (1004, "long " * 30_000, "en", None, None, 150_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = made_texts(60) + ODD + [made_texts(60)[7]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts(docs) -> list[tuple]:
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


@pytest.mark.parametrize("run", [
    licences.scan_licences, near_copies.near_copies, byte_pairs.encode_and_decode,
    lines.drop_shared_lines, quality_rules.text_statistics, language_model.score_documents,
    packing.pack_documents, lines.without_shared_lines, near_copies.without_near_copies,
    personal_data.without_personal_data, language.with_known_language])
def test_empty_table_gives_no_rows(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("stage", [lines.without_shared_lines, near_copies.without_near_copies,
                                   personal_data.without_personal_data,
                                   language.with_known_language])
def test_filtering_stages_keep_columns(docs, stage):
    out = stage(docs)
    assert out.columns == docs.columns and 0 < out.count() <= docs.count()


def test_licence_places_labels_and_expressions(spark):
    rows = [(1, "CC-BY here, cc by cc by. All rights\nreserved"), (2, None),
            (3, "SPDX-License-Identifier: (MIT OR GPL-2.0) AND Apache-2.0"), (4, "accc by all rights")]
    found = {r["doc_id"]: r for r in licences.scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1][1:6] == (10, 4, 0, 7, "cc-by,reserved")
    assert found[2][1:6] == (0, 0, None, None, "") and found[2]["score"] == 0
    assert found[3]["labels"] == "apache-2.0,gpl-2.0,mit" and found[4]["n_base"] == 0


@pytest.mark.parametrize("text,value", [
    ("MIT", 0.1), ("MIT OR GPL-3.0", 0.1), ("MIT AND GPL-3.0", 0.6), ("(MIT", None), ("", None),
    ("GPL-2.0 WITH exception AND MIT", 0.3), ("MIT OR GPL-2.0 AND GPL-3.0", 0.1), ("OR MIT", None)])
def test_expressions(text, value):
    found = licences.evaluate(text)
    assert (found and found[1]) == value


@pytest.mark.parametrize("text,expression,labels", [
    ("SPDX-License-Identifier: MIT Copyright 2020 A. Person", "MIT", "mit"),
    ("/* SPDX-License-Identifier: GPL-2.0 */ int main", "GPL-2.0", "gpl-2.0"),
    ("SPDX-License-Identifier: (MIT OR ISC) AND (BSD-3-Clause", "( MIT OR ISC )", "isc,mit"),
    ("SPDX-License-Identifier: MIT. Or SPDX-License-Identifier: ISC x", "MIT", "isc,mit"),
    ("SPDX-License-Identifier: */ int main", None, ""),
    ("SPDX-License-Identifier: GPL-2.0 or later", "GPL-2.0", "gpl-2.0"),
    ("SPDX-License-Identifier: MIT and is distributed", "MIT", "mit"),
    ("SPDX-License-Identifier: tag is read", None, ""),
    ("SPDX-License-Identifier: LicenseRef-Own-1 OR Apache-2.0 WITH LLVM-exception",
     "LicenseRef-Own-1 OR Apache-2.0 WITH LLVM-exception", "apache-2.0,licenseref-own-1"),
    ("SPDX-License-Identifier:\nMIT", None, "")])
def test_text_may_follow_an_expression(text, expression, labels):
    found = licences.scan_text(text, licences.build_automaton())
    assert (found[6], found[5]) == (expression, labels)


def test_shared_lines_go_from_all_but_the_largest_id(spark):
    line = "This Line is shared by many documents, é or not"
    rows = [(i, f"own {i}\n  {line.upper() if i % 2 else line} \nend") for i in range(6)]
    rows += [(5, line), (None, line), (9, "short\nshort"), (10, None)]
    rows = [(i, t and t.replace("É", "é")) for i, t in rows]
    out = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = defaultdict(list)
    for r in out:
        kept[r["row"]["doc_id"]].append((r["kept"], r["n_lines"], r["n_dropped"]))
    assert kept[0] == [("own 0\nend", 3, 1)] and kept[None] == [(line, 1, 0)]
    assert len(kept[5]) == 2 and all(n == 0 for _, _, n in kept[5])
    assert kept[10] == [("", 1, 0)]


def test_near_copies_match_brute_force(docs):
    found = near_copies.near_copies(docs).collect()
    group = {r["fingerprint"]: r["fingerprint"] for r in found}
    for _ in group:
        for a in group:
            for b in group:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for r in found:
        if r["doc_id"] is not None:
            root = group[r["fingerprint"]]
            least[root] = min(least.get(root, r["doc_id"]), r["doc_id"])
    assert all(r["component_id"] == least.get(group[r["fingerprint"]]) for r in found)
    assert len(found) == docs.count()


def test_variants_find_every_pair_within_three_bits():
    dice = random.Random(5)
    for _ in range(10):
        a = dice.getrandbits(64)
        b = a
        for bit in dice.sample(range(64), dice.randint(1, 3)):
            b ^= 1 << bit
        hit = False
        for half, other in ((0, 1), (1, 0)):
            by_fixed = defaultdict(list)
            for own in (a, b):
                changes = [0, *(1 << i for i in range(64) if (1 << i) & int(near_copies.HALVES[other]))]
                for change in changes:
                    middle = own ^ change
                    by_fixed[middle & int(near_copies.HALVES[other])].append((own, middle))
            for rows in by_fixed.values():
                own, middle = (np.array(x, np.uint64) for x in zip(*rows))
                hit |= len(near_copies.meet(own, middle, np.full(len(own), half))[0]) > 0
        assert hit


def test_byte_pairs_round_trip(docs):
    import tiktoken

    ranks = byte_pairs.read_ranks(byte_pairs.rank_path(None))
    known = tiktoken.Encoding("test", pat_str=byte_pairs_split(), mergeable_ranks=ranks,
                              special_tokens={})
    expected = Counter((i, struct.pack(f"<{len(x)}I", *x), t.encode()) for i, t in texts(docs)
                       for x in [known.encode_ordinary(t)])
    found = byte_pairs.encode_and_decode(docs).collect()
    assert Counter((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in found) == expected


def byte_pairs_split() -> str:
    from tardy.llm.pieces import SPLIT

    return SPLIT.pattern


def test_packing_places_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    docs = docs.union(spark.createDataFrame(
        [(2000, "a <|endoftext|> b's 42\n" + " " * 300_000 + "end" + "\n " * 9_000,
          None, None, None, None)], SCHEMA))
    placed = packing.pack_documents(docs).collect()
    expected = Counter()
    for doc_id, text in texts(docs):
        ids = [*known.encode(text, add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % packing.CAPACITY + 1
        for i, start in enumerate([0, *range(first, len(ids), packing.CAPACITY)]):
            part = ids[start:start + packing.CAPACITY if i else first]
            expected[doc_id, i, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    assert expected == Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"])
                               for r in placed)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["piece"] == 0 or r["length"] == packing.CAPACITY
        assert len(r["ids"]) == 4 * r["length"]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(sequences) <= sum(r["length"] for r in placed) / packing.CAPACITY + 2


def test_held_out_languages_are_recognised(spark):
    rows = spark.createDataFrame(made_texts(300), SCHEMA)
    filters = language.train_filters(rows.where("doc_id % 3 > 0"))
    held_out = language.identify(rows.where("doc_id % 3 = 0"), filters).join(
        rows.select("doc_id", "lang"), "doc_id")
    assert held_out.where("lang <> lang_pred").count() == 0
    odd = language.identify(spark.createDataFrame(ODD, SCHEMA), filters).collect()
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {1000, 1001, 1002, 1003}


def test_language_of_a_text_does_not_depend_on_its_neighbours(spark):
    rows = made_texts(300)
    filters = language.train_filters(spark.createDataFrame(rows, SCHEMA))
    texts = [r[1][:12] for r in rows] + ["", "a", "1", "\0b"]
    names, scores = filters.decide(texts)
    alone = [filters.decide([t]) for t in texts]
    assert names == [n[0] for n, _ in alone] and list(scores) == [s[0] for _, s in alone]


def test_only_long_texts_of_unknown_languages_go(spark):
    rows = made_texts(300) + [(900, "Длинный текст на языке, которого никто не учил " * 4, None, None, None, 0),
                              (901, "zyx wvu", None, None, None, 7), (902, "stone bridge", "en", None, None, 0)]
    kept = {r["doc_id"] for r in language.with_known_language(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {r[0] for r in rows} - {900}


def test_strict_spans_and_masking():
    text = "mail a.b@c-d.org now, 10.0.0.255.1 and 300.1.1.1 card 4111-1111-1111-1111 +1 (555) 010-9999 x"
    spans = personal_data.base_spans(text)
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in spans] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (555) 010-9999")]
    assert personal_data.masked(text, spans).startswith("mail <email> now, <ip>.1 and")
    assert personal_data.base_spans("@@@" * 50_000 + "9" * 50_000) == []


def test_numbers_that_run_into_others_are_found(spark):
    """All numbers are made up for the test."""
    rows = [(1, "card 4111 1111 1111 1111 12/27"), (2, "call +49 30 1234567 - 12.05.2024"),
            (3, "pay 4111-1111-1111-1111 5500-0000-0000-0004 now"), (4, "table 1 2 3 4 5 6 7 8 9 10 11 12")]
    rows += [(i, f"mail a{i}@b.org, card 4012 8888 8888 1881, phone +1 555 010 {i}") for i in range(1000, 1020)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(
        docs, personal_data.train_classifier(docs)).collect()}
    assert [found[i]["spans"] for i in (1, 2, 3, 4)] == [
        "card:5:24", "phone:5:19", "card:4:23,card:24:43", ""]
    assert all(found[i]["base_spans"] == "" for i in (1, 2, 3, 4))
    out = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs).collect()}
    assert out[1] == "card <card> 12/27" and out[2] == "call <phone> - 12.05.2024"


@pytest.mark.parametrize("sizes", [{}, {"rows_per_block": 40, "queries_per_block": 3}])
def test_search_matches_brute_force(spark, sizes):
    dice = np.random.default_rng(3)
    centres = 9 * dice.normal(size=(5, 6))
    vectors = [(i, [float(x) for x in centres[i % 5] + v])
               for i, v in enumerate(dice.normal(size=(400, 6)).round(1))]
    vectors += [(400, None), (401, [float("nan")] * 6), (402, vectors[0][1]), (None, [1.0] * 6),
                (403, [1.5e6] * 6), (450, [-3e9, 2.0 ** 40, 1.0, 0.0, 0.0, 7.0]), (404, [1e300] * 6),
                (405, [1.0, None] * 3), *[(500 + i, vectors[50][1]) for i in range(90)]]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = vector_search.search(frame, F.col("vec_id") % 50 == 0, k=7, **sizes)
    scaled = {i: [math.floor(x * 1024) for x in v] for i, v in vectors
              if v and i is not None and None not in v and np.isfinite(v).all()}

    def score(a, b):
        return max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(scaled[a], scaled[b]))))

    expected = {(q, rank + 1, i, -s) for q in scaled if q % 50 == 0 for rank, (s, i) in enumerate(
        sorted((-score(q, i), i) for i in scaled if i != q)[:7])}
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_names_addresses_and_identity_numbers_are_found(spark):
    """All persons, places and numbers are made up for the test."""
    marked = ["Signed by [name:Mary Walton], today.", "Ask Mr. [name:Oddfellow Grimes] about it.",
              "He lives at [address:12 Old Mill Road], Boston.", "Praxis in der [address:Lindenstraße 5], 10969 Berlin",
              "SSN [identity:123-45-6789] on file", "IBAN [account:DE89 3704 0044 0532 0130 00] please",
              'password: [secret:hunter2!x]', "The River Stone was cold. May Day came. Version 123-456.",
              "Old Mill Road has no number. DE00 3704 0044 0532 0130 00", "Great Britain, New Zealand and the Black Sea"]
    texts, want = [], []
    for line in marked:
        spans, text = [], line
        while found := re.search(r"\[(\w+):(.*?)\]", text):
            spans.append(f"{found[1]}:{found.start()}:{found.start() + len(found[2])}")
            text = text[:found.start()] + found[2] + text[found.end():]
        texts.append(text)
        want.append(",".join(spans))
    docs = spark.createDataFrame(list(enumerate(texts * 5)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(
        docs, personal_data.train_classifier(docs)).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_search_without_rows_or_queries(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_search.search(empty, F.col("vec_id") % 2 == 0).count() == 0
    rows = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")
    assert vector_search.search(rows, F.col("vec_id") % 2 == 0).count() == 0
    assert vector_search.search(rows, F.col("vec_id") == 1).count() == 0


def test_model_beats_single_word_counts_on_held_out_texts(spark):
    """Texts alternate between two fixed word orders, which single-word counts cannot see."""
    rows = [(i, " ".join(WORDS["en" if i % 2 else "fr"] * 40)) for i in range(200)] + [(900, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_documents(frame).toPandas()
    held_out = scored[scored.held_out & (scored.n_tokens > 1)]
    assert held_out.score.sum() > held_out.base_score.sum()
    training = scored[~scored.held_out]
    assert (scored.train_tokens == training.n_tokens.sum()).all()
    words = Counter(w for i, t in rows if i in set(training.doc_id) for w in [*(t or "").split(), ""])
    first = scored[scored.doc_id == 0].iloc[0]
    expected = sum(np.log10((words[w] + 1) / (words.total() + len(words) + 1))
                   for w in [*rows[0][1].split(), ""])
    assert first.base_score == pytest.approx(expected)


def test_statistics_match_plain_python(docs):
    found = Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_repeat_words"])
                    for r in quality_rules.text_statistics(docs).collect())
    expected = Counter()
    for doc_id, text in texts(docs):
        words = text.split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if count[window] > 1:
                covered.update(range(i, i + 8))
        expected[doc_id, len(words), sum(map(len, words)), len(covered)] += 1
    assert found == expected


def test_learned_rules_follow_the_labels(spark):
    dice = random.Random(2)
    rows = [(i, " ".join(f"w{dice.random()}" + "#$" * (i % 3 == 0) for _ in range(40)))
            for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(1, None)],
                                   "doc_id long, quality int")
    judged = quality_rules.judge(frame, labels)
    assert judged.where(F.col("kept") != (F.col("doc_id") % 3 > 0)).count() == 0
    assert quality_rules.judge(frame, labels.limit(0)).where("kept").count() == 300
