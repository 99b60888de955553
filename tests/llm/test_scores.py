"""Classifiers on held-out rows, fingerprints, licences and line removal on small tables."""

from __future__ import annotations

import os
import random
import re
import textwrap
from importlib import resources

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import queries
from tessera.llm.fingerprints import fingerprint, likeness
from tessera.llm.licences import KNOWN_LICENCES, known_licences, scan_licences
from tessera.llm.line_dedup import remove_widespread_lines
from tessera.llm.quality import FactorisationMachine
from tessera.llm.toxicity import FuzzyLexicon, HitCounter, mine_lexicon
from tests.conftest import data_root


def test_pairs_by_sum_of_squares():
    draw = np.random.default_rng(1)
    machine = FactorisationMachine(0.1, draw.normal(size=9), draw.normal(size=(9, 3)))
    index, value = np.array([0, 3, 4, 8]), draw.normal(size=4)
    margin = 0.1 + sum(machine.weights[i] * x for i, x in zip(index, value)) + sum(
        machine.factors[index[i]] @ machine.factors[index[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert abs(machine.score(index, value) - 1 / (1 + np.exp(-margin))) < 1e-12


def held_out_accuracy(spark, job, label):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return job(spark, folder).where("held_out").join(labels, "doc_id") \
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_held_out_quality(spark):
    assert held_out_accuracy(spark, queries.quality_scores, "quality") > 0.97


def test_held_out_toxicity(spark):
    assert held_out_accuracy(spark, queries.toxicity_scores, "toxic") > 0.93


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    terms = {"idiot": 1, "worthless": 2, "scum": 0, "clown": 1}
    lexicon, draw = FuzzyLexicon({t: False for t in terms}), random.Random(2)
    for _ in range(3000):
        word = list(draw.choice([*terms, "wordless", "town"]))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(word) + 1)
            word[at:at + draw.randrange(2)] = draw.choice(["", "x", "o", "l"])
        word = "".join(word)
        near = [d for t, most in terms.items() if (d := edit_distance(word, t)) <= most]
        assert lexicon.edits(word) == (min(near) if near else None), word
    assert FuzzyLexicon({"lowei": True}).edits("loweisch") == 0


def test_stems_tolerate_misspelling():  # words made up for the test
    terms, draw = {"idiot": 1, "worthless": 2, "scum": 0}, random.Random(3)
    lexicon = FuzzyLexicon({t: True for t in terms})
    for _ in range(3000):
        word = list(draw.choice([*terms, "town"]) + draw.choice(["", "s", "ness", "ically"]))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(word) + 1)
            word[at:at + draw.randrange(2)] = draw.choice(["", "x", "o", "l"])
        word = "".join(word)
        near = [d for t, most in terms.items() if (d := min(edit_distance(word[:n], t) for n in range(len(word) + 1))) <= most]
        assert lexicon.edits(word) == (min(near) if near else None), word
    toxic = [{"idiot", f"a{i}"} if i % 2 else {"idiots", f"b{i}"} for i in range(40)]
    learned = mine_lexicon(toxic, {"house": 40}, 40)
    assert learned == {"idiot": True}
    assert HitCounter(learned).kinds("idiot idiots idjot idjots house") == [2, 0, 2, 0]


def test_quoted_hits_count_apart():  # sentences made up for the test
    hits = HitCounter({"idiot": False})
    assert hits.kinds("you idiot, you idoit-like idiott") == [1, 0, 1, 0]
    assert hits.kinds('the sign read "what an idiot" in red') == [0, 1, 0, 0]


def test_fingerprints_estimate_jaccard(spark):
    draw = random.Random(4)
    rows = []
    for n in (0, 1, 4, 12, 60, 400, 2000):
        words = [f"w{draw.randrange(10_000)}" for _ in range(n)]
        for share in (0.0, 0.02, 0.1, 1.0):
            rows.append((" ".join(words), "  ".join(w if draw.random() >= share else "z" + w for w in words)))
    rows.append((None, " \n"))
    found = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    sets = lambda t: {tuple(w[i:i + 5]) for w in [(t or "").split()] for i in range(max(1, len(w) - 4))}
    for r in found:
        a, b = sets(r.a), sets(r.b)
        expected = len(a & b) / len(a | b)
        assert r.near == 1 if a == b else abs(r.near - expected) < 0.25, (len(a), expected, r.near)


def test_licence_variants(spark):
    docs = spark.createDataFrame([
        (1, "Copyright 2020 A. Person\nlicensed under the  APACHE licence version 2.0"), (2, "Intro\nReleased under the MIT License!"),
        (3, "Not Licensed under the MIT License."), (4, None), (5, ""), (None, "Licensed under CC-BY 4.0"),
        (6, KNOWN_LICENCES[-1][1].replace("\n\n", "\n").upper())], "doc_id long, text string")
    known = spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")
    found = {(r.doc_id, r.licence, r.whole_text, r.n_lines) for r in scan_licences(docs, known).collect()}
    assert found == {(1, "Apache-2.0", True, 1), (2, "MIT", False, 1), (None, "CC-BY-4.0", True, 1), (6, "0BSD", True, 0)}


def test_full_licence_texts(spark):  # the holder's name is made up for the test
    folder, rows = resources.files("tessera.llm").joinpath("licence_texts"), []
    for licence in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1"):
        text = folder.joinpath(f"{licence}.txt").read_text().replace("name of the copyright holder", "name of Acme Tools")
        holder = "Copyright (c) 2020 Acme Tools. All rights reserved.\n\n"
        rows += [(licence, text), (licence, holder + text), (licence, text.split("END OF TERMS")[0])]
        # wrapped anew, so that lines begin at other words; copyright lines stay as they are
        parts = [p for p in re.split(r"\n\s*\n|(?m:^(\s*Copyright [\[(].*)\n)", text) if p]
        rows += [(licence, "\n\n".join(p if p.lstrip().startswith("Copyright") else textwrap.fill(" ".join(p.split()), width)
                                       for p in parts)) for width in (40, 57, 72, 100_000)]
    rows += [("MIT", f"The MIT License (MIT)\n\n{holder}{folder.joinpath('MIT.txt').read_text()}")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    known = spark.createDataFrame(known_licences(), "licence string, text string")
    found = {(r.doc_id, r.licence) for r in scan_licences(docs, known).where("whole_text").collect()}
    assert found == {(i, licence) for i, (licence, _) in enumerate(rows)}


def test_widespread_lines_stay_once(spark):
    rows = [(i, f"own words {i}\ncommon menu line\nrare line\n\r\n\nword\n全站共用的一行。\r\nlast {i}", f"s{i % 12}") for i in range(24)]
    rows += [(100, None, "s1"), (101, "", None), (102, "common menu line", "s0")]
    rows = [(i, t if i >= 3 or i > 90 else t.replace("rare line", "other line"), s) for i, t, s in rows]
    found = remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=12)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert len(texts) == len(rows) and texts[100] is None and texts[101] == ""
    for line in ("common menu line", "word", "全站共用的一行。"):
        assert sum(line in map(str.strip, (t or "").split("\n")) for t in texts.values()) == 1, line
    assert all(f"own words {i}\n" in texts[i] and "\n\r\n\n" in texts[i] and texts[i].endswith(f"\nlast {i}") for i in range(24))
    assert sum("other line" in (t or "") for t in texts.values()) == 3
