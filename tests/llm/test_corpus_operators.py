"""Corpus operators against plain Python versions, round trips and held-out accuracy.

All texts, numbers and names below are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id, language_model, licenses, mixing, packing, personal_data, quality, similarity_join, toxicity, vectors
from tessera.llm.elias_fano import EliasFano, encode
from tessera.session import cut_lineage

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ra", "mo", "ti", "lu", "ken", "sol", "bar", "dis", "wen", "fi"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Near copies, exact copies, a repeated id, and odd rows: no text, blank, one word, no id, a very long text."""
    out = []
    for k in range(12):
        words = prose(k, 80)
        out.append((10 * k, " ".join(words)))
        changed = list(words)
        for j in range(0, k % 4 * 7, 7):
            changed[j + 3] = "zzz"
        out.append((10 * k + 1, " ".join(changed).title()))
    out += [(500, None), (501, ""), (502, " \n\t"), (503, "alone"), (504, "Alone"), (None, out[0][1]), (505, " ".join(prose(99, 30_000))), (10, out[2][1]), (506, "é ñ x")]
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    """With columns whose names the operators use themselves."""
    full = [(i, t, "en", f"s{(i or 0) % 3}" if i != 503 else None, len(t or ""), 7) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, size int").repartition(3).cache()


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(3)
    for n, top in ((0, 10), (1, 5), (3000, 3000), (5000, 1 << 62)):
        values = np.unique(rng.integers(0, top, n).astype(np.uint64))
        search, asked = EliasFano(encode(values, top)), np.concatenate([values, rng.integers(0, top, 2000).astype(np.uint64)])
        where = {int(v): k for k, v in enumerate(values)}
        assert search.find(asked).tolist() == [where.get(int(v), -1) for v in asked]


def test_language_model_base_score_and_gain(documents, rows):
    model = language_model.train(documents.select("text"))
    seen = collections.Counter(w for _, t in rows for w in [*WORD.findall(lower(t)), None])
    total = sum(seen.values())
    assert model.total == total
    for r in model.score(documents).collect():
        tokens = [*WORD.findall(lower(dict(rows)[r.doc_id] if r.doc_id != 10 else rows[2][1])), None] if r.doc_id is not None else None
        if tokens:
            base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens)
            assert r.n_tokens == len(tokens) and abs(r.base_score - base) < 1e-6 * len(tokens)
            assert len(tokens) < 50 or r.score > r.base_score


def test_components_equal_those_of_all_pairs(documents, rows):
    def shingles(text):
        w = WORD.findall(lower(text))
        return frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) or frozenset([tuple(w)] if w else [])

    own, root = [(i, shingles(t)) for i, t in rows], {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for (i, a), (j, b) in itertools.combinations(own, 2):
        if a and b and None not in (i, j) and 100 * len(a & b) >= 80 * len(a | b):
            x, y = sorted((find(i), find(j)))
            root[y] = x
    want = sorted(((i, len(s), None if i is None else find(i)) for i, s in own), key=str)
    got = similarity_join.similar_documents(documents).collect()
    assert sorted((tuple(r) for r in got), key=str) == want


def test_mix_meets_targets_and_repeats(documents):
    measured = mixing.measure(documents)
    plan = {r.key: r for r in mixing.mixing_plan(measured).collect()}
    assert abs(sum(p.target for p in plan.values()) - sum(p.source_size for p in plan.values())) < 1e-3
    assert all(p.target <= 3 * p.source_size + 1e-6 for p in plan.values())
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(documents.repartition(5)).collect()))


def test_mixing_leaves_documents_where_they_are(spark):
    """Gathered by source, they would be written and read on by as few tasks as there are sources."""
    documents = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("made up for this test").alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    plan = mixing.mix_sources(documents)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_quality_measures_and_verdicts(spark):
    loop, good = "one two three four five six " * 9, " ".join(prose(5, 120))
    shout = " ".join(w.upper() + "!!" for w in prose(6, 120))
    texts = [loop, good, shout, None, "short one"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge(quality.measure(df, quality.piece_vocabulary())).collect()}
    assert got[0].n_repeat_words == 54 and [got[k].base_failed for k in range(5)] == [True, False, False, True, True]
    assert got[1].kept and not got[2].kept and got[3].n_words == 0


def test_quality_keeps_prose_of_finely_split_languages(spark):
    """From the Universal Declaration of Human Rights in Greek, Vietnamese and Yoruba; then lone symbols and noise, made up."""
    prose_of = [
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης. Κάθε άτομο έχει δικαίωμα στη ζωή, την ελευθερία και την προσωπική του ασφάλεια. Κανείς δεν επιτρέπεται να ζει υπό καθεστώς δουλείας, ολικής ή μερικής.",
        "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền lợi. Mọi con người đều được tạo hoá ban cho lý trí và lương tâm và cần phải đối xử với nhau trong tình bằng hữu. Mọi người đều có quyền sống, quyền tự do và an toàn cá nhân. Không ai bị bắt làm nô lệ hoặc bị cưỡng bức làm việc như nô lệ.",
        "Gbogbo ènìyàn ni a bí ní òmìnira; iyì àti ẹ̀tọ́ kọ̀ọ̀kan sì dọ́gba. Wọ́n ní ẹ̀bùn làákàyè àti ti ẹ̀rí-ọkàn, ó sì yẹ kí wọn ó máa hùwà sí ara wọn gẹ́gẹ́ bí ọmọ ìyá. Ẹnì kọ̀ọ̀kan ló ní ẹ̀tọ́ láti wà láàyè, ẹ̀tọ́ sí òmìnira àti ẹ̀tọ́ sí ààbò ara rẹ̀.",
    ]
    noise = [" ".join("#*$%&|<>★€"[k % 10] for k in range(20)), " ".join(w + "***" for w in prose(7, 200))]
    df = spark.createDataFrame(list(enumerate(prose_of + noise)), "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(df).collect()} == {0, 1, 2}


def test_packing_is_an_exact_round_trip(documents):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(packing.byte_vocabulary())
    pieces = packing.pack(documents.where("doc_id <> 10"), packing.byte_vocabulary()).collect()
    texts = {r.doc_id: r.text or "" for r in documents.where("doc_id <> 10").collect()}
    found = collections.defaultdict(dict)
    for p in pieces:
        found[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
    for i, text in texts.items():
        assert sum((found[i][s] for s in sorted(found[i])), []) == [*model.encode(text, add_special_tokens=False).ids, 0]
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        end = 0
        for p in group:
            assert p.offset == end
            end += p.length
        assert end <= packing.CAPACITY


def test_personal_data_positions_and_masks(spark):
    text = "é a_b@x.org_c@y.net, 10.0.0.1 and 1.2.3.999; card 4539 1488 0343 6467 or +1 (202) 555-0101."
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert {k: [text[s.start : s.end] for s in found[1][k]] for k in ("email", "ip", "card", "phone")} == {
        "email": ["a_b@x.org", "_c@y.net"], "ip": ["10.0.0.1"], "card": ["4539 1488 0343 6467"], "phone": ["+1 (202) 555-0101"]}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked == {1: "é [EMAIL][EMAIL], [IP] and 1.2.3.999; card [CARD] or [PHONE].", 2: None, 3: ""}


def test_license_phrases_and_notices_with_errors(spark):
    texts = ["Use it under the MIT License. under-the mit license", "Licensd under the Apache Licence, version 2.0", "nothing here", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, sorted({(p.label, p.exact) for p in r.places if p.exact or r.doc_id})) for r in licenses.find_notices(df).collect()}
    assert got == {0: (10, [("mit", True)]), 1: (8, [("apache-2", False)]), 2: (2, []), 3: (0, [])}


def test_misspelt_notices_need_no_fixed_lead_in(spark):
    texts = {
        "licensed under the MIT licence": "mit", "available under the MIT licence": "mit",
        "distributed under the Apache licence version 2.0": "apache-2", "see the Apache Licence, Version 1.1": None,
        "distributed under the GNU General Public License": "gpl", "covered by the GNU Leser General Public Licence": "lgpl",
        "under the Mozila Public License": "mpl-2", "under the old licence": None,
    }
    df = spark.createDataFrame([(k, f"This file is {t} as a whole.") for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: {p.label for p in r.places} for r in licenses.find_notices(df).collect()}
    assert got == {k: {label} - {None} for k, label in enumerate(texts.values())}


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16))
    x[100:400] = x[100]
    data = [(k, v.tolist()) for k, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16)]
    got = collections.defaultdict(set)
    search = vectors.Search(shard=600)
    for r in vectors.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10, search).collect():
        got[r.query_id].add(r.vec_id)
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-9
    hits = 0
    for q in range(0, 1500, 20):
        score = np.round(x @ x[q], 9)
        score[q] = -np.inf
        hits += len(got[q] & set(np.lexsort((np.arange(1500), -score))[:10].tolist()))
    assert hits >= 0.9 * 750 and set(got) == set(range(0, 1500, 20))


@pytest.mark.parametrize("sizes", [{}, {"block": 16, "asked": 20, "graphs": 2}])
def test_long_vectors_do_not_spoil_the_search(spark, sizes):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1000, 16))
    x[7] *= 1e6
    data = [(k, v.tolist()) for k, v in enumerate(x)]
    found = vectors.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10, vectors.Search(shard=300, **sizes)).collect()
    hits = 0
    for q in range(0, 1000, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-score)[:10].tolist()))
    assert len(found) == 500 and hits >= 0.9 * 500


def test_classifiers_on_held_out_texts(spark):
    def text(k, bad):
        words = prose(k, 60)
        return " ".join([*words[:30], *(["grumbot", "grumbek"][k % 2:] if bad else []), *words[30:]])

    labelled = spark.createDataFrame([(text(k, k % 3 == 0), int(k % 3 == 0)) for k in range(300)], "text string, toxic int")
    new = spark.createDataFrame([(k, text(k, k % 3 == 0)) for k in range(900, 960)] + [(-1, None)], "doc_id long, text string")
    scored = toxicity.score_toxicity(new, labelled).collect()
    assert sum(r.predicted == int(r.doc_id % 3 == 0) for r in scored if r.doc_id > 0) >= 54
    assert all(0 <= r.score <= 1 for r in scored)
    spoken = {"aa": SYLLABLES, "bb": ["och", "ulk", "brin", "zef", "yd", "groo"]}
    rng = random.Random(4)
    say = lambda lang: " ".join("".join(rng.choices(spoken[lang], k=2)) for _ in range(12))
    taught = spark.createDataFrame([(say(lang), lang) for lang in spoken for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    asked = spark.createDataFrame([(k, say(("aa", "bb")[k % 2])) for k in range(40)] + [(100, None), (101, "12 34")], "doc_id long, text string")
    named = {r.doc_id: r.lang_pred for r in language_id.identify(asked, taught).collect()}
    assert named == {k: ("aa", "bb")[k % 2] for k in range(40)} | {100: "und", 101: "und"}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert similarity_join.similar_documents(none).isEmpty() and mixing.mix_sources(none).isEmpty()
    assert packing.pack(none, packing.byte_vocabulary()).isEmpty() and personal_data.mask_personal_data(none).isEmpty()
    assert quality.keep_good(none).isEmpty() and licenses.find_notices(none).isEmpty()
    assert language_model.train(none.select("text")).score(none).isEmpty()
    assert toxicity.score_toxicity(none, none.select("text", F.lit(1).alias("toxic"))).isEmpty()
    assert language_id.identify(none, none.select("text", "lang")).isEmpty()
    assert vectors.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()


def test_pipeline_keeps_columns(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns and not docs.isEmpty(), name


def test_one_text_of_each_group_stays_when_ids_repeat(spark):
    words = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    rows = [
        (1, words(1), "first"), (1, words(2), "other text of its id"), (2, words(1), "copy"), (3, words(2) + " more", "near copy"), (None, words(1), "copy"),
        (None, words(3), "unnamed"), (None, words(3), "unnamed"), (4, None, "null"), (5, "", "blank"), (5, "", "blank"), (6, "", "blank too"),
    ]
    kept = similarity_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.source for r in kept) == ["blank", "blank too", "first", "null", "other text of its id", "unnamed"]
