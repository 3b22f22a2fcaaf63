"""Operators on whole documents, on small rows made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import licenses, mixing, quality, queries, simhash, subwords, toxicity
from quarry.llm.support import materialize

DOCS = "doc_id bigint, text string, source string, score double"
ODD = [None, "", " ", "\n\n", "one", "x" * 20_000, "word " * 5000, "a\x00b", "ümläut ß 漢字 🙂", "? ! ."]


def documents(spark, texts, sources=None):
    """Rows with a column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, (sources or ["s"] * len(texts))[i], 0.5) for i, t in enumerate(texts)], DOCS)


# SimHash groups


def test_fingerprint_is_the_majority_of_each_bit():
    text = "The quick\tbrown fox jumps  over the LAZY dog and runs"
    tokens = text.lower().split()
    shingles = [" ".join(tokens[i : i + 4]) for i in range(len(tokens) - 3)]
    from xxhash import xxh64_intdigest

    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One two") == xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t") == 0


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for _ in range(40):
        base = list(rng.choice(words, 300))
        texts.append(" ".join(base))
        for changes in (0, 1, 3, 12):
            copy = list(base)
            for at in rng.integers(0, 300, changes):
                copy[at] = "new"
            texts.append(" ".join(copy))
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        moved = [min(group[j] for j in range(len(texts)) if bin(prints[i] ^ prints[j]).count("1") <= 4) for i in range(len(texts))]
        if moved == group:
            break
        group = moved
    for tile_rows in (8192, 7):  # also with groups cut into tiles
        found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, texts), tile_rows=tile_rows).collect()}
        assert found == dict(enumerate(group))
    assert len(set(group)) < len(texts) - 60


def test_tiles_find_all_close_pairs():
    values = np.random.default_rng(1).integers(0, 1 << 12, 500).astype(np.uint64)
    want = {(i, j) for i in range(500) for j in range(i + 1, 500) if bin(int(values[i] ^ values[j])).count("1") <= 2}
    found = {(min(a, b), max(a, b)) for i, j in simhash.close_pairs(values, None, 2, tile=32) for a, b in zip(i.tolist(), j.tolist()) if a != b}
    assert found == want


def test_no_documents_have_no_groups(spark):
    assert simhash.near_duplicates(documents(spark, ODD).where("false")).count() == 0


# Classifiers


def held_out_accuracy(spark, folder, fit, score, label, held):
    docs, labels = (queries.table(spark, folder, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(~held))
    rows = docs.where(held).select("doc_id", score(model).alias("p")).join(labels, "doc_id").select("p", label).collect()
    assert len(rows) > 50
    return sum((r.p >= queries.DECISION) == (r[label] == 1) for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, sf01):
    score = lambda m: toxicity.toxicity(m, "text")["score"]
    assert held_out_accuracy(spark, sf01, toxicity.fit, score, "toxic", queries.held_out(4, 2)) > 0.95


def test_quality_on_held_out_documents(spark, sf01):
    score = lambda m: quality.quality(m, "text")
    assert held_out_accuracy(spark, sf01, quality.fit, score, "quality", queries.held_out(5, 0)) > 0.95


def test_offending_sentence_is_located():
    texts = [f"A calm line {i}. Some {w} thing here. Another line." for i in range(40) for w in ("nastyword", "pleasant")]
    model = toxicity.fit_texts(texts, [1, 0] * 40, 0.5)
    text = "All is well. You nastyword person! Good bye."
    found = toxicity.score_text(text, toxicity._WordEvidence(model.weights), model.bias)
    assert found["score"] > 0.5 and [text[s["start"] : s["end"]].strip() for s in found["sentences"]] == ["You nastyword person"]


def test_long_clean_texts_stay_clean():
    texts = [f"A calm line {i}. Some {w} thing here. Another line." for i in range(40) for w in ("nastyword", "pleasant")]
    model = toxicity.fit_texts(texts, [1, 0] * 40, 0.5)
    evidence = toxicity._WordEvidence(model.weights)
    clean = "A calm line. " * 50_000
    assert toxicity.score_text(clean, evidence, model.bias)["score"] < 0.05
    assert toxicity.score_text(clean + "You nastyword person!", evidence, model.bias)["score"] > 0.5


def test_classifiers_take_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    one = spark.createDataFrame([(4, 1, 0), (5, 1, 0)], "doc_id bigint, quality int, toxic int")
    for labels, without_text in ((none, 0.0), (one, 1.0)):
        toxic, good = toxicity.fit(docs, labels), quality.fit(docs, labels)
        rows = docs.select("text", toxicity.toxicity(toxic, "text")["score"].alias("t"), quality.quality(good, "text").alias("q")).collect()
        assert all(r.t < 0.01 for r in rows) and all(r.q == (1.0 if r.text else without_text) for r in rows)


def test_empty_texts_score_as_their_labels_say(spark):
    texts = [f"Plain words {i} and more." for i in range(40)] + ["%%% ### %%%"] * 40 + ["", None] * 10
    labels = spark.createDataFrame([(i, int(i < 40 or i > 81)) for i in range(len(texts))], "doc_id bigint, quality int")
    docs = documents(spark, texts)
    found = docs.select("text", quality.quality(quality.fit(docs, labels), "text").alias("q")).collect()
    assert {round(r.q, 6) for r in found if not r.text} == {round((18 + 2 * 58 / 100) / 22, 6)}
    assert all((r.q > 0.5) == r.text.startswith("Plain") for r in found if r.text)


def test_passage_features_do_not_depend_on_the_batch():
    texts = pa.array([t for t in ODD if t] * 2 + ["Some words again again. " * 200])
    alone = [np.concatenate([x for _, x in quality.passages(texts.slice(i, 1))]) for i in range(len(texts))]
    together = np.concatenate([x for _, x in quality.passages(texts)])
    assert np.array_equal(np.concatenate(alone), together)


# Subwords


@pytest.fixture(scope="module")
def pieces():
    return subwords.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], queries.MODEL_FILE))


def test_segmentations_round_trip(spark, pieces):
    texts = [*ODD, " a  b\n\nc▁d  ", "<s> <0x0A> </s>", "☃" * 3000, "\r\n\t x"]
    rows = documents(spark, texts).select("doc_id", "text", subwords.encode(pieces, "text", "doc_id", check=True).alias("ids")).withColumn("back", subwords.decode(pieces, "ids")).collect()
    assert [r.back for r in rows] == [r.text for r in rows] == texts
    assert rows[0].ids is None and rows[1].ids == []


def test_segmentations_depend_on_key_and_text_alone(pieces):
    texts = ["a reproducible segmentation of words"] * 50 + ["other words"]
    keys = np.arange(51, dtype=np.int64)
    together = subwords.sample(texts, keys, pieces).to_pylist()
    assert together == [subwords.sample([t], keys[i : i + 1], pieces).to_pylist()[0] for i, t in enumerate(texts)]
    assert len({tuple(t) for t in together[:50]}) > 20


def test_sampling_follows_the_lattice_probabilities(pieces):
    weight = dict(zip(pieces.ids.tolist(), pieces.weights.tolist()))
    known = {pieces.table[i].decode(): i for i in weight}

    def ways(text):
        return {(known[text[:n]], *rest): weight[known[text[:n]]] * p for n in range(1, len(text) + 1) if text[:n] in known for rest, p in ways(text[n:]).items()} if text else {(): 1.0}

    want, n = ways(" the"), 40_000
    found = subwords.sample(["the"] * n, np.arange(n, dtype=np.int64) * 7919, pieces).to_pylist()
    for way, p in want.items():
        assert abs(found.count(list(way)) / n - p / sum(want.values())) < 0.01


# Sources


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    sources = [None if i % 11 == 0 else "big" if i % 3 else f"s{i % 7}" for i in range(600)]
    texts = [*ODD, *[" ".join(["w"] * int(n)) for n in rng.integers(0, 300, 590)]]
    mixed = mixing.mix_sources(documents(spark, texts, sources), queries.CURVES, 1.5).collect()
    assert len(mixed) == 600
    total, names = sum(r["size"] for r in mixed), sorted({s for s in sources if s}) + [None]
    words = {s: sum(r["size"] for r in mixed if sources[r.doc_id] == s) for s in names}
    want, weight = {}, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    while True:  # share out, fix the sources above their limit, and share out the rest again
        free = [s for s in names if s not in want]
        rest = 1.5 * total - sum(want.values())
        share = {s: rest * weight[s] / sum(weight[t] for t in free) for s in free}
        if not (above := [s for s in free if share[s] > 2 * words[s]]):
            break
        want |= {s: 2.0 * words[s] for s in above}
    want |= share
    for s in names:
        rows = [r for r in mixed if sources[r.doc_id] == s]
        assert all(r.target == pytest.approx(want[s]) for r in rows)
        assert sum(c.words for r in rows for c in r.copies) == int(rows[0].target + 1e-9)
    assert all(sum(c.words for c in r.copies) <= 2 * r["size"] for r in mixed)


def test_positions_follow_the_weight_curve(spark):
    docs = documents(spark, ["w w w w"] * 2000, ["a", "b"] * 1000)
    mixed = mixing.mix_sources(docs, [((0, 0), (1, 2)), ((0, 2), (1, 0))], 1.0)
    rows = mixing.in_training_order(mixed).join(docs, "doc_id").groupBy("source").agg(F.avg((F.col("position") < 0.5).cast("int")).alias("early")).collect()
    assert {r.source: round(r.early, 2) for r in rows} == {"a": 0.25, "b": 0.75}  # halves of t * t and of its mirror image


def test_training_documents_repeat_and_cut_texts(spark):
    docs = documents(spark, ["a b c", "d  e f", None, ""])
    mixed = mixing.mix_sources(docs, [((0, 1), (1, 1))], 1.5)
    out = mixing.training_documents(docs, mixed)
    assert out.columns == docs.columns
    assert sum(len(r.text.split()) for r in out.collect()) == 9
    assert mixing.mix_sources(docs.where("false"), queries.CURVES).count() == 0


# Licences


def test_licenses_match_a_brute_force_scan(spark):
    texts = [*ODD, "Some code.\nReleased under the MIT License.\nMore.", licenses.MIT.replace("\n", " "), licenses.MIT, f"Intro words\n\n{licenses.ISC}\n\nend", "released under the license", "All rights reserved"]

    def dice(a, b):
        left, right = ([tuple(x) for x in zip(t, t[1:])] for t in (licenses._words(a), licenses._words(b)))
        return 2 * sum(min(left.count(g), right.count(g)) for g in set(left)) / max(1, len(left) + len(right))

    want = set()
    for i, t in enumerate(texts):
        for passage in {*(t or "").split("\n"), *(t or "").split("\n\n"), t or ""}:
            best = max((dice(passage, text), name) for name, text in licenses.TEMPLATES)  # no two licences tie here
            if best[0] >= 0.8:
                want.add((i, best[1], round(best[0], 9), passage))
    found = {(r.doc_id, r.license, round(r.similarity, 9), r.passage) for r in licenses.license_matches(documents(spark, texts)).collect()}
    assert found == want and len({i for i, *_ in want}) == 5


MIT_PARAGRAPHS = [licenses.MIT[: licenses.MIT.index("The above")].strip(), licenses.MIT[licenses.MIT.index("The above") : licenses.MIT.index("THE SOFTWARE IS")].strip(), licenses.MIT[licenses.MIT.index("THE SOFTWARE IS") :]]
GPL_PARAGRAPHS = [licenses.GPL_NOTICE[: licenses.GPL_NOTICE.index("This program is distributed")].strip(), licenses.GPL_NOTICE[licenses.GPL_NOTICE.index("This program is distributed") :]]


def test_licences_amid_other_text_are_found(spark):
    prose = "The river runs past the mill and under the old bridge to the sea. " * 40
    mit, gpl = "\n\n".join(MIT_PARAGRAPHS), "\n\n".join(GPL_PARAGRAPHS)
    shorter = licenses.MIT.replace("to any person obtaining a copy of this software and associated\ndocumentation files", "to all")
    texts = [
        f"{prose}\n\n{mit}\n\n{prose}\n\n{gpl}\n\n{prose}",
        f"{prose}{licenses.ISC} {prose}Released under the MIT License. {prose}".replace("\n", " "),
        f"{prose} {shorter} {prose} {licenses.MIT} {licenses.MIT} {prose}".replace("\n", " "),
        f"{prose} {licenses.APACHE_NOTICE} {prose}",
        prose,
    ]
    found = licenses.license_matches(documents(spark, texts)).collect()
    assert all(r.passage in texts[r.doc_id] for r in found)
    want = [(0, "GPL-3.0", gpl), (0, "MIT", mit), (1, "ISC", licenses.ISC), (1, "MIT", "Released under the MIT License"), (2, "MIT", shorter), (2, "MIT", licenses.MIT), (3, "Apache-2.0", licenses.APACHE_NOTICE)]
    plain = lambda rows: sorted((i, name, " ".join(licenses._words(p))) for i, name, p in rows)
    assert plain((r.doc_id, r.license, r.passage) for r in found) == plain(want)
    assert sorted(r.similarity == 1 for r in found) == [False] + [True] * 6


# Pipeline


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, sf01):
    import corpus_pipeline

    docs = queries.table(spark, sf01, "documents")
    labels = {r.doc_id: r for r in queries.table(spark, sf01, "labels").collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, sf01).cache()
        assert kept.columns == docs.columns and 0 < kept.count() < before.count()
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    bad = [i for i in ids if i in labels and (labels[i].toxic == 1 or labels[i].quality == 0)]
    assert len(bad) < 5
    mixed = corpus_pipeline.mixed_sources(spark, kept, sf01)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.select("doc_id").collect()} <= ids
    assert corpus_pipeline.pieces(spark, mixed, sf01).where("n_pieces is null").count() == 0


def test_pieces_keep_the_training_order(spark):
    import corpus_pipeline

    docs = documents(spark, [f"text {i} " * (1 + i) for i in range(60)]).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    written = materialize(docs, "ordered")
    assert [r.doc_id for r in written.collect()] != list(range(60))  # larger files are read first
    for table in (written, docs):
        out = corpus_pipeline.pieces(spark, table, "")
        assert [r.doc_id for r in out.collect()] == list(range(60))
        assert [r.doc_id for r in materialize(out, "pieces").orderBy("position").collect()] == list(range(60))


def test_one_row_of_each_group_stays(spark):
    import corpus_pipeline

    a, b, c, d = (" ".join(f"{w}{i}" for i in range(200)) for w in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "s", 0.5) for i, t in rows], DOCS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(a, 1), (b, 2), (c, 3), (d, None)]


def test_mixing_uses_documents_without_an_id(spark):
    import corpus_pipeline

    rows = [(None if i % 2 else i // 4, f"text{i} " * 5, "s", 0.5) for i in range(40)]
    mixed = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {(r.doc_id, r.text.split()[0]) for r in mixed} == {(i, t.split()[0]) for i, t, *_ in rows}
    assert sum(len(r.text.split()) for r in mixed) == 300


def test_mixing_leaves_documents_whole(spark):
    import corpus_pipeline

    texts = [f"a{i}  b\nc " * (3 + i % 5) for i in range(31)]
    mixed = corpus_pipeline.mixed_sources(spark, documents(spark, texts, ["s", "t", "u"] * 10 + ["u"]), "").collect()
    assert all(r.text == texts[r.doc_id] for r in mixed)
    words = lambda rows: sum(len(t.split()) for t in rows)
    assert abs(words(r.text for r in mixed) - 1.5 * words(texts)) <= 3 * 21 / 2 + 3  # half a document for each source


def test_repeated_words_count_as_often_as_in_the_template(spark):
    docs = spark.createDataFrame([(1, "very " * 12)], "doc_id bigint, text string")
    assert licenses.license_matches(docs, [("some", "very very good work")]).count() == 0


def test_equally_similar_licences_are_told_by_name(spark):
    docs = spark.createDataFrame([(1, "free to use by anyone")], "doc_id bigint, text string")
    templates = [("beta", "free to use by anyone"), ("alpha", "free to use by anyone")]
    assert [(r.license, r.similarity) for r in licenses.license_matches(docs, templates).collect()] == [("alpha", 1.0)]
