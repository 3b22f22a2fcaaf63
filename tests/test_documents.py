import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from quarry.operators.catalog import CatalogIndex
from quarry.plans import documents as dm
from tests.oracle import assert_matches_sql, duckdb_rows

SQL_CASES = ["resume_clean_text", "resume_screening_score", "conversation_assembly", "document_tfidf", "term_frequencies_by_language", "noun_phrases"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, sf01, name):
    assert_matches_sql(getattr(dm, name)(spark, sf01), getattr(dm, name.upper() + "_SQL"), sf01, rel=1e-9)


def test_tfidf_leaves_postings_of_common_terms_in_place(spark, sf001, capsys):
    dm.document_tfidf(spark, sf001).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def _terms(s):
    return re.findall(r"[^\W]{2,}", (s or "").lower())


def _refit_cosine(doc, items):
    coll = [doc] + items
    n = len(coll)
    dfc = Counter(t for c in coll for t in set(c))
    idf = {t: math.log((1 + n) / (1 + v)) + 1 for t, v in dfc.items()}
    def vec(c):
        tf = Counter(c)
        return {t: tf[t] * idf[t] for t in tf}
    dv = vec(doc)
    nd = math.sqrt(sum(v * v for v in dv.values()))
    out = []
    for it in items:
        iv = vec(it)
        ni = math.sqrt(sum(v * v for v in iv.values()))
        dot = sum(dv[t] * iv.get(t, 0.0) for t in dv)
        out.append(dot / (nd * ni) if nd > 0 and ni > 0 else 0.0)
    return out


def test_catalog_matches_brute_force(spark, sf001):
    got = dm.resume_catalog_matches(spark, sf001).collect()
    _, docs = duckdb_rows("SELECT doc_id, text FROM documents", sf001)
    _, cat = duckdb_rows("SELECT item_id, text FROM benchmark ORDER BY item_id", sf001)
    items = [_terms(t) for _, t in cat]
    ids = [i for i, _ in cat]
    by_doc = {}
    for r in got:
        by_doc.setdefault(r.doc_id, {})[r.rank] = (r.item_id, r.score)
    assert len(by_doc) == len(docs)
    for doc_id, text in docs[:60]:
        s = _refit_cosine(_terms(text), items)
        order = sorted(range(len(ids)), key=lambda j: (-round(s[j], 12), ids[j]))[:5]
        for rank, j in enumerate(order, start=1):
            item, score = by_doc[doc_id][rank]
            assert math.isclose(score, s[j], rel_tol=1e-9, abs_tol=1e-12)
            assert item == ids[j] or math.isclose(s[ids.index(item)], s[j], rel_tol=1e-12)


def test_strong_terms_spare_most_items():
    # Made-up items: common words in all of them, a rare one in each tenth.
    rng = random.Random(1)
    items = [rng.choices([f"common{j}" for j in range(30)], k=20) + [f"rare{i // 10}"] * 2 for i in range(2000)]
    f = Counter(t for i in items for t in set(i))
    rows = [{"item_id": i, "term": t, "tf": c, "f": f[t]} for i, words in enumerate(items) for t, c in Counter(words).items()]
    index = CatalogIndex(np.arange(len(items)), pa.Table.from_pylist(rows), len(items))
    for words in (["rare7", "common1", "common2", "new"], items[55], ["common3"], ["new"], []):
        ids, scores, square = index.best(words, 5)
        scores = scores / math.sqrt(square or 1)
        want = _refit_cosine(words, items)
        order = sorted(range(len(items)), key=lambda j: (-round(want[j], 12), j))[:5]
        assert ids.tolist() == order and np.allclose(scores, [want[j] for j in order], rtol=1e-9, atol=1e-12)
    term = np.array([index.number[w] for w in ("rare7", "common1", "common2")])
    assert 5 <= len(index.candidates(term, np.ones(3), 5)) <= 10


def test_question_draws_distinct_and_unseen(spark, sf001):
    hist = spark.createDataFrame([(0, 1), (0, 2), (1, 3)], "doc_id long, item_id long")
    got = dm.question_draws(spark, sf001, rounds=3, seed=5, history=hist).collect()
    again = dm.question_draws(spark.newSession(), sf001, rounds=3, seed=5, history=hist).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    by_doc = {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
    _, docs = duckdb_rows("SELECT count(*) FROM documents", sf001)
    _, cat = duckdb_rows("SELECT count(DISTINCT item_id) FROM benchmark", sf001)
    assert len(by_doc) == docs[0][0]
    for d, rows in by_doc.items():
        items = [r.item_id for r in rows]
        assert len(items) == len(set(items)) == min(15, cat[0][0] - (2 if d == 0 else 1 if d == 1 else 0))
        assert sorted((r.round, r.position) for r in rows) == [(k // 5 + 1, k % 5 + 1) for k in range(len(items))]
    assert not {1, 2} & {r.item_id for r in by_doc[0]}


def test_question_draws_exhausted_catalogue(spark, sf001):
    got = dm.question_draws(spark, sf001, rounds=20, seed=1).collect()
    _, cat = duckdb_rows("SELECT count(DISTINCT item_id) FROM benchmark", sf001)
    per = Counter(r.doc_id for r in got)
    assert set(per.values()) == {min(100, cat[0][0])}


def test_noun_chunks(spark):
    # Made-up tagged sentence for the test.
    rows = [(1, 0, 0, "The", "DT"), (1, 0, 1, "quick", "JJ"), (1, 0, 2, "fox", "NN"), (1, 0, 3, "jumps", "VB"), (1, 0, 4, "a", "DT"), (1, 0, 5, "fence", "NN"), (1, 0, 6, ".", "PUNCT")]
    df = spark.createDataFrame(rows, "doc_id long, sent int, idx int, word string, pos string")
    got = [(r.word, r.chunk, r.bos, r.eos, r.suffix3) for r in dm.token_features(df).orderBy("idx").collect()]
    assert [g[1] for g in got] == ["B-NP", "I-NP", "I-NP", "O", "B-NP", "I-NP", "O"]
    assert got[0][2] and got[-1][3] and got[1][4] == "ick"


def test_token_features_shuffle_texts_and_not_words(spark, sf001, capsys):
    dm.document_token_features(spark, sf001).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    got = dm.document_token_features(spark, sf001).select("doc_id", "sent", "idx", "word")
    assert got.exceptAll(dm.document_token_table(spark, sf001)).isEmpty() and got.count() == dm.document_token_table(spark, sf001).count()
