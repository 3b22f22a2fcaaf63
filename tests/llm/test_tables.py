"""Operators on embeddings, web pages and archives, on small rows made up for the tests."""

import base64
import gzip
import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import components, embedding_dedup, language, neighbours, queries, warc, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, n_links int"


@pytest.fixture(scope="module")
def rows():
    """Clusters of near copies, exact copies, and vectors that take no part."""
    rng, found = np.random.default_rng(4), []
    for i in range(60):
        base = rng.standard_normal(24)
        found += [(base + rng.standard_normal(24) * s).astype(np.float32).tolist() for s in (0, 0, 0.05, 0.1, 0.15, 0.2)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    found += odd
    return [(i, v, None if i % 50 == 7 else i // 6 % 2, 1) for i, v in enumerate(found)], len(odd)


def usable(rows):
    table, odd = rows
    return {i: (np.array(v, float), label) for i, v, label, _ in table[: len(table) - odd]}


@pytest.mark.parametrize("tile_rows", [4096, 5])
def test_embedding_groups_equal_brute_force(spark, rows, tile_rows):
    good = usable(rows)
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = {i: {j for j, (b, m) in good.items() if i != j and label is not None and m == label and cosine(a, b) >= 0.98} for i, (a, label) in good.items()}
    group = {i: i for i, *_ in rows[0]}
    for _ in group:
        group |= {i: min([group[i], *(group[j] for j in near)]) for i, near in links.items()}
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows[0], VECTORS), tile_rows=tile_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (len(links.get(i, ())), g, g == i) for i, g in group.items()}


def test_nearest_against_brute_force(spark, rows):
    good, hits, total = usable(rows), 0, 0
    found = neighbours.nearest(spark.createDataFrame(rows[0], VECTORS), F.col("vec_id") % 20 == 0, k=10, tile_rows=50).collect()
    for q in [i for i in good if i % 20 == 0]:
        score = {i: float((good[q][0] * v).sum()) for i, (v, _) in good.items() if i != q}
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert len(mine) == 10 and [r["rank"] for r in mine] == list(range(1, 11))
        assert all(r.score == pytest.approx(score[r.vec_id], abs=1e-12) for r in mine)
        assert mine == sorted(mine, key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in mine} & set(sorted(score, key=lambda i: (-score[i], i))[:10]))
        total += 10
    assert hits / total >= 0.9


def test_few_vectors_give_all_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, 0), (1, [-1.0, 0.0], 1, 0), (2, [0.0, 1.0], 1, 0)], VECTORS)
    found = neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 0.0), (1, -1.0)]
    assert neighbours.nearest(few.where("false"), F.lit(True)).count() == 0
    assert embedding_dedup.near_duplicates(few.where("false")).count() == 0


def test_vectors_of_all_lengths_and_repeated_ids(spark):
    long, short = [1.0, 0.0, 0.0], [0.0, 1.0]
    rows = [(1, long, 1, 0), (2, [1.0, 0.01, 0.0], 1, 0), (3, [0.0, 0.0, 1.0], 1, 0), (4, short, 1, 0), (5, [0.01, 1.0], 1, 0), (5, [0.0, 0.01, 1.0], 1, 0), (None, long, 1, 0)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in embedding_dedup.near_duplicates(vectors).collect())
    assert found == [(0, 0, 0), (1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 4), (5, 1, 3), (5, 1, 4)]
    near = neighbours.nearest(vectors, F.col("vec_id") >= 4).collect()
    ranked = lambda q: sorted((r["rank"], r.vec_id, round(r.score, 4)) for r in near if r.query_id == q)
    assert ranked(4) == [(1, 5, 1.0)]
    assert ranked(5) == [(1, 3, 1.0), (1, 4, 1.0), (2, 2, 0.0001), (3, 1, 0.0)]  # one ranking for each of the two rows


def test_equal_rows_are_candidates_of_each_other(spark):
    vectors = spark.createDataFrame([(7, [1.0, 2.0], 1, 0)] * 3, VECTORS)
    found = neighbours.nearest(vectors, F.lit(True)).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted([(7, 1, 7, 5.0), (7, 2, 7, 5.0)] * 3)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(3, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 100) for i in range(101, 161)} | {(i, 7) for i in range(200, 300)}


# Archives

PAGES = [(1, "http://a.example/", "same"), (2, None, "same"), (3, "http://b.example/x y", None), (4, "u", ""), (5, "v", "WARC/1.1\r\n\r\n\r\nümlaut\r\n\r\n"), (6, "w", "z" * 70_000), (7, "a", "same")]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z", file_bytes=1000)
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    leaders = {1: 7, 2: 7, 3: 4}
    for i, _, html in PAGES:
        data, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.type, r.refers_to) == (("revisit", f"urn:x-record:{leaders[i]}") if i in leaders else ("response", None))
        assert bytes(r.payload) == (b"" if i in leaders else data)
    warc.write_archives(pages, str(tmp_path / "b"), "2024-01-01T00:00:00Z", least_bytes=5)
    assert {r.type for r in warc.read_archives(spark, str(tmp_path / "b")).collect()} == {"response"}


def test_pages_with_long_addresses_come_back(spark, tmp_path):
    url = "data:text/plain," + "a" * 100_000
    pages = spark.createDataFrame([(1, url, "one"), (2, "u", "two")], "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    assert {(r.type, r.uri, bytes(r.payload)) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()} == {("response", url, b"one"), ("response", "u", b"two")}


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    rows = [(1, "u", "same"), (1, "v", "other"), (2, "w", "twice"), (2, "x", "same"), (3, "y", "same"), (4, "z", "twice")]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    found = sorted((r.uri, r.type, r.refers_to, bytes(r.payload)) for r in warc.read_archives(spark, str(tmp_path / "a")).collect())
    leader = lambda i: f"urn:x-record:{i}"
    assert found == [("u", "revisit", leader(3), b""), ("v", "response", None, b"other"), ("w", "revisit", leader(4), b""), ("x", "revisit", leader(3), b""), ("y", "response", None, b"same"), ("z", "response", None, b"twice")]


def test_pages_without_ids_and_empty_tables(spark, tmp_path):
    rows = [(None, "u", "same"), (None, "v", "own"), (None, "w", "own"), (3, "x", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((r.uri, r.type, r.refers_to) for r in found) == [("u", "revisit", "urn:x-record:3"), ("v", "response", None), ("w", "response", None), ("x", "response", None)]
    warc.write_archives(pages.where("false"), str(tmp_path / "b"), "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    listed = queries.page_archives(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in listed) == [(0, 3, "response", None)] * 2 + [(0, 4, "revisit", 3), (3, 4, "response", None)]


def test_archives_are_cut_by_size(spark, tmp_path):
    pages = spark.range(200).selectExpr("id as page_id", "'u' as url", "concat(id, repeat('x', 10000)) as html").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z", file_bytes=100_000)
    sizes = [f.stat().st_size for f in (tmp_path / "a").rglob("part-*")]
    assert len(sizes) == 20 and max(sizes) < 112_000
    assert warc.read_archives(spark, str(tmp_path / "a")).where("type = 'response'").count() == 200


def record(i: int) -> bytes:
    return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nabc%02d\r\n\r\n" % (i, i)


@pytest.mark.parametrize("pack", [lambda r: r, gzip.compress], ids=["plain", "compressed"])
def test_later_records_survive_damage(pack):
    """The archives are damaged on purpose: cut bytes, overwritten bytes and junk between records."""
    parts = [pack(record(i)) for i in range(6)]
    data = parts[0] + parts[1][:-9] + parts[2] + b"junk" + parts[3] + bytes(20) + parts[4][20:] + parts[5]
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if r["type"] != "gap"] == [f"urn:x:{i}" for i in (0, 2, 3, 5)]
    assert sum(r["bytes"] for r in found) == len(data)
    assert [r["offset"] for r in found] == list(np.cumsum([0] + [r["bytes"] for r in found])[:-1])
    assert len([r for r in found if r["type"] == "gap"]) == 3


# Languages


def test_languages_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.col("doc_id") % 5 == 0
    model = language.fit(docs.where(~held))
    pages = docs.where(held).select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "lang")
    found = language.identify(pages, model).join(pages, "page_id")
    assert found.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_other_evidence_decides_without_text(spark):
    texts = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string")
    german = "<p>der Hund und die Katze und der Hund"
    rows = [(i, "http://x.de/", f'<html lang="de">{german}') for i in range(20)] + [(i, "http://y.com/", "<p>the cat and the dog and the cat") for i in range(20, 60)]
    rows += [(60, "http://x.de/a", ""), (61, None, '<HTML lang=de-AT><script>the cat</script>'), (62, None, None), (63, "http://new.de", None), (63, "http://new.de", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = language.identify(pages, language.fit(texts), text_weight=1.0)
    assert {r.page_id: r.language for r in found.where("page_id >= 60").collect()} == {60: "de", 61: "de", 62: "en", 63: "de"}
    assert found.count() == 65
    assert language.identify(pages, language.fit(texts.where("false"))).where("language is null").count() == 65
    assert language.identify(pages.where("false"), language.fit(texts)).count() == 0


def test_markup_is_removed_in_one_scan():
    page = "<p>One</p><!-- a > b --><SCRIPT x>no <b></script >two<style>s</style><br> 1 < 2"
    assert language.without_markup(page).split() == ["One", "two", "1", "<", "2"]
    start = time.monotonic()
    for odd in ("<!--", "<script ", "<", "<script>", "<style><!-- >"):  # made up: pages of several megabytes that open tags and never close them
        language.without_markup(odd * (5_000_000 // len(odd)))
    assert time.monotonic() - start < 30


# Whitening


def whitened(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:count]
    return centred @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((400, 12)) * 9 * (1 + np.arange(12))).astype(int) + 10**6
    rows = [(i, v.tolist(), 5) for i, v in enumerate(x)] + [(900, None, 5), (901, [], 5), (902, [None] * 12, 5), (903, [1, 2], 5), (904, [2, 4], 5), (905, [7], 5)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, n int").repartition(5)
    found = whitening.whiten(table, 4).collect()
    main = sorted((r for r in found if r.vec_id < 400), key=lambda r: (r.vec_id, r.component))
    y, share = whitened(x, 4)
    mine = np.array([r.whitened for r in main]).reshape(400, 4)
    assert np.allclose(mine * np.sign((mine * y).sum(axis=0)), y, atol=1e-9)
    assert np.allclose([r.explained for r in main[:4]], share, rtol=1e-12) and main[0].identity_error < 1e-12 and {r.n for r in main} == {400}
    assert [r.deviation for r in main[::4]] == [int(((400 * v - x.sum(axis=0)) ** 2).sum()) for v in x]
    pair = sorted((r.vec_id, r.component, abs(round(r.whitened, 9)), r.deviation) for r in found if r.vec_id > 400)
    assert pair == [(903, 1, 1.0, 5), (904, 1, 1.0, 5)]  # two vectors vary along one line; a single one does not vary
    assert whitening.whiten(table.where("false")).count() == 0


def test_components_of_a_large_matrix_in_few_products():
    rng, products = np.random.default_rng(5), []
    turn = np.linalg.qr(rng.standard_normal((500, 500)))[0]
    matrix = turn * np.append([9.0, 9.0, 7.0], 5 / np.arange(1, 498)) @ turn.T
    values, vectors = whitening.leading_components(lambda w: products.append(1) or matrix @ w, 500, 8)
    assert np.allclose(values, [9, 9, 7, 5, 2.5, 5 / 3, 1.25, 1], rtol=1e-12) and len(products) < 80
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
