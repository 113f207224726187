"""Operators on embeddings and pages, against plain versions over small made-up rows."""

from __future__ import annotations

import numpy as np

from edusignal.llm.elias_fano import EliasFano
from edusignal.llm.host_trust import RULES, judge_urls, rule_table
from edusignal.llm.vector_links import link_vectors
from edusignal.llm.vector_search import scaled_vectors, search

VECTORS = "vec_id long, embedding array<float>, label int, key long, block int"


def vectors(seed=0):
    rng = np.random.default_rng(seed)
    data = rng.normal(size=(300, 16))
    # Pairs on both sides of the threshold, equal vectors and multiples of one another.
    for i in range(100, 200):
        data[i] = data[i - 100] + rng.normal(size=16) * 0.45
    data[200:230], data[230] = data[0], 3 * data[1]
    rows = [(i, [float(np.float32(x)) for x in v], None, 1, 1) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return rows + [(300 + i, v, None, None, None) for i, v in enumerate(odd)]


def test_vector_links_equal_all_pairs_in_double_precision(spark):
    rows = vectors()
    data = np.array([r[1] for r in rows[:300]])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(300)
    while True:
        new = np.where(near, label, 300).min(axis=1)
        if (new == label).all():
            break
        label = new
    want = {i: (int(near[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(300)}
    want |= {i: (0, i, True) for i in range(300, 306)}
    got = link_vectors(spark.createDataFrame(rows, VECTORS), block_rows=64).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert len(got) == len(rows)


def test_vector_search_equals_sorting_all_products(spark):
    rows = vectors(1)
    table = scaled_vectors(spark.createDataFrame(rows, VECTORS))
    got = sorted(map(tuple, search(table.where("vec_id % 20 = 0"), table, 5).collect()))
    codes = np.floor(np.array([r[1] for r in rows[:300]]) * 64).astype(int)
    want = []
    for q in range(0, 300, 20):
        order = sorted((-int(codes[q] @ codes[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(order, 1)]
    assert got == want


def test_vector_search_gives_every_neighbour_one_rank(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [int(x) for x in rng.integers(-50, 50, 8)]) for i in range(60)]
    # Repeated rows, and ids with several different vectors.
    rows += rows[:30] + [(i % 4, [int(x) for x in rng.integers(-50, 50, 8)]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    want = []
    for q in range(0, 60, 20):
        best = {}
        for _, v in (r for r in rows if r[0] == q):
            for i, w in rows:
                if i != q:
                    best[i] = max(int(np.dot(v, w)), best.get(i, -10**9))
        order = sorted((-s, i) for i, s in best.items())[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(order, 1)]
    assert sorted(map(tuple, search(table.where("vec_id % 20 = 0"), table, 5).collect())) == want


def test_successor_search_equals_binary_search():
    rng = np.random.default_rng(1)
    for n, universe in ((0, 10), (1, 5), (1000, 10**9), (5000, 6000), (3000, 2**40)):
        values = np.unique(rng.integers(0, universe, n))
        wanted = np.concatenate([values, rng.integers(0, universe, 500)])
        place, found = EliasFano(values, universe).successor(wanted)
        assert (place == np.searchsorted(values, wanted)).all() and (found == np.isin(wanted, values)).all()


def test_longest_rule_wins_and_trust_follows_links(spark):
    link = '<p><a class="x" href="https://{}/a">x</a></p>'
    pages = [
        (1, "https://Sub.Example.ORG/es/1?q", None, 1), (2, "http://example.org/en/12", "", 1), (3, "http://x.org/?a", "", 1),
        (4, "x://shop.com/de/1", link.format("other.net"), 1), (5, "no-host.org/", None, 1), (6, None, None, 1),
        (7, "http://spam.net/x", link.format("SHOP.com"), 1), (8, "http://good.com/fr/", link.format("friend.net"), 1),
        (9, "http://friend.net/x", None, 1), (10, "http://notorg/", None, 1), (None, "http://x.org", None, 1), (3, "http://x.org/?a", "", 1),
    ]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string, host int"), rule_table(spark, RULES)).collect()
    assert len(got) == len(pages)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert rows == {
        1: ("sub.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("x.org", "/", "org/", "allow"), 4: ("shop.com", "/de/1", "com/de/", "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("spam.net", "/x", None, "block"), 8: ("good.com", "/fr/", "com/fr/", "allow"),
        9: ("friend.net", "/x", None, "allow"), 10: ("notorg", "/", None, "allow"), None: ("x.org", "", None, "allow"),
    }


def test_distrust_reaches_hosts_far_from_every_seed(spark):
    hosts = [f"h{i}.net" for i in range(12)] + ["shop.com"]
    pages = [(i, f"http://{a}/x", f'<a href="http://{b}/">x</a>') for i, (a, b) in enumerate(zip(hosts, hosts[1:], strict=False))]
    pages.append((12, "http://shop.com/de/1", ""))
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rule_table(spark, RULES)).collect()
    assert {r.page_id: r.verdict for r in got} == dict.fromkeys(range(13), "block")
    # A host so many links away has the seed's share of 0.15, less 15 % per link.
    assert all(abs(r.distrust - 0.15 * 0.85 ** (12 - r.page_id)) < 1e-6 for r in got)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], VECTORS)
    assert link_vectors(none).count() == 0
    assert search(scaled_vectors(none), scaled_vectors(none)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, rule_table(spark, RULES)).count() == 0
