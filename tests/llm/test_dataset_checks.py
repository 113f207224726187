"""Benchmark passages, fill-in-the-middle forms and the Merkle manifest against plain versions."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from edusignal.llm import fill_in_middle
from edusignal.llm.contamination import shared_passages
from edusignal.llm.fill_in_middle import rearrange, rearranged_digests, restore
from edusignal.llm.manifest import checked_rows

# Extra columns carry names that the operators use inside.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, row long, start long, number long, "
           "digest string, place long, tree long, window long, holders string")
UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, rows):
    return spark.createDataFrame([(*r, *[None] * 13)[:13] for r in rows], COLUMNS)


def prose(rng, n):
    return " ".join(rng.choice(["ka", "lo", "mi", "né", "tu", "Sa", "3"]) + rng.choice(["ba", "do", "fe"]) for _ in range(n))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- benchmark passages

def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))


def plain_passages(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = item_words(text), set(), set()
        for item, item_text in items:
            v = item_words(item_text)
            size = min(10, len(v))
            windows = {tuple(v[k:k + size]) for k in range(len(v) - size + 1)} if v else set()
            for k in range(len(w) - size + 1):
                if v and tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= {item} - {None}
        out.append((doc_id, len(w), tuple(sorted(hit)), tuple(sorted(map(str, found)))))
    return collections.Counter(out)


def test_shared_passages_equal_those_of_a_search_over_all_pairs(spark):
    rng = random.Random(2)
    long_item = prose(rng, 40)
    items = [(1, long_item), (2, prose(rng, 10)), (3, "Kaba lodo"), (4, "  "), (5, None), (2, prose(rng, 12)), (10, long_item),
             (None, "only, here"), (11, "tufe"), (12, " ".join(["kaba"] * 30))]
    cut = long_item.split()
    docs = [(1, None), (2, ""), (3, "?!"), (4, long_item), (4, long_item), (5, " ".join(cut[:9])), (6, "x " + " ".join(cut[5:15]) + " y"),
            (7, ", ".join(cut[20:33]).upper().replace("É", "é")), (None, "Only HERE"), (9, " ".join(["kaba"] * 12)), (10, "tufe"),
            (11, prose(rng, 30_000) + " " + long_item), (12, " ".join(cut[3:15] + ["x"] + cut[14:30]))]
    docs += [(i, prose(rng, rng.randint(1, 80))) for i in range(20, 60)]
    columns = "item_id long, text string, size long, start long, item string"
    table = spark.createDataFrame([(*r, None, None, None) for r in items], columns)
    got = collections.Counter(
        (r.doc_id, r.n_words, tuple(i for s in r.spans for i in range(s.start, s.end)), tuple(r["items"]))
        for r in shared_passages(frame(spark, docs).repartition(5), table).collect())
    assert got == plain_passages(docs, items)


def test_no_passages_without_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = shared_passages(frame(spark, [(1, "a b")]), none).collect()
    assert [(r.n_words, r.spans, r["items"]) for r in rows] == [(2, [], [])]
    assert shared_passages(frame(spark, []), none).count() == 0


# ---------------------------------------------------------------- fill in the middle

@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (5, "a <P> b"), (6, prose(rng, 30_000)), (None, "no id here "),
            (7, "é ü\x85ß  \t x ")]
    rows += [(i, prose(rng, rng.randint(1, 40)) + rng.choice(["", " ", "\n\n"])) for i in range(10, 90)]
    return rows + [(6, rows[6][1]), (88, "same id, other text"), (88, "same id, other text")]


def plain_form(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digits = sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    new = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return doc_id, len(units), form, len(p), len(m), sha(new), sha(text)


@pytest.mark.parametrize("piece", [1, 7, 4096])
def test_rearranged_digests_equal_those_of_whole_texts(spark, texts, piece, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", piece)
    got = rearranged_digests(frame(spark, texts).repartition(4)).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(plain_form(*r) for r in texts)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rearranged_texts_can_be_restored(spark, texts):
    got = rearrange(frame(spark, texts)).collect()
    assert collections.Counter((r.doc_id, restore(r.text, r.form)) for r in got) == collections.Counter((i, t or "") for i, t in texts)
    digests = {r.output_sha256 for r in rearranged_digests(frame(spark, texts)).collect()}
    assert {sha(r.text) for r in got} == digests
    assert rearranged_digests(frame(spark, [])).count() == 0


# ---------------------------------------------------------------- manifest

def plain_manifest(rows, found):
    """Expected (doc_id, leaf, subroot, root, siblings, folded, verified) per row."""
    def leaf(row, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)))

    def fold(hashes):
        """The root over some hashes, and per hash its path of (position, siblings)."""
        paths, where, level = [[] for _ in hashes], list(range(len(hashes))), hashes
        while len(level) > 1:
            runs = [level[i:i + 3] for i in range(0, len(level), 3)]
            for i, at in enumerate(where):
                run = runs[at // 3]
                paths[i].append((at % 3, run[:at % 3] + run[at % 3 + 1:]))
                where[i] = at // 3
            level = [sha("".join(run)) for run in runs]
        return level[0], paths

    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[3]].append((leaf(row, row[1]), leaf(row, found(row))) + (row[0],))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        groups[s].sort(key=lambda g: (g[2] is not None, g[2] or 0, g[0], g[1]))
        trees[s] = fold([g[0] for g in groups[s]])
    root, over = fold([trees[s][0] for s in order])
    out = []
    for s, above in zip(order, over):
        for (good, now, doc_id), path in zip(groups[s], trees[s][1]):
            folded = now
            for at, siblings in path + above:
                folded = sha("".join(siblings[:at] + [folded] + siblings[at:]))
            siblings = "".join(h for _, others in path + above for h in others)
            out.append((doc_id, good, trees[s][0], root, siblings, folded, folded == root))
    return collections.Counter(out)


@pytest.mark.parametrize(("sources", "levels", "most"), [(["a", "b", None, "Z", "é", "a", "a", "a"], 2, 0), (["a"], 8, 100)])
def test_manifest_equals_one_built_in_memory(spark, sources, levels, most, monkeypatch):
    for name, value in (("LOW_LEVELS", levels), ("STRETCH", 3**levels), ("BROADCAST_NODES", most)):
        monkeypatch.setattr(f"edusignal.llm.manifest.{name}", value)
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(60)]), rng.choice([None, "", "a\nb", "c\n", "plain"]), rng.choice(["en", None]), rng.choice(sources), i % 3)
            for i in range(90)]
    rows += [rows[0], rows[0], (100, prose(rng, 20_000), "en", "lone", 1)]
    got = checked_rows(frame(spark, rows).repartition(3), text=F.replace("text", F.lit("\n"), F.lit(""))).collect()
    assert collections.Counter(map(tuple, got)) == plain_manifest(rows, lambda r: r[1] and r[1].replace("\n", ""))
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    one = [(3, "x", None, "a", 1)]
    assert collections.Counter(map(tuple, checked_rows(frame(spark, one)).collect())) == plain_manifest(one, lambda r: r[1])
    assert checked_rows(frame(spark, [])).count() == 0
