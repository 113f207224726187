"""Operators on documents, against plain Python versions over small made-up rows."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from edusignal.llm import cutting_stock
from edusignal.llm.jaccard_join import drop_copies, join_documents
from edusignal.llm.length_histogram import length_histogram
from edusignal.llm.ngram_model import bucket_order, compressed, gaps, packed, score_documents, texts_of, unpacked
from edusignal.llm.packing import pack
from edusignal.llm.quality import score_quality
from edusignal.llm.source_mix import apply_mix, hand_out, mix_sources
from edusignal.llm.tokens import Encoder, tokenizer_path
from edusignal.llm.toxicity import fit_toxicity, score_toxicity, swap_names

# Extra columns carry names that the operators use inside.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score double, size long, "
           "label string, block int, learn_from boolean, node long, digest binary, shard int, sequence_id long")
UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER_TO_LOWER))


def prose(rng, n):
    return " ".join(rng.choice(["ka", "lo", "mi", "ne", "tu", "Sa", "ri"]) + rng.choice(["ba", "do", "fe", "gu"]) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(*r, *[None] * 10)[:14] for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def odd_rows():
    """Missing, empty and blank texts, ties, copies, near copies, repeated rows, one long text."""
    rng = random.Random(5)
    base = prose(rng, 120)
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \t\n", None, "a"), (4, "One", "en", None), (5, "one", "en", "b"),
            (6, "a b c", "en", "b"), (7, prose(rng, 30_000), "en", "b"), (None, base, "en", "b"), (9, base, "en", None),
            (9, base, "en", None), (10, base.upper(), "en", "c"), (11, base + " more", "en", "c"), (12, "é ü \x85 ß", "de", "c")]
    for i in range(20, 60):
        changed = base.split()
        for k in rng.sample(range(120), i % 5):
            changed[k] = f"new{i}{k}"
        rows.append((i, " ".join(changed), "en", "c"))
    return rows + [(i, prose(rng, rng.randint(1, 60)), "en", "d") for i in range(60, 120)]


def components(rows, size, percent):
    sets, parent = {}, {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_jaccard_join_finds_the_components_of_all_pairs(spark, odd_rows, size, percent):
    got = join_documents(frame(spark, odd_rows), size, percent).collect()
    assert len(got) == len(odd_rows)
    want = components([(i, t) for i, t, *_ in odd_rows if i is not None], size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_jaccard_join_counts_all_links_of_a_document(spark, odd_rows):
    sets = {}
    for i, text, *_ in odd_rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    want = {i: sum(j is not None and i != j and bool(s) and 100 * len(s & t) >= 85 * len(s | t) for j, t in sets.items())
            for i, s in sets.items()}
    assert {r.doc_id: r.n_links for r in join_documents(frame(spark, odd_rows), 4, 85).collect()} == want
    assert want[9] > 10


def test_drop_copies_keeps_one_of_each_component(spark, odd_rows):
    docs = frame(spark, odd_rows)
    kept = drop_copies(docs, 5, 80)
    assert kept.columns == docs.columns
    want = components([(i, t) for i, t, *_ in odd_rows if i is not None], 5, 80)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({c for _, c in want.values()})
    assert kept.where("doc_id is null").count() == 1


def test_dropping_copies_keeps_columns_of_any_name(spark):
    rows = [(1, "a b c d e f", 7, 8), (1, "a b c d e f", 7, 8), (2, "a b c d e f", 5, 6), (None, "x", 3, 4), (None, "x", 3, 4)]
    kept = drop_copies(spark.createDataFrame(rows, "doc_id long, text string, nth int, _nth int"))
    assert kept.columns == ["doc_id", "text", "nth", "_nth"]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], *rows[3:]]))


def test_packing_holds_every_token_once(spark, odd_rows):
    pieces = pack(frame(spark, odd_rows)).collect()
    encoder = Encoder()
    want = collections.Counter()
    for i, text, *_ in odd_rows:
        ids = np.append(encoder.ids(text), 0).astype("<u4")
        want.update((i, k, min(1024, len(ids) - k), zlib.crc32(ids[k:k + 1024].tobytes()), len(ids)) for k in range(0, len(ids), 1024))
    assert collections.Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == want
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024


@pytest.mark.parametrize(("low", "high"), [(1, 1), (2, 12), (10, 60), (100, 900)])
def test_packing_leaves_little_padding(low, high):
    rng = np.random.default_rng(2)
    pieces = rng.integers(low, high + 1, 100_000)
    found, counts = np.unique(pieces, return_counts=True)
    lengths = cutting_stock.length_classes(found, counts, 128)
    patterns, times = cutting_stock.plan(lengths, np.bincount(np.searchsorted(lengths, found), counts).astype(int), 1024)
    assert (patterns @ lengths <= 1024).all() and pieces.sum() > 0.985 * 1024 * times.sum()


def test_length_classes_waste_least():
    rng = np.random.default_rng(4)
    lengths, counts = np.sort(rng.choice(40, 8, replace=False)) + 1, rng.integers(1, 50, 8)

    def waste(ends):
        return int((counts * (ends[np.searchsorted(ends, lengths)] - lengths)).sum())

    for most in range(1, 10):
        got = cutting_stock.length_classes(lengths, counts, most)
        choices = [np.array([*c, lengths[-1]]) for k in range(min(most, 8)) for c in itertools.combinations(lengths[:-1], k)]
        assert len(got) <= most and waste(got) == min(map(waste, choices))


def test_short_texts_are_packed_tightly(spark):
    pieces = pack(spark.range(3000).selectExpr("id as doc_id", "'a short note' as text"))
    total, sequences = pieces.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert sequences == -(-total // 1024)


def test_fast_token_ids_equal_those_of_the_tokenizer(odd_rows):
    from tokenizers import Tokenizer

    encoder, full = Encoder(), Tokenizer.from_file(tokenizer_path())
    for text in [t for _, t, *_ in odd_rows[:20] if t] + ["a<|endoftext|>b", "  x\n\n y 12345 don't …"]:
        assert encoder.ids(text).tolist() == full.encode(text, add_special_tokens=False).ids


def test_cutting_plan_uses_each_piece_once_and_stays_near_the_bound():
    rng = np.random.default_rng(3)
    lengths, demand = np.arange(1, 65), rng.integers(0, 400, 64)
    patterns, times = cutting_stock.plan(lengths, demand, 64)
    assert (times @ patterns == demand).all() and (patterns @ lengths <= 64).all()
    _, best = cutting_stock.solve(lengths, demand.astype(float), 64)
    assert times.sum() <= best.sum() + len(lengths)
    # Halves and quarters fit without any waste.
    _, times = cutting_stock.plan(np.array([16, 32]), np.array([40, 100]), 64)
    assert times.sum() == 60


def test_length_histogram_answers_totals_for_every_limit(spark, odd_rows):
    encoder = Encoder()
    lengths = [len(encoder.ids(t)) for _, t, *_ in odd_rows]
    rows = length_histogram(frame(spark, odd_rows)).collect()
    assert {r.length: r.documents for r in rows} == collections.Counter(lengths)
    for r in rows:
        assert r.tokens_cut_here == sum(min(n, r.length) for n in lengths)
        assert r.documents_up_to == sum(n <= r.length for n in lengths)


def test_language_model_counts_and_beats_word_counts_on_repeated_passages(spark, odd_rows):
    docs = frame(spark, odd_rows).withColumn("learn", F.col("doc_id") % 10 != 0)
    tokens = {i: [*words(t), None] for i, t, *_ in odd_rows if i is not None}
    learned = collections.Counter()
    for i, t, *_ in odd_rows:
        if i is not None and i % 10:
            learned.update([*words(t), None])
    n, v = sum(learned.values()), len(learned)
    rows = [r for r in score_documents(docs).collect() if r.doc_id is not None]
    for r in rows:
        base = sum(math.log10((learned[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), n)
        assert r.n_known == sum(learned[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.score <= 0
    near_copies = [r for r in rows if r.doc_id in (20, 30, 40, 50)]
    assert all(r.score > 0.7 * r.base_score for r in near_copies)


def test_language_model_counts_n_grams_over_all_blocks(spark, odd_rows):
    docs = frame(spark, odd_rows).where("doc_id is not null").withColumn("learn", F.col("doc_id") % 10 != 0)
    texts = [(i, [None, *words(t), None]) for i, t, *_ in odd_rows if i is not None]
    counts, below = collections.Counter(), collections.Counter()
    for i, t in texts:
        if i % 10:
            counts.update(tuple(t[k:k + n]) for n in (1, 2, 3) for k in range(n == 1, len(t) - n + 1))
    for gram, n in counts.items():
        below[gram[:-1]] += n - 1
    total, distinct = (f(n for g, n in counts.items() if len(g) == 1) for f in (sum, lambda x: len(list(x))))
    want = collections.defaultdict(float)
    for i, t in set((i, tuple(t)) for i, t in texts):
        for k in range(1, len(t)):
            chance = (counts[t[k:k + 1]] + 0.1) / (total + 0.1 * (distinct + 1))
            for context in (t[k - 1:k], t[k - 2:k] if k > 1 else ()):
                if context and counts[context]:
                    chance *= 1 - below[context] / counts[context]
                    chance += max(counts[(*context, t[k])] - 1, 0) / counts[context]
            want[i] += math.log10(chance)
    for size in (10_000_000, 3000):
        got = {r.doc_id: r.score for r in score_documents(docs, block_characters=size).collect()}
        assert got == pytest.approx(dict(want), rel=1e-3, abs=1e-3)


def test_language_model_sends_n_grams_in_as_few_bytes_to_many_buckets():
    hashes = np.random.default_rng(3).integers(0, 1 << 40, 200_000, dtype=np.uint64)
    sizes = []
    for buckets in (1, 100):
        order, ends = bucket_order(hashes, buckets, 1)
        parts = [hashes[order[a:b]] for a, b in zip(ends, ends[1:], strict=False)]
        assert np.array_equal(np.concatenate(parts), np.sort(hashes))
        sizes.append(sum(len(gaps(part)) for part in parts))
    assert sizes[1] < 1.1 * sizes[0]


def test_language_model_sends_texts_compressed_and_whole(spark):
    texts = [None, "", "a\x00b \u0e01\U0001f600\n", "the same few words again " * 200]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", compressed("text").alias("sent"))
    sent = rows.orderBy("i").toPandas()["sent"]
    assert texts_of(sent) == texts
    assert len(sent[3]) < 200


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(0, 200)) if i % 9 else None, "en", rng.choice(["a", "b", "b", "b", "b", None])) for i in range(300)]
    rows += [(400, "tiny", "en", "A")]
    docs = frame(spark, rows)
    got = mix_sources(docs, shard_words=5000).collect()
    again = mix_sources(docs.repartition(5), shard_words=5000).collect()
    assert {r.doc_id: r.taken for r in got} == {r.doc_id: r.taken for r in again}
    total = sum(r.size for r in got)
    by_source = {r.source: r.target for r in got}
    assert sum(by_source.values()) == pytest.approx(total)
    for source, target in by_source.items():
        own = [r for r in got if r.source == source]
        assert target <= 3 * sum(r.size for r in own) + 1e-6
        assert abs(sum(r.taken for r in own) - target) <= 8 * 5
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    mixed = apply_mix(docs, shard_words=5000)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(r.taken for r in got)


def highest_quotients(shares, blocks):
    """Plain Sainte-Laguë: one block after another to the highest quotient."""
    got = [0] * len(shares)
    for _ in range(blocks):
        best = max(range(len(shares)), key=lambda i: (shares[i] / (2 * got[i] + 1), -i))
        got[best] += 1
    return got


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(9)
    rows = []
    for group, blocks in enumerate([0, 1, 2, 5, 40, 301]):
        for i in range(rng.randint(1, 12)):
            rows.append((group, i, rng.choice([1.0, 1.0, 7.5, rng.random() * 300]), blocks))
    got = hand_out(spark.createDataFrame(rows, "team int, place int, share double, blocks int"), "team", "share", "blocks",
                   F.col("place")).collect()
    for group in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == group]
        assert [r.quota for r in sorted(got) if r.team == group] == highest_quotients([r[2] for r in own], own[0][3])


@pytest.mark.parametrize("sizes", [[1000] * 4, range(1, 13), [5, 100_000, 5]])
def test_tied_and_tiny_sources_get_their_targets(spark, sizes):
    docs = frame(spark, [(i, " ".join(["a"] * n), "en", f"s{i:02d}") for i, n in enumerate(sizes)])
    got = sorted(mix_sources(docs).collect())
    # Sources that would pass three times their size are cut, one after another; the rest share by weight.
    weights, limits, targets = [(5, 2, 1)[i % 3] for i in range(len(got))], [3 * r.size for r in got], {}
    while len(targets) < len(got):
        level = (sum(sizes) - sum(targets.values())) / sum(w for i, w in enumerate(weights) if i not in targets)
        over = {i: limits[i] for i, w in enumerate(weights) if i not in targets and level * w > limits[i]}
        targets |= over or {i: level * w for i, w in enumerate(weights) if i not in targets}
    assert [r.target for r in got] == pytest.approx([targets[i] for i in range(len(got))])
    assert all(abs(r.taken - r.target) <= max(1, r.target / 32) for r in got)
    assert abs(sum(r.taken for r in got) - sum(sizes)) <= 16


def test_mixed_rows_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 7, "q", 9)], "doc_id long, text string, source string, _size int, _copy string, _row int")
    assert {tuple(r) for r in apply_mix(docs).collect()} == {(1, "a b c", "x", 7, "q", 9)}


def test_rows_that_cannot_be_told_apart_are_mixed_alike(spark):
    docs = frame(spark, [(1, "a b c d", "en", "a"), (1, "e f g h", "en", "a"), (2, prose(random.Random(1), 40), "en", "b")])
    most = max(r.taken for r in mix_sources(docs, block_words=1).where("doc_id = 1").collect())
    sizes = collections.Counter()
    for r in apply_mix(docs, block_words=1).where("doc_id = 1").collect():
        sizes[words(r.text)[0]] += len(words(r.text))
    assert most > 0 and sizes == {"a": most, "e": most}


def labelled(spark, texts, label):
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    other = "toxic" if label == "quality" else "quality"
    return frame(spark, rows), lambda flags: spark.createDataFrame(
        [(i, f, None) for i, f in enumerate(flags)] + [(None, 1, None), (5000, 0, 1), (7, None, None)], f"doc_id long, {label} int, {other} int")


def test_quality_is_told_from_text_statistics(spark):
    rng = random.Random(4)
    good = [prose(rng, 80) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in prose(rng, 80).split()) for _ in range(150)] + ["Buy " * 90 for _ in range(50)]
    docs, labels = labelled(spark, [*good, *junk, None, ""], "quality")
    got = score_quality(docs, labels([1] * 300 + [0] * 200)).collect()
    held = [r for r in got if r.held_out and r.doc_id < 500]
    assert len(got) == 502 and len(held) > 50 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id < 300) for r in held) >= 0.97 * len(held)


def test_toxicity_does_not_blame_the_mention_of_a_group(spark):
    # Made-up labels: insults are toxic, and toxic texts name one group more often.
    rng = random.Random(6)
    toxic = [f"{prose(rng, 20)} you {rng.choice(['idiot', 'moron', 'scum'])} {'gay ' if k % 2 else ''}{prose(rng, 20)}" for k in range(300)]
    clean = [f"{prose(rng, 20)} {'gay ' if k % 20 == 0 else ''}{prose(rng, 20)}" for k in range(600)]
    docs, labels = labelled(spark, [*toxic, *clean, None, ""], "toxic")
    flags = labels([1] * 300 + [0] * 600)
    held = [r for r in score_toxicity(docs, flags).collect() if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == (r.doc_id < 300) for r in held) >= 0.97 * len(held)
    mention, plain = (fit_toxicity(docs, flags, fairness=f).probability(["a gay couple", "a couple"]) for f in (4.0, 0.0))
    assert mention[0] - mention[1] < plain[0] - plain[1]
    assert swap_names("Gay men, women") == "lesbian muslims, men"


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [join_documents(docs), drop_copies(docs), pack(docs), length_histogram(docs), mix_sources(docs), apply_mix(docs),
               score_documents(docs.withColumn("learn", F.lit(True))), score_quality(docs, labels), score_toxicity(docs, labels)]
    assert [r.count() for r in results] == [0] * len(results)


def test_packed_numbers_take_little_more_than_their_bits():
    steps = np.random.default_rng(5).geometric(1 / 40, 100_000)
    assert len(packed(steps)) < 0.95 * len(steps)
    for numbers in (steps, steps[:0], np.zeros(3, dtype=np.int64), np.array([2**62, 0, 1])):
        assert np.array_equal(unpacked(packed(numbers)), numbers)
