"""Sharding, mixing, near-copies, leaks and the learned scores on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripyard.llm import compression_quality, context_mixing, decontamination, jaccard_join, quality_rules, sharding
from tripyard.llm import source_mixing
from tripyard.llm.shared_counts import ASKS, answers, asks, packed, sums_of
from tripyard.llm.texts import lower_words


def sentence(rng, n, words="abcdefghij"):
    return " ".join("".join(rng.choice(words) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_the_shuffle_is_a_permutation_with_an_inverse(n):
    to = sharding.permute(np.arange(n), n, seed=3)
    assert sorted(to) == list(range(n))
    assert (sharding.row_at(to % 7, to // 7, n, 7, seed=3) == np.arange(n)).all()


def test_shards_are_even_gapless_and_repeatable(documents):
    rows = [(k % 40 if k % 5 else None, f"t{k % 9}") for k in range(203)] + [(1, None), (1, None)]
    places = []
    for parts in (1, 7):
        docs = documents(rows).repartition(parts)
        found = sharding.shard_rows(docs, 8, ["doc_id", "text"]).collect()
        slots = defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots[k]) for k in range(8)]
        assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
        places.append(Counter((r.doc_id, r.text, r.shard, r.slot) for r in found))
    assert places[0] == places[1]
    assert sharding.shard_rows(documents([]), 8, ["doc_id"]).count() == 0


def _targets(sizes, weights=(5, 2, 1)):
    weight = {s: weights[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, target = 1.5 * sum(sizes.values()), {}
    free = set(sizes)
    while True:
        level = left / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        for s in above:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= above


def test_mix_meets_targets(documents):
    rng = random.Random(1)
    sources = ["a", "b", "c", "d", None]
    rows = [(k, sentence(rng, rng.randint(0, 9)), "en", sources[min(k % 9, 4)]) for k in range(1500)]
    docs = documents([*rows, (None, None, None, "a")])
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    expected = _targets(sizes)
    tickets = docs.select("source", source_mixing.word_count().alias("size"), source_mixing.ticket("doc_id", "text").alias("ticket"))
    targets = {r.source: r.target for r in source_mixing.source_targets(tickets).collect()}
    assert targets == pytest.approx(expected)
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    assert all(abs(taken[s] - expected[s]) <= 9 for s in sizes)
    assert source_mixing.mix_documents(documents([])).count() == 0


def _components(texts, width, percent):
    sets = {}
    for k, text in texts.items():
        w = lower_words(text)
        size = min(width, len(w))
        sets[k] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(documents, width, percent):
    rng = random.Random(width)
    texts = {0: None, 1: "", 2: "a", 3: "A", 4: "a b", 5: " \n"}
    for _ in range(12):
        base = sentence(rng, rng.choice([4, 9, 30, 150, 400])).split()
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = sentence(rng, 1)
            texts[len(texts)] = " ".join(words)
    copies = jaccard_join.near_copies(documents(list(texts.items())), width, percent)
    found = {r.doc_id: r.component_id for r in jaccard_join.with_component(copies).collect()}
    assert found == _components(texts, width, percent)


def test_outlines_never_rule_out_a_link():
    rng, like = np.random.default_rng(5), jaccard_join.Likeness(80)
    for size in (1, 3, 9, 40, 700, 5000):
        tokens = rng.integers(0, 2**64, size * 5 // 4 + 1, np.uint64)
        sets = [np.unique(tokens[:size]), np.unique(tokens[: size * 5 // 4]), np.unique(rng.integers(0, 2**64, size, np.uint64))]
        near = jaccard_join.may_link(np.array([len(s) for s in sets]), [jaccard_join.outline(s) for s in sets], like)
        assert near[:2].all()
        assert size < 40 or not near[2]


def test_the_bitmap_holds_every_key_and_few_others(spark):
    keys, others = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, (2, 2000))
    rows = spark.createDataFrame([(int(k),) for k in [*keys, 0, -1]], "key long")
    bitmap = jaccard_join.key_bitmap(rows)
    assert jaccard_join.in_bitmap(np.append(keys, [0, -1]).view(np.uint64), bitmap).all()
    assert jaccard_join.in_bitmap(others.view(np.uint64), bitmap).mean() < 0.01
    assert not jaccard_join.key_bitmap(rows.limit(0)).any()


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    rng = random.Random(5)
    base = sentence(rng, 200).split()
    texts = {}
    for k in range(60):
        words = list(base)
        for _ in range(rng.randint(1, 9)):
            words[rng.randrange(200)] = sentence(rng, 2).replace(" ", "-")
        texts[k] = " ".join(words)
    copies = jaccard_join.near_copies(documents(list(texts.items())), 3, 90)
    found = {r.doc_id: r.component_id for r in jaccard_join.with_component(copies).collect()}
    assert found == _components(texts, 3, 90)


def test_rows_grow_with_a_group_and_not_with_its_square(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    rng, like = random.Random(6), jaccard_join.Likeness(80)
    base, copies = sentence(rng, 200).split(), []
    for k in range(240):
        words = list(base)
        words[rng.randrange(200)] = f"changed{k}"
        copies.append(" ".join(words))
    passage = " ".join(f"shared{k}" for k in range(60))
    quoting = [passage + "".join(f" own{n}-{k}" for k in range(90)) for n in range(240)]
    sets = jaccard_join.linkable_sets(documents(list(enumerate(copies + quoting))), 5, like)
    led = jaccard_join.led_sets(sets, like, "grown-group").cache()
    assert {r.node for r in led.collect()} == {jaccard_join.set_name(jaccard_join.shingle_set(t, 5)) for t in copies}
    dealt = jaccard_join.dealt_to_blocks(jaccard_join.compared_with_leader(led, sets, like))
    assert led.count() + dealt.count() <= 4 * len(copies)


def test_one_of_each_group_stays(documents):
    text = sentence(random.Random(2), 60)
    docs = documents([(3, text), (1, text), (1, text), (5, text + " end"), (7, "other words here"), (None, None), (8, "")])
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 7, None, 8])
    assert jaccard_join.keep_one_of_each(documents([])).count() == 0


def test_leaks_are_found_in_any_place(documents, spark):
    rng = random.Random(4)
    items = [(k, f"{sentence(rng, 20)}? {sentence(rng, 5)}") for k in range(30)]
    rows = [(k, f"{sentence(rng, 37 * k)} {text.upper()} {sentence(rng, 50)}") for k, text in items]
    rows += [(100, items[0][1].split("?")[0]), (101, None), (102, ""), (103, sentence(rng, 4000)), (0, rows[0][1])]
    tests = spark.createDataFrame([*items, (None, "x"), (77, None), (78, "")], "item_id long, text string")
    found = Counter((r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(rows), tests).collect())
    assert found == Counter([(k, k) for k in range(30)] + [(0, 0)])
    kept = decontamination.drop_contaminated(documents(rows), tests)
    assert {r.doc_id for r in kept.collect()} == {100, 101, 102, 103}
    assert decontamination.find_leaks(documents(rows), tests.limit(0)).count() == 0


def test_items_without_an_id_are_found(documents, spark):
    rng = random.Random(5)
    items = [(None, sentence(rng, 20)), (None, sentence(rng, 20)), (3, sentence(rng, 20))]
    docs = documents([(k, f"{sentence(rng, 30)} {text}") for k, (_, text) in enumerate(items)] + [(9, sentence(rng, 50))])
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, tests).collect()} == {(0, None), (1, None), (2, 3)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, tests).collect()] == [9]


def test_search_returns_all_items_above_the_threshold():
    rng = random.Random(6)
    items = [(k, sentence(rng, rng.randint(3, 12), "abc")) for k in range(300)]
    index = decontamination.ItemIndex(items, Counter())
    for _ in range(30):
        passage = decontamination.plain_words(sentence(rng, 40, "abc"))
        scores = Counter()
        for term in set(passage) & index.postings.keys():
            scores.update(dict(zip(index.postings[term].items, index.postings[term].weights)))
        expected = {k: s for k, s in scores.items() if s >= 0.5}
        assert dict(index.search(passage, 0.5)) == pytest.approx(expected)


def _labelled(documents, spark, n=400):
    rng = random.Random(8)
    rows, labels = [], []
    for k in range(n):
        poor = k % 4 == 0
        text = " ".join(w + ("$$$" if poor else "") for w in sentence(rng, rng.randint(60, 90)).split())
        rows.append((k, text))
        labels.append((k, 0 if poor else 1))
    return documents([*rows, (None, None), (-1, "")]), spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, quality int")


def test_learned_rules_drop_poor_text(documents, spark):
    docs, labels = _labelled(documents, spark)
    rules = quality_rules.learn_quality_rules(docs, labels)
    kept = quality_rules.keep_good(docs, rules)
    assert rules and kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in range(400) if k % 4}
    assert quality_rules.learn_quality_rules(docs, labels.limit(0)) == []


def test_compression_tells_poor_text_it_has_not_seen(documents, spark):
    docs, labels = _labelled(documents, spark)
    model = compression_quality.learn_quality(docs, labels.where("doc_id < 300"))
    scored = compression_quality.with_quality_score(docs, model).collect()
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id >= 300]
    assert np.mean([(r.predicted == 1) == (r.doc_id % 4 > 0) for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)
    assert compression_quality.learn_quality(docs, labels.limit(0)) is None


def test_text_probabilities(documents):
    rng = random.Random(9)
    common = [sentence(rng, 1) for _ in range(40)]
    rows = [(k, " ".join(rng.choices(common, k=50)), "en" if k % 2 else None) for k in range(200)]
    docs = documents([*rows, (200, None), (201, ""), (202, "Zqzq " * 3)])
    found = {r.doc_id: r for r in context_mixing.score_texts(docs, F.col("doc_id") < 150, "lang", common_words=10).collect()}
    words = Counter(w for k, text, _ in rows[:150] for w in [*text.lower().split(), None])
    total = sum(words.values())
    for k, text in [(0, rows[0][1]), (180, rows[180][1]), (200, ""), (202, "zqzq zqzq zqzq")]:
        counts = [words[w] for w in [*text.lower().split(), None]]
        expected = sum(np.log10((c + 1) / (total + len(words) + 1)) for c in counts)
        assert found[k].base_score == pytest.approx(expected)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(counts), sum(c > 0 for c in counts), total)
        assert found[k].score < 0
    assert sum(found[k].score for k in range(150, 200)) > 1.1 * sum(found[k].base_score for k in range(150, 200))


def test_text_probabilities_follow_the_order_of_words(documents):
    rng = random.Random(4)
    phrases = [sentence(rng, 8) for _ in range(30)]
    rows = [(k, " ".join(rng.choices(phrases, k=6))) for k in range(150)]
    mixed = rows[140][1].split()
    rng.shuffle(mixed)
    docs = documents([*rows, (200, " ".join(mixed)), (201, " ".join(reversed(rows[140][1].split())))])
    found = {r.doc_id: r for r in context_mixing.score_texts(docs, F.col("doc_id") < 140).collect()}
    assert found[140].base_score == pytest.approx(found[200].base_score)
    assert found[140].score > 0.6 * found[200].score
    assert found[140].score > 0.6 * found[201].score
    # Texts that were learned gain nothing from having been counted themselves.
    learned, held_out = (np.mean([found[k].score for k in ids]) for ids in (range(140), range(140, 150)))
    assert learned == pytest.approx(held_out, rel=0.15)


def test_each_context_of_a_word_has_its_own_count(spark):
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abcdefghij", k=6)) for _ in range(60_000)})
    rows = [(0, w.encode(), 1 + k % 3) for k, w in enumerate(words)]
    batch = {"names": b" ".join(r[1] for r in rows), "groups": packed(np.zeros(len(rows), int)), "n": packed(np.array([r[2] for r in rows]))}
    spellings = context_mixing.Spellings(batch)
    half = [asks(k, spellings.keys, spellings.own(), 3) for k in range(2)]
    found = answers(spark.createDataFrame(pd.concat(half), ASKS), "context-counts", tuple(range(8, -1, -1)))
    sums = sums_of(found.where("batch = 1").toPandas(), 9)
    # The last byte is the closing space: after a whole word, it was seen as often as the word, in both batches.
    last = spellings.at[-1, spellings.ends - 1]
    assert (sums[:, last] == 2 * spellings.n).all()


def test_every_learned_word_trains_the_spelling_weights():
    rng = random.Random(8)
    words = sorted({"".join(rng.choices("abcdefghij", k=6)) for _ in range(8_000)})
    learned = np.arange(len(words)) % 4 > 0
    batch = {"names": " ".join(words).encode(), "groups": packed(np.zeros(len(words), int)), "n": packed(learned.astype(int))}
    spellings = context_mixing.Spellings(batch)
    _, use, _, tries = context_mixing.learn_mixing(spellings, np.ones((9, len(spellings.keys)), int))
    # Six letters and the closing space, of eight bits each.
    assert use.sum() == pytest.approx(7 * 8 * learned.sum())
    assert tries.sum() == pytest.approx(7 * 8 * learned.sum())


def test_words_that_begin_alike_share_their_first_bytes():
    words = [b"an", b"and", b"andes", b"ant", b"and", b"b", b"an"]
    batch = {"names": b" ".join(words), "groups": packed(np.array([0, 0, 0, 0, 1, 1, 1])), "n": packed(np.arange(1, 8))}
    spellings = context_mixing.Spellings(batch)
    assert bytes(spellings.flat[spellings.shared]) == b" ".join(words) + b" "
    # "an ", "d ", "es " and "t " in the first group; "and ", "b " and "an " in the second.
    assert len(spellings.flat) == 10 + 9
    assert spellings.uses()[:5].tolist() == [10, 10, 1, 5, 2]


def test_words_met_long_ago_are_let_go_and_numbered_anew():
    numberer = context_mixing.TextNumberer(context_mixing.CommonWords(b"", np.zeros(0, int)))
    numberer.number([" ".join(map(str, range(300_000)))])
    numbers, lengths, names, _ = numberer.number(["7 8 7"])
    assert len(numberer.words) == 3
    assert [names.split(b" ")[k] for k in numbers] == [b"7", b"8", b"7", context_mixing.END]
    assert lengths.tolist() == [4]


def test_very_short_items_are_reported_and_not_searched(documents, spark):
    tests = spark.createDataFrame([(1, "Yes."), (2, "In the end, no"), (3, "one two three four five"), (4, None)], "item_id long, text string")
    docs = documents([(1, "Yes, in the end no one came."), (2, "so: one two three four five, and on")])
    assert {r.item_id for r in decontamination.short_items(tests).collect()} == {1, 2}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, tests).collect()} == {(2, 3)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, tests).collect()] == [1]


def test_item_weights_do_not_depend_on_the_parts(documents, spark, monkeypatch):
    rng = random.Random(12)
    items = [(k, sentence(rng, rng.randint(6, 30), "abcd")) for k in range(60)]
    tests, docs = spark.createDataFrame(items, "item_id long, text string"), documents([(1, "a b")])
    whole = next(decontamination.item_indexes(tests, docs))
    monkeypatch.setattr(decontamination, "PART_ITEMS", 20)
    parts = list(decontamination.item_indexes(tests, docs))

    def weights(index):
        return {(t, index.ids[k]): w for t, p in index.postings.items() for k, w in zip(p.items, p.weights)}

    assert len(parts) > 1 and {p.longest for p in parts} == {whole.longest}
    assert {key: w for part in parts for key, w in weights(part).items()} == pytest.approx(weights(whole))
