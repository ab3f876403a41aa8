"""The corpus operators against brute force, on small rows that include odd ones."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from staysight.llm import (components, exact_dedup, language, mixing, packing, personal, quality, sharding, simhash,
                           token_counts, versions)

SCHEMA = "doc_id long, text string, lang string, source string, `turn` string, score string, bits string"


def _documents():
    """Invented documents: plain, missing, empty, repeated, near copies and one very long text."""
    rng = random.Random(5)
    words = ["river", "stone", "walks", "under", "the", "old", "bridge", "and", "sings", "of", "rain", "été", "groß"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) + ".\n" + rng.choice(words) for _ in range(40)]
    texts += [None, "", "", " \n ", "Word", texts[0], texts[0].upper(), "  " + texts[1], texts[2] + " rain",
              " ".join(rng.choice(words) for _ in range(30_000)), "x" * 50_000, "日本語 \U0001f600"]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "a", "b", None][i % 4], "x", None, "y") for i, t in enumerate(texts)]
    return [*rows, (None, "no id", None, None, None, None, None)]


ROWS = _documents()
TEXTS = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_is_gapless_complete_and_close_to_the_bound(docs, none):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in TEXTS.items()}
    packed = packing.pack_documents(docs, capacity=256, with_ids=True)
    rows = packed.collect()
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids == part and r.start == 256 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= sum(map(len, ids.values())) / 256 + 2
    whole = {r.sequence_id: len(r.ids) for r in packing.sequence_texts(packed).collect()}
    assert whole == ends
    assert packing.pack_documents(none).count() == 0


def test_packing_plan_places_every_length_once():
    histogram = {7: 5, 3: 11, 10: 4, 1: 2}
    plan = packing.round_patterns(packing.solve_fractional(histogram, 10), histogram, 10)
    placed = {}
    for times, pattern in plan:
        assert sum(length * count for length, count in pattern) <= 10
        for length, count in pattern:
            placed[length] = placed.get(length, 0) + times * count
    # 110 tokens need 11 sequences; rounding may cost one more.
    assert placed == histogram and sum(times for times, _ in plan) <= 12


@pytest.mark.parametrize("histogram, least", [
    ({2458: 1000, 1638: 1000, 819: 2000}, 1400), ({2058: 600, 1044: 600, 1034: 600, 1004: 1200}, 900)])
def test_packing_plan_is_near_the_optimum_for_a_few_dominant_lengths(histogram, least):
    """Filling sequences by price alone takes 7% more for the first, largest first 22% more for the second."""
    plan = packing.plan_sequences(histogram, 4096)
    placed = {}
    for times, pattern in plan:
        for length, count in pattern:
            placed[length] = placed.get(length, 0) + times * count
    assert placed == histogram and sum(times for times, _ in plan) <= 1.01 * least


# Invented contact data, made up for this test.
PERSONAL = [
    "mail a.b@mail.example.com_x@b.org, or a@b", "hosts 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 or 4111111111111112",
    "+1 (301) 555-0346. and +12", "1" * 5000, "a" * 5000 + "@" + "b.c" * 500, "12 34  4111-1111-1111-1111 5", "", None,
    "phone (301) 555-0346", "\U0001f600 x@y.de", "0 1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2"]


def _plain_spans(text):
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    checks = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
              "card": lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m)),
              "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15}
    return [f"{kind}:{m.start()}:{m.end()}" for kind, form in forms.items() for m in re.finditer(form, text)
            if checks[kind](m[0])]


def test_personal_data_keeps_all_strict_spans_and_adds_loose_ones(spark, none):
    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal.find_personal_data(rows, ["doc_id"]).collect()}
    for i, text in enumerate(PERSONAL):
        plain = _plain_spans(text or "")
        assert found[i].base == ",".join(plain), text
        assert set(plain) <= set(found[i].spans.split(",")) | {""}
        assert found[i].n_email == sum(s.startswith("email") for s in plain)
    assert found[9].spans == "phone:6:20"
    assert personal.find_personal_data(none, ["doc_id"]).count() == 0


def test_quality_separates_held_out_documents(spark, none):
    rng = random.Random(1)
    good = [". ".join(" ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(8)) for _ in range(4)) for _ in range(150)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(999, None)], "doc_id long, quality int")
    field = quality.train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, field, ["doc_id"]).collect()}
    assert all((scores[i] >= quality.GOOD_SCORE) == (i < 150) for i in range(300)) and 0 <= scores[999] <= 1
    untrained = quality.train_quality(docs, labels.where("quality = 7"))
    assert {r.score for r in quality.score_quality(docs, untrained, ["doc_id"]).collect()} == {0.5}
    assert quality.score_quality(none, field, none.columns, "__score").count() == 0


def test_line_probabilities_equal_enumeration():
    odds, links = np.array([0.3, -1.0, 2.0, 0.1, -0.4]), np.array([[0.5, -0.2], [0.1, 0.9]])
    lines = np.array([3, 2])
    good, _ = quality.marginals(odds, lines, links)
    want = []
    for part in (odds[:3], odds[3:]):
        states = list(itertools.product((0, 1), repeat=len(part)))
        weights = np.array([np.exp(part @ np.array(s) + sum(links[a, b] for a, b in zip(s, s[1:]))) for s in states])
        want += list(np.array(states).T @ weights / weights.sum())
    assert np.allclose(good, want)


def test_sharding_moves_rows_into_the_new_shard_only(spark, docs, none):
    many = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.shard_documents(many, sharding.cluster_tree(8), sharding.cluster_tree(9)).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 850 < len(slots) < 1150
    assert {r.size for r in rows} == {3}
    assert sharding.shard_documents(docs, sharding.cluster_tree(3)).count() == len(ROWS)
    assert sharding.shard_documents(none, sharding.cluster_tree(3)).count() == 0


def test_token_counts_equal_a_search_over_all_segmentations():
    scores = {"▁a": -1.0, "▁ab": -2.5, "b": -1.0, "bc": -1.2, "c": -3.0, "abc": -0.1, "▁": -2.0}
    counter = token_counts.UnigramCounter(scores)

    def best(text):
        if not text:
            return 0.0, 0
        options = [(scores[text[:n]] + best(text[n:])[0], 1 + best(text[n:])[1]) for n in range(1, len(text) + 1) if text[:n] in scores]
        size = len(text[0].encode())
        rest = best(text[1:])
        return max(options + [(size * counter.unknown + rest[0], size + rest[1])], key=lambda o: o[0])

    words = ["a", "ab", "abc", "abcb", "cab", "é", "bb", "abé"]
    assert counter.count(words)[0] == [best("▁" + w)[1] for w in words]


def test_token_counts_cover_every_row(docs):
    rows = token_counts.count_tokens(docs, ["doc_id"]).collect()
    assert {r.doc_id: r.n_words for r in rows} == {i: len(t.split()) for i, t in TEXTS.items()}


def _furthest_off(rows, weights):
    """The most bytes by which a source is off its requested share, until the first source runs out."""
    left, done, total, worst = {}, dict.fromkeys(weights, 0), 0, 0
    for r in rows:
        left[r.source] = left.get(r.source, 0) + r.size
    for r in sorted(rows, key=lambda r: r["__turn"]):
        done[r.source] += r.size
        total += r.size
        worst = max(worst, *(abs(done[s] - w * total) for s, w in weights.items()))
        if done[r.source] == left[r.source]:
            return worst


@pytest.mark.parametrize("weights", [
    {"a": 5 / 8.01, "b": 3 / 8.01, "c": 0.01 / 8.01},
    {"a": 1 / 3} | {f"s{i}": 2 / 57 for i in range(19)},
    {"a": 0.5, "b": 0.0004} | {f"s{i}": 0.4996 / 130 for i in range(130)}])
def test_mix_stays_within_one_block_of_the_requested_weights(spark, weights):
    """In bytes, with documents of very different length."""
    rng, rows = random.Random(4), []
    for source, weight in weights.items():
        for _ in range(max(3, round(weight * 20_000))):
            rows.append((len(rows), "x" * (5000 if rng.random() < 0.01 else rng.randint(0, 400)), source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, weights, 20_000).select("source", "__turn", (F.length("text") + 1).alias("size"))
    assert _furthest_off(mixed.collect(), weights) < 20_000


def test_blocks_come_by_earliest_deadline(spark):
    """The order of whole blocks equals that of a plain loop over all of them."""
    rng = random.Random(8)
    rows = [(i, "x" * rng.randint(0, 90), rng.choice("aaaaabbbc")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = Counter()
    for _, text, source in rows:
        total[source] += len(text) + 1
    mixed = mixing.mix_sources(docs, dict(total), 1500).orderBy("__turn").select("source", "__block", F.length("text") + 1).collect()
    found = [(block, sum(r[2] for r in of_block)) for block, of_block in itertools.groupby(mixed, key=lambda r: (r[0], r[1]))]
    waiting, before = [], Counter()
    for (source, block), size in sorted(found):
        pace = sum(total.values()) / total[source]
        waiting.append((before[source] * pace, (before[source] + size) * pace, (source, block), size))
        before[source] += size
    expected, done = [], 0
    while waiting:
        # Nothing may be released yet by a rounding error.
        ready = [w for w in waiting if w[0] <= done] or [min(waiting)]
        following = min(ready, key=lambda w: w[1:3])
        waiting.remove(following)
        expected.append(following[2])
        done += following[3]
    assert len(expected) > 60 and [block for block, _ in found] == expected


def test_stretches_of_the_mix_follow_each_other(spark, monkeypatch):
    """Sources keep their weights over many stretches, each scheduled alone, and weight 0 comes last."""
    monkeypatch.setattr(mixing, "STRETCH_BLOCKS", 5)
    rows = [(i, "x" * (i * 7919 % 300), "abbcccz"[i % 7]) for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    mixed = mixing.mix_sources(docs, weights | {"z": 0}, 5000).select("source", "__turn", (F.length("text") + 1).alias("size")).collect()
    assert len(mixed) == 7000 and {r.source for r in mixed if r["__turn"] == float("inf")} == {"z"}
    assert _furthest_off([r for r in mixed if r.source != "z"], weights) < 5000


def test_small_sources_keep_their_own_weight(spark):
    """A high target for the smallest of many sources brings it first."""
    rows = [(i, "x" * (10 if i % 150 == 7 else 100), f"s{i % 150}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {f"s{i}": 1000 if i == 7 else 1 for i in range(150)}, 500).orderBy("__turn")
    assert sum(r.source == "s7" for r in mixed.limit(30).collect()) == 20


def test_mixing_keeps_every_row_and_column(docs, none):
    mixed = mixing.in_turn(mixing.mix_sources(docs, block_bytes=1000))
    assert mixed.columns == docs.columns
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, docs.collect()))
    assert mixing.mix_sources(none).count() == 0


def test_packed_sequences_follow_the_mix(spark):
    """Consecutive sequences hold the sources at their targets, though one source has only short documents."""
    rows = [(i, "river " * (20 if i % 4 else 60), "short" if i % 4 else "long") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.in_turn(mixing.mix_sources(docs, {"short": 1, "long": 3}, 2000), keep_turn=True)
    packed = packing.pack_documents(mixed, capacity=256, order="__turn", stretch_sequences=50).collect()
    sequences = 1 + max(r.sequence_id for r in packed)
    share = []
    for part in range(10):
        tokens = {0: 0, 1: 0}
        for r in packed:
            if r.sequence_id * 10 // sequences == part:
                tokens[min(1, r.doc_id % 4)] += r.length
        share.append(tokens[0] / sum(tokens.values()))
    # The long documents run out after two thirds of the corpus.
    assert all(abs(s - 0.75) < 0.05 for s in share[:6]) and max(share[7:]) < 0.05


@pytest.mark.parametrize("content_hash", [exact_dedup.hash128, lambda text: F.length(text).cast("string")])
def test_exact_copies(docs, none, content_hash):
    groups = {}
    for i, text in TEXTS.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(i)
    for r in exact_dedup.mark_copies(docs, content_hash=content_hash).collect():
        body = re.sub(r"[\x20\x09-\x0D]", "", TEXTS[r.doc_id])
        keep = min(groups[body], key=lambda i: (-len(TEXTS[i]), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[body]), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(body.encode()).hexdigest()
    assert exact_dedup.mark_copies(none).count() == 0


def test_language_profiles(spark, docs, none):
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices("aeiou" if i % 2 else "bcdfg", k=4)) for _ in range(50)), "x" if i % 2 else "y")
            for i in range(60)] + [(60, None, None), (61, "12 !", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.train_profiles(table.where("doc_id < 30"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table, profiles, ["doc_id"]).collect()}
    assert all(found[i] == rows[i][2] for i in range(60)) and found[60] == found[61] == "und"
    assert language.identify_languages(none, language.train_profiles(none), ["doc_id"]).count() == 0


@pytest.mark.parametrize("per_table, attempts", [(100, 6), (1000, 1)])
def test_versions_split_tables_that_are_too_full(spark, monkeypatch, per_table, attempts):
    monkeypatch.setattr(versions, "TABLE_PARAGRAPHS", per_table)
    monkeypatch.setattr(versions, "ATTEMPTS", attempts)
    a, b = range(500), range(300, 900)
    pairs = spark.createDataFrame([(0, list(a), list(b)), (1, [1], [2])], "pair long, a array<long>, b array<long>")
    found = {r.pair: r.differing for r in versions.count_differences(pairs).collect()}
    assert found == {0: len(set(a) ^ set(b)), 1: 2}


def test_versions_count_differing_paragraphs(spark, docs, none):
    sets = [([1, 2, 3], [2, 3, 4]), ([], [5]), (list(range(500)), list(range(300, 900))), ([7], [7])]
    pairs = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(sets)], "pair long, a array<long>, b array<long>")
    found = {r.pair: r.differing for r in versions.count_differences(pairs).collect()}
    assert [found.get(i, 0) for i in range(4)] == [len(set(a) ^ set(b)) for a, b in sets]
    order = sorted((i for i in TEXTS if i is not None), reverse=True) + [None]
    for r in versions.compare_versions(docs).collect():
        text, other = TEXTS[r.doc_id], TEXTS[order[(order.index(r.doc_id) + 1) % len(order)]]
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(text)
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1) >= (edited == text)
    assert versions.compare_versions(none).count() == 0


def _fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_copies(docs, none):
    prints = {i: _fingerprint(t) for i, t in TEXTS.items()}
    reach = {i: i for i in prints if i is not None}
    for _ in reach:
        reach = {i: min(reach[j] for j in reach if (prints[i] ^ prints[j]).bit_count() <= 2) for i in reach}
    for r in simhash.near_copies(docs).collect():
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.doc_id is None or r.component_id == reach[r.doc_id]
    assert simhash.near_copies(none).count() == 0


@pytest.mark.parametrize("members", [2, 10_000])
def test_links_connect_all_fingerprints_within_two_bits(spark, monkeypatch, members):
    """Both in pairs and, where many share a key, through common neighbours."""
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", members)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        values |= {value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"))
    root = {r.node: r.root for r in components.components(links).collect()}
    for a, b in itertools.combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            assert root[a] == root[b]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
