"""Source divergence, filter audit and vector copies against brute force, on small rows with odd ones."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysight.llm import divergence, filter_audit, vector_copies
from staysight.llm.transducer import LOWER, Transducer, build_transducer, find_words

DOCUMENTS = "doc_id long, text string, lang string, source string, number string, entry string"


def _documents():
    """Invented documents: plain, missing, empty, repeated and very long ones."""
    rng = random.Random(11)
    words = ["river", "Stone", "WALKS", "été", "groß", "a", "ab", "abc", "日本", "#4", "x1y", "rain", "of", "under"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(40)]
    texts += [None, "", " \n", texts[0], texts[0], texts[3].upper(), "x" * 40_000, " ".join(f"{w} {i}" for i in range(300) for w in words[:2])]
    rows = [(100 - i, t, ["en", "de", None][i % 3], ["a", "b", "c", None, "a"][i % 5], "n", "e") for i, t in enumerate(texts)]
    return [*rows, rows[1], (None, texts[1], "en", "a", "n", "e"), (500, "only here", "xx", "solo", "n", "e")]


ROWS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS).repartition(3).cache()


def test_transducer_numbers_terms_and_rejects_others():
    rng = random.Random(2)
    terms = sorted({bytes(rng.choices(b"abc\xc3\xa9", k=rng.randint(1, 5))) for _ in range(300)})
    texts = [b" ".join(rng.choices([*terms, b"zz", b"abcabcabc"], k=20)) for _ in range(9)] + [b"", terms[0], b"7", terms[1].upper()]
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, lengths = find_words(data, np.cumsum([len(t) for t in texts]))
    words = [w for t in texts for w in re.findall(rb"[A-Za-z\x80-\xff]+", t)]
    assert [data[s:s + n].tobytes() for s, n in zip(starts, lengths)] == words
    places = {term: i for i, term in enumerate(terms)}
    found = Transducer.load(*build_transducer(terms)).places(LOWER[data], starts, lengths)
    assert found.tolist() == [places.get(w.lower(), -1) for w in words]


def _divergence(rows, least):
    """The report by plain counting with whole numbers."""
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    documents, occurs = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        documents[lang or ""].update(set(words))
        occurs[lang or ""][source or ""].update(words)
    out = set()
    for lang, sources in occurs.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        shares = {s: share(c) for s, c in sources.items()}
        whole = share(sum(sources.values(), Counter()))
        for s, p in shares.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in shares.items() if o != s]
            typical = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", typical)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked[:200 if part == "term" else None])}
    return out


def test_source_divergence_equals_plain_counting(docs):
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == _divergence(ROWS, 3)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_term_counts_do_not_depend_on_how_transducers_are_split(docs):
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = divergence.number_terms(plain, 1)
    whole = divergence.count_terms(plain, divergence.store_transducers(terms))
    split = divergence.count_terms(plain, divergence.store_transducers(terms, term_bytes=12), held_bytes=600)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def _failures(rows, labels):
    """Documents per part, failed filters and labels, by comparing every text with all others."""
    ids = defaultdict(list)
    for i, text, *_ in rows:
        ids[text or ""].append(filter_audit.NO_ID if i is None else i)
    counted = Counter()
    for i, text, _, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)),
                 min(ids[text]) < (filter_audit.NO_ID if i is None else i)]
        counted[source or "", sum(f << n for n, f in enumerate(fails)), *labels.get(i, (0, 0))] += 1
    return counted


def test_filter_audit_takes_back_documents_that_smaller_ids_overtake(spark, tmp_path):
    labels = {100: (1, 0), 97: (0, 1), 60: (1, 1)}
    label_rows = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    source, folder = str(tmp_path / "docs"), str(tmp_path / "audit")
    # Rows come with falling ids, one file after another, so that copies are overtaken; later files continue.
    for upto, part in enumerate(np.array_split(np.arange(len(ROWS)), 4)):
        spark.createDataFrame([ROWS[i] for i in part], DOCUMENTS).coalesce(1).write.mode("append").parquet(source)
        if upto in (1, 3):
            stream = spark.readStream.schema(DOCUMENTS).option("maxFilesPerTrigger", 1).parquet(source)
            counters = filter_audit.count_failures(stream, label_rows, folder, 3)
            want = _failures(ROWS[:part[-1] + 1], labels)
            assert {tuple(r[:4]): r.n for r in counters.collect()} == want
    report = {(r.part, r.filter_order, r.step): r for r in filter_audit.order_report(counters).collect()}
    assert len(report) == 600 * len({key[0] for key in want})
    removed = Counter()
    for (part, order, step), r in report.items():
        before = sum(1 << "ABCDE".index(f) for f in order[:step - 1])
        bit = 1 << "ABCDE".index(order[step - 1])
        mine = {k: n for k, n in want.items() if k[0] == part}
        gone = {k: n for k, n in mine.items() if k[1] & bit and not k[1] & before}
        removed[part, bit] += r.removed
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == (
            sum(n for k, n in mine.items() if not k[1] & (before | bit)), sum(gone.values()),
            sum(n for k, n in mine.items() if k[1] & bit and k[1] & before), sum(n for k, n in mine.items() if k[1] == bit),
            sum(n for k, n in gone.items() if k[2]), sum(n for k, n in gone.items() if k[3]))
    assert all(r.shapley == removed[part, 1 << "ABCDE".index(order[step - 1])] for (part, order, step), r in report.items())


def _vectors():
    """Invented vectors: scattered ones, chains of near copies, repeated rows and unusable ones."""
    rng = np.random.default_rng(4)
    rows, start = [], 0
    for label in (0, 1):
        for _ in range(25):
            vector = rng.normal(size=8)
            for _ in range(rng.integers(1, 6)):
                rows.append((1000 - start, vector.astype(np.float32).tolist(), label, "x"))
                vector = vector + rng.normal(size=8) * 0.25 * np.linalg.norm(vector) / 8**0.5
                start += 1
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [], [1.0, 2.0], [2.0, 4.0]]
    rows += [(i, v, 0, "x") for i, v in enumerate(odd)]
    return [*rows, (50, rows[0][1], None, "x"), (None, rows[0][1], 0, "x"), (51, [1e30 * x for x in rows[0][1]], 0, "x"), rows[2]]


@pytest.mark.parametrize("options", [{}, {"held_vectors": 7, "cells_per_vector": 9.0}])
def test_vector_copies_miss_no_pair(spark, options):
    rows = _vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, `row` string").repartition(3)
    near = [[] for _ in rows]
    for (i, a), (j, b) in itertools.combinations(enumerate(rows), 2):
        usable = all(r[0] is not None and r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])
                     for r in (a, b))
        if usable and a[2] == b[2] and len(a[1]) == len(b[1]):
            x, y = np.array(a[1]), np.array(b[1])
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                near[i].append(j)
                near[j].append(i)
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i, others in enumerate(near):
            for j in others:
                group[rows[i][0]] = min(group[rows[i][0]], group[rows[j][0]])
    want = Counter((r[0], len(near[i]), group[r[0]], r[0] == group[r[0]]) for i, r in enumerate(rows))
    assert Counter(map(tuple, vector_copies.vector_copies(frame, **options).collect())) == want
    assert vector_copies.vector_copies(frame.limit(0)).count() == 0
