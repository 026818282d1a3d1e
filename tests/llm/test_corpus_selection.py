"""Source audit, resampling and repeated passages on small made-up texts, against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tezgah.llm import source_audit
from tezgah.llm.repeated_spans import remove_repeated_spans
from tezgah.llm.resampling import draw_like_target
from tezgah.llm.source_audit import source_divergence

ODD = [None, "", "  \n\t ", "word", "Été d'hiver, don't  stop", "a" * 700, "x\r\n\r\n y 12.5 z İ ΣΣ", "ho " * 90]


def _texts(rng, count, longest=60):
    words = [rng.choice("abcdé") * rng.randint(1, 3) + rng.choice(["", "x", "ghijklmnopqrstuvw"]) for _ in range(40)]
    return [" ".join(rng.choices(words, k=rng.randint(1, longest))) for _ in range(count)]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _expected_divergence(rows, least, top):
    rows = [(lang or "", source or "", Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))))
            for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        held = Counter(t for r in rows if r[0] == lang for t in r[2])
        kept = [t for t in held if held[t] >= least]
        uses = {None: Counter()}
        for r in rows:
            if r[0] == lang:
                for to in (None, r[1]):
                    uses.setdefault(to, Counter()).update({t: r[2][t] for t in kept})
        share = {s: {t: 1 + 1_000_000_000 * (u[t] + 5) // (sum(u.values()) + 5 * len(kept)) for t in kept}
                 for s, u in uses.items()}
        for s in uses.keys() - {None}:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in uses if o not in (None, s)]
            terms = [(t, share[s][t] - share[None][t]) for t in kept if uses[s][t] and share[s][t] > share[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 18, 5])
def test_divergence_equals_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(source_audit, "CELLS", cells)
    rng = random.Random(3)
    rows = [(rng.choice(["en", "tr", None]), rng.choice(["a", "b", "c", "ç", None]), t) for t in _texts(rng, 90) + ODD]
    rows += [("xx", "only", "rare"), ("yy", "one", None), ("yy", "two", "alone")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = sorted(tuple(r) for r in source_divergence(docs, 12, 4).collect())
    assert got == _expected_divergence(rows, 12, 4)
    assert any(len(r[3]) > 16 for r in got if r[2] == "term")
    assert source_divergence(docs.limit(0)).count() == 0


def _expected_draw(docs, target, percent, least, size=10_000):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % size for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = [(i, *features(t)) for i, t in docs]
    s, t = (Counter(b for f in fs for b in f) for fs in ([f[2] for f in found], [features(x)[1] for x in target]))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in s}
    rows = []
    for i, words, buckets in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = rank + 1
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def test_draw_equals_a_plain_sort(spark):
    rng = random.Random(4)
    texts = _texts(rng, 150) + ODD
    docs = [(i * 7 % 211, t) for i, t in enumerate(texts)]
    docs += docs[:30] + [(7, texts[1])] * 40
    target = [*_texts(rng, 5), None, texts[3]]
    # The tables have extra columns whose names the draw uses itself.
    given = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, score string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 60, 100):
        got = sorted((tuple(r) for r in draw_like_target(given, goal, percent).collect()), key=repr)
        assert got == _expected_draw(docs, target, percent, 20)
    assert draw_like_target(given.limit(0), goal).count() == 0
    assert draw_like_target(given, goal.limit(0)).where("rank = 1").count() == 1


def _expected_removal(docs, width):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    runs = Counter(tuple(w[i:i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), words in zip(docs, split):
        gone = {j for i in range(len(words) - width + 1) if runs[tuple(words[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("width", [35, 12, 5])
def test_removal_equals_a_count_of_all_runs(spark, width):
    rng = random.Random(width)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(60))
    shared = [[word() for _ in range(rng.randint(width - 2, 3 * width))] for _ in range(6)]
    texts = []
    for _ in range(80):
        words = [word() for _ in range(rng.randint(0, 60))]
        for part in rng.sample(shared, rng.randint(0, 3)):
            at, begin = rng.randint(0, len(words)), rng.randint(0, 5)
            words[at:at] = part[begin:]
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += ODD + [texts[5], texts[6] + " end", "begin " + texts[7], "k1 k2 k3 " * 40, "k2 k3 k1 " * 30]
    docs = [(i % 70 if i % 9 else None, t) for i, t in enumerate(texts)]
    docs += [docs[12]] * 3
    given = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int").repartition(4)
    got = sorted((tuple(r) for r in remove_repeated_spans(given, width).collect()), key=repr)
    assert got == _expected_removal(docs, width)
    assert remove_repeated_spans(given.limit(0), width).count() == 0


def test_audit_reads_common_words_three_times(spark, monkeypatch):
    readings, count = [], source_audit._count
    monkeypatch.setattr(source_audit, "_count", lambda *given: readings.append(given) or count(*given))
    text = "Straßenbahn, straßenbahnhaltestelle\x0bA-b"
    docs = spark.createDataFrame([("de", "s", text), ("de", "t", text + " rare")], "lang string, source string, text string")
    found = source_audit.frequent_terms(docs, 2).where("source = 't'").select("term", "uses").collect()
    assert sorted(map(tuple, found)) == [("a", 1), ("b", 1), ("straßenbahn", 1), ("straßenbahnhaltestelle", 1)]
    assert len(readings) == 3
