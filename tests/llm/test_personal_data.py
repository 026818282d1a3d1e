"""The tagger of personal data: exact search, and what it finds in documents it has not seen."""

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from tezgah.llm import personal_data
from tezgah.llm.notations import plain_number, rewritten
from tezgah.llm.tagger import Tagger


def test_bounded_search_equals_a_search_of_everything():
    rng = np.random.default_rng(1)
    for length in (1, 2, 7, 200):
        for lead in range(8):
            tagger = Tagger(3, 5, seed=lead)
            score = rng.standard_normal((length, 5)).astype(np.float32) * 2
            score[:, 0] += lead
            assert tagger.decode([score, score])[1].tolist() == tagger.search([score])[0].tolist()


def test_tagger_finds_other_notations_in_unseen_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where("text is not null")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = personal_data.learn_personal_data(docs.where(~held))
    clean = [r.text for r in docs.where(held & (F.length("text") < 20_000)).select("text").orderBy("doc_id").limit(900).collect()]

    # Made-up data of each kind, written as no fixed pattern knows it, and plain numbers as decoys.
    rng, texts, want = np.random.default_rng(4), [], []
    known = {"email": "some.one@mail7.example.com", "ip": "1.2.3.4", "phone": "+1 (743) 555-3824"}
    for number, text in enumerate(clean[:300]):
        words = text[:600].split(" ")
        kind = list(known)[number % 3]
        new = rewritten(kind, known[kind], rng)
        head, tail = " ".join(words[:20]) + " ", " " + " ".join(words[20:])
        texts.append(f"{head}{new}{tail} {plain_number(rng)} end")
        want.append((kind, len(head), len(head) + len(new)))
    base, found = personal_data._found(texts, tagger)
    missed = [number for number, (spans, span) in enumerate(zip(base, want)) if span not in spans]
    assert len(missed) > 250
    assert sum(want[n] in found[n] for n in missed) > len(missed) / 2
    decoys = sum(start > want[n][2] for n in range(300) for _, start, _ in set(found[n]) - set(base[n]))
    assert decoys < 30

    base, found = personal_data._found(clean, tagger)
    assert all(set(b) <= set(f) for b, f in zip(base, found))
    assert sum(len(f) - len(b) for b, f in zip(base, found)) <= 3


def test_long_texts_are_read_in_parts(monkeypatch):
    rng, tagger = np.random.default_rng(2), Tagger(5 + len(personal_data._OWN), 9, seed=3)
    text = "".join(rng.choice(list("ab 12.@"), 5000))
    whole = personal_data._tagged_spans(["", text, "x"], tagger)
    assert whole[0] == [] and len(whole[1]) > 50
    monkeypatch.setattr(personal_data, "PART", 4 * personal_data.STRIDE)
    parts = personal_data._tagged_spans(["", text, "x"], tagger)
    assert parts == whole
