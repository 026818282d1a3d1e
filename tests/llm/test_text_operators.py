"""Corpus operators on small made-up texts, against brute force and exact round trips."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from tezgah.llm import byte_bpe, language_id, lm_score, personal_data, recurrent, word_bpe
from tezgah.llm.packing import pack
from tezgah.llm.recurrent import SIDE, WORDS, RecurrentModel
from tezgah.llm.shingle_join import similar_documents
from tezgah.llm.tagger import Tagger
from tezgah.llm.word_bpe import WordEncoder, token_pieces
from tezgah.llm.words import lower_words, text_parts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
WORD_BPE = os.path.join(TOKENIZERS, "word_bpe_49k.json")
DOCS = "doc_id long, text string, score string, component_id int"
ODD = [None, "", "  \n\t ", "word", "Été d'hiver, don't  stop", "a" * 700, "x\r\n\r\n y 12.5 z İ ΣΣ",
       "<|endoftext|> <|im_end|>", "same text here for all of us", "same text here for all of us"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], DOCS)


def _words(rng, count):
    return [rng.choice("abcdefgh") + rng.choice("klmnop") + str(rng.randrange(40)) for _ in range(count)]


def _components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and label[i] != label[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


def test_similar_documents_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [*ODD, *(" ".join(_words(rng, 30)) for _ in range(20))]
    shared = _words(rng, 40)
    texts += [" ".join(_words(rng, 60) + shared) for _ in range(90)]
    family = _words(rng, 120)
    for _ in range(150):
        copy = list(family)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(["edit", "change", "other"])
        texts.append(" ".join(copy))
    got = similar_documents(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == _components(texts)


def test_copies_in_descending_order_keep_their_links(spark):
    words = _words(random.Random(8), 60)
    text, near = " ".join(words), " ".join([*words[:-1], "edited"])
    docs = spark.createDataFrame([(10, text), (3, text), (5, near)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert got == {10: 3, 3: 3, 5: 3}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert similar_documents(none).count() == 0
    assert byte_bpe.encode_documents(none, RANKS).count() == 0
    assert pack(token_pieces(none, WORD_BPE, 64, 1), 64).count() == 0
    assert lm_score.score_documents(none, F.lit(True)).count() == 0
    model = language_id.learn_languages(none.withColumn("lang", F.lit("en")))
    assert _docs(spark, ["text"]).select(language_id.language_column("text", model)["lang_pred"]).first()[0] == "und"
    assert personal_data.learn_personal_data(none) is None


@pytest.mark.parametrize("chunk,overlap", [(50_000, 2_000), (120, 40)])
def test_byte_bpe_equals_the_library(spark, chunk, overlap):
    texts = [*ODD, "word  after\n\n word's end " * 60, "b" * 500 + " tail of the text" * 9]
    codec = byte_bpe.Codec(RANKS)
    want = {i: codec.encoding.encode_ordinary(t or "") for i, t in enumerate(texts)}
    got = byte_bpe.encode_documents(_docs(spark, texts), RANKS, chunk=chunk, overlap=overlap).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == want and len(got) == len(texts)
    assert all(codec.decode(np.array(ids)) == (texts[i] or "").encode() for i, ids in want.items())
    assert isinstance(codec.encoding, tiktoken.Encoding)


def test_word_bpe_equals_the_library():
    encoder = WordEncoder(WORD_BPE)
    for text in ODD[1:] + ["a.b, c.. (d). K ﬁ café, café. ١٢"] * 2:
        want = encoder.known.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == want


def test_symbols_after_words_are_encoded_once(monkeypatch):
    text = "café$$$ red$$$ blue$$$ it's. red's!! x²$$$ a'$$$ red_$ 7$$$ (red)$$$ ÉTÉ&& red"
    encoder = WordEncoder(WORD_BPE)
    library, asked = encoder.known.tokenizer, []

    class Asked:
        def encode(self, text, **options):
            asked.append(text)
            return library.encode(text, **options)

    encoder.known.tokenizer = Asked()
    encoder.encode("café$$$ red$$$ blue$$$")
    assert asked == ["$$$"]
    monkeypatch.setattr(word_bpe, "KEPT", 3)
    for _ in range(3):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece_once(spark):
    rng = random.Random(2)
    lengths = [min(100, int(rng.lognormvariate(3, 1)) + 1) for _ in range(3000)] + [100] * 20
    pieces = spark.createDataFrame([(i, 0, n, "kept") for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, length long, start string")
    rows = pack(pieces, 100).orderBy("sequence_id", "offset").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0) and r.length == lengths[r.doc_id]
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100 and len(filled) <= 1.03 * sum(lengths) / 100 + 1


def test_languages_of_unseen_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("text is not null and lang is not null")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn_languages(docs.where(~held))
    found = docs.where(held).select("lang", language_id.language_column("text", model).alias("f"))
    assert found.select(F.avg((F.col("lang") == F.col("f.lang_pred")).cast("int"))).first()[0] > 0.98
    one = {lang: docs.where((F.col("lang") == lang) & (F.length("text") > 400)).orderBy("doc_id").first().text[:300]
           for lang in ("de", "es")}
    both = spark.createDataFrame([(f"{one['de']}\n{one['es']}",), (None,), ("12 34",)], "text string")
    mixed, *blank = both.select(language_id.language_column("text", model).alias("f")).select("f.*").collect()
    assert [s.lang for s in mixed.spans] == ["de", "es"] and abs(mixed.spans[1].start - 301) < 30
    assert [(r.lang_pred, r.score, r.spans) for r in blank] == [("und", 0.0, [])] * 2


def test_unlabelled_documents_stay(spark):
    rows = [(1, "a clean text", None), (2, "12 34", None), (3, None, None), (4, "été", None)]
    for more in ([], [(5, "", "en"), (6, "56", "en")]):
        docs = spark.createDataFrame(rows + more, "doc_id long, text string, lang string")
        kept = corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()
        assert [tuple(r) for r in kept] == [rows[0], rows[3]]


def test_every_letter_counts(spark):
    letters = np.array([chr(code).isalpha() for code in range(0x110000)])
    assert (language_id._characters()[0][letters] > 0).all()
    rows = [("plain words", "en"), ("\U0001E900\U0001E923\U0001E924\U0001E925 \U0001E926\U0001E927", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = language_id.language_column("text", language_id.learn_languages(docs))
    assert [r[0] for r in docs.select(found["lang_pred"]).collect()] == ["en", "en"]


def test_viterbi_equals_one_text_at_a_time():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 7, 1])
    scores = rng.normal(size=(11, 3)).astype(np.float32) * 3
    got = language_id.best_labels(scores, lengths, 2.0)
    at = 0
    for n in lengths:
        part = scores[at:at + n]
        ways = np.stack(np.meshgrid(*[range(3)] * n, indexing="ij"), -1).reshape(-1, n) if n else np.zeros((1, 0), int)
        value = part[np.arange(n), ways].sum(axis=1) - 2.0 * (np.diff(ways, axis=1) != 0).sum(axis=1)
        assert got[at:at + n].tolist() == ways[value.argmax()].tolist()
        at += n


def test_labels_of_many_languages():
    want = np.array([150, 150, 199, 199, 130, 3])
    scores = np.where(np.arange(200) == want[:, None], 9, 0).astype(np.float32)
    assert language_id.best_labels(scores, np.array([4, 2]), 2.0).tolist() == want.tolist()


def test_patterns_equal_plain_expressions():
    # Made-up addresses and numbers.
    text = ("x a.b@c.de@f.gh, @no.pe 1.2.3.4.5.6.7.8 999.1.1.1 or 4111 1111 1111 1111 or 4111-1111-1111-1112 "
            "or +1 (743) 555-3824 or +12 +(1 me@home you@mail7.example.com.")
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if personal_data._possible(k, m.group())]
    assert personal_data.pattern_spans(text) == want and len(want) == 6
    assert personal_data.pattern_spans("a" * 200_000 + "1" * 200_000) == []


def test_redaction_keeps_the_rest(spark):
    # Made-up address.
    docs = spark.createDataFrame([("write to you@mail.example.com now",), (None,), ("clean 2024 text",)], "text string")
    got = [r[0] for r in docs.select(personal_data.redacted_column("text", None)).collect()]
    assert got == ["write to [email] now", None, "clean 2024 text"]


def _slopes_agree(weights, loss, grads, scale=1.0):
    rng = np.random.default_rng(0)
    for name, grad in grads.items():
        weight = weights[name]
        for at in np.argsort(-np.abs(grad), axis=None)[rng.integers(0, 5, 3)]:
            spot = np.unravel_index(at, weight.shape)
            kept, ends = weight[spot], []
            for step in (1e-2, -1e-2):
                weight[spot] = kept + step
                ends.append(loss())
            weight[spot] = kept
            assert grad[spot] * scale == pytest.approx((ends[0] - ends[1]) / 2e-2, rel=0.05, abs=1e-3), name


def test_tagger_gradients():
    rng = np.random.default_rng(4)
    tagger, x, y = Tagger(6, 3, hidden=4), rng.integers(0, 6, (9, 5)), rng.integers(0, 3, (9, 5))
    _slopes_agree(tagger.weights, lambda: tagger.gradients(x, y)[0], tagger.gradients(x, y)[1])


def test_recurrent_model_gradients_and_total_probability():
    rng = np.random.default_rng(4)
    model, x = RecurrentModel(hidden=4), rng.integers(0, 300, (13, 6))
    h = rng.normal(size=(6, 4)).astype(np.float32)
    loss, grads, _ = model._gradients(x[:-1], x[1:], h)
    _slopes_agree(model.weights, lambda: model._gradients(x[:-1], x[1:], h)[0], grads, 1 / 32)
    every = model._output(np.repeat(h[:1], WORDS, axis=0), np.arange(WORDS))[0]
    assert np.exp(every.astype(float)).sum() == pytest.approx(1, abs=1e-3) and WORDS == SIDE**2


def test_state_is_carried_through_whole_texts():
    rng = np.random.default_rng(4)
    model, lengths = RecurrentModel(hidden=4), np.array([70, 1, 40])
    words = rng.integers(0, WORDS, lengths.sum())
    got, at = model.log_likelihoods(words, lengths, 0), 0
    for n, total in zip(lengths, got):
        h, last, want = np.zeros((1, 4), np.float32), np.array([0]), 0.0
        for word in words[at:at + n]:
            h = model._step(last, h)[0]
            want += model._output(h, np.array([word]))[0][0]
            last = np.array([word])
        assert total == pytest.approx(want, rel=1e-4)
        at += n


@pytest.mark.parametrize("size", [1, 40, 10**6])
def test_words_of_many_texts_at_once(size):
    texts = [*ODD, "", " A\x0bb\x0c\x1cC\u00a0D\x85", "É É", None, "ends", "begins"]
    want = [(t or "").encode().lower().split() for t in texts]
    found = [lower_words(part) for part in text_parts(pa.array(["left out", *texts]).slice(1), size)]
    assert [w for words, _ in found for w in words.to_pylist()] == [w for words in want for w in words]
    assert [n for _, counts in found for n in counts] == [len(words) for words in want]
    assert lower_words(pa.array([], pa.string()))[0].to_pylist() == []


@pytest.mark.parametrize("words", [2, 10**6])
def test_base_scores_hold_however_few_words_are_counted_at_once(spark, monkeypatch, words):
    monkeypatch.setattr(lm_score, "COUNTED", words)
    docs = _docs(spark, ["b a b", "B  c\n", None, "a a d"])
    assert {bytes(w): n for w, n in lm_score.count_words(docs).collect()} == {b"b": 3, b"a": 3, b"c": 1, b"d": 1, b"": 4}


def test_batches_are_scored_together():
    batches = [pa.RecordBatch.from_pydict({"text": ["abcd"] * 10, "k": range(10 * i, 10 * i + 10)}) for i in range(5)]
    joined = list(lm_score._joined(iter(batches), 2 * batches[0].nbytes))
    assert [len(b) for b in joined] == [20, 20, 10]
    assert [k for b in joined for k in b.column(1).to_pylist()] == list(range(50))


def test_base_scores(spark):
    texts = ["b a b", "B  c\n", None, "a a d"]
    got = lm_score.score_documents(_docs(spark, texts), F.col("doc_id") < 3).orderBy("doc_id").collect()
    counts = {"b": 3, "a": 1, "c": 1, "": 3}
    total, kinds = sum(counts.values()), len(counts)
    for row, text in zip(got, texts):
        words = [*(text or "").lower().split(), ""]
        want = sum(np.log10((counts.get(w, 0) + 1) / (total + kinds + 1)) for w in words)
        assert row.base_score == pytest.approx(want) and row.score < 0
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)


def test_model_learns_word_order_from_all_documents(spark):
    # Made-up texts in which each word mostly decides the next.
    rng, texts = random.Random(6), []
    for _ in range(3000):
        word, words = rng.randrange(20), []
        for _ in range(rng.randrange(10, 30)):
            words.append(f"w{word}")
            word = (7 * word + 3 + (rng.random() < 0.1)) % 20
        texts.append(" ".join(words))
    docs = _docs(spark, texts)
    known = {lm_score.END: 0} | {f"w{k}".encode(): k + 1 for k in range(20)}
    assert lm_score.train(RecurrentModel(), docs, known) == sum(len(t.split()) + 1 for t in texts)
    scored = lm_score.score_documents(docs, F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2")
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.6 * base


def test_likelihoods_hold_however_few_words_are_weighed_at_once(monkeypatch):
    texts, lengths = np.random.default_rng(3).integers(1, WORDS, 120), np.array([70, 0, 1, 49])
    model = RecurrentModel()
    whole = model.log_likelihoods(texts, lengths, 0)
    monkeypatch.setattr(recurrent, "ROWS", 7)
    assert model.log_likelihoods(texts, lengths, 0) == pytest.approx(whole, rel=1e-5)
    model.weights["group"][-1] += np.linspace(-300, 300, SIDE, dtype=np.float32)  # far beyond what exp() can hold
    assert np.isfinite(model.log_likelihoods(texts, lengths, 0)).all()
