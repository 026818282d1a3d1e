"""Language of texts, word by word, with spans for texts that mix languages.

Each word gets a score per language from its letter sequences. Its script
limits the candidates to languages that use that script. The best sequence of
labels under a penalty for each change of language then gives the spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm.storage import expect_long_texts

SAMPLE = 4000
"""Labelled documents, about, that each language is learned from."""
TABLE_BITS = 15
"""Size of the hash table of letter pairs, and of that of letter triples, as a power of two."""
WRONG_SCRIPT = 50.0
SWITCH = 12.0
"""What changing the language costs, in units of log probability."""
BLOCK = 1 << 20
"""Characters looked at together; a word across the border of two blocks counts as two."""
SLICE = 2 << 20
"""Characters of texts labelled together, about."""
SCRIPTS = ("LATIN", "CYRILLIC", "GREEK", "ARABIC", "HEBREW", "DEVANAGARI", "BENGALI", "THAI",
           "HANGUL", "HIRAGANA", "KATAKANA", "CJK", "ARMENIAN", "GEORGIAN", "ETHIOPIC", "TAMIL")


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point, its lower case (0 unless it is a letter or mark) and its script's number."""
    lower = np.zeros(0x110000, np.uint32)
    script = np.zeros(0x110000, np.uint8)
    number = {name: k for k, name in enumerate(SCRIPTS, 1)}
    for code in [*range(0x3400), *range(0xA000, 0xAC00), *range(0xD7A4, 0x20000)]:
        char = chr(code)
        if char.isalpha() or unicodedata.category(char) in ("Mn", "Mc"):
            small = char.lower()
            lower[code] = ord(small) if len(small) == 1 else code
            script[code] = number.get(unicodedata.name(char, "").split(" ")[0], 0)
    for start, end, name in ((0x3400, 0xA000, "CJK"), (0xAC00, 0xD7A4, "HANGUL"), (0x20000, 0x33480, "CJK")):
        lower[start:end] = np.arange(start, end)
        script[start:end] = number[name]
    return lower, script


@dataclass
class Words:
    """Runs of letters: start, end (in code points) and script; and hashed letter sequences.

    sequences has the letter pairs and the letter triples that begin at each
    position, with a blank on either side of a word; touching says which of
    them belong to a word.
    """

    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    sequences: list[np.ndarray]
    touching: list[np.ndarray]


def split_words(text: str) -> Words:
    lower, scripts = _characters()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.zeros(len(codes) + 3, np.uint32)
    low[1:-2] = lower[codes]
    letter = low != 0
    turns = np.flatnonzero(np.diff(letter.view(np.int8)))
    start, end = turns[::2], turns[1::2]
    pairs = (low[:-1] * np.uint32(0x9E3779B1)) ^ (low[1:] * np.uint32(0x85EBCA6B))
    triples = (pairs[:-1] * np.uint32(0xC2B2AE35)) ^ (low[2:] * np.uint32(0x27D4EB2F))
    hashed = [((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - TABLE_BITS)
              for x in (pairs, triples)]
    return Words(start, end, scripts[codes[start]], hashed, [letter[:-1] | letter[1:], letter[1:-1]])


@dataclass
class Model:
    """Languages, log odds by letter sequence and language, and the scripts each language uses."""

    languages: list[str]
    weights: list[np.ndarray]
    uses: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word in each language; a language without its script is far behind."""
        out = np.zeros((len(words.start), len(self.languages)), np.float32)
        if not out.size:
            return out
        edges = np.empty(2 * len(words.start), np.int64)
        edges[::2] = words.start
        for sequences, weights, edge in zip(words.sequences, self.weights, (1, 0)):
            edges[1::2] = words.end + edge
            for k in range(len(self.languages)):
                out[:, k] += np.add.reduceat(weights[k][sequences], edges)[::2]
        fits = self.uses[words.script]
        return np.where(fits | ~fits.any(axis=1, keepdims=True), out, out - WRONG_SCRIPT)


def best_labels(scores: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """Viterbi labels of texts laid end to end: stay free of charge, or pay to change.

    All texts advance together, a word at a time, the longest first in line.
    """
    count, labels = scores.shape[1], np.zeros(len(scores), np.int16)
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    alive = int((lengths > 0).sum())
    if not alive:
        return labels
    best = scores[begin[:alive]]
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(count, dtype=np.int16)
    final = np.zeros(len(lengths), np.int16)
    for step in range(1, int(lengths[0]) + 1):
        still = int(np.searchsorted(-lengths, -step, side="left"))
        final[still:alive] = best[still:alive].argmax(axis=1)
        alive = still
        if not alive:
            break
        best = best[:alive]
        top = best.argmax(axis=1)
        change = best[np.arange(alive), top][:, None] - switch
        stay = best >= change
        at = begin[:alive] + step
        came[at] = np.where(stay, own, top[:, None].astype(np.int16))
        best = np.where(stay, best, change) + scores[at]
    label = final
    for step in range(int(lengths[0]) - 1, -1, -1):
        alive = int(np.searchsorted(-lengths, -step, side="left"))
        at = begin[:alive] + step
        labels[at] = label[:alive]
        label[:alive] = came[at, label[:alive]]
    return labels


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from rows (text, lang), about `sample` of each language chosen by a hash of the text.

    Rows without text or language are ignored, as are languages without any letter.
    When nothing is left, the model knows no language.
    """
    expect_long_texts(labelled.sparkSession)
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    nothing = Model([], [], np.zeros((len(SCRIPTS) + 1, 0), bool))
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return nothing
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample / r["count"]))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for at in range(0, len(text), BLOCK):
                    words = split_words(text[at:at + BLOCK])
                    found = [np.bincount(s[t], minlength=1 << TABLE_BITS)
                             for s, t in zip(words.sequences, words.touching)]
                    for part, counts in enumerate([*found, np.bincount(words.script, minlength=len(SCRIPTS) + 1)]):
                        sums[lang, part] = sums.get((lang, part), 0) + counts
        yield pd.DataFrame([(*key, counts) for key, counts in sums.items()], columns=["lang", "part", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.iloc[:1].assign(counts=[np.sum(list(parts["counts"]), axis=0)])

    schema = "lang string, part int, counts array<long>"
    total = chosen.mapInPandas(tally, schema).groupBy("lang", "part").applyInPandas(add, schema).toPandas()
    counts = {(r.lang, r.part): np.asarray(r.counts) for r in total.itertuples()}
    languages = sorted(lang for (lang, part), words in counts.items() if part == 2 and words.any())
    if not languages:
        return nothing
    weights = []
    for part in (0, 1):
        seen = np.array([counts[lang, part] for lang in languages], float) + 0.5
        odds = np.log(seen / seen.sum(axis=1, keepdims=True))
        weights.append((odds - odds.mean(axis=0)).astype(np.float32))
    scripts = np.array([counts[lang, 2] for lang in languages], float)
    uses = scripts > 0.02 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return Model(languages, weights, uses.T)


def letters_column(text: str) -> Column:
    """Whether a text has any letter; false for null."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return found(text)


def language_column(text: str, model: Model, switch: float = SWITCH) -> Column:
    """Struct (lang_pred, score, spans) for a text column.

    lang_pred is the language of most letters and score their share. spans are
    (start, end, lang) in code points, from the first to the last word of each
    run of one language. A text that is null, has no letters or meets a model
    without languages is `und` with score 0 and no spans. Ties go to the language
    that comes first in the alphabet.
    """
    spark = SparkSession.active()
    expect_long_texts(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        # Texts of similar length go together, a bounded number of characters at a time.
        lengths = texts.str.len().fillna(0).sort_values(kind="stable")
        slices = (lengths.cumsum() // SLICE).to_numpy()
        parts = [_label(texts[rows.index], shared.value, switch) for _, rows in lengths.groupby(slices)]
        return pd.concat(parts).reindex(texts.index) if parts else _label(texts, shared.value, switch)

    # Spark would run a deterministic function again for each use of its result.
    return label.asNondeterministic()(text)


def _label(column: pd.Series, model: Model, switch: float) -> pd.DataFrame:
    texts = [text or "" for text in column]
    starts, ends, scores, owners = [], [], [], []
    held, base, joined = [], 0, []

    def flush() -> None:
        """Score the texts gathered so far as one, each after a line feed."""
        words = split_words("\n".join(joined))
        at = np.cumsum([0, *(len(t) + 1 for t in joined)])
        part = np.searchsorted(at, words.start, side="right") - 1
        shift = np.array([offset for _, offset in held]) - at[:-1]
        starts.append(words.start + shift[part])
        ends.append(words.end + shift[part])
        owners.append(np.array([owner for owner, _ in held])[part])
        scores.append(model.word_scores(words))

    for owner, text in enumerate(texts):
        for offset in range(0, max(1, len(text)), BLOCK):
            held.append((owner, offset))
            joined.append(text[offset:offset + BLOCK])
            base += len(joined[-1])
            if base >= BLOCK:
                flush()
                held, base, joined = [], 0, []
    if held:
        flush()
    start, end, owner = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends, owners))
    count = len(model.languages)
    if not count or not len(owner):
        found = [("und", 0.0, [])] * len(texts)
    else:
        lengths = np.bincount(owner, minlength=len(texts))
        labels = best_labels(np.concatenate(scores), lengths, switch)
        letters = np.bincount(owner * count + labels, end - start, len(texts) * count).reshape(-1, count)
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        last = np.append(first[1:], len(owner)) - 1
        spans: list[list] = [[] for _ in texts]
        for doc, a, b, lang in zip(owner[first].tolist(), start[first].tolist(), end[last].tolist(),
                                   labels[first].tolist()):
            spans[doc].append({"start": a, "end": b, "lang": model.languages[lang]})
        total = letters.sum(axis=1)
        # Marks that belong to letters, such as accents, make no language on their own.
        found = [(model.languages[k], float(n / t), s) if t and any(map(str.isalpha, text)) else ("und", 0.0, [])
                 for k, n, t, s, text in zip(letters.argmax(axis=1), letters.max(axis=1), total, spans, texts)]
    return pd.DataFrame(found, columns=["lang_pred", "score", "spans"], index=column.index)
