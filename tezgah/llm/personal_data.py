"""Personal data in texts: fixed patterns, and a tagger for other notations of the same kinds.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers as they are usually written. A character tagger learns from those
spans, most of them rewritten in other notations, and finds more, such as a name
and a host with "at" and "dot" between them. What it proposes must still be possible: a card
number has a valid check digit, for example. It reads every character, in
overlapping windows. Each character's scores come from the window in which it
lies further from the edge, and one path of tags is chosen for the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tezgah.llm.notations import plain_number, rewritten
from tezgah.llm.storage import expect_long_texts
from tezgah.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW = 320
EDGE = 16
"""Characters at either end of a window that a neighbouring window reads with more around them."""
STRIDE = WINDOW - 2 * EDGE
PART = 900 * STRIDE
"""Characters whose scores are in memory at a time; a longer text is read in parts that overlap, by the same windows."""
SAMPLE = 500
"""Windows of each kind, with other numbers and with none, that the tagger learns from."""
SHOWN = 80
"""Characters of each of those windows; what it learns there holds in longer ones."""
VARIANTS = 4
"""Times that each of those windows is shown, once as it is and then rewritten."""

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9][0-9 ().,:/-]{4,}[0-9]")
_SPELLED = re.compile(r"[a-z0-9._%+-]+(?: ?(?:@|[(\[](?:at|@)[)\]]) ?[a-z0-9-]+(?:(?:\.| ?[(\[](?:dot|\.)[)\]] ?| dot | \. )[a-z0-9-]+)+"
                      r"| at [a-z0-9-]+(?:(?: ?[(\[]dot[)\]] ?| dot )[a-z0-9-]+)+)", re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]")
_GROUPS = re.compile(r"(?:\+|\()?[0-9]+(?:(?: - |  | dot | \. |\) ?|[(\[]\.[)\]]|[-._/, ])\(?[0-9]+)+", re.IGNORECASE)
_OWN = " \n@.+-()[]_%,:;/='\"#*atdo"
_SYMBOL = np.full(128, 4, np.uint8)
for _first, _last, _symbol in (("0", "9", 1), ("a", "z", 2), ("A", "Z", 3)):
    _SYMBOL[ord(_first):ord(_last) + 1] = _symbol
_SYMBOL[[ord(c) for c in _OWN]] = np.arange(5, 5 + len(_OWN))

Span = tuple[str, int, int]


def _check_digit(digits: str) -> bool:
    """Whether the last digit of a payment card number fits the others."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _possible(kind: str, found: str) -> bool:
    digits = "".join(_DIGITS.findall(found))
    if kind == "ip":
        parts = re.findall(r"[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _check_digit(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, without trying an unbroken run at each of its characters."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points by fixed patterns, by kind and then from left to right."""
    spans = list(_emails(text))
    if _DIGITS.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if _possible(kind, m.group())]
    return spans


def _symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, _SYMBOL[np.minimum(codes, 127)], 2)


def _examples(text: str) -> Iterator[tuple[str, str]]:
    """(window, kind) around each span and other number of a text, and at one more place."""
    spans = pattern_spans(text)
    spans += [("number", *m.span()) for m in _NUMBER.finditer(text)
              if all(m.end() <= a or m.start() >= b for _, a, b in spans)]
    for kind, start, end in [*spans, ("none", len(text) // 2, len(text) // 2)]:
        shift = zlib.crc32(text[start:end + 20].encode("utf-8", "surrogatepass")) % (SHOWN // 2)
        yield text[max(0, start - shift):][:SHOWN], kind


def _labelled(part: str, rng: np.random.Generator, change: bool) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and tags of a window, with its spans rewritten if asked, and at times a plain number added."""
    spans = [s for s in pattern_spans(part) if s[0] != "card"]
    spans += [("card", *m.span()) for m in _CARD.finditer(part) if 16 <= len(_DIGITS.findall(m.group())) <= 19]
    symbols, tags, done = [], [], 0

    def add(piece: str, tag: int = 0) -> None:
        symbols.append(_symbols(piece))
        tags.append(np.full(len(piece), tag))
        if tag:
            tags[-1][:1] -= 1

    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            add(part[done:start])
            add(rewritten(kind, part[start:end], rng) if change else part[start:end], 2 * KINDS.index(kind) + 2)
            done = end
    gap = part.find(" ", done)
    if change and gap >= 0:
        add(f"{part[done:gap]} {plain_number(rng)}")
        done = gap
    add(part[done:] + "\0" * SHOWN)
    return np.concatenate(symbols)[:SHOWN], np.concatenate(tags)[:SHOWN]


def learn_personal_data(docs: DataFrame, sample: int = SAMPLE) -> Tagger | None:
    """Train a tagger on at most `sample` windows of each kind, of other numbers, and of neither, chosen by a hash.

    Card-shaped numbers count as cards here whatever their check digit, which
    is tested later. Where the patterns find nothing there is no tagger.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least: dict[str, dict[str, int]] = {}
        for batch in batches:
            for text in batch["text"]:
                for part, kind in _examples(text or ""):
                    least.setdefault(kind, {})[part] = zlib.crc32(part.encode("utf-8", "surrogatepass"))
            for kind, parts in least.items():
                least[kind] = dict(sorted(parts.items(), key=lambda p: (p[1], p[0]))[:sample])
        rows = [(part, kind, rank) for kind, parts in least.items() for part, rank in parts.items()]
        yield pd.DataFrame(rows, columns=["part", "kind", "rank"])

    expect_long_texts(docs.sparkSession)
    order = Window.partitionBy("kind").orderBy("rank", "part")
    rows = (docs.select("text").mapInPandas(cut, "part string, kind string, rank long").distinct()
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample).toPandas())
    if not rows["kind"].isin(KINDS).any():
        return None
    rng, parts = np.random.default_rng(3), rows.sort_values(["kind", "place"])["part"]
    shown = [_labelled(part, rng, variant > 0) for variant in range(VARIANTS) for part in parts]
    tagger = Tagger(5 + len(_OWN), 2 * len(KINDS) + 1)
    tagger.fit(*map(np.array, zip(*shown)))
    return tagger


def _tags(parts: list[np.ndarray], tagger: Tagger) -> list[np.ndarray]:
    """The best tags of each array of symbols, the windows of all of them read together."""
    counts = [1 + max(0, -(-(len(p) - WINDOW) // STRIDE)) for p in parts]
    windows = np.concatenate([
        np.lib.stride_tricks.sliding_window_view(np.pad(p, (0, (n - 1) * STRIDE + WINDOW - len(p))), WINDOW)[::STRIDE]
        for p, n in zip(parts, counts)])
    score = np.concatenate([tagger.emissions(windows[i:i + 512].T).transpose(1, 0, 2)
                            for i in range(0, len(windows), 512)])
    first, scores = 0, []
    for part, count in zip(parts, counts):
        own = score[first:first + count]
        middle = own[:, EDGE:-EDGE].reshape(-1, own.shape[2])
        scores.append(np.concatenate([own[0, :EDGE], middle, own[-1, -EDGE:]])[:len(part)])
        first += count
    return tagger.decode(scores)


def _tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text. A span belongs to the part of a long text in which it starts."""
    found: list[list[Span]] = [[] for _ in texts]
    held: list[tuple[int, int, int, np.ndarray]] = []

    def read() -> None:
        for (number, start, low, _), tags in zip(held, _tags([h[3] for h in held], tagger) if held else ()):
            for at in np.flatnonzero(tags % 2 == 1):
                stop = at + 1
                while stop < len(tags) and tags[stop] == tags[at] + 1:
                    stop += 1
                if start <= low + at < start + PART:
                    found[number].append((KINDS[(tags[at] - 1) // 2], low + int(at), low + int(stop)))
        held.clear()

    for number, text in enumerate(texts):
        for start in range(0, len(text), PART):
            low = max(0, start - 2 * STRIDE)
            held.append((number, start, low, _symbols(text[low:start + PART + 2 * STRIDE])))
            if sum(len(h[3]) for h in held) >= PART:
                read()
    read()
    return found


def _accepted(text: str, proposed: list[Span], base: list[Span]) -> list[Span]:
    """Proposals that are possible and touch no pattern's span, with their ends moved to those of the whole notation."""
    kept: list[Span] = []
    for kind, start, end in proposed:
        low = max(0, start - SHOWN)
        for found in (_SPELLED if kind == "email" else _GROUPS).finditer(text[low:end + SHOWN]):
            a, b = low + found.start(), low + found.end()
            whole = not (text[max(0, a - 1):a].isalnum() or text[b:b + 1].isalnum())
            apart = all(b <= x or a >= y for _, x, y in base + kept)
            if a < end and b > start and whole and apart and _possible(kind, found.group()):
                kept.append((kind, a, b))
    return kept


def _found(texts: list[str], tagger: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """The spans of the patterns, and all spans, of each text."""
    base = [pattern_spans(text) for text in texts]
    if tagger is None:
        return base, base
    more = _tagged_spans(texts, tagger)
    return base, [sorted(b + _accepted(t, m, b), key=lambda s: (KINDS.index(s[0]), s[1])) if m else b
                  for t, b, m in zip(texts, base, more)]


def personal_data_column(text: str, tagger: Tagger | None) -> Column:
    """Struct (base, spans) for a text column.

    Both are arrays of (kind, start, end) in code points, by kind and start:
    those of the patterns alone, and all. Null and empty texts have none.
    """
    expect_long_texts(SparkSession.active())
    shared = SparkSession.active().sparkContext.broadcast(tagger)
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({name: [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in column]
                             for name, column in zip(("base", "spans"), _found([t or "" for t in texts], shared.value))})

    # Spark would run a deterministic function again for each use of its result.
    return find.asNondeterministic()(text)


def redacted_column(text: str, tagger: Tagger | None) -> Column:
    """A text column with each span of personal data replaced by its kind in brackets; null stays null."""
    expect_long_texts(SparkSession.active())
    shared = SparkSession.active().sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        filled = [t or "" for t in texts]
        return pd.Series([t if not s else _replaced(t, s)
                          for t, s in zip(texts, _found(filled, shared.value)[1])], dtype=object)

    return redact.asNondeterministic()(text)


def _replaced(text: str, spans: list[Span]) -> str:
    """Spans of different kinds may overlap; those that do become one, named after the first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
