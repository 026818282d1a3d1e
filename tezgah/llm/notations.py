"""Other ways of writing personal data, and numbers that look like it, as training examples."""

from __future__ import annotations

import re

import numpy as np

AT = (" @ ", "(at)", "[at]", " (at) ", " [at] ", " at ", "(@)")
DOT = (" dot ", "(dot)", "[dot]", " (dot) ", " [dot] ", " . ", "[.]")
BETWEEN = {"ip": ("[.]", " . ", "(.)", ",", "-", " dot "), "card": (".", "/", "_", "  ", " - ", ","),
           "phone": (".", "/", " ", "-", " - ", "_")}
PLAIN = ("{4}-{2}-{2}", "{2}.{2}.{4}", "{2}/{2}/{4}", "{4}-{2}-{2} {2}:{2}:{2}", "{4}-{4}", "{1},{3},{3}.{2}",
         "{3}.{3},{2}", "{9}", "{11}", "{13}", "{6}", "{3}-{1}-{2}-{6}-{1}", "{1}.{2}.{1}", "{2}:{2} - {2}:{2}",
         "{4}/{2}", "{5}-{4}", "{2} {2} {2}", "{1}.{6}", "{3} x {3} x {2}")
"""Dates, times, amounts, order and book numbers, versions and sizes; {n} stands for n digits."""


def _digits(count: int, rng: np.random.Generator) -> str:
    return "".join(map(str, rng.integers(0, 10, count)))


def plain_number(rng: np.random.Generator) -> str:
    """A number that is no personal data."""
    return re.sub(r"\{(\d+)\}", lambda m: _digits(int(m[1]), rng), str(rng.choice(PLAIN)))


def rewritten(kind: str, found: str, rng: np.random.Generator) -> str:
    """The same kind of data in a notation that fixed patterns do not know."""
    if kind == "email":
        name, _, host = found.partition("@")
        at = str(rng.choice(AT))
        dot = " dot " if at == " at " else str(rng.choice(DOT))
        return name + at + (host.replace(".", dot) if at == " at " or rng.random() < 0.6 else host)
    mark = str(rng.choice(BETWEEN[kind]))
    if kind == "ip":
        return mark.join(str(n) for n in rng.integers(1, 256, 4))
    if kind == "card":
        digits = _digits(len(re.findall(r"\d", found)), rng)
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    groups = [_digits(len(g), rng) for g in re.findall(r"\d+", found)]
    if len(groups) < 3:
        digits = "".join(groups)
        groups = [digits[:-7], digits[-7:-4], digits[-4:]]
    way = rng.random()
    if way < 0.3:
        return f"({groups[-3]}){mark if way < 0.1 else ' '}" + mark.join(groups[-2:])
    lead = [] if way < 0.5 else [str(rng.choice(["00", "", "+"])) + groups[0]] if len(groups) > 3 else []
    return mark.join([*lead, *groups[-3:]])
