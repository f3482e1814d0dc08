"""Secret scan: fixed patterns, and character windows of high entropy.

Keys and tokens are random strings. Over any stretch of a random string the
characters of its alphabet are spread evenly, which ordinary words, paths and
counters are not. Each candidate string (a run of key characters) is read once
with a sliding window for each character class it may be drawn from. Adding
the next character and removing the oldest changes two counts, so the
window's Shannon entropy is kept up to date at constant cost per character.

Over a short window ordinary words spread their letters as evenly as keys do,
but most of their letter pairs are the few that languages use often. Windows
made of such pairs count as words, whatever the string around them holds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from affinity.llm.spans import SPAN_TYPE, ordered, uncovered

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

# Well-known harmless strings of high entropy: identifiers in 8-4-4-4-12 form, digests
# that are named as such, alphabets written out, and numbers, dates and names like IMG_2024.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(sha1|sha256|sha384|sha512|md5)[-_=].*",
    r".*(abcdefghijklm|ABCDEFGHIJKLM|0123456789).*",
    r"([A-Za-z]{0,4}|[A-Za-z]{1,12}[-_/])[-_/+=0-9]+",
)

# The 200 commonest letter pairs of English, German, Spanish, French and Italian, about 94% of
# the pairs in their words and 30% of all pairs: a first letter, then those that follow it.
_FOLLOWERS = (
    "abcdfghilmnprstuvz baeilru caehiotu daeioru eacdegilmnqrstuv fafiort gaeikloru haeilortuw "
    "iacdefglmnorstvz jao ke laeilostuy mabeimopu nacdegiostuz obcdfilmnprstuv paeiloru qu "
    "rabcdehiklmnorstu saceiopstu taehiorstuwz uacdefimnrstv vaeio waio yo zau"
)
_SEPARATORS = "+/_-="
_WORD_PAIRS = frozenset(
    pair for group in _FOLLOWERS.split() for b in group[1:] for pair in (group[0] + b, group[0].upper() + b, (group[0] + b).upper())
)
_WORD_SHARE = 0.6


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet secrets are drawn from, its window length and least entropy in bits."""

    name: str
    characters: str
    window: int
    least_bits: float


_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Each least entropy is one that at least 99.5% of the random windows of the alphabet reach.
CLASSES = (
    CharacterClass("hex", _DIGITS + "abcdefABCDEF", 16, 2.5),
    CharacterClass("base32", _LOWER.upper() + "234567", 16, 2.9),
    CharacterClass("lower", _LOWER + _DIGITS, 16, 2.8),
    CharacterClass("base64", _DIGITS + _LOWER + _LOWER.upper() + _SEPARATORS, 16, 3.1),
)


def word_pairs(text: str) -> list[int]:
    """How many pairs of neighbours up to each character are common in words or hold a separator."""
    return list(accumulate((a + b in _WORD_PAIRS or a in _SEPARATORS or b in _SEPARATORS for a, b in pairwise(text)), initial=0))


def dense_stretches(text: str, of: CharacterClass) -> list[tuple[int, int]]:
    """Merged ranges of ``text`` whose windows hold only ``of.characters`` and reach its entropy.

    Windows of words and windows of digits alone do not count.
    """
    width, alphabet = of.window, frozenset(of.characters)
    cost = [0.0] + [c * math.log2(c) for c in range(1, width + 1)]
    counts: dict[str, int] = {}
    total = run = 0  # total: sum of c log2 c over the counts; entropy = log2(width) - total / width
    most = (math.log2(width) - of.least_bits) * width + 1e-9
    pairs = word_pairs(text)
    wordy = _WORD_SHARE * (width - 1)
    found: list[tuple[int, int]] = []
    for i, ch in enumerate(text):
        if ch not in alphabet:
            counts, total, run = {}, 0.0, 0
            continue
        if run == width:
            old = text[i - width]
            c = counts[old]
            total += cost[c - 1] - cost[c]
            counts[old] = c - 1
        else:
            run += 1
        c = counts.get(ch, 0)
        total += cost[c + 1] - cost[c]
        counts[ch] = c + 1
        if run == width and total <= most:
            start = i + 1 - width
            if pairs[i] - pairs[start] >= wordy or text[start : i + 1].isdigit():
                continue
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def base_spans(text: str) -> list[tuple]:
    """Spans of the fixed patterns; each kind is matched from left to right without overlaps."""
    found = [("assign", m.start(), m.end(), True, m[0]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), True, m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end(), True, m[0]) for m in _HEX.finditer(text)]
    return found


def entropy_spans(text: str, classes: tuple[CharacterClass, ...], allowed: re.Pattern) -> list[tuple]:
    """Candidate strings with a stretch of high entropy in some class, less those on the allow-list."""
    found = []
    for m in _CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        if any(dense_stretches(m[0], c) for c in classes):
            found.append(("entropy", m.start(), m.end(), False, m[0]))
    return found


def find_secrets(
    text: Column | str, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED
) -> Column:
    """Spans of likely secrets in each text, as ``SPAN_TYPE``.

    Pattern spans (assign, access, hex) always stay, and may overlap one
    another. Strings found only by their entropy are added as ``entropy``
    when they overlap no pattern span and match no ``allowed`` pattern in
    full. NULL or empty text gives an empty list; texts are read whole.
    """

    @pandas_udf(SPAN_TYPE)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        skip = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
        for batch in texts:
            out = []
            for t in batch:
                base = base_spans(t)
                out.append(ordered(base + uncovered(entropy_spans(t, classes, skip), base), KINDS))
            yield pd.Series(out)

    return scan(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
