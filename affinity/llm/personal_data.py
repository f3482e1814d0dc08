"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The field scores whole candidate segments instead of single characters: how
many digits a segment holds, how they are grouped, whether a checksum holds,
which word stands before it. A dynamic program over a stretch of text then
picks the best set of non-overlapping segments with their types at once; no
segment is longer than ``MAX_ENTITY`` characters.

No table holds marked spans, so the weights are learned from the texts: spans
of the fixed patterns are examples, and so are the same spans rewritten in the
looser notations people use (``name (at) host dot com``, ``974-555-3436``).
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from affinity.llm.spans import SPAN_TYPE, ordered, uncovered

KINDS = ("email", "ip", "card", "phone")
MAX_ENTITY = 80
MAX_GROUPS = 6  # of digits, parted by blanks, in a number

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser forms: what a segment must look like for the field to consider it.
_WORDED_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,40}\x20?(?:@|[\[(]\x20?at\x20?[\])]|\x20at\x20)\x20?"
    r"[A-Za-z0-9-]{1,30}(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?|\x20dot\x20)[A-Za-z0-9-]{1,30}){1,4}",
    re.IGNORECASE | re.ASCII,
)
_AT = ("@", " at ", "at]", "at ]", "at)", "at )")  # every written-out email holds one, in some letter case
_NUMBER = re.compile(r"(?<![0-9A-Za-z_.+(-])[(+]{0,2}[0-9](?:[\x20().-]{0,3}[0-9]){6,}+")
_CUE = {
    "email": re.compile(r"(?:e-?mail|contact|write to|mailto)\W*\Z", re.IGNORECASE),
    "ip": re.compile(r"(?:ip|host|address|server)\W*\Z", re.IGNORECASE),
    "card": re.compile(r"(?:card|visa|mastercard|credit|pay)\W*\Z", re.IGNORECASE),
    "phone": re.compile(r"(?:phone|tel|call|mobile|fax)\W*\Z", re.IGNORECASE),
}
_PLAIN = re.compile(r"\x20at\x20[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+\Z", re.IGNORECASE)  # as in "look at example.com"
_FEATURES = 17


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The pattern's matches, found from each @ outwards: linear however long the runs are."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            end = m.end()
            yield start, end
            at = text.find("@", end)
        else:
            at = text.find("@", at + 1)


def base_spans(text: str) -> list[tuple]:
    """Spans of the fixed patterns; each kind is matched from left to right without overlaps."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37 and 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return [(k, a, b, True, text[a:b]) for k, a, b in found]


def candidates(text: str) -> list[tuple[int, int]]:
    """Segments (start, end) of at most ``MAX_ENTITY`` characters that could be an entity.

    A number is offered at each way to cut it at blanks into at most
    ``MAX_GROUPS`` groups, so the dynamic program chooses the boundaries.
    """
    found = []
    lower = text.lower()
    if any(at in lower for at in _AT):
        found += [m.span() for m in _WORDED_EMAIL.finditer(text)]
    for m in _NUMBER.finditer(text):
        cuts = [m.start(), *(i for i in range(m.start(), m.end()) if text[i] == " "), m.end()]
        if text[m.end() : m.end() + 1].isalnum():
            cuts.pop()  # the last digits belong to a word, as in "2nd"
        digits = [0, *accumulate("0" <= c <= "9" for c in m[0])]
        for i, a in enumerate(cuts[:-1]):
            a += text[a] == " "
            for b in cuts[i + 1 : i + 1 + MAX_GROUPS]:
                if 7 <= digits[b - m.start()] - digits[a - m.start()] <= 19:
                    found.append((a, b))
    return sorted({s for s in found if s[1] - s[0] <= MAX_ENTITY})


def features(text: str, start: int, end: int) -> np.ndarray:
    """Features of a whole segment, the same for every kind; each kind has weights of its own."""
    span = text[start:end]
    digits = _digits(span)
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    letters = any(c.isalpha() for c in span)
    quad = len(groups) == 4 and not letters and span.count(".") == 3 and all(int(g) <= 255 for g in span.split(".") if g.isdigit())
    before = text[max(0, start - 16) : start]
    n = len(digits)
    return np.array(
        [
            1.0,
            letters and ("@" in span or bool(re.search(r"[\[(]\s?at\s?[\])]", span, re.IGNORECASE))),
            letters and bool(re.search(r"\bat\b", span, re.IGNORECASE)) and bool(re.search(r"\bdot\b", span, re.IGNORECASE)),
            letters,
            quad,
            not letters and 12 <= n <= 19 and passes_luhn(digits),
            not letters and 12 <= n <= 19,
            not letters and 9 <= n <= 13,
            not letters and n < 9,
            groups[-3:] in ([3, 3, 4], [3, 4, 4]) or groups[-4:] == [2, 2, 2, 2],
            span[:1] in ("+", "("),
            len(groups) > 1 and all(g == 4 for g in groups),
            *(bool(_CUE[k].search(before)) for k in ("card", "phone")),
            len(groups) == 1 and not letters,
            letters and bool(_PLAIN.search(span)),
            letters and bool(_CUE["email"].search(before)),
        ],
        dtype=float,
    )


def _stretches(spans: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Candidates that overlap, directly or through others, are decided together."""
    part: list[tuple[int, int]] = []
    reach = -1
    for s in spans:
        if part and s[0] >= reach:
            yield part
            part = []
        part.append(s)
        reach = max(reach, s[1])
    if part:
        yield part


def decode(spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[str, int, int]]:
    """The best set of non-overlapping segments with types; ``scores`` has a row per segment, a column per kind.

    Text outside all chosen segments scores zero.
    """
    order = sorted(range(len(spans)), key=lambda i: spans[i][1])
    ends = [spans[i][1] for i in order]
    best, back = [0.0], []
    for i in order:
        kind = int(scores[i].argmax())
        before = bisect_right(ends, spans[i][0])
        gain = best[min(before, len(best) - 1)] + scores[i, kind]
        take = gain > best[-1]
        back.append((take, i, kind, before))
        best.append(gain if take else best[-1])
    chosen, k = [], len(order)
    while k:
        take, i, kind, before = back[k - 1]
        if take:
            chosen.append((KINDS[kind], *spans[i]))
        k = before if take else k - 1
    return chosen[::-1]


def _marginals(spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each (segment, kind) over all segmentations, by forward and backward sums."""
    n = len(spans)
    order = sorted(range(n), key=lambda i: spans[i][1])
    ends = [spans[i][1] for i in order]
    weight = np.exp(np.clip(scores, -30, 30))
    ahead = [1.0]  # ahead[k]: all segmentations that use the first k segments by end
    befores = []
    for i in order:
        before = bisect_right(ends, spans[i][0])
        befores.append(before)
        ahead.append(ahead[-1] + ahead[before] * weight[i].sum())
    back = [0.0] * n + [1.0]  # back[k]: d ahead[n] / d ahead[k]
    out = np.zeros_like(scores)
    for k in range(n, 0, -1):
        i, before = order[k - 1], befores[k - 1]
        out[i] = ahead[before] * weight[i] * back[k] / ahead[n]
        back[k - 1] += back[k]
        back[before] += back[k] * weight[i].sum()
    return out


def _rewritten(kind: str, value: str, k: int) -> str:
    """The same entity in a looser notation; ``k`` picks one."""
    d = _digits(value)
    if kind == "email":
        user, _, host = value.partition("@")
        at, dot = ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" @ ", "."))[k % 4]
        return user.split(".")[-1] + at + host.replace(".", dot)
    if kind == "phone":
        area, mid, last = d[-10:-7], d[-7:-4], d[-4:]
        return (f"({area}) {mid}-{last}", f"{area}-{mid}-{last}", f"{area}.{mid}.{last}", value)[k % 4]
    if kind == "card" and len(d) == 16:
        return (value, " ".join(d[i : i + 4] for i in range(0, 16, 4)), "-".join(d[i : i + 4] for i in range(0, 16, 4)))[k % 3]
    return value


def learn_weights(texts: list[str], rounds: int = 60, rate: float = 0.5, penalty: float = 1e-3) -> np.ndarray:
    """Weights (features by kinds) that make the examples' segmentations likeliest.

    Examples are the base spans of ``texts``, as found and rewritten, each in
    its own surroundings; numbers that no pattern accepts, and hosts that are only
    spoken of ("look at example.com"), are examples of text that is no entity. Plain gradient ascent on the conditional likelihood.
    """
    cases: dict[tuple, int] = {}
    kept = []

    def add(text: str, true: set[tuple[str, int, int]]) -> None:
        for part in _stretches(candidates(text)):
            x = np.stack([features(text, *s) for s in part])
            y = np.zeros((len(part), len(KINDS)))
            for kind, a, b in true:
                if (a, b) in part:
                    y[part.index((a, b)), KINDS.index(kind)] = 1
            key = (x.tobytes(), y.tobytes(), len(part))
            if key in cases:
                kept[cases[key]][3] += 1
            else:
                cases[key] = len(kept)
                kept.append([part, x, y, 1])

    for text in texts:
        base = base_spans(text)
        for n, (kind, a, b, _, value) in enumerate(base):
            left, right = text[max(0, a - 40) : a], text[b : b + 40]
            for k in {0, 1, 2, 3}:
                new = _rewritten(kind, value, k + n)
                add(f"{left} {new} {right}", {(kind, len(left) + 1, len(left) + 1 + len(new))})
            if kind == "email":
                user, _, host = value.partition("@")
                add(f"{left} email {user} at {host} {right}", {(kind, len(left) + 7, len(left) + 11 + len(user) + len(host))})
                for word in re.findall(r"[A-Za-z]+", left)[-2:]:
                    add(f"{left} {word} at {host} {right}", set())
        for m in _WORDED_EMAIL.finditer(text):
            if not any(s[1] < m.end() and m.start() < s[2] for s in base):
                add(text[max(0, m.start() - 40) : m.end() + 40], set())
        for m in _NUMBER.finditer(text):
            if not any(s[1] < m.end() and m.start() < s[2] for s in base):
                add(text[max(0, m.start() - 40) : m.end() + 40], set())
    weights = np.zeros((_FEATURES, len(KINDS)))
    weights[0] = -3.0  # without examples nothing is an entity
    total = sum(math.sqrt(c) for *_, c in kept) or 1.0
    for _ in range(rounds if kept else 0):
        step = -penalty * weights
        for part, x, y, c in kept:
            step += math.sqrt(c) / total * (x.T @ (y - _marginals(part, x @ weights)))
        weights += rate * 10 * step
    return weights


def model_spans(text: str, weights: np.ndarray) -> list[tuple]:
    """Entities the field finds in a text."""
    found = []
    for part in _stretches(candidates(text)):
        scores = np.stack([features(text, *s) for s in part]) @ weights
        found += [(k, a, b, False, text[a:b]) for k, a, b in decode(part, scores)]
    return found


def fit_field(docs: DataFrame, text: str = "text", sample: int = 400, longest: int = 20_000) -> np.ndarray:
    """Learn the weights from at most ``sample`` texts of up to ``longest`` characters that hold digits or an @.

    The texts are those with the smallest hashes, so reruns agree. With no
    such text the field finds nothing.
    """
    texts = docs.select(F.col(text).alias("t"), F.xxhash64(text).alias("h"))
    texts = texts.where(F.length("t").between(1, longest) & F.col("t").rlike(r"@|[0-9]{3}"))
    # The hashes are ranked first, so that only the chosen texts travel.
    last = texts.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    rows = texts.where(F.col("h") <= last).groupBy("h").agg(F.min("t").alias("t")).orderBy("h").collect() if last is not None else []
    return learn_weights([r.t for r in rows])


def find_personal_data(text: Column | str, weights: np.ndarray) -> Column:
    """Spans of personal data in each text, as ``SPAN_TYPE``.

    Pattern spans always stay, and spans of different kinds may overlap. The
    field's segments are added where they overlap no pattern span. NULL or
    empty text gives an empty list; texts are read whole.
    """

    @pandas_udf(SPAN_TYPE)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = []
            for t in batch:
                base = base_spans(t)
                out.append(ordered(base + uncovered(model_spans(t, weights), base), KINDS))
            yield pd.Series(out)

    return scan(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
