"""Finding personal data in texts: email and IP addresses, card and phone numbers.

Plain patterns with checks (number ranges, digit counts, the Luhn sum) find
the regular forms. A conditional random field over word shapes, trained from a small
labelled table, adds forms that the patterns miss, such as local phone
numbers or IPv6 addresses. It reads the words around every digit and ``@``, since
no personal data of these kinds does without both; all other text is O by
definition and needs no decoding. What the patterns find always stays.

All patterns take time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.llm.crf import EDGES, ShapeCrf
from alarmscope.llm.personal_data_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,regular:boolean>>"
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin where a run of digits begins.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNS = re.compile(r"[0-9@]")
# Fewest and most digits of a span that the model may add.
DIGITS = {"email": (0, 99), "ip": (1, 39), "card": (12, 19), "phone": (7, 15)}
# Where text without spaces falls into words: after quotes and brackets of records, after a name before its value (not in an
# IPv6 address, whose letters end at f), and between digits and letters or marks of scripts that put no spaces.
WIDE = r"(?:[^\W\d_A-Za-z]|[\u3000-\u303F\uFF00-\uFFEF])"
CUTS = re.compile(
    r"""(?<=["'{}<>|;])(?=[A-Za-z0-9+(])|(?<=[A-Za-z_]=)|(?:(?<=[g-zG-Z_]:)|(?<=[g-zG-Z_][A-Za-z]:)|(?<=[g-zG-Z_][A-Za-z]{2}:))(?=[0-9+(])"""
    rf"|(?<={WIDE})(?=[0-9+(])|(?<=[0-9)])(?={WIDE})")
# Words read on each side of one with a digit or an @.
CONTEXT = 3
# Windows decoded together, and the most words of one; a longer window is decoded alone.
BATCH = 4096
SHORT = 64


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if size else None
        if match:
            yield at - size, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def regular_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all that the patterns find, by start, then kind."""
    if not SIGNS.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _plausible(kind: str, found: str) -> bool:
    """Whether a span that the model proposes passes the checks of its kind."""
    digits = re.sub("[^0-9]", "", found)
    least, most = DIGITS[kind]
    if not least <= len(digits) <= most:
        return False
    if kind == "ip":
        return ":" in found or bool(IP.fullmatch(found)) and all(map(_is_byte, found.split(".")))
    return "@" in found if kind == "email" else kind == "phone" or _luhn(digits)


def _words(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Spans of the words between two places: text between spaces, cut further where it holds several things."""
    for match in re.compile(r"\S+").finditer(text, start, end):
        at = match.start()
        for cut in CUTS.finditer(text, *match.span()):
            if cut.start() > at:
                yield at, cut.start()
                at = cut.start()
        if at < match.end():
            yield at, match.end()


def _windows(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of the words around digits and @, as runs of neighbouring words within a line."""
    for line in re.finditer(r"[^\n]+", text):
        if not SIGNS.search(text, *line.span()):
            continue
        words = [*_words(text, *line.span())]
        run: list[int] = []
        for i, (start, end) in enumerate(words):
            if SIGNS.search(text, start, end):
                near = range(max(i - CONTEXT, run[-1] + 1 if run else 0), min(i + CONTEXT + 1, len(words)))
                if run and near.start > run[-1] + 1:
                    yield [words[j] for j in run]
                    run = []
                run += near
        if run:
            yield [words[j] for j in run]


def _apart(text: str, words: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """The words of a list of numbers, by number: one begins at ( or +, and ends at a comma, a semicolon or a lone mark."""
    number: list[tuple[int, int]] = []
    for start, end in words:
        lone = not any(map(str.isalnum, text[start:end]))
        if number and (lone or text[start] == "+" or text[start] == "(" and text[number[-1][0]] != "+"):
            yield number
            number = []
        if not lone:
            number.append((start, end))
            if text[end - 1] in ",;":
                yield number
                number = []
    if number:
        yield number


def _merged(text: str, words: list[tuple[int, int]], labels) -> Iterator[tuple[str, int, int]]:
    """Neighbouring words of one label as a span, without outer marks, if it passes the checks of its kind.

    If it does not, it may be a list, and each of its numbers that passes is a span.
    """
    def span(kind: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
        piece = text[start:end]
        start += len(piece) - len(piece.lstrip(EDGES.replace("(", "")))
        end -= len(piece) - len(piece.rstrip(EDGES))
        if start < end and _plausible(kind, text[start:end]):
            yield kind, start, end

    i = 0
    while i < len(words):
        j = i + 1
        while j < len(words) and labels[j] == labels[i]:
            j += 1
        if labels[i]:
            kind = KINDS[labels[i] - 1]
            whole = list(span(kind, words[i][0], words[j - 1][1]))
            yield from whole or (s for n in _apart(text, words[i:j]) for s in span(kind, n[0][0], n[-1][1]))
        i = j


def train_model(examples: list[str] = EXAMPLES) -> ShapeCrf:
    """A model from lines in which ``{kind:...}`` marks personal data."""
    sequences, labels = [], []
    for line in examples:
        words, kinds = [], []
        for kind, marked, plain in re.findall(r"\{(\w+):([^}]*)\}\S*|(\S+)", line):
            found = (marked or plain).split()
            words += found
            kinds += [KINDS.index(kind) + 1 if kind else 0] * len(found)
        sequences.append(words)
        labels.append(kinds)
    return ShapeCrf(len(KINDS) + 1).fit(sequences, labels)


def all_spans(texts: list[str], model: ShapeCrf) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, regular) in each text; the model's spans are those that touch no regular one."""
    found = [[(*span, True) for span in regular_spans(t)] for t in texts]
    waiting: list[tuple[int, list[tuple[int, int]]]] = []

    def add(i: int, words: list[tuple[int, int]], labels) -> None:
        for kind, start, end in _merged(texts[i], words, labels):
            if not any(a < end and start < b for _, a, b, regular in found[i] if regular):
                found[i].append((kind, start, end, False))

    def decode() -> None:
        labels = model.decode([[texts[i][a:b] for a, b in words] for i, words in waiting])
        for (i, words), given in zip(waiting, labels):
            add(i, words, given)
        waiting.clear()

    for i, text in enumerate(texts):
        if SIGNS.search(text):
            for words in _windows(text):
                if len(words) > SHORT:
                    add(i, words, model.decode_long([text[a:b] for a, b in words]))
                    continue
                waiting.append((i, words))
                if len(waiting) >= BATCH:
                    decode()
    decode()
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])) for spans in found]


@functools.cache
def _default_model() -> ShapeCrf:
    return train_model()


def find_personal_data(docs: DataFrame, model: ShapeCrf | None = None, text: str = "text",
                       out: str = "personal_data") -> DataFrame:
    """``docs`` with ``out``, the spans (kind, start, end, regular) in code points, by start, then kind.

    ``regular`` tells what the patterns found from what the model added. Null
    and empty texts have no spans.
    """
    model = model or _default_model()

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "regular")
        return pd.Series([[dict(zip(names, span)) for span in spans]
                          for spans in all_spans([t or "" for t in texts], model)], dtype=object)

    return docs.withColumn(out, find(F.col(text)))


def mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with ``[KIND]`` for each span; overlapping spans become one, named for the first."""
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_personal_data(docs: DataFrame, model: ShapeCrf | None = None, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``; null stays null."""
    model = model or _default_model()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        spans = all_spans([t or "" for t in texts], model)
        return pd.Series([t if not s else mask(t, s) for t, s in zip(texts, spans)], dtype=object)

    return docs.withColumn(text, clean(F.col(text)))
