"""Personal data in texts: mail and network addresses, card and phone numbers.

Rules find the usual forms.  A character tagger learns from labelled spans how
such data look and where they stand, and adds spans that no rule accepts.  All
kinds hold a digit or an at sign, so the tagger reads the stretches of text
around these; a span without either would not be accepted anyway.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.tagger import WINDOW, Tagger, codes_of
from delaycast.llm.words import slices, text_bytes

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int>>"

NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
MARGIN = 32
LEAST_DIGITS = 6
NEAR_MARKS = re.compile(rf"[0-9@](?:[^0-9@]{{0,{2 * MARGIN}}}[0-9@])*")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(NOT_LOCAL.split(before)[-1]) if before else 0
        free = at + 1
        if local and (m := DOMAIN.match(text, at + 1)):
            free = m.end()
            yield "email", at - local, m.end()
        at = text.find("@", free)


def rule_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the rules accept, by start and then kind, and number-like spans that fail their check."""
    good, failed = list(_emails(text)) if "@" in text else [], []
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for m in pattern.finditer(text):
            if kind == "ip":
                fine = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
            else:
                digits = NOT_DIGIT.sub("", m[0])
                fine = 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15
            (good if fine else failed).append((kind, m.start(), m.end()))
    return sorted(good, key=lambda s: (s[1], KINDS.index(s[0]))), failed


def _windows(text: str, spans: list[Span], unsure: list[Span]) -> Iterator[tuple[str, list[int]]]:
    """Training windows around digits and at signs, with the tag of each character."""
    tags = np.zeros(len(text) + 1, np.int8)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    doubt = np.zeros(len(text) + 1, bool)
    for _, start, end in unsure:  # long numbers that a rule refused may be personal data all the same
        doubt[start:end] = end - start >= 8 and not tags[start:end].any()
    for m in NEAR_MARKS.finditer(text):
        for start in range(m.start(), m.end(), WINDOW // 2):
            start = max(0, start - start * 31 % (WINDOW // 2) - 8)
            if not doubt[start:start + WINDOW].any():
                yield text[start:start + WINDOW], tags[start:min(start + WINDOW, len(text))].tolist()


def labelled_windows(docs: DataFrame, documents: int = 2000, windows: int = 4000) -> DataFrame:
    """Windows of at most so many documents, drawn by a hash, labelled by the rules: window, tags."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                rows = list(_windows(text, *rule_spans(text)))
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int32()))], ["window", "tags"])

    drawn = docs.where(F.rlike("text", F.lit("[0-9@]"))).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).distinct()
    found = docs.select("doc_id", "text").join(drawn, "doc_id", "left_semi").where("text is not null").select("text").mapInArrow(run, "window string, tags array<int>")
    return found.orderBy(F.xxhash64("window"), "window").limit(windows)


def train_tagger(labelled: DataFrame, steps: int = 400) -> Tagger | None:
    """Fit the tagger on windows of text and their tags; none without any."""
    rows = labelled.collect()
    if not rows:
        return None
    codes, tags = np.full((len(rows), WINDOW), 129), np.zeros((len(rows), WINDOW), np.int64)
    for i, r in enumerate(rows):
        codes[i, :len(r.window)], tags[i, :len(r.tags)] = codes_of(r.window), r.tags
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.train(codes, tags, steps)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger, least_digits: int = LEAST_DIGITS) -> list[list[Span]]:
    """What the tagger finds in whole texts; a span needs an at sign or ``least_digits`` digits."""
    places = [(i, max(0, m.start() - MARGIN), m.end() + MARGIN) for i, text in enumerate(texts) for m in NEAR_MARKS.finditer(text)]
    out: list[list[Span]] = [[] for _ in texts]
    for (i, start, end), tags in zip(places, tagger.tag([codes_of(texts[i][a:b]) for i, a, b in places]), strict=True):
        kinds = (tags + 1) // 2
        edges = np.flatnonzero(np.diff(np.concatenate([[0], kinds, [0]])) | np.concatenate([(tags % 2 == 1), [False]]))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            value = texts[i][start + a:start + b]
            if kinds[a] and ("@" in value or sum(c.isdigit() for c in value) >= least_digits):
                out[i].append((KINDS[kinds[a] - 1], start + a, start + b))
    return out


def personal_data(docs: DataFrame, tagger: Tagger | None, least_digits: int = LEAST_DIGITS) -> DataFrame:
    """Spans of personal data in whole texts: doc_id, ruled, spans.

    ``ruled`` holds what the rules find, ``spans`` that and what the tagger adds
    outside of it, both as (kind, start, end) by start; positions count
    characters and ends are exclusive.  Null and empty texts have no spans.  A span of
    the tagger without an at sign counts from ``least_digits`` digits on, as shorter
    numbers tell nobody apart; 0 leaves the decision to the tagger.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                marks = np.concatenate([[0], np.cumsum((data == 64) | ((data >= 48) & (data <= 57)))])[offsets]
                ruled, spans = [[[] for _ in range(part.num_rows)] for _ in range(2)]
                rows = np.flatnonzero(np.diff(marks))
                texts = part.column("text").take(pa.array(rows)).to_pylist()
                added = tagged_spans(texts, tagger, least_digits) if tagger and texts else [[]] * len(texts)
                for i, text, more in zip(rows, texts, added, strict=True):
                    ruled[i] = rule_spans(text)[0]
                    taken = np.zeros(len(text) + 1, bool)
                    for _, start, end in ruled[i]:
                        taken[start:end] = True
                    more = [s for s in more if not taken[s[1]:s[2]].any()]
                    spans[i] = sorted(ruled[i] + more, key=lambda s: (s[1], KINDS.index(s[0])))
                as_rows = lambda column: pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in column], kind)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), as_rows(ruled), as_rows(spans)], ["doc_id", "ruled", "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, ruled {SPANS}, spans {SPANS}")
