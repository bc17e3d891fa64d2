"""Find personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the usual forms.  A character tagger (`char_tagger`) learns from
what they find, also in rewritten forms that they miss, such as
``name[@]example.com`` or a phone number without its plus sign.  It reads texts in
overlapping windows.  The spans of all windows of a text compete, and the best
set that doesn't overlap joins those of the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import tables
from casetally.llm.char_tagger import Tagger, padded, shapes

KINDS = ("email", "ip", "card", "phone")
#: Any of these kinds holds a digit or an at sign.
_SIGN = re.compile("[0-9@]")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Possessive and anchored to the start of a run of digits: long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")

Span = tuple[int, int, int]  # kind, start, end

WINDOW, STEP = 192, 96


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    numbers = [int(d) for d in reversed(digits)]
    return sum(numbers[::2] + [sum(divmod(2 * d, 10)) for d in numbers[1::2]]) % 10 == 0


def _valid(kind: int, text: str) -> bool:
    """Whether the numbers in a span of this kind are possible ones."""
    digits = "".join(_DIGITS.findall(text))
    if kind == 1:
        numbers = re.findall("[0-9]+", text)
        return len(numbers) == 4 and all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in numbers)
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; matches with impossible numbers are left out."""
    if not _SIGN.search(text):
        return []
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _NAME:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((0, start, host.end()))
            end = host.end()
        at = text.find("@", max(at + 1, end))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return found


def _rewritten(kind: int, text: str, rng: np.random.Generator) -> str:
    """Another way to write a span, with other digits; half of the time the usual one."""
    text = _DIGITS.sub(lambda m: str(rng.integers(1 if m.group() != "0" else 0, 10 if kind != 1 else 3)), text)
    way = rng.integers(0, 6)
    if way > 2:
        return text
    if kind == 0:
        return [text.replace("@", "[@]"), text.replace("@", " @ "), "é" + text[1:].replace("e", "é")][way]
    if kind == 1:
        return text.replace(".", ["[.]", " . ", "[.]"][way])
    if kind == 2:
        digits = "".join(_DIGITS.findall(text))
        return "._/"[way].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    local = re.sub(r"^\+[0-9]+[ .-]*", "", text)
    return [local, "0" + re.sub(r"[^0-9]+", "/", local).strip("/"), "00" + text[1:]][way]


def _plausible(kind: int, text: str, before: str, after: str) -> bool:
    """Whether a span that the tagger found can be what it says."""
    if before.isalnum() or after.isalnum() or not _valid(kind, text):
        return False
    if kind == 0:
        name, _, host = text.partition("@")
        return "@" not in host and any(map(str.isalnum, name)) and re.search(r"\w\W*\.\W*\w", host) is not None
    return not any(map(str.isalpha, text))


def _windows(text: str) -> Iterator[int]:
    """Starts of the windows that hold a digit or an at sign; the others hold no personal data."""
    last = max(0, -(-(len(text) - WINDOW) // STEP)) * STEP
    done = -1
    for sign in _SIGN.finditer(text):
        first = max(0, (sign.start() - WINDOW) // STEP + 1) * STEP
        for start in range(max(first, done + STEP if done >= 0 else 0), min(sign.start() // STEP * STEP, last) + 1, STEP):
            yield start
            done = start


def best_apart(spans: list[tuple[int, int, int, float]]) -> list[Span]:
    """The spans (kind, start, end, score) with the highest total score of which none overlap."""
    spans = sorted(set(spans), key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in spans]
    totals, choice = [0.0], []
    for i, (_, start, _, score) in enumerate(spans):
        before = int(np.searchsorted(ends[:i], start, "right"))
        take = totals[before] + score > totals[i]
        totals.append(totals[before] + score if take else totals[i])
        choice.append(before if take else -1)
    chosen, i = [], len(spans)
    while i:
        i -= 1
        if choice[i] >= 0:
            chosen.append(spans[i][:3])
            i = choice[i]
    return sorted(chosen)


@dataclass
class Finder:
    """Patterns and, once there was something to learn from, a tagger."""

    tagger: Tagger | None = None
    batch: int = 256

    def added(self, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
        """What the tagger finds in each text besides the `known` spans."""
        candidates: list[list] = [[] for _ in texts]
        places = ((i, start) for i, text in enumerate(texts) for start in _windows(text)) if self.tagger else iter(())
        while part := [p for _, p in zip(range(self.batch), places)]:
            cut = [texts[i][start : start + WINDOW] for i, start in part]
            for (i, at), spans in zip(part, self.tagger.decode(padded([shapes(c) for c in cut], WINDOW))):
                text = texts[i]
                for start, end, kind, score in spans:
                    start, end = at + start, min(at + end, len(text))
                    # A span that touches the edge of a window may go on; the next window holds it whole.
                    if (start == at > 0) or (end == at + WINDOW < len(text)) or score <= 0:
                        continue
                    if _plausible(kind, text[start:end], text[start - 1 : start] if start else "", text[end : end + 1]):
                        candidates[i].append((kind, start, end, round(score, 3)))
        return [best_apart(_clear_of(own, spans)) if own else [] for own, spans in zip(candidates, known)]


def _clear_of(candidates: list[tuple], known: list[Span]) -> list[tuple]:
    """Those candidates that overlap no known span."""
    if not known:
        return candidates
    bounds = sorted((s, e) for _, s, e in known)
    starts, reach = np.array([s for s, _ in bounds]), np.maximum.accumulate([e for _, e in bounds])
    at = np.searchsorted(starts, [c[2] for c in candidates])  # known spans that start before the candidate ends
    return [c for c, i in zip(candidates, at) if not i or reach[i - 1] <= c[1]]


def fit_finder(
    docs: DataFrame, text_col: str = "text", examples: int = 600, hidden: int = 16, steps: int = 200, seed: int = 13
) -> Finder:
    """Train the tagger on pieces of text around the patterns' spans.

    Pieces are drawn by hash, about `examples` for each kind and as many that
    have digits or at signs but no span.  Only those pieces reach the driver.
    Without any span there is no tagger, and the patterns work alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text in b.column(0).to_pylist():
                spans = pattern_spans(text or "")
                for kind, start, end in spans or [(len(KINDS), m.start(), m.start()) for m in [_SIGN.search(text or "")] if m]:
                    at = max(0, start - 32)
                    rows.append((kind, text[at : max(start + 56, end + 8)]))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.string())], ["kind", "piece"])

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(pieces, "kind int, piece string")
    found = tables.saved(found.withColumn("turn", F.pmod(F.xxhash64("piece"), F.lit(1 << 30)) / (1 << 30)), "personal-data-pieces")
    shares = {r["kind"]: examples / r["count"] for r in found.groupBy("kind").count().collect()}
    if not any(kind < len(KINDS) for kind in shares):
        return Finder()
    drawn = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("kind")]
    sample = sorted(found.where(F.col("turn") < drawn).select("piece", "turn").distinct().orderBy("turn", "piece").limit(2 * examples * len(shares)).collect())
    rng = np.random.default_rng(seed)
    x, tags = zip(*[_example(r["piece"], rng) for _ in range(3) for r in sample])
    length = 96
    tagger = Tagger.new(len(KINDS), hidden, rng)
    tagger.fit(padded([row[:length] for row in x], length), padded([row[:length] for row in tags], length), steps, 48, 0.02, rng)
    return Finder(tagger)


def _example(piece: str, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Shapes and tags of a piece whose spans are written anew."""
    text, tags, at = [], [], 0
    for kind, start, end in sorted(pattern_spans(piece), key=lambda s: (s[1], -s[2])):
        if start < at:
            continue
        span = _rewritten(kind, piece[start:end], rng)
        text += [piece[at:start], span]
        tags += [0] * (start - at) + [2 * kind + 1] + [2 * kind + 2] * (len(span) - 1)
        at = end
    text.append(piece[at:])
    tags += [0] * (len(piece) - at)
    return shapes("".join(text)), np.array(tags, np.int64)


def find_personal_data(docs: DataFrame, finder: Finder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every text: id, `known` (found by patterns) and `added` (by the tagger).

    Both are arrays of (kind, start, end), in characters and with the end
    exclusive, ordered by kind as in `KINDS`, then start.  Added spans overlap
    no others.  Missing and empty texts have none; every row gets its own
    result, also those with a repeated or missing id.  Further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(finder)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    as_rows = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t or "" for t in b.column(1).to_pylist()]
            known = [pattern_spans(t) for t in texts]
            added = shared.value.added(texts, known)
            columns = [b.column(0), pa.array(map(as_rows, known), span), pa.array(map(as_rows, added), span)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "known", "added"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    spans = "array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(find, tables.extended(rows.select(id_col), f"known {spans}, added {spans}"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a fingerprint and the places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, fit_finder(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("turn"), s["start"], s["end"], s["kind"])
    everything = F.array_sort(F.transform(F.concat("known", "added"), place))
    of_kind = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(everything).alias("spans"))
