"""Finds personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns with checks find the plain cases.  A skip-chain conditional random field
adds those that only the rest of the document gives away, such as a phone number
that is written without its prefix further down.  Its variables are the spans found
by pattern, which keep their kind, and the other number-like or address-like
strings.  Neighbours in the text share a potential, and so do distant strings with
the same digits or letters, each with the next of its like.  Loopy message passing
spreads the kinds over the document.  All potentials are estimated piece by piece
from what the patterns find in all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.llm.words import text_chunks

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
#: Share of personal data that the patterns are taken to miss.
MISSED = 0.02
#: Strings with fewer digits or letters are not linked to one another.
LEAST_ALIKE = 7
ROUNDS = 30

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9+][0-9\x20().+-]+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"\+?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans (start, kind, end) that pass their checks, and the stretches of text that hold numbers."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if domain and start < at:
            spans.append((start, 0, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    numbers = [m.span() for m in NUMBERS.finditer(text)]
    for a, b in numbers:
        if b - a < 7:
            continue
        for m in IP.finditer(text, a, b):
            if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text, a, b):
            digits = _digits(m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text, a, b):
            if 9 <= len(_digits(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans), numbers


def _variables(text: str, spans: list[Span], numbers: list[tuple[int, int]]) -> list[Span]:
    """The spans and all other number-like strings, which have no kind yet, by start."""
    loose, known, k = [], spans, 0
    for a, b in numbers:
        for m in NUMBER.finditer(text, a, b):
            while k < len(known) and known[k][2] <= m.start():
                k += 1
            if not any(s < m.end() and e > m.start() for s, _, e in known[k:k + 4]):
                loose.append((m.start(), NONE, m.end()))
    return sorted([*spans, *loose])


def _likeness(text: str) -> str:
    """What two writings of the same thing have in common: the letters of an address, the last digits of a number."""
    return text.lower() if "@" in text else _digits(text)[-9:]


def _links(text: str, variables: list[Span]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    chain = [(i, i + 1) for i in range(len(variables) - 1)]
    last: dict[str, int] = {}
    skip = []
    for i, (a, _, b) in enumerate(variables):
        like = _likeness(text[a:b])
        if len(like) >= LEAST_ALIKE or text.count(".", a, b) == 3:
            if like in last:
                skip.append((last[like], i))
            last[like] = i
    return chain, skip


def _shape(text: str) -> str:
    """Up to 20 digits in up to 6 groups, and the marks among them: a bounded number of shapes."""
    if "@" in text:
        return "@"
    groups = re.findall("[0-9]+", text)
    return f"{min(20, sum(map(len, groups)))}/{min(6, len(groups))}{''.join(c for c in '+ ().-' if c in text)}"


@dataclass
class KindField:
    """Log potentials: of the kinds given a string's shape, of neighbours, and of strings alike."""

    shapes: dict[str, np.ndarray]
    unknown: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def added(self, text: str, spans: list[Span], numbers: list[tuple[int, int]]) -> list[Span]:
        """Strings that the field gives a kind although no pattern does."""
        variables = _variables(text, spans, numbers)
        if len(variables) == len(spans):
            return []
        chain, skip = _links(text, variables)
        own = np.stack([np.where(np.arange(NONE + 1) == k, 0.0, -50.0) if k != NONE
                        else self.shapes.get(_shape(text[a:b]), self.unknown) for a, k, b in variables])
        belief = self._spread(own, chain, skip)
        return [(a, int(np.argmax(w)), b) for (a, k, b), w in zip(variables, belief) if k == NONE and np.argmax(w) != NONE]

    def _spread(self, own: np.ndarray, chain: list, skip: list) -> np.ndarray:
        """Log beliefs after loopy message passing, up to a constant for each string."""
        if not chain:
            return own
        edges = np.array([*chain, *skip])
        pair = np.concatenate([np.repeat(self.chain[None], len(chain), 0), np.repeat(self.skip[None], len(skip), 0)])
        source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(edges)) + len(edges), np.arange(len(edges))]
        sent = np.zeros((len(source), NONE + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
            new -= new.max(axis=1, keepdims=True)
            if np.abs(new - sent).max() < 1e-3:
                break
            sent = (sent + new) / 2
        belief = own.copy()
        np.add.at(belief, target, sent)
        return belief


def _ratio(pairs: Counter) -> np.ndarray:
    """Log of how much more often two kinds meet than their shares explain."""
    n = np.full((NONE + 1, NONE + 1), 0.1)
    for (i, j), k in pairs.items():
        n[i, j] += k / 2
        n[j, i] += k / 2
    share = n.sum(axis=1) / n.sum()
    return np.log(n / n.sum()) - np.log(np.outer(share, share))


def _agreement(pairs: Counter) -> np.ndarray:
    """One weight for strings alike that share a kind, and its opposite for those that do not."""
    same = sum(k for (i, j), k in pairs.items() if i == j != NONE)
    unlike = sum(k for (i, j), k in pairs.items() if i != j)
    weight = np.log((same + 0.5) / (unlike + 0.5))
    out = np.full((NONE + 1, NONE + 1), -weight)
    np.fill_diagonal(out, weight)
    return out


def count_kinds(texts: Iterable[str]) -> Counter:
    """How often each shape has each kind (``own``), and each two kinds are neighbours (``chain``) or alike (``skip``)."""
    counts: Counter = Counter()
    for text in texts:
        variables = _variables(text, *pattern_spans(text))
        counts.update(("own", _shape(text[a:b]), k, k) for a, k, b in variables)
        for part, links in zip(("chain", "skip"), _links(text, variables)):
            counts.update((part, "", variables[i][1], variables[j][1]) for i, j in links)
    return counts


def field_from(counts: Counter) -> KindField:
    """Estimates the potentials from the counts of :func:`count_kinds`."""
    shapes: dict[str, np.ndarray] = {}
    pairs = {"chain": Counter(), "skip": Counter()}
    for (part, shape, i, j), k in counts.items():
        if part == "own":
            shapes.setdefault(shape, np.full(NONE + 1, 0.5))[i] += k
        else:
            pairs[part][i, j] += k

    def missed(counts: np.ndarray) -> np.ndarray:
        share = MISSED * counts / counts.sum()
        share[NONE] = 1 - share[:NONE].sum()
        return np.log(share)

    return KindField({s: missed(c) for s, c in shapes.items()}, missed(np.ones(NONE + 1)), _ratio(pairs["chain"]), _agreement(pairs["skip"]))


def fit_field(docs: DataFrame, text: str = "text") -> KindField:
    """The field of all documents; tasks send sums, of which there are no more than shapes and pairs of kinds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column(0)):
                counts += count_kinds(t or "" for t in batch.column(0).slice(first, end - first).to_pylist())
        part, shape, i, j = zip(*counts) if counts else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array(shape, pa.string()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array(counts.values(), pa.int64())], names=["part", "shape", "i", "j", "k"])

    sums = docs.select(F.col(text)).mapInArrow(run, "part string, shape string, i int, j int, k long").groupBy("part", "shape", "i", "j").agg(F.sum("k"))
    return field_from(Counter({tuple(r)[:4]: r[4] for r in sums.collect()}))


def find_personal_data(docs: DataFrame, keep: list[str], *, text: str = "text") -> DataFrame:
    """Adds ``found`` and ``redacted`` to the columns ``keep``.

    ``found`` lists the spans by start: ``kind``, ``start``, ``end`` (code points,
    end exclusive) and ``plain``, true if a pattern found it.  ``redacted`` is the
    text with each span replaced by its kind in angle brackets; spans that overlap
    become one.  A null text has no spans and stays null.  Texts are read whole, however
    long.  Columns in ``keep`` named like a result are replaced; no other name clashes.
    """
    keep = [c for c in keep if c not in ("found", "redacted")]
    field = docs.sparkSession.sparkContext.broadcast(fit_field(docs, text))
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, found, redacted = batch.column(len(keep)), [], []
            for first, end, _, _ in text_chunks(column):
                for t in column.slice(first, end - first).to_pylist():
                    spans, numbers = pattern_spans(t or "")
                    every = sorted([*((s, True) for s in spans), *((s, False) for s in field.value.added(t or "", spans, numbers))])
                    found.append([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for (a, k, b), p in every])
                    redacted.append(_redact(t, [s for s, _ in every]) if every else t)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(found, pa.list_(item)), pa.array(redacted, pa.string())],
                                             names=[*batch.schema.names[:len(keep)], "found", "redacted"])

    source = docs.select(*keep, F.col(text).alias("__text"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    return source.mapInArrow(run, kept + "found array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>, redacted string")


def _redact(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for a, kind, b in spans:
        if a >= at:
            out += text[at:a], f"<{KINDS[kind]}>"
        at = max(at, b)
    return "".join([*out, text[at:]])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of each kind that patterns find, a digest of those spans, and all spans as text."""
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("found", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs, ["doc_id"]).select(
        "doc_id", *map(count, KINDS), F.sha2(shown(plain), 256).alias("base_sha256"), shown(F.col("found")).alias("spans"))
