"""Secrets in texts, also where they are wrapped in layers of encoding.

A worklist starts with the text itself. Every layer is scanned for secrets and for runs that are
URL-escaped, Unicode-escaped, base64-encoded or compressed; each run that decodes to text joins
the worklist as a new layer, until none is left. A layer seen before at the same place is not
scanned again, so runs that decode to themselves end. Spans found in a layer are mapped back to the original text.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from chatterlake.llm.spans import count_kind, listed, listed_sha256

KINDS = ("assign", "access", "hex")
#: Letters match in either case in the names only, and only ASCII letters do.
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
NAMES = re.compile(r"passw(?:or)?d|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

URL_RUN = re.compile(r"[^\s%]*(?:%[0-9A-Fa-f]{2}[^\s%]*)+")
UNICODE_RUN = re.compile(r"[^\s\\]*(?:\\u[0-9A-Fa-f]{4}[^\s\\]*)+")
#: Characters of the shortest base64 run that is decoded.
SHORTEST = 16
BASE64_RUN = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Lines may be indented or quoted.
WRAPPED_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[\x20\t>]*+[A-Za-z0-9+/_-]++)++={0,2}")
SEPARATOR = re.compile(r"[/_-]")
#: UTF-8 without control characters other than white space.
READABLE = re.compile(
    rb"(?:[\t-\r\x1c-\x7e]|\xc2[\xa0-\xbf]|[\xc3-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]"
    rb"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2})++")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}")
#: Compressed layers may unfold to this many bytes; larger ones are reported as a span "packed".
MAX_UNPACKED = 16_000_000


class Layer(NamedTuple):
    """A text and, for each of its characters, where it starts and ends in the original."""

    text: str
    starts: list[int] | range
    ends: list[int] | range


def scan(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in ``text``, by start, then kind."""
    found = []
    if NAMES.search(text.lower()):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def unescape(run: str) -> tuple[str, list[int], list[int]]:
    """``run`` with its escapes replaced, and each character's place in the run."""
    text, starts, ends, at = [], [], [], 0

    def add(part: str, a: int, b: int, own: bool) -> None:
        text.append(part)
        starts.extend([a] * len(part) if own else range(a, b))
        ends.extend([b] * len(part) if own else range(a + 1, b + 1))

    for m in ESCAPES.finditer(run):
        add(run[at:m.start()], at, m.start(), False)
        if m[0][0] == "%":
            place = m.start()
            for c in bytes.fromhex(m[0].replace("%", "")).decode(errors="replace"):
                width = 3 * len(c.encode()) if c != "�" else 3
                add(c, place, min(place + width, m.end()), True)
                place += width
        else:
            add(chr(int(m[0][2:], 16)), *m.span(), True)
        at = m.end()
    add(run[at:], at, len(run), False)
    return "".join(text), starts, ends


def base64_runs(text: str) -> Iterator[tuple[str, list[int] | range, list[int]]]:
    """Base64 runs of ``text``, the places of their characters, and where in them lines begin.

    Each run is given by itself, and runs that go on over line breaks also as one.
    """
    for m in BASE64_RUN.finditer(text):
        yield m[0], range(*m.span()), []
    for m in WRAPPED_RUN.finditer(text):
        places, breaks = [], []
        for line in BASE64_LINE.finditer(text, *m.span()):
            breaks.append(len(places))
            places += range(*line.span())
        if len(places) >= SHORTEST:
            yield "".join(BASE64_LINE.findall(m[0])), places, breaks[1:]


def unpacked(data: bytes) -> tuple[bytes, int, bool] | None:
    """What the compressed ``data`` holds, how much of ``data`` that took, and whether more is left to unpack."""
    if data[:3] != b"\x1f\x8b\x08" and (data[:1] != b"x" or int.from_bytes(data[:2], "big") % 31):
        return None
    unpack = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        out = unpack.decompress(data, MAX_UNPACKED)
    except zlib.error:
        return None
    return out, len(data) - len(unpack.unused_data), bool(unpack.unconsumed_tail)


def decoded_parts(run: str, breaks: list[int]) -> Iterator[tuple[int, int, str | None]]:
    """(start, end, text) of the parts of a base64 run that decode to text; None where too much unfolds.

    "/", "_" and "-" are digits of base64, but also stand between names, so a part may begin after
    and end before each of them, and at the ``breaks`` between lines. Parts that begin whole
    groups of four characters apart decode alike, so the run is decoded four times at most.
    """
    digits = run.rstrip("=").replace("-", "+").replace("_", "/")
    marks = [m.start() for m in SEPARATOR.finditer(run)]
    starts, ends = sorted({0, *breaks, *(m + 1 for m in marks)}), sorted({len(digits), *breaks, *marks})
    for phase in range(4):
        alike = [s for s in starts if s % 4 == phase and s + SHORTEST <= len(digits)]
        if not alike:
            continue
        first, known = alike[0], 0
        padding = -(len(digits) - first) % 4
        data = base64.b64decode(digits[first:] + "A" * padding)[:(len(digits) - first) * 3 // 4]
        for start in alike:
            at = (start - first) // 4 * 3
            if data[at] in (0x1F, 0x78) and (inner := unpacked(data[at:])):
                out, size, more = inner
                text = None if more else readable(out)
                if more or text:
                    end = min(start + -(-size * 4 // 3), len(digits))
                    yield start, len(run) if end == len(digits) else end, text
                    known = max(known, at + size)
            # Within a stretch of text, later starts give only parts of what the first one gave.
            if at < known or not (stretch := READABLE.match(data, at)):
                continue
            known = stretch.end()
            for i in range(bisect_right(ends, start + (known - at + 1) * 4 // 3) - 1, -1, -1):
                length, size = ends[i] - start, (ends[i] - start) * 3 // 4
                if length < SHORTEST:
                    break
                if length % 4 != 1 and (at + size == known or at + size < known and data[at + size] >> 6 != 2):
                    yield start, len(run) if ends[i] == len(digits) else ends[i], data[at:at + size].decode()
                    break


def readable(data: bytes) -> str | None:
    """``data`` as text if it is UTF-8 without control characters."""
    return data.decode() if READABLE.fullmatch(data) else None


def unwrapped(layer: Layer) -> Iterator[Layer | tuple[str, int, int]]:
    """The layers encoded in ``layer``, and the spans of those too large to unpack."""
    text = layer.text
    for mark, pattern in (("%", URL_RUN), ("\\u", UNICODE_RUN)):
        for m in pattern.finditer(text) if mark in text else ():
            inner, starts, ends = unescape(m[0])
            yield Layer(inner, [layer.starts[m.start() + i] for i in starts], [layer.ends[m.start() + i - 1] for i in ends])
    for run, places, breaks in base64_runs(text):
        for start, end, inner in decoded_parts(run, breaks):
            a, b = layer.starts[places[start]], layer.ends[places[end - 1]]
            yield ("packed", a, b) if inner is None else Layer(inner, [a] * len(inner), [b] * len(inner))


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The secrets that stand openly in ``text``, and those plus the ones in its decoded layers."""
    text = text or ""
    base = scan(text)
    found = set(base)
    work, seen = [Layer(text, range(len(text)), range(1, len(text) + 1))], {(text, 0, len(text))}
    while work:
        layer = work.pop()
        if layer.text is not text:
            found.update((kind, layer.starts[a], layer.ends[b - 1]) for kind, a, b in scan(layer.text))
        for inner in unwrapped(layer):
            if not isinstance(inner, Layer):
                found.add(inner)
            elif (place := (inner.text, inner.starts[0], inner.ends[-1])) not in seen:
                work.append(inner)
                seen.add(place)
    return base, sorted(found, key=lambda s: (s[1], (*KINDS, "packed").index(s[0]), s[2]))


def with_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row: structs of kind, start and end, sorted by start, then kind.

    ``base`` has the secrets that stand openly in the text, ``spans`` also those found in decoded
    layers, at the place of their encoded form; wrapped lines are searched each and as one, so
    spans may overlap. Positions count code points; ends are exclusive.
    A null text counts as empty; repeated rows are searched each; columns besides doc_id and
    text are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda found: [dict(zip(("kind", "start", "end"), s)) for s in found]
        for batch in batches:
            both = [find_secrets(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([as_rows(b[i]) for b in both], spans) for i in (0, 1))], ["doc_id", "base", "spans"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    one = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, base {one}, spans {one}")


def secret_spans(spark, root: str) -> DataFrame:
    """Where the documents under ``root`` hold secrets, openly or encoded."""
    return with_secrets(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", *[count_kind("base", k).alias(f"n_{k}") for k in KINDS],
        listed_sha256("base").alias("base_sha256"), listed("spans").alias("spans"))
