"""Find personal data, also where it is disguised, and take it out of texts.

Plain e-mail addresses, IP addresses, card and phone numbers are found first. Small transducers then
rewrite disguises: look-alike letters and digits, spelled-out digits and "at"/"dot" spellings. The same
detectors run over the rewritten text, and every new find is mapped back to the source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that does not lead into a match at its start cannot lead into one from its middle.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANY_SIGN = re.compile(r"[0-9@]")

# Cyrillic and Greek letters that look like Latin ones, in the order of the Latin letters below.
LOOKALIKES = dict(zip(
    "асеіјорѕхуονАВСЕНКМОРТХ",
    "aceijopsxyovABCEHKMOPTX", strict=True,
))
FULL_WIDTH = range(0xFF01, 0xFF5F)  # ASCII 0x21 to 0x7E in full width
LOOKALIKE = re.compile(f"[{''.join(LOOKALIKES)}！-～。․‐-―]")
DIGIT_WORDS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "(?:zero|one|two|three|four|five|six|seven|eight|nine)"
SPELLED = re.compile(rf"\b(?:plus[ -]+)?{_DIGIT}(?:[ -]+(?:{_DIGIT}|dot|point)){{3,}}\b", re.I)
BRACKETED_AT = r"\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?"
DOT = r"(?:\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\s(?:dot)\s)"
# A plain sign matters here only where a disguised dot follows in its domain.
AT = re.compile(rf"{BRACKETED_AT}|\sat\s(?=[A-Za-z0-9-]+{DOT})|[@＠](?=[A-Za-z0-9.-]++{DOT}[A-Za-z0-9])", re.I)
HOST = re.compile(rf"[A-Za-z0-9-]+(?:(?:{DOT}|\.)[A-Za-z0-9-]+)+", re.I)
DISGUISED_DOT = re.compile(DOT, re.I)
# Numerals in a row with spelled digits or disguised dots.
_PART = rf"(?:[0-9]++|{_DIGIT}(?![A-Za-z]))"
MIXED = re.compile(rf"(?<![A-Za-z0-9])(?:plus[ -]+)?{_PART}(?:(?:{DOT}|\spoint\s|[ ().-]*+){_PART})+", re.I)
MIXED_DISGUISE = re.compile(rf"(?P<plus>plus[ -]+)|(?P<dot>{DOT}|\spoint\s)|{_DIGIT}(?:[ -]+{_DIGIT})*", re.I)
NAME_BEFORE = re.compile(r"(?:[A-Za-z0-9_%+-]+\stod\s)*[A-Za-z0-9._%+-]+", re.I)  # over reversed text

Span = tuple[int, int, str]
FOUND = pa.struct([
    ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))),
    ("clean_text", pa.string()),
])


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses by their @ sign: one step back over the name and one match of the domain each."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free, "email"
        at = text.find("@", max(at + 1, free))


def detect(text: str) -> list[Span]:
    """Every identifier as (start, end, kind), ordered by start, then kind."""
    found = list(emails(text))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=order)


def order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def spelled_number(words: str) -> str:
    """Digits of a spelled-out number; one that is long enough for a phone but no card gets its plus sign."""
    parts = re.split(r"[ -]+", words.lower())
    number = "".join(DIGIT_WORDS.get(part, "." if part in ("dot", "point") else "+") for part in parts)
    return f"+{number}" if number.isdigit() and 9 <= len(number) <= 15 and not (len(number) > 11 and luhn(number)) else number


def mixed_numbers(text: str) -> Iterator[tuple[int, int, list[tuple[int, int, str]]]]:
    """Rows of numerals (start, end) with the rewrites of the spelled digits and disguised dots among them."""
    for m in MIXED.finditer(text):
        found = list(MIXED_DISGUISE.finditer(m[0])) if any(map(str.isdigit, m[0])) else []
        # Before numerals alone, "plus" is a word of ordinary text.
        spelled = any(not d["plus"] and not d["dot"] for d in found)
        edits = []
        for d in found:
            digits = "".join(DIGIT_WORDS.get(word, "") for word in re.split("[ -]+", d[0].lower()))
            if spelled or not d["plus"]:
                edits.append((m.start() + d.start(), m.start() + d.end(), "+" if d["plus"] else "." if d["dot"] else digits))
        if edits:
            yield m.start(), m.end(), edits


def disguises(text: str) -> list[tuple[int, int, str]]:
    """Rewrites (start, end, plain characters) that undo the disguises, ordered and without overlaps."""
    edits = []
    for m in LOOKALIKE.finditer(text) if not text.isascii() else ():
        code = ord(m[0])
        edits.append((m.start(), m.end(), chr(code - 0xFEE0) if code in FULL_WIDTH else LOOKALIKES.get(m[0], "." if code in (0x3002, 0x2024) else "-")))
    mixed = list(mixed_numbers(text))
    edits += [edit for _, _, inner in mixed for edit in inner]
    starts = [start for start, _, _ in mixed]
    for m in SPELLED.finditer(text):
        before = bisect_right(starts, m.end() - 1) - 1
        if before < 0 or mixed[before][1] <= m.start():
            edits.append((m.start(), m.end(), spelled_number(m[0])))
    backwards = ""
    for m in AT.finditer(text):
        host = HOST.match(text, m.end())
        backwards = backwards or text[::-1]
        name = NAME_BEFORE.match(backwards, len(text) - m.start()) if host else None
        if name:
            first = len(text) - name.end()
            edits += [(first + d.start(), first + d.end(), ".") for d in DISGUISED_DOT.finditer(text[first : m.start()])]
            edits.append((m.start(), m.end(), "@"))
            edits += [(m.end() + d.start(), m.end() + d.end(), ".") for d in DISGUISED_DOT.finditer(host[0])]
    kept: list[tuple[int, int, str]] = []
    for edit in sorted(edits):
        if not kept or edit[0] >= kept[-1][1]:
            kept.append(edit)
    return kept


def uncover(text: str) -> list[Span]:
    """Identifiers that only appear once disguises are undone, as spans of the source text."""
    edits = disguises(text)
    if not edits:
        return []
    plain, starts, sources, at, size = [], [], [], 0, 0
    for start, end, new in edits:
        for piece, lo, hi in ((text[at:start], at, None), (new, start, end)):
            if piece:
                plain.append(piece)
                starts.append(size)
                sources.append((lo, hi))
                size += len(piece)
        at = end
    plain.append(text[at:])
    starts.append(size)
    sources.append((at, None))
    found = []
    for start, end, kind in detect("".join(plain)):
        a, b = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        if any(hi is not None for _, hi in sources[a : b + 1]):
            (lo, edited), (last, closed) = sources[a], sources[b]
            found.append((lo if edited else lo + start - starts[a], closed or last + end - starts[b], kind))
    return found


def examine(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and disguised ones that reach beyond any plain one of their kind."""
    plain = detect(text) if ANY_SIGN.search(text) else []
    hidden = [x for x in uncover(text) if not any(x[2] == p[2] and p[0] <= x[0] and x[1] <= p[1] for p in plain)]
    return plain, hidden


def redact(text: str, spans: list[Span]) -> str:
    """Put a placeholder such as [EMAIL] for each stretch of overlapping spans, named for its first one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return ``row`` (the input's columns) and ``personal``: its spans and the text without them.

    Spans count code points, end exclusive, ordered by start, then kind (email, ip, card, phone). A NULL or
    empty text has no spans and stays as it is. Repeated rows each get their own result.
    """
    rows = docs.select(F.struct("*").alias("row"))
    shape = rows.schema.simpleString()[len("struct<") : -1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(0).field(text) if batch.num_rows else ():
                source = value.as_py() or ""
                plain, hidden = examine(source)
                spans = sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden], key=order)
                found.append({
                    "spans": [{"kind": k, "start": a, "end": b, "disguised": d} for a, b, k, d in spans],
                    "clean_text": redact(source, [s[:3] for s in spans]) if spans else None,
                })
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, FOUND)], ["row", "personal"])

    spans = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    found = rows.mapInArrow(run, f"{shape}, personal: struct<spans: {spans}, clean_text: string>")
    cleaned = F.coalesce("personal.clean_text", F.col("row").getField(text))
    return found.withColumn("personal", F.col("personal").withField("clean_text", cleaned))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, counts of plain identifiers by kind, a digest of them, and all spans."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    plain = F.filter("personal.spans", lambda s: ~s["disguised"])
    counts = [_count(plain, kind).alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs).select(
        "row.doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("personal.spans")).alias("spans")
    )
