"""Secrets in documents: passwords and tokens that are assigned, access keys, long hexadecimal keys."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.llm.automaton import SEPARATOR, Automaton, Rule
from shiftlens.llm.words import slices

# Kind, expression, group whose length counts, least length.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("github", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
)
# What follows the first line of a private key: header lines, lines of the key, and its last lines if they are there.
GAP = r"(?:\s|\\[nr])+"
KEY_BODY = re.compile(rf"(?:{GAP}[A-Za-z-]+: [^\r\n\\]*)*(?:{GAP}[A-Za-z0-9+/=]{{16,}})*(?:{GAP}[A-Za-z0-9+/]+={{1,2}})?"
                      rf"(?:(?:{GAP}[A-Za-z0-9+/=]+)?{GAP}-----END [A-Z ]*PRIVATE KEY-----)?")
SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))
MASK = "[SECRET]"


def scanner(rules=RULES) -> Automaton:
    return Automaton([Rule(*r) for r in rules])


def spans_of(automaton: Automaton, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
    """``(kind, start, end)`` in code points for each text, by start and then in the rules' order.
    The rule for private keys finds their first line; the span goes on to the key's end."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = bytes([SEPARATOR]).join([*parts, b""])
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    text, origin, done, chars = 0, 0, 0, 0
    for start, end, rule in sorted(automaton.scan(data), key=lambda m: (m[0], m[2])):
        while start > origin + len(parts[text]):
            origin += len(parts[text]) + 1
            text, done, chars = text + 1, origin + len(parts[text]) + 1, 0
            done = origin
        chars += len(data[max(done, origin) : start].decode("utf-8", "surrogatepass"))
        done = start
        kind, stop = automaton.rules[rule].kind, chars + len(data[start:end].decode("utf-8", "surrogatepass"))
        if kind == "private_key":
            stop = KEY_BODY.match(texts[text], stop).end()
        found[text].append((kind, chars, stop))
    return found


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each stretch of overlapping spans replaced by one mark."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_secrets(docs: DataFrame, rules=RULES, text_col: str = "text") -> DataFrame:
    """``row`` (the document as a struct), ``spans`` and ``masked`` (the text
    without its secrets; unchanged if it has none) for every document.

    Each kind's matches are leftmost, as long as possible and don't overlap;
    matches that are too short are dropped but still use up their characters.
    Kinds may overlap. A null text has no spans and stays null."""
    automaton = scanner(rules)
    rows = docs.select(F.struct("*").alias("row"))
    schema = T.StructType([rows.schema["row"]]).add("spans", SPANS).add("masked", "string")
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).field(text_col)
            for at, to in slices(column):
                texts = column.slice(at, to - at).to_pylist()
                spans = spans_of(automaton, texts)
                clean = [masked(t, s) if s else t for t, s in zip(texts, spans)]
                spans = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
                yield pa.record_batch([batch.column(0).slice(at, to - at), pa.array(spans, spans_type),
                                       pa.array(clean, pa.string())], names=["row", "spans", "masked"])

    return rows.mapInArrow(find, schema)


def mask_secrets(docs: DataFrame, rules=RULES, text_col: str = "text") -> DataFrame:
    """The documents with secrets masked in their texts; all rows and columns stay."""
    found = find_secrets(docs, rules, text_col)
    return found.select(F.col("row").withField(text_col, F.col("masked")).alias("row")).select("row.*")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the spans of the first three kinds, and all spans, for every document."""
    found = find_secrets(docs.select("doc_id", "text"))
    base = [r[0] for r in RULES[:3]]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("row.doc_id", *map(count, base),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
