"""Secrets in texts: known formats, and strings that compression finds novel.

Known formats are found by pattern. Beyond them, the body of a private key, the
password in an address, and a string that stands near a word such as ``key`` or
``auth`` are candidates. Each is compressed after the text around it, with a
dictionary of common identifiers: names and prose then cost few further bytes,
while keys stay as long as they are, and are reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from sparkfold.llm.batches import extend
from sparkfold.sources.tables import read_table

ASSIGNED = (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
            r"([A-Za-z0-9+/_.=-]+)")
#: Kind, pattern, its group that must be long enough, and how long, in order of report.
FORMATS = (
    ("assign", re.compile(f"(?i:{ASSIGNED[0]}){ASSIGNED[1]}", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Linear-time patterns that a text must match before the ones above are tried.
HINTS = (f"(?i){ASSIGNED[0]}[A-Za-z0-9+/_.=-]", "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}")
SENSITIVE = r"(?:key|auth|bearer|credential|private|pwd|pass|secret|token|signature)[a-z0-9_]{0,12}"
#: What may stand between a sensitive name and its value: signs, and a type or up to two words.
SIGNS = r"(?:\\[nrt]|[^A-Za-z0-9]){1,6}?"
BETWEEN = SIGNS + r"(?:[A-Za-z]{1,12}" + SIGNS + "){0,2}?"
LINE_END = r"(?:\s|\\[rn])*+"
#: Strings to measure, each with the value as group 1. Whole key blocks come first.
CANDIDATES = (
    re.compile(r"PRIVATE KEY(?: BLOCK)?-----(?:" + LINE_END + r"[A-Za-z-]++: [^\n\\]*+)*+" + LINE_END
               + r"((?:" + LINE_END + r"[A-Za-z0-9+/]{24,}+={0,2}+)++"
               + r"(?:" + LINE_END + r"=?[A-Za-z0-9+/]{1,23}+={0,2}+(?=" + LINE_END + r"(?:=|-----END)))*+)", re.ASCII),
    re.compile(r"://[^\s:/@]*+:([^\s:/@]{8,}+)@"),
    re.compile(f"(?i:{SENSITIVE}){BETWEEN}"
               r"([A-Za-z0-9+/_-]{16,}={0,2}(?:\.[A-Za-z0-9+/_-]{10,}={0,2})*)", re.ASCII),
)
CANDIDATE_HINT = f"(?i){SENSITIVE}{BETWEEN}[A-Za-z0-9+/_-]{{16}}|PRIVATE KEY[ A-Z]*-----|://[^\\s:/@]*:[^\\s:/@]{{8}}"
#: Names that code often holds next to sensitive words.
IDENTIFIERS = b"""access_token refresh_token api_key secret_key private_key public_key client_secret
client_id username password authorization bearer credentials signature session_id environment
configuration settings default example placeholder your_key_here changeme undefined function
return import export const string value request response header content application"""
CONTEXT_CHARS = 200
#: Further compressed bytes per byte of a candidate from which it is reported.
LEAST_NOVELTY = 0.75


def novelty(text: str, start: int, end: int, encoder: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, per byte.

    Further copies of it there are blanked, since each would make the others cheap.
    """
    copy = text[start:end].rstrip("=")
    blank, reach = " " * len(copy), CONTEXT_CHARS + len(copy)
    before = text[max(0, start - reach):start].replace(copy, blank)[-CONTEXT_CHARS:]
    after = text[end:end + reach].replace(copy, blank)[:CONTEXT_CHARS]
    around = f"{before}\n{after}".encode()
    own = text[start:end].encode()
    return (len(encoder.compress(around + own)) - len(encoder.compress(around))) / len(own)


def outside(spans: list[tuple[int, int, int]], found: Iterator[re.Match]) -> Iterator[re.Match]:
    """The matches whose group 1 lies in none of the ``spans`` (start, kind, end)."""
    spans = sorted(spans)
    starts = [start for start, *_ in spans]
    reach = [0, *accumulate((end for *_, end in spans), max)]
    return (match for match in found if reach[bisect_right(starts, match.start(1))] < match.end(1))


def find_secrets(text: str, tried: tuple[bool, ...], encoder) -> list[tuple[int, int, int]]:
    """(start, place of the kind, end) of every span, ``novel`` after the known formats."""
    spans = [(found.start(), place, found.end())
             for place, (_, pattern, group, least) in enumerate(FORMATS) if tried[place]
             for found in pattern.finditer(text) if len(found[group]) >= least]
    if tried[-1]:
        for pattern in CANDIDATES:
            spans += [(found.start(1), len(FORMATS), found.end(1)) for found in outside(spans, pattern.finditer(text))
                      if re.search("[0-9]", found[1]) and re.search("[A-Za-z]", found[1])
                      and novelty(text, *found.span(1), encoder) >= LEAST_NOVELTY]
    return sorted(spans)


def mark_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists kind:start:end by start, in code points, the end exclusive;
    ``base_sha256`` is the digest of those of known formats. Null counts as empty.
    """
    kinds = [*(kind for kind, *_ in FORMATS), "novel"]
    nothing = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    ready: dict = {}

    def scan(batch: pa.RecordBatch) -> list:
        if not ready:
            names = zstandard.ZstdCompressionDict(IDENTIFIERS, zstandard.DICT_TYPE_RAWCONTENT)
            ready["encoder"] = zstandard.ZstdCompressor(level=9, dict_data=names)
        texts = batch.column("text")
        tried = [pc.fill_null(pc.match_substring_regex(texts, hint), False).to_pylist()
                 for hint in (*HINTS, CANDIDATE_HINT)]
        rows = []
        for i, hints in enumerate(zip(*tried, strict=True)):
            if not any(hints):
                rows.append(nothing)
                continue
            spans = find_secrets(texts[i].as_py(), hints, ready["encoder"])
            counts = [sum(place == k for _, place, _ in spans) for k in range(len(FORMATS))]
            named = [(place, f"{kinds[place]}:{start}:{end}") for start, place, end in spans]
            base = ",".join(name for place, name in named if place < len(FORMATS))
            rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(),
                         ",".join(name for _, name in named)))
        return [list(column) for column in zip(*rows, strict=True)] if rows else [[]] * 5

    return extend(docs, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
                        "spans string", scan)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    return mark_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
