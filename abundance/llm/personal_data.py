"""Finding personal data by its anchors.

One pass of an Aho-Corasick automaton over a text finds the anchors: at-signs,
plus signs, digits, URL schemes and identifier cues such as ``token`` or
``IBAN``.  From each anchor a small parser expands to the boundaries of the
address, number or account around it and checks them.

==========  ==================================================================
email       local part and domain around an at-sign
ip          four dotted numbers up to 255
card        12 to 19 digits that pass Luhn's check, with single blanks or hyphens
phone       a plus sign, then 9 to 15 digits with blanks, dots, hyphens, brackets
secret      the value assigned to a token, key or password: letters and digits
account     an IBAN with right check digits, or the number after "account"
login       user name and password in a URL
==========  ==================================================================

Spans count code points and exclude their end.  Within a kind they don't
overlap; a span that fails its check is dropped, and the search goes on after
it.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abundance.llm.tables import read_table, ship

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "account", "login")

SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "api-key", "apikey")
ACCOUNT_CUES = ("account", "acct")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9_+/.-]{12,})""")
ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?\s?[:#]?\s?([0-9](?:[\x20-]?[0-9]){5,19})(?![0-9])")
IBAN = re.compile(r"\s?:?\s?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
LOGIN = re.compile(r"([^\s/@:]+:[^\s/@]+)@")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    singles = {"@": "email", "+": "phone", "://": "login"} | {d: "digit" for d in "0123456789"}
    cues = {c: "secret" for c in SECRET_CUES} | {c: "account" for c in ACCOUNT_CUES} | {"iban": "iban"}
    for anchor, kind in singles.items():
        found.add_word(anchor, kind)
    for cue, kind in cues.items():
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, kind)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _iban_end(text: str, start: int, end: int) -> int:
    """End of the longest valid IBAN that begins at ``start``, or 0."""
    while end - start >= 15:
        code = text[start:end].replace(" ", "")
        if 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return end
        end -= 1
    return 0


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, position of the kind in ``KINDS``, end), in that order."""
    spans: list[tuple[int, int, int]] = []
    ends = dict.fromkeys((*KINDS, "digit"), 0)

    def add(kind: str, start: int, end: int) -> None:
        spans.append((start, KINDS.index(kind), end))

    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at < ends["digit"]:
                continue
            ends["digit"] = DIGITS.match(text, at).end()
            if at >= ends["ip"] and (m := IP.match(text, at)):
                ends["ip"] = m.end()
                if all(len(p) <= 3 and int(p) <= 255 for p in (g.lstrip("0") or "0" for g in m.groups())):
                    add("ip", at, m.end())
            if at >= ends["card"] and (m := CARD.match(text, at)):
                ends["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    add("card", at, m.end())
        elif anchor == "email":
            start = at
            while start > ends["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                ends["email"] = m.end()
                add("email", start, m.end())
        elif anchor == "phone":
            if at >= ends["phone"] and (m := PHONE.match(text, at)):
                ends["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    add("phone", at, m.end())
        elif anchor == "iban":
            m = IBAN.match(text, at + 1)
            if m and m.start(1) >= ends["account"] and (end := _iban_end(text, *m.span(1))):
                ends["account"] = end
                add("account", m.start(1), end)
        else:
            m = {"secret": SECRET, "account": ACCOUNT, "login": LOGIN}[anchor].match(text, at + 1)
            if m and m.start(1) >= ends[anchor]:
                value = m[1]
                if anchor != "secret" or any(map(str.isdigit, value)) and any(map(str.isalpha, value)):
                    ends[anchor] = m.end(1)
                    add(anchor, *m.span(1))
    return sorted(spans)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t)] if t else []
                 for t in map(pa.StringScalar.as_py, batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, SPANS)], ["key", "spans"])


def personal_data(docs: DataFrame, key: Column, text: str) -> DataFrame:
    """``key`` and ``spans`` (kind, start, end; by start, then kind) for every row."""
    ship(docs.sparkSession)
    rows = docs.select(key.alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_find, f"key {kind}, spans array<struct<kind: string, start: int, end: int>>")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of all spans of personal data in each document."""
    found = personal_data(read_table(spark, folder, "documents"), F.col("doc_id"), "text")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(F.col("key").alias("doc_id"), *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
