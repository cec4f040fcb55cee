import hashlib
import random
import re

from pyspark.sql import functions as F

from abundance.llm.personal_data import (
    BASE_KINDS,
    KINDS,
    document_personal_data,
    find_spans,
    passes_luhn,
    personal_data,
)


def by_patterns(text):
    """The four base kinds by plain scans of the whole text."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def base(text):
    return [s for s in find_spans(text) if s[1] < len(BASE_KINDS)]


def test_base_kinds_equal_plain_scans():
    some = random.Random(3)  # all of it made up for the test
    parts = ["@", ".", "a", "b1", "+", "4111 1111 1111 1111", "1.2.3.4", "256", "+1 (017) 555-7713", " ", "-", "é",
             "x@y.zz", "0", "79927398713", "999999999999", "(", "\n", "_%", "12", ".5", "4111111111111111"]
    for _ in range(20_000):
        text = "".join(some.choices(parts, k=some.randrange(12)))
        assert base(text) == by_patterns(text), repr(text)


def test_further_kinds():
    # Credentials and numbers below are made up for the test.
    text = 'é token = "04dbebab91ab85687d33" IBAN: DE89 3704 0044 0532 0130 00 and https://me:pw1@host.example/'
    found = {KINDS[k]: text[a:b] for a, k, b in find_spans(text)}
    assert found["secret"] == "04dbebab91ab85687d33"
    assert found["account"] == "DE89 3704 0044 0532 0130 00"
    assert found["login"] == "me:pw1"
    assert find_spans("a token of secret thanks, on account of the password") == []


def test_rows(spark):
    rows = [(1, None), (None, ""), (2, "a@b.c"), (2, "a@b.c"), (3, "1" * 20_000 + "." * 20_000 + "@" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(0))
    got = [(r["key"], [tuple(s) for s in r["spans"]]) for r in personal_data(docs, F.col("doc_id"), "text").collect()]
    assert got == [(1, []), (None, []), (2, [("email", 0, 5)]), (2, [("email", 0, 5)]), (3, [])]


def test_written_spans(spark, tmp_path):
    spark.createDataFrame([(1, "a@b.c 1.2.3.4"), (2, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert rows[1]["spans"] == "email:0:5,ip:6:13" and (rows[1]["n_email"], rows[1]["n_card"]) == (1, 0)
    assert rows[2]["spans"] == "" and rows[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
