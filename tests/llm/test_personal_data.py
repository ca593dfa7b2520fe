"""Personal data against Python's regular expressions, and planted secrets."""

from __future__ import annotations

import hashlib
import re

from ledgerspark.llm import queries
from ledgerspark.llm.personal_data import find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    spans = [[(k, m.start(), m.end()) for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in PLAIN.items()]
    joined = ",".join(f"{k}:{a}:{b}" for own in spans for k, a, b in own)
    return (*map(len, spans), hashlib.sha256(joined.encode()).hexdigest()), joined


# Made-up addresses, numbers and secrets, near misses, and runs that would trap a backtracking search.
TEXTS = [
    None, "", "a@b.c._x@d.e é a@b @c.d x@y..z", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 7", "+1 (988) 555-2485 +49 30 1234 +12 +1 ( )",
    "👩‍👧 me@home.org 👩 +49 (30) 123456-78", "x" * 30_000, "1 " * 20_000, "7" * 30_000, "a." * 20_000, "+1" + " " * 20_000,
    "me@x.org " * 3_000, "0.0.0.0 " * 2_000,
]


def test_base_spans_of_odd_texts(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate([*TEXTS, TEXTS[2]])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        digests, joined = expected(text)
        assert tuple(got[i])[1:6] == digests, (i, got[i].spans[:200])
        assert got[i].spans.startswith(joined)


def test_table_and_added_secrets(spark, data_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    secret = re.compile(r'(?<!\S)"[0-9a-f]{40}"(?!\S)')
    planted = caught = 0
    for r in queries.personal_data(spark, data_dir).collect():
        assert tuple(r)[1:6] == expected(docs[r.doc_id])[0]
        spans = r.spans.split(",")
        own = [f"private:{m.start()}:{m.end()}" for m in secret.finditer(docs[r.doc_id] or "")]
        planted += len(own)
        caught += len(set(own) & set(spans))
    assert planted and caught >= 0.9 * planted


def test_masking(spark):
    # Made-up text; the card number lies inside the phone number's span.
    text = "é mail me@home.org, or +4 111 111 111 1. Bye"
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "clean", None)], "doc_id long, text string, Spans string")
    got = {r.doc_id: r.text for r in mask_personal_data(find_personal_data(rows)).collect()}
    assert got == {1: "é mail [email], or [phone]. Bye", 2: None, 3: "clean"}
    assert find_personal_data(rows.limit(0)).count() == 0


def test_plan_has_no_python(spark, data_dir):
    plan = queries.personal_data(spark, data_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_whole_secrets_are_masked(spark):
    # Made-up secrets: without any digit, with one only after many letters, and ordinary words after similar names.
    long = "QwErTyUi" * 8 + "12345678901234567890"
    texts = ["password: correcthorsebattery ok", f"token: {long} ok", "Secret = 'abcdefgh' ok", f"say {long}", "the secret of passwords: it is\nlong",
             "token:\tshort ok", "pwd=abcdefghij"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [r.text for r in mask_personal_data(find_personal_data(rows)).orderBy("doc_id").collect()]
    assert got == ["password: [private] ok", "token: [private] ok", "Secret = [private] ok", "say [private]", texts[4], texts[5], "[private]"]
