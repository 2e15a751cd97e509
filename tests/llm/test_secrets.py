"""Secret scanning against Python's regular expressions. All credentials are made up."""

import hashlib
import re

from lessonlens.llm import secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
TEXTS = [
    None, "", "no secret here", "token = 'abcdef' 🙂 PassWord:hunter22 x", "secret=token = abcdefgh", "secret: tok token=secret=12345",
    "é" * 9 + "apikey\"=\"a.b-c/d+e=f_\" AKIA" + "Z9" * 9 + " AKIAAKIA123 " + "0123456789abcdef" * 2, "api_key:short api-key:longenough",
    "hex " + "ab" * 11 + " " + "ab" * 12 + "g" + "0" * 30, "token=" + "deadbeef" * 4 + " token=" + "deadbeef" * 4, "token=ab,token=abcdefg\ntoken:\nabcdefg",
    "user = someone " + "A1b2" * 10 + " at https://example.com/x", "user = someone and nothing else", "B2c3" * 10, "user=me " + "x " * 400 + "C3d4" * 10,
    "see https://example.com", "password=abcdefgh at ftp://example.com/y",
]


def brute_force(text):
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)]


def test_report_equals_brute_force(spark, made_texts):
    rows = list(enumerate(TEXTS)) + [(i + 1000, t) for i, t in made_texts]
    got = {r["doc_id"]: r for r in secrets.secrets_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want, row = brute_force(text), got[i]
        kinds = [w.split(":")[0] for w in want]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [kinds.count(k) for k in ("assign", "access", "hex")], text
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in row["spans"].split(",") if s.split(":")[0] in secrets.SECRETS] == want
    extra = {i: [s.split(":")[0] for s in got[i]["spans"].split(",") if s.split(":")[0] in secrets.PARTS] for i, _ in enumerate(TEXTS)}
    assert {i: x for i, x in extra.items() if x} == {11: ["identifier", "key", "endpoint"], 16: ["endpoint"]}


def test_masking(spark):
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, end string")
    got = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows).collect()}
    assert got[0] is None and got[2] == TEXTS[2] and got[3] == "[secret]' 🙂 [secret] x"
    assert got[9] == "[secret] [secret]"
    assert secrets.mask_secrets(rows.limit(0)).collect() == []


def test_a_key_assigned_without_a_space_counts_beside_its_id(spark):
    # Both parts of the credential are made up.
    text = "AWS_ACCESS_KEY_ID=AKIA" + "Q7" * 8 + "\nAWS_SECRET_ACCESS_KEY=" + "E5f/" * 10 + "\n"
    rows = spark.createDataFrame([(1, text), (2, "NAME=" + "E5f/" * 10)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows).collect()}
    assert got == {1: "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\n", 2: "NAME=" + "E5f/" * 10}


def test_a_key_right_after_a_long_endpoint_counts(spark):
    # The address and the key are made up.
    address, key = "https://example.com/" + "path/" * 150, "G8h+" * 10
    rows = spark.createDataFrame([(1, f"{address} {key}"), (2, f"{address} {'x ' * 160}{key}")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows).collect()}
    assert got == {1: "[secret] [secret]", 2: f"{address} {'x ' * 160}{key}"}
