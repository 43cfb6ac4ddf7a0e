"""Secret scan against plain regular expressions, and credential linking."""

import hashlib
import random
import re

from quarry.llm.secrets import document_secrets, redacted, with_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    text = text or ""
    found = [(m.start(), 1, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 2, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 3, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def made_up_texts():
    """Invented credentials, whole, broken and next to each other."""
    rng = random.Random(11)
    pieces = ["AKIA" + "Q7" * 8, "AKIA" + "Z" * 15, "AKIAAKIA" + "B" * 14, "ab12" * 6, "ab1" * 7, "secret=token: abcdef", "Passwd = 'hunter22'"]
    pieces += ["api-key=abcdefgh", "API_KEY:\"x.y/z=1\"", "token: abc", "é漢😀", "\n", " ", "word", "password=password=12345", "secret==", "apikey = "]
    return ["".join(rng.choice(pieces) + rng.choice(["", " ", ";"]) for _ in range(rng.randint(0, 30))) for _ in range(150)]


def test_strong_findings_equal_plain_expressions(spark, tmp_path):
    texts = made_up_texts()
    texts += texts[:20] + [None, "", "token = " * 3000 + "abcdefgh"]
    rows = [(None if i % 50 == 7 else i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_secrets(spark, str(tmp_path)).collect()
    key = lambda spans: (sum(s.startswith("assign") for s in spans), sum(s.startswith("access") for s in spans), sum(s.startswith("hex") for s in spans))
    want = [(i, *key(b), hashlib.sha256(",".join(b).encode()).hexdigest()) for i, t in rows for b in [base_spans(t)]]
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(want, key=str)


def test_weak_parts_count_only_together(spark):
    access, secret, host = "AKIA" + "EXAMPLE9" * 2, "wJalrXUtnFEMI/K7MDENG+bPxRfiCYEXAMPLEKEY", "https://s3.example.com"  # made up
    far = " far " * 200
    texts = {
        "all": f"{access} {secret} {host}",
        "secret alone": f"x {secret} {host}",
        "too far": f"{access}{far}{secret}",
        "host without secret": f"{access} {host}",
        "reversed": f"{host}\n{secret}\n{access}",
    }
    df = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "name string, text string, row int")
    kinds = {r.name: [s.kind for s in r.secrets] for r in with_secrets(df).collect()}
    assert kinds == {
        "all": ["access", "secret", "endpoint"],
        "secret alone": [],
        "too far": ["access"],
        "host without secret": ["access"],
        "reversed": ["endpoint", "secret", "access"],
    }
    assert with_secrets(df.limit(0)).collect() == []


def test_redaction_replaces_only_the_findings(spark):
    texts = ["é password=hunter2222, ok", "token = \"" + "ab12" * 8 + "\" end", "clean", None, "secret=aaaaaa secret=bbbbbb"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.new for r in with_secrets(df).withColumn("new", redacted("text")).collect()}
    assert [got[t] for t in texts] == ["é [secret], ok", "[secret]\" end", "clean", None, "[secret] [secret]"]
