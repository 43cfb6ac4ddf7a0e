"""Repeated passages against a plain version of the same rule."""

import random
import re

from quarry.llm.repeated_passages import document_repeated_passages, repeated_passages, without_passages


def plain_units(text):
    """(start, end, words) of the lines and sentences that have words."""
    text = text or ""
    cuts = [0, *(m.end() for m in re.finditer(r"\n|[.!?](?=[ \t\r\n])", text)), len(text)]
    out = []
    for a, b in zip(cuts, cuts[1:]):
        words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text[a:b]))
        words = tuple(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words)
        if words:
            out.append([a, b, words])
        elif out:
            out[-1][1] = b
    if out:
        out[0][0] = 0
        for a, b in zip(out, out[1:]):
            a[1] = b[0]
        out[-1][1] = len(text)
    return out


def expected(rows, least):
    seen, out = {}, []
    for key, text in sorted(rows):
        run = None
        for a, b, words in plain_units(text):
            if words not in seen:
                seen[words] = key
                run = None
            elif run and run[2] == a:
                run[2], run[3] = b, run[3] + len(words)
            else:
                run = [key, a, b, len(words), seen[words]]
                out.append(run)
    return sorted(tuple(r) for r in out if r[3] >= least)


def test_passages_equal_a_plain_search(spark):
    rng = random.Random(4)
    sentence = lambda: " ".join(rng.choice(["der", "Weg", "é-x", "漢", "to", "9"]) for _ in range(rng.randint(1, 12)))
    known = [sentence() for _ in range(12)]
    text = lambda: "".join((rng.choice(known) if rng.random() < 0.6 else sentence()) + rng.choice([". ", "! ", "\n", "...\n\n - ", ", "]) for _ in range(rng.randint(0, 14)))
    rows = [(i, text()) for i in range(80)] + [(100, None), (101, ""), (102, " . \n"), (103, "end" * 9000)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(3)
    for least in (1, 15):
        found = repeated_passages(df, least_words=least)
        assert sorted(tuple(r) for r in found.drop("row").collect()) == expected(rows, least)
    cut = {r.doc_id: r.text for r in without_passages(df, found).collect()}
    for key, original in rows:
        for a, b in sorted(((r[1], r[2]) for r in expected(rows, 15) if r[0] == key), reverse=True):
            original = original[:a] + original[b:]
        assert cut[key] == original


def test_a_shared_passage_is_found_inside_other_text(spark):
    passage = "First words here. " + " ".join(f"w{i}" for i in range(40)) + ". And some more words to end."
    rows = [(1, f"own text {passage} goes on"), (2, f"another start {passage} another end"), (None, f"x {passage}"), (3, "clean text. First words here.")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {2, None} and all(r.kept_id == 1 for r in found)
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_the_job_reports_short_passages_too(spark, tmp_path):
    rows = [(1, "Own words. A short line.\nEnd"), (2, "Others here. A short line.\nend"), (3, "End")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_repeated_passages(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, 1) and {r.doc_id for r in found} == {2, 3}
