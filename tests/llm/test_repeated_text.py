import hashlib
import random

import numpy as np

from matchframe.llm import repeated_text as rt


def brute(texts, window=rt.WINDOW):
    """Per text: (bytes, removed, spans, hash) straight from the definition."""
    data = [(t or "").encode() for t in texts]
    seen = {}
    for b in data:
        for i in range(len(b) - window + 1):
            seen[b[i:i + window]] = seen.get(b[i:i + window], 0) + 1
    out = []
    for b in data:
        gone = np.zeros(len(b) + 2, bool)
        for i in range(len(b) - window + 1):
            if seen[b[i:i + window]] > 1:
                gone[i + 1:i + 1 + window] = True
        kept = bytes(x for x, g in zip(b, gone[1:]) if not g)
        out.append((len(b), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()),
                    hashlib.sha256(kept).hexdigest()))
    return out


def run(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in rt.remove_repeated_text(docs).collect()}
    return [got[i] for i in range(len(texts))]


def test_matches_brute_force(spark):
    # Random words, made up for the test.
    r = random.Random(5)

    def words(n):
        return " ".join("".join(r.choices("abcdeéß", k=r.randint(1, 9))) for _ in range(n))
    passage, base = words(120), words(600)
    edited = base.split(" ")
    for i in range(40, 600, 130):
        edited[i] = "CHANGED"
    texts = [None, "", "short", passage, passage, words(50) + passage + words(60), passage[:399], base, base,
             " ".join(edited), base[100:1500] + words(30) + base[1200:2300], "a" * 401, "b" * 1000, "xy" * 700,
             words(300), "é" * 250, passage[3:405], passage[50:450] + "!", words(20) + passage[7:]]
    assert run(spark, texts) == brute(texts)


def test_near_copies_share_no_partial_anchor_errors(spark):
    r = random.Random(8)
    base = [r.choice("mno pqr stu vwx yz".split()) + str(r.randint(0, 99)) for _ in range(400)]
    texts = []
    for _ in range(25):
        copy = list(base)
        for _ in range(6):
            copy[r.randrange(400)] = f"edit{r.randint(0, 9999)}"
        texts.append(" ".join(copy))
    assert run(spark, texts) == brute(texts)


def test_frequent_phrases_are_split_into_small_groups(spark, monkeypatch):
    # Phrases of several lengths between random words, made up for the test.
    monkeypatch.setattr(rt, "GROUP", 4)
    r = random.Random(3)

    def words(n):
        return "".join(r.choices("abcdefg hij", k=n))
    phrases = [words(n) for n in (120, 260, 399, 401, 430, 900)]
    texts = [words(r.randint(0, 500)) + phrases[i % 6] + words(r.randint(0, 500)) for i in range(90)]
    texts += [words(200) + phrases[1] + "the same end " * 12 + words(90) for _ in range(9)] + texts[:3]
    assert run(spark, texts) == brute(texts)


def test_pieces_of_a_very_long_text(spark, monkeypatch):
    r = random.Random(2)
    text = "".join(r.choices("abcdefgh ", k=1_300_000))
    got = run(spark, [text, text[1_048_000:1_049_500], "z" + text[500_000:500_400]])
    assert [x[1] for x in got] == [1500 + 400, 1500, 400]
    assert got[0][2] == 2


def test_empty_table_and_ids(spark):
    schema = "doc_id long, text string"
    assert rt.remove_repeated_text(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "q" * 450), (1, "w" * 10), (1, "w" * 10), (1, "e" * 500)]
    got = rt.remove_repeated_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(x.n_removed for x in got) == [0, 0, 450, 500]


def test_columns_kept_in_a_file_give_the_same(monkeypatch):
    r = random.Random(1)
    base = bytes(r.choices(b"ab", k=700))
    excerpts = [base[:600], base[:600], base[100:500], bytes(r.choices(b"ab", k=700))]
    lead = np.array([300, 300, 200, 300])
    near = rt.repeated_windows(excerpts, lead)
    monkeypatch.setattr(rt, "IN_MEMORY", 0)
    assert (near == rt.repeated_windows(excerpts, lead)).all()
    assert near[0, :201].all() and near[2, 100] and not near[2, 101:].any() and not near[3].any()
