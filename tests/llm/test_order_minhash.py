"""Fingerprints against a plain selection, and how they follow edits."""

import random

from pyspark.sql import functions as F

from matchframe.llm import order_minhash as om


def plain_lanes(text):
    """The same selection by sorting all numbered strings for each lane."""
    h = om._strings(text).tolist()
    numbered = om._numbered(om._strings(text)).tolist()
    out = []
    for factor in om._FACTORS[:, 0].tolist():
        first = sorted(range(len(h)), key=lambda i: numbered[i] * factor % 2**32)[:om.TUPLE]
        value = om.np.zeros(1, om.np.uint64)
        for i in sorted(first):
            value = om._mix(value * om.np.uint64(3) + om.np.uint64(h[i]))
        out.append(int(value[0]) >> 48)
    return out if h else [0] * om.LANES


def words(draw, n):
    return " ".join("".join(draw.choices("etaoinshr", k=draw.randrange(2, 8))) for _ in range(n))


def test_lanes_equal_a_plain_selection():
    draw = random.Random(1)
    for text in ["", "a", "abc", "abcd", "ababababab", "héé 👍🏽 漢字", words(draw, 40), words(draw, 1500)]:
        assert om.lanes(text).tolist() == plain_lanes(text)


def test_repeats_are_numbered_in_text_order():
    h = om._strings("abcdabcdabcd")
    numbered = om._numbered(h)
    assert len(set(numbered.tolist())) == len(h)
    assert (om._numbered(om._strings("abcdabcd")) == numbered[:5]).all()


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    draw = random.Random(2)
    rows = []
    for i in range(60):
        text = words(draw, 200)
        half = len(text) // 2
        rows.append((i, text, text, text[:half] + "x" + text[half:], text[:-len(text) // 3] + words(draw, 60),
                     text[half:] + text[:half], words(draw, 200)))
    columns = ["same", "one", "third", "moved", "other"]
    df = spark.createDataFrame(rows, "id int, text string, " + ", ".join(f"{c} string" for c in columns))
    own = om.fingerprint(F.col("text"))
    marks = df.select(own.alias("text"), *[om.fingerprint(F.col(c)).alias(c) for c in columns])
    mean = marks.select(*[F.avg(om.likeness(F.col("text"), F.col(c))).alias(c) for c in columns]).first()
    assert mean["same"] == 1
    assert mean["one"] > 0.9 > mean["third"] > 0.2 > 0.05 > mean["other"]
    # The same strings in another order: a set would not tell the difference.
    assert mean["moved"] < 0.7


def test_odd_texts(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",), ("a",), ("b" * 300_000,)], "text string")
    marks = [r[0] for r in df.select(om.fingerprint(F.col("text"))).collect()]
    assert marks[0] == marks[1] != marks[2] == marks[3]
    assert {len(m) for m in marks} == {4 * om.LANES}
