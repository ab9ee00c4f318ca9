"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

from matchframe.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = {}
    for w, n in words.items():
        found = sorted((-words[v], v) for v in words if near(w, v))
        form = found[0][1] if found and -found[0][0] >= 5 * n else None
        rows[w] = [form, n, len(found), words.get(form)]
    out = set()
    for w, (form, n, n_near, form_n) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        out.add((w, form, root, n, n_near, form_n))
    return out


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # Made-up words over few letters, so that many are one character apart.
    draw = random.Random(3)
    words = ["".join(draw.choices("abÀßÿ", [4, 3, 1, 1, 1], k=draw.randrange(5, 9))) for _ in range(500)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaab", "X" * 3000, "X" * 2999, "Straße", "strase"]
    texts = [None, "", "123 !"]
    for word in words:
        texts.append(" ".join([word.upper() if draw.random() < 0.1 and word.isascii() else word] * int(5 * 6 ** (3 * draw.random()))))
    texts += ["planted " * 700, "plantet " * 100, "plaotet " * 10]  # a chain of two forms
    docs = spark.createDataFrame([(i % 7, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    want = expected(texts)
    assert any(len({w, form, root}) == 3 for w, form, root, *_ in want)
    for size in (spelling.RANGE_WORDS, 40):  # one range of words, and several
        monkeypatch.setattr(spelling, "RANGE_WORDS", size)
        got = [tuple(r) for r in spelling.spelling_groups(docs).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_empty_table(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "text string")).count() == 0
