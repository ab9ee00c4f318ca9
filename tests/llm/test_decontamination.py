import hashlib
import random
import re

from matchframe.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, window=10):
    out = {}
    for doc, text in docs:
        words = split(text)
        hit, found = set(), set()
        for item, passage in items:
            own = split(passage)
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == own[i:i + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        out[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    bool(hit))
    return out


def tables(spark):
    # Random words, made up for the test.
    r = random.Random(4)

    def words(n):
        return [r.choice(["der", "the", "été", "a1", "Q", "of", "zu", "xx"]) + r.choice(["", "", "n", "é"]) for _ in range(n)]
    items = [(i, " ".join(words(r.choice([0, 1, 3, 9, 10, 11, 25])))) for i in range(2, 30)]
    items += [(30, None), (31, "..."), (2, items[0][1]), (32, " ".join(["tic tac"] * 8))]
    docs = [(0, None), (1, ""), (2, "!?"), (3, "tic tac " * 9), (4, "tic TAC," * 4)]
    for i in range(5, 60):
        body = words(60)
        for _ in range(r.randint(0, 2)):
            own = (r.choice(items)[1] or "").split()
            cut = r.randint(0, 3)
            at = r.randint(0, 60)
            body[at:at] = own[cut:]
        docs.append((i, r.choice([" ", ", ", "\n"]).join(body)))
    return (spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id long, text string, item_id long"),
            spark.createDataFrame(items, "item_id long, text string"), docs, items)


def result(frame):
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in frame.collect()}


def test_matches_brute_force_in_one_block_and_in_many(spark, monkeypatch):
    docs, items, d, i = tables(spark)
    expected = brute(d, i)
    assert result(dc.contamination(docs, items)) == expected
    monkeypatch.setattr(dc, "BLOCK_WORDS", 300)
    assert result(dc.contamination(docs, items)) == expected
    kept = {r.doc_id for r in dc.drop_contaminated(docs, items).collect()}
    assert kept == {k for k, v in expected.items() if not v[-1]}


def test_empty_tables(spark):
    docs, items, _, _ = tables(spark)
    assert dc.contamination(docs.limit(0), items).count() == 0
    assert dc.contamination(docs, items.limit(0)).where("contaminated").count() == 0
    twice = spark.createDataFrame([(None, "alpha beta"), (None, "alpha beta"), (None, "x")], "doc_id long, text string")
    short = spark.createDataFrame([("q", "alpha beta")], "item_id string, text string")
    assert sorted(r.n_hit for r in dc.contamination(twice, short).collect()) == [0, 2, 2]
