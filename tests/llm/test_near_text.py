import random
import re

from matchframe.llm import near_text as nt


def brute(docs):
    """doc -> (set size, smallest reachable id) straight from the definition."""
    sets = {}
    for doc, text in docs:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(s), find(d)) for d, s in sets.items()}


def corpus():
    # Random words, made up for the test: chains, stars and pairs around the threshold.
    r = random.Random(6)

    def words(n):
        return ["".join(r.choices("abcdeéßñ", k=r.randint(2, 7))) for _ in range(n)]
    texts = [None, "", " \n\t", "One two", "one  TWO", "one two three four five", "one two three four five six", "É a b c d", "é a b c d"]
    for _ in range(25):
        base = words(r.choice([12, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(r.randint(0, 6)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(copy) // 35))):
                copy[r.randrange(len(copy))] = r.choice(words(1))
            texts.append(r.choice([" ", "\n", "\x0b "]).join(copy))
            if r.random() < 0.4:
                base = copy
    r.shuffle(texts)
    return list(enumerate(texts))


def test_matches_brute_force(spark):
    docs = corpus()
    frame = spark.createDataFrame([(a, b, "x") for a, b in docs], "doc_id long, text string, component string")
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in nt.near_duplicates(frame).collect()}
    expected = brute(docs)
    assert got == expected
    kept = {x.doc_id for x in nt.drop_near_duplicates(frame).collect()}
    assert kept == {d for d, (_, c) in expected.items() if c == d}


def test_missing_ids_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")]
    got = sorted(((x.doc_id or 0), x.component_id or 0, x.kept)
                 for x in nt.near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0, True), (0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert nt.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert nt.drop_near_duplicates(spark.createDataFrame(rows, schema)).count() == 4
