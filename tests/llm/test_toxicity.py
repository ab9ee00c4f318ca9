import random

import pytest

from matchframe.llm import toxicity


@pytest.fixture(scope="module")
def rows():
    # Random words, made up for the test; "zorblat" and "krix" stand for insults of an unknown language.
    r = random.Random(7)

    def text(label):
        words = ["".join(r.choices("abcdeino", k=r.randint(2, 8))) for _ in range(r.randint(5, 120))]
        if label:
            bad = r.choice([["idiot", "scum", "pathetic"], ["zorblat", "krix"]])
            for _ in range(4):
                words.insert(r.randrange(len(words)), r.choice(bad))
        return " ".join(words)
    return [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(2400)]


def test_held_out_accuracy_and_calibration(spark, rows):
    model = toxicity.fit(spark.createDataFrame(rows[:1800] + [(None, 1), ("x", None)], "text string, label int"))
    assert {"zorblat", "krix"} <= model.lexicon.keys()
    held = [(i, t, y, 0.5) for i, (t, y) in enumerate(rows[1800:])] + [(None, None, 0, 0.5), (-1, "", 0, 0.5)]
    got = model.score(spark.createDataFrame(held, "doc_id long, text string, truth int, n_chars double")).collect()
    assert len(got) == len(held)
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= toxicity.THRESHOLD) for x in got)
    assert sum(x.predicted == x.truth for x in got) / len(got) > 0.97
    assert abs(sum(x.score for x in got) / len(got) - 0.2) < 0.05


def test_without_labels_nothing_is_toxic(spark, rows):
    model = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    docs = spark.createDataFrame([(1, "you idiot")], "doc_id long, text string")
    assert [x.predicted for x in model.score(docs).collect()] == [0]
    assert model.score(docs.limit(0)).count() == 0
