"""Token alignment against the tokenizers' own libraries and a plain merge."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from matchframe.llm import token_alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def spans(ids, surface):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(surface(i)), i))
        at = out[-1][1]
    return out


@pytest.fixture(scope="module")
def plain():
    """Every text's tokens with their byte ranges, by the libraries themselves."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    def encode(text):
        if not text:
            return [], []
        x = spans(a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i)))
        y = spans(b.encode(text), piece)
        same = b"".join(piece(i) for _, _, i in y) == (" " + text).encode()
        return (x, y) if same else ([], [])
    return encode


def expected(texts, encode):
    rows, held = [], Counter()
    for text in texts:
        x, y = encode(text)
        links = [(p, q) for s, e, p in x for t, f, q in y if s < f and t < e]
        held.update(set(links))
        cuts = sorted({e for _, e, _ in x} & {e for _, e, _ in y})
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if low < e <= high) for side in (x, y))
                          for low, high in zip([0, *cuts], cuts))
        rows.append((len(x), len(y), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest() if x else ""))
    best = Counter()
    for (p, _), n in held.items():
        best[p] = max(best[p], n)
    return [(a, b, g, len(links), sum(held[k] == best[k[0]] for k in links), sum(held[k] for k in links), digest)
            for a, b, g, links, digest in rows]


def test_alignment_equals_a_plain_merge(spark, plain, monkeypatch):
    # Made-up texts, with white space and marks of many kinds.
    draw = random.Random(5)
    alphabet = ["the ", "ing", " ", "  ", "\n", "\r\n", "\t", "é", "漢字", "\xa0", "　", " ", "<|endoftext|>", "<s>", "it's",
                "42", ").\r", "ß", "\x1c", "́", "👍🏽", ";", "Haus"]
    texts = [None, "", " ", "\n", "a", "x▁y", "\r", "<0x0A>", "hello world", "hello world", "w" * 700, " " * 300, "one two " * 400]
    texts += ["".join(draw.choices(alphabet, k=draw.randrange(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(None if i % 50 == 7 else i // 2, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_links long").repartition(3)
    for most in (token_alignment.SLICE_PAIRS, 300):  # all pairs at once, and in several slices
        monkeypatch.setattr(token_alignment, "SLICE_PAIRS", most)
        got = token_alignment.align_tokens(docs, A, B).select(*FIELDS).collect()
        assert Counter(map(tuple, got)) == Counter(expected(texts, plain))


def test_long_text_is_merged_from_several_points():
    ends_a = np.cumsum(np.random.default_rng(1).integers(1, 5, 5000))
    ends_b = np.unique(np.append(np.random.default_rng(2).choice(ends_a[-1], 4000, replace=False) + 1, ends_a[-1]))
    at_a, at_b, cut_a, cut_b = token_alignment.merge(ends_a, ends_b, np.array([0]))
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    overlap = (starts_a[:, None] < ends_b) & (starts_b < ends_a[:, None])
    assert sorted(zip(at_a.tolist(), at_b.tolist())) == list(zip(*(x.tolist() for x in np.nonzero(overlap))))
    assert ends_a[cut_a].tolist() == ends_b[cut_b].tolist() == np.intersect1d(ends_a, ends_b).tolist()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(empty, A, B).count() == 0
