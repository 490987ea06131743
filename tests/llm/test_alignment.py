"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from varcove.llm.alignment import align_texts, byte_letters, common_ends, count_links, weigh_links

TEXTS = [
    "The cat sat on the mat.", "the  cat   sat\n\n on\tthe mat ", " leading and trailing ", "naïve café – déjà vu…", "日本語の文章です。 and English",
    "a▁b has the mark of a space", "<|endoftext|> </s> <s>", "x" * 300, "12345 67,890.12", "　wide spaces\r\n", "😀 smile 👩‍👩‍👧", "", None, " ", "\n",
    "The cat sat on the mat.",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def walked(text, tokenizers):
    """Tokens of both, their groups and links, from whole encodings by the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(tokenizers[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers[1])
    if not text:
        return 0, 0, [], ""
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = byte_letters()
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, [], ""
    a_ends, b_ends = (np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes))
    groups, links, i, j = [], [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        p, q = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a_ids[i:p])) + "|" + ",".join(map(str, b_ids[j:q])))
        links.append((a_ids[p - 1], b_ids[q - 1]))
        i, j = p, q
    return len(a_ids), len(b_ids), links, ";".join(groups)


def test_alignment_equals_a_plain_walk(spark, tokenizers):
    pick = random.Random(1)
    words = " ".join(t for t in TEXTS if t).split(" ")
    texts = TEXTS + [" ".join(pick.choices(words, k=pick.randrange(1, 400))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2)], "doc_id long, text string, links int")
    aligned = align_texts(docs, *tokenizers)
    rows = weigh_links(aligned, count_links(aligned)).collect()
    assert len(rows) == len(texts) + 1
    want = {i: walked(t, tokenizers) for i, t in [*enumerate(texts), (None, "no id")]}
    counts = Counter(link for *_, links, _ in want.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for r in rows:
        n_a, n_b, links, groups = want[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"]) == (n_a, n_b, len(links), groups)
        assert r["n_links"] == len(links) and r["count_sum"] == sum(counts[x] for x in links)
        assert r["n_best"] == sum(counts[x] == most[x[1]] for x in links)


def test_common_ends_equal_set_intersection():
    pick = np.random.default_rng(4)
    sides, want, base = ([], []), [], 0
    for _ in range(200):
        lists = [np.unique(pick.integers(1, 60, pick.integers(0, 40))) + base for _ in range(2)]
        for side, own in zip(sides, lists):
            side.append(own)
        want += sorted({*lists[0].tolist()} & {*lists[1].tolist()})
        base += 60
    (a, a_edges), (b, b_edges) = ((np.concatenate(s), np.cumsum([0, *map(len, s)])) for s in sides)
    in_a, in_b = common_ends(a, a_edges, b, b_edges)
    assert a[in_a].tolist() == b[in_b].tolist() == want


def test_empty_table(spark, tokenizers):
    aligned = align_texts(spark.createDataFrame([], "doc_id long, text string"), *tokenizers)
    assert weigh_links(aligned, count_links(aligned)).count() == 0


def test_encoder_that_forgets_gives_the_same_ids():
    from varcove.llm.units import UnitEncoder

    pick = random.Random(3)
    texts = [" ".join(pick.choice("ab") * pick.randrange(1, 30) + str(pick.randrange(20)) for _ in range(50)) for _ in range(200)]
    encoder = UnitEncoder(lambda units: [np.frombuffer(u.encode(), np.uint8).astype(np.int32) for u in units], most_units=100)
    for at in range(0, 200, 10):
        assert [bytes(ids) for ids in encoder(texts[at : at + 10]).to_pylist()] == [t.encode() for t in texts[at : at + 10]]
    assert len(encoder.units) < 700
