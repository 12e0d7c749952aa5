"""Token links against a plain restatement. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopsight.llm import token_links
from shopsight.llm.language import vocabulary_file
from shopsight.llm.pack_sequences import ranks_file

TEXTS = ["", " ", "a ", "a  b", "It's here, we'll see.", "▁ changes", "<|endoftext|> <s> <0x41> <unk>", "日本語 の 🙂", None,
         "a\x00b\r\n\tx {\r", "½ ① ﬁ é", "Übergrößen für 12.345 Leute", "to be or not to be", "to be or not to be", "word " * 20_000]


def links_by_hand(text):
    """The ids between common ends, by both tokenizers."""
    whole = (" " + (text or "")).encode()
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file())
    spelled = token_links.piece_bytes(second)
    a, b = first.encode(whole.decode(), add_special_tokens=False).ids, second.encode(text or "")
    if not text or b"".join(spelled[i] for i in b) != whole:
        return []
    sizes = token_links.token_lengths(open(ranks_file(), "rb").read(), open(vocabulary_file(), "rb").read())[0]
    ends = [{end: i for i, end in enumerate(accumulate(size), 1)} for size in ([int(sizes[i]) for i in a], [len(spelled[i]) for i in b])]
    cuts = [(0, 0), *((ends[0][end], ends[1][end]) for end in ends[0] if end in ends[1])]
    return [(a[i:x], b[j:y]) for (i, j), (x, y) in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("together", [250_000, 5])
def test_links_and_counts(spark, monkeypatch, together):
    monkeypatch.setattr(token_links, "TOKENS_TOGETHER", together)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id int, text string, pair string").repartition(5)
    got = token_links.link_tokens(docs, ranks_file(), vocabulary_file()).orderBy("doc_id").collect()
    groups = [links_by_hand(text) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    best = {}
    for (_, second), n in counts.items():
        best[second] = max(n, best.get(second, 0))
    for row, found in zip(got, groups):
        own = [counts[a[-1], b[-1]] for a, b in found]
        assert row[1:5] == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found))
        assert row.n_best == sum(n == best[b[-1]] for n, (_, b) in zip(own, found))
        assert row.count_sum == sum(own)
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_links.link_tokens(docs, ranks_file(), vocabulary_file()).count() == 0


def test_hash_numbers_all_keys_and_knows_no_others():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 20_000))
    number = token_links.PerfectHash(keys[::2])
    assert sorted(number(keys[::2])) == list(range(len(keys[::2])))
    assert (number(keys[1::2]) == -1).all()
    assert (token_links.PerfectHash(keys[:0])(keys) == -1).all()


def test_registered_columns(spark, sf0001):
    rows = token_links.run_token_links(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for row in rows[:20]:
        found = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in links_by_hand(texts[row.doc_id]))
        assert row.groups_sha256 == (hashlib.sha256(found.encode()).hexdigest() if found else "")
