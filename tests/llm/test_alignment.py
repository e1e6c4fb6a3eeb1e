"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexiclass.llm import alignment
from lexiclass.llm.alignment import PIECE_FILE, TokenizerPair, align_documents, token_groups
from lexiclass.llm.tokens import RANK_FILE

TEXTS = [
    None, "", " ", "plain words, twice: plain words", "unbelievable reformatting of tokenizers", "\n\n  tabs\tand\r\n",
    "naïve café — Ελλάδα 東京都 🙂🙂 été", "a" * 700, "=-" * 300 + " end", "<|endoftext|></s><s> [INST] <0x41>",
    "▁ the piece marker itself", "no break　spaces", "plain words, twice: plain words", "x\x00y"]


@pytest.fixture(scope="module")
def pair():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return TokenizerPair((folder / RANK_FILE).read_bytes(), (folder / PIECE_FILE).read_bytes())


def walked(pair, texts):
    """The result rows by hand, with the first tokenizer's other file."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    aligned, documents = [], Counter()
    for text in texts:
        groups = []
        if text:
            sides = [(tokenizer.encode(f" {text}", add_special_tokens=False).ids, pair.a_bytes),
                     (pair.b.encode(text), pair.b_bytes)]
            if all(b"".join(known[i] for i in ids) == f" {text}".encode() for ids, known in sides):
                ends = [list(accumulate(len(known[i]) for i in ids)) for ids, known in sides]
                walks = [iter(zip(ids, own)) for (ids, _), own in zip(sides, ends)]
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append([[], []])
                    for side, walk in zip(groups[-1], walks):
                        for i, own_end in walk:
                            side.append(i)
                            if own_end == end:
                                break
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        documents.update(links.keys())
        aligned.append((groups, links))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for groups, links in aligned:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
               sum(n for link, n in links.items() if documents[link] == highest[link[0]]),
               sum(n * documents[link] for link, n in links.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def aligned_rows(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    return [tuple(r)[1:] for r in sorted(align_documents(docs.repartition(3)).collect(), key=lambda r: r.doc_id)]


def test_rows_equal_a_plain_walk(spark, pair):
    assert aligned_rows(spark, TEXTS) == list(walked(pair, TEXTS))


def test_small_blocks_and_parts_change_nothing(spark, pair, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_PER_BLOCK", 5)
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 20)
    assert aligned_rows(spark, TEXTS) == list(walked(pair, TEXTS))


def test_a_long_text_without_spaces(spark, pair):
    texts = ["".join(np.random.default_rng(4).choice(list("abcxyz=-"), 60_000)), "word " * 250_000]
    assert aligned_rows(spark, texts) == list(walked(pair, texts))


def test_groups_end_where_both_tokenizers_do():
    a, b = token_groups(np.array([2, 5, 6, 9]), np.array([1, 2, 4, 6, 9]))
    assert a.tolist() == [0, 1, 1, 2] and b.tolist() == [0, 0, 1, 1, 2]


def test_no_documents(spark):
    assert aligned_rows(spark, []) == []
    assert aligned_rows(spark, [None, ""]) == [(0, 0, 0, 0, 0, 0, "")] * 2
