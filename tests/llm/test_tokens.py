"""Encoding and alignment of tokens against the tokenizer libraries and plain loops."""

from __future__ import annotations

import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import bpe_transducer, token_alignment

SCHEMA = "doc_id long, text string, ids string, block string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
PIECES = [
    "a", "the ", "Hello", "'s", "'T", "Σ", "ΑΣ ", " ", "\n\t", "　", "é", "࢏", "İ", "1", "²", "中文", "ﬁ", "?!", "\x00",
    "<|endoftext|>", "<|startoftext|>", "<|", "<s>", "▁", "😀", "x" * 300, "internationalisation ",
]


@pytest.fixture(scope="module")
def texts():
    """Texts made up of odd fragments, with nulls, empty and repeated ones and a very long word."""
    draw = random.Random(2)
    own = ["".join(draw.choices(PIECES, k=draw.randint(1, 25))) for _ in range(400)]
    return [None, "", " ", "the the the", "ab" * 20_000, *own, own[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "other", "other") for i, text in enumerate(texts)], SCHEMA).repartition(3)


@pytest.mark.parametrize("share", [2e-6, 0.01, 1.0])
def test_ids_and_text_equal_the_library(docs, texts, share):
    library = Tokenizer.from_file(os.path.join(FOLDER, bpe_transducer.VOCABULARY))
    encoded = bpe_transducer.decode_documents(bpe_transducer.encode_documents(docs, FOLDER, share), FOLDER)
    found = {row["doc_id"]: (row["ids"], row["decoded"]) for row in encoded.collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False))


def test_long_and_short_words_merge_alike():
    known, draw = bpe_transducer.vocabulary(FOLDER), random.Random(1)
    for _ in range(500):
        data = "".join(draw.choices("aeinrst", k=draw.randint(1, 30))).encode()
        ids = [known.inner[byte] for byte in data]
        assert known._merge_short(list(ids)) == known._merge_long(list(ids))


def test_words_merged_together_equal_single_ones():
    known, draw = bpe_transducer.vocabulary(FOLDER), random.Random(3)
    words = ["".join(draw.choices("aeinrsté!", k=draw.randint(1, 30))) for _ in range(500)]
    words += ["a", "the", "<|endoftext|>", "ab" * 300, "中"]
    for chosen in (words, words[:1], ["<|endoftext|>"], []):
        tokens, counts = known.merge_all(pa.array(chosen, pa.string()))
        each = [known.merge(word) for word in chosen]
        assert counts.tolist() == [len(own) for own in each]
        assert tokens.tolist() == [token for own in each for token in own]


def test_ascii_texts_have_the_same_words():
    draw = random.Random(5)
    for _ in range(2000):
        text = "".join(draw.choices([*map(chr, range(128)), "'s", "'re", "'LL", "''"], k=20)).lower()
        assert bpe_transducer.ASCII_PATTERN.findall(text) == bpe_transducer.WORD_PATTERN.findall(text)


def test_transducer_knows_its_words_only():
    words = [b"tap", b"taps", b"top", b"tops", b"t", "é".encode()]
    table = bpe_transducer.Transducer(bpe_transducer.Transducer.compiled({word: (i, i) for i, word in enumerate(words)}))
    assert len(table.final) == 6  # equal endings share their states
    others = ["", "ta", "tapss", "x", "è"]
    found = table.find(pa.array([*(word.decode() for word in words), *others])).tolist()
    assert [table.ids[table.starts[place]] for place in found[: len(words)]] == list(range(len(words)))
    assert found[len(words) :] == [-1] * len(others)


def test_gallop_equals_binary_search():
    draw = random.Random(4)
    for _ in range(2000):
        long = sorted(draw.sample(range(80), draw.randint(1, 40)))
        short = sorted(draw.sample(range(long[-1] + 1), draw.randint(0, min(12, long[-1] + 1))))
        assert token_alignment.gallop(short, long) == [bisect_left(long, value) for value in short]


def ends(ids, token_bytes):
    """(start, end, id) of every token."""
    spans, at = [], 0
    for i in ids:
        spans.append((at, at + len(token_bytes[i]), i))
        at = spans[-1][1]
    return spans


def test_alignment_equals_plain_loops(docs, texts):
    first, second, _ = token_alignment.vocabularies(FOLDER)
    bytes_a, bytes_b = first.tokens.to_pylist(), second.tokens.to_pylist()
    encode_a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode_a.encode_special_tokens = True
    encode_b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    expected, count = {}, Counter()
    for i, text in enumerate(texts):
        a, b = encode_a.encode(" " + (text or ""), add_special_tokens=False).ids, encode_b.encode(text or "")
        if not text or b"".join(bytes_b[x] for x in b) != (" " + text).encode():
            expected[i] = (0, 0, [], "")
            continue
        a, b = ends(a, bytes_a), ends(b, bytes_b)
        links = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e] if len(a) < 2000 else None
        both = {e for _, e, _ in a} & {e for _, e, _ in b}
        groups, left, right = [], iter(a), iter(b)
        for end in sorted(both):
            sides = []
            for side in (left, right):
                own = []
                for _, e, x in side:
                    own.append(str(x))
                    if e == end:
                        break
                sides.append(",".join(own))
            groups.append("|".join(sides))
        expected[i] = (len(a), len(b), links, ";".join(groups))
        if links is not None:
            count.update(set(links))
    aligned = token_alignment.align_tokens(docs, FOLDER).where("doc_id != 4")
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    found = {row["doc_id"]: row for row in token_alignment.with_pair_counts(aligned).collect()}
    for i, (n_a, n_b, links, groups) in expected.items():
        if i != 4:  # the very long word, whose links are too many for plain loops
            best = sum(count[link] == most[link[0]] for link in links)
            row = found[i]
            assert (row["n_a"], row["n_b"], row["n_links"], row["groups"]) == (n_a, n_b, len(links), groups)
            assert (row["n_best"], row["count_sum"]) == (best, sum(count[link] for link in links))


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert token_alignment.with_pair_counts(token_alignment.align_tokens(none, FOLDER)).count() == 0
    assert bpe_transducer.decode_documents(bpe_transducer.encode_documents(none, FOLDER), FOLDER).count() == 0
