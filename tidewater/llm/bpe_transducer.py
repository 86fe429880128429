"""Encode texts with a byte-pair vocabulary through a lexicon of frequent words, and decode them again.

A corpus repeats its words. Those that make up a fair share of it are merged once, on the driver, and
compiled into a minimal acyclic transducer: an automaton over the bytes of words in which equal
endings share their states. Every arc carries the number of words that come before those behind it,
so the sum along a word's path is the word's place in a table of token ids. The transducer is one flat
file that executors map into memory. All distinct words of a few megabytes of text walk it together.
Words that it doesn't know are merged exactly, so the lexicon decides the speed and never the result.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.stored import stored
from tidewater.llm.wordhash import slices, text_bytes
from tidewater.session import checkpoint_root
from tidewater.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# The same for lower-case ASCII texts, in which the standard library finds words faster.
ASCII_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
WORD_END = "</w>"
NO_MERGE = 1 << 31
LONG_WORD = 100  # bytes
DECODED_AT_ONCE = 1 << 19  # tokens

# A word is in the lexicon if it makes up this share of all words, so there are at most 1 / share.
LEXICON_SHARE = 2e-6


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    letters, spare = [], 256
    for byte in range(256):
        prints = 33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173
        letters.append(chr(byte if prints else spare))
        spare += not prints
    return letters


class Vocabulary:
    """Token ids, merges in their order, and the strings of special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids = data["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        names = {i: token for token, i in (ids | self.special).items()}
        self.tokens = pa.array([names.get(i) for i in range(1 + max(names))])
        self.inner = [ids[letter] for letter in _byte_letters()]
        self.last = [ids[letter + WORD_END] for letter in _byte_letters()]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(data["model"]["merges"])}
        self.merged = [ids[a + b] for a, b in data["model"]["merges"]]
        # For many words at once: merged tokens, and pairs as numbers in ascending order with their ranks.
        self.merged_tokens = np.array(self.merged, np.int64)
        pairs = np.array([(a << 32 | b, rank) for (a, b), rank in self.ranks.items()], np.int64).reshape(-1, 2)
        self.pairs, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.path = path

    @cached_property
    def library(self) -> Tokenizer:
        """The library's own tokenizer, loaded for the first text that needs it."""
        return Tokenizer.from_file(self.path)

    def words(self, text: str) -> list[str]:
        """The words of a text in the form in which they are merged; special tokens stay as they are."""
        if "<|" in text:
            parts = self.split_special.split(text)
            return [word for part in parts for word in ([part] if part in self.special else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_PATTERN.findall(text.lower())
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            # Versions of Unicode differ in characters that Python doesn't know, so the library judges them.
            text = self.library.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        # Lower-casing goes letter by letter, without the form that a sigma has at a word's end.
        return WORD_PATTERN.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, word: str) -> list[int]:
        """The token ids of one word: the earliest merge that fits comes first, the leftmost of equals."""
        if word in self.special:
            return [self.special[word]]
        data = word.encode()
        ids = [self.inner[byte] for byte in data[:-1]] + [self.last[data[-1]]]
        return self._merge_long(ids) if len(ids) > LONG_WORD else self._merge_short(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of merges and links between tokens, for which length hardly matters."""
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        waiting = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapify(waiting)
        while waiting:
            rank, i, pair = heappop(waiting)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (ids[left], ids[right]) in self.ranks:
                    pair = ids[left], ids[right]
                    heappush(waiting, (self.ranks[pair], left, pair))
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pairs, self.pair_ranks[found], NO_MERGE)

    def merge_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of many words, one word after the other, and how many each word has.

        As :meth:`merge`, but all words make their next merge together. Very long words and special
        tokens are merged one by one.
        """
        data, offsets = text_bytes(words)
        sizes = np.diff(offsets)
        tokens, alive = np.array(self.inner)[data], np.ones(len(data), bool)
        tokens[offsets[1:] - 1] = np.array(self.last)[data[offsets[1:] - 1]]
        alone = (sizes > LONG_WORD) | pc.is_in(words, pa.array(self.special, pa.string())).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(alone).tolist():
            own = self.merge(words[i].as_py())
            tokens[offsets[i] : offsets[i] + len(own)] = own
            alive[offsets[i] + len(own) : offsets[i + 1]] = False

        # Tokens of the words that may have merges left: their places, ids, and ranks with the next one.
        left = sizes[~alone]
        places = _ranges(offsets[:-1][~alone], left)
        ids = tokens[places]
        ranks = np.append(self._ranks(ids[:-1], ids[1:]), NO_MERGE)[: len(ids)]
        ranks[np.cumsum(left) - 1] = NO_MERGE
        while len(left):
            ends = np.cumsum(left)
            best = np.minimum.reduceat(ranks * len(ranks) + np.arange(len(ranks)), ends - left)
            rank, at = np.divmod(best, len(ranks))
            fits = rank < NO_MERGE
            rank, at, first, last = rank[fits], at[fits], (ends - left)[fits], ends[fits] - 1
            ids[at] = tokens[places[at]] = self.merged_tokens[rank]
            alive[places[at + 1]] = False
            ranks[at] = NO_MERGE
            before, after = at[at > first], at[at + 1 < last]
            ranks[before - 1] = self._ranks(ids[before - 1], ids[before])
            ranks[after] = self._ranks(ids[after], ids[after + 2])
            stay = np.repeat(fits, left)
            stay[at + 1] = False
            places, ids, ranks, left = places[stay], ids[stay], ranks[stay], left[fits] - 1
        return tokens[alive], np.diff(np.append(0, np.cumsum(alive))[offsets])


@lru_cache(maxsize=2)
def vocabulary(folder: str) -> Vocabulary:
    return Vocabulary(os.path.join(folder, VOCABULARY))


class Transducer:
    """A minimal acyclic automaton from words to token ids, laid out as one array of 32-bit integers."""

    def __init__(self, data: np.ndarray) -> None:
        arcs, states, words = data[:3].tolist()
        sizes = [arcs, arcs, arcs, states, words + 1]
        # An arc's key is its state times 256 plus its byte; keys ascend.
        self.keys, self.targets, self.earlier, self.final, self.starts, self.ids = np.split(data[3:], np.cumsum(sizes))

    @staticmethod
    def compiled(lexicon: dict[bytes, tuple[int, ...]]) -> np.ndarray:
        """Add the words in order; a state whose words are all there is replaced by an equal one, if any."""
        known: dict[tuple, int] = {}
        path: list[tuple[list, int]] = [([], 0)]  # arcs and whether a word ends, for every state of the last word

        def close(depth: int, last: bytes) -> None:
            while len(path) > depth + 1:
                arcs, final = path.pop()
                state = known.setdefault((final, *arcs), len(known))
                path[-1][0].append((last[len(path) - 1], state))

        words, last = sorted(lexicon), b""
        for word in words:
            shared = len(os.path.commonprefix([word, last]))
            close(shared, last)
            path += [([], 0) for _ in word[shared:]]
            path[-1] = (path[-1][0], 1)
            last = word
        close(0, last)
        root = (path[0][1], *path[0][0])
        states = [*known, root]  # targets come before their sources
        counts: list[int] = []
        arcs = []
        for state, (final, *own) in enumerate(states):
            below = final
            for byte, target in own:
                arcs.append((state * 256 + byte, target, below))
                below += counts[target]
            counts.append(below)
        table = np.array(arcs, np.int32).reshape(-1, 3)
        ids = [lexicon[word] for word in words]
        starts = np.append(0, np.cumsum([len(own) for own in ids]))
        parts = [[len(arcs), len(states), len(words)], *table.T, [state[0] for state in states], starts, *ids]
        return np.concatenate([np.asarray(part, np.int32) for part in parts])

    def find(self, words: pa.Array) -> np.ndarray:
        """Every word's place in the lexicon, or -1. All words take their next step together."""
        data, offsets = text_bytes(words)
        lengths, places = np.diff(offsets), np.full(len(words), -1, np.int64)
        walking = np.arange(len(words)) if len(self.keys) else np.zeros(0, np.int64)
        states, sums = np.full(len(walking), len(self.final) - 1), np.zeros(len(walking), np.int64)
        depth = 0
        while len(walking):
            ended = lengths[walking] == depth
            done = ended & (self.final[states] == 1)
            places[walking[done]] = sums[done]
            walking, states, sums = walking[~ended], states[~ended], sums[~ended]
            keys = states * 256 + data[offsets[walking] + depth]
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            fits = self.keys[arcs] == keys
            walking, arcs = walking[fits], arcs[fits]
            states, sums = self.targets[arcs].astype(np.int64), sums[fits] + self.earlier[arcs]
            depth += 1
        return places


@lru_cache(maxsize=2)
def mapped(name: str) -> Transducer:
    """The transducer that Spark brought to this machine; all its workers share the mapped pages."""
    return Transducer(np.memmap(SparkFiles.get(name), np.int32, "r"))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _words(texts: pa.Array, folder: str) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts, and how many each text has."""
    known = vocabulary(folder)
    words = [known.words(text or "") for text in texts.to_pylist()]
    flat = pa.array(list(chain.from_iterable(words)), pa.string())
    return flat.dictionary_encode(), np.array([len(own) for own in words], np.int64)


def _count(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, _ = _words(part.column("text"), folder)
            counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(counts)], ["word", "n"])


def _encode(batches: Iterator[pa.RecordBatch], folder: str, lexicon: str) -> Iterator[pa.RecordBatch]:
    known = mapped(lexicon)
    for batch in batches:
        for part in slices(batch, "text"):
            words, counts = _words(part.column("text"), folder)
            places = known.find(words.dictionary)
            seen = places >= 0
            new, new_lengths = vocabulary(folder).merge_all(words.dictionary.filter(pa.array(~seen)))
            # The ids of unseen words follow those of the lexicon.
            ids = np.concatenate([known.ids, new.astype(np.int32)])
            lengths, starts = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
            starts[seen], lengths[seen] = known.starts[places[seen]], np.diff(known.starts)[places[seen]]
            lengths[~seen] = new_lengths
            starts[~seen] = len(known.ids) + np.cumsum(lengths[~seen]) - lengths[~seen]
            index = words.indices.to_numpy()
            tokens = ids[_ranges(starts[index], lengths[index])]
            ends = np.append(0, np.cumsum(lengths[index]))[np.append(0, np.cumsum(counts))]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    tokens = vocabulary(folder).tokens
    for batch in batches:
        for part in slices(batch, "ids", DECODED_AT_ONCE):
            ids = part.column("ids")
            lists = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens.take(ids.flatten()))
            yield part.append_column("decoded", pc.binary_join(lists, " "))


def frequent_words(docs: DataFrame, tokenizer_dir: str, share: float = LEXICON_SHARE) -> DataFrame:
    """(word, n): the words that make up at least `share` of all words in `docs`, which are at most 1 / share."""
    counts = docs.select("text").mapInArrow(partial(_count, folder=tokenizer_dir), "word string, n long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= total * share)


def compile_lexicon(docs: DataFrame, tokenizer_dir: str, share: float = LEXICON_SHARE) -> str:
    """Compile the frequent words of `docs` into a transducer on every executor; return its file name.

    The file lies in the shared folder. Spark copies it to each executor, later ones too.
    """
    spark = docs.sparkSession
    words = [row["word"] for row in frequent_words(docs, tokenizer_dir, share).collect()]
    known = vocabulary(tokenizer_dir)
    data = Transducer.compiled({word.encode(): tuple(known.merge(word)) for word in words})
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/tidewater/{name}"
    store, target = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(target), recursive=True)
    with store.open_output_stream(target) as file:
        file.write(data.tobytes())
    spark.sparkContext.addFile(path)
    return name


def encode_documents(docs: DataFrame, tokenizer_dir: str, share: float = LEXICON_SHARE) -> DataFrame:
    """(doc_id, ids): the token ids of every text, as the tokenizers library gives them.

    `docs` has doc_id (integer) and text; other columns are ignored. `tokenizer_dir` holds the
    vocabulary and is the same on every executor. Strings of special tokens in a text are those
    tokens; none are added.

    Null, empty and blank texts have no ids. Repeated rows are encoded as often as they occur. An
    empty table gives an empty result.
    """
    lexicon = compile_lexicon(docs, tokenizer_dir, share)
    encode = partial(_encode, folder=tokenizer_dir, lexicon=lexicon)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Add `decoded` to rows of (doc_id, ids): the tokens joined by blanks, word ends and special ones included."""
    columns = encoded.select("doc_id", "ids")
    return columns.mapInArrow(partial(_decode, folder=tokenizer_dir), "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and hash of every document's token ids, and hash of the text they decode to."""
    folder = os.environ["TOKENIZER_DIR"]
    encoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), folder), folder)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
