"""Score texts for toxicity by abusive words, misspelled ones too, and by how they are used.

The lexicon is learned from labelled documents: words and word stems that stand almost only in toxic
ones. It is a trie. Intersected with Levenshtein automata it accepts stems as they are and whole
words with one letter changed, missing or added. The product automaton is made deterministic as
texts ask for its states, so that most words are rejected after a few steps.

A find inside quotation marks is no abuse of its own. How much plain, misspelled and quoted finds say
about a text is learned from the labelled documents as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.stored import stored
from tidewater.sources.tables import read_table

# Labelled documents of each class to learn from, at most.
SAMPLE_DOCS = 3000

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…¡¿"
OPENING, CLOSING = "\"«„“‘", "\"»“”’"
QUOTED_WITHIN = 12  # words on either side


class Lexicon:
    """A trie of terms, run against words by a lazily built deterministic automaton.

    `stems` match every word that begins with them; `words` also match with one edit.
    """

    def __init__(self, stems: list[str], words: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.stem_ends: set[int] = set()
        self.word_ends: set[int] = set()
        for terms, ends in ((stems, self.stem_ends), (words, self.word_ends)):
            for term in terms:
                node = 0
                for letter in term:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                    node = self.children[node][letter]
                ends.add(node)
        # A state is a set of (trie node, edits so far); its number is its place in `states`.
        self.states: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.start = self._number(self._closed({(0, 0)}))

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what a missing letter allows: a step in the trie without one in the word."""
        missing = {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}
        return frozenset(state | missing)

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _step(self, number: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[number]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))  # an added letter
                after |= {(child, 1) for child in self.children[node].values()}  # a changed one
        self.steps[number][letter] = to = self._number(self._closed(after)) if after else -1
        return to

    def match(self, word: str) -> str | None:
        """`exact`, `misspelled` or None."""
        at = self.start
        for letter in word:
            to = self.steps[at].get(letter)
            at = self._step(at, letter) if to is None else to
            if at < 0:
                return None
            if any(not edits and node in self.stem_ends for node, edits in self.states[at]):
                return "exact"
        ends = {edits for node, edits in self.states[at] if node in self.word_ends}
        return "exact" if 0 in ends else "misspelled" if ends else None


def finds(text: str, lexicon: Lexicon, clean: set[str]) -> Counter:
    """How many plain, misspelled and quoted finds a text has. `clean` remembers words without one."""
    tokens = text.lower().split()
    found: Counter = Counter()
    hits = {}
    for token in set(tokens) - clean:
        kind = lexicon.match(token.strip(PUNCTUATION))
        if kind:
            hits[token] = kind
        else:
            clean.add(token)
    if hits:
        for i, token in enumerate(tokens):
            if token in hits:
                before, after = tokens[max(0, i - QUOTED_WITHIN) : i + 1], tokens[i : i + QUOTED_WITHIN + 1]
                opened = next((t for t in reversed(before) if t[0] in OPENING or t[-1] in CLOSING), None)
                closed = next((t for t in after if t.rstrip(".,;!?")[-1:] in tuple(CLOSING)), None)
                quoted = opened is not None and opened[0] in OPENING and closed is not None
                found["quoted" if quoted else hits[token]] += 1
    if len(clean) > 1_000_000:
        clean.clear()
    return found


def _stems(batches: Iterator[pa.RecordBatch], shortest: int = 4, longest: int = 7) -> Iterator[pa.RecordBatch]:
    """Count the documents of each class that have a word, or a word with a stem."""
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = {token.strip(PUNCTUATION) for token in (text or "").lower().split()}
            terms = {word[:n] + "*" for word in words for n in range(shortest, longest + 1) if len(word) > n}
            counts[toxic].update(terms | {word for word in words if len(word) >= shortest})
        rows = [(term, n, 0) for term, n in counts[1].items()] + [(term, 0, n) for term, n in counts[0].items()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)] if rows else [[], [], []], ["term", "toxic", "clean"])


def _choose(terms: list[tuple[str, int, int]]) -> tuple[list[str], list[str]]:
    """Stems and words of the lexicon; a term that a shorter stem covers is left out."""
    stems, words = [], []
    for term, *_ in sorted(terms, key=lambda t: (len(t[0].rstrip("*")), t[0])):
        bare = term.rstrip("*")
        if not any(bare.startswith(stem) for stem in stems):
            (stems if term.endswith("*") else words).append(bare)
    return stems, words


def state_of(found: Counter) -> str:
    return f"{min(found['exact'], 3)}{min(found['misspelled'], 2)}{min(found['quoted'], 1)}"


class Model:
    """The lexicon, and the chance of each state of finds to be toxic."""

    def __init__(self, lexicon: tuple[list[str], list[str]], seen: dict[str, tuple[int, int]], prior: float, sampled: tuple[int, int]) -> None:
        self.lexicon = lexicon
        self.prior = min(max(prior, 1e-4), 1 - 1e-4)
        self.seen, self.sampled = seen, sampled

    def score(self, found: Counter) -> float:
        """Bayes' rule on the finds' state; unseen states lean on the number of plain finds."""
        toxic, clean = self.seen.get(state_of(found), (0, 0))
        lean = 0.5 * (found["exact"] > 0)
        odds = (toxic + 0.1 + lean) / (self.sampled[0] + 1) * (self.sampled[1] + 1) / (clean + 0.1)
        odds *= self.prior / (1 - self.prior) * (1 + 0.01 * math.log1p(sum(found.values())))
        return odds / (1 + odds)


def _states(batches: Iterator[pa.RecordBatch], lexicon: tuple[list[str], list[str]]) -> Iterator[pa.RecordBatch]:
    built, clean = Lexicon(*lexicon), set()
    for batch in batches:
        states = [state_of(finds(text or "", built, clean)) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(states, pa.string()), batch.column("toxic")], ["state", "toxic"])


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    built, clean = Lexicon(*model.lexicon), set()
    for batch in batches:
        scores = [model.score(finds(text.as_py() or "", built, clean)) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from documents with a label (doc_id, toxic 0 or 1), SAMPLE_DOCS of each class at most.

    The sample is drawn by a hash of doc_id. Without toxic examples the lexicon is empty, and every
    text gets the same low score.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
    shares = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    sides = [labels.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for side in (0, 1)]
    chosen = sides[0].unionByName(sides[1]).dropDuplicates(["doc_id"])
    sample = stored(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    sampled = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sampled.get(1, 0), sampled.get(0, 0)
    terms = sample.mapInArrow(_stems, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # In a hundredth of the toxic texts, and fifty times as frequent there as in clean ones.
    telling = terms.where(F.col("toxic") >= max(3, toxic / 100)).where(F.col("toxic") * (clean + 1) >= 50 * (F.col("clean") + 0.1) * (toxic + 1))
    lexicon = _choose([tuple(row) for row in telling.orderBy(F.desc("toxic"), "term").limit(2000).collect()])
    counted = sample.mapInArrow(partial(_states, lexicon=lexicon), "state string, toxic int").groupBy("state")
    rows = counted.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).collect()
    seen = {row["state"]: (row["toxic"], row["all"] - row["toxic"]) for row in rows}
    return Model(lexicon, seen, shares.get(1, 0) / max(1, sum(shares.values())), (toxic, clean))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every text, from 0 to 1.

    Only the text is looked at, all of it. Null and empty texts get the score of a text without
    finds. Repeated rows are scored as often as they occur.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_score, model=model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fourth of the labelled ones is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
