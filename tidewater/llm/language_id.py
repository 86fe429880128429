"""Identify the language of texts by weighing several kinds of evidence with Bayes' rule.

- The text: a naive Bayes model of letter trigrams, learned from a sample of every declared language.
- The language that the document's markup or metadata declares, which is sometimes wrong.
- The address: what its host and its suffix usually hold. Hosts with few documents lean on their
  suffix, and rare suffixes on the whole corpus. All counts come from grouped aggregation.

A text may also be in none of these languages. It then has far less likely trigrams than the language's
own texts, or is no better explained than by chance, and this alternative wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.stored import stored
from tidewater.llm.wordhash import slices, text_bytes
from tidewater.sources.tables import read_table

SAMPLE_DOCS = 2000  # different texts to learn each language's trigrams from, about
FEATURES = 1 << 15
CELLS = 1 << 22  # trigrams times languages that are looked up at once

# Trigrams overlap, so they say less than independent ones would.
TRIGRAM_WEIGHT = 0.2
# How often a declared language is right, and how many documents a level above counts for.
DECLARED_RIGHT = 0.9
LEVEL_WEIGHT = 20.0
# A text in an unknown language: how often one is expected, and how much less likely its trigrams are on
# average (natural logarithm) than those of texts in the language that it resembles most.
UNKNOWN_SHARE = 0.01
UNKNOWN_GAP = 2.5

_LETTER = np.array([chr(b).lower().encode()[0] if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256)], np.int64)

_BLANKS = (32 * 1_000_003 + 32 * 8191 + 32 * 31) % FEATURES  # three blanks say nothing


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of letters, and where each text's begin; other characters count as blanks."""
    data, offsets = text_bytes(texts)
    letters = _LETTER[data]
    grams = np.full(len(letters), _BLANKS, np.int64)
    if len(letters) > 2:
        grams[:-2] = (letters[:-2] * 1_000_003 + letters[1:-1] * 8191 + letters[2:] * 31) % FEATURES
    return grams, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, offsets = _trigrams(batch.column("text"))
        languages = np.array(batch.column("declared").to_pylist(), object)
        owner = np.repeat(languages, np.diff(offsets))
        for language in sorted(set(languages.tolist())):
            counts = np.bincount(grams[owner == language], minlength=FEATURES)
            used = np.flatnonzero(counts)
            arrays = [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(counts[used])]
            yield pa.RecordBatch.from_arrays(arrays, ["language", "feature", "found"])


def _likelihoods(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace the text by the weighted log-likelihood of each language, and its numbers of letters and trigrams."""
    for batch in batches:
        for part in slices(batch, "text"):
            grams, offsets = _trigrams(part.column("text"))
            data, _ = text_bytes(part.column("text"))
            ends = np.append(0, np.cumsum(_LETTER[data] != 32))[offsets]
            told = np.diff(np.append(0, np.cumsum(grams != _BLANKS))[offsets])
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            sums = np.zeros((part.num_rows, table.shape[1]))
            step = max(1, CELLS // table.shape[1])
            for start in range(0, len(grams), step):  # all languages at once, for a stretch of letters
                own = owner[start : start + step]
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                sums[own[first]] += np.add.reduceat(table[grams[start : start + step]], first, axis=0, dtype=np.float64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array((TRIGRAM_WEIGHT * sums).ravel()), table.shape[1]).cast(pa.list_(pa.float64()))
            names = [name for name in part.schema.names if name != "text"]
            arrays = [*(part.column(name) for name in names), lists, pa.array(np.diff(ends), pa.int64()), pa.array(told, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "_likelihoods", "_letters", "_trigrams"])


def learn_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log-probabilities of trigrams, and the average that marks a text as none of theirs.

    Every declared language is learned, from all its texts or from a sample drawn by a hash of the text.
    """
    declared = docs.where("declared is not null and text is not null").select("declared", "text")
    sizes = declared.groupBy("declared").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = stored(sizes, "texts-by-language")
    languages = sorted(row["declared"] for row in sizes.collect())
    # A hash is a fraction of 2^63 here, so that the smallest share of the largest corpus can be drawn.
    drawn = F.xxhash64("text").bitwiseAND(F.lit(2**63 - 1)) / F.lit(2.0**63) < SAMPLE_DOCS / F.col("texts")
    sample = declared.join(F.broadcast(sizes), "declared").where((F.col("texts") <= SAMPLE_DOCS) | drawn).select("declared", "text").distinct()
    counts = sample.mapInArrow(_count, "language string, feature long, found long")
    counts = stored(counts.groupBy("language", "feature").agg(F.sum("found").alias("found")), "trigrams")
    places = {language: i for i, language in enumerate(languages)}
    table = np.zeros((max(1, len(languages)), FEATURES))
    for row in counts.toLocalIterator():
        table[places[row["language"]], row["feature"]] = row["found"]
    table[:, _BLANKS] = 0
    total = np.maximum(1, table.sum(axis=1, keepdims=True))
    # The more kinds of trigrams a language's sample has for its size, the more are still to come.
    new = np.maximum(1, np.count_nonzero(table, axis=1, keepdims=True))
    # What its own texts reach on average: every trigram is rated by the others of the sample.
    own = (table / total * np.log((np.maximum(table - 1, 0) + new / FEATURES) / (total - 1 + new))).sum(axis=1)
    logs = np.log((table + new / FEATURES) / (total + new))
    logs[:, _BLANKS] = 0
    return languages, logs.astype(np.float32), np.maximum(own - UNKNOWN_GAP, -np.log(FEATURES))


def _shares(above: Column) -> Column:
    """Smoothed shares of the languages within a group, leaning on the shares of the level above."""
    return F.transform("counts", lambda n, i: (n + LEVEL_WEIGHT * F.element_at(above, i + 1)) / (F.col("total") + LEVEL_WEIGHT))


def _counts(docs: DataFrame, keys: list[str], languages: list[str]) -> DataFrame:
    """How many documents of each group declare each language, in the order of `languages`."""
    each = docs.groupBy(*keys, "declared").agg(F.count("*").cast("double").alias("n"))
    pair = F.when(F.col("declared").isNotNull(), F.struct("declared", "n"))
    known = each.groupBy(*keys).agg(F.map_from_entries(F.collect_list(pair)).alias("found"))
    counts = F.transform(F.array(*map(F.lit, languages)), lambda code: F.coalesce(F.try_element_at("found", code), F.lit(0.0)))
    known = known.select(*keys, counts.alias("counts"))
    return known.withColumn("total", F.aggregate("counts", F.lit(0.0), lambda a, b: a + b))


def host_priors(docs: DataFrame, languages: list[str]) -> tuple[DataFrame, list[float]]:
    """(host, suffix, prior) by grouped aggregation, and the corpus's own shares.

    A host without declared documents has the shares of its suffix, and so have documents without host.
    """
    row = _counts(docs, [], languages).first()
    whole = [(n + 1) / (row["total"] + len(languages)) for n in row["counts"]]
    start = F.array(*map(F.lit, whole))
    suffixes = _counts(docs.where("suffix is not null"), ["suffix"], languages)
    suffixes = suffixes.select("suffix", _shares(start).alias("above"))
    own = docs.select("host", "suffix", F.when(F.col("host").isNotNull(), F.col("declared")).alias("declared"))
    hosts = _counts(own, ["host", "suffix"], languages).join(suffixes, "suffix", "left")
    hosts = hosts.withColumn("above", F.coalesce("above", start))
    return hosts.select("host", "suffix", _shares(F.col("above")).alias("prior")), whole


def identify_languages(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Replace `text` by what it is written in: language, confidence and accepted.

    `docs` has text, declared (a language code), host and suffix; each may be null, which is no
    evidence. Other columns are kept, unless they bear a name of the result. A text is accepted if it
    has letters and its best language has a probability of at least `least`, against the other languages
    and an unknown one. Texts without letters
    get a language from the other evidence, but are not accepted. If no document declares a language,
    there is nothing to learn from: language and confidence are null and texts are accepted.
    """
    kept = [c for c in docs.columns if c not in ("text", "language", "confidence", "accepted")]
    docs = docs.select(*kept, "text")
    languages, table, unlike = learn_trigrams(docs)
    if not languages:
        return docs.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"), F.lit(True).alias("accepted"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    weighed = docs.mapInArrow(partial(_likelihoods, table=np.ascontiguousarray(table.T)), f"{fields}, _likelihoods array<double>, _letters long, _trigrams long")
    priors, whole = host_priors(docs, languages)
    priors = priors.select(F.col("host").alias("_host"), F.col("suffix").alias("_suffix"), F.col("prior").alias("_prior"))
    weighed = weighed.join(priors, F.col("host").eqNullSafe(F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix")), "left")
    codes = F.array(*map(F.lit, languages))
    prior = F.coalesce("_prior", F.array(*map(F.lit, whole)))
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)

    def evidence(likelihood: Column, i: Column) -> Column:
        said = F.when(F.array_contains(codes, F.col("declared")), F.when(F.element_at(codes, i + 1) == F.col("declared"), DECLARED_RIGHT).otherwise(wrong))
        return likelihood + F.log(F.element_at(prior, i + 1)) + F.log(F.coalesce(said, F.lit(1.0)))

    weighed = weighed.withColumn("_sums", F.transform("_likelihoods", evidence)).withColumn("_best", F.array_max("_sums"))
    total = F.aggregate("_sums", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_best")))
    place = F.array_position("_sums", F.col("_best")).cast("int")
    said = F.when(F.array_contains(codes, F.col("declared")), wrong or 1 - DECLARED_RIGHT).otherwise(1.0)
    unknown = TRIGRAM_WEIGHT * F.col("_trigrams") * F.element_at(F.array(*map(F.lit, unlike.tolist())), place) + F.log(UNKNOWN_SHARE * said)
    # Beyond e^700 a double ends; the confidence is 0 long before.
    confidence = 1 / (total + F.exp(F.least(unknown - F.col("_best"), F.lit(700.0))))
    accepted = (F.col("_letters") > 0) & (unknown < F.col("_best")) & (confidence >= least)
    return weighed.select(*kept, F.element_at(codes, place).alias("language"), confidence.alias("confidence"), accepted.alias("accepted"))


def _documents(docs: DataFrame) -> DataFrame:
    nothing = F.lit(None).cast("string")
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), nothing.alias("suffix"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text, lang, source) whose language is recognised, with all columns.

    Rows that share a doc_id stay if one of them is accepted; rows without doc_id go.
    """
    accepted = identify_languages(_documents(docs)).where("accepted").select("doc_id").distinct()
    return docs.join(accepted, "doc_id", "left_semi").select(docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    found = identify_languages(_documents(read_table(spark, tables_dir, "documents")))
    return found.select("doc_id", "language", "confidence", "accepted")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, its markup and its address."""
    pages = read_table(spark, tables_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"<html[^>]*\blang=[\"']?([a-zA-Z]+)", 1))
    found = identify_languages(pages.select(
        "page_id", F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
    ))
    return found.select("page_id", "language", "confidence", "accepted")
