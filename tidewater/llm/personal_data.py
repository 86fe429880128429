"""Find personal data, and the words that give it away, with DataFrame functions only.

E-mail and IP addresses, card and phone numbers are found by their form. Masking them may not be
enough: a word that occurs almost only near one address reveals it. The corpus tells which words do.
For a word t and a protected value e, the numbers of texts with t near e and with t anywhere estimate
how surely t discloses e, that is the chance P(e | t) that a text with t holds e:

    disclosure = together / (everywhere + doubt)

Rare words stand near any value by chance, and most of them once in the corpus. The doubt is the number
of such words that chance alone puts near a value. Where words that occur once are common, one of them
proves nothing; where they are the exception, as a name in plain reports, it does. A second text with
both removes the doubt. The estimate doesn't change with the size of the corpus. Exact copies of a text
count once. Words above a threshold are generalised, and above a higher one removed, in the documents
that hold e.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import spans as spans_of
from tidewater.llm.stored import stored
from tidewater.sources.tables import read_table

KNOWN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*KNOWN_KINDS, "general", "removed"]

# Possessive quantifiers never give characters back, so a long text costs one pass. A match begins
# where its run of characters does, or where the last match ended.
_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?+[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_WORD = r"\p{L}++"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
CONTEXT_CHARS = 100
# The doubt that remains however clear the case: so many texts with the word and without the value.
LEAST_DOUBT = 0.2
# Words that disclose a value so surely are generalised, or removed.
GENERALISE, REMOVE = 0.8, 0.95
# A long list of finds is summed up in blocks of this length.
BLOCK = 256


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double, less 9 above 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _is_card(found: Column) -> Column:
    return F.length(_digits(found)).between(12, 19) & _passes_luhn(_digits(found))


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times and computes it once."""
    return F.transform(F.array(value), use)[0]


def _running_sum(lengths: Column) -> Column:
    """For every number in an array, the sum up to it.

    An array is copied when it grows. Within blocks, and from block to block, copies stay short, so the
    time is in proportion to the length.
    """

    def grown(values: Column, start: Column) -> Column:
        begin = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("sums"))
        add = lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.array_append(done["sums"], done["sum"] + x).alias("sums"))
        return F.aggregate(values, begin, add, lambda done: done["sums"])

    def over(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, x: total + x))
        before = F.concat(F.array(F.lit(0)), grown(totals, F.lit(0)))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), grown))

    last = F.call_function("div", F.size(lengths) - 1, F.lit(BLOCK)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(lengths, k * BLOCK + 1, F.lit(BLOCK)))
    return F.when(F.size(lengths) > 0, _once(blocks, over)).otherwise(F.array().cast("array<int>"))


def _finds(text: Column, pattern: str) -> Column:
    """Every match with the text before it, since the last match, and the text after it, up to the next."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def joined(gaps: Column) -> Column:
        after = F.slice(gaps, F.lit(2), F.size(gaps))
        return F.zip_with(
            F.arrays_zip(F.slice(gaps, F.lit(1), F.size(gaps) - 1).alias("before"), after.alias("after")), found,
            lambda gap, match: F.struct(gap["before"].alias("before"), match.alias("match"), gap["after"].alias("after")),
        )

    return _once(F.split(text, pattern, -1), joined)


def _spans(text: Column, pattern: str, kind: Callable[[Column], Column]) -> Column:
    """Spans of all matches for which `kind` gives a kind. Their places follow from the gaps between them."""

    def placed(finds: Column) -> Column:
        ends = _running_sum(F.transform(finds, lambda x: F.length(x["before"]) + F.length(x["match"])))
        spans = F.zip_with(finds, ends, lambda x, end: F.struct(
            kind(x["match"]).alias("kind"), (end - F.length(x["match"])).alias("start"), end.alias("end")
        ))
        return F.filter(spans, lambda s: s["kind"].isNotNull())

    return _once(_finds(text, pattern), placed)


def _known_kinds(text: Column) -> list[tuple[str, str, Column, Callable[[Column], Column]]]:
    """Each kind with its pattern, a cheap test that most texts fail, and the rule for its matches."""
    return [
        ("email", _EMAIL, F.contains(text, F.lit("@")), lambda found: found.isNotNull()),
        ("ip", _IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), lambda found: found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        ("card", _CARD, text.rlike(r"[0-9](?:[\x20-]?+[0-9]){11}"), _is_card),
        ("phone", _PHONE, F.contains(text, F.lit("+")), _is_phone),
    ]


def known_spans(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card and phone numbers in a text."""
    none = F.array().cast(spans_of.SPANS)
    found = [
        F.when(likely, _spans(text, pattern, lambda m, k=kind, v=valid: F.when(v(m), F.lit(k)))).otherwise(none)
        for kind, pattern, likely, valid in _known_kinds(text)
    ]
    return F.concat(*found)


def known_values(text: Column) -> Column:
    """The protected values in a text, each with the words around it."""
    none = F.array().cast("array<struct<value: string, words: array<string>>>")
    value = lambda x: F.struct(x["match"].alias("value"), _nearby(x).alias("words"))
    found = [
        F.when(likely, F.transform(F.filter(_finds(text, pattern), lambda x: valid(x["match"])), value)).otherwise(none)
        for _, pattern, likely, valid in _known_kinds(text)
    ]
    return F.concat(*found)


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def _nearby(find: Column) -> Column:
    """The words around a match, up to its neighbours, in lower case; words cut by the window's edge are left out."""
    before = F.when(
        F.length(find["before"]) > CONTEXT_CHARS, F.regexp_replace(F.substring(find["before"], -CONTEXT_CHARS, CONTEXT_CHARS), r"^\p{L}*+", "")
    ).otherwise(find["before"])
    after = F.when(
        F.length(find["after"]) > CONTEXT_CHARS, F.regexp_replace(F.substring(find["after"], 1, CONTEXT_CHARS), r"(?<!\p{L})\p{L}++$", "")
    ).otherwise(find["after"])
    return _words(F.concat(before, F.lit(" "), after))


def revealing_words(docs: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """(value, word, disclosure) of the words that reveal a protected value.

    `found` has (value, words, copy) for each place of a protected value; `copy` is the same for exact
    copies of a text.
    """
    near = found.select("value", "copy", F.explode("words").alias("word")).distinct()
    pairs = near.groupBy("value", "word").agg(F.count("*").alias("together"))
    # Stored, so that Spark can split the joins for words near many values and values near many words.
    words = docs.select("text").distinct().select(F.explode(_words(F.col("text"))).alias("word"))
    words = stored(words.groupBy("word").agg(F.count("*").alias("everywhere")), "texts-by-word")
    values = found.select("value", "copy").distinct().groupBy("value").agg(F.count("*").alias("value_texts"))
    known = pairs.join(words, "word").join(stored(values, "texts-by-value"), "value")
    texts = docs.select(F.xxhash64("text")).distinct().count()
    # How many words that occur in one text only chance puts near a value.
    once = words.agg(F.count_if(F.col("everywhere") == 1) / F.sum("everywhere")).first()[0] or 0.0
    by_chance = once * (found.agg(F.avg(F.size("words"))).first()[0] or 0.0)
    doubt = LEAST_DOUBT + by_chance * F.pow(F.col("value_texts") / F.lit(max(1, texts)), F.col("together") - 1)
    disclosure = F.col("together") / (F.col("everywhere") + doubt)
    return known.select("value", "word", disclosure.alias("disclosure")).where(F.col("disclosure") >= least)


def _revealing_by_document(docs: DataFrame, least: float) -> DataFrame:
    """(doc_id, revealing): for documents with protected values, a map from revealing words to their disclosure."""
    text = F.col("text")
    places = docs.select("doc_id", "text", known_values(text).alias("places")).select(
        "doc_id", F.xxhash64("text").alias("copy"), "places", F.when(F.size("places") > 0, _words(text)).alias("own_words")
    )
    places = stored(places, "protected-values").where(F.size("places") > 0)
    found = places.select("doc_id", "copy", F.inline("places"))
    revealing = stored(revealing_words(docs, found, least), "revealing-words")
    # By word first: a word reveals few values, but a common value can have many words.
    held = places.select("doc_id", F.explode("own_words").alias("word")).distinct().join(revealing, "word")
    held = held.join(found.select("doc_id", "value").distinct(), ["doc_id", "value"])
    held = held.groupBy("doc_id", "word").agg(F.max("disclosure").alias("disclosure"))
    held = held.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "disclosure"))).alias("revealing"))
    return stored(held, "revealing-by-document")


def _with_revealing(docs: DataFrame, generalise: float) -> DataFrame:
    """Add the map `_revealing` to documents: the words that disclose a value held there. Null where there are none."""
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    held = _revealing_by_document(own, generalise).select(
        F.col("doc_id").alias("_held_by"), F.col("revealing").alias("_revealing")
    )
    return docs.join(held, docs["doc_id"].cast("long") == held["_held_by"], "left").drop("_held_by")


def _word_kind(remove: float) -> Callable[[Column], Column]:
    disclosure = lambda word: F.try_element_at("_revealing", F.lower(word))
    return lambda word: F.when(disclosure(word) >= remove, F.lit("removed")).when(disclosure(word).isNotNull(), F.lit("general"))


def with_personal_data(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Add a column `spans` to documents: where personal data and the words that reveal it stand.

    `docs` has doc_id (integer) and text; a column `spans` of its own is replaced. Spans are (kind,
    start, end) in code points, end exclusive. Kinds: `email`, `ip`, `card` and `phone`, and for
    words that disclose one of these in the document, `general` (to be generalised) and `removed`.

    Null and empty texts have no spans. Repeated rows are searched as often as they occur, and rows
    that share a doc_id share the values whose revealing words are looked for. An empty table gives
    an empty result.
    """
    text, none = F.coalesce("text", F.lit("")), F.array().cast(spans_of.SPANS)
    words = F.when(F.col("_revealing").isNotNull(), _spans(text, _WORD, _word_kind(remove))).otherwise(none)
    return _with_revealing(docs, generalise).withColumn("spans", F.concat(known_spans(text), words)).drop("_revealing")


def _replaced(text: Column, pattern: str, label: Callable[[Column], Column]) -> Column:
    """The text with every match replaced for which `label` gives a text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    piece = lambda gap, match: F.concat(gap, F.coalesce(label(match), match, F.lit("")))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), found, piece), "")


def remove_personal_data(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Documents with personal data and revealing words replaced in `text`, and `n_chars` to match.

    Values and generalised words become their kind in brackets; removed words leave nothing. Where kinds
    overlap, the first of e-mail, IP, card and phone is replaced. All rows and columns of `docs` are kept.
    Texts without finds, null ones too, stay as they are.
    """
    clean = _with_revealing(docs, generalise).withColumn("_original", F.col("text"))
    text = F.col("text")
    for kind, pattern, likely, valid in _known_kinds(text):
        masked = _replaced(text, pattern, lambda m, k=kind, v=valid: F.when(v(m), F.lit(f"[{k}]")))
        clean = clean.withColumn("text", F.when(likely, masked).otherwise(text))
    kind = _word_kind(remove)
    label = lambda word: F.when(kind(word) == "removed", F.lit("")).when(kind(word) == "general", F.lit("[general]"))
    # The labels of values are no words of the text.
    words = rf"\[(?:{'|'.join(KNOWN_KINDS)})\]|{_WORD}"
    clean = clean.withColumn("text", F.when(F.col("_revealing").isNotNull(), _replaced(text, words, label)).otherwise(text))
    if "n_chars" in docs.columns:
        changed = ~text.eqNullSafe(F.col("_original"))
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by form, and where it and the words revealing it stand."""
    found = with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = spans_of.of_kinds(F.col("spans"), KNOWN_KINDS)
    return found.select(
        "doc_id",
        *(spans_of.count(F.col("spans"), kind).alias(f"n_{kind}") for kind in KNOWN_KINDS),
        F.sha2(spans_of.listed(known, KINDS), 256).alias("base_sha256"),
        spans_of.listed(F.col("spans"), KINDS).alias("spans"),
    )
