"""Operators on documents against plain Python, over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    decontamination,
    language_id,
    ngram_join,
    packed,
    personal_data,
    repeated_windows,
    secret_scan,
    sequence_packing,
    spans,
    toxicity,
)

SCHEMA = "doc_id long, text string, component string, spans string"
EMPTY = "doc_id long, text string"


def made_up_texts(n: int = 60) -> list[tuple]:
    """Texts with exact and near copies, shared passages, nulls, blanks and very long words."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdeéß中", k=draw.randint(1, 6)))
    shared = [word() for _ in range(70)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One ", "x" * 50_000, "one two three", "ONE two three"]
    while len(texts) < n:
        words = [word() for _ in range(draw.randint(3, 150))]
        if draw.random() < 0.4:
            words[len(words) // 2 : 1] = shared
        texts.append(" ".join(words))
        if draw.random() < 0.5:  # a near copy
            words[draw.randrange(len(words))] = "changed"
            texts += [" ".join(words), texts[-1]]
    return [(i, text, "other", "other") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5)


def test_components_equal_all_pairs(docs):
    sets, group = {}, {}
    for i, text, *_ in made_up_texts():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        group[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {row[0]: (row[1], row[2]) for row in ngram_join.similar_components(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_family_of_near_copies_is_joined_quickly():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2**40, 45)
    family = set()
    while len(family) < 2000:  # made-up copies with up to two changed words and a cut end
        words = base[: 45 - draw.integers(4)].copy()
        words[draw.integers(0, len(words), draw.integers(3))] = draw.integers(300)
        family.add(frozenset(zlib.crc32(words[k : k + 5].tobytes()) for k in range(len(words) - 4)))
    sets = [np.array(sorted(ngrams), np.uint64) for ngrams in family]
    start = time.process_time()
    links = ngram_join.similar_links(sets, 80)
    assert time.process_time() - start < 5
    values, index = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(ngrams) for ngrams in sets])
    holds = np.zeros((len(sets), len(values)), np.float32)
    holds[np.repeat(np.arange(len(sets)), sizes), index] = 1
    shared = holds @ holds.T
    similar = 100 * shared >= 80 * (sizes[:, None] + sizes - shared)
    assert all(similar[b].sum() > 1 for _, b in links)

    def smallest(linked):
        group = np.arange(len(sets))
        while True:
            new = np.where(linked, group, len(sets)).min(1)
            if (new == group).all():
                return group.tolist()
            group = new

    found = np.eye(len(sets), dtype=bool)
    for a, b in links:
        found[a, b] = found[b, a] = True
    assert smallest(found) == smallest(similar)


def test_groups_of_many_small_sets_are_joined_in_blocks(docs, monkeypatch):
    expected = sorted(ngram_join.similar_components(docs).collect())
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 2)
    assert sorted(ngram_join.similar_components(docs).collect()) == expected


def test_ngrams_are_spread_evenly():
    hashes = np.random.default_rng(4).integers(0, 2**64, 100_000, np.uint64)
    assert np.bincount(ngram_join._partition(hashes, 50), minlength=50).max() < 2 * len(hashes) / 50


def test_one_of_each_group_stays(docs):
    kept = ngram_join.keep_one_of_each(docs)
    texts = [row["text"] for row in kept.collect() if row["text"] and row["text"].strip()]
    assert kept.columns == docs.columns and len(texts) == len(set(texts))


def test_repeats_are_those_of_earlier_documents(docs):
    seen, expected = set(), {}
    for i, text, *_ in made_up_texts():
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    assert {row[0]: tuple(row)[1:] for row in repeated_windows.remove_repeats(docs).collect()} == expected


def test_results_do_not_depend_on_packed_partitions(docs, monkeypatch):
    jobs = (ngram_join.similar_components, repeated_windows.remove_repeats)
    expected = [sorted(job(docs).collect()) for job in jobs]
    monkeypatch.setattr(packed, "PART_BYTES", 500)
    assert packed.partitions(docs) > 100
    for tasks in (3, 1000):
        monkeypatch.setattr(packed, "MOST_TASKS", tasks)
        assert [sorted(job(docs).collect()) for job in jobs] == expected


def test_pieces_hold_every_token_once(docs):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = sequence_packing.pack_documents(docs, folder, length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
        assert piece["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece["ids"]))
    for i, text, *_ in made_up_texts():
        own = sorted(by_doc[i], key=lambda p: p["start"])
        assert [t for p in own for t in p["ids"]] == [*sequence_packing.token_ids(text or "", folder), 0]
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(p["length"] for p in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own) <= 64


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def test_personal_data_equals_plain_search(spark):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 12 <= len(re.sub(r"\D", "", s)) <= 19 and luhn(re.sub(r"\D", "", s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
    }
    draw = random.Random(3)
    # Made-up fragments of personal data, mixed at random.
    bits = ["+", "1", "4", ".", "-", " ", "@", "a", "b.c", "(", "é", "😀", "256.1.1.1", "10.0.0.1", "4111 1111 1111 1111", "+49 (30) 1234567", "x@y.z"]
    rows = [(i, "".join(draw.choices(bits, k=draw.randint(0, 25)))) for i in range(800)] + [(900, None)]
    found = spark.createDataFrame(rows, EMPTY).select("doc_id", spans.listed(personal_data.known_spans(F.coalesce("text", F.lit(""))), personal_data.KINDS))
    for i, listed in found.collect():
        own = [(m.start(), k, m.end(), kind) for k, (kind, (rule, valid)) in enumerate(rules.items()) for m in re.finditer(rule, dict(rows)[i] or "") if valid(m[0])]
        assert listed == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(own))


def test_a_word_that_stands_only_near_an_address_reveals_it(spark):
    # Made-up addresses: one always has the same odd word nearby, in different surroundings.
    rows = [(i, f"{'abcdefgh'[i] * 5} wrote zanzibar to ann@example.org about {'hgfedcba'[i] * 6}") for i in range(8)]
    rows += [(10 + i, f"nothing here {'pqrstuvw'[i] * 5} to bob{i}@example.org wrote about") for i in range(8)]
    clean = personal_data.remove_personal_data(spark.createDataFrame(rows, EMPTY)).orderBy("doc_id").collect()
    assert clean[0]["text"] == "aaaaa wrote  to [email] about hhhhhh"
    assert "wrote about" in clean[-1]["text"]


def test_a_name_that_stands_once_beside_an_address_reveals_it(spark):
    # Made-up people and addresses; the last text with an address is there in many exact copies.
    rows = [(i, f"the report of day {i} was sent on to all") for i in range(300)]
    rows += [(300, "the report was sent to Kim at k1@example.org on day"), (301, "the report was sent to 李明 at k2@example.org on day")]
    rows += [(400 + i, "the report was sent to Wu at k3@example.org on day") for i in range(50)]
    found = personal_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 300")
    hidden = defaultdict(set)
    for i, text, own in found.select("doc_id", "text", "spans").collect():
        hidden[i] = {(text[s["start"] : s["end"]], s["kind"]) for s in own if s["kind"] != "email"}
    assert {word for word, _ in hidden[300]} == {"Kim"} and {word for word, _ in hidden[301]} == {"李明"}
    assert {kind for _, kind in hidden[400]} == {kind for _, kind in hidden[300]} and len(hidden) == 52


def test_random_strings_are_secrets_and_words_are_not(spark):
    # Made-up credentials.
    rows = [(1, 'x password = "hunter2hunter2" y'), (2, "key kJ8x0Qz7Vb3nWm5Lp9Rt end"), (3, "internationalisation_of_everything"), (4, None), (5, "token=abc")]
    found = {r[0]: [tuple(s) for s in r[1]] for r in secret_scan.find_secrets(spark.createDataFrame(rows, EMPTY), os.environ["TOKENIZER_DIR"]).collect()}
    assert found == {1: [("assign", 2, 28)], 2: [("random", 4, 24)], 3: [], 4: [], 5: []}


def test_known_credentials_equal_plain_search():
    either = lambda name: "".join(f"[{c}{c.upper()}]" for c in name)
    names = "|".join([*map(either, ("password", "passwd", "secret", "token")), either("api") + "_?" + either("key")])
    rules = {
        "assign": (f"({names})[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    draw = random.Random(8)
    # Made-up fragments of credentials, mixed at random.
    bits = ["password", "PassWd", "SECRET", "to\u212aen", "token", "api_key", "ApiKey", "=", ":", " ", "'", '"', "\t", "é", "😀", "-", "G", "AKIA", "A7" * 8, "0a" * 6, "f", "x9.y"]
    finds = 0
    for _ in range(20_000):
        text = "".join(draw.choices(bits, k=draw.randint(0, 14)))
        own = [(kind, m.start(), m.end()) for kind, (rule, valid) in rules.items() for m in re.finditer(rule, text) if valid(m)]
        found = secret_scan.find_spans(text, list, 2.0)
        assert [span for span in found if span[0] != "random"] == own, text
        finds += len(own)
    assert finds > 1000  # the fragments do form credentials


def test_contaminated_documents_are_found(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = {(i, item) for item, text in items.collect() if text for i, own in table if text in (own or "")}
    found = decontamination.find_contamination(spark.createDataFrame(table, EMPTY), items).collect()
    assert expected
    assert expected <= {(row["doc_id"], row["item_id"]) for row in found}


def test_contamination_ignores_case_and_punctuation(spark):
    items = spark.createDataFrame([(7, "Où est la forêt d'été que nous avons vue? Elle est là. Près de l'église")], "item_id long, text string")
    rows = [(1, "AVANT!! OÙ EST LA FORÊT D'ÉTÉ QUE NOUS AVONS VUE. ELLE EST LÀ, PRÈS DE L'ÉGLISE!!"), (2, "Où est la forêt"), (3, None)]
    found = decontamination.find_contamination(spark.createDataFrame(rows, EMPTY), items).collect()
    assert [(row["doc_id"], row["item_id"]) for row in found] == [(1, 7)]


def test_held_out_toxicity(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(row["predicted"] == row["toxic"] for row in scored) >= 0.9 * len(scored) > 0


def test_misspelled_terms_match():
    lexicon = toxicity.Lexicon(["badd"], ["fool"])
    assert [lexicon.match(w) for w in ("fool", "fol", "foool", "fopl", "fo", "baddish", "bad", "")] == ["exact", *["misspelled"] * 3, None, "exact", None, None]


def test_declared_languages_are_recognised(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").collect()
    assert sum(row["language"] == row["lang"] for row in found) >= 0.95 * len(found)


def test_texts_in_unknown_languages_are_not_accepted(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.col("lang").alias("declared"))
    draw = random.Random(5)
    texts = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах",
        "人人生而自由在尊严和权利上一律平等他们赋有理性和良心",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler",
        "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=200)),  # made-up random letters
    ]
    other = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(texts)], known.schema)
    docs = known.union(other).select("*", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("suffix"))
    found = {row["doc_id"]: row["accepted"] for row in language_id.identify_languages(docs).collect()}
    assert not any(found[-1 - i] for i in range(len(texts)))
    assert sum(found.values()) >= 0.99 * (len(found) - len(texts))


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCS", 20)
    draw = random.Random(8)
    # Made-up languages: each has its own letters.
    text = lambda letters: " ".join("".join(draw.choices(letters, k=4)) for _ in range(40))
    rows = [(i, text("abcde"), "aa") for i in range(3000)] + [(3000 + i, text("vwxyz"), "vv") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string")
    docs = docs.select("*", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("suffix"))
    found = language_id.identify_languages(docs).where("doc_id >= 3000").collect()
    assert [row["language"] for row in found] == ["vv"] * 3


def test_hosts_without_declared_pages_lean_on_their_suffix(spark):
    rows = [("a.fr", "fr", "fr")] * 50 + [("b.com", "com", "en")] * 500 + [("c.fr", "fr", None), (None, "fr", None), ("d.org", "org", None)]
    priors, whole = language_id.host_priors(spark.createDataFrame(rows, "host string, suffix string, declared string"), ["en", "fr"])
    found = {(row["host"], row["suffix"]): row["prior"] for row in priors.collect()}
    assert found["c.fr", "fr"][1] > 0.7 and found[None, "fr"] == pytest.approx(found["c.fr", "fr"])
    assert found["d.org", "org"] == pytest.approx(whole)


def test_lightly_edited_items_are_found(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").where("size(split(text, ' ')) >= 20").orderBy("item_id").limit(20)
    rows, edited = [], {}
    for item, text in items.select("item_id", "text").collect():
        words = text.split(" ")
        for k in range(len(words) - 3):  # one or two changed words
            changed = [("changed" if i == k or (k % 2 and i == (k + 9) % (len(words) - 3)) else w) for i, w in enumerate(words)]
            edited[len(rows)] = item
            rows.append((len(rows), " ".join(changed)))
    found = decontamination.find_contamination(spark.createDataFrame(rows, EMPTY), items).collect()
    assert len({(r["doc_id"], r["item_id"]) for r in found} & set(edited.items())) >= 0.95 * len(rows)
    assert all(edited[r["doc_id"]] == r["item_id"] for r in found)


def test_random_letters_without_digits_are_secrets(spark):
    # Made-up keys.
    keys = ["kJxQzVbnWmLpRtGhYcDfXs", "qzxvkjwpfhgtbnmrdlcyqs"]
    words = ["AbstractSingletonProxyFactoryBean", "Rechtsschutzversicherungsgesellschaften", "src/main/java/org/apache/spark", "-" * 40]
    rows = [(i, f"see {text} there") for i, text in enumerate(keys + words)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, EMPTY), os.environ["TOKENIZER_DIR"]).collect()
    assert sorted(r["doc_id"] for r in found if r["spans"]) == [0, 1]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], EMPTY)
    items = spark.createDataFrame([], "item_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    results = [
        ngram_join.similar_components(none), repeated_windows.remove_repeats(none), sequence_packing.pack_documents(none, folder),
        personal_data.with_personal_data(none), secret_scan.find_secrets(none, folder), decontamination.find_contamination(none, items),
    ]
    assert [result.count() for result in results] == [0] * 6
