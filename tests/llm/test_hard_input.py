"""Inputs that once crashed or never ended.  All texts, credentials and labels are invented for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ridewire.llm import exact_dedup, maxent_lm, surrogates, toxicity, vector_search


def test_trie_with_long_shared_beginnings():
    licence = b"the same licence header " * 200
    keys = [licence + b"%d" % (i % 700) for i in range(1400)] + [licence, licence[:100]]
    trie = exact_dedup.RadixTrie(lambda a, b: a + b, budget=3000)
    for key in keys:
        trie.insert(key, [key])
    found = list(trie.values())
    assert len(found) == 702 and all(len(set(group)) == 1 for group in found) and sum(map(len, found)) == len(keys)


def test_copies_within_a_task_share_one_text(spark):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("copied "), 500).alias("text")).coalesce(1)
    rows = exact_dedup.exact_duplicates(docs).groupBy("keep_id", "group_size", "text_sha256").agg(F.sum(F.col("kept").cast("int")).alias("kept"))
    (row,) = rows.collect()
    assert (row.keep_id, row.group_size, row.kept) == (49_999, 50_000, 1)


def test_values_without_letters_and_forms_that_run_out(spark):
    texts = ["Password: ________ and token = --------"] + [f"token = {chr(97 + i)}_______" for i in range(26)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert rows[0] == texts[0]
    assert len({rows[i] for i in range(1, 27)}) == 26 and not {rows[i] for i in range(1, 27)} & set(texts)


def test_one_entity_in_several_forms_has_one_stand_in(spark):
    # invented people and numbers
    people = ["Mrs. Ida Bell", "Ms. Ida Bell", "Miss Ida Bell", "Mrs. Bell", "Mr. Carl Bell", "Miss Ida Ford"]
    phones = ["212-555-0100", "(212) 555-0100", "+1 212 555 0100", "1.212.555.0100"]
    others = ["+49 (0)30 1234567", "+49 30 1234567", "+49301234567"]
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111"]
    texts = people + phones + others + cards + ["ida@bell.example.org", "IDA@BELL.EXAMPLE.ORG"]
    docs = spark.createDataFrame([(i, f"Note {text}, then.") for i, text in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r.text[5:-7] for r in surrogates.replace_personal_data(docs, "key").collect()}
    got = [rows[i] for i in range(len(texts))]
    names = [name.split() for name in got[:6]]
    assert [n[0] for n in names] == ["Mrs.", "Ms.", "Miss", "Mrs.", "Mr.", "Miss"]
    assert names[0][1:] == names[1][1:] == names[2][1:] and names[5][1] == names[0][1] not in ("Ida", names[4][1])
    assert {n[-1] for n in names[:5]} == {names[0][2]} and names[5][2] not in ("Bell", "Ford", names[0][2])
    digits = ["".join(c for c in text if c.isdigit()) for text in got]
    assert len({d[-10:] for d in digits[6:10]}) == 1 and digits[6] != "2125550100"
    assert [re.sub(r"\d", "0", text) for text in got[6:15]] == [re.sub(r"\d", "0", text) for text in texts[6:15]]
    assert len({d[-9:] for d in digits[10:13]}) == 1 and all(d.startswith("49") for d in digits[10:13])
    assert digits[13] == digits[14] != "4111111111111111"
    assert got[15] == got[16].lower() != texts[15]


def test_many_given_names_stay_apart(spark):
    names = [a + b for a in ("An", "Be", "Co", "Du") for b in ("na", "lo", "ri", "tu", "me", "so", "ka", "vi")]  # made up for the test
    docs = spark.createDataFrame([(i, f"Mr. {name} Bell") for i, name in enumerate(names)], "doc_id long, text string")
    rows = [r.text for r in surrogates.replace_personal_data(docs, "key").collect()]
    assert len(set(rows)) == len(names) and len({r.split()[2] for r in rows}) == 1


def test_toxicity_from_confirmed_examples_only(spark):
    rng = random.Random(1)
    plain, rude = [f"word{i}" for i in range(300)], [f"slur{i}" for i in range(12)]

    def text(toxic: bool) -> str:
        return " ".join(rng.choices(plain, k=40) + (rng.choices(rude, k=6) if toxic else []))

    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(1200)], "doc_id long, text string")
    labels = docs.where("doc_id % 8 = 0").select("doc_id", F.lit(1).alias("toxic"))
    left = {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()}
    clean = {i for i in range(1200) if i % 4}
    assert len(left & clean) >= 0.99 * len(clean) and len(left - clean) <= 0.2 * 300


def test_empty_vectors_take_no_part(spark):
    vectors = spark.createDataFrame([(0, []), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (50, [])], "vec_id long, embedding array<float>")
    rows = vector_search.nearest_vectors(vectors, F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in rows} == {(1, 2), (2, 1)}


def test_chunks_of_a_large_partition_are_read_one_by_one(spark, monkeypatch):
    tables = {}

    def stored(df, name, **options):
        tables[name] = keep(df, name, **options)
        return tables[name]

    keep = maxent_lm.stored
    monkeypatch.setattr(maxent_lm, "stored", stored)
    long_word = F.repeat(F.lit("x"), 2000)
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.repeat(F.concat(long_word, F.lit(" ")), 6500).alias("text")).coalesce(1)
    assert [r.n_tokens for r in maxent_lm.language_scores(docs).collect()] == [6501] * 3
    chunks = tables["encoded-text"]
    assert chunks.count() == len(chunks.inputFiles()) == 3
