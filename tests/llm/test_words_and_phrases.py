"""Collocations, runs of repeated words and sentencepiece ids against plain versions."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tripflow.llm import collocations, periodic, pieces


@pytest.fixture(scope="module")
def phrase_docs(spark, odd_docs):
    """Made-up texts of few words, so that many phrases are frequent, and odd ones besides."""
    chance = random.Random(11)
    words = ["the", "The", "of", "ÉTÉ", "été", "new", "york", "new york city", "a\tb", "x.", "y,z", "\r\n", " ", "rare%d"]
    rows = [(k, " ".join(w % chance.randint(0, 40) if "%" in w else w for w in chance.choices(words, k=chance.randint(0, 40))), chance.choice(["en", "fr", "", None])) for k in range(300)]
    return odd_docs.select("doc_id", "text", F.lit("en").alias("lang"), "cut").union(spark.createDataFrame([(*r, 1) for r in rows], "a long, b string, c string, d int"))


@pytest.mark.parametrize("trie_phrases", [collocations.TRIE_PHRASES, 8])
def test_collocations_match_reference_sql(phrase_docs, trie_phrases, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_PLACES", 500)
    documents = phrase_docs.toPandas()  # DuckDB finds it by its name
    expected = duckdb.sql(collocations.COLLOCATIONS_SQL).fetchall()
    found = collocations.collocations(phrase_docs, 2000, trie_phrases=trie_phrases).collect()
    assert len(expected) > 50 and len(documents) == 312
    assert sorted(map(tuple, found)) == sorted(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([(3_000_000_019, 3_000_000_037, 4_000_000_007)], "a long, l long, r long")
    assert counts.select(F.expr(collocations._SCORE)).first()[0] == 1_000_000 * 3_000_000_019**2 // (3_000_000_037 * 4_000_000_007)


def test_a_trie_follows_only_its_phrases():
    chance = random.Random(2)
    words = [b"w%d" % k for k in range(1200)]
    pairs = {(a, b) for a in words[::20] for b in words if chance.random() < (0.9 if a == b"w40" else 0.02)}
    first, second = (collocations.pa.array(x, collocations.pa.string()) for x in zip(*((a.decode(), b.decode()) for a, b in sorted(pairs))))
    trie = collocations.PhraseTrie(first, second)
    every = [(a, b) for a in words for b in words if a in trie.number and b in trie.number]
    a, b = (collocations.np.array([trie.number[w] for w in x]) for x in zip(*every))
    assert {pair for pair, follows in zip(every, trie.follow(a, b)) if follows} == pairs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every period tried at every place."""
    found, seen = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and (start, length) not in seen:  # else a multiple of a shorter period
                seen.add((start, length))
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_of_every_period(spark):
    chance, texts = random.Random(4), []
    for _ in range(1500):
        words: list[str] = []
        for _ in range(chance.randint(0, 6)):
            words += chance.choices("abcé"[: chance.randint(1, 4)], k=chance.randint(1, 5)) * chance.randint(1, 7)
        texts.append(words)
    frame = spark.createDataFrame([(k, chance.choice([" ", "\n", " \t "]).join(words)) for k, words in enumerate(texts)], "id int, text string")
    for row in frame.select("id", periodic.collapsed(F.col("text")).alias("found")).collect():
        words, runs = texts[row.id], plain_runs(texts[row.id])
        assert [tuple(run) for run in row.found.runs] == runs
        kept = [w for k, w in enumerate(words) if not any(start + period <= k < start + length for start, length, period in runs)]
        assert row.found.collapsed == " ".join(kept)


def test_lyndon_words_under_a_given_order():
    symbols = [2, 1, 2, 1, 3, 1, 2, 1, 3, 1, 1]
    longest = [next((j for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols)) - i for i in range(len(symbols))]
    assert periodic.lyndon_lengths(periodic.np.array(symbols)).tolist() == longest


def test_odd_texts_have_no_runs(odd_docs):
    rows = {r.doc_id: r.found for r in odd_docs.select("doc_id", periodic.collapsed(F.col("text")).alias("found")).collect()}
    assert rows[1] == rows[2] == ([], "")
    assert rows[3] == ([], "One two three. One")
    assert rows[9] == ([(0, 400, 1)], "be")


@pytest.fixture(scope="module")
def model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tripflow.llm.tokens import default_model_path

    return default_model_path()


def test_ids_and_texts_match_the_library(odd_docs, model_path):
    model = pieces.word_table(model_path).model
    ids = odd_docs.select("text", pieces.encoded(F.col("text"), model_path).alias("ids"))
    for row in ids.select("*", pieces.decoded(F.col("ids"), model_path).alias("back")).collect():
        assert row.ids == model.encode(row.text or "")
        assert row.back == model.decode(row.ids) == (row.text or "")


def test_blocks_and_full_tables_change_no_id(model_path, monkeypatch):
    for name, value in {"BLOCK": 7, "BLOCK_WORDS": 3, "TABLE_CHARS": 20}.items():
        monkeypatch.setattr(pieces, name, value)
    table, chance = pieces.WordTable(model_path), random.Random(6)
    texts = ["".join(chance.choices(["a", "b", " ", "  ", "▁", "é", "\n", "the", "ﬁ", "\0", "</s>", "漢"], k=chance.randint(0, 20))) for _ in range(500)]
    ids, sizes = table.encode(texts)
    at = 0
    for text, size in zip(texts, sizes):
        assert ids[at : at + size].tolist() == table.model.encode(text)
        assert table.decode(ids[at : at + size]) == table.model.decode(table.model.encode(text))
        at += size


def test_empty_tables_have_no_phrases_runs_or_ids(no_docs, model_path):
    assert collocations.collocations(no_docs, 10).count() == 0
    assert no_docs.select(periodic.collapsed(F.col("text")), pieces.encoded(F.col("text"), model_path)).count() == 0
