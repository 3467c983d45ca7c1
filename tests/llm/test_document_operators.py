"""Each document operator against a brute-force version, a round trip or known answers."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripflow.llm import chat, languages, mixing, near_copies, packing, phrases, quality_rules, repeats, shingles, token_counts, token_files
from tripflow.llm.runs import common_prefix, front_coded, merge_runs
from tripflow.llm.tokens import ChunkEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(df) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_measurements_match_a_plain_count(odd_docs):
    got = {r.doc_id: r.measured for r in quality_rules.ledger(odd_docs).collect()}
    for doc, text in texts(odd_docs):
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (got[doc].n_words, got[doc].word_chars, got[doc].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_ablation_counts_texts_that_one_rule_alone_removes(odd_docs):
    rows = {r.rule: r for r in quality_rules.ablations(quality_rules.ledger(odd_docs), "base").collect()}
    assert rows["repeated_windows"].n_failed == 2 and rows["repeated_windows"].n_kept_without == 2


def test_token_counts_match_the_tokenizer(odd_docs, tokenizer_path):
    whole = ChunkEncoder(tokenizer_path).encode_whole
    got = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(odd_docs, tokenizer_path).collect()}
    assert got == {doc: (len(text.encode()), len(whole(text)) // 4) for doc, text in texts(odd_docs)}


def test_loser_tree_merges_runs_and_tells_common_prefixes():
    chance = random.Random(5)
    for _ in range(100):
        raw = [sorted(bytes(chance.choices(b"ab", k=chance.randint(0, 8))) for _ in range(chance.randint(0, 5))) for _ in range(chance.randint(0, 6))]
        merged = [(shared, raw[run][at]) for shared, run, at in merge_runs([list(front_coded(r)) for r in raw])]
        want = sorted(x for run in raw for x in run)
        assert merged == [(common_prefix(a, b), b) for a, b in zip([b"", *want], want)]


def test_repeats_match_a_search_of_every_window(spark, odd_docs):
    chance, length = random.Random(3), 130
    passages = [" ".join(chance.choices(["alpha", "é", "of", "the", "x"], k=60)) for _ in range(5)]
    rows = [(100 + k, " ".join([str(chance.random()), chance.choice(passages)[chance.randint(0, 40) :], str(chance.random())])) for k in range(60)]
    docs = odd_docs.where("doc_id is not null and doc_id != 10").select("doc_id", "text", "cut").union(spark.createDataFrame([(*r, 1) for r in rows], "a long, b string, c int"))
    data = {doc: text.encode() for doc, text in texts(docs)}
    windows = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    for row in repeats.cut_repeats(docs, length=length).collect():
        text, covered = data[row.doc_id], set()
        for i in range(len(text) - length + 1):
            if windows[text[i : i + length]] > 1:
                covered.update(range(i, i + length))
        assert bytes(row._cut.kept) == bytes(b for i, b in enumerate(text) if i not in covered)
        assert row._cut.n_spans == sum(i - 1 not in covered for i in covered)


def test_many_texts_around_one_passage_do_not_meet_in_one_part(spark, monkeypatch):
    # Made-up texts: one passage, with other text around it each time.
    chance, length, merge = random.Random(8), 130, repeats._merged_spans
    passage = " ".join(chance.choices(["alpha", "of", "the", "x"], k=50))
    data = {k: f"{chance.random()}{chance.random()} {passage} {chance.random()}{chance.random()}" for k in range(1500)}

    def bounded(batches, length):
        def watched():
            met = Counter()
            for batch in batches:
                met.update(batch.column(2).to_pylist())
                assert max(met.values(), default=0) < 1500
                yield batch

        return merge(watched(), length)

    monkeypatch.setattr(repeats, "_merged_spans", bounded)
    windows = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    for row in repeats.cut_repeats(spark.createDataFrame(list(data.items()), "doc_id long, text string"), length=length).collect():
        text = data[row.doc_id]
        covered = {i + k for i in range(len(text) - length + 1) if windows[text[i : i + length]] > 1 for k in range(length)}
        assert bytes(row.cut.kept).decode() == "".join(c for i, c in enumerate(text) if i not in covered)


def test_crowded_passages_do_not_make_a_row_for_each_window(spark, monkeypatch):
    # Made-up texts: parts of one passage, with other text around them, and some texts twice.
    chance, length, made = random.Random(9), 130, []
    passage = " ".join(chance.choices(["alpha", "of", "the", "x"], k=90))
    data = {k: f"{chance.random()}{chance.random()} {passage[chance.randint(0, 60):]} {chance.random()}{chance.random()}" for k in range(300)}
    data |= {300 + k: data[k] for k in range(20)}
    store = repeats.stored

    def counted(df, name):
        made.append(store(df, name))
        return made[-1]

    monkeypatch.setattr(repeats, "stored", counted)
    monkeypatch.setattr(repeats, "CROWD", 8)
    windows = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    docs = spark.createDataFrame([*data.items(), *[(400, data[0])] * 9], "doc_id long, text string")
    for row in repeats.cut_repeats(docs, length=length).where("doc_id < 400").collect():
        text = data[row.doc_id]
        covered = {i + k for i in range(len(text) - length + 1) if windows[text[i : i + length]] > 1 for k in range(length)}
        assert bytes(row.cut.kept).decode() == "".join(c for i, c in enumerate(text) if i not in covered)
    rows = [df.count() for df in made]
    assert max(rows) < 2 * rows[0], rows


def test_windows_that_differ_on_both_sides_are_no_repeats():
    found = repeats.repeated_windows(np.array([0, 0]), [b"\x01", b"\x00"], np.array([0, 0]), 10)
    assert not found.any()


def test_token_files_read_back_in_order(spark, odd_docs, tokenizer_path, tmp_path):
    token_files.write_token_files(odd_docs, str(tmp_path / "ids"), tokenizer_path)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    whole, at = ChunkEncoder(tokenizer_path).encode_whole, 0
    assert [r.id for r in rows] == sorted((d for d, _ in texts(odd_docs)), key=lambda d: (d is not None, d or 0))
    known = defaultdict(set)
    for doc, text in texts(odd_docs):
        known[doc].add(whole(text) + bytes(4))
    for row in rows:
        assert row.start == at and bytes(row.tokens) in known[row.id]
        at += len(row.tokens) // 4


def test_fingerprints_tell_edited_from_other_texts(spark, odd_docs):
    chance = random.Random(8)
    one, other = (" ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(300)) for _ in range(2))
    df = spark.createDataFrame([(one, one, one[:900] + other[900:], other), (None, "", "a", "b")], "a string, b string, c string, d string")
    rows = [r[0] for r in df.select(phrases.compared(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert rows[0].fingerprint == rows[0].fingerprint_0 and rows[0].likeness_0 == 1
    assert rows[0].likeness_1 > rows[0].likeness_2 + 0.1
    assert rows[1].likeness_0 == 1 and rows[1].likeness_1 == 0


def test_packing_is_gapless_and_near_the_bound(odd_docs, tokenizer_path):
    rows = packing.packed(odd_docs, tokenizer_path, capacity=64).collect()
    assert sum(r.piece == 0 for r in rows) == odd_docs.count()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        ends = [0, *(offset + length for offset, length in sorted(found))]
        assert [offset for offset, _ in sorted(found)] == ends[:-1] and ends[-1] <= 64
    chance = random.Random(2)
    totals = dict(Counter(int(min(2048, chance.expovariate(1 / 700) + 1)) for _ in range(20000)))
    slots = packing.plan(totals, 2048)
    used = {s.sequence + k for s in slots for k in range(s.count)}
    assert sum(s.count for s in slots) == 20000
    assert len(used) <= 1.01 * sum(n * c for n, c in totals.items()) / 2048 + 1


def test_chat_format_reads_back(spark):
    # Made-up turns that look like the format's own markers.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "user", "<\\s> \\ [\\/INST]"), (1, 2, "assistant", "<s>é"), (2, None, None, None), (2, 1, "assistant", "")]
    df = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r[0]: r for r in df.select("conv_id", chat.messages(F.col("formatted")).alias("m"), chat.under_loss(F.col("formatted"), F.col("loss")).alias("l")).collect()}
    assert [(m.role, m.text) for m in got[1].m] == [(r, t) for _, _, r, t in rows[:3]] and got[1].l == "<s>é"
    assert [(m.role, m.text) for m in got[2].m] == [("", ""), ("assistant", "")] and got[2].l == ""


def test_near_copies_match_all_pairs(spark, odd_docs):
    chance = random.Random(4)
    base = [str(chance.randint(0, 10**6)) for _ in range(120)]
    rows = []
    for k in range(60):
        words = list(base) if k % 3 else [str(chance.randint(0, 10**6)) for _ in range(60)]
        for _ in range(k % 7):
            words[chance.randrange(len(words))] = f"new{chance.random()}"
        rows.append((100 + k, " ".join(words)))
    docs = odd_docs.where("doc_id is not null and doc_id != 10").select("doc_id", "text").union(spark.createDataFrame(rows, "a long, b string"))
    sets = {}
    for doc, text in texts(docs):
        words = WORD.findall(text.lower())
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    least = {doc: doc for doc in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = {r.id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs, words=3, percent=85).collect()}
    assert got == {doc: (len(sets[doc]), least[doc]) for doc in sets}


def test_groups_that_only_two_edited_texts_join_are_one(spark):
    # Made-up words. Of the first four texts only neighbours are alike; the first and the last have copies of their own.
    words = [f"w87x{k}" for k in range(130)]
    starts = [0, 10, 20, 30] + [0] * 6 + [30] * 6
    rows = [(k, " ".join(words[at : at + 100] + [f"own87x{k}"] * (k > 3))) for k, at in enumerate(starts)]
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    assert {r.id: r.component_id for r in got} == dict.fromkeys(range(len(rows)), 0)


def test_one_of_each_group_stays(odd_docs):
    kept = sorted((r.doc_id or 0, r.source or "") for r in near_copies.without_near_copies(odd_docs).collect())
    assert kept == [(0, "a"), (1, "a"), (2, "a"), (3, ""), (4, "b"), (8, "c"), (9, "c"), (10, "c"), (11, "a")]


def test_mix_meets_targets_and_caps(spark, odd_docs):
    chance = random.Random(6)
    rows = [(k, "w " * chance.randint(1, 40), "big" if k % 3 else f"s{k % 4}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mixed(docs, mixing.in_turn(3, 1, 2)).select("source", "mix.*")
    found = mix.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("source_size").alias("s"), F.max("copies").alias("c")).collect()
    assert sum(r.t for r in found) == pytest.approx(1.5 * sum(r.s for r in found))
    assert all(r.t <= 2 * r.s + 1e-6 and abs(r.n - r.t) <= 40 and r.c <= 2 for r in found)
    assert mixing.mixed(odd_docs, mixing.by_size(0.8)).count() == odd_docs.count()


def test_languages_are_learned_from_labels(spark):
    # Made-up languages: each has its own words.
    chance = random.Random(9)
    words = [["".join(chance.choices("abcdefghij", k=7)) for _ in range(50)] for _ in range(2)]
    rows = [(k, " ".join(chance.choices(words[k % 2], k=40)), ("one", "two")[k % 2]) for k in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, "one"), (91, "12 !", None)], "doc_id long, text string, lang string")
    dictionaries = languages.fit(docs.where("doc_id < 40"))
    found = {r.doc_id: r.f for r in docs.select("doc_id", languages.identified(F.col("text"), dictionaries).alias("f")).collect()}
    assert all(found[k].lang == lang for k, _, lang in rows) and found[90].lang == found[91].lang == "und" and found[90].rejected


def test_every_labelled_language_is_learned(spark):
    # Made-up languages.
    docs = spark.range(660).selectExpr("concat('text ', id) AS text", "concat('l', id % 220) AS lang")
    assert set(languages.fit(docs)) == {f"l{k}" for k in range(220)}


def test_a_long_text_keeps_its_language():
    # Made-up languages: each has its own words.
    chance = random.Random(10)
    words = [["".join(chance.choices("abcdefghij", k=7)) for _ in range(1500)] for _ in range(2)]
    packers = languages.compressors({name: " ".join(own).encode() for name, own in zip(("one", "two"), words)})
    lang, score = languages.best_language(" ".join(chance.choices(words[0], k=500_000)), packers)
    assert lang == "one" and score >= languages.MARGIN


def test_empty_tables_give_empty_results(no_docs, tokenizer_path, tmp_path):
    for frame in (
        quality_rules.ledger(no_docs), token_counts.token_counts(no_docs, tokenizer_path), repeats.cut_repeats(no_docs), packing.packed(no_docs, tokenizer_path),
        near_copies.without_near_copies(no_docs), mixing.mixed(no_docs, mixing.in_turn(1)), no_docs.select(languages.identified(F.col("text"), languages.fit(no_docs))),
    ):
        assert frame.count() == 0


def test_checksums_of_pieces_cover_the_ids(odd_docs, tokenizer_path):
    whole = ChunkEncoder(tokenizer_path).encode_whole
    crcs = Counter(zlib.crc32(whole(text) + bytes(4)) for _, text in texts(odd_docs))
    assert Counter(r.ids_crc32 for r in packing.packed(odd_docs, tokenizer_path).collect()) == crcs


def test_word_hashes_do_not_depend_on_blocks():
    long_word = b"Ab" * 100_000
    hashes = shingles.word_hashes(b"  one " + long_word + b"\n" + b"two one " * 40_000 + long_word.lower())
    assert len(hashes) == 80_003
    assert hashes[1] == hashes[-1] and len(np.unique(hashes)) == 3
    assert (shingles.word_hashes(b"ONE two") == hashes[[0, 2]]).all()


def test_cuts_through_characters_leave_text(spark):
    # Both texts share all bytes but the first of their first character: 0xC3 and 0xC4.
    shared = "\u00e9" + "".join(chr(97 + k * k % 26) for k in range(500))
    docs = spark.createDataFrame([(1, "one " + shared), (2, "two " + "\u0129" + shared[1:])], "doc_id long, text string")
    rows = repeats.cut_repeats(docs, whole_characters=True).selectExpr("doc_id", "cast(cut.kept as string) AS text").collect()
    assert {r.doc_id: r.text for r in rows} == {1: "one ", 2: "two "}


def test_the_pipeline_cuts_a_passage_of_just_over_fifty_words(spark):
    # Made-up words; the passage of 51 has 305 bytes, and nothing else occurs twice.
    passage, *own = (" ".join(f"{k:04d}{kind}" for k in range(n)) for kind, n in (("p", 51), ("a", 80), ("b", 80), ("c", 80)))
    # The texts differ next to the passage, but for the spaces around it.
    texts = [f"{own[0]} {passage} {own[0][::-1]}", f"{own[1]} {passage} {own[1][::-1]}", own[2]]
    docs = spark.createDataFrame([(k, text, len(text)) for k, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r for r in corpus_pipeline.unrepeated_text(spark, docs, "").collect()}
    assert [left[k].text for k in range(3)] == [own[0] + own[0][::-1], own[1] + own[1][::-1], own[2]]
    assert all(r.n_chars == len(r.text) for r in left.values())
