"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import (bpe, components, curve_shards, exact, id_shards, importance, language, lines, mixing, near,
                         weak_rules)
from blotter.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, id string, copy int, digest string"


def table(spark, texts, ids=None, sources=None):
    """Documents with extra columns whose names operators use inside."""
    rows = [(i if ids is None else ids[i], text, sources[i] if sources else f"s{i % 3}", "xx", len(text or ""),
             "r", "i", 7, "d") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(seed, count, words=60, vocabulary=3000):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(vocabulary)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_texts():
    base = sentences(1, 6)
    return [*base, base[0], base[0].replace(" ", "\t\n", 3), None, "", " ", "a", "a\r\nb", base[1] + " x",
            "é" * 30 + "\nline that many documents share here\n\n", "x\n  LINE that many documents share here\t",
            "line that many documents share here", "word " * 40_000, "🙂 ünï <|endoftext|> 'tis"]


def test_exact_duplicates_over_two_batches(spark, odd_texts, tmp_path):
    index = exact.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    first = {row.doc_id: row for row in index.add(table(spark, odd_texts)).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(odd_texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    for text, members in groups.items():
        for i in members:
            assert (first[i].keep_id, first[i].group_size, first[i].kept) == (members[0], len(members), i == members[0])
            assert first[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    reopened = exact.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    second = reopened.add(table(spark, [odd_texts[2], "new", "new"], ids=[100, 101, None])).collect()
    assert sorted((row.doc_id or 0, row.keep_id, row.kept) for row in second) == [
        (0, 101, False), (100, 2, False), (101, 101, True)]
    assert reopened.add(table(spark, [])).count() == 0


def test_a_batch_added_again_gets_the_same_answer(spark, tmp_path):
    index = exact.DigestIndex(spark, str(tmp_path / "someone's index"), buckets=4)
    batch = table(spark, ["one", "two", "one", None], ids=[4, 5, 6, 7])
    first, second = (sorted(map(tuple, index.add(batch).collect())) for _ in range(2))
    assert first == second and [row[3] for row in first] == [True, True, False, True]


def test_mixing_reaches_target_shares(spark):
    texts = ["x" * 99] * 3000
    sources = ["big"] * 2500 + [None] * 300 + ["small"] * 200
    mixed = mixing.mix_sources(table(spark, texts, sources=sources))
    counts = {row.source: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", None, "small"}
    assert all(abs(n - 1000) < 160 for n in counts.values())
    again = mixing.mix_sources(table(spark, texts, sources=sources))
    assert again.exceptAll(mixed).count() == 0
    weighted = mixing.mix_sources(table(spark, texts, sources=sources), {"small": 3, "big": 1}, total_bytes=40_000)
    counts = {row.source: row["count"] for row in weighted.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and counts["small"] > 2 * counts["big"]
    assert mixing.mix_sources(table(spark, [])).count() == 0


@pytest.mark.parametrize("rate", [0.0, 0.3, 4.0, 900.0])
def test_poisson_steps(rate):
    first, steps = mixing.poisson_steps(rate)
    chances = np.diff([0.0, *steps])
    assert steps[-1] == pytest.approx(1, abs=1e-9)
    assert (chances * np.arange(first, first + len(steps))).sum() == pytest.approx(rate, rel=1e-6, abs=1e-9)


def test_importance_selection_drops_unlike_text(spark):
    good = sentences(2, 400, vocabulary=30)
    junk = [" ".join(f"{word}###" for word in text.split()) for text in sentences(3, 60, vocabulary=10)]
    docs = table(spark, [*good, *junk, None, ""])
    result = importance.resample(docs, F.col("doc_id") < 250)
    kept = {row.doc_id for row in result.where("kept").collect()}
    assert len(kept & set(range(400))) >= 395 and len(kept & set(range(400, 460))) <= 2
    assert result.count() == 462
    assert importance.resample(table(spark, []), F.lit(True)).count() == 0


def test_kth_largest(spark):
    rng = random.Random(4)
    values = [rng.gauss(0, 1) for _ in range(500)] + [2.5] * 20 + [-1e9, 1e9]
    frame = spark.createDataFrame([(value,) for value in values], "v double")
    for k in (1, 2, 15, 300, len(values)):
        assert importance.kth_largest(frame, "v", k) == sorted(values, reverse=True)[k - 1]


def test_repeated_lines(spark, odd_texts):
    texts = [*odd_texts, "short\n" + odd_texts[16], "short", "short"]

    def key(line):
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    result = {row.doc_id: row for row in lines.drop_repeated_lines(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        every = (text or "").split("\n")
        stay = [x for x in every if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (result[i].text, result[i].n_lines, result[i].n_dropped) == (
            "\n".join(stay), len(every), len(every) - len(stay))
        assert result[i].row == "r" and result[i].digest == "d"
    assert lines.drop_repeated_lines(table(spark, [])).count() == 0


def test_byte_pairs_equal_plain_merging(spark, odd_texts):
    tiktoken = pytest.importorskip("tiktoken")
    content = tokenizer_file(bpe.DEFAULT_RANKS)
    ranks = bpe.parse_ranks(content)
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    tokens = [token.decode("utf-8", "ignore") for token in ranks]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([32, 10, 39, 97, rng.randint(0, 0xD7FF)])) for _ in range(12)) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdehinorst", k=20_000)), "e" * 9001, *(" " * n + "x" for n in range(6))]
    codec = bpe.codec(content)
    for text in texts:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == plain.encode_ordinary(text)
    encoded = bpe.encode_documents(table(spark, odd_texts), content)
    decoded = encoded.withColumn("back", bpe.BytePairs(spark, content).decode(F.col("token_ids"))).collect()
    assert all(row.back == (row.text or "") for row in decoded)


def test_streaming_decoder_carries_unfinished_characters():
    codec = bpe.codec(tokenizer_file(bpe.DEFAULT_RANKS))
    text = "naïve 🙂 Ωmega"
    single_bytes = [codec.transducer.ranks[bytes([byte])].to_bytes(4, "little") for byte in text.encode()]
    assert "".join(codec.decode_stream(single_bytes)) == text


def test_token_shards_read_back(spark, odd_texts, tmp_path, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    content = tokenizer_file(id_shards.DEFAULT_TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    ids = [1000 - i for i in range(len(odd_texts) - 2)] + [5, 5]
    path = str(tmp_path / "shards")
    id_shards.write_token_shards(table(spark, odd_texts, ids=ids), path, content)
    found = sorted(id_shards.read_token_shards(spark, path).collect(), key=lambda row: row.start)
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for _, text in
                sorted(zip(ids, odd_texts), key=lambda pair: (pair[0], (pair[1] or "").encode()))]
    assert [row.doc_id for row in found] == sorted(ids)
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in found] == expected
    assert [row.start for row in found] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert id_shards.fetch(spark, path, 1000) == tokenizer.encode(odd_texts[0], add_special_tokens=False).ids + [1]
    assert id_shards.fetch(spark, path, 500) is None


def test_word_encoder_equals_the_tokenizer(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    content = tokenizer_file(id_shards.DEFAULT_TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    encoder = id_shards.WordEncoder(content)
    monkeypatch.setattr(id_shards, "MAX_WORDS", 500)
    monkeypatch.setattr(id_shards, "MAX_MARKS", 50)
    rng = random.Random(3)
    letters = "aAbzéÉßΣσİıǅ中אا ’'.,!?&$*#-_<>|/()[]~^+=@\"19½²\t\n\r\u00a0\u0301\u200b\ufeff"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(5000)]
    for text in [*texts, "foo<|endoftext|>. it's 's don't,' I'D", "Word word, WORD!? word."]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<u2").tolist() == ids, text


@pytest.mark.parametrize("size", [1, 2, 3, 50, 4000])
def test_perfect_hash_is_minimal(size):
    hashes = id_shards.hashed_keys(np.arange(size) * 7, np.zeros(size, dtype=int))
    assert sorted(id_shards.slots(hashes, id_shards.perfect_seeds(hashes), size)) == list(range(size))


@pytest.mark.parametrize("dimensions", [2, 3])
def test_hilbert_neighbours_touch(dimensions):
    cells = np.argsort(curve_shards.hilbert_positions(dimensions, 3))
    sides = np.stack([cells >> 3 * d & 7 for d in range(dimensions)])
    assert (np.abs(np.diff(sides, axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_complete(spark, odd_texts, tmp_path):
    docs = table(spark, odd_texts)
    placed = curve_shards.assign_shards(docs, ["source", "n_chars"], 4).collect()
    shards = defaultdict(list)
    for row in placed:
        text = (odd_texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shards[row.shard].append(row.slot)
    assert sorted(shards) == [0, 1, 2, 3]
    assert all(sorted(own) == list(range(len(own))) for own in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert curve_shards.assign_shards(table(spark, []), ["source", "n_chars"], 4).count() == 0
    assert curve_shards.assign_shards(table(spark, ["a", "b"]), ["source"], 4).count() == 2
    curve_shards.write_shards(docs, str(tmp_path / "by-curve"), ["source", "n_chars"])
    assert spark.read.parquet(str(tmp_path / "by-curve")).exceptAll(docs).count() == 0


def test_columns_named_like_inner_ones_come_back(spark):
    texts = sentences(60, 40)
    names = ["_text", "_part", "_rank", "_good_id", "good_id", "_place"]
    docs = table(spark, texts).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    for result in (importance.resample_by_labels(docs, labels), weak_rules.judge_quality(docs),
                   curve_shards.assign_shards(docs, ["source", "n_chars"], 3)):
        rows = result.collect()
        assert len(rows) == 40 and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)


def test_text_dimensions_are_cut_by_whole_values(spark):
    docs = table(spark, ["x"] * 40, sources=["github-python" if i % 2 else "github-java" for i in range(40)])
    shards = defaultdict(set)
    for row in curve_shards.assign_shards(docs, ["source"], 2).collect():
        shards[row.shard].add(row.source)
    assert list(map(len, shards.values())) == [1, 1]


def test_language_on_held_out_texts(spark):
    def texts(letters, seed, count):
        rng = random.Random(seed)
        return [" ".join("".join(rng.choices(letters, k=5)) for _ in range(12)) for _ in range(count)]

    known = [(text, "one") for text in texts("aeiounrs", 6, 60)] + [(text, "two") for text in texts("aeioukmt", 7, 60)]
    trees = language.learn_languages(spark.createDataFrame([*known, (None, "one"), ("x", None)], "text string, lang string"))
    new = texts("aeiounrs", 8, 40) + texts("aeioukmt", 9, 40) + [None, "", "12 + 3", "½ ² ①"]
    result = sorted(language.predict_language(table(spark, new), trees).collect(), key=lambda row: row.doc_id)
    right = [row.lang_pred == ("one" if row.doc_id < 40 else "two") for row in result[:80]]
    assert np.mean(right) >= 0.95
    assert [row.lang_pred for row in result[80:]] == ["und"] * 4
    assert all(0 <= row.score <= 1 for row in result)
    nothing = language.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert language.predict_language(table(spark, ["abc"]), nothing).first().lang_pred == "und"


def test_code_lengths_follow_the_escape_rule():
    counts = language.pd.DataFrame({"lang": "a", "code": [0x0A0A61, 0x0A6162], "n": [3, 1]})
    trees = language.ContextTrees(counts)
    (bits,), = trees.code_lengths([b"ac"])
    # a after two line ends: 3 of 3 + 1 escape; c after "\na": escape 1/2, after "a": escape 1/2, alone: escape 2/6, then 1/256
    assert bits == pytest.approx(-np.log2(3 / 4) + 1 + 1 - np.log2(2 / 6) + 8, rel=1e-5)


def test_quality_rules(spark, odd_texts):
    good = [text.capitalize() + "." for text in sentences(10, 300, 80)]
    junk = [" ".join(word + "$$" for word in text.split()) for text in sentences(11, 30, 80)]
    texts = [*good, *junk, *odd_texts]
    result = {row.doc_id: row for row in weak_rules.judge_quality(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, row = re.findall(r"[^\x20\x09-\x0D]+", text or ""), result[i]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(k, k + 3)}
        own = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(own) - len(set(own)),
            len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert all(result[i].kept for i in range(300)) and not any(result[i].kept for i in range(300, 330))
    assert weak_rules.judge_quality(table(spark, [])).count() == 0


def linked(texts, threshold=0.8):
    """Links and groups by comparing every pair."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, group = Counter(), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                links.update((i, j))
                low, high = sorted((group[i], group[j]))
                group = [low if own == high else own for own in group]
    return links, group


@pytest.mark.parametrize("part_texts", [1_000, 7])
def test_similarity_join_finds_every_link(spark, odd_texts, monkeypatch, part_texts):
    monkeypatch.setattr(near, "PART_TEXTS", part_texts)
    rng = random.Random(12)
    texts = [*odd_texts, *sentences(13, 20)]
    for base in sentences(14, 3, 150):
        for _ in range(20):
            words = base.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    links, group = linked(texts)
    result = {row.doc_id: row for row in near.similarity_join(table(spark, texts)).collect()}
    assert {i: row.n_links for i, row in result.items()} == {i: links[i] for i in range(len(texts))}
    assert {i: row.group_id for i, row in result.items()} == dict(enumerate(group))


@pytest.mark.parametrize("part_texts", [1_000, 40])
def test_similarity_join_links_short_texts_among_longer_ones_with_their_passage(spark, monkeypatch, part_texts):
    monkeypatch.setattr(near, "PART_TEXTS", part_texts)
    texts = []
    for k, passage in enumerate(sentences(20, 5, 204)):
        texts += [f"{passage} {own}" for own in sentences(30 + k, 2, 20)]
        texts += [f"{passage} {own}" for own in sentences(40 + k, 600, 110)]
    result = {row.doc_id: (row.group_id, row.n_links) for row in near.similarity_join(table(spark, texts)).collect()}
    short = {i + j: (i, 1) for i in range(0, len(texts), 602) for j in (0, 1)}
    assert result == {i: short.get(i, (i, 0)) for i in range(len(texts))}


def test_similarity_join_counts_repeated_rows_as_copies(spark):
    text = sentences(50, 1)[0]
    docs = table(spark, [text, text, text + " more", "else"], ids=[1, 1, 2, 3])
    assert sorted((row.doc_id, row.n_links) for row in near.similarity_join(docs).collect()) == [
        (1, 2), (1, 2), (2, 2), (3, 0)]


def test_similarity_join_of_nothing(spark):
    assert near.similarity_join(table(spark, [])).count() == 0
    (row,) = near.similarity_join(table(spark, ["some text"], ids=[None])).collect()
    assert (row.doc_id, row.n_links) == (None, 0)


def test_components_of_long_chains(spark):
    rng = random.Random(15)
    chain = [(i, i + 1) for i in range(60)] + [(100 + i, 100) for i in range(1, 30)] + [(7, 7)]
    rng.shuffle(chain)
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {tuple(row) for row in found.collect()} == {(i, 0) for i in range(1, 61)} | {(100 + i, 100) for i in range(1, 30)}


def test_text_ranges_take_all_rows_into_account(spark):
    # Every value is on as many rows; a share of the rows would miss the exact cuts.
    rows = spark.range(64_000).select(F.format_string("v%05d", F.col("id") % 32_000).alias("source"))
    assert sorted(curve_shards.text_cuts(rows, "source")) == [f"v{2000 * k:05d}" for k in range(1, 16)]
    assert curve_shards.text_cuts(rows.where("source IS NULL"), "source") == []
