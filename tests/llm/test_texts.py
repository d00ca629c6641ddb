"""Text operators against plain recomputation, on small made-up texts with odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossload.llm import bpe, compression, induction, jaccard, licenses, mixing, repeats, shards

WORDS = "the river keeps under old stone bridges while évening light falls on 20 quiet boats and some gulls".split()
rng = np.random.default_rng(5)
PROSE = [" ".join(rng.choice(WORDS, n)) for n in (60, 80, 120, 200, 90)]
PASSAGE = " ".join(rng.choice(WORDS, 130))
TEXTS = [
    None,
    "",
    " \n\t",
    "three short words",
    *PROSE,
    PROSE[1],  # an exact copy
    PROSE[3] + " end",  # a near copy
    PROSE[0] + "\n" + PASSAGE,
    PASSAGE + " " + PROSE[2][:50],
    "ha " * 500,
    "x" * 3000,
    "日本語のテキスト" * 40,
]
ROWS = [(k, t, f"s{k % 3}" if k % 5 else None, "old") for k, t in enumerate(TEXTS)]
ROWS.append(ROWS[4])  # a repeated row


@pytest.fixture(scope="module")
def docs(spark):
    # "kept", "shard" and "size" clash with columns that operators add.
    df = spark.createDataFrame(ROWS, "doc_id long, text string, source string, kept string")
    return df.selectExpr("*", "kept AS shard", "kept AS size").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("false")


def data(text):
    return (text or "").encode()


def test_suffix_order_equals_sorting():
    for k in range(300):
        text = np.append(rng.integers(1, 2 + k % 4, k % 50), 0).astype(np.uint16)
        listed = text.tolist()
        found = induction.suffix_order(text, memory=64 if k % 2 else 1 << 20)
        assert found.tolist() == sorted(range(len(listed)), key=lambda i: listed[i:])


@pytest.mark.parametrize("length", [70, 200])
def test_repeated_strings_are_removed_byte_for_byte(docs, none, length):
    counts = Counter(data(t)[k : k + length] for _, t, *_ in ROWS for k in range(len(data(t)) - length + 1))
    expected = Counter()
    for i, t, *_ in ROWS:
        b = data(t)
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - length + 1):
            if counts[b[k : k + length]] > 1:
                gone[k : k + length] = True
        expected[i, len(b), int(gone.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes()] += 1
    rows = repeats.remove_repeats(docs, length, carry=["doc_id"]).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows) == expected
    assert repeats.remove_repeats(none, length).count() == 0


def test_a_line_in_many_texts_fills_no_shard(spark, monkeypatch):
    line = " ".join(WORDS[:16])
    texts = [f"{' '.join(rng.choice(WORDS, 60))} {line} {' '.join(rng.choice(WORDS, 60))}" for _ in range(60)]
    texts += [texts[0][50:] + " and more", texts[1] + " end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = sorted(map(tuple, repeats.remove_repeats(rows, 200).collect()))
    assert sum(r[3] > 0 for r in expected) == 4
    largest, sort_shards = [], repeats._sort_shards

    def watched(pieces, shards, length):
        by_gram = pieces.groupBy("gram").agg(F.sum(F.length("piece")).alias("size"))
        largest.append(by_gram.agg(F.max("size")).first()[0] or 0)
        return sort_shards(pieces, shards, length)

    monkeypatch.setattr(repeats, "_sort_shards", watched)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    assert sorted(map(tuple, repeats.remove_repeats(rows, 200).collect())) == expected
    assert max(largest) <= 2000


def test_cut_texts_stay_valid_text(docs):
    rows = repeats.cut_repeats(docs, 70).select("text").collect()
    assert len(rows) == len(ROWS) and not any("�" in (r.text or "") for r in rows)


@pytest.mark.parametrize("block", [4096, 2])
def test_links_equal_all_pairs(docs, none, block, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    sets = []
    for _, t, *_ in ROWS:
        w = data(t).split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    n = len(ROWS)
    near = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    named = [r[0] for r in ROWS]
    for _ in range(n):
        named = [min([named[i], *(named[j] for j in range(n) if near[i][j])]) for i in range(n)]
    expected = Counter((ROWS[i][0], named[i], sum(near[i])) for i in range(n))
    found = jaccard.near_duplicates(docs)
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found.collect()) == expected
    kept = jaccard.keep_one_per_class(docs, found)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c, _ in expected})
    assert jaccard.near_duplicates(none).count() == 0


def test_texts_are_told_apart_without_ids(spark):
    rows = [(None, PROSE[0]), (None, PROSE[1]), (None, PROSE[1]), (7, PROSE[2]), (7, PROSE[3]), (None, PROSE[3] + " end")]
    rows += [(None, None), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.near_duplicates(docs)
    links = Counter((r.doc_id, r.class_id, r.n_links) for r in found.collect())
    assert links == {(None, None, 0): 4, (None, None, 1): 2, (7, 7, 0): 1, (7, 7, 1): 1, (None, 7, 1): 1}
    kept = Counter(map(tuple, jaccard.keep_one_per_class(docs, found).collect()))
    assert kept == Counter([rows[0], rows[1], rows[3], rows[4], *rows[6:]])


def test_prefixes_are_shortened_to_the_wanted_recall():
    length = jaccard.prefix_length(0.8)
    assert 1 - (1 - 0.8**length) ** jaccard.TREES >= jaccard.RECALL > 1 - (1 - 0.8 ** (length + 1)) ** jaccard.TREES


@pytest.mark.parametrize("chunk", [1 << 16, 64])
def test_ids_equal_one_encoder_over_the_whole_text(docs, none, chunk):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = bpe.encoding(ranks)
    rows = bpe.decode_ids(bpe.encode_texts(docs, ranks, chunk=chunk), ranks).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in rows) == Counter(
        (i, tuple(whole.encode_ordinary(t or "")), data(t)) for i, t, *_ in ROWS
    )
    assert bpe.encode_texts(none, ranks).count() == 0


def test_texts_are_not_cut_after_white_space(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [f"{'stone ' * 20}"[: 64 - gap - shift] + "\n" * gap + "Bar " * 60 for gap in (2, 3) for shift in range(-2, 3)]
    rows = bpe.encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), ranks, chunk=64).collect()
    assert {r.text: r.ids for r in rows} == {t: bpe.encoding(ranks).encode_ordinary(t) for t in texts}


def test_word_counts_and_verdict(docs, none):
    rows = {r.doc_id: r for r in compression.compression_rules(docs).collect()}
    for i, t, *_ in ROWS:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        again = {k + d for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for d in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert not (rows[i].base_failed and rows[i].kept)
    assert rows[0].kept is False and rows[13].kept is False and rows[13].ratio < 0.05
    assert compression.compression_rules(none).count() == 0


@pytest.mark.parametrize("end", [1500, 2048])
def test_the_end_of_a_text_is_measured(end):
    press = compression.zstandard.ZstdCompressor(level=3)
    prose = " ".join("".join(rng.choice(list("etaoinshrdlu"), 6)) for _ in range(600))[:4096]
    bad_chunks = [compression.measure(t.encode(), press)[-2] for t in (prose, prose + ("ha " * 700)[:end])]
    assert bad_chunks == [0, 0.5]


def test_shards_are_even_and_gapless(docs, none):
    rows = shards.shuffle_to_shards(docs, ["doc_id", "text"], 4).collect()
    by_shard = Counter(r.shard for r in rows)
    assert len(rows) == len(ROWS) and max(by_shard.values()) - min(by_shard.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == sorted((s, k) for s, n in by_shard.items() for k in range(n))
    assert shards.shuffle_to_shards(none, ["doc_id"], 4).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 7, 97, 1000])
def test_shuffle_is_a_permutation(spark, n):
    rows = spark.range(n).select(shards.permuted(F.col("id"), n).alias("p"))
    assert sorted(r.p for r in rows.collect()) == list(range(n))


def test_mix_meets_its_targets(docs, none):
    def mix(df):
        return mixing.mix_sources(df, mixing.word_count(F.col("text")), F.lit(1.0), ["doc_id", "text"])

    rows = mix(docs).collect()
    assert len(rows) == len(ROWS) and max(r.copies for r in rows) <= 3
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(s for s, _ in targets.values()))
    for source, (_, target) in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)
    assert Counter(mix(docs.repartition(5)).collect()) == Counter(rows)
    assert mix(none).count() == 0


def test_a_column_named_like_an_added_one_is_replaced(spark):
    df = spark.createDataFrame([("a", 5, 1), ("a", 7, 2), ("b", 9, 3)], "source string, size long, target int")
    found = mixing.mix_sources(df, F.col("size"), F.lit(1.0), ["target"])
    assert sorted((r.source, r.size, r.source_size) for r in found.collect()) == [("a", 5, 12), ("a", 7, 12), ("b", 9, 9)]


def test_long_texts_keep_a_column_named_key(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    df = spark.createDataFrame([("one", "some words " * 50)], "key string, text string")
    assert bpe.encode_texts(df, ranks, chunk=100).first().key == "one"


def test_licenses_are_found_exactly(spark):
    filler = " ".join(PROSE)
    rows = [(k, f"{filler[: 40 * k]}\n{text} {filler[:99]}") for k, (_, text) in enumerate(licenses.TEMPLATES)]
    rows += [(90, None), (91, ""), (92, filler), (93, "the license of the river")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.license_templates(spark))
    got = {(r.doc_id, r.license) for r in found.collect()}
    assert {(k, name) for k, (name, _) in enumerate(licenses.TEMPLATES)} <= got and not {i for i, _ in got} & {90, 91, 92, 93}


def test_neighbouring_statements_are_all_found(spark):
    pairs = [
        ("Licensed under the MIT License. Licensed under the Apache License, Version 2.0.", {"MIT", "Apache-2.0"}),
        ("Released under the MIT License. Licensed under CC BY-NC 4.0.", {"MIT", "CC-BY-NC-4.0"}),
    ]
    rows = [(100 * p + k, "gull " * k + text) for p, (text, _) in enumerate(pairs) for k in range(32)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.license_templates(spark))
    got = {(r.doc_id, r.license) for r in found.collect()}
    assert got == {(100 * p + k, name) for p, (_, names) in enumerate(pairs) for k in range(32) for name in names}


def test_whole_texts_and_versions_are_told_apart(spark):
    templates = licenses.license_templates(spark)
    texts = [(r.license, r.text) for r in templates.collect()]
    rows = [(k, "gull " * (97 * k) + text) for k, (_, text) in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), templates)
    assert {(r.doc_id, r.license) for r in found.collect()} == {(k, name) for k, (name, _) in enumerate(texts)}
