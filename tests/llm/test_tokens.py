"""Token files, token alignment and spelling groups against plain recomputation, on made-up texts."""

import heapq
import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crossload.llm import alignment, segments, spelling, token_files

rng = np.random.default_rng(11)
SYLLABLES = ["ber", "la", "nno", "te", "ß", "ment", "ou", "'s", "é", "x9", "日本"]
WORDS = ["".join(rng.choice(SYLLABLES, rng.integers(1, 5))) for _ in range(150)]
PROSE = [" ".join(rng.choice(WORDS, n)) for n in (30, 200, 80, 80)]
TEXTS = [
    None,
    "",
    " ",
    "one",
    *PROSE,
    PROSE[1],
    "  two  spaces \n\n and\t tabs \n end ",
    "line\n\nafter\r\nline \n",
    "a<|endoftext|>b <|endoftext|> <s> c</s>",
    "▁ a▁b",
    "x" * 5000,
    "no break   wide \x1c control",
    " ".join(rng.choice(WORDS, 30_000)),
]
ROWS = [(k, t, "old") for k, t in enumerate(TEXTS)] + [(4, PROSE[0], "old"), (None, "without id", None)]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string, groups string")  # groups clashes with an added column
    return df.selectExpr("*", "groups AS key", "groups AS n").repartition(4)


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_codes_are_the_shortest_within_the_limit():
    for _ in range(50):
        counts = rng.integers(0, 1000, 40)
        lengths = token_files.code_lengths(counts, 30).astype(int)
        heap = [int(c) for c in counts if c]
        heapq.heapify(heap)
        cost = 0
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert int((lengths * counts).sum()) == cost
        assert token_files.code_lengths(counts**5, 6).max() <= 6


def test_packed_ids_read_back():
    for size in (1, 2, 3, 60):
        counts = rng.integers(0, 9, size) ** 6
        counts[0] = 1
        lengths = token_files.code_lengths(counts)
        ids = rng.choice(np.flatnonzero(counts), 1000)
        packed = token_files.pack(ids, token_files.canonical_codes(lengths), lengths)
        assert (token_files.Decoder(lengths).unpack(*packed, len(ids)) == ids).all()


@pytest.mark.parametrize("block", [1 << 19, 500])
def test_token_files_hold_what_the_tokenizer_gives(spark, wh, docs, spec, block, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    tokenizer = Tokenizer.from_str(spec)
    token_files.write_token_files(docs, f"{wh.base}/tokens", spec, end_id=7)
    found = token_files.read_token_files(spark, f"{wh.base}/tokens").orderBy("start").collect()
    at = 0
    for row in found:
        assert row.start == at and row.n_tokens * 4 == len(row.ids)
        at += row.n_tokens
    keys = [r.key for r in found]
    assert keys == [None, *sorted(k for k in keys if k is not None)]
    expected = Counter((k, *tokenizer.encode(t or "", add_special_tokens=False).ids, 7) for k, t, _ in ROWS)
    assert Counter((r.key, *np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected


def test_empty_tables(spark, wh, docs, spec, model):
    none = docs.filter("false")
    token_files.write_token_files(none, f"{wh.base}/none", spec)
    assert token_files.read_token_files(spark, f"{wh.base}/none").count() == 0
    assert alignment.rate_alignments(none, spec, model).count() == 0
    assert spelling.group_variants(spelling.split_words(none)).count() == 0


def test_merging_in_pieces_finds_every_overlap():
    for _ in range(200):
        n = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(n - 1) < rng.random()) + 1, n) for _ in range(2))
        left, right, cuts = alignment.merge_ends(a, b, int(rng.integers(1, 20)))
        of_a, of_b = np.repeat(np.arange(len(a)), np.diff(a, prepend=0)), np.repeat(np.arange(len(b)), np.diff(b, prepend=0))
        assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == sorted(set(zip(of_a.tolist(), of_b.tolist(), strict=True)))
        assert sorted(b[cuts]) == sorted(set(a) & set(b))


def align_plainly(text, first, second, bytes_a, bytes_b):
    """Groups (ids of a, ids of b) and links of one text, or None without tokens."""
    if not text:
        return None
    a, b, data = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text), (" " + text).encode()
    if b"".join(bytes_a[i] for i in a) != data or b"".join(bytes_b[i] for i in b) != data:
        return None
    owner = [[i for i, t in enumerate(ids) for _ in tokens[t]] for ids, tokens in ((a, bytes_a), (b, bytes_b))]
    links = sorted(set(zip(*owner, strict=True)))
    groups, open_a, open_b = [], [], []
    for k in range(len(data)):
        ends = [k + 1 == len(data) or o[k] != o[k + 1] for o in owner]
        open_a += [a[owner[0][k]]] if ends[0] else []
        open_b += [b[owner[1][k]]] if ends[1] else []
        if all(ends):
            groups.append((open_a, open_b))
            open_a, open_b = [], []
    return len(a), len(b), groups, [(a[i], b[j]) for i, j in links]


@pytest.mark.parametrize("block", [1 << 20, 100])
def test_alignment_equals_byte_by_byte_comparison(docs, spec, model, block, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_SEGMENTS", block)
    first, second = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    own = [align_plainly(t, first, second, *alignment.load_sides(spec, model)[2:]) for _, t, _ in ROWS]
    count = Counter(link for r in own if r for link in set(r[3]))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    expected, written = Counter(), Counter()
    for (key, *_), r in zip(ROWS, own, strict=True):
        groups = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in r[2]) if r else ""
        written[key, groups] += 1
        if r:
            best, total = sum(count[x] == highest[x[0]] for x in r[3]), sum(count[x] for x in r[3])
            expected[key, r[0], r[1], len(r[2]), len(r[3]), best, total, sha256(groups.encode()).hexdigest()] += 1
        else:
            expected[key, 0, 0, 0, 0, 0, 0, ""] += 1
    assert Counter(map(tuple, alignment.rate_alignments(docs, spec, model).collect())) == expected
    aligned = alignment.align_texts(docs, spec, model)
    assert Counter((r.doc_id, r.groups) for r in aligned.collect()) == written


def test_cuts_join_to_the_text():
    for text in filter(None, TEXTS):
        assert " ".join(segments.cut(text)) == text


def with_one_error(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        if k < len(word):
            yield word[:k] + word[k + 1 :]
            yield from (word[:k] + c + word[k + 1 :] for c in letters)


@pytest.mark.parametrize("index_words", [50_000, 7])
def test_spelling_groups_equal_trying_every_error(spark, index_words, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)  # 7: most halves are shared by more words
    base = ["harbour", "lantern", "aaaaaaaa", "évening", "mississippi", "harbours"]
    lines = [w for k, w in enumerate(base) for _ in range(10 ** (2 + k % 3))]
    for word in base:
        for _ in range(25):
            other = str(rng.choice(list(with_one_error(word, "aéns"))))
            lines += [other] * int(rng.choice([4, 5, 20, 20, 150]))
    texts = [" ".join(lines[k::50]) for k in range(50)] + ["HARBOUR, Lantern-lantern 7harbour", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    n = Counter(w.lower() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: {v for v in with_one_error(w, sorted(set("".join(known)))) if v in known and v != w} for w in known}
    form = {}
    for word, others in near.items():
        first = min(others, key=lambda v: (-known[v], v), default=None)
        form[word] = first if first and known[first] >= 5 * known[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    expected = {w: (known[w], len(near[w]), form[w], known.get(form[w]), root(w)) for w in known}
    found = spelling.group_variants(spelling.split_words(df)).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(expected) and any(w != r[4] != r[2] for w, r in expected.items())
