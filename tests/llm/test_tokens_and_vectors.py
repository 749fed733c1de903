"""Token counts, token alignment and vector codes against plain readings of what they do. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from eodspark.llm import spaced_pieces, token_alignment, token_counts, vector_codes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
with_tokenizers = pytest.mark.skipif(not os.path.exists(BYTES), reason="TOKENIZER_DIR has no byte_bpe_50k.json")
DOCS = "doc_id bigint, text string, n_tokens int, run string, data int"


def _texts() -> list[str | None]:
    draw = np.random.default_rng(3)
    words = ["the", "tokens", "licença", "über", "x1", "don't", "漢字", "naïveté,", "(1999)", "aiaiaieau", "#", "½"]
    plain = [" ".join(draw.choice(words, n)) for n in (5, 40, 300, 9000)]
    return [*plain, plain[1], None, "", " ", "\n", " led by a space", "a space behind ", "two  spaces", "tab\t and \n lines \n\n x",
            "a <|endoftext|> b", "<|endoftext|>", "<s> <0x41> </s>", "a▁b is not a space", "no break   here",
            "x" * 3000, "z\x00 \x1c y", "ends in a line \n", "'ll ' s", "👩‍🔬 é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1, "a", 2) for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], DOCS).repartition(3)


@with_tokenizers
@pytest.mark.parametrize("path", [BYTES, PIECES, os.path.join(FOLDER, "word_bpe_49k.json")])
@pytest.mark.parametrize("frequent", [2, 50_000])
def test_counts_equal_the_library(docs, path, frequent):
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)

        def count(text):
            return len(library.encode(text, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)

        def count(text):
            return len(library.encode(text))
    rows = token_counts.count_tokens(docs, path, frequent=frequent).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), count(r.text or "")) for r in docs.collect()]
    assert Counter(map(tuple, rows)) == Counter(expected)


@with_tokenizers
def test_the_most_frequent_pieces_are_found_over_all_tasks(docs, spark):
    counts = Counter(piece for r in docs.collect() if r.text for piece in spaced_pieces.split_text(r.text))
    found = token_counts.frequent_pieces(docs, size=12)
    assert set(found) == {piece for piece, _ in counts.most_common(12)}
    assert token_counts.frequent_pieces(spark.createDataFrame([], DOCS)) == []


def _aligned(rows) -> Counter:
    """Each row's columns by comparing bytes of whole texts, without cutting them into pieces."""
    a, b = spaced_pieces.tokenizer(BYTES, plain=True), spaced_pieces.tokenizer(PIECES)
    of_a, of_b = token_alignment.vocabulary_bytes(a), token_alignment.vocabulary_bytes(b)
    found, having = [], Counter()
    for r in rows:
        text = r.text or ""
        x, y = a.encode([" " + text])[0], b.encode([text])[0]
        data = (" " + text).encode()
        groups = []
        if text and b"".join(of_a[i] for i in x) == data == b"".join(of_b[i] for i in y):
            ends = [set(np.cumsum([len(of[i]) for i in ids]).tolist()) for of, ids in ((of_a, x), (of_b, y))]
            cuts = np.array(sorted(ends[0] & ends[1]))
            groups = [([], []) for _ in range(len(cuts))]
            for side, (of, ids) in enumerate(((of_a, x), (of_b, y))):
                at = 0
                for i in ids:
                    at += len(of[i])
                    groups[int(np.searchsorted(cuts, at))][side].append(i)
        links = Counter((i, j) for left, right in groups for i in left for j in right)
        having.update(links.keys())
        found.append((r.doc_id, groups, links))
    highest = defaultdict(int)
    for (i, _), n in having.items():
        highest[i] = max(highest[i], n)
    written = [";".join(f"{','.join(map(str, i))}|{','.join(map(str, j))}" for i, j in groups) for _, groups, _ in found]
    return Counter(
        (doc_id, sum(len(i) for i, _ in groups), sum(len(j) for _, j in groups), len(groups), links.total(),
         sum(n for pair, n in links.items() if having[pair] == highest[pair[0]]),
         sum(n * having[pair] for pair, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else "")
        for (doc_id, groups, links), text in zip(found, written))


@with_tokenizers
@pytest.mark.parametrize("pieces", [300_000, 10])
def test_alignment_equals_a_reading_of_whole_texts(docs, monkeypatch, pieces):
    monkeypatch.setattr(token_alignment, "RUN_PIECES", pieces)
    found = token_alignment.align_tokenizers(docs, BYTES, PIECES, radixes=7)
    assert Counter(map(tuple, found.collect())) == _aligned(docs.collect())


@with_tokenizers
def test_alignment_of_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert token_alignment.align_tokenizers(none, BYTES, PIECES).count() == 0
    assert token_counts.count_tokens(none, BYTES).count() == 0


def test_merged_runs_count_each_pair_and_know_each_highest_count():
    def pair(a, b):
        return a << 32 | b

    runs = [(np.array([pair(1, 5), pair(1, 6), pair(4, 1)]), np.array([2, 1, 1])),
            (np.array([pair(1, 6), pair(3, 3)]), np.array([4, 9])), (np.array([], np.int64), np.array([], np.int64))]
    assert [(list(c), list(h)) for c, h in token_alignment.merge_runs(runs)] == [([2, 5, 1], [5, 1]), ([5, 9], [5, 9]), ([], [])]


def _coded(rows, parts=8, size=16, rounds=6):
    kept = [(r.vec_id, r.label, [math.floor(4096 * x) for x in r.embedding]) for r in rows
            if r.embedding is not None and None not in r.embedding and all(map(math.isfinite, r.embedding))]
    width = len(kept[0][2]) // parts
    first = sorted(kept, key=lambda r: (r[0], r[2]))[:size]
    books = [[v[p * width:(p + 1) * width] for _, _, v in first] for p in range(parts)]

    def nearest(p, v):
        return min((sum((x - y) ** 2 for x, y in zip(v[p * width:], entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for _, _, v in kept:
                groups[nearest(p, v)[1]].append(v[p * width:(p + 1) * width])
            books[p] = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else entry
                        for k, entry in enumerate(books[p])]
    found = [(vec_id, label, [nearest(p, v) for p in range(parts)]) for vec_id, label, v in kept]
    by_label = Counter()
    for _, label, codes in found:
        by_label[label] += sum(e for e, _ in codes)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    most = 2**63 - 1
    return Counter((vec_id, label, "".join(f"{k:02x}" for _, k in codes), min(most, sum(e for e, _ in codes)),
                    min(most, by_label[label]), digest) for vec_id, label, codes in found)


VECTORS = "vec_id bigint, embedding array<float>, label int, code string, error int"


@pytest.mark.parametrize("wide", [1.0, 1e6, 1e18])
@pytest.mark.parametrize("dims", [8, 64])
def test_vector_codes_equal_exact_k_means(spark, monkeypatch, wide, dims):
    monkeypatch.setattr(vector_codes, "CHUNK", 70)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, dims))
    rows = [(i, (centres[i % 5] + 0.3 * draw.normal(size=dims)).astype(np.float32).tolist(), i % 3 or None, "c", 1)
            for i in range(200)]
    rows[7] = (7, [wide] * dims, 1, None, None)
    rows += rows[:20] + [(300, None, 1, "", 0), (301, [1.0] * (dims - 1) + [None], 1, "", 0),
                         (-5, [float("nan")] * dims, 1, "", 0), (-6, [float("-inf")] * dims, 1, "", 0)]
    table = spark.createDataFrame(rows, VECTORS)
    assert Counter(map(tuple, vector_codes.encode_vectors(table.repartition(2)).collect())) == _coded(table.collect())


def test_few_and_no_vectors(spark):
    rows = [(2, [0.5] * 8, None, "", 0), (1, [0.25] * 8, 4, "", 0)]
    few = spark.createDataFrame(rows, VECTORS)
    assert Counter(map(tuple, vector_codes.encode_vectors(few).collect())) == _coded(few.collect())
    assert vector_codes.encode_vectors(few.where("vec_id > 5")).count() == 0


@pytest.mark.parametrize("dims", [2, 3])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * dims), axis=-1).reshape(-1, dims)
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).mean() > 0.9
