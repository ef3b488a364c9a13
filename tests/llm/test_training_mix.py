"""Embedding whitening, token alignment and source mixing against plain
re-computations.  Texts and vectors are made up for the tests."""

import collections
import hashlib
import math
import os
import random
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barworks.llm import alignment, mixing, queries, whitening

NAN, INF = float("nan"), float("inf")


def test_cross_products_are_exact():
    rng = np.random.default_rng(3)
    for rows, spread in [(1, 5), (64, 1), (200, 300), (70, 1 << 45)]:
        x = rng.integers(-spread, spread, (rows, 5))
        sums, products = whitening.cross_products(x)
        assert list(sums) == [sum(map(int, c)) for c in x.T]
        want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) if j >= i else 0 for j in range(5)]
                for i in range(5)]
        assert products.tolist() == want


def test_whitening_equals_plain_arithmetic(spark):
    rng = random.Random(5)
    rows = [[rng.gauss(0, 1) * (k + 1) for k in range(4)] for _ in range(90)]
    for r in rows:
        r[3] = r[0] + rng.gauss(0, .2)
    odd = [None, [], [None, 1., 1., 1.], [NAN, 1., 1., 1.], [1., INF, 1., 1.], [1e300, 1., 1., 1.], [1., 2.]]
    table = [(i, v, 7) for i, v in enumerate(rows + [rows[0]] + odd)] + [(None, rows[1], 7)]
    vectors = whitening.usable(spark.createDataFrame(table, "vec_id long, embedding array<double>, whitened int"))
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).collect()
    kept = rows + [rows[0], rows[1]]
    assert len(found) == model.n == len(kept)
    x = [[math.floor(64 * c) + 1_000_000 for c in r] for r in kept]
    sums = [sum(c) for c in zip(*x)]
    apart = [[len(x) * c - s for c, s in zip(r, sums)] for r in x]
    assert collections.Counter(r["deviation"] for r in found) == collections.Counter(sum(d * d for d in r) for r in apart)
    variance = sum(Fraction(sum(d * d for d in r), len(x) ** 3) for r in apart)
    assert sum(model.explained) == pytest.approx(1) and sum(model.variances) == pytest.approx(float(variance))
    z = np.array([r["whitened"] for r in found])
    assert np.abs(z.T @ z / len(z) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    assert list(model.variances) == sorted(model.variances, reverse=True)


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    vectors = whitening.usable(spark.createDataFrame([(1, [1., 2.]), (2, [1., 2.])], schema))
    found = whitening.whiten(vectors, whitening.fit(vectors)).collect()
    assert [(r["deviation"], r["whitened"]) for r in found] == [(0, [0., 0.])] * 2
    none = whitening.usable(spark.createDataFrame([(1, None)], schema))
    assert whitening.whiten(none, whitening.fit(none)).count() == 0


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts):
    """Groups and links of each text, one token at a time with the libraries."""
    library, model = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    library.encode_special_tokens = True
    for text in texts:
        groups, links = [], []
        a = library.encode(" " + (text or ""), add_special_tokens=False)
        ids = a.ids
        b = model.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(b, map(model.id_to_piece, b))]
        if text and b"".join(pieces) == (" " + text).encode():
            ends_b, at = {}, 0
            for k, p in enumerate(pieces):
                at += len(p)
                ends_b[at] = k + 1
            at = from_a = from_b = 0
            for k, token in enumerate(a.tokens):
                at += len(token)  # one letter for each byte
                if at in ends_b:
                    groups.append((ids[from_a:k + 1], b[from_b:ends_b[at]]))
                    links.append((ids[k], b[ends_b[at] - 1]))
                    from_a, from_b = k + 1, ends_b[at]
        yield groups, links


ODD_TEXTS = [None, "", " ", "  two  spaces\t\n\n", "plain words here", "plain words here", "naïve café 日本語 🙂 é",
             "a ▁ mark", "<|endoftext|> and <s> </s> <unk>", "don't it's 12345", "x" * 5000, " " * 3000 + "end", "\x00\x01"]


def test_alignment_equals_one_token_at_a_time(spark):
    rng = random.Random(8)
    texts = ODD_TEXTS + ["".join(rng.choices("abcde  \nÄß漢🙂'1.", k=rng.randint(1, 300))) for _ in range(60)]
    texts.append(" ".join(rng.choices(["station", "unlikely", "Straßenbahn", "l'été", "42"], k=20_000)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    aligned = alignment.align(docs, *files())
    found = {r["doc_id"]: r for r in alignment.rate_links(aligned, files()[1]).collect()}
    want = list(plain_alignment(texts))
    counts = collections.Counter(link for _, links in want for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (groups, links) in enumerate(want):
        r = found[i]
        assert r["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), texts[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], len(r["links"]), r["count_sum"], r["n_best"]) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[k] for k in links), sum(counts[k] == best[k[1]] for k in links))
    assert alignment.rate_links(alignment.align(docs.limit(0), *files()), files()[1]).count() == 0


def test_merge_pieces_are_equal_and_lose_no_common_end():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 64):
        a, b = (np.sort(rng.choice(200, n, replace=False)) for n in (90, 60))
        from_a, from_b = alignment.equal_pieces(a, b, size)
        assert set(np.diff(from_a + from_b)[:-1]) <= {size}
        seen_a, seen_b = alignment.common_ends(a, b, size)
        assert list(a[seen_a - 1]) == list(b[seen_b - 1]) == sorted(set(a) & set(b))


def test_permutation_is_whole_and_can_be_undone(spark):
    for size in (1, 2, 3, 10, 97):
        numbers = spark.range(size)
        n, key = mixing.F.lit(size).cast("long"), mixing.F.lit("key")
        there = mixing.permuted(mixing.F.col("id"), n, key)
        rows = numbers.select("id", there.alias("there"), mixing.permuted(there, n, key, back=True).alias("back")).collect()
        assert sorted(r["there"] for r in rows) == list(range(size))
        assert all(r["back"] == r["id"] for r in rows)


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target = {s: share * sum(sizes.values()) * weight[s] / sum(weight.values()) for s in names}
    while over := [s for s in names if target[s] > most * sizes[s] * (1 + 1e-12)]:
        excess = sum(target[s] - most * sizes[s] for s in over)
        target.update({s: most * sizes[s] for s in over})
        free = [s for s in names if target[s] < most * sizes[s]]
        for s in free:
            target[s] += excess * weight[s] / sum(weight[f] for f in free)
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["a", "a", "a", "a", "b", "é", "Z", "src", None]), 1)
            for i in range(400)]
    docs += [(1, None, "a", 1), (2, "", "empty", 1), (None, "no id", "b", 1), (3, "w " * 7000, "long", 1), (5, " w x\ty ", "b", 1)] * 2
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    mix = mixing.mix(table, block=16)
    sizes = collections.Counter({s: 0 for _, _, s, _ in docs})
    for _, text, source, _ in docs:
        sizes[source] += len([w for w in (text or "").replace("\t", " ").split(" ") if w])
    want = plain_targets(sizes)
    placed = mix.documents.collect()
    assert len(placed) == len(docs)
    for r in placed:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    pieces = mix.pieces.collect()
    taken, uses = collections.Counter(), collections.Counter()
    at = {(r["source"], r["start"]): r["size"] for r in placed if r["size"]}
    for p in pieces:
        taken[p["source"]] += p["n_words"]
        assert 0 <= p["first_word"] < p["first_word"] + p["n_words"] <= at[p["source"], p["start"]]
        uses.update((p["source"], p["start"] + p["first_word"] + k) for k in range(p["n_words"]))
    assert all(taken[s] == math.floor(want[s]) for s in want) and max(uses.values()) <= 2
    again = mixing.mix(table.repartition(5), block=16).pieces.collect()
    assert sorted(map(repr, again)) == sorted(map(repr, pieces))
    assert mixing.mix(table.limit(0)).pieces.count() == 0


def test_queries_over_tables_with_faults(spark, odd):
    docs = queries.documents(spark, odd)
    mixed = queries.source_mix(spark, odd).collect()
    assert len(mixed) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in mixed)
    vectors = queries.whitened_vectors(spark, odd)
    assert vectors.groupBy("component").count().select("count").distinct().count() == 1
    assert vectors.agg({"identity_error": "max"}).first()[0] < 1e-9
    rows = queries.token_alignment(spark, odd).where("doc_id is not null").limit(20).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r, (groups, _) in zip(rows, plain_alignment([texts[r["doc_id"]] for r in rows])):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if text else "")
