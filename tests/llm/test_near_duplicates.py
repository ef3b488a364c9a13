"""Near duplicates in large groups."""

import random

from barworks.llm import graph, near_duplicates
from tests.llm.test_corpus import corpus, prose


def groups(texts):
    """The least id of each text's group, found by comparing all pairs."""
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in texts]
    least = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                old, new = max(least[a], least[b]), min(least[a], least[b])
                least = [new if k == old else k for k in least]
    return {i: texts[least[a]][0] for a, (i, _) in enumerate(texts)}


def test_large_groups_need_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 4)
    compared, links = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda pairs, *rest: (compared.append(pairs.distinct().count()),
                                                                         links(pairs, *rest))[1])
    base, texts = prose(80, 150).split(), []
    for i in range(300):  # up to a third of the words differ, so many copies are similar to none or few others
        rng, words = random.Random(i), list(base)
        for place in rng.sample(range(150), i % 30):
            words[place] = "own%d_%d" % (i, place)
        texts.append((i, " ".join(words)))
    for i in range(20, 300, 30):  # linked to one copy only
        texts.append((1000 + i, texts[i + 5][1] + " end"))
    want = groups(texts)
    got = near_duplicates.group(corpus(spark, texts), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert len(set(want.values())) > 50 and sum(compared) < 30 * len(texts)


def test_copies_that_share_few_changes_are_divided_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 8)
    rounds, hubs = [], near_duplicates._with_hubs
    monkeypatch.setattr(near_duplicates, "_with_hubs", lambda members: (rounds.append(1), hubs(members))[1])
    base, texts = prose(81, 150).split(), []
    for i in range(300):  # the changed words are often those of another copy
        rng, words = random.Random(i), list(base)
        for place in rng.sample(range(150), i % 30):
            words[place] = "other%d" % rng.randrange(8)
        texts.append((i, " ".join(words)))
    got = near_duplicates.group(corpus(spark, texts), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == groups(texts)
    assert len(rounds) == 1


def test_components_of_few_and_many_links(spark, monkeypatch):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    least = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    for few in (graph.FEW, 0):
        monkeypatch.setattr(graph, "FEW", few)
        found = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
        assert sorted((r["node"], r["component"]) for r in found) == sorted(least.items())
