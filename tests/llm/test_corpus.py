"""Operators that compare documents with each other."""

import collections
import random

from barworks.llm import (chat_format, decontamination, line_dedup, near_duplicates, repeated_bytes, unit_dedup)
from barworks.llm.graph import components

SCHEMA = "doc_id long, text string, kept string, place string"
WORDS = ["w%d" % i for i in range(400)]


def prose(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts], SCHEMA)


ODD = [(None, prose(1, 60)), (None, None), (900, None), (901, ""), (902, " \n "), (903, "short"), (903, "short")]


def test_groups_equal_all_pairs(spark):
    texts = list(ODD)
    for base in range(12):
        words = prose(base + 10, 80).split()
        for copy in range(8):  # a chain: neighbours are similar, its ends are not
            words[copy * 3 % 80] = "new%d" % copy
            texts.append((base * 10 + copy, " ".join(words)))
    sets = [(i, frozenset(zip(t.split(), t.split()[1:])) or frozenset(t.split())) for i, t in
            ((i, (t or "").lower()) for i, t in texts)]
    least = {k: k for k in range(len(sets))}
    for _ in range(len(sets)):
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[a]] == least[a] for a in least):
            break
    ids = collections.defaultdict(list)
    for a, (i, _) in enumerate(sets):
        ids[least[a]].append(i)
    want = collections.Counter((i, len(s), min((x for x in ids[least[a]] if x is not None), default=None))
                               for a, (i, s) in enumerate(sets))
    got = near_duplicates.group(corpus(spark, texts), shingle_words=2).collect()
    assert collections.Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    assert near_duplicates.group(corpus(spark, []), shingle_words=2).count() == 0


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(path).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_bytes_equal_brute_force(spark):
    shared, loop = prose(3, 30), "ab" * 40
    texts = [*ODD, (1, prose(4, 40) + shared + "é"), (2, shared), (3, loop), (4, prose(5, 20) + shared[7:] + prose(6, 9))]
    bodies = [(i, (t or "").encode()) for i, t in texts]
    seen = collections.Counter(b[k:k + 50] for _, b in bodies for k in range(len(b) - 49))
    want = collections.Counter()
    for i, b in bodies:
        gone = {k + j for k in range(len(b) - 49) if seen[b[k:k + 50]] > 1 for j in range(50)}
        want[i, len(b), bytes(x for k, x in enumerate(b) if k not in gone)] += 1
    got = repeated_bytes.remove_repeated_bytes(corpus(spark, texts), length=50).collect()
    assert collections.Counter((r["doc_id"], r["n_bytes"], bytes(r["rest"])) for r in got) == want
    assert repeated_bytes.remove_repeated_bytes(corpus(spark, [])).count() == 0


def test_passages_in_other_surroundings_equal_brute_force(spark):
    passage, texts = prose(90, 90), []
    for i in range(40):  # parts of one passage, shorter and longer than what counts as repeated
        start = random.Random(i).randrange(150)
        texts.append((i, prose(300 + i, 30) + passage[start:start + 170 + 3 * i] + prose(400 + i, 30)))
    texts += [(50, texts[3][1]), (51, "ab" * 300)]
    seen = collections.Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    want = {}
    for i, t in texts:
        gone = {k + j for k in range(len(t) - 199) if seen[t[k:k + 200]] > 1 for j in range(200)}
        want[i] = "".join(x for k, x in enumerate(t) if k not in gone)
    got = repeated_bytes.remove_repeated_bytes(corpus(spark, texts)).collect()
    assert {r["doc_id"]: bytes(r["rest"]).decode() for r in got} == want


def test_later_units_go_and_offsets_stay(spark):
    line = "this line stands in two documents"
    texts = [*ODD, (2, f"own words of the second one\n{line.upper()}\nend"), (1, f"{line}\nYes.\n{line}"), (3, "Yes.")]
    cut = unit_dedup.remove_repeated_units(corpus(spark, texts), run_words=5)
    found = {r["doc_id"]: r for r in cut.collect()}
    assert found[1]["text"] == f"{line}\nYes." and found[3]["text"] == "Yes."
    assert found[2]["text"] == "own words of the second one\nend"
    assert [tuple(s) for s in found[2]["removed"]] == [(28, 28 + len(line))]
    assert cut.count() == len(texts) and found[900]["text"] is None
    assert unit_dedup.remove_repeated_units(corpus(spark, [])).count() == 0


def test_later_runs_of_lines_go(spark):
    run = "first shared line\nsecond shared line\nthird shared line"
    texts = [*ODD, (1, f"a\n{run}\nb"), (2, f"c\n\n{run}\nd"), (3, f"{run}\n{run}"), (4, "first shared line\nother"), (5, run)]
    cut = line_dedup.remove_repeated_lines(corpus(spark, texts))
    found = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert [found[i] for i in (1, 2, 3, 4, 5)] == [f"a\n{run}\nb", "c\n\nd", "", "first shared line\nother", ""]
    assert cut.count() == len(texts) and found[900] is None
    assert line_dedup.remove_repeated_lines(corpus(spark, [])).count() == 0


def test_repeated_long_lines_and_pairs_go(spark):
    long, other, unspaced = prose(40, 60), prose(41, 5), "\u6587" * 60
    texts = [*ODD, (1, f"{long}\n{unspaced}\nYes.\nNo.\nMaybe."), (2, long), (3, f"own\n{long}\nYes.\n{other}"),
             (4, f"before\nNo.\nMaybe.\nafter\n{other}"), (5, f"Yes.\n{unspaced}"), (6, f"Yes.\nNo.\nYes.\nNo.\nend")]
    found = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(corpus(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(1, 7)] == [
        texts[7][1], "", f"own\nYes.\n{other}", "before\nafter", "Yes.", "end"]
    assert [found[i]["n_removed"] for i in range(1, 7)] == [0, 1, 1, 3, 1, 4]


def test_benchmark_items_are_found(spark):
    items = [(i, prose(100 + i, 20 + i)) for i in range(10)] + [(50, None), (51, "too short"), (52, "la " * 30)]
    edited = items[9][1].split()
    edited[-1] = "changed"
    texts = [*ODD, (1, prose(7, 300)), (2, prose(8, 90) + " " + items[3][1].upper() + "\n" + prose(9, 5)),
             (3, items[4][1] + " " + items[4][1]), (4, " ".join(edited)), (5, " ".join(items[5][1].split()[:12])),
             (6, "la " * 500)]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(corpus(spark, texts), table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(2, 3), (3, 4), (4, 9), (6, 52)}
    assert {r["doc_id"]: r["first_word"] for r in found}[2] == 90
    assert decontamination.contaminated(corpus(spark, []), table).count() == 0
    assert decontamination.contaminated(corpus(spark, texts), table.limit(0)).count() == 0


def test_tool_calls_are_linked_in_order(spark):
    # Calls and results made up for the test.
    calls = [(1, "a", 1, "add", '{"y":2, "x":1}', None), (1, "b", 1, "add", '{"x":"1","y":2}', "a"),
             (1, "c", 0, "add", '{"x":1}', "b"), (1, "c", 5, "add", "{}", None), (1, "d", 2, "gone", "not json", "zz"),
             (2, "a", 1, "add", '{"x":1,"y":2}', "b"), (2, "b", 1, "add", None, "a"), (None, "x", 1, "add", "{}", None)]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", "3"), (1, "a", "3"), (1, "q", "lost"), (2, "a", None)],
                                    "conv_id long, call_id string, content string")
    tools = {"add": {"required": {"x": "integer", "y": "number"}}}
    found = {(r["conv_id"], r["call_id"]): r for r in chat_format.link_tool_calls(calls, results, tools).collect()}
    assert {k: (r["depth"], r["status"]) for k, r in found.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "x is not integer"), (1, "c"): (2, "y is missing"), (1, "d"): (0, "unknown tool"),
        (2, "a"): (None, "ok"), (2, "b"): (None, "arguments are not an object")}
    assert found[1, "a"]["call_message"] == ('{"role":"assistant","tool_calls":[{"function":{"arguments":{"x":1,"y":2},'
                                             '"name":"add"},"id":"a","type":"function"}]}')
    assert found[1, "a"]["result_message"] == '{"content":"3","role":"tool","tool_call_id":"a"}'
    assert chat_format.link_tool_calls(calls.limit(0), results, tools).count() == 0


def test_repeated_passages_equal_plain_search(spark):
    rng = random.Random(6)
    sentences = [" ".join(rng.choices(WORDS, k=rng.randint(1, 14))).capitalize() + "." for _ in range(60)]
    texts = [(i, " ".join(rng.choices(sentences, k=rng.randint(0, 9)))) for i in range(40)]
    passage = " ".join(sentences[:8])
    texts += [(100, prose(70, 30) + ". " + passage), (101, passage + "\n" + prose(71, 30)), (102, passage), (103, passage[:90])]
    texts.append((104, "\n".join(prose(k, 12) for k in range(200, 3000)) + "\n" + passage))
    seen, want = set(), {}
    for i, text in texts:
        rest, run, before = [], [], ""

        def close():
            if sum(len(s.split()) for s in run) < unit_dedup.RUN_WORDS:
                rest.extend(run)
            run.clear()

        for unit in text.replace(". ", ".\n").split("\n") if text else []:
            key = unit.lower() if len(unit.split()) >= 5 else before.lower() + "|" + unit.lower()
            if key in seen:
                run.append(unit)
            else:
                close()
                rest.append(unit)
            seen.add(key)
            before = unit
        close()
        want[i] = " ".join(rest)
    found = {r["doc_id"]: r for r in unit_dedup.remove_repeated_units(corpus(spark, texts)).collect()}
    originals = dict(texts)
    for i, text in want.items():
        assert " ".join(found[i]["text"].split()) == text
        gone = sum(len(originals[i][s["start"]:s["end"]].split()) for s in found[i]["removed"])
        assert gone == len(originals[i].split()) - len(text.split())
    assert found[102]["text"] == "" and found[103]["n_removed"] == 0
