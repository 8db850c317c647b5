"""Languages, spelling variants and conversation beginnings, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldmill.llm import languages, prefix_trie, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("height", [2, 16])
def test_conversation_beginnings(spark, height):
    rnd = random.Random(1)
    talks = {c: [(rnd.choice(["user", "bot"]), rnd.choice(["hi", "hi there", ""])) for _ in range(rnd.randrange(7))] for c in range(-40, 60)}
    talks[70] = [("user", f"turn {i}") for i in range(40)]
    talks[71] = talks[70][:21] + [("user", "end")]
    rows = [(c, None if t == 0 else t, role or None, text or None, 0) for c, said in talks.items() for t, (role, text) in enumerate(said)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,), (5,)], "conv_id long")

    members, below = defaultdict(list), defaultdict(set)
    for c, said in sorted(talks.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
            if d:
                below[tuple(said[: d - 1])].add(tuple(said[:d]))
    leaves, saved, expected = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = sum(saved[x] for x in below[node]) + (len(members[node]) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        expected.append((members[node][0], len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    found = prefix_trie.prefix_trie(turns, ids, height).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_no_conversations_and_repeated_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, 1, "user", "a b"), (1, 1, "user", "a b"), (2, 1, "user", "a b")]
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_leaves, r.saved_tokens) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, 0): (2, 1, 2), (1, 1): (2, 1, 2), (1, 2): (1, 1, 0)}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rnd = random.Random(7)
    say = lambda n: "".join(rnd.choice("abé") for _ in range(n))
    counts = {say(rnd.randrange(6, 10)): rnd.choice([4, 5, 6, 30, 200]) for _ in range(260)}
    counts |= {"aaaaaa": 900, "aaaaaaa": 180, "aaaaaaaa": 36, "aaaaaaaaa": 7, "ÀÀÀÀÀÀ": 5, "àÀÀÀÀÀ": 5, "short": 50, "b" * 5000: 5}
    bag = [w for w, n in counts.items() for _ in range(n)]
    rnd.shuffle(bag)
    texts = [" 7,".join(w.upper() if i % 3 == 0 and w.isascii() else w for w in bag[i::9]) for i in range(9)]
    docs = spark.createDataFrame([(t, "clash") for t in [*texts, None, "", "-"]], "text string, word string")
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert root("aaaaaaaaa") == "aaaaaa"
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_pivots_are_the_cheapest_disjoint_places():
    rnd = random.Random(5)
    for _ in range(300):
        cost = [rnd.randrange(9) for _ in range(rnd.randrange(3, 12))]
        i, j = spelling.pivots(cost)
        assert j - i >= 2 and cost[i] + cost[j] == min(cost[a] + cost[b] for b in range(len(cost)) for a in range(b - 1))


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(3)
    made_up = {"xx": ["ka", "mo", "ri", "tu"], "yy": ["schl", "orn", "üt", "eg"], "zz": ["ций", "ова", "бо", "ла"]}
    text = lambda lang: " ".join("".join(rnd.choice(made_up[lang]) for _ in range(rnd.randrange(1, 5))).title() for _ in range(rnd.randrange(3, 60)))
    langs = [rnd.choice(list(made_up)) for _ in range(400)]
    odd = [(400, None, "xx"), (401, "", "xx"), (402, "12 - 3!", None), (None, "kamo", "xx"), (403, "kamori" * 30000, None), (404, "漢字", None)]
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(langs)] + odd, "doc_id long, text string, lang string").withColumn("score", languages.F.lit("clash"))
    found = {r.doc_id: r for r in languages.identify_languages(docs, docs.filter("doc_id < 250 or doc_id in (400, 401)")).collect()}
    assert np.mean([found[i].lang_pred == langs[i] for i in range(250, 400)]) > 0.97
    assert [found[i].lang_pred for i in (400, 401, 402, None, 403)] == ["und", "und", "und", "xx", "xx"]
    assert found[404].lang_pred in made_up and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in languages.identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert languages.identify_languages(docs.limit(0), docs).count() == 0


def test_every_position_learns_its_language():
    rows = np.frombuffer(b"abcabd", np.uint8).reshape(2, 3)
    label, model = np.array([0, 1]), languages.new_model(2)
    loss = lambda: -np.log(languages.positions(model, rows)[0][:, np.arange(2), label]).mean()
    grad = languages.gradients(model, rows, label)
    for name, at in (("Wf", (97, 1)), ("Ub", (3, 5)), ("out", (2, 1)), ("Uf", (0, 30)), ("Wb", (100, 20))):
        before = model[name][at]
        model[name][at] = before + 0.01
        up = loss()
        model[name][at] = before - 0.01
        assert (up - loss()) / 0.02 == pytest.approx(grad[name][at], abs=2e-4)
        model[name][at] = before
