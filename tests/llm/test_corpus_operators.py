"""Toxic passages, benchmark questions, shards, chat perspectives and secrets on small made-up rows."""
from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from admill.llm.chat import perspectives, render
from admill.llm.decontamination import contaminated, decontaminate, item_windows, share_held, text_windows
from admill.llm.secrets import fit_strings, scan_secrets
from admill.llm.sharding import Permutation, row_at, shard_rows
from admill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, segments

DOCS = "doc_id long, text string, score string, found int"


def _slow_segments(scores, start=0):
    best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    best_sum = best[0]
    if best_sum <= 0:
        return []
    # Of equally good segments the one that no shorter part equals.
    a, b = min(((b - a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1) if sum(scores[a:b]) == best_sum))[1:]
    return [*_slow_segments(scores[:a], start), (start + a, start + b, best_sum), *_slow_segments(scores[b:], start + b)]


def test_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-1, 1]) * rng.getrandbits(20) / 64 for _ in range(rng.randint(0, 14))]
        assert segments(np.array(scores, float)) == [(a, b, pytest.approx(s)) for a, b, s in _slow_segments(scores)]


def test_toxicity_is_learnt_and_applied(spark):
    # Made-up texts; "scum" stands for an insult.
    rng = random.Random(2)
    words = ["the", "of", "river", "stone", "light", "paper", "green"]
    rows, labels = [(900, None, "x", 0), (901, "", "x", 0)], []
    for i in range(300):
        text = rng.choices(words, k=40)
        if i % 5 == 0:
            text[7] = text[9] = text[20] = "Scum!"
        rows.append((i, " ".join(text), "x", 0))
        labels.append((i, int(i % 5 == 0)))
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(docs, marks.where("doc_id < 200"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert {i for i, r in got.items() if r.predicted} == {i for i in range(300) if i % 5 == 0}
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got.values()) and got[0].worst_first_word == 7
    assert drop_toxic(docs, model).columns == docs.columns and drop_toxic(docs, model).count() == 242
    nothing = fit_toxicity(docs, marks.limit(0))
    assert score_toxicity(docs.limit(0), nothing).collect() == []


def test_changed_numbers_and_names_do_not_hide_a_question(spark):
    question = "A train leaves at 9 with Anna and 40 boxes, and Anna unloads 9 of the 40 boxes every hour until none are left."
    changed = question.replace("9", "7").replace("40", "63").replace("Anna", "Boris")
    mixed = "A train leaves at 1 with Anna and 2 boxes, and Boris unloads 3 of the 4 boxes every hour until none are left."
    texts = [f"Before it. {question} And more.", changed, mixed, "A train leaves at noon.", None, "", "ALL CAPS WORDS GO ON AND ON"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(5, question), (6, None), (7, ""), (8, "Yes")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()) == [(0, 5), (1, 5)]
    assert sorted(r.doc_id for r in decontaminate(docs, benchmark).collect()) == [2, 3, 4, 5, 6]
    assert contaminated(docs, benchmark.limit(0)).collect() == [] and contaminated(docs.limit(0), benchmark).collect() == []


def test_all_matches_are_found_by_trying_every_place(spark):
    # Made-up texts: unchanged items at random places, short items, and benchmark items that share words.
    rng = random.Random(11)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 5, 9])))) for i in range(25)] + [(3, "w1 w2 w3"), (3, "w1 w2 w3")]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(60)]
    texts += [f"{texts[0]} {t.upper()} {texts[1]}" for _, t in items] + [t for _, t in items] + [None, "", texts[2]]
    docs = spark.createDataFrame([(i // 2, t, "x", 0) for i, t in enumerate(texts)], DOCS)

    def holds(text, item):
        a, b = (text or "").lower().split(), item.split()
        if len(b) == 1:
            return a == b
        size = min(5, len(b))
        there = {tuple(a[i : i + size]) for i in range(len(a) - size + 1)}
        windows = [tuple(b[i : i + size]) for i in range(len(b) - size + 1)]
        return sum(w in there for w in windows) >= 0.8 * len(windows)

    got = contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = sorted((i // 2, item) for i, t in enumerate(texts) for item, q in set(items) if holds(t, q))
    assert sorted((r.doc_id, r.item_id) for r in got) == want


def _found(question, text):
    """Share of the question's windows that are found in the text."""
    fields = ["code", "place", "windows", "n_words", "offsets", "slots", "stay"]
    items = [dict(zip(fields, row)) for row in item_windows(question, 5)]
    codes, places, words = text_windows(text, 5, [], lambda codes: np.nonzero(codes == codes))
    there = [{"at": int(at), "words": w.view(np.int64).tolist(), "code": int(c)} for c, at, w in zip(codes, places, words)]
    matches = [item | doc for doc in there for item in items if item["code"] == doc["code"]]
    return share_held(matches) if matches else 0


def test_letter_case_does_not_hide_a_question():
    # Made-up questions.
    short = "We saw Anna Berg. She ran. He sat. It was a cold day in Oslo. Who won? Nobody knew. The Straße was wet."
    names = "In spring Anna Berg and Boris Falk met Clara Holm near Lake Como with 3 boats."
    for question in (short, names):
        assert [_found(question, t) for t in (question, question.upper(), question.lower())] == [1, 1, 1]
    assert _found(names, names.upper().replace("3", "8")) == 1


def test_a_changed_name_may_open_sentences():
    # Made-up questions.
    question = "Tom has 5 apples. Tom buys 7 more apples. Tom gives 3 to his sister. How many apples does Tom have left?"
    assert _found(question, question.replace("Tom", "Ana")) == 1
    assert _found("What is the capital of France?", "Paris is the capital of France.") == 0.5


def test_different_values_may_become_equal_but_equal_ones_stay_so():
    # Made-up questions.
    question = "Anna wants 2 pens at 3 dollars each and a bag for 3 dollars, so how much must she pay for them?"
    assert _found(question, question.replace("2", "5").replace("3", "5")) == 1
    assert _found(question, question.replace("2", "5").replace("bag for 3", "bag for 4")) < 0.8


@pytest.mark.parametrize("size", [1, 2, 5, 24, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(size):
    order = Permutation(size, seed=3)
    placed = order.apply(np.arange(size))
    assert sorted(placed.tolist()) == list(range(size)) and (order.invert(placed) == np.arange(size)).all()


def test_shards_are_even_gapless_and_independent_of_layout(spark):
    rows = [(i // 2, None if i % 9 == 0 else "é" * (i % 5), "x", 0) for i in range(101)]
    docs = spark.createDataFrame(rows, DOCS)
    got = shard_rows(docs, 7).collect()
    slots = Counter(r.shard for r in got)
    assert max(slots.values()) - min(slots.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in slots.items())
    assert all(row_at(Permutation(101), 7, r.shard, r.slot) == r.row_number for r in got)
    key = lambda rs: sorted((r.doc_id, r.size, r.text_crc32, r.shard, r.slot) for r in rs)
    assert key(shard_rows(docs.repartition(5), 7).collect()) == key(got)
    assert shard_rows(docs.limit(0), 7).collect() == []


def test_every_participant_is_the_assistant_once(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, None, "ann", "Bye"),
            (1, 3, None, "?"), (2, 0, "system", "Alone")]
    talks = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.speaker: r for r in perspectives(talks).collect()}
    assert set(got) == {"ann", "bob"} and got["ann"].messages == 5
    learnt = [got["ann"].text[s.start:s.end] for s in got["ann"].learn_spans]
    assert learnt == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"]
    assert "user name=bob" in got["ann"].text and "user name=unknown" in got["bob"].text
    assert sum(len(r.learn_spans) for r in perspectives(talks, max_messages=2).collect()) == 3
    assert perspectives(talks.limit(0)).collect() == [] and render([], "ann") == ("", [])


def test_later_parts_know_the_instructions_and_what_was_said_before(spark):
    # Made-up chat turns.
    rows = [(None, 0, "system", "Be kind."), (None, 1, "cleo", "m1"), *((None, i, ("ann", "bob")[i % 2], f"m{i}") for i in range(2, 11))]
    talks = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.speaker, r.part): r for r in perspectives(talks, max_messages=4, overlap=2).collect()}
    assert set(got) == {(s, p) for s in ("ann", "bob", "cleo") for p in range(3)}
    assert [got["ann", p].messages for p in range(3)] == [4, 4, 3]
    assert re.findall(r"Be kind|m\d+", got["cleo", 2].text) == ["Be kind", "m6", "m7", "m8", "m9", "m10"]
    learnt = lambda s: [got[s, p].text[a.start:a.end].removesuffix("<|im_end|>") for p in range(3) for a in got[s, p].learn_spans]
    assert learnt("ann") == ["m2", "m4", "m6", "m8", "m10"] and learnt("cleo") == ["m1"]


def test_secrets_match_plain_patterns_and_random_strings_are_found(spark):
    # Every credential here is made up.
    rng = random.Random(7)
    token = lambda n, of="0123456789abcdef": "".join(rng.choice(of) for _ in range(n))
    samples = [(token(40), True) for _ in range(200)] + [(w * 3, False) for w in ("reading", "station", "another", "interest")]
    model = fit_strings(spark.createDataFrame(samples, "text string, random boolean"))
    texts = [None, "", "é token = 'abc' password:token: abcdefghij", f"API_KEY={token(12)} x {token(33)}", "AKIA" + "A1" * 6 + " AKIA12",
             f"Passwd: {token(7)} secret={token(8)}\n{token(31)}", "readingstationanotherinterest", f"<{token(25)}>"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in scan_secrets(docs, model).collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        want = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        assert sorted(s for s in got[i] if s[0] != "random") == sorted(want)
    assert ("random", 1, 26) in got[7] and got[6] == []
    assert scan_secrets(docs.limit(0), model).collect() == []
