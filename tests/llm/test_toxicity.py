"""Toxicity lexicon, automaton and scores. All texts and labels are made up for the tests."""

import random

import pytest

from formlake.llm import toxicity

INSULTS = ["dimwittery", "numbskull", "blockhead"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(above + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_automaton_matches_edit_distance():
    rng = random.Random(4)
    word = lambda low, high: "".join(rng.choices("abc", k=rng.randint(low, high)))
    terms = {word(4, 12): rng.random() < 0.6 for _ in range(25)}
    automaton, found = toxicity.TermAutomaton(terms), 0
    changed = [t[:k] + word(0, 1) + t[k + rng.randint(0, 2):] for t in terms for k in range(len(t))]
    for w in [word(0, 14) for _ in range(800)] + changed + list(terms):
        near = []
        for term, whole in terms.items():
            least = min(distance(term, part) for part in ([w] if whole else [w[:k] for k in range(len(w) + 1)]))
            if least <= (len(term) - 2 * (not whole)) // toxicity.LETTERS_PER_EDIT:
                near.append((least, term))
        assert automaton.find(w) == min(near, default=None), (w, near)
        found += bool(near)
    assert 100 < found < 900


def test_terms_are_whole_words_or_beginnings():
    counts = {"idio": 50, "idiot": 50, "idiot ": 48, "dumm": 40, "dumme": 20, "dummh": 9}
    assert toxicity.choose_terms(counts) == {"idiot": True, "dumm": False}


@pytest.fixture(scope="module")
def scored(spark):
    """Insults, some misspelled, in toxic texts; the same words quoted in clean ones."""
    rng = random.Random(8)
    filler = lambda n: " ".join(rng.choice("river bridge night old morning slept water stone".split())
                                + rng.choice("abcdefgh") for _ in range(n))
    texts, labels = [], []
    for i in range(1500):
        insult, kind = rng.choice(INSULTS), rng.random()
        if kind < 0.15:
            k = rng.randrange(1, len(insult) - 1)
            insult = insult[:k] + rng.choice(["", "x"]) + insult[k + 1:]
        text = filler(30)
        if kind < 0.4:
            text = f"{filler(12)} you {insult} {filler(12)}"
        elif kind < 0.45:
            text = f'{filler(15)} the paper wrote "{insult}" {filler(15)}'
        texts.append((i, text, "x"))
        labels.append((i, int(kind < 0.4)))
    texts += [(None, "you numbskull", "x"), (2000, None, "x"), (2001, "", "x"), texts[5], (2002, "numbskull " * 30_000, "x")]
    labels += [(None, 1), (3, None), (9999, 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, terms string")
    return dict(labels), toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()


def test_held_out_texts_are_told_apart(scored):
    labels, rows = scored
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 200 and all(0 <= r.score <= 1 for r in rows)
    wrong = [r for r in held if r.predicted != labels[r.doc_id]]
    assert len(wrong) <= 0.03 * len(held), wrong
    assert all(r.predicted for r in held if r.misspelled and labels[r.doc_id])
    quoted = [r for r in held if r.quoted and not labels[r.doc_id]]
    assert quoted and not any(r.predicted for r in quoted)


def test_odd_rows_are_scored(scored):
    _, rows = scored
    assert len(rows) == 1505
    by_id = {r.doc_id: r for r in rows}
    assert by_id[None].predicted and not by_id[None].held_out
    assert not by_id[2000].predicted and by_id[2000].score == by_id[2001].score
    assert by_id[2002].predicted and by_id[2002].terms == ["numbskull"]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.score_toxicity(docs, none).collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0
