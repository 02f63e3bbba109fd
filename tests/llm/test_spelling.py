"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from quakeline.llm.spelling import near_words, spelling_variants, words_of


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, shortest, least, ratio):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= shortest).items() if c >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_words(letters, seed):
    """Random words and what one to three edits make of them."""
    rng = random.Random(seed)
    words = []
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.choice([3, 4, 6, 7, 8, 9, 12, 13, 24, 25, 40])))
        for _ in range(rng.randint(1, 5)):
            words += [word] * rng.choice([1, 2, 2, 25, 300])
            at, how = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + ("" if how == 0 else rng.choice(letters)) + word[at + (how < 2) :]
    return words


def test_variants_of_random_words(spark):
    for letters, shortest, least, ratio in (("ab", 3, 1, 2), ("abcé", 7, 2, 10)):
        words = made_words(letters, len(letters))
        rows = spark.createDataFrame([(w, "x") for w in [*words, None, ""]], "word string, form string")
        got = spelling_variants(rows, "word", shortest, least, ratio).collect()
        assert {tuple(r) for r in got} == expected(words, shortest, least, ratio)
        assert len(got) == len({r.word for r in got})


def test_long_words_and_no_words(spark):
    long = "ab" * 30_000
    words = [long, long + "b", "b" + long[1:], long[:777] + long[778:], long[:5] + "x" + long[5:-1]]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    assert {frozenset((words.index(r.word), words.index(r.near))) for r in near_words(rows).collect()} == {frozenset((0, i)) for i in (1, 2, 3)}
    assert spelling_variants(rows.limit(0), "word").collect() == []


def test_words_of_texts(spark):
    texts = ["Éclair ÉTUDE don't 12ab3", None, "", "naïve-NAÏVE\nx", "ŁódŹ"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, word string")
    got = [tuple(r) for r in words_of(rows, "text").collect()]
    assert got == [(0, w) for w in ("Éclair", "ÉtudE".replace("E", "e"), "don", "t", "ab")] + [(3, w) for w in ("naïve", "naÏve", "x")] + [(4, "ód")]
    assert [r.word for r in words_of(rows, "text", shortest=5).collect()] == ["Éclair", "Étude", "naïve", "naÏve"]
