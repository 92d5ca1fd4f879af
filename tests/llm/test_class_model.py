"""Class-based language model against plain counts and a plain search."""

import collections
import math
import random

import numpy as np


def test_words_join_the_class_that_explains_their_neighbours():
    from hexcab.llm.class_model import joined_classes

    numbers = np.random.default_rng(3)
    classes, grid = 5, numbers.integers(0, 40, (6, 6)).astype(float)
    # Each word has as many neighbours before it as after it.
    before, after = (np.zeros((60, 6), int) for _ in range(2))
    for word in range(60):
        for side in (before, after):
            np.add.at(side[word], numbers.integers(0, 6, word // 4 + 1), 1)
    beside = np.hstack([before, after])
    rows, cells = np.nonzero(beside)
    words, found = joined_classes(rows, cells.astype(np.uint8), beside[rows, cells], grid)

    def information(table):
        return sum(x * math.log(x) for x in table.ravel() if x) - sum(x * math.log(x) for a in (0, 1) for x in table.sum(axis=a) if x)

    for word, kind in zip(words, found):
        scores = []
        for c in range(classes):
            table = grid.copy()
            table[:, c] += before[word]
            table[c] += after[word]
            scores.append(information(table))
        # Only the sums of the class joined differ between the choices.
        assert scores[kind] > max(scores) - 1e-6
    assert set(words) == {w for w in range(60) if before[w].sum() > 1}


def test_scores_count_every_word_of_every_text(spark):
    from hexcab.llm.class_model import class_model_scores

    picked = random.Random(8)
    texts = [" ".join(f"W{int(picked.paretovariate(0.5)) % 4000}" for _ in range(picked.randrange(120))) for _ in range(300)]
    rows = [(n, text, n % 7 == 2, "x") for n, text in enumerate([*texts, texts[0], None, " \n"])]
    # A repeated row is learned from and scored each time; the last column's name is the operator's own.
    rows += rows[:2]
    learned = collections.Counter(w for _, text, held, _ in rows if not held for w in [*(text or "").lower().split(), None])
    total, types = sum(learned.values()), len(learned)
    frame = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, word string").repartition(3)
    found = class_model_scores(frame).collect()
    assert collections.Counter(r.doc_id for r in found) == collections.Counter(r[0] for r in rows)
    for r in found:
        words = [*(rows[r.doc_id][1] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in learned for w in words), total)
        assert abs(r.base_score - sum(math.log10((learned[w] + 1) / (total + types + 1)) for w in words)) < 1e-6
        assert r.score < 0


def test_chances_of_all_words_add_up_to_one(spark):
    from hexcab.llm.class_model import class_model_scores

    # Texts of one word: the chances of that word and of the end after it; and the empty text's.
    learned = [(n, " ".join(f"w{(n * i) % 50}" for i in range(1, 30)) + f" once{n}", False) for n in range(60)]
    known = sorted({w for _, text, _ in learned for w in text.split()})
    asked = [(1000 + n, word, True) for n, word in enumerate([*known, "new", ""])]
    scores = {r.doc_id: r.score for r in class_model_scores(spark.createDataFrame(learned + asked, "doc_id long, text string, held_out boolean")).collect()}
    assert all(s < 0 for s in scores.values())
    # Ending after a word is at most certain, so the first words' chances are at least these.
    assert sum(10 ** scores[1000 + n] for n in range(len(known) + 2)) <= 1 + 1e-6
