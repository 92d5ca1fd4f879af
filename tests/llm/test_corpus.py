"""Corpus operators against plain Python on small documents, odd ones included."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long"


def words(seed, count):
    picked = random.Random(seed)
    return " ".join(picked.choice("on the tree house river green walks slowly under bridge Stone light".split()) + str(picked.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 120)
    changed = base.split()
    changed[60] = "other"
    return {1: base, 2: " ".join(changed), 3: base.replace(" ", "\n "), 4: None, 5: "", 6: " \t\n", 7: "one two", 8: "One  two", 9: words(2, 3000),
            10: words(3, 90) + ". " + base, 11: "a" * 1500, 12: "é" * 700 + " ab" * 300, 13: "Call +1 (269) 555-3296 4111111111111111 or a.b@c.d.org, 10.0.0.300 10.0.0.3",
            14: words(3, 90) + "\n" + words(4, 30)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, None if i == 4 else "en", None if i % 3 == 0 else f"s{i % 3}", 0, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain(texts):
    return {i: t or "" for i, t in texts.items()}


def test_near_duplicates_match_all_pairs(documents, texts):
    from hexcab.llm.near_duplicates import near_duplicate_groups

    def shingles(text):
        w = text.encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in plain(texts).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_exact_duplicates(documents, texts):
    from hexcab.llm.exact_duplicates import exact_duplicate_groups

    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in plain(texts).items()}
    groups = collections.defaultdict(list)
    for i, t in bare.items():
        groups[t].append((-len(plain(texts)[i]), i))
    got = {tuple(r) for r in exact_duplicate_groups(documents).collect()}
    assert got == {(i, min(groups[t])[1], len(groups[t]), min(groups[t])[1] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in bare.items()}


def test_repeated_passages(documents, texts):
    from hexcab.llm.repeated_passages import without_repeated_passages

    raw = {i: t.encode() for i, t in plain(texts).items()}
    seen = collections.Counter(b[s:s + 400] for b in raw.values() for s in range(len(b) - 399))
    for r in without_repeated_passages(documents).collect():
        data, gone = raw[r.doc_id], np.zeros(len(raw[r.doc_id]), bool)
        for s in range(len(data) - 399):
            if seen[data[s:s + 400]] > 1:
                gone[s:s + 400] = True
        assert bytes(r.kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (r.n_bytes, r.n_removed) == (len(data), gone.sum())
        assert r.n_spans == len(re.findall(b"\x01+", gone.astype(np.uint8).tobytes()))


def test_repeated_words_are_counted_in_short_passages(spark):
    from hexcab.llm.repeated_passages import without_repeated_passages

    # Made-up texts; all words are short, so that 50 of them have less than 400 bytes.
    texts = [[f"{n}w{i}" for i in range(150)] for n in range(12)]
    for n in range(6):
        # Two texts share a passage of 47 to 52 words, broken into lines in one of them.
        texts[2 * n][20:20] = texts[2 * n + 1][60:107 + n]
    texts.append(texts[0][:70] + ["x"] + texts[0][:60])
    texts += [texts[5], ["one"] * 80, ["one"] * 49, []]
    seen = collections.Counter(tuple(t[i:i + 50]) for t in texts for i in range(len(t) - 49))
    rows = [(n, ("\n " if n % 2 else " ").join(t)) for n, t in enumerate(texts)]
    found = {r.doc_id: r.n_repeated_words for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {n: len({i + k for i in range(len(t) - 49) if seen[tuple(t[i:i + 50])] > 1 for k in range(50)}) for n, t in enumerate(texts)}
    assert found[6] == found[7] == 50 and found[2] == 0


def test_personal_data_adds_numbers_that_touch(documents):
    from hexcab.llm.personal_data import personal_data_spans

    row = personal_data_spans(documents).where("doc_id = 13").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 0)
    assert {tuple(s) for s in row.base} <= {tuple(s) for s in row.spans}


def test_vote_patterns_agree_on_the_majority():
    from hexcab.llm.personal_data import LABELERS, labeler_reliability

    good, bad = dict.fromkeys(LABELERS, 1) | {"count": 90}, dict.fromkeys(LABELERS, -1) | {"count": 60}
    mixed = good | {"context": -1, "count": 5}
    belief = labeler_reliability([good, bad, mixed])
    assert belief[0] > 0.95 and belief[1] < 0.05 and belief[2] > 0.5


def test_packing_is_gapless_and_keeps_all_ids(documents, texts):
    from tokenizers import Tokenizer

    from hexcab.llm.packing import default_tokenizer, pack_documents

    tokenizer, capacity = Tokenizer.from_file(default_tokenizer()), 256
    rows = pack_documents(documents, capacity=capacity).collect()
    for i, text in plain(texts).items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        expected = [(n, s, min(capacity, len(ids) - s), zlib.crc32(ids[s:s + capacity].tobytes())) for n, s in enumerate(range(0, len(ids), capacity))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == expected
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_mix_reaches_its_targets(documents, texts):
    from hexcab.llm.mixing import mix_plan

    rows = mix_plan(documents).collect()
    sizes = {i: len(t.encode().split()) for i, t in plain(texts).items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_target = collections.defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        by_target[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) < 2 for (_, target), taken in by_target.items())
    assert abs(sum(t for _, t in by_target) - 1.5 * sum(sizes.values())) < 1


def test_fingerprints_add_up_and_ignore_order(spark):
    from pyspark.sql import functions as F

    from hexcab.llm.fingerprints import combined, edit_sensitivity, fingerprint

    rows = spark.createDataFrame([("a, b.\nc d", "c d\na, b.", "a, b.", "c d")], "x string, y string, p string, q string")
    x, y, p, q = (fingerprint(F.col(c)) for c in "xypq")
    assert rows.select(x == y, combined(p, q) == x, combined(x, q, remove=True) == p).first()[:] == (True, True, True)
    docs = spark.createDataFrame([(1, "abcd"), (2, "xyz"), (5, None)], "doc_id long, text string")
    edited = {r.doc_id: r.edited_sha256 for r in edit_sensitivity(docs).collect()}
    assert edited == {i: hashlib.sha256(t).hexdigest() for i, t in {5: b"", 2: b"xya", 1: b"ab"}.items()}


def test_likeness_of_texts_that_repeat_a_clause(spark):
    from pyspark.sql import functions as F

    from hexcab.llm.fingerprints import fingerprint, likeness

    rows = spark.createDataFrame([("same cell;" * 10_000, "same cell;" * 5_000 + "something else;" * 50)], "x string, y string")
    vectors = spark.createDataFrame(rows.select(fingerprint(F.col("x")), fingerprint(F.col("y"))).collect(), "x array<long>, y array<long>")
    assert vectors.select(likeness(F.col("x"), F.col("y"))).first()[0] > 0.95


def test_class_model_beats_single_words(spark):
    from hexcab.llm.class_model import class_model_scores

    # Two made-up languages whose words never mix.
    def text(n):
        picked = random.Random(n)
        return " ".join(f"{'ab'[n % 2]}{int(picked.paretovariate(0.6)) % 300}" for _ in range(80))

    rows = [(n, text(n), n % 7 == 2) for n in range(400)] + [(400, None, True)]
    scored = class_model_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    held = [r for r in scored if r.held_out]
    assert len(scored) == 401 and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_pipeline_decides_on_each_row(spark):
    from corpus_pipeline import dissimilar_documents, distinct_documents

    # Whole rows repeated, equal texts without an id, and one id for two texts.
    a, b, c, d = (words(n, 80) for n in range(50, 54))
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d)], "doc_id long, text string")
    for stage in (distinct_documents, dissimilar_documents):
        assert sorted(r.text for r in stage(spark, docs, "").collect()) == sorted([a, b, c, d])


def test_preferences_share_the_prompt(spark):
    from hexcab.llm.preferences import preference_examples

    # Made-up turns.
    turns = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, None, None), (None, 0, "user", "x")], turns)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "bad!"), (2, 0, None, None)], turns)
    first, second = preference_examples(chosen, rejected).orderBy("conv_id").collect()
    assert (first.common_turns, first.prompt) == (1, "<|user|>\nhi\n")
    start, end = first.rejected_mask[0]
    assert first.rejected_completion[start:end] == "bad!"
    assert second.common_turns == 1 and second.chosen_completion == ""
