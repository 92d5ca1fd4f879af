"""Source mixing against a plain simulation of the queue."""

import collections


def test_documents_come_in_the_order_of_their_finish_times(spark):
    from hexcab.llm.mixing import mix_plan, mixed_documents

    # Sources of very different size; the column finish is the caller's own.
    rows = [(n, "w " * (n % 13), "abc"[min(n % 10, 2)] if n % 17 else None, n) for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, finish long").repartition(3)
    size = {n: n % 13 for n in range(600)}
    source = {row[0]: row[2] for row in rows}
    total = collections.Counter()
    for n, words in size.items():
        total[source[n]] += words

    # Targets by filling up the sources that are too small, one after the other.
    weights = dict(zip(["a", "b", "c", None], (3, 1, 2, 3)))
    target, budget, left = {}, 1.5 * sum(total.values()), set(weights)
    while left:
        level = budget / sum(weights[s] for s in left)
        full = {s for s in left if 2 * total[s] < level * weights[s]}
        if not full:
            target |= {s: level * weights[s] for s in left}
            break
        target |= {s: 2 * total[s] for s in full}
        budget -= sum(2 * total[s] for s in full)
        left -= full

    plan = {r.doc_id: r for r in mix_plan(docs).collect()}
    taken = collections.Counter()
    for n, r in plan.items():
        assert (r["size"], r.source_size) == (size[n], total[source[n]]) and abs(r.target - target[source[n]]) < 1e-6
        taken[source[n]] += r.taken
    assert all(target[s] - 1 - 1e-6 <= taken[s] <= target[s] + 1e-6 for s in target)

    mixed = [r.doc_id for r in mixed_documents(docs).collect()]
    assert collections.Counter(mixed) == {n: -(-r.taken // r["size"]) for n, r in plan.items() if r.taken}
    # At any time each source has sent its share of the words, but for one document.
    sent = collections.Counter()
    for n in mixed:
        sent[source[n]] += size[n]
        shares = [sent[s] / target[s] for s in target]
        assert max(shares) - min(shares) <= 2 * max(12 / t for t in target.values())
