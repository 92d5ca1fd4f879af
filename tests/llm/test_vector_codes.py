"""Vector codes against plain k-means in whole numbers."""

import numpy as np


def plain_codes(vectors, parts, entries, passes, scale=256):
    points = np.floor(np.array(vectors, np.float32).astype(float) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(passes + 1):
        distance = ((points.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        if turn < passes:
            for part in range(parts):
                for entry in range(len(books[part])):
                    own = points[codes[part] == entry, part]
                    if len(own):
                        books[part, entry] = own.sum(axis=0) // len(own)
    return codes.T.tolist(), distance.min(axis=2).sum(axis=0).tolist(), books


def table(spark, vectors, labels=None):
    rows = [(i, v, None if labels is None else labels[i], "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string, error int")


def test_codes_match_plain_means(spark):
    from hexcab.llm.vector_codes import compress_vectors

    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (9, 12))
    vectors = [(centres[i % 9] + rng.normal(0, 0.1, 12)).tolist() for i in range(700)]
    # Equal vectors, ties between entries, and one point far away.
    vectors += [vectors[5]] * 900 + [[0.0] * 12, [1e4] * 12, [-0.001] * 12] + np.round(rng.normal(0, 1, (300, 12))).tolist()
    for entries in (5, 40):
        codes, books = compress_vectors(table(spark, vectors).repartition(2), 4, entries, 3)
        got = sorted((r.vec_id, r.codes, r.error) for r in codes.collect())
        want_codes, want_errors, want_books = plain_codes(vectors, 4, entries, 3)
        assert (books == want_books).all()
        assert got == [(i, c, e) for i, (c, e) in enumerate(zip(want_codes, want_errors))]


def test_unusable_vectors_are_left_out(spark):
    from hexcab.llm.vector_codes import compress_vectors

    good = [0.5, -0.5, 0.25, 0.0]
    vectors = [None, good, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [], [1.0] * 3, [1.0] * 8, good, [3e38] * 4]
    codes, books = compress_vectors(table(spark, vectors), 2)
    assert sorted((r.vec_id, r.codes) for r in codes.collect()) == [(1, [0, 0]), (8, [0, 0]), (9, [2, 2])]
    assert books.shape == (2, 3, 2)
    codes, books = compress_vectors(table(spark, vectors[:1]), 2)
    assert codes.count() == 0 and books.size == 0


def test_query_adds_up_labels(spark, tmp_path):
    from hexcab.llm.vector_codes import vector_codes

    rng = np.random.default_rng(8)
    vectors, labels = rng.normal(0, 1, (200, 32)).tolist(), [None if i % 5 == 0 else i % 3 for i in range(200)]
    table(spark, vectors, labels).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = sorted(vector_codes(spark, str(tmp_path)).collect())
    codes, errors, _ = plain_codes(vectors, 16, 64, 2)
    sums = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    assert [tuple(r)[:4] for r in got] == [(i, "".join(f"{c:02x}" for c in codes[i]), errors[i], sums[labels[i]]) for i in range(200)]
    assert len({r.codebooks_sha256 for r in got}) == 1
