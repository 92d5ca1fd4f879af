"""Hexagonal cell ids (H3, version 3) as Spark column expressions.

``with_cell`` bins a (latitude, longitude) pair into its cell at a resolution
and renders the 64-bit id as 15 lower-case hex digits.  The computation is
built-in arithmetic only (trigonometry, rounding, integer steps and lookups
into small literal arrays), so it runs in the JVM with no Python worker.

Each step lands in its own projection.  That keeps the optimizer from inlining
the chain of intermediate values into every later reference, which would grow
the expression tree geometrically.  Steps are written as SQL text so that
building the plan costs one call per step instead of one per operator.

A NULL, NaN or infinite coordinate gives a NULL cell.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import prefer_compiled_methods
from . import hexgrid as G

_counter = itertools.count()


def _array(values) -> str:
    values = list(values)
    if any(isinstance(v, float) for v in values):
        return "array(" + ", ".join(f"CAST({float(v)!r} AS DOUBLE)" for v in values) + ")"
    return "array(" + ", ".join(f"{int(v)}L" for v in values) + ")"


def _pick(values, idx: str) -> str:
    """values[idx] for a literal list and a 0-based integer expression."""
    return f"element_at({_array(values)}, CAST(({idx}) + 1 AS INT))"


def _pos_angle(a: str) -> str:
    """Bring an angle in (-2pi, 4pi) into [0, 2pi)."""
    two_pi = repr(G.TWO_PI)
    b = f"(CASE WHEN ({a}) < 0 THEN ({a}) + {two_pi} ELSE ({a}) END)"
    return f"(CASE WHEN {b} >= {two_pi} THEN {b} - {two_pi} ELSE {b} END)"


# ccw order of the six non-centre digits, and each digit's place in it, packed
# four bits per entry so a turn is shifts and masks rather than a lookup.
_CYCLE = (G.DIGIT_K, G.DIGIT_IK, G.DIGIT_I, G.DIGIT_IJ, G.DIGIT_J, G.DIGIT_JK)
_CYCLE_PACKED = sum(d << (4 * n) for n, d in enumerate(_CYCLE))
_PLACE_PACKED = sum(n << (4 * d) for n, d in enumerate(_CYCLE))


def _turn(digit: str, turns: str) -> str:
    """Digit after ``turns`` 60-degree ccw turns; 0 and 7 stay put."""
    place = f"((shiftright({_PLACE_PACKED}L, 4 * ({digit})) & 15) + ({turns}))"
    return (f"(CASE WHEN ({digit}) = 0 OR ({digit}) = 7 THEN ({digit}) "
            f"ELSE CAST(shiftright({_CYCLE_PACKED}L, 4 * CAST(pmod({place}, 6) AS INT)) & 15 AS INT) END)")


def _round7(n: str) -> str:
    """round(n / 7) for an integer n; n/7 is never exactly half-way."""
    return f"CAST(floor((({n}) + 3) / 7.0D) AS BIGINT)"


def _steps(df: DataFrame, steps: list[dict[str, str]]) -> DataFrame:
    for step in steps:
        df = df.withColumns({name: F.expr(sql) for name, sql in step.items()})
    return df


def _face_plane_steps(lat: str, lng: str, res: int, p: str) -> list[dict[str, str]]:
    """Steps adding the nearest face and the point's lattice (i, j) at ``res``."""
    la, lo = p + "la", p + "lo"
    ok = " AND ".join(
        f"{c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) != double('infinity')"
        for c in (f"CAST(`{lat}` AS DOUBLE)", f"CAST(`{lng}` AS DOUBLE)")
    )
    # Squared chord distance to every face centre; the nearest face is the
    # first one at the minimum, as plain doubles (no per-row structs).
    dist = {
        f"{p}d{f}": f"({p}x - {fx!r}) * ({p}x - {fx!r}) + ({p}y - {fy!r}) * ({p}y - {fy!r})"
                    f" + ({p}z - {fz!r}) * ({p}z - {fz!r})"
        for f, (fx, fy, fz) in enumerate(G.FACE_XYZ)
    }
    nearest = "CASE " + " ".join(f"WHEN {p}d{f} = {p}sqd THEN {f}" for f in range(20)) + " END"
    cla, clo, caz = p + "cla", p + "clo", p + "caz"
    bearing = (f"atan2(cos({la}) * sin({lo} - {clo}), "
               f"cos({cla}) * sin({la}) - sin({cla}) * cos({la}) * cos({lo} - {clo}))")
    odd_shift = G.ODD_RES_ROTATION if res % 2 == 1 else 0.0
    radius = f"tan({p}ang) / {G.RES0_UNIT_GNOMONIC!r}" + f" * {G.SQRT7!r}" * res
    small = f"{p}ang < 1e-16"
    q, r = p + "q", p + "r"
    rq, rr, rs = p + "rq", p + "rr", p + "rs"
    dq, dr, ds = f"abs({rq} - {q})", f"abs({rr} - {r})", f"abs({rs} - (-{q} - {r}))"
    q_fix = f"({dq} > {dr} AND {dq} > {ds})"
    r_fix = f"(NOT {q_fix} AND {dr} > {ds})"
    return [
        {la: f"CASE WHEN {ok} THEN radians(CAST(`{lat}` AS DOUBLE)) END",
         lo: f"CASE WHEN {ok} THEN radians(CAST(`{lng}` AS DOUBLE)) END"},
        {p + "x": f"cos({la}) * cos({lo})", p + "y": f"cos({la}) * sin({lo})", p + "z": f"sin({la})"},
        dist,
        {p + "sqd": "least(" + ", ".join(dist) + ")"},
        {p + "face": nearest},
        {cla: _pick([c[0] for c in G.FACE_CENTER], f"{p}face"),
         clo: _pick([c[1] for c in G.FACE_CENTER], f"{p}face"),
         caz: _pick(G.FACE_I_AXIS_AZIMUTH, f"{p}face")},
        {p + "ang": f"acos(1.0D - {p}sqd / 2)", p + "brg": bearing},
        {p + "brg": _pos_angle(f"{p}brg")},
        {p + "th": _pos_angle(f"{caz} - {p}brg")},
        {p + "th": _pos_angle(f"{p}th - {odd_shift!r}")},
        {p + "px": f"CASE WHEN {small} THEN 0.0D ELSE {radius} * cos({p}th) END",
         p + "py": f"CASE WHEN {small} THEN 0.0D ELSE {radius} * sin({p}th) END"},
        # Nearest lattice point, by cube rounding in the 60-degree axial system.
        {q: f"{p}px + ({p}py / {G.SQRT3_2!r}) / 2 - {p}py / {G.SQRT3_2!r}", r: f"{p}py / {G.SQRT3_2!r}"},
        {rq: f"round({q})", rr: f"round({r})", rs: f"round(-{q} - {r})"},
        {p + "fq": f"CAST(CASE WHEN {q_fix} THEN -{rr} - {rs} ELSE {rq} END AS BIGINT)",
         p + "fr": f"CAST(CASE WHEN {r_fix} THEN -{rq} - {rs} ELSE {rr} END AS BIGINT)"},
        {p + "i": f"{p}fq + {p}fr", p + "j": f"{p}fr"},
    ]


def _index_steps(res: int, p: str, out: str) -> list[dict[str, str]]:
    """Steps turning (face, i, j) at ``res`` into the hex id string ``out``."""
    # Walk up one resolution at a time.  Each level is one projection over the
    # previous one's columns: the digit of the child (i, j) relative to its
    # parent (a, b), then the parent becomes the child and the next parent is
    # found.  Reading only plain columns keeps every expression small.
    def parent(level: int, i: str, j: str) -> dict[str, str]:
        if level % 2 == 1:
            return {p + "a": _round7(f"3 * {i} - {j}"), p + "b": _round7(f"{i} + 2 * {j}")}
        return {p + "a": _round7(f"2 * {i} + {j}"), p + "b": _round7(f"3 * {j} - {i}")}

    i, j, a, b = p + "i", p + "j", p + "a", p + "b"
    walk: list[dict[str, str]] = [parent(res, i, j)] if res > 0 else []
    for level in range(res, 0, -1):
        if level % 2 == 1:
            ci, cj = f"(2 * {a} + {b})", f"(3 * {b} - {a})"
        else:
            ci, cj = f"(3 * {a} - {b})", f"({a} + 2 * {b})"
        step = {p + f"d{level}": f"CAST(pmod(4 * ({i} - {ci}) + 2 * ({j} - {cj}), 7) AS INT)", i: a, j: b}
        if level > 1:
            step.update(parent(level - 1, a, b))
        walk.append(step)

    def digit_at(level: int) -> str:
        return f"{p}d{level}"

    lead = "coalesce(" + ", ".join(
        [f"CASE WHEN {digit_at(lv)} != 0 THEN {digit_at(lv)} END" for lv in range(1, res + 1)] + ["0"]
    ) + ")"
    m = f"least({i}, {j}, 0)"
    inside = f"{i} IS NOT NULL AND {p}face IS NOT NULL AND greatest({i} - {m}, {j} - {m}, -{m}) <= 2"
    index = f"{p}face * 27 + ({i} - {m}) * 9 + ({j} - {m}) * 3 - {m}"
    entry = p + "entry"
    pentagons = ", ".join(str(b) for b in G.pentagon_bases())
    # A pentagon has no K sector: a leading K digit is first turned out of it
    # (clockwise on the faces that need it), then each pentagon turn skips it.
    pre = (f"CASE WHEN {p}base IN ({pentagons}) AND {p}lead = {G.DIGIT_K} "
           f"THEN (CASE WHEN {p}cw = 1 THEN 5 ELSE 1 END) ELSE 0 END")
    lead_after = _turn(f"{p}lead", f"{p}pre")
    pent_total = f"{p}pre + {_pick(G.pentagon_turn_table(), f'({lead_after}) * 6 + {p}rot')}"
    turns = f"pmod(CASE WHEN {p}pent THEN {pent_total} ELSE {p}rot END, 6)"
    value = [f"{(1 << 59) | (res << 52)}L", f"{p}base * {1 << 45}L"]
    for level in range(1, 16):
        shift = 1 << (3 * (15 - level))
        if level <= res:
            value.append(f"CAST({_turn(digit_at(level), f'{p}turns')} AS BIGINT) * {shift}L")
        else:
            value.append(f"{7 * shift}L")
    return walk + [
        {entry: f"CASE WHEN {inside} THEN {_pick(G.face_lattice_table(), index)} END"},
        {p + "base": f"CAST(floor({entry} / 16) AS BIGINT)",
         p + "cw": f"CAST(pmod(floor({entry} / 8), 2) AS INT)",
         p + "rot": f"CAST(pmod({entry}, 8) AS INT)",
         p + "lead": lead},
        {p + "pent": f"{p}base IN ({pentagons})", p + "pre": pre},
        {p + "turns": turns},
        {out: f"CASE WHEN {p}base >= 0 THEN lower(hex({' + '.join(value)})) END"},
    ]


def _drop_scratch(df: DataFrame, p: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(p)])


def _prefix(tag: str) -> str:
    return f"_{tag}{next(_counter)}_"


def with_cell(df: DataFrame, lat: str, lng: str, out: str, res: int = 9) -> DataFrame:
    """Add ``out``: the resolution-``res`` cell of the point (lat, lng) in degrees."""
    if not 0 <= res <= 15:
        raise ValueError(f"resolution must be 0..15, got {res}")
    prefer_compiled_methods(df.sparkSession)
    p = _prefix("hx")
    cell = p + "cell"
    df = _steps(df, _face_plane_steps(lat, lng, res, p) + _index_steps(res, p, cell))
    # explode(array(x)) keeps one row per row, but as a Generate node it stops
    # the optimizer from pushing filters into, or inferring constraints over,
    # the long chain of intermediate values above.
    df = df.withColumn(out, F.explode(F.array(F.col(cell))))
    return _drop_scratch(df, p)


def with_neighbor_points(df: DataFrame, lat: str, lng: str, res: int = 9) -> DataFrame:
    """Six rows per input row: columns ``nb_lat``/``nb_lng`` hold the centre
    of each lattice cell around the cell of (lat, lng), in degrees.

    Indexing these points gives the cells that share an edge with the point's
    cell (a pentagon has five; two of the points then fall in the same cell).
    """
    prefer_compiled_methods(df.sparkSession)
    p = _prefix("hn")
    df = _steps(df, _face_plane_steps(lat, lng, res, p))
    steps = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in G.NEIGHBOR_STEPS])
    # No filter on the face: pushed down, it would inline the whole chain.
    # Exploding a NULL array yields no rows instead.
    df = df.withColumn(p + "step", F.explode(F.when(F.col(p + "face").isNotNull(), steps)))
    rot = G.ODD_RES_ROTATION if res % 2 == 1 else 0.0
    cla, clo, caz = p + "cla", p + "clo", p + "caz"
    df = _steps(df, [
        {p + "ni": f"{p}i + {p}step.di", p + "nj": f"{p}j + {p}step.dj"},
        {p + "nx": f"{p}ni - {p}nj * 0.5D", p + "ny": f"{p}nj * {G.SQRT3_2!r}"},
        {p + "brg": f"{caz} - (atan2({p}ny, {p}nx) + {rot!r})",
         p + "dst": f"atan(sqrt({p}nx * {p}nx + {p}ny * {p}ny) / {G.SQRT7 ** res!r} * {G.RES0_UNIT_GNOMONIC!r})"},
        {p + "plat": f"asin(sin({cla}) * cos({p}dst) + cos({cla}) * sin({p}dst) * cos({p}brg))"},
        {"nb_lat": f"degrees({p}plat)",
         "nb_lng": f"degrees({clo} + atan2(sin({p}brg) * sin({p}dst) * cos({cla}), "
                   f"cos({p}dst) - sin({cla}) * sin({p}plat)))"},
    ])
    return _drop_scratch(df, p)


def neighbor_cells(df: DataFrame, cell: str, lat: str, lng: str, out: str, res: int = 9) -> DataFrame:
    """One row per (cell, neighbouring cell) for each distinct cell in ``df``.

    ``lat``/``lng`` must be a point inside ``cell``; the least point in
    (lat, lng) order is used, so the result does not depend on partitioning.
    """
    reps = (
        df.where(F.col(cell).isNotNull())
        .groupBy(cell)
        .agg(F.min(F.struct(F.col(lat).alias("lat"), F.col(lng).alias("lng"))).alias("_rep"))
        .select(cell, F.col("_rep.lat").alias("_rlat"), F.col("_rep.lng").alias("_rlng"))
    )
    pts = with_neighbor_points(reps, "_rlat", "_rlng", res).select(cell, "nb_lat", "nb_lng")
    # Six points per distinct cell: a small shuffle that spreads the cells over
    # tasks and keeps the two index computations in separate code stages.
    pts = pts.repartition(cell)
    pts = with_cell(pts, "nb_lat", "nb_lng", out, res)
    return pts.where(F.col(out) != F.col(cell)).select(cell, out).distinct()
