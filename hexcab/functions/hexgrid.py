"""Geometry of the hexagonal grid (H3, version 3 cell ids).

The grid projects each point onto the nearest face of an icosahedron and bins
it on a hexagonal lattice in that face's gnomonic plane.  Everything here runs
once on the driver over constants (20 faces, 122 base cells): it derives the
small lookup tables that the Spark expressions in :mod:`hexcab.functions.cells`
index into.  No trip data passes through this module.
"""

from __future__ import annotations

import math
from functools import lru_cache

# Centres of the 20 icosahedron faces as (latitude, longitude) in radians,
# faces 0..19 (published constants of the H3 grid).
FACE_CENTER = (
    (0.803582649718989942, 1.248397419617396099),
    (1.307747883455638156, 2.536945009877921159),
    (1.054751253523952054, -1.347517358900396623),
    (0.600191595538186799, -0.450603909469755746),
    (0.491715428198773866, 0.401988202911306943),
    (0.172745327415618701, 1.678146885280433686),
    (0.605929321571350690, 2.953923329812411617),
    (0.427370518328979641, -1.888876200336285401),
    (-0.079066118549212831, -0.733429513380867741),
    (-0.230961644455383637, 0.506495587332349035),
    (0.079066118549212831, 2.408163140208925497),
    (0.230961644455383637, -2.635097066257444203),
    (-0.172745327415618701, -1.463445768309359553),
    (-0.605929321571350690, -0.187669323777381622),
    (-0.427370518328979641, 1.252716453253507838),
    (-0.600191595538186799, 2.690988744120037492),
    (-0.491715428198773866, -2.739604450678486295),
    (-0.803582649718989942, -1.893195233972397139),
    (-1.307747883455638156, -0.604647643711872080),
    (-1.054751253523952054, 1.794075294689769587),
)

# Azimuth (radians, clockwise from north) of each face's i axis at the face
# centre, faces 0..19 (published constants of the H3 grid).
FACE_I_AXIS_AZIMUTH = (
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055,
    0.430469363979999913, 6.130269123335111400, 2.692877706530642877,
    2.982963003477243874, 3.532912002790141181, 3.494305004259568154,
    3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535,
    2.711123289609793325, 3.294508837434268316, 3.804819692245439833,
    3.664438879055192436, 2.361378999196363184,
)

# Gnomonic length of one resolution-0 lattice step: (3 - sqrt(5)) / 2.
RES0_UNIT_GNOMONIC = 0.38196601125010500003
# Rotation between the lattices of odd (Class III) and even resolutions.
ODD_RES_ROTATION = math.asin(math.sqrt(3.0 / 28.0))
SQRT7 = math.sqrt(7.0)
SQRT3_2 = math.sqrt(3.0) / 2.0
TWO_PI = 2.0 * math.pi

# Digit of each unit step in ijk form: 4*i + 2*j + k.
DIGIT_K, DIGIT_J, DIGIT_JK, DIGIT_I, DIGIT_IK, DIGIT_IJ = 1, 2, 3, 4, 5, 6
# One 60-degree counter-clockwise turn maps digit d to CCW_DIGIT[d]
# (0 is the centre and 7 an unused slot; both stay put).
CCW_DIGIT = (0, 5, 3, 1, 6, 4, 2, 7)
# Axial (i, j) steps to the six lattice neighbours.
NEIGHBOR_STEPS = ((1, 0), (0, 1), (-1, -1), (1, 1), (0, -1), (-1, 0))


def _xyz(lat: float, lng: float) -> tuple[float, float, float]:
    return (math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat))


FACE_XYZ = tuple(_xyz(*c) for c in FACE_CENTER)


def azimuth(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Initial bearing from point a to point b, radians clockwise from north."""
    return math.atan2(
        math.cos(b[0]) * math.sin(b[1] - a[1]),
        math.cos(a[0]) * math.sin(b[0]) - math.sin(a[0]) * math.cos(b[0]) * math.cos(b[1] - a[1]),
    )


def destination(a: tuple[float, float], bearing: float, dist: float) -> tuple[float, float]:
    """Point reached from a along a great circle with the given bearing and angle."""
    lat = math.asin(math.sin(a[0]) * math.cos(dist) + math.cos(a[0]) * math.sin(dist) * math.cos(bearing))
    lng = a[1] + math.atan2(
        math.sin(bearing) * math.sin(dist) * math.cos(a[0]), math.cos(dist) - math.sin(a[0]) * math.sin(lat)
    )
    return lat, (lng + math.pi) % TWO_PI - math.pi


def plane_to_geo(face: int, x: float, y: float, res: int) -> tuple[float, float]:
    """Inverse gnomonic projection of face-plane coordinates at a resolution."""
    r = math.hypot(x, y)
    if r < 1e-16:
        return FACE_CENTER[face]
    theta = math.atan2(y, x)
    if res % 2 == 1:
        theta += ODD_RES_ROTATION
    r = math.atan(r / SQRT7**res * RES0_UNIT_GNOMONIC)
    return destination(FACE_CENTER[face], FACE_I_AXIS_AZIMUTH[face] - theta, r)


def geo_to_plane(face: int, g: tuple[float, float], res: int) -> tuple[float, float]:
    """Gnomonic projection of a point onto a face plane at a resolution."""
    p = _xyz(*g)
    sqd = sum((u - v) ** 2 for u, v in zip(p, FACE_XYZ[face]))
    r = math.acos(1 - sqd / 2)
    if r < 1e-16:
        return 0.0, 0.0
    theta = (FACE_I_AXIS_AZIMUTH[face] - azimuth(FACE_CENTER[face], g) % TWO_PI) % TWO_PI
    if res % 2 == 1:
        theta = (theta - ODD_RES_ROTATION) % TWO_PI
    r = math.tan(r) / RES0_UNIT_GNOMONIC * SQRT7**res
    return r * math.cos(theta), r * math.sin(theta)


def ijk_to_plane(i: int, j: int, k: int) -> tuple[float, float]:
    i, j = i - k, j - k
    return i - 0.5 * j, j * SQRT3_2


# Lattice positions inside one face's triangle at resolution 0: the centre,
# three interior cells, three edge midpoints and the three corners.
_IN_FACE = ((0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (1, 0, 1), (0, 1, 1),
            (2, 0, 0), (0, 2, 0), (0, 0, 2))


@lru_cache(maxsize=1)
def base_cells() -> tuple:
    """The 122 resolution-0 cells, numbered as the grid numbers them.

    Each entry is (centre, [(face, ijk), ...]) listing every face on which the
    cell's centre lies.  Base cells are numbered by the latitude of their
    centre, north to south.
    """
    found: list = []
    for f in range(20):
        for ijk in _IN_FACE:
            g = plane_to_geo(f, *ijk_to_plane(*ijk), 0)
            for entry in found:
                c = entry[0]
                dl = abs(c[1] - g[1])
                if abs(c[0] - g[0]) < 1e-7 and min(dl, abs(dl - TWO_PI)) < 1e-7:
                    entry[1].append((f, ijk))
                    break
            else:
                found.append((g, [(f, ijk)]))
    found.sort(key=lambda e: (-e[0][0], e[0][1]))
    return tuple((g, tuple(faces)) for g, faces in found)


def _home(faces: tuple) -> tuple[int, tuple]:
    """Face whose coordinate system a base cell's digits are written in.

    Corners (pentagons) live on the lowest-numbered face that has them at
    ijk (2, 0, 0).  A cell on an edge between the northern cap (faces 0-4) and
    its neighbours lives where it sits at (1, 1, 0); on the southern cap
    (faces 15-19) where it sits at (1, 0, 1).  Between the belts a cell seen
    as (0, 1, 1) from both sides lives on the cap face, (1, 0, 1) on the
    lower-numbered face and (1, 1, 0) on the higher-numbered one.
    """
    if len(faces) == 1:
        return faces[0]
    if len(faces) == 5:
        return min(x for x in faces if x[1] == (2, 0, 0))
    (f1, a), (f2, b) = sorted(faces)
    if {a, b} == {(1, 1, 0), (1, 0, 1)}:
        want = (1, 1, 0) if f1 < 5 else (1, 0, 1)
        return (f1, a) if a == want else (f2, b)
    if a == b == (0, 1, 1):
        return (f1, a) if f1 < 5 else (f2, b)
    if a == b == (1, 0, 1):
        return (f1, a)
    return (f2, b)


def _lattice_frame_bearing(face: int, g: tuple[float, float]) -> float:
    """Bearing at g of the face's resolution-0 i axis."""
    x, y = geo_to_plane(face, g, 0)
    g2 = plane_to_geo(face, x + 1e-4, y, 0)
    return azimuth(g, g2)


def _turns_between(src: int, dst: int, g: tuple[float, float]) -> int:
    """60-degree ccw turns that carry src-face lattice directions into dst's at g."""
    d = _lattice_frame_bearing(dst, g) - _lattice_frame_bearing(src, g)
    return round(math.degrees(d) / 60.0) % 6


# Position of each digit's sector when walking ccw around a pentagon, which has
# no K sector: IK, I, IJ, J, JK.
_PENT_SECTOR_ORDER = {DIGIT_IK: 0, DIGIT_I: 1, DIGIT_IJ: 2, DIGIT_J: 3, DIGIT_JK: 4}
# Sector a face covers at a corner, by the corner's ijk on that face.
_CORNER_SECTOR = {(2, 0, 0): DIGIT_JK, (0, 2, 0): DIGIT_IK, (0, 0, 2): DIGIT_IJ}


@lru_cache(maxsize=1)
def face_lattice_table() -> tuple[int, ...]:
    """Packed lookup over (face, i, j, k) with i, j, k in 0..2.

    Index ``face*27 + i*9 + j*3 + k``; value ``base*16 + cw*8 + turns`` where
    ``turns`` carries the face's digits into the base cell's home frame and
    ``cw`` marks faces where a pentagon's missing K sector is left clockwise.
    Non-normalised positions hold -1.
    """
    cells = base_cells()
    centres = [c for c, _ in cells]
    homes = [_home(faces) for _, faces in cells]
    pentagons = {n for n, (_, faces) in enumerate(cells) if len(faces) == 5}

    pent_turns: dict = {}
    pent_cw: dict = {}
    for p in pentagons:
        home = homes[p][0]
        corner = centres[p]
        on_face = dict(cells[p][1])
        bearing = {f: azimuth(corner, FACE_CENTER[f]) for f in on_face}
        ccw_order = sorted(on_face, key=lambda f: (bearing[home] - bearing[f]) % TWO_PI)
        for step, f in enumerate(ccw_order):
            target = (4 + step) % 5
            pent_turns[(p, f)] = (target - _PENT_SECTOR_ORDER[_CORNER_SECTOR[on_face[f]]]) % 5
            pent_cw[(p, f)] = on_face[f] == (0, 2, 0)

    table = [-1] * (20 * 27)
    for f in range(20):
        for i in range(3):
            for j in range(3):
                for k in range(3):
                    if min(i, j, k) != 0:
                        continue
                    g = plane_to_geo(f, *ijk_to_plane(i, j, k), 0)
                    p = _xyz(*g)
                    base = max(range(len(cells)), key=lambda n: sum(a * b for a, b in zip(p, _xyz(*centres[n]))))
                    home = homes[base][0]
                    if base in pentagons:
                        turns, cw = pent_turns[(base, f)], pent_cw[(base, f)]
                    else:
                        turns = 0 if f == home else _turns_between(f, home, centres[base])
                        cw = False
                    table[f * 27 + i * 9 + j * 3 + k] = base * 16 + int(cw) * 8 + turns
    return tuple(table)


@lru_cache(maxsize=1)
def pentagon_bases() -> tuple[int, ...]:
    return tuple(n for n, (_, faces) in enumerate(base_cells()) if len(faces) == 5)


@lru_cache(maxsize=1)
def pentagon_turn_table() -> tuple[int, ...]:
    """Total ccw turns for ``n`` pentagon turns given the leading digit.

    A pentagon turn rotates every digit once, and once more when the leading
    digit would land on the missing K sector.  Indexed ``leading*6 + n``.
    """
    out = []
    for lead in range(8):
        for n in range(6):
            cur, total = lead, 0
            for _ in range(n):
                if cur == 0:
                    total += 1
                    continue
                cur = CCW_DIGIT[cur]
                total += 1
                if cur == DIGIT_K:
                    cur = CCW_DIGIT[cur]
                    total += 1
            out.append(total % 6)
    return tuple(out)
