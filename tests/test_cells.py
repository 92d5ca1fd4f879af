import pytest
from pyspark.sql import functions as F

from hexcab.functions import hexgrid
from hexcab.functions.cells import neighbor_cells, with_cell

# Published example cells of the H3 (version 3) grid: (lat, lng, res, cell).
KNOWN_CELLS = [
    (37.3615593, -122.0553238, 5, "85283473fffffff"),
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (0.0, 0.0, 9, "89754e64993ffff"),
]


@pytest.mark.parametrize("lat,lng,res,cell", KNOWN_CELLS)
def test_known_cells(spark, lat, lng, res, cell):
    df = spark.createDataFrame([(lat, lng)], "lat double, lng double")
    assert with_cell(df, "lat", "lng", "c", res).first().c == cell


def test_missing_or_non_finite_points_have_no_cell(spark):
    rows = [(None, -73.9), (40.7, None), (float("nan"), -73.9), (40.7, float("inf")), (None, None)]
    df = spark.createDataFrame(rows, "lat double, lng double")
    assert [r.c for r in with_cell(df, "lat", "lng", "c", 9).collect()] == [None] * len(rows)


def test_base_cell_table_is_complete():
    cells = hexgrid.base_cells()
    assert len(cells) == 122
    assert len(hexgrid.pentagon_bases()) == 12
    table = hexgrid.face_lattice_table()
    used = {v // 16 for v in table if v >= 0}
    assert used == set(range(122))


@pytest.mark.parametrize("res,expected,step", [(0, 122, 1.0), (1, 842, 0.5)])
def test_grid_has_every_cell(spark, res, expected, step):
    """Resolution n has 2 + 120 * 7**n cells; a dense grid of points finds all."""
    n_lat, n_lng = int(180 / step), int(360 / step)
    pts = spark.range(n_lat * n_lng).select(
        (-90 + step / 2 + F.floor(F.col("id") / n_lng) * step).alias("lat"),
        (-180 + step / 2 + F.pmod(F.col("id"), n_lng) * step).alias("lng"),
    )
    found = with_cell(pts, "lat", "lng", "c", res).select(F.countDistinct("c")).first()[0]
    assert found == expected == 2 + 120 * 7**res


def test_cell_ids_are_well_formed(spark):
    pts = spark.range(2000).select(
        (F.rand(3) * 180 - 90).alias("lat"), (F.rand(4) * 360 - 180).alias("lng"))
    out = with_cell(pts, "lat", "lng", "c", 9).collect()
    for r in out:
        value = int(r.c, 16)
        assert len(r.c) == 15 and (value >> 59) & 0xF == 1 and (value >> 52) & 0xF == 9
        base = (value >> 45) & 0x7F
        digits = [(value >> (3 * (15 - k))) & 7 for k in range(1, 16)]
        assert base < 122 and all(d < 7 for d in digits[:9]) and all(d == 7 for d in digits[9:])
        if base in hexgrid.pentagon_bases():
            lead = next((d for d in digits[:9] if d), 0)
            assert lead != 1, "pentagons have no K sub-sequence"


def test_neighbors_are_six_and_symmetric(spark):
    rows = [(40.75 + i * 0.003, -73.98 + j * 0.003) for i in range(5) for j in range(5)]
    df = with_cell(spark.createDataFrame(rows, "lat double, lng double"), "lat", "lng", "c", 9)
    pairs = {(r.c, r.nb) for r in neighbor_cells(df, "c", "lat", "lng", "nb", 9).collect()}
    by_cell = {}
    for a, b in pairs:
        by_cell.setdefault(a, set()).add(b)
    assert all(len(v) == 6 for v in by_cell.values())
    inner = [(a, b) for a, b in pairs if b in by_cell]
    assert all((b, a) in pairs for a, b in inner)


def test_latitude_is_not_swapped(spark):
    df = spark.createDataFrame([(40.689167, -74.044444)], "pickup_latitude double, pickup_longitude double")
    cell = with_cell(df, "pickup_latitude", "pickup_longitude", "c", 10).first().c
    assert cell == "8a2a1072b59ffff"
