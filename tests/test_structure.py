"""Column dependencies and cascading deletes, against plain searches over rows.  All rows are made up for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest

from quarry.operators.cascade import cascading_keys
from quarry.operators.dependencies import minimal_dependencies
from quarry.operators.table_changes import VersionedTable
from quarry.plans import structure
from tests.compare import assert_same

NAN = float("nan")


def brute_dependencies(names, rows):
    """Check every set of columns on every pair of rows."""
    rows = [tuple("nan" if v != v else v for v in row) for row in rows]

    def determines(columns, dependent):
        seen = {}
        return all(seen.setdefault(tuple(r[names.index(c)] for c in columns), r[names.index(dependent)]) == r[names.index(dependent)]
                   for r in rows)

    found = set()
    for length in range(len(names)):
        for columns in combinations(names, length):
            for dependent in names:
                smaller = any(d == dependent and set(s) < set(columns) for s, d, _ in found)
                if dependent not in columns and not smaller and determines(columns, dependent):
                    found.add((columns, dependent, all(determines(columns, c) for c in names)))
    return found


@pytest.mark.parametrize("rows", [
    [],
    [(1, "a", 1.0, None)],
    [(1, "a", 1.0, 5), (1, "a", 1.0, 5), (2, "a", NAN, 5), (3, "b", NAN, 5), (4, None, 2.0, 5), (5, None, 2.0, 5)],
    [(i % 3, str(i % 2), float(i % 4), i % 6) for i in range(12)],
    [(i % 2, str(i // 2 % 2), float(i // 4), (i % 2) ^ (i // 4)) for i in range(8)],
])
def test_all_minimal_dependencies(spark, rows):
    found, keys = minimal_dependencies(spark.createDataFrame(rows, "a int, b string, c double, d int"))
    assert {tuple(d) for d in found} == brute_dependencies(["a", "b", "c", "d"], rows) and len(found) == len(set(found))
    for key in keys:
        rest = [set(k) for k in keys if k != key]
        assert not any(k <= set(key) for k in rest)


def test_shop_dependencies(spark, odd_dir, tmp_path):
    rows = structure.shop_dependencies(spark, odd_dir, str(tmp_path / "out")).collect()
    for name in ("shop_products", "shop_order_details"):
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        want = brute_dependencies(table.columns, [tuple(r) for r in table.collect()])
        assert {(r.determinant, r.dependent, r.is_key) for r in rows if r.table_name == name} == {(",".join(d), c, k) for d, c, k in want}
    keys = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out/candidate_keys")).collect()}
    assert ("shop_shippers", "shipper_id") in keys


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_cascade_matches_duckdb_and_leaves_no_orphans(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    assert_same(structure.shop_cascade_delete(spark, data, output_dir=str(tmp_path)), data, structure.SHOP_CASCADE_DELETE_SQL)
    orders = VersionedTable.open(spark, "orders_later", f"{tmp_path}/shop_orders").read()
    before = spark.read.parquet(f"{data}/shop_orders.parquet")
    gone = spark.read.parquet(f"{data}/shop_customers.parquet").where("country = 'Rinuth'")
    assert orders.columns == before.columns and 0 < orders.count() < before.count()
    assert orders.join(gone, "customer_id", "left_semi").count() == 0


def test_cascade_follows_chains_and_circles(spark):
    staff = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 9), (6, 7), (7, 6)], "id_ long, boss long")
    gone = cascading_keys({"staff": staff}, [("staff", "boss", "staff")], {"staff": staff.where("id_ in (2, 6)").select("id_")})
    assert {r.id for r in gone["staff"].collect()} == {2, 3, 4, 6, 7}
    assert cascading_keys({"staff": staff}, [("staff", "boss", "staff")], {"staff": staff.where("false").select("id_")}) == {}


def test_inserts_write_only_new_rows(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, None)], "id long, name string").write.parquet(f"{tmp_path}/base")
    table = VersionedTable(spark, "names_now", f"{tmp_path}/t", [f"{tmp_path}/base"])
    old = table.read()
    table.append(spark.createDataFrame([(3,)], "id int"))
    table.append(spark.createDataFrame([("d", 4)], "name string, id long"))
    rows = {(1, "a"), (2, None), (3, None), (4, "d")}
    assert {tuple(r) for r in spark.table("names_now").collect()} == rows and old.count() == 2
    assert spark.read.parquet(table.folders[-1]).count() == 1 and len(table.folders) == 3
    later = VersionedTable.open(spark, "names_later", f"{tmp_path}/t")
    assert {tuple(r) for r in later.read().collect()} == rows
    later.replace(later.read().where("id > 2"))
    assert VersionedTable.open(spark, "names_last", f"{tmp_path}/t").read().count() == 2
