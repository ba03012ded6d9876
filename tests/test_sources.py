"""Typed reads and tables written under several versions of a schema."""

from __future__ import annotations

from datetime import datetime

from acctwarden.sources import schemas
from acctwarden.sources.tables import evolve_schema, read_generations, scan_table

T0 = datetime(2026, 3, 1)


def test_scan_table_has_the_declared_columns(spark, tmp_path):
    rows = [(1, "a@x.test", "h", "a", True, T0, T0)]
    spark.createDataFrame(rows, schemas.USERS).selectExpr("1 as more", "*").write.parquet(str(tmp_path / "users"))
    got = scan_table(spark, str(tmp_path / "users"))
    assert got.schema.fieldNames() == schemas.USERS.fieldNames()
    assert [tuple(r) for r in got.collect()] == rows


def test_evolve_schema_fills_and_keeps(spark):
    old = spark.createDataFrame([("n", "3", "a@x.test")], "note string, id string, email string")
    new = evolve_schema(old)
    assert new.columns == [*schemas.USERS.fieldNames(), "note"]
    r = new.first()
    assert (r["id"], r["email"], r["is_email_verified"], r["updated_at"], r["note"]) == (3, "a@x.test", False, None, "n")
    assert evolve_schema(new).collect() == new.collect()


def test_three_generations_in_one_folder(spark, tmp_path):
    """The id changes its type, a default fills only what a file lacks, and nothing is lost."""
    folder = str(tmp_path / "all users")
    for rows, ddl in [([("1", "a"), ("2", "b")], "id string, email string"),
                      ([(3, "c", None, 9)], "id long, email string, is_email_verified boolean, batch long"),
                      ([(4, "d", True)], "id long, email string, is_email_verified boolean"), ([(5, "e", 8)], "id long, email string, aside int")]:
        spark.createDataFrame(rows, ddl).repartition(2).write.mode("append").parquet(folder)
    got = read_generations(spark, folder)
    assert got.columns == [*schemas.USERS.fieldNames(), "aside", "batch"]
    assert sorted(tuple(r) for r in got.select("id", "email", "is_email_verified", "batch", "aside").collect()) == [
        (1, "a", False, None, None), (2, "b", False, None, None), (3, "c", None, 9, None), (4, "d", True, None, None), (5, "e", False, None, 8)]
