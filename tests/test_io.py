import json
import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.sources import io


def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_csv_round_trip_with_decimal_comma(spark):
    path = os.path.join(scratch(), "out")
    df = spark.createDataFrame([("a", 12.5), ("b", None), ("c;d", -0.125)], "k string, v double")
    io.csv_export(df, path)
    back = io.csv_scan(spark, path, "k string, v string", sep=";", decimal_comma=["v"])
    got = sorted((r.k, r.v) for r in back.collect())
    assert got == [("a", 12.5), ("b", None), ("c;d", -0.125)]
    raw = spark.read.text(path).collect()
    assert any("12,50000000" in r.value for r in raw)


def test_csv_other_charset_and_tabs(spark):
    path = os.path.join(scratch(), "t.tsv")
    with open(path, "w", encoding="cp1251") as fh:
        fh.write("name\tn\nЖук\t3\n")
    df = io.csv_scan(spark, path, "name string, n int", sep="\t", encoding="windows-1251")
    assert df.first().name == "Жук" and df.first().n == 3


def test_json_records(spark):
    path = os.path.join(scratch(), "doc.json")
    with open(path, "w") as fh:
        json.dump({"response": {"items": [{"id": 1, "likes": 3}, {"id": 2, "likes": None}]}}, fh, indent=2)
    df = io.json_records(spark, path, "response struct<items: array<struct<id: long, likes: long>>>", "response.items")
    assert sorted((r.id, r.likes) for r in df.collect()) == [(1, 3), (2, None)]


def test_xml_attributes_and_children(spark):
    path = os.path.join(scratch(), "a.xml")
    with open(path, "w") as fh:
        fh.write('<rows><row code="7"><name>x</name><price>1.5</price></row><row code="8"><name>y</name></row></rows>')
    df = io.xml_scan(spark, path, "row")
    got = sorted((r["_code"], r["name"]) for r in df.collect())
    assert got == [(7, "x"), (8, "y")]


def test_param_query_binds_scalars_and_lists(spark):
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, k string").createOrReplaceTempView("pq")
    df = io.param_query(spark, "SELECT id FROM pq WHERE id >= :lo AND array_contains(:keys, k)",
                        {"lo": 2, "keys": ["b", "a"]})
    assert [r.id for r in df.collect()] == [2]
