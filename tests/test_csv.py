"""CSV round trips keep text exactly, NULL apart from the empty string."""

import tempfile

from pyspark.sql import types as T

from kibble.sources import csv as csv_io
from kibble.sources.tables import CATALOG_TEXT_SCHEMA, read_table
from kibble.jobs import builds
from support import rows


def test_catalog_round_trip(spark, odd):
    cat = read_table(spark, odd, "catalog_scrape")
    text = cat.select(*[cat[c].cast("string").alias(c) for c in cat.columns])
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/catalog"
    csv_io.write_csv(text, path)
    back = csv_io.read_csv_multiline(spark, path, CATALOG_TEXT_SCHEMA)
    assert back.count() == cat.count()
    strip = lambda df: rows(df.drop("scraped_at").toPandas())
    assert strip(back) == strip(text)


def test_odd_text_survives(spark):
    # Made-up values chosen to stress quoting: commas, quotes, line breaks, edge spaces.
    data = [("a,b", 'say "hi"'), ("line\nbreak", ""), ("  spaced  ", None), ("é ü", "x")]
    df = spark.createDataFrame(data, "s string, t string")
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/odd"
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_multiline(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)


def test_headerless_names(spark, odd):
    names = read_table(spark, odd, "person_names")
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/names"
    csv_io.write_csv(names, path, header=False)
    back = csv_io.read_csv_headerless(spark, path, ["customer_name"])
    expected = names.where("name is not null").withColumnRenamed("name", "customer_name")
    assert rows(back.toPandas()) == rows(expected.toPandas())


def test_order_export_round_trip(spark, odd):
    back = builds.export_orders_csv(spark, odd)
    assert rows(back.toPandas()) == rows(read_table(spark, odd, "order_export").toPandas())


def test_typed_csv_keeps_line_breaks_and_reads_whole_doubles(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,name\n4721.0,"two\nlines"\n9007199254740993,b\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    got = {(r.id, r.name) for r in csv_io.read_csv_typed(spark, str(tmp_path / "x.csv"), schema).collect()}
    assert got == {(4721, "two\nlines"), (9007199254740993, "b")}
