import os

from hourglass.operators import tables as tbl
from hourglass.operators import words as wd
from hourglass.session import scratch_dir
from hourglass.sources import text


def test_catalog_round_trip(spark):
    name = tbl.run_table_name(spark, "hourly_stats")
    ns = name.split(".")[0]
    tbl.create_stats_table(spark, name, scratch_dir(spark, "catalog-test"))
    assert ns in {r[0] for r in tbl.list_catalog(spark).collect()}
    assert "hourly_stats" in {r.tableName for r in tbl.list_catalog(spark, ns).collect()}
    assert spark.table(name).columns[-2:] == ["window_date", "sensor_type"]
    tbl.drop_table(spark, name)
    assert "hourly_stats" not in {r.tableName for r in tbl.list_catalog(spark, ns).collect()}


def test_text_files_and_sql(spark, tmp_path):
    p = tmp_path / "notes.txt"
    p.write_text("Spark spark\nhello  SPARK\n\n")
    lines = text.text_files(spark, str(p))
    counts = {r.word: r["count"] for r in wd.word_counts(lines).collect()}
    assert counts == {"spark": 3, "hello": 1}
    out = tbl.sql_over(wd.word_counts(lines), "counts", "SELECT sum(`count`) AS n FROM counts").first()
    assert out.n == 4
    assert os.path.exists(p)


def test_given_lines(spark):
    assert text.given_lines(spark, ["a b", "b"]).count() == 2
