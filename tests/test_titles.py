"""Title rules on hand-picked titles, including awkward ones."""

from pyspark.sql import functions as F

from viewtrends.functions.titles import is_article, title_label

# (title, passes the article filter, report label or None when dropped)
CASES = [
    ("Alpha", True, "Alpha"),
    ("Main_Page", True, None),
    ("main_page", True, "main_page"),
    ("Main%20Page", True, "Main%20Page"),
    ("UK", False, None),
    ("USA", False, "USA"),
    ("WikiLeaks", False, "WikiLeaks"),
    ("Special:Search", False, None),
    ("Wikipedia:Hoofdpagina", False, None),
    ("File:Pic.jpg", False, "Pic.jpg"),
    ("Portal:All", False, "All"),
    ("a/b/Cde", True, "Cde"),
    ("a/b/c/De", True, "cDe"),
    ("http://x/y", False, "xy"),
    ("AC/DC", True, "DC"),
    ("Dir/", True, ""),
    ("%D0%93x", True, None),
    ("%d0%93x", True, "%d0%93x"),
    ("%ZZtop", True, None),
    ("Talk:%D0%93x", False, None),
    ("Caf%C3%A9", True, "Caf%C3%A9"),
    ("Éclair", True, "Éclair"),
    ("abc", False, "abc"),
    ("ab", False, None),
]


def test_title_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "name string")
    got = {r["name"]: (r["a"], r["l"]) for r in df.select("name", is_article("name").alias("a"), title_label("name").alias("l")).collect()}
    for name, article, label in CASES:
        assert got[name] == (article, label), name


def test_label_null_title(spark):
    df = spark.createDataFrame([(None,)], "name string")
    assert df.select(title_label(F.col("name")).alias("l")).first()["l"] is None
