from pyspark.sql import functions as F

from linkgraph.functions.text import (
    decimal_double, decoded_links, element_text, normalize_title, raw_links, split_fields, strict_long, title_id)


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_ids_follow_the_string_hash(spark):
    titles = ["", "New York", "newyork", "Apache Spark", "Zürich", "a😀", "an", "c0", "polygenelubricants"]
    expected = [0, 1846315375, 1846315375, -717873585, -565983330, 1866116, 3117, 3117, -2147483648]
    assert _one(spark, title_id, titles) == expected


def test_title_id_matches_utf16_fold(spark):
    def fold(s: str) -> int:
        h = 0
        data = s.lower().replace(" ", "").encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2 ** 32
        return h - 2 ** 32 if h >= 2 ** 31 else h
    titles = ["Émile Zola", "北京 市", "Ωmega_Point", "tab\there", "x" * 300, "🎉🎉 party"]
    assert _one(spark, title_id, titles) == [fold(t) for t in titles]


def test_normalize_keeps_underscores_and_other_spaces(spark):
    assert _one(spark, normalize_title, ["A B_C\tD", "ÀB"]) == ["ab_c\td", "àb"]


def test_strict_long(spark):
    values = ["+5", "007", "-12", "9223372036854775807", "9223372036854775808", " 5", "5 ", "x", "", "1\r", "1.0"]
    assert _one(spark, strict_long, values) == [5, 7, -12, 9223372036854775807, None, None, None, None, None, None, None]


def test_decimal_double(spark):
    values = ["0.15", "2", "4.5E-4", ".5", "abc", "1e5x", "NaN", "-3e2"]
    assert _one(spark, decimal_double, values) == [0.15, 2.0, 4.5e-4, 0.5, None, None, None, -300.0]


def test_split_drops_trailing_empty_fields(spark):
    got = _one(spark, lambda c: split_fields(c, "\t"), ["a\t\t", "a\tb\t\tc", "", "\t"])
    assert got == [["a"], ["a", "b", "", "c"], [""], [""]]


def test_raw_links_are_exact_and_verbatim(spark):
    xml = ("<a></target><target>x</target><TARGET>y</TARGET><target k='v'>z</target>"
           "<target>R&amp;D</target><target></target><target>a\nb</target><target>c</target></a>")
    assert _one(spark, raw_links, [xml]) == [["x", "R&amp;D", "", "c"]]


def test_decoded_links_read_markup(spark):
    xml = ("<a><target>R&amp;D</target><TARGET>Alpha</TARGET><target k=\"v\">New\\nYork</target>"
           "<target>a <em>b</em>  c &apos;d&#x41;&#66;&eacute;&quot;</target><target/>"
           "<Target >  spaced out </TARGET ></a>")
    assert _one(spark, decoded_links, [xml]) == [["R&D", "Alpha", "New York", "a b c 'dABé\"", "", "spaced out"]]


def test_element_text_decodes_after_removing_tags(spark):
    assert _one(spark, element_text, ["&lt;b&gt;x&lt;/b&gt; <i>y</i>"]) == ["<b>x</b> y"]


def test_wide_title_ids_separate_short_collisions(spark):
    from linkgraph.functions.text import title_id64
    got = _one(spark, title_id64, ["an", "c0", "New York", "newyork"])
    assert got[0] != got[1] and got[2] == got[3]
