import re

from pyspark.sql import functions as F

from tidemark.llm.jobs import page_texts
from tidemark.llm.page_templates import extract_main_text

SCHEMA = "host string, url string, html string"


def texts(spark, rows):
    return {r.url: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def shop_page(i: int) -> str:
    """A page made up for the test, without elements that say where the article is."""
    body = "".join(f"<p>Sentence {i} {j} tells a story of {i * j} things.</p>" for j in range(2 + i % 4))
    return (f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><div class='top'><a href='/'>Home</a></div>"
            f"<div id='box-{i}'><h1>Story {i}</h1>{body}<div class='comments'><p>I read {i}!</p></div></div>"
            f"<div class='x7'><p>Buy {i} now</p></div><form><p>Your mail</p></form><script>var a = '<p>no</p>'</script></body></html>")


def test_main_slot_is_found_without_landmarks(spark):
    got = texts(spark, [("shop.example", str(i), shop_page(i)) for i in range(40)])
    for i in range(40):
        lines = [f"Story {i}"] + [f"Sentence {i} {j} tells a story of {i * j} things." for j in range(2 + i % 4)]
        assert got[str(i)] == "\n".join(lines)


def test_broken_markup_references_and_empty_pages(spark):
    rows = [("a", "1", "<body><nav><ul><li>Menu<li>More</ul></nav><article><h1>A &amp; B</h1><p>x &lt;b&gt;\n\n y&nbsp;z<br>w<p><b>bold<i> and"
                       " on</b><aside>Advert</aside></article><footer>&copy; a</footer>"),
            ("a", "2", None), ("a", "3", ""), (None, "4", "no markup,\n only text"), ("b", "5", "<!-- <p>open comment"),
            ("b", "6", "<article><p title='>'>one</p><script>never closed <p>two</p>"), ("c", "7", "<p>" + "long text " * 200_000 + "</p>")]
    got = texts(spark, rows + rows[:1])
    assert got["1"] == "A & B\nx <b> y z w\nbold and on"
    assert [got[k] for k in "23456"] == ["", "", "no markup, only text", "", "one"]
    assert len(got["7"]) == 200_000 * 10 - 1
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_articles_of_all_pages_are_kept_whole(spark, sf01):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    for row in page_texts(spark, sf01).collect():
        article = re.search(r"(?s)<article>(.*?)(</article>|$)", pages[row.page_id])[1]
        words = re.sub(r"<[^<>]*>", " ", article).replace("&amp;", "&").replace("&lt;", "<").replace("&gt;", ">").split()
        assert row.text.split() == [w.replace("&#x27;", "'").replace("&quot;", '"') for w in words]
        assert row.n_chars == len(row.text)


def test_columns_with_clashing_names_are_kept(spark):
    df = spark.createDataFrame([("a", "1", "<p>text")], SCHEMA).withColumns({"slots": F.lit(1), "token": F.lit(2)})
    assert [tuple(r) for r in extract_main_text(df).collect()] == [("1", 1, 2, "text")]
