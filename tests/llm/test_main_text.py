from pyspark.sql import functions as F

from kedai.llm.main_text import extract, main_text

MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"


def test_an_article_comes_without_its_surroundings():
    html = (
        f"<html><head><title>T</title><script>var t='</p>';</script></head><body><header>Site</header>{MENU}<div class='ad'>Buy <b>now</b></div>"
        "<article><h1>Be.</h1><p><b>First &amp; only\n  line &copy;<br><p>Second</p><div class='share-buttons'>Share</div><p>Third"
        "<section id='comments'><p>Nice!</p></section></article><aside>More</aside><form>Name <input></form><footer>2024\nUs</footer>"
    )
    assert main_text(html) == "Be.\nFirst & only line ©\nSecond\nThird"


def test_without_an_article_the_stretch_with_most_text_counts():
    menu = "".join(f"<div><a href='/{i}'>Topic {i}</a></div>" for i in range(6))
    text = "<p>A long paragraph with many words in it.</p><p>Short.</p><p>Another paragraph with words.</p>"
    assert main_text(f"<body><div>Site name</div>{menu}{text}{menu}<div>Imprint</div>") == (
        "A long paragraph with many words in it.\nShort.\nAnother paragraph with words."
    )


def test_without_an_article_all_parts_of_the_text_stay():
    around = "<div id=page><div>Site name</div>" + MENU + "{}<div><a href='/x'>Imprint</a></div></div><footer>2024</footer>"
    sections = "<div><section><h2>One</h2><p>First part.</p></section><section><h2>Two</h2><p>Second part.</p></section></div>"
    assert main_text(around.format(sections)) == "One\nFirst part.\nTwo\nSecond part."
    nested = "".join(f"<div><div><p>Wrapped paragraph {i}.</p></div></div>" for i in range(4))
    assert main_text(around.format(nested)) == "\n".join(f"Wrapped paragraph {i}." for i in range(4))
    advert = "<div class='ad'><b>Buy</b><i>it</i><p>now</p><p>here</p></div><script>show()</script>"
    assert main_text(around.format(f"<div><p>Before the advert.</p>{advert}<p>End.</p></div>")) == "Before the advert.\nEnd."
    parts = f"<div><p>Before the advert.</p></div>{advert}<div><p>A part after the advert.</p>{advert}<p>End.</p></div>"
    assert main_text(around.format(parts)) == "Before the advert.\nA part after the advert.\nEnd."


def test_comments_and_teasers_marked_as_articles_are_left_out():
    comments = "<div id='comments'><h3>2 comments</h3><article><p>A comment of many words.</p></article><article><p>Me too</p></article></div>"
    teaser = "<article><p>Another story that you may like</p></article>"
    page = "<main class='sidebar-right'><article><h1>Title</h1><p>The post.</p></article>{}</main>{}<p>Imprint and address of the site</p>"
    for side in (f"<div class='sidebar'>{teaser}</div>", f"<aside>{teaser}</aside>", "<article class='comment odd'><p>Well said</p></article>"):
        assert main_text(page.format(comments, side)) == "Title\nThe post."


def test_long_text_outweighs_a_small_article():
    text = "A paragraph of the page's own text, longer than any teaser."
    assert main_text(f"<div><p>{text}</p><p>{text}</p></div><article><p>Read more</p></article>") == f"{text}\n{text}"


def test_left_out_end_tags_end_silent_elements():
    assert main_text("<article><p class='ad'>Buy<p>First<p>Second</article>") == "First\nSecond"
    assert main_text("<p class='ad'>Buy<h2>Title</h2><p>First<p>Second") == "Title\nFirst\nSecond"
    assert main_text("<ul><li class='ad'>Buy<ul><li>more</ul><li>First<li class='ad'>Buy</ul><p>Second") == "First\nSecond"
    assert main_text("<dl><dt class='ad'>Buy<dd>First</dl><table><tr><td class='ad'>Buy<td>Second<tr class='ad'><td>Buy<tr><td>Third</table>") == (
        "First\nSecond\nThird"
    )
    assert main_text("<head><title>T</title><body><div class='ad'><p>Buy<p>now</div><p>First") == "First"


def test_broken_markup_hides_no_article():
    assert main_text("<div class='ad'>x<article><p>Text</article></div><footer>y") == "Text"
    assert main_text("plain < text &am &#x41;") == "plain < text &am A"
    assert main_text("<p>" * 5000 + "deep") == "deep"


def test_odd_pages_and_other_columns(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>only a menu</nav>"), (4, "<p>a</p>")], "page_id long, html string")
    rows = extract(pages.withColumn("text", F.lit("old"))).orderBy("page_id").collect()
    assert [(r.page_id, r.text) for r in rows] == [(1, ""), (2, ""), (3, ""), (4, "a")]
    assert extract(pages.where("page_id > 9")).count() == 0
