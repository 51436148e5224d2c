"""Main text of pages that are put together from known parts."""

import random

import pyspark.sql.functions as F

from gridlens.llm import html_text

SENTENCES = [f"Sentence number {n} of the article says something about subject {n * 7}." for n in range(40)]
ASIDES = [
    "<nav><a href='/'>Home</a> <a href='/b'>About the whole site</a></nav>",
    "<header><h2>Site name</h2></header>",
    "<div class='sidebar'><p>Most read stories of this week in one list.</p></div>",
    "<div class='cookie-notice'>This site uses cookies for many purposes.</div>",
    "<form><label>Your address</label><textarea>x</textarea></form>",
    "<section id='comments'><p>A reader says that all of this is wrong.</p></section>",
    "<footer>Copyright by the owner</footer>",
    "<script>var text = '<p>no text</p>';</script>",
]
WRAPPERS = ["<article>{}</article>", "<div class='layout with-sidebar'><article>{}</article></div>", "<div class='content has-sidebar'><main>{}</main></div>", "<div>{}</div>"]


def page(seed: int) -> tuple[str, str]:
    """A page and its main text, made up for the test."""
    draw = random.Random(seed)
    blocks = [draw.choice(["Title", "A longer title"]), *(" ".join(draw.sample(SENTENCES, draw.randint(1, 4))) for _ in range(draw.randint(2, 9)))]
    before, after = draw.sample(ASIDES, 3), draw.sample(ASIDES, 3)
    inside = "".join(f"<p>{block.replace('says', '<b>says</b>&nbsp;')}</p>\n" for block in blocks)
    text = " ".join(" ".join(block.replace("says", "says ").split()) for block in blocks)
    return "<html><body>" + "".join(before) + draw.choice(WRAPPERS).format(inside) + "".join(after) + "</body></html>", text


def test_pages_of_a_table(spark):
    made = [page(seed) for seed in range(60)]
    rows = [(n, f"u{n}", html) for n, (html, _) in enumerate(made)] + [(0, "u0", made[0][0]), (100, "n", None), (101, "e", ""), (102, None, "<p>" + "long text " * 40_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"text": F.lit("?"), "n_chars": F.lit("?")})
    found = html_text.extract_pages(pages).collect()
    assert len(found) == len(rows)
    texts = {row.page_id: row.text for row in found}
    assert [texts[n] for n in range(60)] == [text for _, text in made]
    assert texts[100] == texts[101] == "" and texts[102] == ("long text " * 40_000).strip()
    assert all(row.n_chars == len(row.text) for row in found)
    assert html_text.extract_pages(pages.limit(0)).count() == 0


def test_sums_decide_where_text_starts():
    long = "A sentence that is long enough to carry some weight on its page. " * 3
    html = f"<div><p>{'Some words at first, by themselves. ' * 3}</p></div>" + "<nav>a</nav>" * 4 + f"<div><p>{long}</p><p>{long}</p></div>"
    assert html_text.main_text(html).startswith("Some words")
    assert html_text.main_text(html, surge=200).startswith("A sentence")
