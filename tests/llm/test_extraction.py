"""Tests for full article extraction and boilerplate removal. All pages are synthetic."""

import html
import re
import time
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.extraction import extract_main_text
from reelmart.llm.markup import Page
from tests.llm.corpus import random_text
from tests.support import data_folder

LONG_TEXT = random_text(60, 1)
TAG_SOUP_PATTERN = r"</?(p|li|td|tr|div|b|a|svg|br|nav)( hidden| id=ad)?>|x|<!|&"
CASES = {
    "white space and references": (
        "<article><h1> A &amp;amp;\n B </h1><p>c<b>d</b> <a>e</a>&#33;<p><i>f<br>g</article>",
        "A &amp; B\ncd e!\nf\ng",
    ),
    "chrome inside and outside": (
        f"""<title>t</title><header><h1>Site</h1></header><nav>{LONG_TEXT}</nav>
        <div class="page has-sidebar"><article><header><h1>Title</h1>by someone</header>
        <p>One</p><div class=ad>{LONG_TEXT}</div><p class="cookieNotice">Accept</p>
        <script>var a = "</p><p>";</script><p hidden>no</p><!-- <p>no</p> --><p>Two</p>
        <ul><li><a>Next</a><li><a>Previous</a></ul><form><label>Mail</label></form>
        <section id=comments><article><p>{LONG_TEXT}</p></article></section></article>
        <aside>{LONG_TEXT}</aside></div><footer>{LONG_TEXT}</footer>""",
        "Title\nOne\nTwo",
    ),
    "uneven sections, lists and tables": (
        f"""<div><h1>T</h1><section><p>{LONG_TEXT}</section><section><ul><li>a<ul><li>b</ul><li>c</ul>
        <table><tr><td>d<td>e<tr><th>f</table><p><a>only a link</a></section></div>
        <div>by us</div>""",
        f"T\n{LONG_TEXT}\na\nb\nc\nd\ne\nf\nonly a link",
    ),
    "a form around the page": (
        "<form><main><p>Text</p></main><button>Go</button></form>",
        "Text",
    ),
    "a form around a story": (
        "<form><div class=post><p>One<p>Two</div></form>",
        "One\nTwo",
    ),
    "a frame named after its sidebar": (
        f"""<div class=content-sidebar-wrap><form><article><h2>T</h2><p>{LONG_TEXT}</article></form>
        <div class=sidebar><p>{LONG_TEXT}</div></div>""",
        f"T\n{LONG_TEXT}",
    ),
    "a menu that never ends": (
        "<nav><a>Home</a><div><h1>T</h1><p>a<p>b</div>",
        "T\na\nb",
    ),
    "a class that tells a state": (
        "<article class=comments-open>Text</article><p>by",
        "Text",
    ),
    "titled boxes beside and within the article": (
        f"""<article><h1>T</h1><p>a<div id=comments><h1>Said</h1><p>{LONG_TEXT}<p>b</div></article>
        <aside><h1>More</h1><p>{LONG_TEXT}<p>c</aside><footer><div><h1>Us</h1><p>{LONG_TEXT}<p>d</footer>""",
        "T\na",
    ),
    "only comments and teasers": (
        f"""<section id=comments><article><p>{LONG_TEXT}</article></section>
        <div class=sidebar><article><p>{LONG_TEXT}</article></div>""",
        "",
    ),
    "spans within a block": (
        "<p>a <span class=ad>Buy</span> b<pre>c <span class=comment># d</span></pre>",
        "a b\nc # d",
    ),
    "an advert left open": ("<p>a <span class=ad>Buy<p>b", "a\nb"),
    "a jump target left open": (
        f"<article><a name=top><p>{LONG_TEXT}</article><div>by us</div>",
        LONG_TEXT,
    ),
    "brackets in values, comments and scripts": (
        """<P title="a > b" x='<p>'>c<!-- <p> --><!--><br/>d<SCRIPT>"<!--"</script >e<svg/>f""",
        "c\ndef",
    ),
    "nothing but chrome": (
        "<nav>Home</nav><article></article><footer>Legal</footer>",
        "",
    ),
    "plain text": ("just  1 < 2", "just 1 < 2"),
    "cut off": ("<p>kept<![what]><script>lost", "kept"),
    "an endless reference": ("a&#" + "9" * 5_000 + ";b", "a\ufffdb"),
    "deep nesting": ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
}


def alone(markup: str) -> str:
    page = Page(markup)
    return page.text(page.containers[page.best()].key)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'extra' AS host", "'extra' AS text")


def extract_from_single_host(spark, html_pages: list[str], **options) -> list[str]:
    df = pages(spark, [(n, "a.example", markup) for n, markup in enumerate(html_pages)])
    return [row.text for row in sorted(extract_main_text(df, **options).collect())]


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text_from_single_page(case):
    markup, expected = CASES[case]
    assert alone(markup) == expected


@pytest.mark.parametrize(
    "broken", ['<a b="', "<a ", "<!--", "<![", "</", "<?", "<script>", "<a"]
)
def test_unterminated_markup_is_parsed_in_linear_time(broken):
    start_time = time.process_time()
    assert alone("<p>kept" + broken * 300_000) == "kept"
    assert time.process_time() - start_time < 5


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True)))
def test_tag_soup_yields_trimmed_non_empty_blocks(fragments):
    text = alone("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_host_consensus_overrides_page_heuristic_and_removes_boilerplate(spark):
    def render_page(page_id: int, article: str) -> str:
        return f"""<div class="c-{page_id} story"><p>{article}</p><div class=k>Follow us</div></div>
                   <div class=q><p>{random_text(8, -page_id)}</p></div>"""

    articles = {page_id: random_text(80, page_id) for page_id in range(1, 9)} | {
        9: "Short.",
        10: "",
    }
    rows = [
        (n, f"https://a.example/{n}", render_page(n, article))
        for n, article in articles.items()
    ]
    other_template_articles = {
        page_id: random_text(30, page_id) for page_id in range(20, 23)
    }
    rows += [
        (n, "http://A.example", f"<main>{text}</main>")
        for n, text in other_template_articles.items()
    ]
    assert alone(render_page(9, "Short.")) != "Short."

    actual = extract_main_text(pages(spark, rows)).collect()
    assert {
        row.page_id: row.text for row in actual
    } == articles | other_template_articles
    assert {(row.path, row.by_consensus) for row in actual} == {
        ("body/div.c-#.story", True),
        ("body/main", True),
    }


def test_consensus_covers_hundreds_of_templates_per_host(spark):
    def make_page_row(page_id: int, template: str, article: str) -> tuple:
        markup = f"""<div class={template}><p>{article}</p><div class=k>Follow us</div></div>
                     <div class=q><p>{random_text(8, -page_id)}</p></div>"""
        return page_id, "small.example" if page_id < 16 else "large.example", markup

    templates = ["t" + "".join(letters) for letters in product("uvwxyz", repeat=3)]
    articles = {
        n: random_text(80, n) if n % 8 else "Short." for n in range(8 * len(templates))
    }
    rows = [
        make_page_row(n, templates[n // 8], article) for n, article in articles.items()
    ]
    df = pages(spark, [*rows, (-1, "large.example", None), (-2, None, "<p>a")])
    actual = sorted(extract_main_text(df).collect())
    assert {row.page_id: row.text for row in actual} == articles | {-1: "", -2: "a"}
    assert actual == sorted(extract_main_text(df, paths_per_row=1_000).collect())


@pytest.mark.parametrize(
    "copied, paths_per_row", [(LONG_TEXT, 64), ("Paid.", 1)], ids=["long", "stub"]
)
def test_keeps_all_bodies_when_host_is_mostly_duplicates(spark, copied, paths_per_row):
    bodies = [copied] * 36 + [random_text(60, seed) for seed in range(2, 6)]
    template = "<article><h1>Title {}</h1><div class=entry-content>{}</div><div class=k>Top</div>"
    html_pages = [template.format(n, body) for n, body in enumerate(bodies)]
    actual = extract_from_single_host(spark, html_pages, paths_per_row=paths_per_row)
    assert actual == [f"Title {n}\n{body}" for n, body in enumerate(bodies)]


def test_untitled_page_does_not_cause_empty_extractions_for_host(spark):
    bodies = [random_text(60, seed) for seed in range(2, 12)]
    contents = [f"<h1>T</h1><p>{body}" for body in bodies] + [LONG_TEXT]
    actual = extract_from_single_host(
        spark, [f"<article><div class=content>{content}" for content in contents]
    )
    assert actual == [f"T\n{body}" for body in bodies] + [LONG_TEXT]


def test_duplicate_article_spanning_multiple_containers_is_fully_extracted(spark):
    sections = {
        name: random_text(40, seed)
        for seed, name in enumerate(["lead", "middle", "end"])
    }
    divs = "".join(f"<div class={name}>{text}</div>" for name, text in sections.items())
    actual = extract_from_single_host(
        spark, [f"<article><h1>T{n}</h1><p>Day {n}{divs}" for n in range(9)]
    )
    assert actual == [
        "\n".join([f"T{n}", f"Day {n}", *sections.values()]) for n in range(9)
    ]


def test_container_is_dropped_only_when_both_text_and_path_repeat(spark):
    html_pages, expected = [], []
    for n in range(20):
        paragraphs = [random_text(30, 100 + 4 * n + i) for i in range(4)]
        quote = random_text(5, max(n, 5))
        note = LONG_TEXT if n else "A correction."
        divs = f"<div class=quote>{quote}</div><div class=k>{note}</div>"
        html_pages.append("<article><p>" + "<p>".join(paragraphs) + divs)
        expected.append(
            "\n".join([*paragraphs, quote] if n else [*paragraphs, quote, note])
        )
    assert extract_from_single_host(spark, html_pages) == expected


@pytest.mark.parametrize("tag", ["section", "div"])
def test_multi_section_article_is_fully_extracted_among_single_section_pages(
    spark, tag
):
    def render_page(first_section: str, *extra_sections: str) -> str:
        extra_html = "".join(
            f"<h2>Next</h2><{tag}><p>{text}</{tag}>" for text in extra_sections
        )
        return f"""<main><{tag}><h1>T</h1><p>{first_section}</{tag}>{extra_html}<aside>More</aside></main>
                   <div>by us</div>"""

    articles = [[random_text(60, n)] for n in range(9)] + [
        [random_text(60, n) for n in range(10, 15)]
    ]
    actual = extract_from_single_host(
        spark, [render_page(*sections) for sections in articles]
    )
    assert actual == ["T\n" + "\nNext\n".join(sections) for sections in articles]


def test_keeps_short_section_with_long_sibling():
    markup = f"<main><section><h1>T</h1><p>{LONG_TEXT}</section><section>End</section></main>"
    assert alone(markup) == f"T\n{LONG_TEXT}\nEnd"


def test_consensus_does_not_override_rare_template_with_article_tag(spark):
    rows = [(n, "a.example", f"<div>{random_text(30, n)}</div>") for n in range(9)]
    rows.append(
        (9, "a.example", "<div>Sale</div><article><h1>Title</h1><p>Text</article>")
    )
    assert (
        extract_main_text(pages(spark, rows)).filter("page_id = 9").first().text
        == "Title\nText"
    )


def test_handles_null_duplicate_and_very_long_pages(spark):
    paragraphs = [random_text(50, seed) for seed in range(3_000)]
    rows = [
        (1, None, "<p>a"),
        (2, "x.example", None),
        (3, "", ""),
        *[(None, "y.example", "b")] * 9,
    ]
    rows.append((4, "z.example", "<article><p>" + "<p>".join(paragraphs)))
    actual = Counter(
        (row.page_id, row.text)
        for row in extract_main_text(pages(spark, rows)).collect()
    )
    assert actual == {
        (1, "a"): 1,
        (2, ""): 1,
        (3, ""): 1,
        (None, "b"): 9,
        (4, "\n".join(paragraphs)): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_returns_article_text_for_every_sample_page(spark):
    data_dir, expected = data_folder("sf0.1"), set()
    for page in queries.read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1|br)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((page.page_id, page.url, text, len(text)))
    assert {
        row[:4] for row in queries.page_texts(spark, data_dir).collect()
    } == expected
