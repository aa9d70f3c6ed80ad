import html
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsefold.llm import pages, queries
from pulsefold.llm.pages import extract_main_text, build_site_templates
from pulsefold.llm.pages.layout import PageLayout
from tests.builders import make_df, sort_nulls_first, rows
from tests.llm.corpus import generate_text, read_table_columns, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def alone(source: str) -> str:
    return PageLayout(source).main_text((), ()).text


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a \n\t b<b>c</b> </p><p>d<p>e<br>f", "a bc\nd\ne\nf"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy 1 < 2</p>",
            "<p> &amp; é😀 © 1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            "ac",
        ),
        ('<P TITLE="a>b">c</P><img alt=\'>\'>d<a href="cut', "c\nd"),
        ("<p hidden>a</p><p style='display: none'>b</p><p>c", "c"),
        ("<p>a<button>b</button><i hidden>c</i>d", "ad"),
        (
            "<nav>a</nav><header>b</header><p>c</p><aside>d</aside><form>e</form><footer>f",
            "c",
        ),
        (
            "x<article><header><h1>a</h1></header>b<div class=ad-slot>c</div></article>y",
            "a\nb",
        ),
        (
            "<main><h1>a</h1>b<div id=comments><article>a remark</article></div></main>",
            "a\nb",
        ),
        (
            "<div class=has-sidebar><article><h1>a</h1></article><div class=sidebar>bbb",
            "a",
        ),
        (
            "<form><div><h1>a</h1><p>the page</div><div class=cookieBar>b</form>",
            "a\nthe page",
        ),
        (
            "<div><a href=1>Home</a> <a href=2>News</a></div><p>see <a href=3>this</a>",
            "see this",
        ),
        ("<article><h1>a</h1></article><article><h2>teaser</h2></article>", "a"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<div><h1>a</h1><p>the long article</p></div><div>reply</div>",
            "a\nthe long article",
        ),
        (
            "<div id=x><h1>a</h1>the first part</div>b<div id=x>end</div>",
            "a\nthe first part\nend",
        ),
        (
            "<div class=site-header><h1>a</h1></div><div class=post-header><h1>b</h1></div>c",
            "b\nc",
        ),
        (
            "<article class=tag-social>the post</article><article class=comment>b",
            "the post",
        ),
        ("<div class='x9ad reader loaded'>a</div>", "a"),
        (
            "<article><h1>a</h1><div id=side-effects>b</div><p class=related-work>c",
            "a\nb\nc",
        ),
        (
            "<article><h1>a</h1><h2 id=binary-search>b</h2><section id=search>c",
            "a\nb\nc",
        ),
        (
            "<div class='post has-sidebar'><h2>a</h2><p>b</p></div><div class=sidebar>c",
            "a\nb",
        ),
        (
            "<header><h2>a</h2></header><article><header><h2>b</h2></header>c</article>",
            "b\nc",
        ),
        (
            "<nav>a</nav><div class=widget><h2>b</h2><p>most prose</div>",
            "b\nmost prose",
        ),
        (
            "<p>a</p><div class=user-comments><h3>b</h3>more than the article says</div>",
            "a",
        ),
    ],
)
def test_extracts_main_text_without_site_template(source, text):
    assert alone(source) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ <p> </p> <li> <h1> <main <nav> ' \" = a & <!--".split())
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = alone("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_decodes_numeric_character_references_of_any_length():
    assert alone(f"&#{'0' * 5000}65; &#{'9' * 5000}; &#00128512;") == "A \ufffd 😀"


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert alone("<div><b>a" * 50_000) == "\n".join("a" * 50_000)
    article = "<article><h1>a</h1><aside>b</aside></article>"
    assert alone(article * 20_000) == "\n".join("a" * 20_000)


def make_non_semantic_page(number: int, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    article = "".join(
        f"<p>{paragraph}</p>" for paragraph in (generate_text(number, 60), *paragraphs)
    )
    return (
        f"<div class='c{number}'>Welcome to our site</div>"
        f"<div><h2>Title {number}</h2>{article}<p>Thanks for reading</p></div>"
        f"<div><p>Offer {number % 3} of the week</p></div>"
    )


def collect_main_text(df) -> list[tuple]:
    return rows(extract_main_text(df, build_site_templates(df)), "page_id", "text")


@pytest.mark.parametrize("broadcast_hashes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_removes_site_boilerplate_and_keeps_articles(
    spark, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(pages, "_MAX_BROADCAST_HASHES", broadcast_hashes)
    repeated_blocks = {n: ["A refrain"] * (n % 2) for n in range(12)}
    records = [
        (n, f"https://One.example/{n}", make_non_semantic_page(n, *repeated_blocks[n]))
        for n in range(12)
    ]
    records += [(0, "http://ada@one.example?copy", make_non_semantic_page(0))] * 60
    records += [(20, "https://two.example/", make_non_semantic_page(20))]
    articles = [
        (n, "\n".join([f"Title {n}", generate_text(n, 60), *repeated_blocks[n]]))
        for n in range(12)
    ]
    standalone_page = (20, alone(make_non_semantic_page(20)))
    assert "Welcome" in standalone_page[1]
    expected = sort_nulls_first([*articles, *articles[:1] * 60, standalone_page])
    assert collect_main_text(make_df(spark, SCHEMA, records)) == expected


def test_handles_edge_case_rows(spark):
    versions = [
        f"<article><h1>Same</h1><p>body</p><p>edit {n}</p></article>" for n in range(5)
    ]
    records = [
        (10 + n, "https://a.example", source) for n, source in enumerate(versions)
    ]
    records += [(1, None, "<p>a"), (2, "no url", ""), (None, "https://b.example", None)]
    df = with_conflicting_columns(make_df(spark, SCHEMA, records)).selectExpr(
        "*", "1 AS text"
    )
    expected_versions = [(10 + n, f"Same\nbody\nedit {n}") for n in range(5)]
    assert collect_main_text(df) == [(None, ""), (1, "a"), (2, ""), *expected_versions]
    assert collect_main_text(df.limit(0)) == []


def test_extracts_exact_article_text_from_pages_table(spark, data_dir):
    expected = []
    for page_id, url, source in read_table_columns(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        rows(queries.page_texts(spark, data_dir).drop("n_template_blocks")) == expected
    )


@pytest.mark.parametrize("count", [3, 40])
def test_keeps_article_blocks_shared_across_recipe_pages(spark, count):
    def make_blocks(n: int) -> list[str]:
        return [
            f"Dish {n}",
            "Ingredients",
            "Salt",
            f"Herb {n}",
            "Method",
            generate_text(n, 30),
        ]

    layout = "<article><h1>{}</h1><h2>{}</h2><ul><li>{}<li>{}</ul><h2>{}</h2><p>{}</p></article>"
    records = [
        (n, "https://food.example/", layout.format(*make_blocks(n)))
        for n in range(count)
    ]
    assert collect_main_text(make_df(spark, SCHEMA, records)) == [
        (n, "\n".join(make_blocks(n))) for n, *_ in records
    ]


def test_templates_match_reference_counts_and_clean_non_semantic_pages(
    spark, data_root
):
    def strip_semantic_tags(source: str) -> str:
        divs = re.sub(r"<(/?)(?:nav|article|footer|h1|div)\b[^>]*>", r"<\1div>", source)
        return re.sub(r"</?a\b[^>]*>", "", divs)

    records = read_table_columns(
        str(data_root / "sf0.1"), "pages", "page_id", "url", "html"
    )
    articles_by_host = defaultdict(lambda: defaultdict(list))
    expected = {}
    for _, url, source in records:
        layout = PageLayout(strip_semantic_tags(source))
        articles_by_host[urlsplit(url).netloc.lower()][layout.core_digest()].append(
            layout.digests()
        )
    for host, articles in articles_by_host.items():
        counts = Counter(
            digest for copies in articles.values() for digest in min(copies)
        )
        if recurring := sorted(
            d for d, n in counts.items() if n >= max(3, len(articles) / 100)
        ):
            expected[host] = recurring

    df = make_df(
        spark,
        SCHEMA,
        [(n, url, strip_semantic_tags(source)) for n, url, source in records],
    )
    templates = build_site_templates(df)
    expected_texts = {(n, alone(source)) for n, _, source in records}
    assert {
        host: sorted(digests) for host, digests in rows(templates, "host", "recurring")
    } == expected
    with_templates, without_templates = (
        extract_main_text(df, t) for t in (templates, templates.limit(0))
    )
    assert expected_texts & set(
        rows(with_templates.filter("n_template_blocks > 0"), "page_id", "text")
    )
    assert not expected_texts & set(rows(without_templates, "page_id", "text"))
