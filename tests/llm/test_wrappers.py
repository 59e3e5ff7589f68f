import pytest

from rimelake.llm.dom import parse
from rimelake.llm.tables import PAGES
from rimelake.llm.wrappers import PageTemplate, extract_main_text
from rimelake.sources.datasets import create_dataframe
from tests.llm.support import prose, records, add_conflicting_columns
from tests.support import assert_rows_equal


def make_line(seed, n_words=25):
    return " ".join(prose(seed, n_words).split())


def article(seed):
    return [
        make_line(f"{seed} title", 5),
        *(make_line(f"{seed} {n}") for n in range(2 + seed % 4)),
    ]


def make_non_semantic_page(seed):
    """Build a synthetic page with no semantic markup to distinguish content from boilerplate."""
    title, *paragraphs = article(seed)
    return (
        "<div><h1>The Daily Example</h1><p>All the news there is</p></div>"
        + (f"<div class='q7'>{make_line(f'offer {seed}', 6)}</div>" if seed % 3 else "")
        + f"<div><div><h2>{title}</h2><p>{'<p>'.join(paragraphs)}<p>Sign up for more!</div>"
        + f"<div><b>Today:</b> {make_line(f'teaser {seed}', 8)}</div></div><div>Printed on bytes</div>"
    )


def extract_articles(pages):
    trees = [parse(html) for html in pages]
    template = PageTemplate(trees)
    return [template.article(tree) for tree in trees]


def test_learns_host_template_in_bounded_cohorts(spark, as_if_large):
    hosts = ["small"] * 8 + ["hot"] * 292
    rows = [
        (n, f"https://{host}.test/{n}", make_non_semantic_page(n))
        for n, host in enumerate(hosts)
    ]
    result = records(extract_main_text(create_dataframe(spark, rows, PAGES.schema)))
    assert {row["page_id"]: row["text"] for row in result} == {
        n: "\n\n".join(article(n)) for n in range(300)
    }
    assert max(row["n_aligned"] for row in result) < 100
    assert "Sign up for more!" in extract_articles([make_non_semantic_page(0)])[0]


def test_duplicate_pages_do_not_bias_template_learning(spark, as_if_large):
    seeds = [*range(12), *[1] * 3000]
    rows = [
        (n, f"https://a.test/{n}", make_non_semantic_page(seed))
        for n, seed in enumerate(seeds)
    ]
    result = extract_main_text(create_dataframe(spark, rows, PAGES.schema))
    expected = [(n, "\n\n".join(article(seed)), 12) for n, seed in enumerate(seeds)]
    assert_rows_equal(result.select("page_id", "text", "n_aligned"), expected)


def test_learns_host_wide_template_regardless_of_cohort_size(spark):
    rows = [(n, f"https://a.test/{n}", make_non_semantic_page(n)) for n in range(20)]
    result = extract_main_text(
        create_dataframe(spark, rows, PAGES.schema), cohort_pages=1
    )
    assert_rows_equal(
        result.select("page_id", "text"),
        [(n, "\n\n".join(article(n))) for n in range(20)],
    )


def test_handles_edge_case_pages(spark):
    long_page_lines = [make_line(n, 6) for n in range(20_000)]
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "http://a.test", "bare &amp; 😀", "bare & 😀"),
        *[(3, "http://b.test", "<p>twice</p>", "twice")] * 2,
        (
            4,
            "http://c.test",
            "".join(f"<div>{text}</div>" for text in long_page_lines),
            "\n\n".join(long_page_lines),
        ),
        (5, "http://d.test", "<div>" * 5000 + "deep", "deep"),
        (
            6,
            "http://e.test",
            "<![bad]><p>a < b</p></div><p>&#x1F600;&#0;<!-- open",
            "a < b\n\n😀�",
        ),
    ]
    pages = add_conflicting_columns(
        create_dataframe(spark, [case[:3] for case in cases], PAGES.schema)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows_equal(extract_main_text(pages).drop("n_aligned"), expected)


@pytest.mark.parametrize(
    "frame",
    [
        "<header><h1>Site</h1></header><nav>Menu</nav><article>{}</article><footer>End</footer>",
        "<title>T</title><script>x = '</p>'</script><style>p {{}}</style>{}<aside>Side</aside>",
        "<div class='cookie-bar'>Cookies</div><div id=post>{}</div><div id=comments>First!</div>",
        "<form><div class='content-sidebar-wrap'>{}<div class=sidebar>Side</div></div></form>",
        "<main><article>{}<div class=adBox>Buy</div><form>Name</form><p hidden>No</article></main>",
        "<table><tr><td><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><td>{}</table>",
    ],
)
def test_removes_boilerplate_from_single_page_using_markup(frame):
    body = "<h1>Head</h1><p>One <b>bo</b>ld\n <a href=x>link</a>.<br>Two"
    body += "<p><b>Open<ul><li>A<li>B</ul>"
    assert extract_articles([frame.format(body)]) == [
        ["Head", "One bold link. Two", "Open", "A", "B"]
    ]


@pytest.mark.parametrize(
    "articles",
    [
        [["Same title", make_line(n), "Same closing line"] for n in range(2)],
        [article(3)] * 8,
        [[*article(3), f"Edition {n}"] for n in range(8)],
    ],
)
def test_shared_article_text_is_not_treated_as_boilerplate(articles):
    pages = [
        f"<div>Visit {n}</div><article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</article>"
        for n, (title, *paragraphs) in enumerate(articles)
    ]
    assert extract_articles(pages) == articles


@pytest.mark.parametrize("depth", [1, 80])
@pytest.mark.parametrize("paragraph", ["<div>{}</div>", "<p class=text>{}</p>"])
def test_removes_repeated_footer_regardless_of_dom_width_or_depth(paragraph, depth):
    lengths = [3, 70, 4, 300, 5, 450, 6]
    articles = [
        [make_line(f"{length} {n}", 8) for n in range(length)] for length in lengths
    ]
    footers = ["<div>Printed on bytes</div>"] * 6 + [""]
    pages = [
        "<div>" * depth + "".join(map(paragraph.format, blocks)) + footer
        for blocks, footer in zip(articles, footers)
    ]
    assert extract_articles(pages) == articles
