"""Tests for main text extraction on synthetic sites with known article text."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens.llm import queries
from crashlens.llm.boilerplate import extract_site_texts, compute_word_page_frequencies
from crashlens.llm.corpus import read_corpus_table
from crashlens.llm.html_blocks import read_blocks
from crashlens.llm.main_text import ExtractionSettings, extract_main_text
from crashlens.sources.tables import create_local_dataframe
from tests.llm.corpora import replace_words, make_prose, with_clashing_columns
from tests.support import to_multiset


def pages(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def extract(*site_pages):
    return extract_site_texts([read_blocks(page) for page in site_pages], 8)


def make_non_semantic_page(site_id, article):
    """Build a page without semantic markup, so boilerplate is detectable only by repetition."""
    parts = [
        "Home",
        make_prose(f"menu {site_id}", 12),
        article,
        "Advert",
        make_prose(f"legal {site_id}", 90),
    ]
    return "".join(f"<div>{part}</div>" for part in parts)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain  \n text", "plain text"),
        ("<p>a &amp; b&nbsp;&#233;&#x41; &amp;lt; 1 < 2", "a & b éA &lt; 1 < 2"),
        ("<P>un<b>bro<i>k</b>en<br>line<p>next<hr>last", "unbroken line next last"),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style>a<!-- <p>b -->c',
            "ac",
        ),
        ("<p title='a > b'>text<script>never closed", "text"),
        ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", "one two a b"),
        (
            "<header>h</header><nav>n</nav><p>text<aside>s</aside><footer>f</footer>",
            "text",
        ),
        ("<p>text</p><form>Name <button>Go</button></form>", "text"),
        ("<p>text<p hidden>h<p style='display: none'>n", "text"),
        (
            '<p>text</p><div class="top-ad">buy</div><div id="cookie_notice">agree</div>',
            "text",
        ),
        (
            '<p>see <a href="x">this</a></p><div><a href=a>A</a> <a href=b>B</a></div>',
            "see this",
        ),
        (
            "<article><header><h1>Title</h1></header><p>text</article><div>teaser",
            "Title text",
        ),
        (
            "<article>text</article><div id=comments><article>a longer remark</article>",
            "text",
        ),
        ('<body class="sidebar"><form><main><p>text</p></main></form></body>', "text"),
        (
            "<div class=has-sidebar><h1>Title</h1><p>some text</div><div>a remark",
            "Title some text",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup(page, expected):
    assert extract(page) == [expected]


@pytest.mark.parametrize("page_count", [2, 20])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a><p>{menu}</div><div class=b><h1>{0}</h1><p>{1}<div class=c><p>{advert}</div>"
        "<p>{2}</div><div class=d><div><p>{remark}</div></div><div class=e><p>{legal}</div>",
        "<table><tr><td>{menu}<td><h1>{0}</h1><p>{1}<p>{2}<tr><td><p>{remark}<td>{legal}</table>",
        "<div><h1>{menu}</h1></div><div><h2>{0}</h2>{1}<br>{2}</div><div>{remark}</div>{legal}",
        "<div>{menu}</div><div><div>{0}</div><div>{1}</div><div>{2}</div></div><p>{remark}",
        "<p>{menu}<main><section><h1>{0}</h1><p>{1}</section><section><p>{2}</section>"
        "</main><section class=x><p>{remark}</section><p>{legal}",
    ],
    ids=[
        "meaningless classes",
        "table",
        "site name as heading",
        "no heading",
        "sections",
    ],
)
def test_extracts_articles_from_non_semantic_layouts(layout, page_count):
    boilerplate = {part: make_prose(part, 30) for part in ("menu", "advert", "legal")}
    articles = [
        [make_prose(3 * n + i, 6 + 30 * i) for i in range(3)] for n in range(page_count)
    ]
    site_pages = [
        layout.format(*parts, remark=make_prose(parts[0], 40), **boilerplate)
        for parts in articles
    ]
    assert extract(*site_pages) == [" ".join(parts) for parts in articles]


def test_keeps_shared_content_but_removes_site_wide_notice():
    quote = make_prose("quote", 60)
    notice = make_prose("notice", 12)
    articles = [[f"{make_prose(n, 40)} {n}.", *[quote] * (n < 3)] for n in range(8)]
    articles += [[replace_words(make_prose("story"), n) + f" {n}!"] for n in range(4)]
    site_pages = [
        f"<article><p>{'<p>'.join(parts)}<p>{notice}</article>" for parts in articles
    ]
    assert extract(*site_pages) == [" ".join(parts) for parts in articles]


def test_removes_inline_notice_from_content_block():
    articles = [f"{make_prose(n, 40)} {n}." for n in range(6)]
    assert (
        extract(*(f"<p>{article} {make_prose('notice', 12)}" for article in articles))
        == articles
    )


def test_removes_boilerplate_across_hosts_and_hot_host_shards(spark):
    rows, expected = [], []
    for page_id in range(150):
        site_id = max(page_id % 10, 6)
        url = f"https://{'WWW.' * (page_id % 3 == 0)}site{site_id}.example:80/{page_id}"
        rows.append(
            (page_id, url, make_non_semantic_page(site_id, make_prose(page_id, 30)))
        )
        expected.append((page_id, url, make_prose(page_id, 30)))
    single_page_url = "http://lone.example"
    long_text = make_prose("long", 60_000)
    edge_case_rows = [
        (200, None, None),
        (201, "", ""),
        (None, "::", long_text),
        *[(202, single_page_url, make_prose("twice"))] * 2,
    ]
    actual = extract_main_text(
        pages(spark, rows + edge_case_rows), ExtractionSettings(shard_pages=25)
    )
    assert to_multiset(actual) == to_multiset(
        expected + [(i, url, text or "") for i, url, text in edge_case_rows]
    )


@pytest.mark.parametrize("shard_pages", [1, 10, 400])
def test_removes_ad_shared_by_two_pages_regardless_of_sharding(spark, shard_pages):
    def make_page(page_id):
        return (
            make_non_semantic_page(0, make_prose(page_id, 30))
            + f"<div>{make_prose(f'ad {page_id // 2}', 20)}</div>"
        )

    rows = [
        (page_id, f"https://large.example/{page_id}", make_page(page_id))
        for page_id in range(60)
    ]
    # Page frequency counts duplicate pages once and ignores pages from other hosts.
    rows += [(0, f"https://large.example/copy-{i}", make_page(0)) for i in range(30)]
    rows += [(1, f"https://other.example/{i}", make_prose(1, 30)) for i in range(2)]
    actual = extract_main_text(
        pages(spark, rows), ExtractionSettings(shard_pages=shard_pages)
    )
    assert to_multiset(actual) == to_multiset(
        [(page_id, url, make_prose(page_id, 30)) for page_id, url, _ in rows]
    )


@pytest.mark.parametrize("shard_pages", [1, 10, 400])
def test_removes_notices_with_many_duplicate_pages_regardless_of_sharding(
    spark, shard_pages
):
    notice = make_prose("notice", 12)
    inline_notice = make_prose("tail", 12)
    quote = make_prose("quote", 20)

    def make_article(page_id):
        # The quote is in most rows but only 8 of 12 distinct pages, below the notice threshold.
        return [f"{make_prose(page_id, 40)} {page_id}.", *[quote] * (page_id < 8)]

    def make_page(page_id):
        first, *rest = make_article(page_id)
        return f"<article><p>{'<p>'.join([f'{first} {inline_notice}', *rest, notice])}</article>"

    page_ids = [*range(12), *[0] * 900]
    rows = [
        (n, f"https://large.example/{i}", make_page(n)) for i, n in enumerate(page_ids)
    ]
    other_host_row = (12, "https://other.example", notice)
    extraction_settings = ExtractionSettings(shard_pages=shard_pages)
    actual = extract_main_text(
        pages(spark, [*rows, other_host_row]), extraction_settings
    )
    assert to_multiset(actual) == to_multiset(
        [*((n, url, " ".join(make_article(n))) for n, url, _ in rows), other_host_row]
    )


def test_removes_boilerplate_from_shard_containing_only_duplicates(spark):
    # Use enough hosts that some have both pages in one shard and only one of them in another.
    keys = [(host, n) for host in range(30) for n in range(8)]
    articles = [
        (n, f"https://site{host}.example", make_prose(n % 2, 60)) for host, n in keys
    ]
    rows = [
        (page_id, url, make_non_semantic_page(0, text))
        for page_id, url, text in articles
    ]
    actual = extract_main_text(pages(spark, rows), ExtractionSettings(shard_pages=2))
    assert to_multiset(actual) == to_multiset(articles)


@pytest.mark.parametrize("sizes", [{"shard_pages": 3}, {"shard_bytes": 4000}], ids=str)
def test_sharded_extraction_matches_unsharded(spark, sizes):
    rng = random.Random(3)

    def make_block():
        parts = [
            make_prose(rng.randrange(pool_size), rng.choice([3, 9, 14]))
            for pool_size in (3, 20, 500)
        ]
        tag = rng.choice(["p", "div", "h2"])
        return f"<{tag}>{' '.join(rng.sample(parts, rng.randint(1, 3)))}</{tag}>"

    rows, expected = [], []
    for url in ("https://one.example", "https://two.example"):
        bodies = [
            "".join(make_block() for _ in range(rng.randrange(14))) for _ in range(40)
        ]
        site_pages = [
            f"<script>{'x' * n * 20}</script>{rng.choice(bodies)}" for n in range(60)
        ]
        rows += [(page_id, url, page) for page_id, page in enumerate(site_pages)]
        expected += [
            (page_id, url, text) for page_id, text in enumerate(extract(*site_pages))
        ]
    assert to_multiset(
        extract_main_text(pages(spark, rows), ExtractionSettings(**sizes))
    ) == to_multiset(expected)


def test_pages_are_parsed_and_shuffled_once(spark, capsys):
    rows = [
        (n, f"https://large.example/{n}", make_non_semantic_page(0, make_prose(n, 30)))
        for n in range(20)
    ]
    extracted_df = extract_main_text(
        pages(spark, rows), ExtractionSettings(shard_pages=5)
    )
    extracted_df.collect()
    extracted_df.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("MapInArrow _parse") == 1


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_page_main_texts_extracts_sample_articles(spark, sample_dir):
    expected = []
    for page_id, url, page in read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL).group(1)
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_main_texts(spark, sample_dir)) == to_multiset(
        expected
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=7), max_size=3), min_size=1)
)
def test_word_page_frequencies_match_brute_force(site_pages):
    def get_shingles(block):
        return [
            (start, block[start : start + 3]) for start in range(max(len(block) - 2, 1))
        ]

    page_shingles = [
        {shingle for block in page for _, shingle in get_shingles(block)}
        for page in site_pages
    ]
    expected = [
        max(
            sum(shingle in shingles for shingles in page_shingles)
            for start, shingle in get_shingles(block)
            if start <= position < start + 3
        )
        for page in site_pages
        for block in page
        for position in range(len(block))
    ]
    frequencies, _ = compute_word_page_frequencies(
        [[" ".join(block) for block in page] for page in site_pages], 3
    )
    assert frequencies.tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / = \" ' ! - & p li h1 div main nav a svg script x".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    for text in extract("".join(fragments), "<" + "><".join(fragments) + "> text"):
        assert text == " ".join(text.split())
