"""Tests for HTML main-text extraction. All hosts and pages are synthetic."""

import html
import random
import re

import pytest

from cinelake.llm.html_extraction import extract_main_text
from cinelake.llm.page_trees import parse, simple_tree_matching, slot_paths
from cinelake.llm.queries import page_texts
from cinelake.sources.frames import create_literal_df
from tests.llm.corpus import LONG_TEXT, generate_text, read_table_rows
from tests.support import assert_same_rows

COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "host": "int",
    "text": "int",
}

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "only text": "only text",
    "<p>a &lt; b &amp;&#32;c&nbsp;< d<br>e<P>f\n<i>g</i>h</b>": "a < b & c < d e\nf gh",
    '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">d<style>e': "d",
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><p>f": "a\nb\nc\nd\ne\nf",
    "<header>site</header><nav>menu</nav><p>story</p><aside>more</aside><form>join</form>": "story",
    '<article><header><h1>T</h1></header>a<span class="ad">buy</span><p hidden>x<p>b': "T\na\nb",
    '<div class="hasSidebar"><main>story</main></div><div id=comments><article>long reply': "story",
    "<h1>T</h1><table><tr><td class=a>x<td class=b>one story<br><br>more": "T\none story\nmore",
    "<div>" * 3000 + "deep": "deep",
    f"<article>{LONG_TEXT}": LONG_TEXT,
    "<article>" + "<p>again" * 5000: "\n".join(["again"] * 5000),
}


def run_extraction(spark, rows):
    return extract_main_text(
        create_literal_df(spark, [(*row, 0, 0) for row in rows], COLUMNS)
    )


def article_text(page):
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_extracts_sample_articles(spark, sample):
    rows = read_table_rows(sample, "pages")
    pages = [(row["page_id"], row["url"], article_text(row["html"])) for row in rows]
    assert_same_rows(
        page_texts(spark, sample), [(*page, len(page[2])) for page in pages]
    )


def test_wrapper_extracts_sample_articles_without_markup_hints(spark, sample):
    def strip_markup_hints(page):
        without_hints = re.sub(
            '</?article>| class="ad"', "", page.replace("</article>", "</p>")
        )
        return re.sub("(</?)(?:nav|footer)>(?:&copy; \\S+)?", r"\1div>", without_hints)

    pages = [(row["page_id"], row["html"]) for row in read_table_rows(sample, "pages")]
    actual_df = run_extraction(
        spark,
        [(n, "http://one.example/", strip_markup_hints(page)) for n, page in pages],
    )
    assert_same_rows(
        actual_df.drop("url"), [(n, article_text(page)) for n, page in pages]
    )


def test_detects_template_without_markup_hints(spark, as_if_large):
    rng, rows, expected = random.Random(0), [], []
    for page_id in range(30):
        title, *paragraphs = [generate_text(rng, 12) for _ in range(rng.randint(3, 6))]
        paragraphs += ["A line that some stories share."] * (page_id % 4 == 0)
        banner = "<div><div>Breaking news</div></div>" * (page_id % 3 == 0)
        page = (
            f"<div>The Daily Example</div>{banner}<div class=x1><h1>{title}</h1>"
            f"<div>Offer number {page_id % 4} ends soon</div><p>{'<p>'.join(paragraphs)}"
            f"<p>Thank you for reading.</p><ul><li><a>{generate_text(rng, 5)}</a></ul></div>"
            f"<div class=x2><div>{generate_text(rng, 70)}</div></div><div>Imprint</div>"
        )
        url = f"https://{'Daily' if page_id % 2 else 'daily'}.example:443/{page_id}"
        rows.append((page_id, url, page))
        expected.append((page_id, url, "\n".join([title, *paragraphs])))
    assert_same_rows(
        run_extraction(spark, rows + rows[:1] * 50), expected + expected[:1] * 50
    )


def test_prefers_short_article_over_longer_comments(spark):
    rng, rows, expected = random.Random(0), [], []
    for page_id in range(12):
        title = generate_text(rng, 5)
        body = generate_text(rng, 300 if page_id else 3)
        comments = f"<article><p>{generate_text(rng, 30)}</article>" * (
            page_id % 3 == 0
        )
        page = (
            f"<div class=post-header><h1>{title}</h1></div>"
            f"<div class=k1><p>{body}</div><div class=k2>{comments}</div>"
        )
        rows.append((page_id, "http://blog.example/", page))
        expected.append((f"{title}\n{body}",))
    assert_same_rows(run_extraction(spark, rows).select("text"), expected)


def test_duplicate_articles_are_not_treated_as_template(spark):
    pages = [f"<nav>{n}</nav><article><h1>Title</h1><p>Same story" for n in range(8)]
    rows = [(n, "http://copies.example/", page) for n, page in enumerate(pages)]
    rows += [
        (n, "http://pair.example/", f"<article><h1>Title</h1><p>Same<p>{n}")
        for n in (8, 9)
    ]
    expected = [("Title\nSame story",)] * 8 + [(f"Title\nSame\n{n}",) for n in (8, 9)]
    assert_same_rows(run_extraction(spark, rows).select("text"), expected)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_content_on_hosts_with_duplicate_articles(spark, tag):
    rng, rows, expected = random.Random(0), [], []

    def add_article(
        host, n_paragraphs, n_urls, boilerplate="<nav>Menu {}</nav>", suffix=""
    ):
        base_title, *paragraphs = [
            generate_text(rng, 12) for _ in range(1 + n_paragraphs)
        ]
        for page_id in range(len(rows), len(rows) + n_urls):
            title = base_title + suffix.format(page_id)
            page = f"<{tag}><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<p>Thanks for reading.</{tag}>"
            rows.append(
                (
                    page_id,
                    f"http://{host}.example/{page_id}",
                    boilerplate.format(page_id) + page,
                )
            )
            expected.append((page_id, "\n".join([title, *paragraphs])))

    for _ in range(8):
        for host in ("twice", "retitled", "flooded"):
            add_article(host, 9, 1)
        add_article("mirrored", 9, 2, boilerplate="<div>Visitor {}</div>")
    add_article("twice", 400, 2)
    add_article("retitled", 400, 2, suffix=" {}")
    add_article("flooded", 9, 100, boilerplate="<nav>Menu</nav><h6>Visitor {}</h6>")
    assert_same_rows(run_extraction(spark, rows).drop("url"), expected)


def test_template_removal_never_drops_most_of_an_article_element(spark):
    body = generate_text(random.Random(0), 50)
    pages = [f"<article><h1>Edition {n}</h1><p>{body}<p class=ad>Buy" for n in range(8)]
    actual_df = run_extraction(
        spark, [(n, "http://wire.example/", page) for n, page in enumerate(pages)]
    )
    assert_same_rows(
        actual_df.select("text"), [(f"Edition {n}\n{body}",) for n in range(8)]
    )


def test_keeps_lead_lists_and_tables_adjacent_to_body(spark):
    rng, rows, expected = random.Random(0), [], []
    for page_id, host in enumerate(["news"] * 8 + ["lone"]):
        blocks = [generate_text(rng, n_words) for n_words in (5, 20, 10, 200, 6, 4, 6)]
        page = (
            "<h1>{}</h1><div><a>Print</a></div><div class=lead>{}</div><div class=outer>"
            "<div class=intro>{}</div><div class=body><p>{}</div><ul><li>{}</ul></div>"
            "<div class=facts><h3>{}</h3><table><tr><td>{}</table></div>"
            "<h3>More</h3><ul><li><a>Home</a></ul><div class=comments>{}</div>"
        ).format(*blocks, generate_text(rng, 20))
        rows.append((page_id, f"http://{host}.example/", page))
        expected.append((page_id, "\n".join(blocks)))
    assert_same_rows(run_extraction(spark, rows).drop("url"), expected)


def test_single_and_malformed_pages_fall_back_to_markup_hints(spark):
    urls = [
        None,
        "not a url",
        *[f"http://{n}.example/" for n in range(len(SINGLE_PAGE_CASES))],
    ]
    rows = [(None, url, page) for url, page in zip(urls, reversed(SINGLE_PAGE_CASES))]
    expected = [(None, url, SINGLE_PAGE_CASES[page]) for _, url, page in rows]
    assert_same_rows(run_extraction(spark, rows), expected)


def test_aligns_very_long_articles_from_same_host(spark):
    page_blocks = [[f"{n} {i}" for i in range(8000 + 2 * n)] for n in range(3)]
    pages = [
        "".join(f"<{'p' if i % 2 else 'li'}>{b}" for i, b in enumerate(blocks))
        for blocks in page_blocks
    ]
    pages = [
        page.replace("<p>", "</li><p>") + "<h2>End" * n for n, page in enumerate(pages)
    ]
    actual_df = run_extraction(
        spark, [(n, "http://long.example/", page) for n, page in enumerate(pages)]
    )
    expected = [
        ("\n".join(blocks + ["End"] * n),) for n, blocks in enumerate(page_blocks)
    ]
    assert_same_rows(actual_df.select("text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).isEmpty()


def test_tree_matching_skips_extra_nodes():
    template = parse("<div class=a>x</div><div class=b><h1>x</h1><p>x</div>").layout
    other = parse("<div>x</div><div class=a>x</div><div class=b><p>x<p>x</div>").layout
    assert simple_tree_matching(other, template)[0] == 2 * 6
    template_paths = slot_paths(template, template)
    assert slot_paths(other, template)[1:] == [template_paths[0], template_paths[2]]
