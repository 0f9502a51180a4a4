"""Pages whose articles a careless extraction cuts short; all of them are made up for the test."""

from __future__ import annotations

import pytest

from riskbeam.llm import main_text as mt

FIRST = "This is the first long paragraph of the article, with commas, and a full stop. It goes on for a while."
SECOND = "This is the second one, which is long as well; it has marks, too. And it ends here."
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"


@pytest.mark.parametrize("html,kept", [
    (f'<svg class="i"/>{BODY}<p>After the icon, the text goes on.</p>', "After the icon, the text goes on."),
    (f"{BODY}<p title=don't>A quote in a title, unquoted.</p><p>It isn't over, no.</p>", "A quote in a title, unquoted.\n\nIt isn't over, no."),
    (f"{BODY}<p>The sum <math><mi>x</mi><mo>+</mo><mn>1</mn></math> is here, as said.</p>", "The sum x+1 is here, as said."),
    (f'{BODY}<blockquote><a href="x">We hold these truths, all of them. Yes, we do.</a></blockquote>', "We hold these truths, all of them. Yes, we do."),
    (f'{BODY}<p class="copyright-law">The law on copying, as it stands, is long.</p>', "The law on copying, as it stands, is long."),
    (f'{BODY}<div class="job-search-tips"><p>Look for work early, and ask friends.</p></div>', "Look for work early, and ask friends."),
])
def test_article_text_stays(html, kept):
    assert mt.main_text(f"<body><div>{html}</div></body>") == f"{FIRST}\n\n{SECOND}\n\n{kept}"


@pytest.mark.parametrize("other", [
    '<div id="header">Acme News, every day. <a href="/">Home</a></div>', "<div>© 2024 Acme Inc. All rights reserved.</div>",
    '<div class="comment-list"><p>I like this article, a lot. It is good, and long.</p></div>', '<ul class="site-footer-links"><li>About us</li></ul>',
    '<ul><li><a href="a">More news</a></li><li><a href="b">Sports</a></li></ul>'])
@pytest.mark.parametrize("first", [True, False])
def test_other_text_goes(other, first):
    article = f'<div class="text">{BODY}</div>'
    assert mt.main_text(f"<body>{other + article if first else article + other}</body>") == f"{FIRST}\n\n{SECOND}"


def test_page_table(spark):
    # One column has a name that the operator writes.
    pages = spark.createDataFrame([(1, f"<body>{BODY}</body>", "old"), (2, None, "old"), (3, "", None), (4, "a &amp; é", None)], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in mt.extract_main_text(pages).collect()}
    assert got == {1: (f"{FIRST}\n\n{SECOND}", len(FIRST) + len(SECOND) + 2), 2: ("", 0), 3: ("", 0), 4: ("a & é", 5)}
    assert mt.extract_main_text(pages.limit(0)).count() == 0
