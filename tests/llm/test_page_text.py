"""Main text of pages made up for the tests: deep nesting and misleading names."""

import time

import pytest

from reelhouse.llm.page_text import main_text

PARAGRAPHS = [f"Paragraph {i} of the article, with commas, and enough words to count as prose." for i in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize("tag", ["div", "span", "b"])
def test_deep_pages_take_time_in_proportion(tag):
    deep = "".join(f"<{tag}><p>word {i}</p>" for i in range(50_000))
    start = time.process_time()
    assert "word 49999" in main_text(deep)
    small = time.process_time() - start
    start = time.process_time()
    main_text(deep + deep)
    assert time.process_time() - start < 6 * small + 1


@pytest.mark.parametrize("name", ["sidebar-layout", "social-post", "related", "ad", "promo-story"])
def test_scores_outweigh_misleading_names(name):
    page = f"<body><div class='menu'><a href='/'>Home</a></div><div class='{name}'>{BODY}</div><div class='teaser'><a href='/x'>Read on, now</a></div></body>"
    assert main_text(page) == "\n\n".join(PARAGRAPHS)


def test_sections_of_an_article_stay_together():
    page = f"<body><div><div>{BODY}</div><div>{BODY}</div><div><a href='/a'>One</a> <a href='/b'>Two</a></div></div></body>"
    assert main_text(page) == "\n\n".join(PARAGRAPHS * 2)
