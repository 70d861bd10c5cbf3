"""Elements around an article keep it, whatever their names. All pages are made up for the tests."""

import time

import pytest

from windowmart.llm.html_text import main_text

WEIGHTS = {"": 1.0}
STORY = "The river rose in the night and the town moved its boats to the upper quay."


@pytest.mark.parametrize(
    "start,end",
    [
        ('<div class="layout has-sidebar">', "</div>"),
        ('<div class="no-sidebar comments-open">', "</div>"),
        ("<form action='/'>", "</form>"),
        ('<div class="widget"><article>', "</article></div>"),
    ],
)
def test_wrapped_article_stays(start, end):
    page = f"<html><body>{start}<nav>Home News</nav><p>{STORY}</p>{end}</body></html>"
    assert main_text(page, WEIGHTS) == STORY


def test_sidebar_is_left_out():
    page = f'<body><article><p>{STORY}</p><div class="box sidebar">More stories</div></article></body>'
    assert main_text(page, WEIGHTS) == STORY


LONG = "Reader wrote a very long answer about boats and quays. " * 40


@pytest.mark.parametrize("inside", [False, True])
@pytest.mark.parametrize(
    "extra",
    [
        f'<div class="comment-list"><article class="comment">{LONG}</article></div>',
        f'<section id="comments"><p>{LONG}</p></section>',
        f'<div class="cookie-notice">{LONG}</div>',
        f'<div id="siteFooter"><p>{LONG}</p></div>',
        f'<div class="row site-footer">{LONG}</div>',
        f"<aside><p>{LONG}</p></aside>",
        '<div class="google-ad">Buy a boat</div>',
        "<form><label>Search</label></form>",
    ],
)
@pytest.mark.parametrize("outer", ["article", 'div class="post has-sidebar comments-open"'])
def test_long_extras_are_left_out(extra, inside, outer):
    story = f"<h1>Flood in the old town</h1><p>{STORY}</p><p>{STORY}</p>"
    tag = outer.split()[0]
    page = f"<{outer}>{story}{extra}</{tag}>" if inside else f"<{outer}>{story}</{tag}>{extra}"
    for before, after in (("", ""), ("<form action=x>", "</form>"), ('<div class="layout-sidebar-right">', "</div>")):
        whole = f'<html><body class="single sidebar-right">{before}<nav>Home News</nav>{page}{after}</body></html>'
        assert main_text(whole, WEIGHTS) == f"Flood in the old town\n\n{STORY}\n\n{STORY}"


def test_notice_before_the_article_is_left_out():
    page = f'<body><div class="cookie-notice">{LONG}</div><div class="content"><p>{STORY}</p></div></body>'
    assert main_text(page, WEIGHTS) == STORY


def test_page_of_menus_has_no_text():
    assert main_text('<body><nav>Home News</nav><div class="comments">First!</div></body>', WEIGHTS) == ""


@pytest.mark.parametrize("part", ["<a ", "<!", "<script ", '<a "', "<p class='x", "<div>", "<form><p>"])
@pytest.mark.parametrize("end", ["", ">"])
def test_unclosed_tags_take_linear_time(part, end):
    def seconds(size: int) -> float:
        page = part * (size // len(part)) + end
        start = time.process_time()
        main_text(page, WEIGHTS)
        return time.process_time() - start

    seconds(1_000)
    assert seconds(1_000_000) < 4
