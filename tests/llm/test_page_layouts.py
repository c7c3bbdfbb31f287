"""Main text of hand-written pages in common layouts; their contents are made up."""

from __future__ import annotations

from candlewick.llm.html import element_model, main_texts

STORY = "The ferry left the harbour at noon, and nobody noticed the empty cabin. It came back the next morning. "


def main_text(title: str, after: str = "") -> str:
    page = f"<html><body><nav><a href=/>Home</a></nav><article><h1>{title}</h1><p>{STORY * 3}</p></article>{after}<footer>Legal</footer></body></html>"
    return main_texts([page], element_model())[0]


def test_a_comment_list_is_not_main_text():
    comments = '<ol class="commentlist"><li><p>I liked this one a lot.</p></li><li><p>Me too, thanks. Good work.</p></li></ol>'
    assert main_text("The ferry", comments) == "The ferry\n\n" + (STORY * 3).strip()


def test_character_references_end_at_a_tag():
    assert main_text("AT&<b>lt;</b>x &amp;amp; R&amp;D&nbsp;&lt;3").split("\n")[0] == "AT&lt;x &amp; R&D <3"


def test_an_article_named_after_its_share_buttons_is_main_text():
    page = (f'<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav><article class="post social-media-article"><h1>The ferry</h1>'
            f'<div class="article-body share"><p>{STORY}</p><p>{STORY * 2}</p></div></article><footer>Legal</footer></body></html>')
    assert main_texts([page], element_model())[0].split("\n\n") == ["The ferry", STORY.strip(), (STORY * 2).strip()]


def test_a_form_around_the_whole_page_hides_nothing():
    page = (f'<html><body><form id="page-form" action="/"><div class="menu"><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></div>'
            f'<div id="content"><h1>The ferry</h1><p>{STORY}</p><p>{STORY * 2}</p></div><div class="footer">Legal</div></form></body></html>')
    assert main_texts([page], element_model())[0].split("\n\n") == ["The ferry", STORY.strip(), (STORY * 2).strip()]


def test_a_form_beside_the_article_is_left_out():
    assert main_text("The ferry", "<form><p>Leave your address to get our news.</p><input name=q></form>") == "The ferry\n\n" + (STORY * 3).strip()
