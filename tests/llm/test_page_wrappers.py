"""Made-up pages whose wrappers and adverts have telling class names."""

from vitrine.llm.main_text import main_text

LONG = "A sentence that is long enough to be the text of a page that someone would like to read today."


def test_wrappers_keep_their_text():
    for tag in ("main", "article", "div"):
        page = f"<div id=page class=has-sidebar><div class='content-sidebar-wrap'><{tag}><p>{LONG}</p></{tag}><div class=sidebar>Links</div></div></div>"
        assert main_text(page) == LONG


def test_advert_between_paragraphs():
    assert main_text(f"<div><p>{LONG}</p><div class=ad>Buy</div><p>The end.</p></div>") == f"{LONG} The end."
