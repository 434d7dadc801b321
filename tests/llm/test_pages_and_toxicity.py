"""Main text of made-up pages, and toxicity scores of made-up texts unseen in training."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsflow.llm.pages import main_text, page_texts
from newsflow.llm.toxicity import toxicity_scores

STORY = "The probe left orbit on Monday and will reach the far side within days, the team said. " * 3
PAGES = {
    f"""<!DOCTYPE html><html><head><title>No</title><style>p{{x}}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a>News</a></ul></nav><div class="ad">Buy now. {STORY}</div>
    <article><header><h1>Far &amp; away</h1></header><p><b>Lead<br>line.<p>{STORY}</p><p>Of.</p><ul><li>one<li>two</ul>
    <aside>More</aside><div id="comments"><p>{STORY}</p></div></article><footer>&copy; us</footer></body></html>""":
        f"Far & away\nLead line.\n{STORY.strip()}\nOf.\none\ntwo",
    f"""<body><div class="site-header">Menu</div><div id=wrap><h2>Head of the story as told by all</h2><div><p>{STORY}</p><p>{STORY} a&nbsp;&lt;b&gt;</p>
    <p>End.</p></div><div class="cookie-notice">{STORY}</div><form>Mail <input></form></div><div><a>x</a> <a>y</a></div></body>""":
        f"Head of the story as told by all\n{STORY.strip()}\n{STORY.strip()} a <b>\nEnd.",
    # The story is in a plain element, and the articles are teasers.
    f"""<body><div id="story"><h1>Far away</h1><p>{STORY}</p><p>{STORY}</p></div><div>
    {'<article><h3><a href="/a">Other news</a></h3><p>In short. <a href="/a">More</a></p></article>' * 4}</div></body>""":
        f"Far away\n{STORY.strip()}\n{STORY.strip()}",
    # A headline beside the article, and a story told in several articles.
    f"<body><main><h1>Far away</h1><article><p>{STORY}</p><p>{STORY}</p></article><article><p>{STORY}</p></article></main></body>":
        f"Far away\n{STORY.strip()}\n{STORY.strip()}\n{STORY.strip()}",
    # Wrappers around the whole page: a form, and classes that only mention a sidebar or are one by name.
    f"""<body><form id="form1" action="/"><input type="hidden"><div class="site has-sidebar"><div class="content no-sidebar">
    <div class="widget"><h1>Far away</h1><p>{STORY}</p><p>{STORY}</p><select><option>one</select><button>Go</button></div></div>
    <div class="sidebar">{STORY}</div></div></form></body>""": f"Far away\n{STORY.strip()}\n{STORY.strip()}",
    # Comments that are longer than the story.
    f"<body><div><h1>Far away</h1><p>{STORY}</p></div><div class='comment-list'>{f'<p>{STORY}</p>' * 5}</div></body>":
        f"Far away\n{STORY.strip()}",
    # Far more text in comments, or in longer related posts, than in a short story.
    f"<body><article><h1>Far away</h1><p>{STORY}</p></article><section id='comments'>{f'<p>{STORY}</p>' * 60}</section></body>":
        f"Far away\n{STORY.strip()}",
    f"<body><div><h1>Far away</h1><p>It left orbit on Monday and is well, they say.</p></div><div class='related-posts'>{f'<p>{STORY}</p>' * 9}</div></body>":
        "Far away\nIt left orbit on Monday and is well, they say.",
    # A wrapper whose name is that of an advertisement, with the article inside.
    f"<body><div class='sponsored'><article><p>{STORY}</p></article></div><footer>&copy; us</footer></body>": STORY.strip(),
    "a <![foo[ b > c": "a c",
    "just text &eacute;": "just text é",
    "<nav><a>Home</a></nav>": "",
    "": "",
    "<p>open <b>tags": "open tags",
    "<!-- <p>no</p> --><p>yes</p>": "yes",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html) == PAGES[html]


@given(st.lists(st.sampled_from(
    ["<", ">", "<!", "<![", "]]>", "<!--", "-->", "</", "/>", "<?", "&", "&#", "&#x110000;", "&amp", "CDATA[", "if", "!", "\0", "\"", "'", "=", " ",
     "p", "div", "article", "<p>", "</p>", "<table>", "<td>", "</body>", "<script>", "</script>", "<a href=", "word "]
), max_size=30))
@settings(max_examples=1_000, deadline=None)
def test_no_markup_raises(parts):
    assert isinstance(main_text("".join(parts)), str)


def test_pages_table(spark):
    rows = [(1, None, "t"), (2, "<p>a</p>", "t"), (2, "<p>a</p>", "t"), (None, "<div>" * 30_000 + "deep", None)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, html string, _text string")).collect()
    assert sorted(r["_text"] for r in found) == ["", "a", "a", "deep"]
    assert page_texts(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_toxic_texts_are_found_and_others_stay(spark):
    rng = random.Random(9)
    syllables = ["an", "be", "cor", "da", "el", "fin", "gu", "ha", "is", "ju", "ka", "lo", "mer"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    insults = ["blockhead", "nincompoop", "dunderhead", "numbskull"]

    def text(toxic, words):
        own = [word() for _ in range(rng.randint(20, 200))]
        for _ in range(3 * toxic):
            own[rng.randrange(len(own))] = rng.choice(words)
        return " ".join(own)

    rows = [(i, text(i % 4 == 0, insults), i % 4 == 0) for i in range(1200)]
    # Misspelt insults are in no labelled text.
    rows += [(5000 + i, text(i % 2 == 0, ["blockheadd", "nincompooop", "dunderhed"]), i % 2 == 0) for i in range(100)]
    extra = [(9000, None, False), (9001, "", False), (9002, "?!", False), (None, "an be", False)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows + extra], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows[:1200]], "doc_id long, toxic int")
    truth = {i: x for i, _, x in rows + extra}
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == len(rows) + 4 and all(r.score == 0.5 and 0 <= r["_score"] <= 1 for r in found)
    unseen = [r for r in found if r["_held_out"] and r.doc_id < 5000]
    assert len(unseen) > 300 and sum(r["_toxic"] == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    misspelt = [r for r in found if r.doc_id and 5000 <= r.doc_id < 9000]
    assert sum(r["_toxic"] == truth[r.doc_id] for r in misspelt) >= 0.85 * len(misspelt)
    assert not any(r["_toxic"] for r in found if r.doc_id is None or r.doc_id >= 9000)
    none = toxicity_scores(docs, labels.where("false")).collect()
    assert len(none) == len(found) and toxicity_scores(docs.where("false"), labels).count() == 0
