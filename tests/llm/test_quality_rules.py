"""Page furniture and prose that mentions it."""

from __future__ import annotations

from framevault.llm.quality_rules import apply_quality_rules


def test_prose_keeps_its_phrases(spark):
    prose = (
        "The new design in the hall helped the news spread more quickly, and guests who wanted to sign in at the desk could do so before "
        "dinner, while the others sat down by the fire, told each other stories of the road and waited for the rain to end."
    )
    furniture = ["Sign in", "Read more", "© Some Company. All rights reserved.", "Privacy policy, terms of use, cookie policy, sign in, sign up, read more, share this, click here"]
    docs = spark.createDataFrame([(1, prose), (2, "\n".join([furniture[0], prose, *furniture[1:]])), (3, "A design in blue\nThey spread more")], "doc_id long, text string")
    one, two, three = apply_quality_rules(docs).orderBy("doc_id").collect()
    assert (one.kept, one.cleaned, two.kept, two.cleaned) == (True, prose, True, prose)
    assert three.cleaned == "A design in blue\nThey spread more"


def test_marks_and_uncased_scripts_are_no_noise(spark):
    good = ["这项研究由 AI 实验室完成，结果已经发表在期刊上。", "## Heading", "* Buy milk", "R&D costs rose.", "> So it was said.", "NASA", "Q&A with AT&T"]
    bad = ["BUY NOW AND SAVE A LOT OF MONEY", "$$$ *** $$$", "Home | News | Sport | Contact"]
    docs = spark.createDataFrame([(1, "\n".join([*good, *bad]))], "doc_id long, text string")
    assert apply_quality_rules(docs).first().cleaned.split("\n") == good


def test_phrases_of_another_language(spark):
    docs = spark.createDataFrame([(1, "Mehr lesen\nSign in\nDer Rest bleibt.")], "doc_id long, text string")
    assert apply_quality_rules(docs, phrases=["mehr lesen"]).first().cleaned == "Sign in\nDer Rest bleibt."
    assert apply_quality_rules(docs, phrases=[]).first().cleaned == "Mehr lesen\nSign in\nDer Rest bleibt."
