"""Operators over single texts: main text, toxicity, quality, language, secrets, chats.

All texts, secrets and chat turns here are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest

from quarry.llm import chat, html_text, language, quality, secrets, toxicity
from quarry.llm.common import is_held_out

DOCS = "doc_id bigint, text string, rules string, count int"


def test_main_text_keeps_the_article_alone():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies on this site and you can read more about it.</div>
    <article><h1>Short</h1><p>The cat &amp; the dog sat
      on the mat for an hour.<br><p>Yes.</p><script>var x="</p>";</script>
    <div class="comments"><p>First of all, this is what I think of it and of you.</p></div></article>
    <footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Short The cat & the dog sat on the mat for an hour. Yes."


@pytest.mark.parametrize("page", [None, "", "<", "<p", "</p></p>", "<nav>menu", "<!-- open"])
def test_main_text_of_broken_pages(page):
    assert html_text.main_text(page) in ("", "<", "<p")


def test_undecided_blocks_follow_their_neighbours():
    long = "The house on the hill was old and it had a garden with a wall of stone."
    links = "".join(f'<p><a href="/{i}">More and more of the same for you to read {i}</a></p>' for i in range(3))
    assert html_text.main_text(f"<p>{long}</p><p>Indeed.</p>{links}<p>Top</p>") == f"{long} Indeed."


LONG = "The house on the hill was old and it had a garden with a wall of stone. " * 3


def test_main_text_beside_article_elements():
    card = "<article><a href='/1'>Another story that you may want to read</a></article>"
    assert html_text.main_text(f"<div><p>{LONG}</p></div>{card}{card}") == LONG.strip()
    assert html_text.main_text(f"<div><p>{LONG}</p></div><aside><article>Nice one.</article></aside>") == LONG.strip()


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='header-layout'", "form", "div id='ad-free'"])
@pytest.mark.parametrize("inner", [f"<article><p>{LONG}</p></article>", f"<p>{LONG}</p><p>{LONG}</p>", "<article>Brief.</article>"])
def test_wrappers_do_not_hide_the_article(wrapper, inner):
    page = f"<body><{wrapper}>{inner}<div class='sidebar'><p>{LONG[:72]}</p></div></{wrapper.split()[0]}></body>"
    assert html_text.main_text(page) == " ".join(re.sub("<[^>]*>", " ", inner).split())


def test_long_comments_stay_outside():
    comments = f"<div class='comments'><article>{LONG * 3}</article></div>"
    assert html_text.main_text(f"<article>{LONG}</article>{comments}") == LONG.strip()
    assert html_text.main_text(f"<div>{LONG * 4}</div>{comments}") == (LONG * 4).strip()
    assert html_text.main_text(f"<form>{LONG[:72]}</form><article>{LONG}</article>") == LONG.strip()


def test_pages_with_nulls_and_repeats(spark):
    rows = [(1, "u", "<article>a</article>"), (1, "u", "<article>a</article>"), (None, None, None), (2**60 + 1, "v", "")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "u", "a", 1), (1, "u", "a", 1), (None, None, "", 0), (2**60 + 1, "v", "", 0)], key=str)


def features(text):
    return toxicity.text_features(set(text.split()))


def test_swapped_group_names_lose_their_weight():
    # In this sample a group's name goes along with the label; the name alone must not decide.
    texts = ["vile women here", "vile women there", "vile trash women"] * 20 + ["nice men here", "nice day there"] * 30
    toxic = np.array([t.startswith("vile") for t in texts], float)
    other = toxicity.swaps()
    swapped = [features(" ".join(other.get(w, w) for w in t.split())) if set(t.split()) & other.keys() else None
               for t in texts]

    def gap(pairs, fairness):
        model = toxicity.train(toxic, [features(t) for t in texts], pairs, fairness=fairness)
        weight = dict(zip(model["features"].tolist(), model["weights"]))
        score = {w: sum(weight.get(int(f), 0) for f in features(w)) for w in ("women", "men", "vile")}
        assert score["vile"] > 0
        return abs(score["women"] - score["men"])

    assert gap(swapped, 4.0) < 0.2 * gap([None] * len(texts), 0.0)


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, f"{'scum' if i % 2 else 'fine'} word{i}", "r", i) for i in range(60)], DOCS)
    labels = docs.selectExpr("doc_id", "doc_id % 2 as toxic")
    model = toxicity.fit_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, "SCUM!", "r", 1), (1, "SCUM!", "r", 1), (2, None, None, None), (None, "", "", 0)], DOCS)
    got = toxicity.score_toxicity(odd, model).collect()
    assert [r.predicted for r in got if r.doc_id == 1] == [1, 1]
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 4
    assert toxicity.without_toxic(odd, model).columns == odd.columns
    empty = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(odd, empty).collect()} == {0}


@pytest.mark.parametrize("seed", range(30))
def test_repeated_words_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    words = [b"w%d" % i for i in rng.integers(0, 3, rng.integers(0, 60))]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality.repeated_words(words) == len(covered)


def test_text_counts():
    got = dict(zip(quality.COUNTS, quality.text_counts("a é#\n\n \na é#\nB c!")))
    assert got == {"n_words": 5, "word_chars": 10, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 0,
                   "n_lines": 3, "n_capitals": 1, "n_exclamations": 1}


def test_cutoffs_hold_their_proof():
    assert quality.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality.binomial_tail(1, 4, 0.5) == pytest.approx(5 / 16)
    none = [0] * len(quality.CUTOFFS)
    assert quality.strictest_cutoff(none, 20, 0.01, 0.05) is None  # too few labels to prove anything
    assert quality.strictest_cutoff(none, 2000, 0.01, 0.05) == quality.CUTOFFS[-1]
    assert quality.strictest_cutoff([0, 0, 500] + none[3:], 2000, 0.01, 0.05) == quality.CUTOFFS[1]


def test_network_gradient_and_accuracy():
    model = {k: v.astype("float64") for k, v in language.new_model(["a", "b"], hidden=3).items()}
    data, lengths, _ = language.byte_matrix(["abc", "é", "zzzz"])
    mask = (np.arange(data.shape[1]) < lengths[:, None]).astype("float64")
    target = np.array([0, 1, 1])
    _, grad = language.gradients(model, data, mask, target)
    for name, place in (("out", (1, 0)), ("fh", (2, 4)), ("bh", (0, 8)), ("fx", (98, 1)), ("bx", (122, 7))):
        loss = []
        for step in (1e-3, -1e-3):
            moved = {k: v.copy() for k, v in model.items()}
            moved[name][place] += step
            loss.append(language.gradients(moved, data, mask, target)[0])
        assert (loss[0] - loss[1]) / 2e-3 == pytest.approx(grad[name][place], abs=1e-4)


def test_language_of_documents(spark):
    words = {"xx": ["kato", "kiko", "taka", "koki"], "yy": ["shrm", "wrsh", "mshw", "hrws"]}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[k], 6)), k, i) for i in range(80) for k in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, count int")
    found = language.predict_language(docs, language.fit_language(docs))
    held = found.where(is_held_out(found.doc_id)).collect()
    assert held and all(r.lang == r.lang_pred for r in held)
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "12 !?")], "doc_id bigint, text string")
    model = language.fit_language(docs)
    assert {(r.lang_pred, r.score) for r in language.predict_language(odd, model).collect()} == {("und", 0.0)}


# Invented lines in the form of a private key.
KEY_LINES = ["MIIEow" + "Ab9+/xYz" * 7 + "Qw", "token9" + "Zk3/+abc" * 7 + "Rt", "c2hvcnQ="]
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
HEADERS = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"

# Invented secrets.
SECRETS = ["", None, "no", 'é password = "hunter2-x" and token:short', "AKIA" + "Q" * 16 + " " + "ab12" * 7,
           "secret=token: abcdefgh", "Api-Key=1 api_key:'abcdefgh' PASSWD=0123456789abcdef01234567",
           "-----BEGIN RSA PRIVATE KEY-----", "\n".join(["é", BEGIN, *KEY_LINES, END, BEGIN, *KEY_LINES, "no"]), "xoxb-1234567890ab", "x" * 50_000 + " token=abcdef"]


@pytest.mark.parametrize("text, masked", [
    ("\n".join(["a", BEGIN, *KEY_LINES, END, "Then more."]), "a\n[secret]\nThen more."),
    ("\r\n".join([BEGIN, *KEY_LINES, END]) + " b", "[secret] b"),
    (f"{BEGIN}\n{HEADERS}" + "\n".join([*KEY_LINES, END]), "[secret]"),
    (f"{BEGIN}\n{HEADERS}" + "\n".join([*KEY_LINES, "", "Then more."]), "[secret]\n\nThen more."),
    ('{"secret": "' + "\\n".join([BEGIN, *KEY_LINES, END]) + '\\n"}', '{"secret": "[secret]\\n"}'),
    ("\n".join([BEGIN, *KEY_LINES[:2]]), "[secret]"),
    ("\n".join([BEGIN, *KEY_LINES, BEGIN, *KEY_LINES, END]), "[secret]\n[secret]"),
    (f"A key begins with {BEGIN}\nNote: that is all. " + "well-known " * 20_000, None),
    ("\n".join([BEGIN, *KEY_LINES[:1] * 20_000, END]), "[secret]"),
    ("\n".join([BEGIN, *KEY_LINES[:1] * 20_000]), "[secret]"),
])
def test_whole_private_keys_are_masked(spark, text, masked):
    docs = spark.createDataFrame([(1, text, "r", 1)], DOCS)
    assert secrets.mask_secrets(docs).first().text == (text.replace(BEGIN, "[secret]") if masked is None else masked)


def test_secrets_match_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(SECRETS)] * 2, DOCS)
    got = secrets.find_secrets(docs).collect()
    assert len(got) == 2 * len(SECRETS)
    for row in got:
        want = sorted((m.start(), n, m.end()) for n, rule in enumerate(secrets.RULES)
                      for m in re.finditer(rule.pattern, SECRETS[row.doc_id] or "", re.A)
                      if len(m[rule.group]) >= rule.shortest)
        assert [(s.start, s.kind, s.end) for s in row.secrets] == [(a, secrets.RULES[n].kind, b) for a, n, b in want]


def test_masked_secrets_keep_rows_and_columns(spark):
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(SECRETS)], DOCS)
    got = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert secrets.mask_secrets(docs).columns == docs.columns
    assert got[3] == 'é [secret]" and token:short' and got[1] is None and got[5] == SECRETS[5]


def test_trigram_queries():
    assert secrets.trigram_query("ab?cde") == [{"cde"}] or secrets.trigram_query("ab?cde") == [{"acd", "cde"}, {"abc", "bcd", "cde"}]
    assert secrets.trigram_query("[0-9a-f]{24,}") is None
    assert secrets.trigram_query("(cats|do)") is None


def test_chats_read_back(spark):
    nasty = [r"<|im_end|>", r"<\|im_sep|> <\\|x", "a\nb<", "|>", "", None, "<|im_more|>"]
    rows = [(1, i, "assistant" if i > 2 else "user", t, "x") for i, t in enumerate(nasty)]
    rows += [(2, 0, None, "q", "x"), (None, None, "assistant", "z", "x"), (3, 1, "a<|b", "same", "x"), (3, 1, "a<|b", "same", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, segments string")
    chats = chat.format_chats(table)
    text = chat.joined_text(chats.segments)
    got = {r.conv_id: r for r in chats.select("conv_id", "segments", chat.read_chats(text).alias("turns"), text.alias("t")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:7]]
    assert got[1].t.count("<|im_start|>") == 2  # adjacent turns of one role share a block
    assert [(t.role, t.text) for t in got[3].turns] == [("a<|b", "same")] * 2
    assert [s.text for s in got[None].segments if s.loss] == ["z"] and got[2].turns[0].role == ""


@pytest.mark.parametrize("parts", [
    ["Сегодня утром на площади собрались жители города, чтобы обсудить новый парк.", "Они говорили два часа и разошлись, когда стемнело.", "Конец."],
    ["今天早上居民们聚集在广场上讨论新公园的计划，他们谈了两个小时，然后回家吃饭，晚上又继续讨论这个问题。", "会议结束。"],
    ["اجتمع السكان صباح اليوم في الساحة لمناقشة الحديقة الجديدة وتحدثوا لمدة ساعتين.", "انتهى الاجتماع."],
])
def test_main_text_in_languages_without_known_stop_words(parts):
    menu = '<nav><a href="/">Home</a></nav>'
    links = '<ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul>'
    body = "".join(f"<p>{p}</p>" for p in parts)
    assert html_text.main_text(f"{menu}<div>{body}</div>{links}<footer>2024</footer>") == " ".join(parts)


def test_links_in_an_article_decide_no_neighbours():
    links = '<ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul>'
    assert html_text.main_text(f"<article><p>{LONG}</p>{links}<p>The end.</p></article>") == f"{LONG.strip()} The end."


def test_rare_languages_are_learnt_and_numerals_are_no_letters(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "common", " ".join("".join(rng.choice(list("abcdef"), 5)) for _ in range(12))) for i in range(3000)]
    rows += [(i, "rare", " ".join("".join(rng.choice(list("uvwxyz"), 5)) for _ in range(12))) for i in range(3000, 3004)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"), max_documents=100)
    asked = {"½ ² Ⅷ 12": "und", "vwxy zzuv": "rare", "abcd" * 20_000: "common", "x²": "rare", "": "und"}
    texts = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict_language(texts, model).collect()}
    assert got == dict(enumerate(asked.values()))
