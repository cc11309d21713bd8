"""Texts made to mislead or to slow down the text operators; credentials here are made up for the tests."""

import random
import re
import string
import time
from collections import Counter

import pytest

from eventlens.llm import html, secrets, toxicity

ALLOW = re.compile("|".join(f"(?:{x})" for x in secrets.ALLOW))


def test_ids_made_from_headings_are_kept_and_comments_go():
    story = "<p>A paragraph with more than enough words, to be counted, stands here.</p>"
    page = (f"<body><article><h1>Title</h1>{story}<h2 id='search'>Search</h2>{story}<h2 id=side-effects>Side effects</h2>"
            f"<section id='related-work'><h2>Related work</h2>{story}</section><div id='comments'><p>First!</p></div>"
            f"<div class='newsletter'><p>Sign up, now.</p></div></article><div id='sidebar'>{story}</div></body>")
    kept = [line for line in html.main_text(page).split("\n") if not line.startswith("A paragraph")]
    assert kept == ["Title", "Search", "Side effects", "Related work"] and html.main_text(page).count("A paragraph") == 3


def test_an_apostrophe_in_an_unquoted_attribute_ends_with_its_tag():
    assert html.main_text("<p title=it's>One, two.</p><p class='a'>Three > two.</p><p>It's four.</p>") == "One, two.\nThree > two.\nIt's four."


def test_random_strings_beside_known_secrets_are_found_whole():
    rng = random.Random(2)
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(39))
    for text in (f"AKIA{'Q7' * 8}/{key}", f"{key}+AKIA{'Q7' * 8}", f"{key}/{'0a1b2c3d' * 4}/{key[::-1]}", f"AKIA{'Q7' * 8}/{key[:12]}"):
        spans = secrets.scan(f"x {text} y", ALLOW)
        left = "".join(c for i, c in enumerate(f"x {text} y") if not any(a <= i < b for a, _, b in spans))
        assert left.strip("xy /+") == ""
    path = f"/commit/{'0a1b2c3d' * 5}/read-me-first"
    assert [k for _, k, _ in secrets.scan(path, ALLOW)] == [2]


def test_known_secrets_equal_a_plain_search():
    rng = random.Random(4)
    parts = ["token", "Secret", "api_key", "apikey", ":", "=", " ", '"', "'", "AKIA", "Q7" * 6, "0a1b" * 5, "f", "hunter42", ".", "é"]
    patterns = (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", "AKIA[A-Z0-9]+", "[0-9a-f]+")
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        plain = [(m.start(), k, m.end()) for k, (pattern, least) in enumerate(zip(patterns, (6, 20, 24)))
                 for m in re.finditer(pattern, text, re.A) if len(m[2] if k == 0 else m[0]) >= least]
        assert [x for x in secrets.scan(text, ALLOW) if x[1] < 3] == sorted(plain)


def test_disguised_words_fold_to_plain_ones():
    for word in ("clown", "ＣＬＯＷＮ", "𝐜𝐥𝐨𝐰𝐧", "clówn", "c\u200blo\u00adwn", "СLОWN", "ϲ1οωη".replace("ϲ", "c"), "cl0wn", "cℓown"):
        assert toxicity.fold(word) == toxicity.fold("clown"), word
    assert toxicity.fold("a-b\tc") == " a b c "


def test_scores_equal_a_plain_search_for_the_longest_entries():
    rng = random.Random(6)
    lexicon = toxicity.Lexicon({"ab": 1.0, "abc": 2.0, "ca": 4.0}, ("abc ca", "ca b"), 0.0, 1.0)
    matcher = toxicity.Matcher(lexicon)
    for _ in range(2000):
        words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(9))]
        text, total = f" {' '.join(words)} ", 0.0
        spared = [range(m.start(), m.start() + len(e) + 1) for e in (" abc ca ", " ca b ") for m in re.finditer(f"(?={e})", text)]
        for m in re.finditer("(?= )", text):
            begun = [s for s in lexicon.weights if text.startswith(f" {s}", m.start())]
            if begun and not any(m.start() in r for r in spared):
                total += lexicon.weights[max(begun, key=len)]
        assert matcher.density(" ".join(words)) == pytest.approx(total / toxicity.math.log(8 + text.count(" ")))


def test_long_texts_take_time_in_proportion():
    matcher = toxicity.Matcher(toxicity.Lexicon({"trash": 1.0}))
    key = lambda i: f"{i * 2654435761 % 2**128:032x} q9fK2mQ7xV4bT8nR3wZ6yL1pD "
    jobs = {
        "open elements": lambda n: html.main_text("<div><p>Some words, here." * n),
        "stray ends": lambda n: html.main_text("<div>" * n + "</section>text" * n),
        "exceptions": lambda n: matcher.density("trash can trash " * n),
        "secrets": lambda n: secrets.scan("".join(map(key, range(n))), ALLOW),
    }
    for name, job in jobs.items():
        times = Counter()
        for n in (4000, 32000):
            start = time.process_time()
            job(n)
            times[n] = time.process_time() - start
        assert times[32000] < 24 * max(times[4000], 0.01), name  # eight times as long, not 64 times
