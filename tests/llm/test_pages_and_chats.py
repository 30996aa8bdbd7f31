"""URL rules against a plain search, and chat turns read back from their training text."""

from __future__ import annotations

import random

from ledgerline.llm.chat import format_conversations, learned_text, parse_turns
from ledgerline.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.org", "/fr/x", "block")]


def judge_by_hand(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_rules(spark):
    rng = random.Random(2)
    urls = [None, "", "no scheme.net/", "http://", "http://net", "http://NET/", "x://a.net?b=/en/", "x://example.net/en", "x://badexample.net/en/a", "x://a.org/fr/xy/", "x://b\nc.net/\n"]
    urls += ["".join(["https://", rng.choice(["", "www.", "a."]), rng.choice(["example.net", "Example.com", "a.org", "org"]), rng.choice(["", "/", "/en/", "/de/q", "/fr/", "/fr/x/y"]), rng.choice(["", "?a=://net/", "#/en/"])]) for _ in range(200)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: judge_by_hand(u) for i, u in enumerate(urls)}
    assert len(found) == len(urls)


def test_turns_are_read_back(spark):
    # Made-up turns, most of them built to look like parts of the template.
    parts = ["</s>", "<s>[user] ", "] ", "[", "\\", "<\\", "hello", "\n", "", "<", "/s>", "é"]
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "assistant", "a] b</s>"]), "".join(rng.choices(parts, k=rng.randrange(6)))) for c in range(60) for t in range(4)]
    turns += [(99, 0, "user", None), (99, 1, None, "x"), (None, 0, "assistant", "y")]
    found = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = found.select("conv_id", parse_turns(found["formatted"]).alias("turns"), learned_text(found["formatted"], found["loss_spans"]).alias("learned")).collect()
    assert len(rows) == 62
    for row in rows:
        source = [(role or "", text or "") for c, _, role, text in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == source
        assert row.learned == "".join(text for role, text in source if role == "assistant")
