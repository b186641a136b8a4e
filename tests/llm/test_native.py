"""Secrets, quality measures and chat formatting against brute force and worked cases."""

import hashlib
import json
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, texts
from tipline.llm import quality, secret_scan, tool_calls

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_secrets(text):
    """``(start, kind number, end)`` of the pattern matches."""
    keys = re.sub(r"[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", "password|passwd|secret|token|api_?key")
    assign = ASSIGN.replace("password|passwd|secret|token|api_?key", keys)
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets(spark):
    rng = random.Random(6)
    # Made-up credentials.
    parts = ["secret=token:abcdefgh", "Api_Key = 'Zx9-_=='", "password: ab", "token=api", "TOKEN=\"q1w2e3r4\"",
             "AKIA" + "Q7" * 8, "AKIAQ7", "AKIAKIA" + "B" * 15, "deadbeef" * 3, "0a" * 11, "é", "\U0001f600", "apikey",
             "passwd=passwd=x", "\n", " ", "secret", "=", "ab12" * 20]
    rows = texts() + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    got = {r.doc_id: r for r in secret_scan.report_secrets(documents(spark, rows, "base")).collect()}
    for k, text in enumerate(rows):
        found = brute_secrets(text or "")
        digest = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in found)
        assert got[k].base_sha256 == hashlib.sha256(digest.encode()).hexdigest(), text
        assert [got[k].n_assign, got[k].n_access, got[k].n_hex] == [sum(x[1] == n for x in found) for n in range(3)]
        assert set(filter(None, digest.split(","))) <= set(got[k].spans.split(","))


def entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def test_random_strings(spark):
    rng = random.Random(7)
    # Made-up keys, one after a long dull start.
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(40)]
    keys += ["z1" * 30 + keys[0], "".join(rng.choices("0123456789ABCDEF", k=30))]
    allowed = ["thequickbrownfoxjumpsoverlazydogs", "/usr/share/lib/python/site/pack",
               "123e4567-e89b-12d3-a456-426614174000", keys[1][:20] + "EXAMPLE" + keys[2][:20]]
    docs = documents(spark, [f"see {k} there" for k in keys + allowed])
    found = {r.doc_id: r.random for r in secret_scan.find_secrets(docs).where("doc_id IS NOT NULL").collect()}
    for k, key in enumerate(keys):
        limit = next(bits for _, p, bits in secret_scan.CLASSES if re.search(p, key))
        known = any(re.search(p, key) for p in secret_scan.ALLOWED)
        ends = [] if known else [e for e in range(24, len(key) + 1) if entropy(key[e - 24:e]) >= limit - 1e-9]
        want = [(4 + ends[0] - 24, 4 + ends[-1], key[ends[0] - 24:ends[-1]])] if ends else []
        assert [(s.start, s.end, s.value) for s in found[k]] == want
    assert all(not found[len(keys) + k] for k in range(len(allowed)))
    assert sum(bool(found[k]) for k in range(40)) >= 36


def test_random_strings_after_words(spark):
    rng = random.Random(8)
    # Made-up keys with a prefix, at the end of a path, and beside a placeholder.
    letters = string.ascii_letters + string.digits
    starts = [("ghp_", letters, 36), ("sk_live_", letters, 24), ("/reset/password/", letters, 40),
              ("/reset/password/", "0123456789ABCDEF", 40), ("/example/reset/", letters, 40), ("abcdefgh-", letters, 40)]
    keys = [(start, "".join(rng.choices(chars, k=n))) for start, chars, n in starts for _ in range(10)]
    allowed = ["/usr/share/lib/python/site/pack12", "the_quick_brown_fox_jumps_over_2024",
               "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", letters + "+/"]
    docs = documents(spark, [f"see {start}{key} there" for start, key in keys] + [f"see {a} there" for a in allowed])
    found = {r.doc_id: r.random for r in secret_scan.find_secrets(docs).where("doc_id IS NOT NULL").collect()}
    for k in range(0, len(keys), 10):
        assert sum(any(key[4:20] in s.value for s in found[k + i]) for i, (_, key) in enumerate(keys[k:k + 10])) >= 8
    assert all(not found[len(keys) + k] for k in range(len(allowed)))


def test_random_strings_beside_pattern_matches(spark):
    rng = random.Random(9)
    # Made-up keys joined to a hexadecimal string or an access key.
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(20)]
    known = ["deadbeef" * 4, "AKIA" + "Q7" * 8]
    rows = [f"see {known[k % 2]}/{key} there" if k % 4 < 2 else f"see {key}/{known[k % 2]}/{key[::-1]} there"
            for k, key in enumerate(keys)]
    found = secret_scan.find_secrets(documents(spark, rows)).where("doc_id IS NOT NULL").collect()
    for r in found:
        assert [s.value for s in r.base] == [known[r.doc_id % 2]]
        assert all(s.end <= r.base[0].start or s.start >= r.base[0].end for s in r.random)
        assert all(rows[r.doc_id][s.start:s.end] == s.value for s in r.random)
    assert sum(any(keys[r.doc_id][8:32] in s.value for s in r.random) for r in found) >= 18
    assert sum(len(r.random) == 2 for r in found if r.doc_id % 4 > 1) >= 8


def test_long_path_is_no_secret(spark):
    docs = documents(spark, ["ab/" * 100_000])
    assert secret_scan.find_secrets(docs).where("size(base) + size(random) > 0").isEmpty()


def test_many_secrets_in_one_text(spark):
    # Made-up keys: more than are handled together, long ones beside pattern matches.
    rng = random.Random(10)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(5_000)]
    text = " ".join(f"{'deadbeef' * 3}/{key} token={k:06}" for k, key in enumerate(keys))
    found = secret_scan.find_secrets(documents(spark, [text])).where("doc_id = 0").first()
    assert [(s.start, s.kind, s.end) for s in found.base] == brute_secrets(text)
    assert all(text[s.start:s.end] == s.value for s in found.random)
    assert len({s.start // 78 for s in found.random}) >= 4_500


def test_quality_measures(spark):
    rng = random.Random(2)
    rows = texts() + [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)]
    rows += ["##$ a|b <c>\n##$ a|b <c>\n \n \nx"]
    got = {r.doc_id: r for r in quality.judge_texts(documents(spark, rows, "n_words")).collect()}
    for k, text in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


TOOLS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "sum": {"of": ("array", True)}}
CALLS = "array<struct<id:string,name:string,arguments:string,after:string>>"


def test_chats(spark):
    # Made-up chats: results out of order, a chain of calls, a circle, and faulty arguments.
    rows = [
        (1, 0, "user", "How much?", None, None),
        (1, 1, "assistant", None, [("b", "sum", '{"of": [1, 2]}', "a"), ("a", "search", '{"query": "x", "limit": 3}', None)],
         None),
        (1, 2, "tool", "3", None, "b"),
        (1, 3, "tool", "found", None, "a"),
        (1, 4, "assistant", "Three.", None, None),
        (2, 0, "tool", "early", None, "c"),
        (2, 1, "assistant", "", [("c", "search", '{"limit": "3", "more": 1}', "gone"), ("c", "sum", "[1]", None),
                                 (None, "walk", "{}", None)], None),
        (2, 2, "tool", "lost", None, "zz"),
        (3, 0, "assistant", None, [("d", "sum", '{"of": []}', "e"), ("e", "sum", '{"of": []}', "d")], None),
        (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, text string, "
                                           f"tool_calls {CALLS}, tool_call_id string").withColumn("place", F.lit("x"))
    got = tool_calls.format_chats(messages, TOOLS).collect()
    assert len(got) == len(rows)
    first = sorted((r for r in got if r.conv_id == 1), key=lambda r: (r.place, r.step, r.turn))
    assert [r.turn for r in first] == [0, 1, 3, 2, 4] and not any(r.problems for r in first)
    assert first[1].line == ('{"role":"assistant","tool_calls":[{"arguments":{"limit":3,"query":"x"},"id":"a",'
                             '"name":"search"},{"arguments":{"of":[1,2]},"id":"b","name":"sum"}]}')
    second = {r.turn: r for r in got if r.conv_id == 2}
    assert second[0].place == 1 and second[2].problems == ["result without a call"]
    assert set(second[1].problems) == {"unknown argument more", "query is missing", "limit is no integer",
                                       "arguments are no JSON object", "unknown tool", "repeated call c"}
    assert {"circular call d", "circular call e"} <= {p for r in got if r.conv_id == 3 for p in r.problems}
    assert all(list(json.loads(r.line)) == sorted(json.loads(r.line)) for r in got)
    assert tool_calls.format_chats(messages.where("false"), TOOLS).count() == 0


def test_calls_follow_what_they_build_on(spark):
    # Made-up chat: calls listed before those they build on, also in a later turn, and one without an identifier.
    asked = {1: [("d", "c"), ("b", "a"), (None, "d"), ("a", None), ("c", "b"), ("x", "y")], 4: [("y", "z"), ("z", None)]}
    rows = [(1, turn, "assistant", None, [(i, "sum", '{"of": []}', after) for i, after in calls], None)
            for turn, calls in asked.items()]
    rows += [(1, turn, "tool", None, None, i) for turn, i in [(2, "x"), (3, "b"), (5, "y"), (6, "z"), (7, "a")]]
    messages = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, text string, "
                                           f"tool_calls {CALLS}, tool_call_id string")
    got = sorted(tool_calls.format_chats(messages, TOOLS).collect(), key=lambda r: (r.place, r.step, r.turn))
    lines = [json.loads(r.line) for r in got]
    assert [x.get("tool_call_id") for x in lines] == [None, "a", "b", None, "z", "y", "x"]
    assert [[c.get("id") for c in x["tool_calls"]] for x in lines if "tool_calls" in x] == [
        ["a", "b", "c", "x", "d", None], ["z", "y"]]


def test_malformed_arguments_are_kept(spark):
    # Made-up calls whose arguments were cut off, never were JSON, are empty or missing.
    given = ['{"query": "riv\u00e9r \\"a', "limit=3\n", "", None]
    rows = [(1, k, "assistant", None, [(str(k), "search", a, None)], None) for k, a in enumerate(given)]
    messages = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, text string, "
                                           f"tool_calls {CALLS}, tool_call_id string")
    for r in tool_calls.format_chats(messages, TOOLS).collect():
        assert json.loads(r.line)["tool_calls"][0].get("arguments") == given[r.turn]
        assert "arguments are no JSON object" in r.problems


def test_long_chain_of_calls(spark):
    calls = spark.range(100).selectExpr("1L AS conv_id", "string(id) AS id",
                                        "CASE WHEN id > 0 THEN string(id - 1) END AS after")
    assert {(r.id, r.level) for r in tool_calls.call_levels(calls).collect()} == {(str(k), k) for k in range(100)}


def test_call_levels_against_a_walk(spark):
    rng = random.Random(11)
    after = {(c, k): rng.choice([None, 99, *range(12)]) for c in range(60) for k in range(12)}

    def level(conv, call):  # steps to a call that builds on none; circles have no end
        for n in range(13):
            if (conv, after[conv, call]) not in after:
                return n
            call = after[conv, call]

    calls = spark.createDataFrame([(c, str(k), a if a is None else str(a)) for (c, k), a in after.items()],
                                  "conv_id bigint, id string, after string")
    got = {(r.conv_id, int(r.id)): r.level for r in tool_calls.call_levels(calls).collect()}
    assert got == {key: level(*key) for key in after}


@pytest.mark.parametrize("judge, condition", [(quality.judge_texts, "kept"), (secret_scan.report_secrets, "n_hex > 0")])
def test_a_filter_adds_little_to_the_plan(spark, judge, condition):
    found = judge(documents(spark, texts()))
    size = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString())
    assert size(found.where(condition)) < size(found) * 1.5
    assert found.where(condition).count() == sum(r[0] for r in found.selectExpr(f"int({condition})").collect())
