"""Conversations rebuilt from the quotes of invented mails."""

import random

from catalog_sync.llm.quotations import _last_writers, parsed_quotes, reply_ordered


def test_quote_levels():
    text = "Yes.\n\nOn Monday Kim wrote:\n> Shall we\n> go?\n>> Where\n>\n> Soon."
    assert parsed_quotes(text) == ("Yes.", [(0, "Yes."), (1, "Shall we go?"), (2, "Where"), (1, "Soon.")])
    assert parsed_quotes(None) == (None, [])
    assert parsed_quotes("") == ("", [])


def test_replies_follow_what_they_quote(spark):
    rows = [
        ("a", 1, "Shall we go\nthis week?", "x"),
        ("b", 2, "On Friday.\nA wrote:\n> Shall we go this\n> week?", "x"),
        ("c", 3, "Fine.\nB wrote:\n> on friday.\n>> Shall we go this week?", "x"),
        ("d", 4, "Too late.\n> Shall we go this week?", "x"),
        ("e", 5, "> nobody wrote this\nHm.", "x"),
        ("f", 6, None, "x"),
        ("f", 6, None, "x"),
        (None, 7, "> Fine.\nGood.", "x"),
    ]
    df = spark.createDataFrame(rows, "message_id string, sent int, text string, depth string")
    got = sorted((tuple(r) for r in reply_ordered(df).select("message_id", "reply_to", "conversation", "depth", "text").collect()), key=str)
    assert got == sorted(
        [
            ("a", None, "a", 0, "Shall we go\nthis week?"),
            ("b", "a", "a", 1, "On Friday."),
            ("c", "b", "a", 2, "Fine."),
            ("d", "a", "a", 1, "Too late."),
            ("e", None, "e", 0, "Hm."),
            ("f", None, "f", 0, None),
            ("f", None, "f", 0, None),
            (None, None, None, None, "Good."),
        ],
        key=str,
    )
    assert reply_ordered(df.where("sent > 9")).collect() == []


def test_repeated_short_messages_are_answered_too(spark):
    rows = [  # invented
        ("a1", 1, "Yes.", None),
        ("a2", 2, "Shall we go?\n> Yes.", "a1"),
        ("b1", 3, "Is it raining?", None),
        ("a3", 4, "Yes.\n> Shall we go?", "a2"),
        ("b2", 5, "Yes.\n> Is it raining?", "b1"),
        ("a4", 6, "Good.\n> Yes.\n>> Shall we go?", "a3"),
        ("b3", 7, "Pity.\n> Yes.", "b2"),
        ("c1", 8, "Hello.\n\nThe keys are here.", None),
        ("c2", 9, "Hello.\n\nWho has a car?", None),
        ("c3", 10, "Thanks.\n> Hello.\n>\n> The keys are here.", "c1"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "message_id string, sent int, text string")
    assert {r.message_id: r.reply_to for r in reply_ordered(df).collect()} == {i: to for i, _, _, to in rows}


def test_frequent_passages_span_parts(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(150), 0, rng.randrange(2), bytes([min(rng.randrange(9), 3)])) for i in range(600)]
    wanted = []
    for i, sent, _, level, passage in rows:
        before = [(s, j) for j, s, _, other, p in rows if other == 0 and p == passage and s < sent]
        if level and before:
            wanted.append((i, level, len(before), max(before)))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        got = _last_writers(spark.createDataFrame(rows, "id long, sent int, within int, level int, hash binary")).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted((r.id, r.level, r.writers, tuple(r.latest)) for r in got) == wanted
