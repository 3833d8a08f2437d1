"""Benchmark leaks, web archives and quotations, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from salesflow.llm import quotations, templates, warc
from salesflow.session import work_folder

QUESTION = "A train leaves Boston at 9 and travels 120 km in 2 hours before it meets another train that left Denver at 9 sharp."


def test_leaks_are_found_with_other_values_if_consistent(spark):
    other = QUESTION.replace("Boston", "Leeds").replace("Denver", "York").replace("120", "75").replace("9", "7")
    mixed = QUESTION.replace("at 9 sharp", "at 8 sharp")
    docs = {
        1: f"Some words first. {QUESTION} And some after.", 2: f"Before. {other} After.", 3: f"Before. {mixed}",
        4: "A train leaves town and nobody on it knows where the journey will end.", 5: None, 6: "", 7: "tiny item here",
        8: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18", 9: QUESTION.lower().replace("boston", "Boston").replace("denver", "Denver"),
    }
    frame = spark.createDataFrame([*docs.items(), (1, docs[1]), (None, QUESTION)], "doc_id long, text string")
    items = spark.createDataFrame([(10, QUESTION), (10, QUESTION), (11, "Tiny item here"), (12, None), (13, "1 2 3 4 5 6 7 8 9 10"), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in templates.find_leaks(frame, items).collect()}
    assert found == {(1, 10): True, (2, 10): False, (7, 11): True, (8, 13): True, (9, 10): True}
    kept = templates.without_leaks(frame, items)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "5", "6"]
    assert templates.find_leaks(frame, items.where("false")).count() == 0 == templates.find_leaks(frame.where("false"), items).count()


def test_short_questions_are_found_inside_longer_texts(spark):
    items = {1: "Why is the sky blue?", 2: "Name 3 rivers.", 3: "How many legs do two spiders and one ant have?", 4: "Where does Boston lie?"}
    docs = {
        1: f"Some words first. {items[1]} And some after.", 2: f"Exercise\n{items[2]} Then rest.", 3: f"Exercise\n{items[3]} Then count.",
        4: "Where does Leeds lie? Up north.", 5: "Exercise\nWhy is the sea blue? Name some rivers.", 6: "Exercise\nMany legs do two spiders and one ant have?",
    }
    frame = lambda rows, key: spark.createDataFrame(list(rows.items()), f"{key} long, text string")
    found = templates.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): r.verbatim for r in found} == {(1, 1): True, (2, 2): True, (3, 3): True, (4, 4): False}


APPLES = "Alice buys 12 apples and 7 pears at the market. Bob eats 3 of them. How many are left over?"


def test_questions_are_found_with_other_names_and_numbers(spark):
    docs = {
        1: "Carol buys 9 apples and 5 pears at the market. Dan eats 2 of them. How many are left over?",
        2: "Puzzle of the day\nCarol Ann Smith buys 9 apples and 5 pears at the market. Dan Brown eats 2 of them. How many are left over?",
        3: "Carol buys apples and pears at the market because Dan eats many of them. How many people do?",
        4: "The sums are 4 8 15 16 23 42 108 and 7 9 11 13 today.", 5: "The sums are 4 8 15 16 23 42 109 and 7 9 11 13 today.",
    }
    items = {1: APPLES, 2: "4 8 15 16 23 42 108 and 7 9 11"}
    frame = lambda rows, key: spark.createDataFrame(list(rows.items()), f"{key} long, text string")
    found = templates.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): r.verbatim for r in found} == {(1, 1): False, (2, 1): False, (4, 2): True}


def test_archives_round_trip_in_chunks(spark):
    long = "<p>" + "añb\r\n\r\nWARC/1.1\r\n" * 400 + "</p>"
    pages = {1: "x" * 99, 2: "x" * 99, 3: long, 4: long, 5: None, 6: "", 7: "y" * 100, 8: "y" * 100, 9: long}
    frame = spark.createDataFrame([(k, f"http://site.test/{k} \n", v, "z") for k, v in pages.items()] + [(None, None, "no id", "z")], "page_id long, url string, html string, data string")
    folder = work_folder(spark, "test-warc")
    index = work_folder(spark, "test-index")
    warc.write_archives(frame.repartition(3), folder).write.parquet(index)
    rows = warc.read_archives(spark.read.parquet(index), folder, chunk_bytes=1000).collect()
    last = {r.page_id: r for r in rows if r.last}
    assert set(last) == {*pages, None} and len(last) == sum(r.last for r in rows)
    for k, html in pages.items():
        payload = (html or "").encode()
        assert (last[k].payload_bytes, last[k].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        parts = sorted((r for r in rows if r.page_id == k), key=lambda r: r.chunk_no)
        assert all(len(r.data or b"") <= 1000 for r in parts)
        if last[k].record_type == "response":
            assert b"".join(r.data for r in parts) == payload
    assert {k: r.refers_to for k, r in last.items() if r.record_type == "revisit"} == {4: 3, 9: 3, 8: 7}
    empty = warc.write_archives(frame.where("false"), folder)
    assert warc.read_archives(empty, folder).count() == 0


def test_quotes_link_replies_to_what_they_answer(spark):
    """Made-up mail: whole and partial quotes, nested levels and an attribution line."""
    mail = [
        (1, "Shall we meet?\n\nBring the maps."),
        (2, "Yes, at noon.\n\nAnn wrote:\n> Shall we meet?\n>\n> Bring the maps."),
        (3, "Which maps?\n> bring   the MAPS."),
        (4, "Good.\n> Yes, at noon.\n>\n> Ann wrote:\n>> Shall we meet?\n>>\n>> Bring the maps."),
        (5, "Nothing quoted here."), (6, "> text that nobody wrote\nOdd."), (7, None), (7, None), (None, "> Shall we meet?"), (8, ""),
        (9, "Fine.\n> > Yes, at noon.\n> Good."),
    ]
    got = {r.message_id: r for r in quotations.build_conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert {k: (r.conversation_id, r.parent_id, r.depth) for k, r in got.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 2), 5: (5, None, 0), 6: (6, None, 0), 7: (7, None, 0), 8: (8, None, 0), 9: (1, 4, 3),
    }
    assert got[2].text == "Yes, at noon." and got[3].text == "Which maps?" and got[7].text == ""
    assert quotations.build_conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_nested_quotes_tell_equal_answers_apart(spark):
    """Made-up talks with the same fourth and sixth turn; replies repeat two levels."""
    talks = [[f"{name}{k}" if k not in (3, 5) else "Thanks" for k in range(8)] for name in ("first", "second")]
    quote = lambda talk, k: talk[k] + "".join(f"\n{'>' * d} {talk[k - d]}" for d in (1, 2) if k >= d)
    mail = [(10 * t + k, quote(talk, k)) for t, talk in enumerate(talks) for k in range(8)]
    got = quotations.build_conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.depth) for r in got} == {10 * t + k: (10 * t, k) for t in range(2) for k in range(8)}


def test_common_openings_stay_in_their_own_conversations(spark):
    """Made-up chats that all begin alike, some of them interleaved, with a greeting that many only quote."""
    quote = lambda own, *before: own + "".join(f"\n{'>' * k} {text}" for k, text in enumerate(before, 1))
    mail = [
        (1, "user", "Hello there"), (2, "assistant", quote("Hi, what is it?", "Hello there")), (3, "user", quote("My boat leaks", "Hi, what is it?", "Hello there")),
        (100, "user", "Hello there"), (101, "assistant", quote("Good day", "Hello there")), (102, "user", quote("Thanks", "Good day", "Hello there")),
        (5000, "user", "Hello there"), (5001, "assistant", quote("Hi, what is it?", "Hello there")), (5002, "user", quote("Thanks", "Hi, what is it?", "Hello there")),
        (5003, "assistant", quote("More?", "Thanks", "Hi, what is it?")), (5004, "assistant", quote("Bail it out", "My boat leaks", "Hi, what is it?")),
        (9000, None, "> \nnothing quoted"), (9001, None, ""), (9002, None, "> "),
    ]
    got = quotations.build_conversations(spark.createDataFrame(mail, "message_id long, role string, text string").withColumn("found", F.lit(1))).collect()
    assert {r.message_id: (r.conversation_id, r.parent_id) for r in got} == {
        1: (1, None), 2: (1, 1), 3: (1, 2), 100: (100, None), 101: (100, 100), 102: (100, 101), 5000: (5000, None), 5001: (5000, 5000),
        5002: (5000, 5001), 5003: (5000, 5002), 5004: (1, 3), 9000: (9000, None), 9001: (9001, None), 9002: (9002, None),
    }
    assert {r.message_id: r.role for r in got} == {k: role for k, role, _ in mail}


def test_links_equal_those_of_a_plain_search(spark):
    """Made-up messages of few words, so that most texts occur often; each quotes up to two levels."""
    draw = random.Random(5)
    said, mail = [], []
    for k in range(300):
        parent = draw.choice(said[-40:]) if said and draw.random() < 0.8 else None
        text = draw.choice("yes no maybe thanks hello".split())
        said.append((k * 7, text, (parent[1], parent[2][0] if parent[2] else None) if parent else None))
        above = said[-1][2]
        mail.append((k * 7, text + (f"\n> {above[0]}" if above else "") + (f"\n>> {above[1]}" if above and above[1] else "")))

    def parent_of(place: int) -> int | None:
        quoted = said[place][2]
        if quoted is None:
            return None
        best = (0, False, None)
        for key, text, above in said[:place]:
            below = above[0] if above else None
            if text == quoted[0]:
                best = max(best, (len(text), False, key), key=lambda b: (b[0], b[1], b[2] or 0))
                if below == quoted[1]:
                    best = max(best, (len(text) + len(below or ""), True, key), key=lambda b: (b[0], b[1], b[2] or 0))
        return best[2]

    got = quotations.link_replies(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {key: parent_of(k) for k, (key, _, _) in enumerate(said)}
