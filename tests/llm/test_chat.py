"""Chat logs folded into messages, and their rendering read back. All chats are made up for the tests."""

import hashlib

from salestally.llm import chat

EVENTS = "conv_id long, seq long, kind string, message string, role string, text string"


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, "message", "q", "user", "Helo"), (1, 2, "edit", "q", None, "Hello"), (1, 3, "message", "a", "assistant", ""),
        (1, 4, "delta", "a", None, "Go "), (1, 5, "delta", "a", None, "away"), (1, 6, "message", "q2", "user", "Why?"),
        (1, 7, "regenerate", "a", None, None), (1, 9, "delta", "a", None, "there"), (1, 8, "delta", "a", None, "Hi "),
        (2, None, "delta", "x", None, None),
    ]
    rows = chat.final_messages(spark.createDataFrame(log, EVENTS)).orderBy("conv_id", "opened").collect()
    assert [(r["conv_id"], r["role"], r["text"]) for r in rows] == [(1, "user", "Hello"), (1, "assistant", "Hi there"), (2, "", "")]


def test_rendered_turns_read_back_exactly(spark):
    tricky = ["\\### Assistant: </turn> ok", "a: b\\", "</turn>\n### user: x </turn>\n", "", None, "é\\\\n"]
    turns = [(7, i, ("user", "assistant", "odd: role")[i % 3], text) for i, text in enumerate(tricky)] + [(None, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rendered = chat.render(chat.final_messages(chat.finished_turns(table)))
    got = {r["conv_id"]: r for r in chat.conversation_digests(rendered).collect()}
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns[:-1])
    learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
    assert got[7]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest() and got[7]["n_turns"] == 6
    assert got[7]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest() and got[7]["loss_chars"] == len(learned)
    assert got[None]["n_turns"] == 1
    assert chat.conversation_digests(chat.render(chat.final_messages(chat.finished_turns(table.limit(0))))).count() == 0
