"""Conversations from quoting messages, all made up for the test."""

from pyrolink.llm import quotes

COLUMNS = "message_id string, sent long, text string, parent_note string"


def test_conversations_from_quotations(spark):
    mail = [
        ("a", 1, "Shall we meet?\nFriday at noon.", None),
        ("b", 2, "Anna wrote:\n> Shall  we meet?\n> FRIDAY at noon.\n\nYes, gladly.", "n"),
        ("c", 3, ">> Shall we meet?\n> Yes, gladly.\nSee you then.", "n"),
        ("d", 4, "> See you then.\n\nMe too", None),
        ("e", 2, "> words that nobody wrote\nHello", None),
        ("f", 5, None, None),
        ("g", 6, "Me too", None),
        ("h", 7, "> Me too\n1 > 0 holds", None),
        ("i", 0, "> Shall we meet?\nquoted before it was written", None),
        ("h", 7, "> Me too\n1 > 0 holds", None),
        (None, 8, "> Me too", None),
        ("k", None, "> Me too", None),
    ]
    found = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(mail, COLUMNS)).collect()}
    assert {k: (r.conversation, r.depth, r.parent) for k, r in found.items()} == {
        "a": ("a", 0, None), "b": ("a", 1, "a"), "c": ("a", 2, "b"), "d": ("a", 3, "c"), "e": ("e", 0, None),
        "f": ("f", 0, None), "g": ("g", 0, None), "h": ("g", 1, "g"), "i": ("i", 0, None),
    }
    assert found["b"].text == "Yes, gladly."
    assert found["h"].text == "1 > 0 holds" and found["f"].text == ""


def test_long_thread_and_common_phrase(spark):
    chain = [(f"{i:03}", i, f"> text {i - 1}\ntext {i}", None) for i in range(70)]
    crowd = [(f"x{i:03}", 100 + i, "> text 0\nthanks", None) for i in range(200)]
    found = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(chain + crowd, COLUMNS)).collect()}
    assert len(found) == 270 and {r.conversation for r in found.values()} == {"000"}
    assert found["069"].depth == 69 and found["x150"].depth == 1


def test_clashing_columns(spark):
    names = ["up", "steps", "row", "first", "parent", "depth", "at"]
    mail = [("a", 1, "Where is the red key?", *names), ("b", 2, "> Where is the red key?\nHere.", *names)]
    frame = spark.createDataFrame(mail, COLUMNS.rsplit(",", 1)[0] + "".join(f", {c} string" for c in names))
    found = quotes.conversations(frame)
    assert found.columns == ["conversation", "depth", "parent", "message_id", "sent", "text", "up", "steps", "row", "first", "at"]
    assert [(r.conversation, r.depth, r.parent, r.text, r.up) for r in found.collect()] == [
        ("a", 0, None, "Where is the red key?", "up"), ("a", 1, "a", "Here.", "up")]


def test_empty_table(spark):
    assert quotes.conversations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_repeated_words_stay_in_their_conversation(spark):
    """Two conversations with the same greeting and answer, and a third that only repeats the answer later."""
    mail = [
        ("a1", 1, "Hello\nWhere is the red key?", None),
        ("b1", 2, "Hello\nWhere is the blue key?", None),
        ("a2", 3, "> Hello\n> Where is the red key?\nOn the table.", None),
        ("b2", 4, "> Hello\n> Where is the blue key?\nOn the table.", None),
        ("c1", 5, "On the table.", None),
        ("a3", 6, ">> Hello\n>> Where is the red key?\n> On the table.\nThanks", None),
        ("b3", 7, ">> Where is the blue key?\n> On the table.\nThanks", None),
        ("d1", 8, "Hello", None),
        ("e1", 9, "Hello", None),
        ("e2", 10, "> Hello\nWho is there?", None),
        ("a4", 11, "> Hello\n> Where is the red key?\nAsked again", None),
    ]
    found = {r.message_id: r.parent for r in quotes.conversations(spark.createDataFrame(mail, COLUMNS)).collect()}
    assert found == {
        "a1": None, "b1": None, "a2": "a1", "b2": "b1", "c1": None, "a3": "a2", "b3": "b2",
        "d1": None, "e1": None, "e2": "e1", "a4": "a1",
    }
