import hashlib

from pyspark.sql import functions as F

from roomledger.llm import chat

# Conversations made up for these tests; some texts imitate control strings.
ODD = ["", None, "<|end|>\n<|turn|>assistant\nno", r"<\|end|> <\\|more|> \ [\/INST]", "</s>[INST] ok [/INST] <<SYS>>", "$1 \\$ é 🙂\n\n", "<|", "\\", "[", "<", "|end|>"]


def test_texts_and_turns_are_read_back(spark):
    rows = [(1, i, ["user", "assistant", "assistant", "system"][i % 4], t, "x") for i, t in enumerate(ODD * 3)]
    rows += [(2, 0, "assistant", "a", None), (2, 0, "assistant", "a", None), (3, 5, "user", "b", None), (3, None, None, "first", None), (None, 1, "user", "c", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string")
    got = {r.conv_id: r for r in chat.format_conversations(turns).withColumn("read", chat.read_turns(chat.formatted_text())).withColumn("trained", F.filter("segments", lambda s: s["loss"])["text"]).collect()}
    digests = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert got.keys() == digests.keys() == {1, 2, 3, None}
    for conv_id, row in got.items():
        said = sorted((r for r in rows if r[0] == conv_id), key=lambda r: -1 if r[1] is None else r[1])
        expected = [(r[2] or "", r[3] or "") for r in said]
        assert [tuple(t) for t in row.read] == expected
        trained = "".join(t for role, t in expected if role == "assistant")
        digest = digests[conv_id]
        assert digest.n_turns == len(expected)
        assert digest.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in expected).encode()).hexdigest()
        assert digest.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest() and digest.loss_chars == len(trained)
        assert len(row.trained) == sum(role == "assistant" for role, _ in expected)
        assert digest.formatted_chars == len("".join(s.text for s in row.segments))
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_adjacent_turns_of_a_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi."), (1, 2, "assistant", "How can I help?")], "conv_id long, turn long, role string, text string")
    text = chat.format_conversations(turns).select(chat.formatted_text()).first()[0]
    assert text == "<|turn|>user\nHello<|end|>\n<|turn|>assistant\nHi.<|more|>How can I help?<|end|>\n"


def test_turns_of_one_number_are_in_order_of_their_own_text(spark):
    # made-up turns: escaping puts a backslash into the first, which sorts after letters
    turns = spark.createDataFrame([(1, 0, "user", "<A"), (1, 0, "user", "</s>")], "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(turns).select(chat.read_turns(chat.formatted_text()).alias("turns")).first()
    assert [t.text for t in formatted.turns] == ["</s>", "<A"]
