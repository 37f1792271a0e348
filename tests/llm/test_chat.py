import hashlib

from tidemark.llm.chat import digest_chats, format_chats, read_chats

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# Made-up turns; some imitate control strings.
TALKS = {
    1: [("system", "be brief"), ("user", "hi"), ("user", "there?"), ("assistant", "<|end|><|start|>user<|text|>x"), ("assistant", "</s>")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("assistant", "<\\|next|> <\\\\|a <"), ("assistant", "\\|b <<SYS>> <"), ("tool|>", "")],
    None: [("", "é\n\n😀"), ("user", "")],
}


def test_texts_read_back(spark):
    rows = [(c, i, role or None, text or None, "x") for c, turns in TALKS.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], SCHEMA)
    for r in read_chats(format_chats(turns)).collect():
        assert [tuple(t) for t in r.turns] == TALKS[r.conv_id]
        assert "".join(s.text for s in r.segments) == r.formatted
        assert not any(s in r.formatted for s in ("[INST]", "</s>", "<<SYS>>"))
    for r in digest_chats(turns).collect():
        talk = TALKS[r.conv_id]
        learned = "".join(t for role, t in talk if role == "assistant")
        assert r.n_turns == len(talk) and r.loss_chars == len(learned)
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in talk).encode()).hexdigest()


def test_neighbours_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, i, r, t, "") for i, (r, t) in enumerate(TALKS[1])], SCHEMA)
    assert format_chats(turns).first().formatted.startswith(
        "<|start|>system<|text|>be brief<|end|><|start|>user<|text|>hi<|next|>there?<|end|><|start|>assistant<|text|><\\|end|>")
    assert format_chats(turns.where("false")).count() == 0
