"""The conversations below are made up for these tests."""

from orderlens.llm.preferences import preference_examples

SCHEMA = "conv_id long, turn long, role string, text string"


def test_common_turns_are_rendered_once(spark):
    start = [(1, 0, "system", "be brief"), (1, 1, "user", "hi")]
    chosen = start + [(1, 2, "assistant", "hello"), (1, 3, "user", "more"), (1, 4, "assistant", "né")]
    rejected = start + [(1, 2, "assistant", "what"), (1, 2, "assistant", "what")]
    same = [(2, 0, "user", "x"), (2, 1, "assistant", None)]
    alone = [(3, 0, "user", "x")]
    found = {r.conv_id: r for r in preference_examples(spark.createDataFrame(chosen + same + alone, SCHEMA), spark.createDataFrame(rejected + same, SCHEMA)).collect()}
    assert set(found) == {1, 2}
    one, two = found[1], found[2]
    assert one.prompt_turns == 2 and one.prompt == "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["hello<|im_end|>", "né<|im_end|>"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["what<|im_end|>"]
    assert (two.prompt_turns, two.chosen, two.rejected, two.chosen_spans) == (2, "", "", [])


def test_one_conversation_begins_the_other(spark):
    long = [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    r = preference_examples(spark.createDataFrame(long, SCHEMA), spark.createDataFrame(long[:1], SCHEMA)).first()
    assert r.prompt_turns == 1 and r.rejected == "" and r.chosen.endswith("b<|im_end|>\n")
