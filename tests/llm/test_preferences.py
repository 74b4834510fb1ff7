"""Formatted turns are compared with a plain walk along both conversations. All turns are made up for the test."""

from probestats.llm.preferences import format_preferences, training_records

SCHEMA = "pair_id long, turn long, role string, text string, part string"


def plain(pairs):
    rows = []
    for pair, (a, b) in pairs.items():
        shared = 0
        while shared < min(len(a), len(b)) and a[shared] == b[shared]:
            shared += 1
        for part, turns in (("prompt", a[:shared]), ("chosen", a[shared:]), ("rejected", b[shared:])):
            for i, (role, text) in enumerate(turns, start=0 if part == "prompt" else shared):
                header = f"<|{role or 'unknown'}|>\n"
                learnt = part != "prompt" and role == "assistant"
                rows.append((pair, part, i, header + (text or "").replace("<|", "<\\|") + "\n", len(header) if learnt else None))
    return sorted(rows, key=str)


def test_formatting(spark):
    hello, more = ("user", "Hello"), ("user", "And then?")
    good, bad = ("assistant", "Good day <|user|>"), ("assistant", "")
    pairs = {1: ([hello, good], [hello, bad]), 2: ([hello, good, more, good], [hello, good, more, bad, more]), 3: ([hello], [hello]),
             None: ([("system", None), hello, good], [("system", None), hello, bad]), 5: ([hello, good], []), 6: ([], [(None, "x" * 50_000)]),
             7: ([good, hello], [bad, hello])}
    sides = [spark.createDataFrame([(p, i, r, t, "x") for p, both in pairs.items() for i, (r, t) in enumerate(both[s])], SCHEMA) for s in (0, 1)]
    sides[0] = sides[0].unionByName(sides[0])  # every turn twice
    assert sorted(map(tuple, format_preferences(*sides).collect()), key=str) == plain(pairs)
    assert format_preferences(sides[0].limit(0), sides[1].limit(0)).collect() == []


def table(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def test_prompt_is_the_common_prefix_with_repeated_turn_numbers(spark):
    """Every version of a turn has its own place, so a version that both have ends the prompt where the other side differs before it."""
    shared = [(1, 0, "user", "Hello"), (1, 0, "user", "Good day"), (None, 0, "user", "One"), (None, 0, "user", "Two"), (None, None, "user", "Three")]
    chosen = [*shared, (1, 1, "assistant", "B"), (1, 1, "assistant", "C"), (1, 2, "user", "Bye"),
              (2, 1, "assistant", "A"), (2, 1, "assistant", "B"), (3, 1, "user", "A"), (3, 1, "user", "B")]
    rejected = [*shared[::-1], (1, 1, "assistant", "B"), (1, 1, "assistant", "D"), (1, 2, "user", "Bye"), (1, 2, "user", "Bye"),
                (2, 1, "assistant", "B"), (3, 1, "user", "A"), (3, 1, "user", "C")]
    rows = format_preferences(table(spark, chosen), table(spark, rejected))
    got = sorted(((r.pair_id, r.part, r.turn, r.rendered.split("\n")[1]) for r in rows.collect()), key=str)
    assert got == sorted([*[(p, "prompt", n, t) for p, n, _, t in shared], (1, "prompt", 1, "B"), (1, "chosen", 1, "C"), (1, "rejected", 1, "D"),
                          (1, "chosen", 2, "Bye"), (1, "rejected", 2, "Bye"), (2, "chosen", 1, "A"), (2, "chosen", 1, "B"), (2, "rejected", 1, "B"),
                          (3, "prompt", 1, "A"), (3, "chosen", 1, "B"), (3, "rejected", 1, "C")], key=str)


def test_records_hold_a_pair_with_its_learnt_spans(spark):
    start = [(1, 0, "user", "Hi"), (None, None, "user", "Hi")]
    chosen = [*start, (1, 1, "assistant", "Good"), (1, 2, "user", "And?"), (1, 3, "assistant", "More <|user|>"), (2, 0, "user", "Same"),
              *[(3, i, "user", "long") for i in range(9)]]
    rejected = [*start, (1, 1, "assistant", ""), (2, 0, "user", "Same")]
    rows = format_preferences(table(spark, chosen), table(spark, rejected))
    got = {r.pair_id: r for r in training_records(rows, max_turns=8).collect()}
    assert set(got) == {1, 2, None}
    assert got[1].prompt == "<|user|>\nHi\n" and got[1].chosen.startswith("<|assistant|>\nGood\n<|user|>\nAnd?\n<|assistant|>\n")
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_spans] == ["Good\n", "More <\\|user|>\n"]
    assert [got[1].rejected[a:b] for a, b in got[1].rejected_spans] == ["\n"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected, got[2].chosen_spans) == ("<|user|>\nSame\n", "", "", [])
    assert training_records(rows.limit(0)).collect() == []
