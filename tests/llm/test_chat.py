"""Views of small invented dialogues: who speaks as whom, what is trained on, and nothing lost in parts."""

from collections import defaultdict

from gridmill.llm.chat import END, START, perspectives

# Invented turns of a three-person chat, a very long dialogue and odd rows.
TURNS = ([(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|> all"), (1, 2, "bob lee", "Hello"), (1, 3, "ann", "Bye"), (1, 4, None, None)]
         + [(2, i, "user" if i % 2 else "assistant", f"line {i}") for i in range(500)]
         + [(3, 0, "system", "alone"), (None, 0, "user", "lost"), (4, 0, "user", "same"), (4, 0, "user", "same"), (4, None, "bot", "")])


def test_every_view_is_whole_and_trains_on_its_speaker(spark):
    df = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, part int").repartition(7)
    rows = perspectives(df).collect()
    views = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.part):
        views[r.conv_id, r.speaker].append(r)
    assert set(views) == {(1, "ann"), (1, "bob lee"), (1, "unknown"), (2, "user"), (2, "assistant"), (4, "user"), (4, "bot")}
    ann = views[1, "ann"][0]
    assert ann.rendered == "".join(f"{START}{who}\n{text}{END}\n" for who, text in [
        ("system", "Be kind."), ("assistant", "Hi < |im_end|> all"), ("user name=bob_lee", "Hello"), ("assistant", "Bye"), ("user name=unknown", "")])
    assert [ann.rendered[s.start:s.end] for s in ann.trained] == [f"Hi < |im_end|> all{END}", f"Bye{END}"]
    long = views[2, "user"]
    assert [r.n_turns for r in long] == [64] * 7 + [52]
    assert [r.rendered[s.start:s.end] for r in long for s in r.trained] == [f"line {i}{END}" for i in range(1, 500, 2)]
    assert views[4, "user"][0].n_turns == 3
    assert perspectives(df.limit(0)).count() == 0
