"""Chat examples, conversation repair and spelling variants against plain loops, on rows made up for the tests."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lexifact.llm import spelling, turn_repair
from lexifact.llm.chat_examples import assistant_examples, escaped, examples_report, parsed_turns, unescaped
from lexifact.llm.turn_repair import Costs, Repair, repair_report, repaired_turns

CONTROL = ["<|im_end|>", "<|", "\\", "</s>", "[INST]", "[/INST]", "<s>", "<", "[", "|", "<\\|im_sep|>", "<\\\\|", "$1", "<<SYS>>", "\n", "é"]
TURNS = "conv_id long, turn long, role string, text string, example int, edit string"


def talk(conv, *turns):
    """Rows of a conversation, with columns named like results."""
    return [(conv, i, role, text, 7, "x") for i, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def turns(spark):
    rnd = random.Random(11)
    rows = talk(1, ("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello."), ("user", "Why?"), ("assistant", "So."), ("user", "Oh"))
    rows += talk(2, ("user", "alone."))
    rows += talk(3, ("assistant", ""), ("assistant", None), (None, "who?"), ("user", "<|im_end|>"))
    rows += talk(4, *[(r, "".join(rnd.choices(CONTROL, k=6))) for r in ["user", "assistant"] * 40])
    rows += [(5, None, "user", "no number.", 1, "x"), (5, 3, "assistant", "late.", 1, "x"), (5, 3, "assistant", "late.", 1, "x")]
    rows += [(None, 0, "user", "no conversation.", 1, "x"), (6, 0, "user", "long " * 50_000 + ".", 1, "x"), (6, 1, "assistant", "x" * 300_000 + ".", 1, "x")]
    return spark.createDataFrame(rows, TURNS).repartition(3)


def in_order(df):
    """Rows by conversation as the operators take them."""
    found = collections.defaultdict(list)
    for r in df.collect():
        found[r.conv_id].append((r.turn is not None, r.turn or 0, r.turn, r.role, r.text))
    return {c: sorted(rows, key=lambda v: (v[0], v[1], v[3] or "", v[4] or "")) for c, rows in found.items()}


def test_control_strings_are_escaped_reversibly(spark):
    rnd = random.Random(3)
    texts = [("".join(rnd.choices(CONTROL, k=rnd.randint(0, 9))),) for _ in range(2_000)]
    rows = spark.createDataFrame(texts, "t string").select("t", escaped(F.col("t")).alias("e")).select("*", unescaped(F.col("e")).alias("u")).collect()
    for r in rows:
        assert r.u == r.t
        assert not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", r.e)


def test_every_reply_is_an_example_with_its_context(turns):
    talks = in_order(turns)
    examples = collections.defaultdict(dict)
    shown = assistant_examples(turns).withColumn("read", parsed_turns(F.col("text")))
    loss = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    for r in shown.withColumn("loss", loss).collect():
        examples[r.conv_id][r.example] = r
    assert examples.keys() == talks.keys()
    for conv, rows in talks.items():
        plain = [(role or "", text or "") for *_, role, text in rows]
        replies = {i for i, (role, _) in enumerate(plain, 1) if role == "assistant"}
        assert examples[conv].keys() == replies | {len(plain)}
        for i, r in examples[conv].items():
            assert [tuple(t) for t in r.read] == plain[:i]
            assert r.loss == (plain[i - 1][1] if i in replies else "")


def test_examples_report_reads_everything_back(turns):
    talks = in_order(turns)
    got = {r.conv_id: r for r in examples_report(assistant_examples(turns)).collect()}
    assert got.keys() == talks.keys()
    for conv, rows in talks.items():
        plain = [(role or "", text or "") for *_, role, text in rows]
        loss = "".join(text for role, text in plain if role == "assistant")
        listed = "".join(f"{role}\n{text}\n" for role, text in plain)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (listed, loss)]
        assert tuple(got[conv])[1:5] == (len(plain), digests[0], len(loss), digests[1])
    assert examples_report(assistant_examples(turns.where("false"))).count() == 0


def test_examples_need_no_python_and_one_shuffle(turns):
    plan = examples_report(assistant_examples(turns))._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("Initial Plan")[-1]
    assert "Python" not in plan and "Arrow" not in plan
    assert initial.count("Exchange hashpartitioning(conv_id") == 1


def cheapest(rows, costs=Costs()):
    """(cost, audit, turns) by a plain search over cost and written-out letters."""
    follow = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
    given = ("user", "user", "assistant", "user")

    def put(found, state, value):
        if state not in found or value[:2] < found[state][:2]:
            found[state] = value

    def with_inserted(found):
        found = dict(found)
        for _ in range(4):
            for s, (cost, audit, out) in list(found.items()):
                put(found, follow[s][given[s][0]], (cost + costs.insert, audit + "I", (*out, (given[s], ""))))
        return found

    found = {0: (0, "", ())}
    for role, text, fault in rows:
        after = {}
        for s, (cost, audit, out) in with_inserted(found).items():
            put(after, s, (cost + costs.delete, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                more = costs.truncated if fault else 0
                put(after, follow[s][given[s][0]], (cost + costs.rerole + more, audit + "R", (*out, (given[s], text))))
                if role[:1] in follow[s]:
                    put(after, follow[s][role[:1]], (cost + more, audit + "K", (*out, (role, text))))
        found = after
    found = with_inserted(found)
    return min((found[s] for s in (0, 3) if s in found), key=lambda v: v[:2])


@pytest.mark.parametrize("costs", [Costs(), Costs(insert=1, delete=3), Costs(rerole=2, delete=2, insert=2, truncated=0)])
def test_repairs_are_the_cheapest_and_first(costs):
    rnd = random.Random(5)
    for n in [*range(9)] * 40 + [63, 64, 65, 128, 129, 300]:
        roles = rnd.choices(["user", "assistant", "system", "\x20", ""], [4, 4, 1, 1, 1], k=n)
        if n > 100 and rnd.random() < 0.5:
            roles = ["user"] * n
        rows = [(r, f"t{i}", rnd.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for i, r in enumerate(roles)]
        repair = Repair(costs)
        edits = [e for i, row in enumerate(rows) for e in repair.add(*row, i)] + repair.finish()
        _, audit, kept = cheapest(rows, costs)
        assert "".join(e.letter for e in edits) == audit
        assert tuple((e.role, e.text) for e in edits if e.letter != "D") == kept


def test_long_conversations_take_time_in_proportion():
    for roles in (["user", "assistant"], ["user", "user"], ["assistant", "user"]):
        repair = Repair(Costs())
        edits = 0
        for i in range(50_000):
            edits += len(repair.add(roles[i % 2], "x.", None, i))
        assert edits + len(repair.finish()) == 50_000


def test_repair_report(turns):
    extra = turns.sparkSession.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(turns, turns.select("conv_id").unionByName(extra)).collect()}
    talks = in_order(turns)
    assert report.keys() == talks.keys() | {9}
    assert tuple(report[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv, rows in talks.items():
        seen, judged = set(), []
        for *_, role, text in rows:
            role, text = "\x20" if role is None else role, "\x20" if text is None else text
            body = text.strip("\x20\t\n\x0b\f\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, kept = cheapest(judged)
        numbers = [n for _, _, n, *_ in rows if n is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        faults = [sum(f == kind for *_, f in judged) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert tuple(report[conv])[1:] == (gaps, *faults, illegal, cost, audit, digest)


def test_repaired_turns_are_whole_rows(turns):
    rows = [r for r in repaired_turns(turns).collect() if r.conv_id == 1]
    assert [(r.edit, r.role, r.text) for r in rows] == [
        ("K", "system", "Be brief."), ("K", "user", "Hi."), ("K", "assistant", "Hello."), ("K", "user", "Why?"), ("K", "assistant", "So."), ("D", "user", "Oh"),
    ]
    assert repair_report(turns.where("false")).count() == 0
    with pytest.raises(ValueError):
        repaired_turns(turns, costs=Costs(insert=0))


def one_letter_apart(words):
    holes, near = collections.defaultdict(set), collections.defaultdict(set)
    for w in words:
        for i in range(len(w)):
            holes[w[:i], w[i + 1 :]].add(w)
    for w in words:
        for i in range(len(w)):
            near[w] |= holes[w[:i], w[i + 1 :]] - {w}
            if (shorter := w[:i] + w[i + 1 :]) in words:
                near[w].add(shorter)
                near[shorter].add(w)
    return near


@pytest.mark.parametrize("block", [50_000, 40])
def test_spelling_variants_equal_a_plain_search(spark, block):
    """The small block size spreads crowded halves over several blocks."""
    rnd = random.Random(8)
    counts = {"".join(rnd.choices("abé", k=rnd.randint(2, 9))): rnd.choice([2, 3, 11, 60]) for _ in range(900)}
    counts |= {"z" * 700: 40, "z" * 701: 2, "z" * 699: 9, "kopfab": 3, "kopfabc": 15, "kopfabcd": 75}
    rows = [(None, 1), ("", 1), ("12 .,", 1)] + [(f"{w.upper() if w.isascii() else w}, " * n, 1) for w, n in counts.items()]
    docs = spark.createDataFrame(rows, "text string, n int").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, min_letters=3, min_count=3, block=block).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 3}
    near, forms = one_letter_apart(kept), {}
    for w in kept:
        best = min(near[w], key=lambda x: (-kept[x], x), default=w)
        if kept[best] >= 5 * kept[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    assert got == {w: (forms.get(w), root(w), n, len(near[w]), kept.get(forms.get(w))) for w, n in kept.items()}
    assert any(root(w) != forms[w] for w in forms)


def test_spelling_variants_of_repeated_rows_and_nothing(spark):
    docs = spark.createDataFrame([("Harbour harbour",), ("Harbour harbour",), ("harbor",)], "text string")
    got = spelling.spelling_variants(docs.unionByName(docs), min_count=2).collect()
    assert {tuple(r) for r in got} == {("harbour", None, "harbour", 8, 1, None), ("harbor", None, "harbor", 2, 1, None)}
    assert spelling.spelling_variants(docs.where("false")).count() == 0
