import json
import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from airledger.llm.mixing import mix_sources, sized_documents, source_budgets
from airledger.llm.tool_calls import link_tool_calls, order_calls
from tests.llm.rows import documents


def budgets(sizes, most=3):
    """The same budgets by sharing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_budgets_share_what_small_sources_cannot_take(spark):
    for sizes in ({"a": 10, "b": 1, "c": 1000, None: 3, "": 50, "é": 0}, {"a": 0}, {"x": 7}):
        rows = source_budgets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        want = budgets(sizes)
        assert all(abs(r.target - want[r.source]) < 1e-6 for r in rows) and len(rows) == len(sizes)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, ["a", "b", None, "d"][i % 4 if i % 7 else 0], i % 30, [None, 1.0, 0.25][i % 3]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    mixed = mix_sources(docs).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))
    total = {}
    for r in mixed:
        key = r.target, r.source_size
        total[key] = total.get(key, 0) + r.taken
        assert r.taken == r.size * r.copies and abs(r.copies - r.target / r.source_size) < 1
    assert len(mixed) == 4000 and all(abs(v - k[0]) <= 15 for k, v in total.items())


def test_mix_of_odd_rows(spark):
    labels = spark.createDataFrame([(3, 1), (3, 0), (None, 1)], "doc_id long, quality int")
    rows = mix_sources(sized_documents(documents(spark), labels)).collect()
    assert len(rows) == 9 and all(r.taken <= 3 * r.size for r in rows)
    assert mix_sources(sized_documents(documents(spark).limit(0), labels)).collect() == []


def test_mix_stage_repeats_whole_rows_whatever_their_columns(spark, data_dir):
    docs = documents(spark).withColumns({"copies": F.lit("own"), "used": F.lit(1), "doc": F.lit("x")}).filter("text is not null")
    mixed = corpus_pipeline.mix(spark, docs, os.path.join(data_dir, "sf0.001"))
    assert mixed.columns == docs.columns
    rows, given = mixed.collect(), set(docs.collect())
    assert rows and set(rows) <= given and max(map(rows.count, rows)) <= 3


def test_tool_calls(spark):
    """Calls and results made up for the test: a chain, a circle, wrong arguments, a repeated id, a lost result."""
    calls = spark.createDataFrame(
        [
            (1, "a", 1, "find", '{"n": 3, "q":"x"}', []), (1, "b", 2, "find", '{"n":"3"}', ["a", "gone"]),
            (1, "c", 3, "find", "[1]", ["a", "b"]), (1, "d", 4, "nope", "{", ["e"]), (1, "e", 5, "find", '{"q":"é","x":{"b":1,"a":2}}', ["d"]),
            (None, "a", 1, "find", "{}", None), (1, "a", 9, "find", "{}", []), (2, "a", 1, "find", None, None),
        ],
        "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame([(1, "a", 2, 'say "x"'), (1, "z", 2, "lost"), (1, "b", 3, None)], "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", None)], "name string, parameter string, type string, required boolean")
    found = link_tool_calls(calls, results, tools).collect()
    assert [(r.step, r.status) for r in found if r.turn == 9] == [(0, "no result")]
    rows = {(r.conv_id, r.call_id): r for r in found if r.turn != 9}
    assert {k: (r.step, r.status) for k, r in rows.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "linked"), (1, "c"): (2, "no result"), (1, "d"): (None, "circular"),
        (1, "e"): (None, "circular"), (1, "z"): (None, "no call"), (2, "a"): (0, "no result"),
    }
    assert rows[1, "a"].call == '{"arguments":{"n":3,"q":"x"},"id":"a","name":"find","type":"tool_call"}'
    assert rows[1, "a"].result == '{"content":"say \\"x\\"","id":"a","type":"tool_result"}'
    assert rows[1, "a"].problems == [] and rows[1, "b"].problems == ["missing: q", "wrong type: n"]
    assert rows[1, "c"].problems == ["arguments are not a JSON object"] and rows[1, "d"].problems == ["unknown tool"]
    assert rows[1, "e"].problems == ["unknown: x"] and '"x":{"a":2,"b":1}' in rows[1, "e"].call
    assert link_tool_calls(calls.limit(0), results.limit(0), tools.limit(0)).collect() == []


def test_tool_calls_that_use_an_id_again(spark):
    """A chat made up for the test: one id in several turns and twice in one, an answer that is missing and one too many."""
    calls = spark.createDataFrame(
        [
            (1, "x", 1, "p", "{}", []), (1, "x", 3, "q", "{}", ["x"]), (1, "x", 5, "r", "{}", ["x"]), (1, "x", 5, "s", "{}", []),
            (1, "y", 5, "t", "{}", ["x"]), (1, "y", 7, "u", "{}", ["x"]), (1, "y", 7, "u", "{}", ["x"]),
        ],
        "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>",
    )
    answers = [("x", 2, "1"), ("x", 6, "2"), ("x", 6, "3"), ("x", 7, "4"), ("y", 8, "5"), ("z", 8, "6"), ("z", 8, "6")]
    results = spark.createDataFrame([(1, *a) for a in answers], "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame([], "name string, parameter string, type string, required boolean")
    part = lambda text, name: text and json.loads(text)[name]
    rows = [(part(r.call, "name") or "", part(r.result, "content") or "", r.status, r.step) for r in link_tool_calls(calls, results, tools).collect()]
    assert sorted(rows, key=str) == [
        ("", "4", "repeated result", None), ("", "6", "no call", None), ("", "6", "no call", None), ("p", "1", "linked", 0),
        ("q", "", "no result", 1), ("r", "2", "linked", 2), ("s", "3", "linked", 0), ("t", "", "no result", 3),
        ("u", "", "no result", 3), ("u", "5", "linked", 3),
    ]


def plain_steps(needs):
    """The step of each call by placing calls again and again; those left over have none."""
    steps = {}
    while ready := {c for c, on in needs.items() if c not in steps and all(o in steps for o in on)}:
        steps |= {c: max((steps[o] + 1 for o in needs[c]), default=0) for c in ready}
    return {c: steps.get(c) for c in needs}


def test_steps_of_long_and_tangled_chats(spark):
    """Needs made up for the test: chains, ladders, all earlier calls, random ones with and without circles."""
    rng = random.Random(4)
    chats = {
        "chain": {i: [i - 1] if i else [] for i in range(300)},
        "ladder": {i: [j for j in (i // 2 * 2 - 2, i // 2 * 2 - 1) if j >= 0] for i in range(200)},
        "all": {i: list(range(i)) for i in range(30)},
        "circle": {i: [(i + 1) % 7] for i in range(7)} | {7: [3], 8: [], 9: [7, 8]},
        "knot": {0: [1, 2], 1: [2, 0], 2: [0, 1], 3: [0], 4: []},
        **{f"random {n}": {i: rng.sample(range(40) if n > 5 else range(i), min(rng.randrange(4), i)) for i in range(40)} for n in range(10)},
    }
    rows = [((chat, str(i), i, 1), [str(o) for o in on]) for chat, needs in chats.items() for i, on in needs.items()]
    calls = spark.createDataFrame(rows, "key struct<conv_id:string,call_id:string,asked:long,n:int>, needs array<string>")
    found = {(r.key.conv_id, int(r.key.call_id)): r.step for r in order_calls(calls).collect()}
    assert found == {(chat, i): step for chat, needs in chats.items() for i, step in plain_steps(needs).items()}


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for docs in (documents(spark), documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, root).columns == docs.columns
    kept = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, kept, root)
    assert kept.count() == kept.dropDuplicates(["text"]).count() > 0
    assert corpus_pipeline.run(spark, root).filter("n_tokens > 0").count() > 0
