"""Chat formatting, vector search and page texts."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pingpaths.llm.chat import Turn, formatted_conversations, marked_turns, read_marked_turns, render_incrementally
from pingpaths.llm.html_text import page_texts, visible_text
from pingpaths.llm.vector_search import search_block, top_products

TEXT = st.text(alphabet="<|\\>im_endstar\n ab", max_size=20)


@given(st.lists(st.tuples(TEXT, TEXT), max_size=5))
def test_marked_turns_are_read_back(pairs):
    """Made-up turns, many with parts of control strings."""
    turns = [Turn(*p) for p in pairs]
    assert read_marked_turns(marked_turns(turns)) == turns
    out = render_incrementally(turns)
    assert out.text == marked_turns(turns) and not out.rewritten
    assert "".join(out.text[a:b] for a, b in out.spans) == out.text


def test_templates_that_rewrite_history_are_detected():
    last_only = lambda turns: "".join(t.text if t is turns[-1] else "..." for t in turns)
    assert render_incrementally([Turn("user", "hello"), Turn("assistant", "yes")], last_only).rewritten


def test_conversations_keep_nulls_repeats_and_long_ones(spark):
    """Made-up chat turns."""
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(150)]
    rows += [(2, None, None, None), (2, 0, "user", "x"), (2, 0, "user", "x"), (None, 0, "assistant", "y")]
    parts = formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    text = {c: "".join(p["formatted"] for p in sorted(parts, key=lambda p: p["part"]) if p["conv_id"] == c) for c in (1, 2, None)}
    assert read_marked_turns(text[1]) == [Turn(r, t) for _, _, r, t in rows[:150]]
    assert read_marked_turns(text[2]) == [Turn("", ""), Turn("user", "x"), Turn("user", "x")]
    trained = [p["formatted"][s["start"]:s["end"]] for p in sorted(parts, key=lambda p: p["part"]) if p["conv_id"] == 1
               for s in p["loss_spans"]]
    assert trained == [f"t{i}" for i in range(1, 150, 2)]


def test_long_conversations_are_rendered_whole(spark):
    """Made-up chat turns, and templates that look at the whole conversation."""
    def with_prompt(turns):
        return ("" if turns and turns[0].role == "system" else "[be kind]") + "".join(f"<{t.text}>" for t in turns)

    def forgetful(turns):
        return "".join("<...>" if len(turns) > 100 and i < 9 else f"<{t.text}>" for i, t in enumerate(turns))

    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(130)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    [whole] = formatted_conversations(turns, with_prompt).collect()
    assert whole["formatted"] == "[be kind]" + "".join(f"<t{i}>" for i in range(130)) and whole["n_turns"] == 130
    assert [whole["formatted"][s["start"]:s["end"]] for s in whole["loss_spans"]] == [f"t{i}" for i in range(1, 130, 2)]
    assert not whole["rewritten"] and any(r["rewritten"] for r in formatted_conversations(turns, forgetful).collect())


def test_search_equals_scores_of_all_pairs():
    rng = np.random.default_rng(1)
    for n, spread in ((3, 5), (400, 3), (3000, 300)):
        vectors, ids = rng.integers(-spread, spread + 1, (n, 20)), rng.permutation(n)
        found = search_block(ids, vectors, ids[:7], vectors[:7], 5)
        for i in range(min(7, n)):
            scores = vectors @ vectors[i]
            best = sorted((-s, v) for s, v in zip(scores, ids, strict=True) if v != ids[i])[:5]
            own = found[found["query_id"] == ids[i]]
            assert list(zip(-own["score"], own["vec_id"], strict=True)) == best


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, None]), (2, None), (3, [float("nan"), 1.0]), (4, [0.25, 0.25]), (5, [float("inf"), 0.0]),
            (50, [1.0, 0.0]), (None, [1.0, 1.0]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_products(vectors, F.col("vec_id") % 50 == 0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [
        (0, 1, 50, 65536), (0, 2, 4, 24576), (50, 1, 0, 65536), (50, 2, 4, 16384)]
    assert top_products(vectors.where("false"), F.col("vec_id") % 50 == 0).collect() == []


def test_pages_are_laid_out(spark):
    page = """<head><title>no</title><style>p{}</style></head><h1>A &amp; B</h1><p>one<p>two<br>three<ul><li>x<li>y</ul>
        <div hidden>no</div><table><tr><th>name<th>n<tr><td>al<td>1</table><script>"</p>"</script>end"""
    assert visible_text(page) == "A & B\n\none\n\ntwo\nthree\n\n- x\n- y\n\nname  n\nal    1\n\nend"
    rows = [(1, None), (2, ""), (3, "<p <b> < 3 </i></table><td>cell"), (None, "text"), (4, "<div>" * 5000 + "deep")]
    texts = {r["page_id"]: r["text"] for r in page_texts(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert texts[1] == texts[2] == "" and "cell" in texts[3] and texts[None] == "text" and texts[4] == "deep"


def test_heads_without_an_end_and_drawings():
    assert visible_text("<head><title>T</title><h1>Hi</h1><p>text") == "Hi\n\ntext"
    assert visible_text("<head><meta name=a>\n<title>T</title> bare text") == "bare text"
    assert visible_text('<p>a <svg width="1" class=\'x\'/> b <svg><title>no</title><path d="M0"/><text>c</text></svg> d') == "a b c d"
    assert visible_text("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> holds") == "so x=2 holds"
    assert visible_text("<div><svg><path d='M0'><p>after an open drawing</div>") == "after an open drawing"
