"""Operators that compare or arrange the documents of a corpus."""

import random
from collections import Counter

import pytest
from fleetlens.llm import chat, mixing, near_duplicates, sharding, templates

DOCS = "doc_id long, text string, source string, size string"


def words(seed, n):
    """Made-up text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


def edited(text, seed, changes):
    parts, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        parts[draw.randrange(len(parts))] = "changed"
    return " ".join(parts)


def groups_by_brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        parts = (text or "").lower().split()
        sets.append({tuple(parts[i:i + width]) for i in range(max(1, len(parts) - width + 1))} if parts else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return {rows[i][0]: min(rows[k][0] for k in range(len(rows)) if group[k] == group[i]) for i in range(len(rows))}


def test_near_duplicates_match_brute_force(spark):
    rows = [(0, None), (1, ""), (2, "Two words"), (3, "two WORDS"), (4, "two words more")]
    for base in range(6):
        text = words(base, 60)
        rows += [(10 + 20 * base + k, edited(text, k, k % 6)) for k in range(20)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], DOCS)
    found = near_duplicates.near_duplicates(docs, width=4).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_brute_force(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    left = near_duplicates.drop_near_duplicates(docs, width=4)
    assert left.columns == docs.columns and left.count() == sum(r.kept for r in found)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_missed_links_are_found_within_blocks():
    base = words(1, 60)
    rows = []
    layout = near_duplicates.Signatures()
    for k, text in enumerate([base, edited(base, 1, 1), words(2, 60)]):
        hashes = near_duplicates.shingle_hashes(text, 4)
        face = (layout.values(hashes, layout.orders()) & 255).astype("uint8").tobytes()
        rows.append({"bucket": 1, "one": 0, "two": 0, "side": False, "node": k, "component": k, "face": face,
                     "shingles": hashes.astype("uint32").tobytes()})
    import pyarrow as pa

    found = list(near_duplicates._compare_blocks(80)(iter([pa.RecordBatch.from_pylist(rows)])))
    assert [batch.to_pylist() for batch in found] == [[{"a": 0, "b": 1}]]


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, words(i, 5 + i % 40), f"s{i % 3}", "x") for i in range(600)] + [(700, words(1, 30), None, None), (701, None, "s0", None)]
    docs = spark.createDataFrame(rows, DOCS)
    documents, pieces = mixing.mix(docs)
    found = documents.collect()
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"] and r["size"] == len((dict((x[0], x[1]) for x in rows)[r.doc_id] or "").split())
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(found) == len(rows) and sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] + 2 for s in target)
    assert pieces.agg({"n_words": "sum"}).first()[0] == sum(taken.values())
    again, _ = mixing.mix(docs.repartition(7))
    assert sorted(r.taken for r in again.collect()) == sorted(r.taken for r in found)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix(docs.limit(0))[0].count() == 0


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 1000, 1.0), ("b", 10, 2.0), (None, 90, 3.0), ("d", 0, 1.0)],
                                  "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sizes, 3).collect()}
    assert found == {"a": pytest.approx(800), "b": 30, None: 270, "d": 0}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, words(i % 300, 20 + i % 7), "s", "x") for i in range(900)] + [(i, "hot " * 500, "s", "x") for i in range(900, 1000)]
    rows += [(None, None, None, None)] * 3
    found = sharding.assign_shards(spark.createDataFrame(rows, DOCS), 5, groups=256, slice_rows=20).collect()
    shard_of, sizes, slots = {}, Counter(), {}
    for r in found:
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 1003 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    others = sorted(sizes.values())[:-1]
    assert len(sizes) == 5 and others[-1] < 1.25 * others[0]
    assert sharding.assign_shards(spark.createDataFrame([], DOCS), 5).count() == 0


def test_conversations_read_back_as_written(spark):
    # Made-up turns, some with control strings of the template.
    talks = {1: [("user", "hi <|end|>"), ("user", r"<\|text|> \ <"), ("assistant", "|>😀<|next|>"), ("assistant", "")],
             2: [("assistant", "<"), ("user", None), (None, "x\n")]}
    rows = [(c, k, role, text) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    read = formatted.select("conv_id", chat.read_turns(formatted.formatted).alias("turns"),
                            chat.trained_text(formatted.formatted, formatted.loss_spans).alias("trained"))
    for r in read.collect():
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for role, text in talks[r.conv_id]]
        assert r.trained == "".join(text or "" for role, text in talks[r.conv_id] if role == "assistant")
    assert chat.summarize(formatted).count() == 2 and chat.format_conversations(turns.limit(0)).count() == 0


def test_recurring_templates_are_dropped(spark):
    rows = [(i, f"{words(i, 12)}\nPosted on day {i} by user{i} at noon\nshort line", "s", "x") for i in range(12)]
    rows += [(50 + i, words(99, 12), "s", "x") for i in range(20)] + [(90, None, None, None), (91, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("size", "n_lines")
    found = {r.doc_id: r for r in templates.drop_templates(docs, min_texts=10).collect()}
    assert all(found[i].text == words(i, 12) and found[i].n_dropped == 2 for i in range(12))
    assert found[50].text == words(99, 12) and found[90].text is None and found[91].text == ""


def test_one_occurrence_of_copied_passages_stays(spark):
    passage, sentence = words(1000, 60), words(1001, 12)
    rows = [(i, f"{words(i, 12)}\n{passage}\n{sentence}", "s", "x") for i in range(3)]
    found = templates.drop_templates(spark.createDataFrame(rows, DOCS)).collect()
    assert sum(passage in r.text for r in found) == 1 and all(sentence in r.text for r in found)
    assert sorted(r.n_dropped for r in found) == [0, 1, 1]


def test_short_lines_are_counted_by_their_words(spark):
    rows = [(i, f"{words(i, 12)}\nLicensed under CC {i}.0\n{100 + i}\nAll {words(i, 1)} reserved.", "s", "x") for i in range(12)]
    found = templates.drop_templates(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.text.split("\n")[1:] == [str(100 + r.doc_id), f"All {words(r.doc_id, 1)} reserved."] for r in found)


def test_fields_without_digits_are_found_anywhere(spark):
    # Names made up for the test: two side by side, and one in front.
    rows = [(i, f"{words(i, 12)}\nThis story was written by {words(i % 7, 1)} {words(50 + i % 5, 1)} for our readers\n"
                f"{words(i, 1)} {words(90 + i, 1)} has sent this report to the editors", "s", "x") for i in range(30)]
    found = templates.drop_templates(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.text == words(r.doc_id, 12) and r.n_dropped == 2 for r in found)


@pytest.mark.parametrize("size", [12, 12000])
def test_code_and_common_sentences_stay(spark, size):
    # Made up: similar small functions, a sentence that one text in a thousand holds, and a notice in one of fifty.
    code = lambda i: f"def get_{i}(self):\n    if self.x{i}:\n        return None\n    else:\n        return self.x{i}"
    rows = [(i, code(i), "s", "x") for i in range(12)]
    rows += [(100 + i, f"{words(i, 12)}\n" + ("Thank you very much." if i % 1000 == 3 else "") + ("Copyright by Acme Press." if i % 50 == 7 else ""), "s", "x")
             for i in range(size)]
    found = {r.doc_id: r.text for r in templates.drop_templates(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i] == code(i) for i in range(12))
    assert all(found[doc_id] == text for doc_id, text, _, _ in rows if "Thank" in text)
    assert size == 12 or not any("Copyright" in text for text in found.values())
