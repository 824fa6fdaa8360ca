import numpy as np
import pytest

from bosun.llm import near_duplicates
from bosun.operators.components import components
from bosun.llm.line_dedup import drop_recurring_lines
from bosun.llm.near_duplicates import near_duplicate_groups
from bosun.llm.repeated_text import KEY, decoded_runs, merge_runs, remove_repeated_text
from bosun.sources.storage import written
from tests.llm.helpers import documents, odd_documents, prose, seeded


def components_by_hand(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components(spark):
    random = seeded()
    links = [(i, i + 1) for i in range(60)] + [tuple(p) for p in random.integers(100, 300, (120, 2)).tolist()] + [(900, 900)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components_by_hand({n for link in links for n in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def jaccard_groups(texts, words, percent):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        width = min(words, len(found))
        sets.append({tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if width else set())
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    return components_by_hand(range(len(sets)), linked), [len(s) for s in sets]


def near_copies(random, families, copies, changes):
    """Texts and their copies with some words replaced, of many sizes."""
    texts = []
    for size in random.integers(1, 60, families):
        base = prose(random, int(size)).split()
        for _ in range(copies):
            copy = list(base)
            for _ in range(int(random.integers(0, changes))):
                copy[int(random.integers(len(copy)))] = f"new{random.integers(9)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("words, percent, block_rows", [(3, 90, 1024), (2, 80, 16)])
def test_near_duplicates_match_all_pairs(spark, words, percent, block_rows):
    texts = near_copies(seeded(words), 30, 7, 4) + near_copies(seeded(9), 1, 50, 6) + ["", None, "One TWO", "one two", "one two"]
    expected, sizes = jaccard_groups(texts, words, percent)
    rows = near_duplicate_groups(documents(spark, texts), words, percent, block_rows=block_rows).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert [r.n_shingles for r in sorted(rows)] == sizes


def test_unrelated_texts_with_one_passage_are_never_multiplied(spark, monkeypatch):
    random, rows = seeded(13), {}

    def counted(df, name):
        table = written(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "written", counted)
    passage = prose(random, 80, 5000)
    texts = [f"{prose(random, 80, 5000)} {passage}" for _ in range(300)]
    found = near_duplicate_groups(documents(spark, texts + [texts[7] + " end"])).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(300)} | {300: 7}
    assert rows["shared-parts"] > 100 and rows["family-sets"] == 2


def test_a_passage_of_many_texts_brings_none_of_them_together(spark, monkeypatch):
    random, rows = seeded(15), {}

    def counted(df, name):
        table = written(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "written", counted)
    monkeypatch.setattr(near_duplicates, "COUNTED_TEXTS", 100)
    passage = prose(random, 80, 5000)
    texts = [f"{prose(random, 80, 5000)} {passage}" for _ in range(300)]
    copies = near_copies(random, 20, 5, 3)
    found = near_duplicate_groups(documents(spark, texts + copies), 2, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == jaccard_groups(texts + copies, 2, 80)[0]
    # Nearly all of these are shared by the copies; the passage alone would give thousands.
    assert rows["shared-parts"] < 1000


def test_long_unrelated_texts_with_one_passage_are_never_multiplied(spark, monkeypatch):
    random, stored = seeded(14), {}

    def kept(df, name):
        stored[name] = written(df, name)
        return stored[name]

    monkeypatch.setattr(near_duplicates, "written", kept)
    passage = prose(random, 400, 50_000)
    texts = [f"{prose(random, 4000 + 20 * i, 50_000)} {passage}" for i in range(12)]
    found = near_duplicate_groups(documents(spark, texts + [texts[7] + " end"])).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(12)} | {12: 7}
    assert stored["family-sets"].count() == 2
    # Few of a text's n-grams are sent over the network.
    assert stored["shingle-parts"].where("size(parts) > n / 5 + 1").count() == 0


def test_near_duplicates_of_odd_and_empty_tables(spark):
    rows = near_duplicate_groups(odd_documents(spark)).collect()
    assert len(rows) == 10 and {r.component_id for r in rows if r.doc_id} == {1, 2, 3, 4, 5, 6}
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_runs_merge_in_order():
    random, runs, everything = seeded(4), [], []
    for size in (1, 40, 7, 90, 33):
        keys = sorted({bytes(random.choice([65, 66], KEY - 2).tolist()) + b"zz" for _ in range(size)} | {b"A" * KEY})
        shared = [0] + [next((i for i in range(KEY) if a[i] != b[i]), KEY) for a, b in zip(keys, keys[1:])]
        runs.append((keys, bytes(shared)))
        everything += keys
    run, place, shared = merge_runs(runs)
    merged = [runs[r][0][p] for r, p in zip(run, place)]
    assert merged == sorted(everything)
    assert shared[1:] == [next((i for i in range(KEY) if a[i] != b[i]), KEY) for a, b in zip(merged, merged[1:])]


def test_front_coded_runs_are_read_back():
    random, runs = seeded(5), []
    for size in (1, 60, 9):
        keys = sorted({bytes(random.choice([0, 66], KEY).tolist()) for _ in range(size)} | {b"B" * KEY})
        shared = [0] + [next(i for i in range(KEY) if a[i] != b[i]) for a, b in zip(keys, keys[1:])]
        runs.append((keys, bytes(shared), b"".join(key[n:] for key, n in zip(keys, shared))))
    found = decoded_runs([shared for _, shared, _ in runs], [tails for *_, tails in runs])
    assert [([keys[at] for at in range(len(keys))], shared) for keys, shared in found] == [(keys, shared) for keys, shared, _ in runs]


def cut_by_hand(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            piece = data[start:start + length]
            gone[start:start + length] |= piece in seen
            seen.add(piece)
        out.append((len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return out


def test_repeated_text_is_cut_as_by_brute_force(spark):
    random = seeded(6)
    passages = ["".join(random.choice(list("abcdefé "), int(n))) for n in random.integers(60, 400, 10)]

    def text():
        parts = [passages[random.integers(10)][int(random.integers(40)):] if random.random() < 0.5
                 else "".join(random.choice(list("xyz "), int(random.integers(120)))) for _ in range(random.integers(7))]
        return "".join(parts) + "ab" * int(random.integers(0, 150) * (random.random() < 0.2))

    texts = [text() for _ in range(150)] + ["", None, "short"] + ["q" * 400, "q" * 99, "q" * 100]
    rows = remove_repeated_text(documents(spark, texts).repartition(6)).collect()
    assert [(r.n_bytes, r.n_removed, bytes(r.kept)) for r in sorted(rows, key=lambda r: r.doc_id)] == cut_by_hand(texts)


def test_repeated_text_of_odd_and_empty_tables(spark):
    rows = remove_repeated_text(odd_documents(spark)).collect()
    assert len(rows) == 10 and {r.doc_id: (r.n_removed, r.n_spans) for r in rows}[5] == (29_999, 1)
    assert remove_repeated_text(documents(spark, [])).count() == 0


def test_boilerplate_goes_and_copied_documents_stay(spark):
    random = seeded(7)
    story = "\n".join(prose(random, 8) for _ in range(6))
    texts = [f"{prose(random, 9)}\nPage {i} of {i * 3} printed 2024-01-{i:02}\n{prose(random, 7)}\n\nAll rights reserved." for i in range(30)]
    rows = {r.doc_id: r for r in drop_recurring_lines(documents(spark, texts + [story] * 40)).collect()}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        assert rows[i].text == "\n".join([lines[0], lines[2], lines[3]])
        assert (rows[i].n_lines, rows[i].n_dropped) == (5, 2)
    assert all(rows[i].text == story for i in range(30, 70))


def test_lines_that_differ_in_one_field_form_a_template(spark):
    random = seeded(8)
    names = [f"name{chr(97 + i)}" for i in range(26)]
    texts = [f"{prose(random, 9)}\nThis story was written for you by {name} today\n{prose(random, 8)}" for name in names]
    assert all(r.n_dropped == 1 and "written for" not in r.text for r in drop_recurring_lines(documents(spark, texts)).collect())


def test_notices_of_many_lines_go_however_often_one_document_was_copied(spark):
    random = seeded(10)
    notice = "Terms of use apply\nDo not copy this page\nWrite to the editor\nAll rights reserved."
    bodies = [prose(random, 20) for _ in range(12)]
    texts = [f"{body}\n\n{notice}" for body in bodies + bodies[:1] * 100]
    rows = drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.text for r in rows} == {f"{body}\n" for body in bodies} and {r.n_dropped for r in rows} == {4}


def test_long_passages_go_after_few_texts_and_changed_copies_stay(spark):
    random = seeded(11)
    passage, short = prose(random, 60), prose(random, 6)
    texts = [f"{prose(random, 40)}\n{passage}\n{short}\n{prose(random, 30)}" for _ in range(4)]
    story = [prose(random, 60).split() for _ in range(5)]
    copies = []
    for i in range(20):
        lines = [list(line) for line in story]
        lines[i % 5].insert(int(random.integers(60)), f"new{i}")
        copies.append("\n".join(map(" ".join, lines)))
    rows = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, texts + copies)).collect()}
    assert [rows[i] for i in range(4)] == [text.replace(f"{passage}\n", "") for text in texts]
    assert [rows[4 + i] for i in range(20)] == copies


@pytest.mark.parametrize("own_words", [10, 15, 25])
def test_footers_longer_than_the_page_go(spark, own_words):
    random = seeded(12)
    footer = "\n".join(prose(random, 10) for _ in range(8))
    bodies = [prose(random, own_words, 5000) for _ in range(60)]
    rows = drop_recurring_lines(documents(spark, [f"{body}\n{footer}" for body in bodies])).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in rows} == {i: (body, 8) for i, body in enumerate(bodies)}


def test_line_dedup_of_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    rows = drop_recurring_lines(odd).collect()
    assert sorted(str(r.text) for r in rows) == sorted(str(r.text) for r in odd.collect())
    assert drop_recurring_lines(documents(spark, [])).count() == 0
