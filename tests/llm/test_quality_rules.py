"""Quality rules: counts against a direct count, shared lines, copies, odd rows."""

import random
from collections import Counter

from starmart.llm.quality_rules import accepted_documents, judge

SCHEMA = "doc_id long, text string, source string, kept string, host int"


def counted(text):
    """The base measures, by their definitions."""
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def prose(seed, n=80):
    return " ".join(f"w{seed}x{i}" for i in range(n))


def test_counts_on_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b c a b c", "x y z\nx y z\n\n x y z", "é é # | <b>",
             "a b c d a b c e b c d", "tab\tfeed\x0bform\x0cend\r\n", "same same " * 4000, prose(1, 5000), "one\n\none\n one\none"]
    out = judge(spark.createDataFrame([(i, t, None, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[3:8] for r in out} == {i: counted(t) for i, t in enumerate(texts)}
    for r in out:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_shared_lines_deplete_but_copies_stay(spark):
    menu = "\n".join(prose(f"menu{i}", 20) for i in range(5))
    rows = [(i, f"{menu}\n{prose(i, 8)}", "site", "", 0) for i in range(40)]
    rows += [(100 + i, f"{prose('menu0', 20)}\n{prose(100 + i)}", "site", "", 0) for i in range(20)]
    rows += [(200 + i, f"{prose('copy')}\n{prose('copied')}", "site", "", 0) for i in range(60)]
    rows += [(300, f"{menu}\n{prose(300, 8)}", "other", "", 0), (None, prose("n"), None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert kept == {r[0] for r in rows[40:]}
    accepted = accepted_documents(docs)
    assert accepted.columns == docs.columns
    assert Counter(accepted.collect()) == Counter(r for r in docs.collect() if r.doc_id in kept)


def test_pages_of_mostly_shared_lines_fail_and_edited_copies_stay(spark):
    rows = []
    for shared in (70, 80, 90):
        for host in range(4):
            menu = "\n".join(prose(f"{shared}m{host}x{i}", 10) for i in range(shared // 10))
            rows += [(shared, f"{menu}\n{prose(f'{shared}h{host}p{i}', 100 - shared)}", f"{shared}-{host}", "", 0) for i in range(60)]
    story = [prose(f"story{i}", 30).split() for i in range(4)]
    for i in range(60):
        words = [list(line) for line in story]
        words[i % 4][i % 30] = f"edit{i}"
        rows.append((1, "\n".join(" ".join(line) for line in words), "edited", "", 0))
    found = judge(spark.createDataFrame(rows, SCHEMA)).groupBy("doc_id", "kept").count().collect()
    assert {tuple(r) for r in found} == {(70, True, 240), (80, False, 240), (90, False, 240), (1, True, 60)}


def test_pages_put_together_from_shared_lines_fail(spark):
    lines = [prose(f"line{i}", 20) for i in range(12)]
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.sample(lines, 5)), "site", "", 0) for i in range(200)]
    # Near copies of one long story, each with another line edited, left out or added.
    story = [prose(f"story{i}", 12) for i in range(30)]
    for i in range(90):
        copy = list(story)
        copy[i % 30] = [copy[i % 30].replace("x3", "edited"), "", copy[i % 30] + "\n" + story[i % 7]][i // 30]
        rows.append((1000 + i, "\n".join(copy), "site", "", 0))
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {r[0] for r in rows[200:]}


def test_verdicts_do_not_depend_on_the_size_of_the_host(spark):
    menu = "\n".join(prose(f"menu{i}", 20) for i in range(5))
    rows = [(host, f"{menu}\n{prose(i, 8)}", f"host{host}", "", 0) for host in (0, 1) for i in range(12)]
    rows += [(2, prose(f"large{i}", 60), "host1", "", 0) for i in range(2000)]
    found = judge(spark.createDataFrame(rows, SCHEMA)).groupBy("doc_id", "kept").count().collect()
    assert {tuple(r) for r in found} == {(0, False, 12), (1, False, 12), (2, True, 2000)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert judge(docs).count() == 0 and accepted_documents(docs).count() == 0


def test_no_python_runs_on_the_executors(spark, small_dir):
    plan = judge(spark.read.parquet(f"{small_dir}/documents.parquet"))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
