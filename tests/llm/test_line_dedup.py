import random

from termwise.llm.line_dedup import remove_repeated_lines


def expected(docs):
    """The same rule, document by document. ``docs``: distinct ids with texts."""
    first, out = {}, {}
    for doc_id, text in sorted(docs.items()):
        lines, gone = text.split("\n"), set()
        for at in range(len(lines) - 2):
            body = tuple(line.strip(" ") for line in lines[at: at + 3])
            if not any(body):
                continue
            where = first.setdefault(body, (doc_id, at))
            if where != (doc_id, at):
                gone |= {k for k in range(at, at + 3) if where[0] != doc_id or k >= where[1] + 3}
        out[doc_id] = "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone)
    return out


def test_removes_later_copies_only(spark):
    rng = random.Random(5)
    docs = {i: "\n".join(rng.choices(["a", "b", " b", "c", "", "d e"], k=rng.randint(1, 12))) for i in range(120)}
    docs[200] = "same\nsame\nsame\nsame\nsame"
    docs[201] = "\n\n\n\n"
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(rows).collect()} == expected(docs)
    assert expected(docs)[200] == ("same\nsame\nsame", 2)


def test_nulls_repeats_and_clashing_names(spark):
    text = "one\ntwo\nthree\nfour"
    rows = [(1, text, "x"), (1, text, "x"), (None, text, "y"), (2, None, "z"), (3, "", "z"), (4, "two\nthree", "z"), (5, "0\n" + text, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    found = remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "gone", "removed_lines"]
    got = sorted((str(r.doc_id), r.text, r.removed_lines) for r in found.where("text is not null").collect())
    assert got == [("1", "", 4), ("1", "", 4), ("3", "", 0), ("4", "two\nthree", 0), ("5", "0", 4), ("None", text, 0)]
    assert found.where("text is null").count() == 1
    assert remove_repeated_lines(docs.limit(0)).count() == 0
