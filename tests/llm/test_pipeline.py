from collections import Counter

import pytest

from corpus_pipeline import STAGES, cut_repeats, fill_sequences, keep_good, keep_one_of_copies, run

from .texts import documents, made_up


def test_near_copies_with_four_fifths_in_common_go(spark):
    words = [f"w{i}" for i in range(60)]
    near = [*words[:30], "changed", *words[31:]]  # 51 of 61 shingles in common
    far = [*words[:20], "changed", *words[21:40], "too", *words[41:]]  # 46 of 66
    rows = [(i, " ".join(x), "s") for i, x in enumerate([words, near, far])]
    assert {r.doc_id for r in keep_one_of_copies(spark, documents(spark, rows), "").collect()} == {0, 2}


CLASHING = ["_id", "_host", "_document", "_text", "_words", "_lines", "_home", "n_words", "kept", "cleaned", "row", "found", "id",
            "copy", "component_id", "left"]


def with_clashing_names(spark, rows):
    """Documents that have a column for every name that a stage uses inside, each with its own value."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(i, t, "en", s, -1, *CLASHING) for i, t, s in rows], schema)


@pytest.mark.parametrize("stage", [keep_good, keep_one_of_copies, cut_repeats])
def test_stages_keep_columns_of_any_name(spark, stage):
    docs = with_clashing_names(spark, [*made_up(), (None, "one two three " * 9, None)])
    got = stage(spark, docs, "")
    assert got.schema.names == docs.schema.names
    rows = got.collect()
    assert rows and all([r[c] for c in CLASHING] == CLASHING and r.lang == "en" for r in rows)
    assert stage(spark, docs.where("false"), "").count() == 0


def test_exact_copies_without_ids_or_under_one_id_go(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "pq")
    rows = [(None, text, "s"), (None, text, "t"), (3, other, "s"), (3, other, "s"), (None, other, "s"), (4, None, "s"), (5, "", "s")]
    assert sorted(((r.doc_id, r.text) for r in keep_one_of_copies(spark, documents(spark, rows), "").collect()), key=repr) == sorted(
        [(None, text), (3, other), (4, None), (5, "")], key=repr)


def test_the_whole_pipeline(spark, scratch):
    with_clashing_names(spark, made_up()).write.parquet(f"{scratch}/documents.parquet")
    got = run(spark, scratch).collect()
    ids = {r.doc_id for r in got}
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), docs.schema)
    assert ids == {r.doc_id for r in docs.collect()} and 20 < len(ids) < len(made_up())


def test_documents_with_null_or_repeated_ids_are_packed_once(spark):
    rows = [(None, "one", "s"), (None, "one two", "s"), (1, "a b c", "s"), (1, "a b c", "s"), (1, "d", "s"), (2, "e f", "s")]
    got = fill_sequences(spark, documents(spark, rows), "").collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert len({(r.sequence_id, r.offset) for r in got}) == len(rows)
    assert all(len(r.ids) == 4 * r.length for r in got)
