"""Test the positional index, and check benchmark decontamination against a brute-force reference."""

from tests.llm import plain
from tests.llm.corpora import create_documents_df, results
from tests.support import rows
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.phrase_index import PhraseIndex


def test_contamination_matches_reference_on_edge_cases(session, odd):
    original_words = odd[7][1].split()
    long_doc_words = odd[-7][1].split()
    items = [
        (9, ", ".join(original_words[5:30])),
        (10, " ".join(original_words[20:31])),
        (11, " ".join([*original_words[50:59], "not"])),
    ]
    items += [
        (2, "two; words!"),
        (2, "two; words!"),
        (2, "ONE"),
        (3, "la " * 12),
        (4, None),
        (5, "?!"),
        (6, "é"),
    ]
    items += [(None, " ".join(long_doc_words[-10:]))]
    docs = create_documents_df(session, odd)
    actual = results(
        docs,
        find_contamination(
            docs, session.createDataFrame(items, "item_id bigint, text string")
        ),
    )
    assert actual == plain.contamination(odd, items)
    assert actual[7]["items"] == ["10", "9"]


def test_only_contaminated_rows_are_dropped(spark, odd):
    items = [(1, " ".join(odd[7][1].split()[5:30])), (2, "two; words!"), (3, None)]
    docs = create_documents_df(spark, odd)
    clean_df = drop_contaminated(
        docs, spark.createDataFrame(items, "item_id bigint, text string")
    )
    expected = [
        (i,)
        for i, row in enumerate(plain.contamination(odd, items))
        if not row["contaminated"]
    ]
    assert clean_df.dtypes == docs.dtypes
    assert sorted(rows(clean_df.select("place"))) == expected
    assert len(expected) < len(odd)


def test_phrase_and_proximity_search_on_persisted_index(spark, tmp_path):
    texts = [
        "the red fox runs",
        "the red old fox runs",
        "red a b c fox runs the",
        "Fox, red; runs the",
        "the red runs",
    ]
    PhraseIndex.build(
        create_documents_df(spark, list(enumerate(texts))), str(tmp_path / "index")
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrase_rows = [(1, ["red", "fox", "runs"]), (2, ["the", "hen"])]
    phrases_df = spark.createDataFrame(phrase_rows, "phrase int, terms array<string>")

    def search(slop):
        return rows(
            index.search(phrases_df, slop).select("phrase", "doc_id", "first", "last")
        )

    assert search(0) == [(1, 0, 1, 3)]
    assert search(2) == [(1, 0, 1, 3), (1, 1, 1, 4), (1, 3, 0, 2)]
