from tests.llm.corpus import make_documents_df
from tests.results import collect_unordered
from vacancylake.llm.id_sets import IdSet, left_join_sparse
from vacancylake.session import create_literal_df

MEMBER_IDS = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
NON_MEMBER_IDS = [None, -64, -2, 1, 31, 127, 2**63 - 2]


def test_membership_is_exact_for_boundary_values(either_spark):
    docs = make_documents_df(
        either_spark, [(doc_id, "text") for doc_id in MEMBER_IDS + NON_MEMBER_IDS]
    )
    notes_df = create_literal_df(
        either_spark,
        [(doc_id, "noted") for doc_id in [*MEMBER_IDS, None]],
        "doc_id long, note string",
    )
    ids = IdSet(notes_df.union(notes_df))
    assert collect_unordered(ids.keep(docs), "doc_id") == dict.fromkeys(MEMBER_IDS, 1)
    assert collect_unordered(ids.drop(docs), "doc_id") == dict.fromkeys(
        NON_MEMBER_IDS, 1
    )
    expected = {
        (doc_id, "noted" if doc_id in MEMBER_IDS else None): 1
        for doc_id in MEMBER_IDS + NON_MEMBER_IDS
    }
    assert (
        collect_unordered(left_join_sparse(docs, notes_df), "doc_id", "note")
        == expected
    )
