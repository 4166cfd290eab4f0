from hypothesis import given, settings
from hypothesis import strategies as st

from faregate.operators.keys import (
    first_per_key,
    last_per_key,
    merge_by_key,
    exclude_existing_keys,
)
from tests.compare import collect_rows
from tests.made_up import frame

keys = st.sampled_from(["a", "A", "a ", ""])
values = st.none() | st.integers(0, 9)
few_examples = settings(max_examples=10, deadline=None, database=None)


def batch_frame(spark, batch):
    return frame(
        spark, "n int, k string, v int", [(n, k, v) for n, (k, v) in enumerate(batch)]
    ).repartition(3)


@few_examples
@given(st.dictionaries(keys, values), st.lists(st.tuples(keys, values), max_size=8))
def test_batch_insert_of_new_keys_matches_row_by_row_insert(spark, stored, batch):
    expected = dict(stored)
    for key, value in batch:
        expected.setdefault(key, value)
    target_df = frame(spark, "k string, v int", stored.items())
    inserts_df = exclude_existing_keys(
        first_per_key(batch_frame(spark, batch), ["k"], ["n"]), target_df, ["k"]
    )
    assert collect_rows(target_df.union(inserts_df.select("k", "v"))) == sorted(
        expected.items()
    )


@few_examples
@given(st.dictionaries(keys, values), st.lists(st.tuples(keys, values), max_size=8))
def test_merge_matches_row_by_row_upsert(spark, stored, batch):
    target_df = frame(
        spark,
        "k string, v int, kept string",
        [(key, value, "old") for key, value in stored.items()],
    )
    merged_df = merge_by_key(
        target_df, last_per_key(batch_frame(spark, batch), ["k"], ["n"]), ["k"]
    )
    expected = [
        (key, value, "old" if key in stored else None)
        for key, value in sorted((stored | dict(batch)).items())
    ]
    assert collect_rows(merged_df) == expected


def test_merge_skips_stale_versions_and_preserves_insert_only_columns(spark):
    ddl = "k string, v int, version int, origin string"
    target_df = frame(
        spark,
        ddl,
        [("newer", 1, 5, "old"), ("older", 1, 3, "old"), ("plain", 1, None, None)],
    )
    changes_df = frame(
        spark,
        ddl,
        [(key, None, 4, "new") for key in ("newer", "older", "plain", "unseen")],
    )
    assert collect_rows(
        merge_by_key(
            target_df, changes_df, ["k"], version="version", insert_only=["origin"]
        )
    ) == [
        ("newer", 1, 5, "old"),
        ("older", None, 4, "old"),
        ("plain", None, 4, None),
        ("unseen", None, 4, "new"),
    ]
