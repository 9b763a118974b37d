"""Property-test upsert against a reference implementation on null, duplicate and matching keys."""

from hypothesis import example, given, settings
from hypothesis import strategies as st

from cinelake.operators.merge import INSERTED, KEPT, UNCHANGED, UPDATED, upsert
from cinelake.sources.frames import create_literal_df
from tests.support import assert_same_rows

COLUMNS = {"film": "string", "entry": "int", "name": "string"}
KEYS = ["film", "entry"]

tables = st.lists(
    st.tuples(
        st.sampled_from(["1", "01", None]),
        st.sampled_from([1, 2, None]),
        st.sampled_from(["a", "A", None]),
    ),
    max_size=12,
)


def reference_upsert(target, source):
    """Yield the expected merged rows, updating each matched key from its last source row."""
    latest_by_key = {row[:2]: row for row in source if None not in row[:2]}
    matched_keys = latest_by_key.keys() & {row[:2] for row in target}
    for row in target:
        update = latest_by_key.get(row[:2])
        yield (
            (*row, KEPT)
            if update is None
            else (*update, UNCHANGED if update == row else UPDATED)
        )
    yield from ((*row, INSERTED) for row in source if row[:2] not in matched_keys)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(target=tables, source=tables)
@example(
    target=[("1", 1, "a")] * 2,
    source=[("1", 1, "A"), ("1", 1, None), ("1", 2, "a")] * 2,
)
def test_upsert_matches_reference_implementation(spark, target, source):
    indexed_source = [(*row, index) for index, row in enumerate(source)]
    merged_df = upsert(
        create_literal_df(spark, target, COLUMNS),
        create_literal_df(spark, indexed_source, {**COLUMNS, "number": "int"}),
        KEYS,
        prefer="number",
    )
    assert_same_rows(merged_df, reference_upsert(target, source))
