import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medley.operators.text_snapshots import (
    explode_list_members,
    rejected_lines,
    parse_snapshot_lines,
)
from medley.plans import sql
from medley.plans.snapshots import import_text_snapshots, snapshot_churn
from medley.sources.frames import small_frame
from medley.sources.schemas import TABLE_SCHEMAS
from medley.sources.workspace import load
from tests.comparison import assert_same_table, run_sql

# Synthetic malformed and malicious input lines.
MALFORMED_LINES = [
    "",
    "not a tuple",
    "('k', None)",
    "('k', [('a', 1.0)]",
    "('k', [('a', 1.0),])",
    "('k', [('a',1.0)])",
    "('k', [('a', nan)])",
    "('k', [('a', 1.0), ('b', -1e999)])",
    f"('k', [('a', {'9' * 400})])",
    "('k', [('a', 1d)])",
    "('k', [('a', print(1))])",
    "('', [('a', 1.0)])",
    "('k', [('a\\\\', 1.0)])",
    "('k', [])('j', [])",
    "('k', [])\N{LINE SEPARATOR}",
]

NAMES = st.text('ab1 ,()[]".é𝄞\N{LINE SEPARATOR}', min_size=1, max_size=4)
SCORES = st.floats(allow_nan=False, allow_infinity=False) | st.integers(-2, 2)


def make_snapshot_lines_df(spark, lines):
    rows = [(line_no, "mix", "20250330", line) for line_no, line in enumerate(lines)]
    return small_frame(spark, rows, TABLE_SCHEMAS["snapshot_lines"])


def members(spark, lines):
    parsed_df = explode_list_members(
        parse_snapshot_lines(make_snapshot_lines_df(spark, lines))
    )
    return sorted(
        parsed_df.select(
            "line_no", "rank", "store_key", "candidate_id", "score"
        ).collect()
    )


def test_rejects_malformed_lines_entirely(spark):
    rejected_df = rejected_lines(
        make_snapshot_lines_df(spark, MALFORMED_LINES)
    ).orderBy("line_no")
    assert [row.line for row in rejected_df.collect()] == MALFORMED_LINES
    assert members(spark, MALFORMED_LINES) == []


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(NAMES, st.lists(st.tuples(NAMES, SCORES), max_size=6)), min_size=15
    )
)
def test_serialized_lists_round_trip(spark, lists):
    lines, expected = [], []
    for line_no, (key, pairs) in enumerate(lists):
        serialized = ", ".join(f"('{name}', {score!r})" for name, score in pairs)
        lines.append(f"('{key}', [{serialized}])")
        max_scores = dict(sorted(pairs))
        ranked = sorted(max_scores, key=lambda name: (-max_scores[name], name.encode()))
        expected += [
            (line_no, rank, key, name, max_scores[name])
            for rank, name in enumerate(ranked, 1)
        ]
    assert members(spark, lines) == expected


@pytest.mark.parametrize(("ending", "count"), [("])", 100_000), ("", 0)])
def test_validates_and_parses_multi_megabyte_line_in_full(spark, ending, count):
    pairs = ", ".join(f"('song {n % 100_000}', {n / 7})" for n in range(120_000))
    lines_df = make_snapshot_lines_df(spark, [f"('hit', [{pairs}{ending}"])
    assert explode_list_members(parse_snapshot_lines(lines_df)).count() == count


def test_import_quarantines_invalid_lines_and_preserves_history(
    spark, messy_dir, out_dir
):
    import_text_snapshots(spark, messy_dir, out_dir=out_dir)
    rejected_sql = sql.prepend_dependencies(
        "FROM snapshot_lines ANTI JOIN written_lists USING (line_no)"
    )
    assert_same_table(
        load(spark, f"{out_dir}/rejected_lines"), run_sql(messy_dir, rejected_sql)
    )

    churn_df = snapshot_churn(
        spark, messy_dir, snapshot_dir=f"{out_dir}/imported_snapshots"
    )
    assert_same_table(churn_df, run_sql(messy_dir, sql.get_statement("snapshot_churn")))
