import duckdb
import pyarrow as pa

from medley.llm.line_dedup import drop_repeated_lines
from medley.llm.queries import REPEATED_LINES_SQL, repeated_lines
from tests.comparison import assert_same_rows, assert_same_table

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def test_drops_lines_by_document_frequency(corpus):
    rows = [
        (
            1,
            "Menu\nfirst\n\nÉté\ntwice\ntwice\nmenu",
            "first\n\nÉté\ntwice\ntwice",
            7,
            2,
        ),
        (2, " \tMENU\x0b\r\n second \n\nété\n", " second \n\nété\n", 5, 1),
        (None, "menu\nCafé X", "", 2, 2),
        (4, "\u00a0menu\nété\ncafé x", "\u00a0menu\nété", 3, 1),
        (4, "CAFé x\ntwice", "twice", 2, 1),
        *[(5, "repeated row", "repeated row", 1, 0)] * 3,
        (6, None, None, 1, 0),
        (7, "", "", 1, 0),
    ]
    documents = corpus([row[:2] for row in rows])
    cleaned = drop_repeated_lines(documents, min_documents=3, with_counts=True)
    assert cleaned.columns == [*documents.columns, "n_lines", "n_dropped"]
    assert_same_rows(
        cleaned.select(*RESULT_COLUMNS, "lines"), [(r[0], *r[2:], "mine") for r in rows]
    )


def test_handles_document_with_many_lines(corpus):
    unique_lines = [str(n) for n in range(100_000)]
    documents = corpus([(1, "\nmenu\n".join(unique_lines)), (2, "menu")])
    cleaned = drop_repeated_lines(documents, min_documents=2).select("doc_id", "text")
    assert dict(cleaned.collect()) == {1: "\n".join(unique_lines), 2: ""}


def test_empty_table(corpus):
    assert drop_repeated_lines(corpus([])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, larger_sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{larger_sample_dir}/documents.parquet'"
    )
    expected = pa.table(connection.sql(REPEATED_LINES_SQL))
    assert any(expected["n_dropped"].to_pylist())
    assert_same_table(repeated_lines(spark, larger_sample_dir), expected)
